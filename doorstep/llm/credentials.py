"""Secret scanning that uses ownership to distinguish copied examples from live credentials.

Regex detectors find candidates. Each candidate's value is hashed, and distinct repositories and owners
are counted per hash across the corpus. A real credential belongs to one owner, while a tutorial key
appears under many. Candidates are persisted and shuffled as hashes and offsets, never as raw values.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat,
    count_distinct,
    from_json,
    inline,
    length,
    lit,
    regexp_replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    to_json,
    transform,
    unhex,
    when,
    xxhash64,
)

from doorstep.llm.columns import pack_row, columns_except
from doorstep.llm.skew import salted_join
from doorstep.llm.spans import find_matches, redact
from doorstep.operators.rows import join_null_safe
from doorstep.sources.scratch import materialize_lookup, materialize


@dataclass(frozen=True)
class Detector:
    """A detection rule: a `lead` prefix regex, then a `value` regex matching at least `min_length` characters."""

    kind: str
    lead: str
    value: str
    min_length: int = 1


DETECTORS = (
    Detector(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*+[:=]\x20*+["']?""",
        "[A-Za-z0-9+/_.=-]+",
        min_length=6,
    ),
    Detector("access", "", "AKIA[A-Z0-9]{16,}+"),
    Detector("hex", "", "[0-9a-f]{24,}+"),
    # The published prefixes of common service tokens.
    Detector(
        "vendor",
        "",
        "(?:gh[opsur]_|glpat-|xox[abps]-|[sr]k_live_|AIza)[A-Za-z0-9_-]{20,}+",
    ),
    Detector("jwt", "", r"eyJ(?<![\w-]...)[\w-]{8,}+\.[\w-]{8,}+\.[\w-]{8,}+"),
    Detector("bearer", r"Bearer\x20", "[A-Za-z0-9+/_.=~-]+", min_length=20),
    Detector("url", r"://[^\s:/@]++:", r"[^\s/@]++(?=@)", min_length=6),
    Detector(
        "private_key",
        r"PRIVATE KEY-----\s*+",
        r"[A-Za-z0-9+/=]{32}[A-Za-z0-9+/=\s]*+(?=-----END)",
    ),
)

# Substrings that indicate a placeholder value.
_PLACEHOLDER = r"(?i)example|sample|dummy|change_?me|placeholder|redacted|your[_.-]|passw|1234567|(.)\1{5}"
_MIN_DISTINCT_CHARACTERS = 5

# Statuses that require a value to be redacted from the corpus.
EXPOSED = ("live", "shared")

_FINDING_FIELDS = (
    "start",
    "kind",
    "end",
    "value_start",
    "status",
    "repositories",
    "owners",
)


@dataclass(frozen=True)
class OwnershipConfig:
    """Ownership columns and the thresholds for classifying a value as an example.

    Attributes:
        repository_column: Column identifying a document's repository, scoped to its owner.
        owner_column: Column identifying the owner. Null counts as one distinct owner.
        example_repositories: Minimum number of distinct repositories for an example value.
        example_owners: Minimum number of distinct owners for an example value. Both thresholds must be met.
    """

    repository_column: str = "doc_id"
    owner_column: str = "source"
    example_repositories: int = 10
    example_owners: int = 5


def find_secrets(
    docs: DataFrame,
    ownership: OwnershipConfig = OwnershipConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Scan the full text and add a `secrets` array of findings, sorted by start offset.

    Each finding has a `kind`, `start` and `end`, the `value_start` after its prefix, and counts of the distinct
    `repositories` and `owners` containing its value. Its `status` is `example` if the value is widely
    copied, else `placeholder` if it looks like a dummy value, else `live` for one owner and `shared` for several.

    Null or empty text has no findings. All rows are preserved, including those with null or duplicate ids.
    Occurrences within one repository count once. An existing `secrets` column is replaced.
    """
    return _with_findings(
        docs, ownership, id_column, text_column, replaced=["secrets"]
    ).select("row.*", "secrets")


def redact_secrets(
    docs: DataFrame,
    ownership: OwnershipConfig = OwnershipConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Replace values that `find_secrets` classifies as live or shared with `[SECRET]`, leaving the rest unchanged."""
    scanned = _with_findings(docs, ownership, id_column, text_column, replaced=[])
    redacted_text = redact(
        col("row")[text_column], exposed_secret_spans(col("secrets"))
    )
    return scanned.select(
        inline(array(col("row").withField(text_column, redacted_text)))
    )


def exposed_secret_spans(secrets: Column) -> Column:
    """Return the distinct spans of live and shared values, with kind `secret`."""
    exposed = F.filter(secrets, lambda finding: finding.status.isin(*EXPOSED))
    return array_distinct(
        transform(
            exposed,
            lambda finding: struct(
                lit("secret").alias("kind"),
                finding.value_start.alias("start"),
                finding.end.alias("end"),
            ),
        )
    )


def _with_findings(
    docs: DataFrame,
    ownership: OwnershipConfig,
    id_column: str,
    text_column: str,
    replaced: list[str],
) -> DataFrame:
    join_keys = [col(id_column).alias("id"), xxhash64(text_column).alias("version")]
    raw_candidates = docs.select(
        *join_keys,
        xxhash64(ownership.owner_column, ownership.repository_column).alias(
            "repository"
        ),
        xxhash64(ownership.owner_column).alias("owner"),
        inline(
            concat(
                *(
                    _find_candidates(col(text_column), detector)
                    for detector in DETECTORS
                )
            )
        ),
    )
    candidates = materialize(
        raw_candidates.select(
            *columns_except(raw_candidates, ["value"]),
            (col("end") - length("value")).alias("value_start"),
            unhex(sha2("value", 256)).alias("digest"),
            _looks_live(col("value")).alias("looks_live"),
        )
    )
    ownership_counts = candidates.groupBy("digest").agg(
        count_distinct("repository").alias("repositories"),
        count_distinct("owner").alias("owners"),
    )
    is_example = (col("repositories") >= ownership.example_repositories) & (
        col("owners") >= ownership.example_owners
    )
    status = (
        when(is_example, "example")
        .when(~col("looks_live"), "placeholder")
        .when(col("owners") == 1, "live")
        .otherwise("shared")
    )
    findings = (
        salted_join(candidates, ownership_counts, "digest", "id")
        .withColumn("status", status)
        .groupBy("id", "version")
        .agg(sort_array(collect_set(struct(*_FINDING_FIELDS))).alias("secrets"))
    )
    # Serialize the findings to JSON so their size can be measured. A small lookup avoids shuffling the documents.
    lookup = materialize_lookup(findings.withColumn("secrets", to_json("secrets")))
    joined = join_null_safe(
        docs.select(pack_row(docs, replaced), *join_keys),
        lookup,
        ["id", "version"],
        "left",
    )
    secrets = from_json(
        coalesce("secrets", lit("[]")), findings.schema["secrets"].dataType
    )
    return joined.select("row", secrets.alias("secrets"))


def _find_candidates(text: Column, detector: Detector) -> Column:
    def to_candidate(match: Column) -> Column:
        value = regexp_replace(match["value"], rf"\A(?:{detector.lead})", "")
        return struct(
            lit(detector.kind).alias("kind"),
            match.start.alias("start"),
            match.end.alias("end"),
            value.alias("value"),
        )

    candidates = transform(
        find_matches(text, detector.lead + detector.value), to_candidate
    )
    return F.filter(
        candidates, lambda candidate: length(candidate["value"]) >= detector.min_length
    )


def _looks_live(value: Column) -> Column:
    """Check that a value has enough distinct characters and is neither a placeholder nor a variable name."""
    has_enough_distinct_chars = (
        size(array_distinct(split(value, ""))) >= _MIN_DISTINCT_CHARACTERS
    )
    is_identifier = value.rlike(r"\A(?:[a-z]++[_.][a-z_.]++|[A-Z]++_[A-Z_]++)\z")
    return has_enough_distinct_chars & ~is_identifier & ~value.rlike(_PLACEHOLDER)

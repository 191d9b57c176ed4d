"""Exact Jaccard similarity self-join on word shingles, using adaptive prefix filtering (Wang, Li and Feng, 2012).

With shingles sorted by ascending frequency, two similar sets must share a token in their minimal
prefixes. If both prefixes are extended by k tokens, they must share k more. An inverted index on the
minimal prefixes generates candidate pairs, which must reach that match count before full sets are
shuffled for verification. A longer prefix shuffles more data per candidate but leaves fewer to
verify, so each set uses the length with the lowest estimated cost.

Thousands of near-duplicates would still produce millions of pairs. When clustering, each document is
therefore first compared only with the pivots of its posting lists, which connects such duplicates.
The remaining candidates are verified afterwards, skipping pairs that are already connected.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    array_min,
    array_position,
    coalesce,
    col,
    count,
    get,
    greatest,
    least,
    lit,
    posexplode,
    struct,
    when,
)

from doorstep.llm.columns import integer_divide
from doorstep.llm.components import connected_components, update_components
from doorstep.llm.shingles import build_shingle_sets, token_frequency
from doorstep.llm.skew import salted_join
from doorstep.sources.scratch import materialize_lookup, materialize


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for matching near-duplicate documents.

    Attributes:
        words: Number of words per shingle. A shorter text forms a single shingle.
        percent: Minimum Jaccard similarity (intersection over union), as a percentage.
        max_matches: Maximum prefix overlap that a set can require of its candidates. Affects performance only.
    """

    words: int = 5
    percent: int = 75
    max_matches: int = 8

    def __post_init__(self) -> None:
        if min(self.words, self.max_matches) < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "words and max_matches must be at least 1, and percent from 1 to 100."
            )

    def least_overlap(self, size: Column) -> Column:
        """Return the minimum number of shingles that a set of this size shares with any matching set."""
        return integer_divide(size * self.percent + 99, 100)

    def needed_overlap(self, size: Column, other_size: Column) -> Column:
        """Return the overlap required for two sets of these sizes to meet the similarity threshold."""
        return integer_divide(
            (size + other_size + 1) * self.percent + 99, 100 + self.percent
        )

    def largest_partner(self, size: Column, overlap: Column) -> Column:
        """Return the size of the largest set that can match one of this size with `overlap` shared shingles."""
        return (
            integer_divide(overlap.cast("bigint") * (100 + self.percent), self.percent)
            - size
        )


@dataclass(frozen=True)
class JaccardIndex:
    """A materialized prefix index of a corpus. Create one with `build`.

    Attributes:
        similarity: The settings used to build the index.
        documents: Each `id` with its `size` and `doc`, the representative of all documents with an identical set.
        sets: The `doc`, `size` and `tokens` of the sets with enough shared shingles to possibly match.
        postings: Each prefix `token` with a set's `entry` and the `pivot` entry of the token's posting list.
    """

    similarity: SimilarityConfig
    documents: DataFrame
    sets: DataFrame
    postings: DataFrame

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        similarity: SimilarityConfig = SimilarityConfig(),
        *,
        id_column: str = "doc_id",
        text_column: str = "text",
    ) -> JaccardIndex:
        """Index the full text of documents with integer ids. ASCII letters are lowercased; other columns are ignored.

        Text that is null or has no words produces an empty set, which never matches. Rows with a null
        id are dropped. Rows with the same id are treated as one document, using one of their texts.
        """
        texts = docs.select(
            col(id_column).cast("bigint").alias("id"), col(text_column).alias("text")
        )
        shingled = build_shingle_sets(texts, similarity.words)
        sized_sets = shingled.documents.select(col("id").alias("doc"), "size").join(
            shingled.shared, "doc"
        )
        sets = materialize(
            sized_sets.filter(F.size("tokens") >= similarity.least_overlap(col("size")))
        )
        return cls(
            similarity,
            shingled.documents,
            sets,
            _with_pivots(_build_prefix_postings(sets, similarity), similarity),
        )

    def groups(self) -> DataFrame:
        """Cluster near-duplicates, returning each `doc_id` with its `n_shingles`, `component_id` and `same_as`.

        `component_id` is the smallest id in the connected component, and `same_as` is the smallest id
        with an identical shingle set. Either may be the document's own id.
        """
        components = connected_components(
            self._verified(self.postings.withColumnRenamed("pivot", "other"))
        )
        cross_component_edges = materialize(
            self._verified(self._pairs_across(components))
        )
        if not cross_component_edges.isEmpty():
            components = update_components(components, cross_component_edges)
        labelled = salted_join(
            self.documents,
            components.withColumnRenamed("node", "doc"),
            "doc",
            "id",
            "left",
        )
        return labelled.select(
            col("id").alias("doc_id"),
            col("size").alias("n_shingles"),
            coalesce("component", "doc").alias("component_id"),
            col("doc").alias("same_as"),
        )

    def links(self) -> DataFrame:
        """Return all matching pairs of distinct sets, with their `same_as` ids as `low` and `high`.

        The result is quadratic in the number of near-duplicates; `groups` does not require it.
        """
        entries = self.postings.select("token", "entry")
        pairs = salted_join(entries, entries.toDF("token", "other"), "token", "entry")
        return self._verified(pairs.filter(col("entry.doc") < col("other.doc")))

    def _pairs_across(self, components: DataFrame) -> DataFrame:
        """Return each cross-component pair of postings once. A list's largest component is never on the probe side."""
        joined = self.postings.join(components, col("entry.doc") == col("node"), "left")
        labelled = materialize(
            joined.select(
                "token", "entry", coalesce("component", "entry.doc").alias("group")
            )
        )
        multi_component_tokens = (
            labelled.groupBy("token", "group")
            .count()
            .groupBy("token")
            .agg(
                F.max(struct("count", "group"))["group"].alias("largest"),
                count("*").alias("groups"),
            )
            .filter(col("groups") > 1)
        )
        entries = materialize(
            salted_join(
                labelled, multi_component_tokens.drop("groups"), "token", "entry"
            )
        )
        in_largest = col("group") == col("largest")
        probes = (
            entries.filter(~in_largest)
            .select("token", "entry", "group")
            .toDF("token", "other", "other_group")
        )
        pairs = salted_join(entries, probes, "token", "entry")
        return pairs.filter(in_largest | (col("group") < col("other_group")))

    def _verified(self, pairs: DataFrame) -> DataFrame:
        """Verify candidate posting pairs (`entry`, `other`) and return the id pairs that meet the threshold."""
        required_overlap = self.similarity.needed_overlap(
            col("entry.size"), col("other.size")
        )
        # Positional filter: the entire overlap lies at or after the first token that two sets share.
        can_reach_overlap = (
            least("entry.remaining", "other.remaining") >= required_overlap
        )
        candidates = pairs.filter(
            (col("entry.doc") != col("other.doc")) & can_reach_overlap
        ).select(
            least("entry.doc", "other.doc").alias("low"),
            greatest("entry.doc", "other.doc").alias("high"),
            required_overlap.cast("int").alias("needed"),
            least("entry.matches", "other.matches").alias("matches"),
        )

        def join_tokens(df: DataFrame, join_key: str, salt_key: str) -> DataFrame:
            return salted_join(
                materialize(df),
                self.sets.select(col("doc").alias(join_key), "tokens"),
                join_key,
                salt_key,
            )

        def has_overlap(tokens: Column, threshold_column: str) -> Column:
            return F.size(array_intersect(tokens, "sent")) >= col(threshold_column)

        prefix = F.slice("tokens", 1, F.size("tokens") - col("needed") + col("matches"))
        with_prefix = (
            join_tokens(candidates.distinct(), "low", "high")
            .withColumn("sent", prefix)
            .drop("tokens")
        )
        prefix_matches = join_tokens(with_prefix, "high", "low").filter(
            has_overlap(prefix, "matches")
        )
        with_set = prefix_matches.select(
            "low", "high", "needed", col("tokens").alias("sent")
        )
        return (
            join_tokens(with_set, "low", "high")
            .filter(has_overlap(col("tokens"), "needed"))
            .select("low", "high")
        )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the document with the smallest id in each `JaccardIndex.groups` cluster, preserving all columns.

    Rows with no words or a null id never match and are kept. Rows with the same id are kept or dropped together.
    """
    groups = JaccardIndex.build(
        docs, similarity, id_column=id_column, text_column=text_column
    ).groups()
    duplicate_ids = materialize_lookup(
        groups.filter(col("doc_id") != col("component_id")).select("doc_id")
    )
    return docs.join(
        duplicate_ids, docs[id_column] == duplicate_ids["doc_id"], "left_anti"
    )


def _build_prefix_postings(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Build a posting per shared token in each set's minimal prefix. Unshared tokens are rarest, so they come first."""
    num_shared = F.size("tokens")
    prefix_length = col("length")
    num_candidates = col("candidates")
    prefix = F.slice("tokens", 1, prefix_length)

    # Each posting of a prefix token is a potential candidate; one that passes the filter uses `matches` postings.
    # A prefix that would extend past the end of its set has a null cost and is never selected.
    extra_frequencies = (
        token_frequency(get("tokens", prefix_length + i))
        for i in range(similarity.max_matches - 1)
    )
    costs = [
        num_candidates * (prefix_length + matches - 1)
        + num_shared * num_postings / matches
        for matches, num_postings in enumerate(
            accumulate(extra_frequencies, initial=num_candidates), start=1
        )
    ]
    entry = struct(
        (col("size") - col("shared") + col("place")).alias("rarer"),
        "doc",
        "size",
        (col("shared") - col("place")).alias("remaining"),
        "matches",
    )
    return (
        sets.withColumn(
            "length",
            (num_shared - similarity.least_overlap(col("size")) + 1).cast("int"),
        )
        .withColumn(
            "candidates",
            aggregate(
                prefix, lit(0.0), lambda acc, token: acc + token_frequency(token)
            ),
        )
        .withColumn("costs", array(*costs))
        .withColumns(
            {
                "matches": array_position("costs", array_min("costs")).cast("int"),
                "shared": num_shared,
            }
        )
        .select("*", posexplode(prefix).alias("place", "token"))
        .select("token", entry.alias("entry"))
    )


def _with_pivots(prefix_postings: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Add each posting list's pivot (the entry with the fewest rarer shingles) and prune size-incompatible postings."""
    postings = materialize(prefix_postings)
    size = col("entry.size")
    max_match_size = similarity.largest_partner(size, col("entry.remaining"))
    # The smaller set of a matching pair always has a `max_match_size` of at least its own size.
    token_stats = postings.groupBy("token").agg(
        F.min("entry").alias("pivot"),
        F.min(when(max_match_size >= size, size)).alias("least_size"),
        F.max(max_match_size).alias("most_reach"),
        count("*").alias("entries"),
    )
    with_stats = salted_join(
        postings, token_stats.filter(col("entries") > 1), "token", "entry"
    )
    passes_length_filter = (size <= col("most_reach")) & (
        max_match_size >= col("least_size")
    )
    return materialize(
        with_stats.filter(passes_length_filter).select("token", "entry", "pivot")
    )

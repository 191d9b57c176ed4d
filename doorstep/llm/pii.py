"""PII detection and redaction: generators produce candidate spans, and gradient-boosted trees classify them.

The fitted trees are compiled into one SQL expression. Detection, classification and redaction therefore
run row by row, in a single scan without a shuffle or a Python worker.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    create_map,
    desc,
    explode,
    expr,
    inline,
    lead,
    lit,
    struct,
    when,
    zip_with,
)

from doorstep.llm.columns import pack_row, seeded_fraction
from doorstep.llm.pii_candidates import GENERATORS, find_candidates
from doorstep.llm.spans import redact
from doorstep.operators.rows import with_columns_evaluated_once
from doorstep.sources.scratch import materialize, scratch_scope

_CALIBRATION_SHARE = 0.3

# Fallback for PII kinds with no positive examples in the calibration set.
_DEFAULT_THRESHOLD = 0.5


@dataclass(frozen=True)
class PiiModel:
    """A fitted model, stored as JSON-serializable values.

    Attributes:
        probability_sql: SQL expression for the probability that a `candidate` is PII, given its `features`.
        thresholds: The minimum probability at which a candidate is selected, per kind.
    """

    probability_sql: str
    thresholds: Mapping[str, float]


def fit_pii_model(
    examples: DataFrame,
    *,
    max_examples: int = 100_000,
    n_trees: int = 12,
    miss_cost: float = 2.0,
    seed: int = 0,
) -> PiiModel:
    """Fit a model on at most `max_examples` rows, each with a `text` and a span's `start`, `end` and `kind`.

    `kind` is null for non-PII spans. A candidate that overlaps the span is labelled positive if its
    bounds and kind match, and negative otherwise. 30% of the examples are held out to choose the
    threshold that minimizes error cost for each kind, where a false negative costs as much as
    `miss_cost` false positives. Rows with a null text or bound are ignored. If no training data
    remains, the model selects only spans marked `certain`.
    """
    valid_df = examples.select("text", "start", "end", "kind").dropna(
        subset=["text", "start", "end"]
    )
    sampled_df = valid_df.orderBy(seeded_fraction(seed, "text", "start")).limit(
        max_examples
    )
    start = col("candidate.start")
    end = col("candidate.end")
    is_match = (
        col("kind").eqNullSafe(col("candidate.kind"))
        & (start == col("start"))
        & (end == col("end"))
    )
    thresholds = {generator.kind: _DEFAULT_THRESHOLD for generator in GENERATORS}
    with scratch_scope():
        labelled_df = materialize(
            sampled_df.withColumn("candidate", explode(find_candidates(col("text"))))
            .filter((start < col("end")) & (end > col("start")))
            .select(
                "candidate",
                is_match.cast("double").alias("label"),
                (seeded_fraction(seed + 1, "text") < _CALIBRATION_SHARE).alias(
                    "held_out"
                ),
            )
        )
        train_df = (
            labelled_df.filter(~col("held_out"))
            .groupBy("candidate.features", "label")
            .count()
        )
        train_df = materialize(
            train_df.coalesce(1).sortWithinPartitions("features", "label")
        )
        if train_df.isEmpty():
            return PiiModel("0D", thresholds)
        booster = GBTClassifier(
            weightCol="count", maxIter=n_trees, maxDepth=6, stepSize=0.5, seed=seed
        )
        probability_sql = _model_to_sql(
            booster.fit(train_df.withColumn("features", array_to_vector("features")))
        )
        score = explode(_score_candidates("array(candidate)", probability_sql)).alias(
            "score"
        )
        scored_df = labelled_df.filter("held_out").select(
            "candidate.kind", "label", score
        )
        return PiiModel(
            probability_sql, thresholds | _min_cost_thresholds(scored_df, miss_cost)
        )


def find_pii(
    docs: DataFrame, model: PiiModel, *, text_column: str = "text"
) -> DataFrame:
    """Add `pii`: the spans in the full text that have an unambiguous PII format or meet their kind's threshold.

    Each span has a `kind`, `start`, `end`, `certain` flag and `score`. Spans are ordered by kind and
    then by start, and may overlap. A null or empty text has no spans. Rows are processed
    independently, and an existing `pii` column is replaced.
    """
    return _with_spans(docs, model, text_column, replaced=["pii"]).select(
        "row.*", "pii"
    )


def redact_pii(
    docs: DataFrame, model: PiiModel, *, text_column: str = "text"
) -> DataFrame:
    """Replace the spans `find_pii` detects with placeholders such as `[EMAIL]`, preserving nulls and all other data."""
    spans_df = _with_spans(docs, model, text_column, replaced=[])
    redacted_text = redact(col("row")[text_column], col("pii"))
    return spans_df.select(
        inline(array(col("row").withField(text_column, redacted_text)))
    )


def _with_spans(
    docs: DataFrame, model: PiiModel, text_column: str, replaced: list[str]
) -> DataFrame:
    thresholds = create_map(
        *(lit(part) for entry in model.thresholds.items() for part in entry)
    )

    def with_score(candidate: Column, score: Column) -> Column:
        return candidate.dropFields("features").withField("score", score)

    scored_spans = zip_with(
        "candidates", _score_candidates("candidates", model.probability_sql), with_score
    )
    pii_spans = F.filter(
        scored_spans, lambda span: span.certain | (span.score >= thresholds[span.kind])
    )
    candidates_df = docs.select(
        pack_row(docs, replaced), find_candidates(col(text_column)).alias("candidates")
    )
    return with_columns_evaluated_once(candidates_df, {"pii": pii_spans})


def _score_candidates(candidates_sql: str, probability_sql: str) -> Column:
    return expr(f"transform({candidates_sql}, candidate -> {probability_sql})")


def _model_to_sql(model: GBTClassificationModel) -> str:
    """Compile the ensemble's probability to nested SQL conditionals. `toDebugString` lists tree nodes depth-first."""

    def to_sql(nodes: Iterator[re.Match]) -> str:
        feature, threshold, leaf = next(nodes).groups()
        if leaf:
            return f"{leaf}D"
        return f"if(candidate.features[{feature}] <= {threshold}D, {to_sql(nodes)}, {to_sql(nodes)})"

    nodes = re.finditer(
        r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)", model.toDebugString
    )
    margin = " + ".join(f"{weight}D * {to_sql(nodes)}" for weight in model.treeWeights)
    return f"1 / (1 + exp(-2 * ({margin})))"


def _min_cost_thresholds(scored_df: DataFrame, miss_cost: float) -> dict[str, float]:
    """Return each kind's minimum-cost threshold, midway between the lowest selected score and the next lower one."""
    score_window = Window.partitionBy("kind").orderBy(desc("score"))
    cost_reduction = F.sum(when(col("label") == 1, miss_cost).otherwise(-1.0))
    cutoffs = (
        scored_df.groupBy("kind", "score")
        .agg(cost_reduction.alias("worth"))
        .select(
            "kind",
            F.sum("worth").over(score_window).alias("saved"),
            ((col("score") + lead("score", default=0.0).over(score_window)) / 2).alias(
                "threshold"
            ),
        )
    )
    best_df = (
        cutoffs.filter(col("saved") > 0)
        .groupBy("kind")
        .agg(F.max(struct("saved", "threshold"))["threshold"])
    )
    return dict(best_df.collect())

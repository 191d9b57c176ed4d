"""Evaluate served quotes against actual delivery outcomes."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    floor,
    greatest,
    least,
    lit,
    median,
    row_number,
    when,
)

from doorstep.functions.clock import local_date
from doorstep.functions.metrics import absolute_error, accuracy_metrics
from doorstep.operators.asof import asof_join
from doorstep.operators.gaps import service_gaps
from doorstep.settings import (
    CATEGORICAL_FEATURES,
    DEFAULT_RULES,
    TARGET,
    TrainingDataRules,
)
from doorstep.sources.scratch import materialize_lookup

QUOTED_MINUTES = "quoted_minutes"
DELIVERY_COLUMNS = ("item_id", "completed_at", *CATEGORICAL_FEATURES, TARGET)
QUOTE_COLUMNS = (
    "deployment",
    "prediction_id",
    "model_version",
    "served_at",
    QUOTED_MINUTES,
)

# Request-time features are prefixed to avoid colliding with the delivery's actual feature columns.
EXPECTED_FEATURE_COLUMNS = {
    feature: f"expected_{feature}" for feature in CATEGORICAL_FEATURES
}


def match_outcomes(
    items: DataFrame, predictions: DataFrame, rules: TrainingDataRules = DEFAULT_RULES
) -> DataFrame:
    """As-of join each delivery to the latest finite quote for its item before completion, per deployment."""
    has_item_id = col("item_id").isNotNull()
    quotes = predictions.filter(
        has_item_id & (F.abs(QUOTED_MINUTES) < float("inf"))
    ).withColumnsRenamed(EXPECTED_FEATURE_COLUMNS)
    join_keys = ["item_id", "deployment"]
    first_served_at = predictions.agg(F.min("served_at")).first()[0] or datetime.max
    deliveries = (
        service_gaps(items, first_served_at, rules)
        .filter(has_item_id)
        .select(*DELIVERY_COLUMNS)
    )
    quoted_deliveries = deliveries.join(
        materialize_lookup(quotes.select(*join_keys).distinct()), "item_id"
    )
    matched_df = asof_join(
        quoted_deliveries,
        quotes,
        join_keys,
        "completed_at",
        ["served_at", "prediction_id"],
    )
    return matched_df.select(
        *DELIVERY_COLUMNS, *QUOTE_COLUMNS, *EXPECTED_FEATURE_COLUMNS.values()
    )


def compute_accuracy_by_version(outcomes: DataFrame) -> DataFrame:
    """Evaluate each model version on the deliveries it served, using the same metrics as training."""
    return (
        outcomes.withColumn("row_count", lit(1))
        .groupBy("deployment", "model_version")
        .agg(*accuracy_metrics(QUOTED_MINUTES))
    )


def find_error_hotspots(
    outcomes: DataFrame, deployment: str = "prod", top_n: int = 20
) -> DataFrame:
    """Return a deployment's `top_n` area-hour pairs by total absolute error."""
    rank_window = Window.partitionBy("deployment").orderBy(
        desc("total_error"), "area", "hour"
    )
    return (
        outcomes.filter((col("deployment") == deployment) & col("area").isNotNull())
        .groupBy("deployment", "area", "hour")
        .agg(
            count("*").alias("row_count"),
            avg(TARGET).alias("mean_actual"),
            avg(QUOTED_MINUTES).alias("mean_quoted"),
            F.round(F.sum(absolute_error(QUOTED_MINUTES)), 2).alias("total_error"),
        )
        .select(row_number().over(rank_window).alias("error_rank"), "*")
        .filter(col("error_rank") <= top_n)
        .drop("deployment")
    )


def calibration(
    outcomes: DataFrame, rules: TrainingDataRules = DEFAULT_RULES
) -> DataFrame:
    """Compare quotes with actuals per one-minute quote bucket. Training on trimmed labels biases quotes toward the median."""
    bucket = floor(
        least(greatest(QUOTED_MINUTES, lit(0)), lit(rules.max_minutes))
    ).cast("int")
    return outcomes.groupBy("deployment", bucket.alias("quote_bucket")).agg(
        count("*").alias("row_count"),
        avg(QUOTED_MINUTES).alias("mean_quoted"),
        avg(TARGET).alias("mean_actual"),
        median(TARGET).alias("median_actual"),
        count_if(col(TARGET) > col(QUOTED_MINUTES)).alias("overrun_rows"),
    )


def compare_deployments(
    outcomes: DataFrame, incumbent: str = "prod", challenger: str = "beta"
) -> DataFrame:
    """Compare two deployments' errors per local date on the deliveries that both quoted."""
    deployment_filters = {
        name: col("deployment") == name for name in (incumbent, challenger)
    }
    pair_count = col("pairs")
    incumbent_error = col("incumbent_error")
    challenger_error = col("challenger_error")
    # Deliveries with the same item and completion time share quotes, so group them and weight by pair count.
    return (
        outcomes.filter(col("deployment").isin(incumbent, challenger))
        .groupBy("item_id", "completed_at", TARGET)
        .agg(
            least(
                *(count_if(condition) for condition in deployment_filters.values())
            ).alias("pairs"),
            F.max(
                when(deployment_filters[incumbent], absolute_error(QUOTED_MINUTES))
            ).alias("incumbent_error"),
            F.max(
                when(deployment_filters[challenger], absolute_error(QUOTED_MINUTES))
            ).alias("challenger_error"),
        )
        .filter(pair_count > 0)
        .groupBy(local_date(col("completed_at")).alias("local_date"))
        .agg(
            F.sum(pair_count).alias("pair_count"),
            (F.sum(pair_count * incumbent_error) / F.sum(pair_count)).alias(
                f"{incumbent}_mae"
            ),
            (F.sum(pair_count * challenger_error) / F.sum(pair_count)).alias(
                f"{challenger}_mae"
            ),
            F.sum(
                when(incumbent_error < challenger_error, pair_count).otherwise(0)
            ).alias(f"{incumbent}_wins"),
            F.sum(
                when(challenger_error < incumbent_error, pair_count).otherwise(0)
            ).alias(f"{challenger}_wins"),
        )
    )


def compute_feature_skew(outcomes: DataFrame) -> DataFrame:
    """Compute row counts and MAE by which request-time features (area, weekday, hour) differ from the actual values."""
    mismatch_flags = [
        (~col(feature).eqNullSafe(col(expected_column))).alias(f"{feature}_differs")
        for feature, expected_column in EXPECTED_FEATURE_COLUMNS.items()
    ]
    return outcomes.groupBy("deployment", *mismatch_flags).agg(
        count("*").alias("row_count"), avg(absolute_error(QUOTED_MINUTES)).alias("mae")
    )

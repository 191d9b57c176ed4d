"""Permutation feature importance for the service-time model."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, greatest, inline, lit, sqrt, struct

from doorstep.functions.metrics import (
    rmse,
    squared_error,
    weighted_count,
    weighted_mean,
)
from doorstep.model.bundle import PREDICTION, ModelBundle
from doorstep.settings import CATEGORICAL_FEATURES, TARGET
from doorstep.sources.tables import create_small_df


def permutation_importance(bundle: ModelBundle, counts_df: DataFrame) -> DataFrame:
    """Compute the expected error when each feature is permuted across the rows aggregated in `counts_df`.

    No permutations are sampled. Each cell is scored with every value of the feature, weighted by the value's
    frequency, which gives the exact mean over all permutations. `mean_minutes` is looked up for the new value.
    """
    row_count, base_rmse = (
        bundle.predict_each(counts_df).agg(weighted_count(), rmse(PREDICTION)).first()
    )
    permuted_df = reduce(
        DataFrame.unionByName,
        (_shuffled_cells(counts_df, feature) for feature in CATEGORICAL_FEATURES),
    )
    expected_error = sqrt(weighted_mean(col("variance") + squared_error(PREDICTION)))
    errors = (
        bundle.predict_each(permuted_df)
        .groupBy("feature")
        .agg(expected_error.alias("rmse"))
        .collect()
    )
    ranked_rows = [
        (row.feature, row_count, base_rmse, row.rmse, rank)
        for rank, row in enumerate(
            sorted(errors, key=lambda row: (-row.rmse, row.feature)), start=1
        )
    ]
    schema = "feature string, test_rows bigint, base_rmse double, shuffled_rmse double, importance_rank int"
    return create_small_df(counts_df.sparkSession, ranked_rows, schema)


def _shuffled_cells(counts_df: DataFrame, feature: str) -> DataFrame:
    """Compute label mean and variance by the other two features, and pair each cell with every value of `feature`."""
    label = col(TARGET)
    mean = weighted_mean(label)
    cell_stats_df = counts_df.groupBy(
        *(name for name in CATEGORICAL_FEATURES if name != feature)
    ).agg(
        weighted_count().alias("cell_rows"),
        mean.alias(TARGET),
        greatest(weighted_mean(label * label) - mean * mean, lit(0.0)).alias(
            "variance"
        ),
    )
    value_counts_df = counts_df.groupBy(feature).agg(
        weighted_count().alias("value_rows")
    )

    # The side without `area` has at most one row per hour of the week, so it fits in a single array.
    by_area_df, by_time_df = (
        (value_counts_df, cell_stats_df)
        if feature == "area"
        else (cell_stats_df, value_counts_df)
    )
    times = by_time_df.agg(collect_list(struct(*by_time_df.columns))).scalar()
    return (
        by_area_df.withColumn("times", times)
        .select("*", inline("times"))
        .select(
            lit(feature).alias("feature"),
            *CATEGORICAL_FEATURES,
            TARGET,
            "variance",
            (col("cell_rows").cast("double") * col("value_rows")).alias("row_count"),
        )
    )

"""Reports on how cleaning, trimming and splitting affect an extract."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    inline,
    lit,
    percentile_approx,
    struct,
)

from doorstep.operators.cleaning import CleanedExtract
from doorstep.operators.quantiles import QUARTILE_NAMES
from doorstep.settings import TARGET
from doorstep.sources.tables import create_small_df

CLEANING_STEPS = ("drop_incomplete", "valid_ranges", "middle_quartiles")


def build_cleaning_funnel(cleaned: CleanedExtract) -> DataFrame:
    """Return the row counts before and after each cleaning step."""
    counts = (
        cleaned.raw_count,
        cleaned.filled_count,
        cleaned.valid_count,
        cleaned.trimmed.count(),
    )
    steps = [
        (index + 1, CLEANING_STEPS[index], *step_counts)
        for index, step_counts in enumerate(pairwise(counts))
    ]
    schema = "step_no int, step string, rows_before bigint, rows_after bigint"
    return create_small_df(cleaned.valid.sparkSession, steps, schema)


def summarize_quartiles(cleaned: CleanedExtract) -> DataFrame:
    """Return each quartile's upper bound and label statistics. Ties can leave a quartile empty."""
    upper_bounds = list(zip(QUARTILE_NAMES, (*cleaned.quartiles, None)))
    quartiles = create_small_df(
        cleaned.valid.sparkSession,
        upper_bounds,
        "target_quartile string, upper_cut double",
    )
    label_stats = cleaned.labelled.groupBy("target_quartile").agg(
        count("*").alias("row_count"),
        F.min(TARGET).alias("min_minutes"),
        F.max(TARGET).alias("max_minutes"),
        avg(TARGET).alias("mean_minutes"),
    )
    return quartiles.join(label_stats, "target_quartile", "left").fillna(
        0, ["row_count"]
    )


def estimate_quartiles(valid_df: DataFrame, rank_error: float = 0.0001) -> DataFrame:
    """Estimate the three quartile boundaries in a single pass, without materializing any data."""
    percents = (25, 50, 75)
    approx_quartiles = percentile_approx(
        TARGET, [percent / 100 for percent in percents], round(1 / rank_error)
    )
    quartile_structs = [
        struct(lit(percent).alias("percent"), col("cuts")[index].alias("cut_minutes"))
        for index, percent in enumerate(percents)
    ]
    summary = valid_df.agg(
        count("*").alias("row_count"), approx_quartiles.alias("cuts")
    )
    return summary.select("row_count", inline(array(*quartile_structs))).select(
        "percent", "row_count", "cut_minutes"
    )


def summarize_splits(df: DataFrame) -> DataFrame:
    """Return each split's row count, position and time ranges, area count and mean label."""
    return df.groupBy("split").agg(
        count("*").alias("row_count"),
        F.min("position").alias("first_position"),
        F.max("position").alias("last_position"),
        F.min("completed_at").alias("min_ts"),
        F.max("completed_at").alias("max_ts"),
        count_distinct("area").alias("area_count"),
        avg(TARGET).alias("mean_minutes"),
    )

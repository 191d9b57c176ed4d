"""Service time reports by area, sector, hour, day, driver and daily volume.

Valid labels are whole minutes within a small range, so exact percentiles and distributions are
computed from value counts without sorting the rows of a group.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    percentile,
    percentile_approx,
    row_number,
    stddev_samp,
    try_divide,
    unix_date,
    when,
)

from doorstep.functions.clock import timestamp_literal, local_date
from doorstep.functions.deliveries import has_valid_service_minutes
from doorstep.functions.metrics import weighted_count, weighted_mean
from doorstep.operators.extract import TIE_BREAKS, label_completions, normal_volume_days
from doorstep.operators.gaps import filter_valid_completions
from doorstep.operators.rows import tally
from doorstep.settings import DEFAULT_RULES, TARGET, TrainingDataRules
from doorstep.sources.scratch import MaterializedTable, materialize_lookup, materialize


def profile_service_times(
    extract: DataFrame, rules: TrainingDataRules = DEFAULT_RULES
) -> DataFrame:
    """Compute summary statistics of untrimmed service minutes per area, weekday and hour."""
    minutes = col(TARGET)
    quantiles = percentile(minutes, [0.5, 0.9])
    return (
        filter_valid_completions(extract, rules)
        .groupBy("area", "weekday", "hour")
        .agg(
            count("*").alias("row_count"),
            count_distinct("route_id").alias("route_count"),
            avg(minutes).alias("mean_minutes"),
            stddev_samp(minutes).alias("stddev_minutes"),
            quantiles[0].alias("median_minutes"),
            quantiles[1].alias("p90_minutes"),
        )
    )


def compute_trim_bias(
    extract: DataFrame, rules: TrainingDataRules = DEFAULT_RULES
) -> DataFrame:
    """Measure how trimming to the global interquartile range changes each area's row count and mean."""
    counts = materialize(
        tally(filter_valid_completions(extract, rules), "area", TARGET)
    )
    minutes = col(TARGET)
    iqr_bounds = counts.agg(
        percentile(minutes, [0.25, 0.75], col("row_count"))
    ).scalar()
    below_iqr = minutes <= col("cuts")[0]
    above_iqr = minutes > col("cuts")[1]
    return (
        counts.withColumn("cuts", iqr_bounds)
        .groupBy("area")
        .agg(
            weighted_count(below_iqr).alias("below_rows"),
            weighted_count(~below_iqr & ~above_iqr).alias("kept_rows"),
            weighted_count(above_iqr).alias("above_rows"),
            weighted_mean(minutes).alias("mean_all"),
            weighted_mean(when(~below_iqr & ~above_iqr, minutes)).alias("mean_kept"),
        )
    )


def compute_drift(
    extract: DataFrame, recent_from: datetime, rules: TrainingDataRules = DEFAULT_RULES
) -> DataFrame:
    """Compare each area's service minutes before and since `recent_from` using the Kolmogorov-Smirnov `distance`."""
    is_recent = col("completed_at") >= timestamp_literal(recent_from)
    counts = (
        filter_valid_completions(extract, rules)
        .groupBy("area", TARGET)
        .agg(count_if(~is_recent).alias("earlier"), count_if(is_recent).alias("recent"))
    )
    area_window = Window.partitionBy("area")
    periods = ("earlier", "recent")
    cdfs = [
        try_divide(
            F.sum(period).over(area_window.orderBy(TARGET)),
            F.sum(period).over(area_window),
        )
        for period in periods
    ]
    return (
        counts.withColumn("distance", F.abs(cdfs[0] - cdfs[1]))
        .groupBy("area")
        .agg(
            *(F.sum(period).alias(f"{period}_rows") for period in periods),
            *(
                try_divide(F.sum(col(period) * col(TARGET)), F.sum(period)).alias(
                    f"{period}_mean"
                )
                for period in periods
            ),
            F.max("distance").alias("distance"),
        )
    )


def compute_pace_by_volume(
    items: DataFrame, as_of: datetime, rules: TrainingDataRules = DEFAULT_RULES
) -> DataFrame:
    """Compute mean service minutes by driver daily volume. The volume filter is disabled so its bounds can be checked."""
    all_volume_rules = replace(rules, min_daily_volume=1, max_daily_volume=None)
    driver_volumes = MaterializedTable.store(
        normal_volume_days(items, as_of, all_volume_rules)
    )
    tie_break_columns = (*TIE_BREAKS, "driver_id", "box_assigned_at")
    pace_stats = (
        label_completions(
            items, driver_volumes, as_of, all_volume_rules, tie_break_columns
        )
        .filter(has_valid_service_minutes(rules))
        .groupBy("daily_volume")
        .agg(count("*").alias("row_count"), avg(TARGET).alias("mean_minutes"))
    )
    driver_day_counts = driver_volumes.rows.groupBy("daily_volume").agg(
        count("*").alias("driver_days")
    )
    return driver_day_counts.join(pace_stats, "daily_volume", "left").fillna(
        0, ["row_count"]
    )


def find_slowest_sectors(
    gaps: DataFrame,
    top_n: int = 3,
    min_rows: int = 10,
    rules: TrainingDataRules = DEFAULT_RULES,
) -> DataFrame:
    """Return each area's `top_n` slowest sectors with at least `min_rows` rows, along with the overall area mean."""
    sector_totals = materialize(_aggregate_minutes(gaps, rules, "area", "sector_code"))
    area_means = sector_totals.groupBy("area").agg(
        (F.sum("minutes") / F.sum("row_count")).alias("area_mean")
    )
    rank_window = Window.partitionBy("area").orderBy(desc("sector_mean"), "sector_code")
    return (
        sector_totals.filter(col("row_count") >= min_rows)
        .withColumn("sector_mean", col("minutes") / col("row_count"))
        .withColumn("sector_rank", row_number().over(rank_window))
        .filter(col("sector_rank") <= top_n)
        .join(area_means, "area")
        .select(
            "area",
            "sector_rank",
            "sector_code",
            "row_count",
            "sector_mean",
            "area_mean",
        )
    )


def compute_driver_pace(
    gaps: DataFrame, rules: TrainingDataRules = DEFAULT_RULES
) -> DataFrame:
    """Compute each driver's ratio of actual to expected minutes for the areas and hours worked. Above 1 is slower."""
    completion_date = local_date(col("completed_at")).alias("local_date")
    driver_totals = materialize(
        _aggregate_minutes(gaps, rules, "driver_id", completion_date, "area", "hour")
    )
    area_hour_means = materialize_lookup(
        driver_totals.groupBy("area", "hour").agg(
            (F.sum("minutes") / F.sum("row_count")).alias("usual")
        )
    )
    return (
        driver_totals.filter(col("driver_id").isNotNull())
        .join(area_hour_means, ["area", "hour"])
        .groupBy("driver_id")
        .agg(
            weighted_count().alias("row_count"),
            count_distinct("local_date").alias("active_days"),
            F.sum("minutes").alias("actual_minutes"),
            F.sum(col("usual") * col("row_count")).alias("expected_minutes"),
        )
        .withColumn("pace_index", col("actual_minutes") / col("expected_minutes"))
    )


def compute_daily_trend(
    gaps: DataFrame, rules: TrainingDataRules = DEFAULT_RULES
) -> DataFrame:
    """Compute mean service minutes per area and local date, with trailing means over 7 and 28 calendar days."""
    daily_totals = _aggregate_minutes(
        gaps, rules, "area", local_date(col("completed_at")).alias("local_date")
    )

    def trailing_mean(window_days: int) -> Column:
        window = (
            Window.partitionBy("area")
            .orderBy(unix_date("local_date"))
            .rangeBetween(1 - window_days, 0)
        )
        return (F.sum("minutes").over(window) / F.sum("row_count").over(window)).alias(
            f"mean_{window_days}d"
        )

    day_mean = (col("minutes") / col("row_count")).alias("day_mean")
    return daily_totals.select(
        "area", "local_date", "row_count", day_mean, trailing_mean(7), trailing_mean(28)
    )


def estimate_gap_percentiles(gaps: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Compute approximate percentiles of the seconds between completions per area and hour, including breaks."""
    percents = (50, 90, 99)
    approx_percentiles = percentile_approx(
        "gap_seconds", [percent / 100 for percent in percents], round(1 / rank_error)
    )
    estimates = [
        approx_percentiles[index].cast("double").alias(f"p{percent}_seconds")
        for index, percent in enumerate(percents)
    ]
    non_null_gaps = gaps.dropna(subset=["area", "gap_seconds"])
    return non_null_gaps.groupBy("area", "hour").agg(
        count("*").alias("row_count"), *estimates
    )


def _aggregate_minutes(
    gaps: DataFrame, rules: TrainingDataRules, *group_keys: Column | str
) -> DataFrame:
    return (
        filter_valid_completions(gaps, rules)
        .groupBy(*group_keys)
        .agg(count("*").alias("row_count"), F.sum(TARGET).alias("minutes"))
    )

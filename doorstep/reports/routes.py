"""Reports on routes, stops and driver handovers."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    median,
    when,
)

from doorstep.functions.clock import whole_minutes_between, whole_seconds_between
from doorstep.functions.deliveries import area_of, has_valid_service_minutes
from doorstep.operators.gaps import completions, filter_valid_completions, with_gaps
from doorstep.operators.ordering import order_and_slice
from doorstep.operators.spells import sessionize
from doorstep.settings import DEFAULT_RULES, TARGET, TrainingDataRules


def summarize_routes(
    items: DataFrame, rules: TrainingDataRules = DEFAULT_RULES
) -> DataFrame:
    """Summarize each route's volume, driver count, time range and service minutes.

    The exact median needs little memory even for large routes, since valid gaps have low cardinality.
    """
    route_items = items.filter(col("route_id").isNotNull())
    volume_stats = route_items.groupBy("route_id").agg(
        count("*").alias("row_count"),
        count("delivery_failed_at").alias("failed_rows"),
        count_distinct("driver_id").alias("driver_count"),
    )
    minutes = col(TARGET)
    pace_stats = (
        with_gaps(
            completions(route_items).select("route_id", "completed_at"), tie_breaks=[]
        )
        .groupBy("route_id")
        .agg(
            count("*").alias("completed_rows"),
            F.min("completed_at").alias("first_at"),
            F.max("completed_at").alias("last_at"),
            count_if(minutes == 0).alias("zero_gaps"),
            count_if(minutes > rules.max_minutes).alias("long_gaps"),
            median(when(has_valid_service_minutes(rules), minutes)).alias(
                "median_minutes"
            ),
        )
    )
    return volume_stats.join(pace_stats, "route_id", "left").fillna(
        0, ["completed_rows", "zero_gaps", "long_gaps"]
    )


def group_completions_into_stops(
    items: DataFrame, session_gap: timedelta = timedelta(seconds=60)
) -> DataFrame:
    """Sessionize completions less than `session_gap` apart into stops per route, with durations in seconds."""
    stops = sessionize(
        completions(items.filter(col("route_id").isNotNull())), "route_id", session_gap
    )
    return stops.select(
        "route_id",
        col("spell_no").alias("stop_no"),
        "item_count",
        "first_at",
        "last_at",
        whole_seconds_between(col("previous_last_at"), col("last_at")).alias(
            "stop_seconds"
        ),
    )


def summarize_handovers(
    items: DataFrame, rules: TrainingDataRules = DEFAULT_RULES
) -> DataFrame:
    """Summarize valid gaps per area, split by whether the previous completion had the same driver.

    Gaps are computed per route. When drivers share a route, a gap can span two drivers' deliveries
    and is then a poor measure of service time, but it is still included in the training data.
    """
    completed_df = completions(items).select(
        "route_id", "completed_at", "item_id", "driver_id", "sector_code"
    )
    ordered = order_and_slice(
        completed_df,
        ["route_id"],
        ["completed_at", "item_id", "driver_id"],
        ["sector_code"],
    )
    gaps = ordered.with_previous(
        previous_at="completed_at", previous_driver="driver_id"
    ).rows.withColumns(
        {
            "area": area_of(),
            TARGET: whole_minutes_between(col("previous_at"), col("completed_at")),
        }
    )
    is_same_driver = col("driver_id") == col("previous_driver")
    return (
        filter_valid_completions(gaps, rules)
        .groupBy("area")
        .agg(
            count("*").alias("row_count"),
            count_if(is_same_driver).alias("own_rows"),
            count_if(~is_same_driver).alias("handover_rows"),
            avg(when(is_same_driver, col(TARGET))).alias("own_minutes"),
            avg(when(~is_same_driver, col(TARGET))).alias("handover_minutes"),
        )
    )

"""Estimated arrival times along planned routes, based on travel time and service minutes per item."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, greatest, lit

from doorstep.operators.ordering import order_and_slice
from doorstep.sources.scratch import materialize

# Decimal sums are exact, so a running total never decreases at a slice boundary on a long route.
_MINUTES_DECIMAL_TYPE = "decimal(27, 15)"
_MAX_POSITION = 2**63 - 1


def route_arrivals(stops_df: DataFrame, minutes_per_item_col: str) -> DataFrame:
    """Compute each stop's arrival and finish time, in minutes after the route's earliest departure.

    `minutes_per_item_col` names a column of `stops_df`, such as the average or predicted minutes.
    Stops without a sequence number sort last. Null or negative travel time counts as 0, a null
    item count as 1 and a negative item count as 0.
    """
    item_count = greatest(coalesce("item_count", lit(1)), lit(0))
    legs_df = materialize(
        stops_df.filter(col("route_id").isNotNull()).select(
            "stop_id",
            "route_id",
            "departs_at",
            coalesce(col("stop_seq").cast("bigint"), lit(_MAX_POSITION)).alias("place"),
            greatest("travel_seconds", lit(0)).alias("travel_seconds"),
            (col(minutes_per_item_col) * item_count).alias("stop_minutes"),
        )
    )
    # Use a separate column so the expensive cast runs once and the minimum and the sums share one window.
    legs_df = legs_df.withColumn(
        "own_service", col("stop_minutes").cast(_MINUTES_DECIMAL_TYPE)
    )
    ordered = order_and_slice(
        legs_df, ["route_id"], ["place"], ["stop_id"]
    ).with_minimum("route_departs_at", col("departs_at"))
    stop_service = col("own_service")
    totals_df = ordered.with_running_sums(
        stop_no=lit(1), travelled=col("travel_seconds"), served=stop_service
    ).rows
    cumulative_travel = col("travelled") / 60
    cumulative_service = col("served").cast("decimal(37, 15)")
    return totals_df.select(
        "stop_id",
        "route_id",
        col("stop_no").cast("int"),
        "route_departs_at",
        "stop_minutes",
        (cumulative_travel + (cumulative_service - stop_service).cast("double")).alias(
            "arrival_minutes"
        ),
        (cumulative_travel + cumulative_service.cast("double")).alias("finish_minutes"),
    )

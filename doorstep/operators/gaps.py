"""Time gaps between consecutive completions on a route, used as the label throughout the pipeline."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from doorstep.functions.clock import (
    timestamp_literal,
    interval_literal,
    local_hour,
    local_weekday,
    whole_minutes_between,
    whole_seconds_between,
)
from doorstep.functions.deliveries import (
    area_of,
    has_valid_service_minutes,
    is_delivered,
)
from doorstep.operators.ordering import draw_sample, order_and_slice
from doorstep.settings import DEFAULT_RULES, TrainingDataRules


def completions(items_df: DataFrame) -> DataFrame:
    """Return the delivered items, with their completion time renamed to `completed_at`."""
    return items_df.filter(is_delivered()).withColumnRenamed(
        "delivery_completed_at", "completed_at"
    )


def timed_completions(items_df: DataFrame) -> DataFrame:
    """Return the `completions` with their area and their local weekday and hour."""
    completed_at = col("completed_at")
    time_features = {
        "weekday": local_weekday(completed_at),
        "hour": local_hour(completed_at),
    }
    return completions(items_df).withColumns({"area": area_of(), **time_features})


def with_gaps(
    completions_df: DataFrame,
    tie_breaks: Sequence[str],
    *,
    sample: DataFrame | None = None,
) -> DataFrame:
    """Add each completion's local weekday and hour, the route's previous completion time and the gap since then.

    Completions with a null route are treated as one route. `tie_breaks` orders completions with equal
    timestamps: the first gets the gap and the others 0. `sample` is passed to `order_and_slice`.
    """
    ordered = order_and_slice(
        completions_df, ["route_id"], ["completed_at"], tie_breaks, sample=sample
    )
    previous_at = col("previous_at")
    completed_at = col("completed_at")
    return ordered.with_previous(previous_at="completed_at").rows.withColumns(
        {
            "weekday": local_weekday(completed_at),
            "hour": local_hour(completed_at),
            "gap_seconds": whole_seconds_between(previous_at, completed_at),
            "service_minutes": whole_minutes_between(previous_at, completed_at),
        }
    )


def route_gaps(items_df: DataFrame) -> DataFrame:
    """Return every completion in the full history, with the gap since the previous completion on its route."""
    passthrough_cols = ["item_id", "driver_id", "route_id", "sector_code"]
    completions_df = completions(items_df).select(*passthrough_cols, "completed_at")
    sample_df = completions(draw_sample(items_df))
    return with_gaps(
        completions_df, ["item_id", "driver_id", "sector_code"], sample=sample_df
    ).select(
        *passthrough_cols,
        area_of().alias("area"),
        "completed_at",
        "weekday",
        "hour",
        "previous_at",
        "gap_seconds",
        "service_minutes",
    )


def service_gaps(
    items_df: DataFrame, start: datetime, rules: TrainingDataRules = DEFAULT_RULES
) -> DataFrame:
    """Return the `route_gaps` ending at or after `start` that are a valid service time for one item.

    Valid gaps are shorter than `rules.shortest_break`, so older history is neither read nor sorted.
    """
    recent_df = items_df.filter(
        col("delivery_completed_at")
        >= timestamp_literal(start) - interval_literal(rules.shortest_break)
    )
    return route_gaps(recent_df).filter(
        (col("completed_at") >= timestamp_literal(start))
        & has_valid_service_minutes(rules)
    )


def filter_valid_completions(
    labelled_df: DataFrame, rules: TrainingDataRules = DEFAULT_RULES
) -> DataFrame:
    """Keep the labelled completions that have an area and a valid service time for one item."""
    return labelled_df.filter(
        col("area").isNotNull() & has_valid_service_minutes(rules)
    )

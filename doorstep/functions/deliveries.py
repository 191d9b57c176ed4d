"""Column expressions for deliveries: areas, time blocks, and filter predicates for items and labels."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, map_from_arrays, translate, try_element_at

from doorstep.functions.clock import timestamp_literal, local_date
from doorstep.settings import DEFAULT_RULES, HOUR_LABELS, TrainingDataRules

# Item status and route type values used by the business rules.
COMPLETE = "DELIVERY_COMPLETE"
FAILED = "DELIVERY_FAILED"
OPEN_STATUSES = ("ASSIGNED", "IN_DELIVERY")
EXCLUDED_ROUTE_TYPE = "EXCLUDED"


def area_of(sector_code: Column | str = "sector_code") -> Column:
    """Derive the area by removing ASCII digits from the sector code. An all-digit code gives an empty string."""
    return translate(sector_code, "0123456789", "")


def assign_date() -> Column:
    """Return the local date on which an item was assigned to its driver."""
    return local_date(col("box_assigned_at"))


def time_block(
    hour: Column | str = "hour", labels: Mapping[int, str] = HOUR_LABELS
) -> Column:
    """Map an hour to its time block label, or to null if it is outside the shift."""
    return try_element_at(
        map_from_arrays(lit(list(labels)), lit(list(labels.values()))), hour
    )


def is_marked_complete() -> Column:
    """Check whether an item is marked complete and has a completion timestamp."""
    return (col("status") == COMPLETE) & col("delivery_completed_at").isNotNull()


def is_delivered() -> Column:
    """Check whether an item is marked complete, with a completion timestamp and no failure timestamp."""
    return is_marked_complete() & col("delivery_failed_at").isNull()


def on_included_route() -> Column:
    """Check whether an item's route type is eligible for training. A null route type is not."""
    return col("route_type") != EXCLUDED_ROUTE_TYPE


def in_lookback(
    timestamp_column: str, as_of: datetime, rules: TrainingDataRules = DEFAULT_RULES
) -> Column:
    """Check whether a timestamp is in the lookback window of the run starting at `as_of`, with no upper bound."""
    return col(timestamp_column) >= timestamp_literal(rules.cutoff(as_of))


def in_volume_range(volume: Column, rules: TrainingDataRules = DEFAULT_RULES) -> Column:
    """Check whether a driver's daily item count is within the configured range."""
    meets_minimum = volume >= rules.min_daily_volume
    return (
        meets_minimum
        if rules.max_daily_volume is None
        else meets_minimum & (volume <= rules.max_daily_volume)
    )


def in_operating_hours(rules: TrainingDataRules = DEFAULT_RULES) -> Column:
    """Check whether `hour` exactly matches one of the operating hours."""
    return col("hour").isin(*rules.operating_hours)


def has_valid_service_minutes(rules: TrainingDataRules = DEFAULT_RULES) -> Column:
    """Check whether `service_minutes` is in the valid range, which excludes same-address deliveries and breaks."""
    return (col("service_minutes") > rules.min_minutes) & (
        col("service_minutes") <= rules.max_minutes
    )

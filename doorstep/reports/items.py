"""Data quality, coverage and filter attrition reports for the item table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_distinct,
    count_if,
    datediff,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    inline,
    lit,
    min_by,
    struct,
    try_divide,
    when,
)

from doorstep.functions.choices import first_failed_check
from doorstep.functions.clock import (
    timestamp_literal,
    local_hour,
    next_run_date,
    whole_seconds_between,
)
from doorstep.functions.deliveries import (
    COMPLETE,
    area_of,
    assign_date,
    in_lookback,
    in_volume_range,
    on_included_route,
    is_marked_complete,
)
from doorstep.functions.metrics import weighted_count
from doorstep.operators.changes import is_deletion
from doorstep.operators.extract import DRIVER_DAY_KEYS, driver_days
from doorstep.operators.rows import tally
from doorstep.settings import DEFAULT_RULES, TrainingDataRules
from doorstep.sources.scratch import MaterializedTable
from doorstep.sources.tables import DELIVERY_ITEMS

# HyperLogLog sketches with 2^14 buckets have a standard error below 1%.
_SKETCH_BITS = 14


def run_quality_checks(items: DataFrame, as_of: datetime) -> DataFrame:
    """Count the rows failing each data quality check. These would silently bias or shrink the training data."""
    completed_at = col("delivery_completed_at")
    is_complete = col("status") == COMPLETE
    row_checks = {
        "no_item": col("item_id").isNull(),
        "no_driver": col("driver_id").isNull(),
        "no_route": col("route_id").isNull(),
        "no_sector": col("sector_code").isNull(),
        "no_assignment": col("box_assigned_at").isNull(),
        "complete_without_time": is_complete & completed_at.isNull(),
        "complete_and_failed": is_complete & col("delivery_failed_at").isNotNull(),
        "completed_before_assigned": completed_at < col("box_assigned_at"),
        "completed_in_future": completed_at > timestamp_literal(as_of),
    }
    failure_counts = items.agg(
        F.count("*").alias("total_rows"),
        *(count_if(condition).alias(name) for name, condition in row_checks.items()),
    )
    duplicate_counts = (
        tally(items, *DELIVERY_ITEMS.columns)
        .groupBy("item_id")
        .agg(weighted_count().alias("row_count"), F.count("*").alias("variants"))
        .agg(
            weighted_count().alias("total_rows"),
            (weighted_count() - coalesce(F.sum("variants"), lit(0))).alias(
                "repeated_row"
            ),
            weighted_count(col("item_id").isNotNull() & (col("variants") > 1)).alias(
                "conflicting_item"
            ),
        )
    )
    row_results, item_results = (
        df.unpivot("total_rows", None, "check_name", "failing_rows")
        for df in (failure_counts, duplicate_counts)
    )
    return row_results.union(item_results).select(
        "check_name", "failing_rows", "total_rows"
    )


def compute_filter_attrition(
    items: DataFrame, as_of: datetime, rules: TrainingDataRules = DEFAULT_RULES
) -> DataFrame:
    """Count dropped rows by the first extract filter they fail, along with the rows extracted.

    Routes do not need sorting because only the hour of each route's first completion matters.
    """
    completed_at = col("delivery_completed_at")
    daily_volume = coalesce("daily_volume", lit(0))
    row_filters = {
        "not_complete": col("status") == COMPLETE,
        "no_completion_time": completed_at.isNotNull(),
        "failed": col("delivery_failed_at").isNull(),
        "route_type": on_included_route(),
        "too_old": in_lookback("delivery_completed_at", as_of, rules),
        "no_driver_day": col("driver_id").isNotNull()
        & col("box_assigned_at").isNotNull(),
    }
    volume_filters = {
        "low_volume": daily_volume >= rules.min_daily_volume,
        "high_volume": in_volume_range(daily_volume, rules),
    }
    driver_volumes = MaterializedTable.store(
        driver_days(items, as_of, rules).drop("in_band")
    )
    classified_df = (
        items.withColumns(
            {"outcome": first_failed_check(row_filters), "assign_date": assign_date()}
        )
        .join(driver_volumes.lookup, DRIVER_DAY_KEYS, "left")
        .withColumn("outcome", coalesce("outcome", first_failed_check(volume_filters)))
    )

    passes_filters = col("outcome").isNull()
    in_operating_hours = local_hour(completed_at).isin(*rules.operating_hours)
    group_counts = classified_df.groupBy(
        "outcome", when(passes_filters, col("route_id"))
    ).agg(
        F.count("*").alias("row_count"),
        (
            count_if(in_operating_hours)
            - min_by(in_operating_hours, completed_at).cast("int")
        ).alias("extracted"),
    )
    route_outcomes = {
        "first_on_route": lit(1),
        "outside_hours": col("row_count") - col("extracted") - 1,
        "extracted": col("extracted"),
    }
    totals = group_counts.agg(
        *(
            weighted_count(col("outcome") == name).alias(name)
            for name in (*row_filters, *volume_filters)
        ),
        *(
            coalesce(F.sum(when(passes_filters, count)), lit(0)).alias(name)
            for name, count in route_outcomes.items()
        ),
    )
    return totals.unpivot([], None, "outcome", "row_count")


def summarize_partitions(dated_items: DataFrame) -> DataFrame:
    """Summarize each `assign_date` partition of the stored item table."""
    return dated_items.groupBy("assign_date").agg(
        F.count("*").alias("row_count"),
        count_distinct("item_id").alias("distinct_items"),
        count_distinct("driver_id").alias("distinct_drivers"),
        count_distinct("route_id").alias("distinct_routes"),
        F.min("delivery_completed_at").alias("first_completed_at"),
        F.max("delivery_completed_at").alias("last_completed_at"),
    )


def summarize_late_completions(items: DataFrame, changes: DataFrame) -> DataFrame:
    """Count newly reported completions by the first daily run after their arrival and the number of runs missed."""
    completed_at = col("delivery_completed_at")
    changed_at = col("changed_at")
    is_complete_with_id = col("item_id").isNotNull() & is_marked_complete()
    new_completions = (
        changes.filter(is_complete_with_id & ~is_deletion())
        .groupBy("item_id")
        .agg(
            *(
                min_by(name, "change_id").alias(name)
                for name in ("delivery_completed_at", "changed_at")
            )
        )
        .join(
            items.filter(is_complete_with_id).select("item_id").distinct(),
            "item_id",
            "left_anti",
        )
    )
    runs_missed = greatest(
        datediff(next_run_date(changed_at), next_run_date(completed_at)), lit(0)
    )
    return new_completions.groupBy(
        next_run_date(changed_at).alias("run_date"), runs_missed.alias("runs_missed")
    ).agg(
        F.count("*").alias("item_count"),
        greatest(F.max(whole_seconds_between(completed_at, changed_at)), lit(0)).alias(
            "max_delay_seconds"
        ),
    )


def estimate_area_coverage(
    items: DataFrame, as_of: datetime, rules: TrainingDataRules = DEFAULT_RULES
) -> DataFrame:
    """Estimate distinct item, route and driver counts per area within the lookback window."""
    estimates = [
        _estimate_distinct_count(f"{entity}_id").alias(f"{entity}_estimate")
        for entity in ("item", "route", "driver")
    ]
    return (
        items.filter(
            col("sector_code").isNotNull()
            & in_lookback("delivery_completed_at", as_of, rules)
        )
        .groupBy(area_of().alias("area"))
        .agg(F.count("*").alias("row_count"), *estimates)
    )


def find_hot_keys(items: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find the routes, drivers and areas that each account for at least `min_share` of all rows.

    A frequent-items sketch returns at most 2 / `min_share` candidates per column, with no false
    negatives. A second scan counts only those candidates, so the long tail of keys is never shuffled.
    """
    keys_df = items.select(
        col("route_id").alias("route"),
        col("driver_id").alias("driver"),
        area_of().alias("area"),
    )
    candidates = zip(
        keys_df.columns, keys_df.stat.freqItems(keys_df.columns, min_share / 2).first()
    )
    key_structs = [
        struct(
            lit(column).alias("key_kind"),
            when(col(column).isin(values), col(column).cast("string")).alias(
                "key_value"
            ),
        )
        for column, values in candidates
    ]
    total_rows = items.count()
    return (
        tally(
            keys_df.select(inline(array(*key_structs))).dropna(),
            "key_kind",
            "key_value",
        )
        .filter(try_divide("row_count", lit(total_rows)) >= min_share)
        .withColumnRenamed("row_count", "estimated_rows")
        .withColumn("total_rows", lit(total_rows).cast("bigint"))
    )


def _estimate_distinct_count(column: str) -> Column:
    """Estimate the distinct count with HyperLogLog. The self-union makes the estimate independent of row order."""
    sketch = hll_sketch_agg(column, _SKETCH_BITS)
    return hll_sketch_estimate(hll_union(sketch, sketch))

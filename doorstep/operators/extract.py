"""The training extract: recent completions from normal-volume driver-days, labelled with service minutes."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    bit_get,
    bit_or,
    call_function,
    col,
    count,
    lit,
    shiftright,
    unix_date,
    when,
)

from doorstep.functions.clock import (
    timestamp_literal,
    local_hour,
    local_weekday,
    whole_minutes_between,
)
from doorstep.functions.deliveries import (
    area_of,
    assign_date,
    in_lookback,
    in_operating_hours,
    in_volume_range,
    on_included_route,
)
from doorstep.operators.gaps import completions, with_gaps
from doorstep.operators.ordering import draw_sample, order_and_slice
from doorstep.operators.rows import with_columns_evaluated_once
from doorstep.settings import DEFAULT_RULES, TARGET, TrainingDataRules
from doorstep.sources.scratch import MaterializedTable, materialize
from doorstep.sources.tables import Table

DRIVER_DAY_KEYS = ["driver_id", "assign_date"]
TIE_BREAKS = ("item_id", "area")

EXTRACT = Table(
    "training_extract",
    {
        "item_id": "bigint",
        "area": "string",
        "route_id": "bigint",
        "completed_at": "timestamp_ntz",
        "weekday": "int",
        "hour": "int",
        "service_minutes": "bigint",
    },
)


class DriverDayBitmaps(MaterializedTable):
    """Materialized driver-day keys, encoded as one bitmap per driver and 64-day `span` with a bit per day.

    Bitmaps fit under the broadcast limit at much larger scales than a row per day, which avoids shuffling the items.
    """


def training_extract(
    items_df: DataFrame, as_of: datetime, rules: TrainingDataRules = DEFAULT_RULES
) -> DataFrame:
    """Build the labelled training extract for a run starting at `as_of`."""
    volumes_df = _loads(
        items_df.filter(col("driver_id").isNotNull()), as_of, rules
    ).filter("in_band")
    observation = Observation()
    bitmaps = DriverDayBitmaps.store(
        _build_day_bitmaps(volumes_df)
        .observe(observation, F.sum("row_count").alias("rows"))
        .drop("row_count")
    )
    return label_completions(
        items_df, bitmaps, as_of, rules, at_most=observation.get["rows"] or 0
    ).select(*EXTRACT.columns)


def driver_days(
    items_df: DataFrame, as_of: datetime, rules: TrainingDataRules = DEFAULT_RULES
) -> DataFrame:
    """Count the items with a non-null ID, of any status, per driver and local day in the lookback window."""
    return _loads(items_df, as_of, rules).drop("row_count")


def normal_volume_days(
    items_df: DataFrame, as_of: datetime, rules: TrainingDataRules = DEFAULT_RULES
) -> DataFrame:
    """Return the driver-days with a non-null driver ID and a volume within the configured range."""
    return (
        driver_days(items_df.filter(col("driver_id").isNotNull()), as_of, rules)
        .filter("in_band")
        .drop("in_band")
    )


def candidate_completions(
    items_df: DataFrame, as_of: datetime, rules: TrainingDataRules = DEFAULT_RULES
) -> DataFrame:
    """Return the completions on included routes in the lookback window, with their area and assignment date."""
    return (
        completions(items_df)
        .filter(on_included_route() & in_lookback("completed_at", as_of, rules))
        .withColumns({"area": area_of(), "assign_date": assign_date()})
    )


def join_driver_days(df: DataFrame, days_table: MaterializedTable) -> DataFrame:
    """Keep the rows that match a driver-day in `days_table`, adding that day's columns, if any."""
    return (
        _filter_by_day_bitmaps(df, days_table)
        if isinstance(days_table, DriverDayBitmaps)
        else df.join(days_table.lookup, DRIVER_DAY_KEYS)
    )


def gaps_for_driver_days(
    items_df: DataFrame,
    days_table: MaterializedTable,
    as_of: datetime,
    rules: TrainingDataRules = DEFAULT_RULES,
    tie_breaks: Sequence[str] = TIE_BREAKS,
    at_most: int | None = None,
) -> DataFrame:
    """Compute the gaps between the `candidate_completions` of the given driver-days, ignoring all other items.

    Pass `at_most`, a tight upper bound on the number of those completions, to avoid counting the items.
    """

    def filter_candidates(df: DataFrame) -> DataFrame:
        return join_driver_days(candidate_completions(df, as_of, rules), days_table)

    recent_df = items_df.filter(in_lookback("delivery_completed_at", as_of, rules))
    return with_gaps(
        filter_candidates(items_df),
        tie_breaks,
        sample=filter_candidates(draw_sample(recent_df, at_most)),
    )


def label_completions(
    items_df: DataFrame,
    days_table: MaterializedTable,
    as_of: datetime,
    rules: TrainingDataRules = DEFAULT_RULES,
    tie_breaks: Sequence[str] = TIE_BREAKS,
    at_most: int | None = None,
) -> DataFrame:
    """Return the `gaps_for_driver_days` rows that have a previous completion and end within operating hours.

    The hours filter runs last: a completion at 15:55 is dropped but still starts the gap of one at 16:02.
    """
    gaps_df = gaps_for_driver_days(
        items_df, days_table, as_of, rules, tie_breaks, at_most
    )
    return gaps_df.filter(col("previous_at").isNotNull() & in_operating_hours(rules))


def build_historical_extracts(
    items_df: DataFrame,
    run_starts: Sequence[datetime],
    rules: TrainingDataRules = DEFAULT_RULES,
) -> list[DataFrame]:
    """Build a point-in-time extract per past run, excluding items assigned or completed after its start.

    Consecutive runs share nearly all their rows, so the routes are sorted once for all of them.
    """

    def in_run_window(time_col: str, start: datetime) -> Column:
        return in_lookback(time_col, start, rules) & (
            col(time_col) <= timestamp_literal(start)
        )

    runs = {f"run_{index}": start for index, start in enumerate(run_starts)}
    assigned_df = items_df.filter(
        col("driver_id").isNotNull()
        & (col("box_assigned_at") <= timestamp_literal(max(run_starts)))
    )
    volumes = {
        run: count(when(in_run_window("box_assigned_at", start), col("item_id")))
        for run, start in runs.items()
    }
    days_table = MaterializedTable.store(
        assigned_df.filter(in_lookback("box_assigned_at", min(run_starts), rules))
        .groupBy("driver_id", assign_date().alias("assign_date"))
        .agg(
            *(
                in_volume_range(volume, rules).alias(run)
                for run, volume in volumes.items()
            )
        )
        .filter(array_contains(array(*runs), True))
    )

    run_filters = {
        run: col(run)
        & in_run_window("completed_at", start)
        & (col("box_assigned_at") <= timestamp_literal(start))
        for run, start in runs.items()
    }
    return label_subsets(
        join_driver_days(
            candidate_completions(assigned_df, min(run_starts), rules), days_table
        ),
        run_filters,
        rules,
    )


def label_subsets(
    completions_df: DataFrame,
    filters: Mapping[str, Column],
    rules: TrainingDataRules = DEFAULT_RULES,
) -> list[DataFrame]:
    """Build one extract per named filter over `candidate_completions`, using a single sort.

    Within each subset, a gap is measured from the previous row on the route that passes the same filter.
    """
    completed_at = col("completed_at")
    sort_cols = ["route_id", "completed_at", *TIE_BREAKS]
    flagged_df = materialize(
        completions_df.withColumns(filters).select(*sort_cols, *filters)
    )
    previous_exprs = {
        f"before_{name}": when(col(name), completed_at) for name in filters
    }
    label_exprs = {
        name: when(
            col(name), whole_minutes_between(col(f"before_{name}"), completed_at)
        )
        for name in filters
    }
    labelled_df = materialize(
        order_and_slice(flagged_df, sort_cols[:1], sort_cols[1:])
        .with_earlier_maxima(**previous_exprs)
        .rows.withColumns(
            {
                **label_exprs,
                "weekday": local_weekday(completed_at),
                "hour": local_hour(completed_at),
            }
        )
        .filter(in_operating_hours(rules))
        .drop(*previous_exprs)
    )
    return [
        labelled_df.dropna(subset=name)
        .withColumnRenamed(name, TARGET)
        .select(*EXTRACT.columns)
        for name in filters
    ]


def _build_day_bitmaps(volumes_df: DataFrame) -> DataFrame:
    span, bit = _span_and_bit(col("assign_date"))
    bitmap = bit_or(call_function("shiftleft", lit(1).cast("bigint"), bit)).alias(
        "marked"
    )
    return volumes_df.groupBy("driver_id", span.alias("span")).agg(
        bitmap, F.sum("row_count").alias("row_count")
    )


def _filter_by_day_bitmaps(df: DataFrame, bitmaps: DriverDayBitmaps) -> DataFrame:
    span, bit = _span_and_bit(col("_date"))
    join_conditions = [
        col("driver_id") == col("_driver_id"),
        span == col("span"),
        bit_get("marked", bit) == 1,
    ]
    dated_df = with_columns_evaluated_once(df, {"_date": col("assign_date")})
    return dated_df.join(
        bitmaps.lookup.withColumnRenamed("driver_id", "_driver_id"),
        join_conditions,
        "semi",
    ).drop("_date")


def _span_and_bit(date: Column) -> tuple[Column, Column]:
    epoch_day = unix_date(date)
    return shiftright(epoch_day, 6), epoch_day.bitwiseAND(63)


def _loads(items_df: DataFrame, as_of: datetime, rules: TrainingDataRules) -> DataFrame:
    return (
        items_df.filter(in_lookback("box_assigned_at", as_of, rules))
        .groupBy("driver_id", assign_date().alias("assign_date"))
        .agg(count("item_id").alias("daily_volume"), count("*").alias("row_count"))
        .withColumn("in_band", in_volume_range(col("daily_volume"), rules))
    )

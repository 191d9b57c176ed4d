"""Live tables of completed items. Late completions are placed in event-time order and update adjacent rows.

Spark's keyed state would hold a whole route or driver in one task. These jobs instead look up the
stored rows near the new ones and recompute only those.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    explode,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from doorstep.functions.clock import (
    epoch_day,
    epoch_day_range,
    fractional_minutes_between,
    interval_literal,
    whole_minutes_between,
)
from doorstep.operators.gaps import completions
from doorstep.operators.ordering import order_and_slice
from doorstep.operators.rows import (
    replicate_rows,
    join_null_safe,
    net,
    union_with_delta,
)
from doorstep.operators.spells import merge_sessions, build_partial_sessions
from doorstep.settings import DEFAULT_RULES, TARGET, TrainingDataRules
from doorstep.sources.commits import LogStructuredTable
from doorstep.sources.scratch import MaterializedTable, materialize
from doorstep.streaming.archive import DAY_COLUMN, DailyArchive
from doorstep.streaming.live_table import LiveTable


class RouteGaps(LiveTable):
    """Each completion with the previous completion time on its route and the gap in minutes.

    A batch writes an entry for each new completion and for each stored one that now follows a new
    one. `previous_at` can only increase as rows arrive, so merging keeps its maximum.
    """

    _KEYS = ("route_id", "completed_at", "item_id")
    _KEY_SCHEMA = "route_id bigint, completed_at timestamp_ntz, item_id bigint"

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        self._completions = DailyArchive(
            self.root / "completions", self._KEY_SCHEMA, "completed_at"
        )
        self._day_edges = LogStructuredTable(
            self.root / "day_edges",
            self._KEY_SCHEMA,
            _get_daily_boundary_completions,
            key="route_id",
        )

    @property
    def ledger(self) -> LogStructuredTable:
        return LogStructuredTable(
            self.root / "gaps",
            f"{self._KEY_SCHEMA}, copies bigint, previous_at timestamp_ntz",
            self._merge,
        )

    def prepare(self, items_df: DataFrame) -> DataFrame:
        return completions(items_df).select(*self._KEYS)

    def entries_for(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        new_completions_df = self._completions.append(batch_id, batch_df).select(
            *self._KEYS
        )
        new_boundaries_df = self._day_edges.append(
            batch_id, _get_daily_boundary_completions(new_completions_df)
        )
        neighbours_df = self._neighbours(new_boundaries_df, batch_id).withColumn(
            "is_new", lit(False)
        )
        combined_df = materialize(
            new_completions_df.withColumn("is_new", lit(True)).unionByName(
                neighbours_df
            )
        )
        ordered = order_and_slice(
            combined_df, ["route_id"], ["completed_at", "item_id", "is_new"]
        )
        is_duplicate = (col("previous_at") == col("completed_at")) & col(
            "previous_item"
        ).eqNullSafe(col("item_id"))
        return (
            ordered.with_previous(
                previous_at="completed_at",
                previous_item="item_id",
                follows_new="is_new",
            )
            .rows.filter(col("is_new") | col("follows_new"))
            .select(
                *self._KEYS,
                col("is_new").cast("bigint").alias("copies"),
                when(~is_duplicate, col("previous_at")).alias("previous_at"),
            )
        )

    def read(self) -> DataFrame:
        completed_at = col("completed_at")
        previous_at = when(col("copy_no") == 0, col("previous_at")).otherwise(
            completed_at
        )
        return replicate_rows(self.ledger.read(), "copies").select(
            "route_id",
            "item_id",
            "completed_at",
            previous_at.alias("previous_at"),
            whole_minutes_between(previous_at, completed_at).alias(TARGET),
        )

    def _merge(self, entries_df: DataFrame) -> DataFrame:
        return entries_df.groupBy(*self._KEYS).agg(
            F.sum("copies").alias("copies"), F.max("previous_at").alias("previous_at")
        )

    def _neighbours(self, new_boundaries_df: DataFrame, batch_id: int) -> DataFrame:
        """Return stored rows for the affected route-days, plus those routes' first and last rows of every day."""
        affected_keys = MaterializedTable.store(
            new_boundaries_df.select(
                "route_id", epoch_day(col("completed_at")).alias(DAY_COLUMN)
            ).distinct()
        )
        archived_df = self._completions.on_days_of(affected_keys.rows, before=batch_id)
        same_day_df = join_null_safe(
            archived_df, affected_keys.lookup, ["route_id", DAY_COLUMN], "left_semi"
        ).drop(DAY_COLUMN)
        boundaries_df = self._day_edges.entries_near(
            affected_keys.rows, before=batch_id
        )
        return same_day_df.unionByName(
            join_null_safe(
                boundaries_df, affected_keys.lookup, ["route_id"], "left_semi"
            )
        )


class DriverSessions(LiveTable):
    """Each driver's work sessions, separated by gaps too long to count as service time.

    A batch retracts the stored sessions within the session gap of its completions and adds the merged sessions.
    Sessions are indexed under every day they overlap (padded by the gap), so a batch reads only its own days.
    """

    _SESSION = ("driver_id", "first_at", "last_at", "item_count")

    def __init__(
        self, spark: SparkSession, path: str, rules: TrainingDataRules = DEFAULT_RULES
    ) -> None:
        super().__init__(spark, path)
        self._pause = rules.shortest_break

    @property
    def ledger(self) -> LogStructuredTable:
        schema = "driver_id bigint, first_at timestamp_ntz, last_at timestamp_ntz, item_count bigint, delta bigint"
        return LogStructuredTable(
            self.root / "sessions", f"{schema}, {DAY_COLUMN} int", net, key=DAY_COLUMN
        )

    def prepare(self, items_df: DataFrame) -> DataFrame:
        return completions(items_df).select("driver_id", "completed_at").dropna()

    def entries_for(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        new_sessions_df = materialize(
            build_partial_sessions(batch_df, "driver_id", self._pause)
        )
        affected_keys = MaterializedTable.store(
            new_sessions_df.select(
                "driver_id", _explode_session_days(timedelta(0))
            ).distinct()
        )
        entries_df = self.ledger.entries_near(affected_keys.rows, before=batch_id)
        existing_df = materialize(
            net(entries_df.join(affected_keys.lookup, ["driver_id", DAY_COLUMN]))
            .select(*self._SESSION)
            .distinct()
        )
        merged_df = merge_sessions(
            existing_df.unionByName(new_sessions_df), "driver_id", self._pause
        )
        return net(union_with_delta(added=merged_df, removed=existing_df)).select(
            "*", _explode_session_days(self._pause)
        )

    def read(self) -> DataFrame:
        minutes_per_item = try_divide(
            fractional_minutes_between(col("first_at"), col("last_at")),
            col("item_count") - 1,
        )
        start_day_entries_df = self.ledger.entries().filter(
            col(DAY_COLUMN) == epoch_day(col("first_at"))
        )
        return net(start_day_entries_df).select(
            *self._SESSION, minutes_per_item.alias("minutes_per_item")
        )


def _get_daily_boundary_completions(delivered: DataFrame) -> DataFrame:
    sort_key = struct("completed_at", "item_id")
    by_route_day = delivered.groupBy("route_id", epoch_day(col("completed_at")))
    boundaries_df = by_route_day.agg(
        array_distinct(array(F.min(sort_key), F.max(sort_key))).alias("edges")
    )
    return boundaries_df.select("route_id", inline("edges"))


def _explode_session_days(margin: timedelta) -> Column:
    start = col("first_at") - interval_literal(margin)
    end = col("last_at") + interval_literal(margin)
    return explode(epoch_day_range(start, end)).alias(DAY_COLUMN)

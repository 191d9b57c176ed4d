"""Gap-based sessionization of delivery completions into stops at one address or work sessions."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from doorstep.functions.clock import interval_literal
from doorstep.operators.ordering import order_and_slice


def sessionize(deliveries_df: DataFrame, key: str, gap: timedelta) -> DataFrame:
    """Group each key's completions into sessions, starting a new one after at least `gap` of inactivity.

    Returns one row per session: the key, a one-based `spell_no`, `first_at`, `last_at`, `item_count`,
    and `previous_last_at`, the end of the previous session.
    """
    ordered = order_and_slice(
        deliveries_df.select(key, "completed_at"), [key], ["completed_at"]
    )
    previous_at = col("previous_at")
    is_start = _is_session_start(col("completed_at"), previous_at, gap)
    numbered = ordered.with_previous(previous_at="completed_at").with_running_sums(
        spell_no=is_start.cast("bigint")
    )
    return numbered.rows.groupBy(key, "spell_no").agg(
        *_session_aggregates(),
        F.max(when(is_start, previous_at)).alias("previous_last_at"),
    )


def build_partial_sessions(
    deliveries_df: DataFrame, key: str, gap: timedelta
) -> DataFrame:
    """Pre-aggregate each key's completions in tumbling windows too short to contain a full `gap`.

    This needs no ordering and produces at most one row per key and window.
    """
    tumbling_window = F.window("completed_at", f"{gap // timedelta(seconds=1)} seconds")
    return (
        deliveries_df.groupBy(key, tumbling_window)
        .agg(*_session_aggregates())
        .drop("window")
    )


def merge_sessions(sessions_df: DataFrame, key: str, gap: timedelta) -> DataFrame:
    """Merge each key's sessions that overlap or are less than `gap` apart.

    The input comes from `build_partial_sessions` or earlier merges, so the time range bounds each window partition's size.
    """
    window = Window.partitionBy(key).orderBy("first_at")
    previous_end = F.max("last_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sessions_df.withColumn(
            "opens", _is_session_start(col("first_at"), previous_end, gap)
        )
        .withColumn("spell_no", count_if("opens").over(window))
        .groupBy(key, "spell_no")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("item_count").alias("item_count"),
        )
        .drop("spell_no")
    )


def _is_session_start(start: Column, previous_end: Column, gap: timedelta) -> Column:
    return previous_end.isNull() | (start >= previous_end + interval_literal(gap))


def _session_aggregates() -> list[Column]:
    completed_at = col("completed_at")
    return [
        F.min(completed_at).alias("first_at"),
        F.max(completed_at).alias("last_at"),
        count("*").alias("item_count"),
    ]

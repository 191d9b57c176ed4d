"""Tests for deriving the local date, weekday and hour from timestamp_ntz columns."""

from datetime import datetime, timedelta

from pyspark.sql.functions import col

from doorstep.functions.clock import local_date, local_hour, local_weekday
from doorstep.settings import UTC_OFFSET
from doorstep.sources.scratch import materialize
from doorstep.sources.tables import create_small_df
from tests.building import values


def test_local_date_parts_are_exact_without_interval_addition(strained_spark, capsys):
    days = [
        (1, 1, 1),
        (1582, 10, 9),
        (1969, 12, 31),
        (2024, 2, 28),
        (2024, 3, 10),
        (9999, 12, 30),
    ]
    hours = [datetime(*day, hour) for day in days for hour in range(24)]
    timestamps = [
        hour + timedelta(microseconds=offset)
        for hour in hours
        for offset in (0, 3_599_999_999)
    ]
    raw_df = create_small_df(
        strained_spark,
        [(None,), *((ts.isoformat(),) for ts in timestamps)],
        "at string",
    )
    ts_col = col("at")
    local_df = materialize(raw_df.select(ts_col.cast("timestamp_ntz"))).select(
        local_date(ts_col).cast("string").alias("day"),
        local_weekday(ts_col).alias("weekday"),
        local_hour(ts_col).alias("hour"),
    )
    local_times = [ts + UTC_OFFSET for ts in timestamps]
    assert values(local_df) == [
        (None, None, None),
        *((str(ts.date()), ts.weekday(), ts.hour) for ts in local_times),
    ]
    assert local_df.dtypes[1:] == [("weekday", "int"), ("hour", "int")]
    local_df.explain()
    assert "+ INTERVAL" not in capsys.readouterr().out


def test_local_date_parts_use_unix_timestamp_and_are_correct_around_epoch(
    strained_spark, capsys
):
    boundaries = [
        datetime(1969, 12, 31, 15),
        datetime(1970, 1, 1),
        datetime(1970, 1, 1, 15),
        datetime(2024, 11, 3, 1),
    ]
    timestamps = [
        ts + timedelta(microseconds=offset)
        for ts in boundaries
        for offset in (-1_000_000, -1, 0, 1)
    ]
    raw_df = create_small_df(
        strained_spark, [(ts.isoformat(),) for ts in timestamps], "at string"
    )
    ts_col = col("at")
    local_df = materialize(raw_df.select(ts_col.cast("timestamp_ntz"))).select(
        local_date(ts_col).cast("string").alias("day"),
        local_weekday(ts_col).alias("weekday"),
        local_hour(ts_col).alias("hour"),
    )
    local_times = [ts + UTC_OFFSET for ts in timestamps]
    assert values(local_df) == [
        (str(ts.date()), ts.weekday(), ts.hour) for ts in local_times
    ]
    local_df.explain()
    assert capsys.readouterr().out.count("unix_timestamp(") == 3

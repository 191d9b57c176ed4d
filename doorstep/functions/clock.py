"""Date and time helpers for timezone-naive UTC timestamps, independent of the session time zone."""

from __future__ import annotations

from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_add,
    date_from_unix_date,
    expr,
    lit,
    make_dt_interval,
    sequence,
    unix_date,
    unix_timestamp,
    when,
)

from doorstep.settings import LOCAL_ZONE, RUN_TIME, UTC_OFFSET

# Origin for counting local days and hours, which is cheaper per row than adding an interval to a timestamp.
_FIRST_MONDAY = date.min
_EPOCH = datetime(1970, 1, 1)


def as_utc(dt: datetime) -> datetime:
    """Convert `dt` to a naive UTC datetime. Naive input is assumed to be UTC already."""
    return dt.astimezone(timezone.utc).replace(tzinfo=None) if dt.tzinfo else dt


def as_local(dt: datetime) -> datetime:
    """Convert `dt` to the service's local time zone."""
    return as_utc(dt).replace(tzinfo=timezone.utc).astimezone(LOCAL_ZONE)


def date_range(start_date: date, end_date: date) -> list[date]:
    """Return all dates from `start_date` to `end_date`, inclusive."""
    if end_date < start_date:
        raise ValueError(
            f"The range of days ends before it begins: {start_date} to {end_date}"
        )
    return [
        start_date + timedelta(days=offset)
        for offset in range((end_date - start_date).days + 1)
    ]


def run_start(run_date: date) -> datetime:
    """Return the start time of the daily run for a UTC date."""
    return datetime.combine(run_date, RUN_TIME)


def version_of(as_of: datetime) -> str:
    """Return a run's version: its local start time, formatted to sort chronologically."""
    return as_local(as_of).strftime("%Y%m%dT%H%M%S")


def timestamp_literal(dt: datetime) -> Column:
    """Return a TIMESTAMP_NTZ literal suitable for predicate pushdown to Parquet and JDBC scans."""
    return lit(as_utc(dt).isoformat(sep=" ")).cast("timestamp_ntz")


def interval_literal(duration: timedelta) -> Column:
    """Return an interval literal with microsecond precision."""
    return expr(f"INTERVAL {duration // timedelta(microseconds=1)} MICROSECONDS")


def local_time(utc: Column) -> Column:
    """Convert a UTC timestamp to local wall-clock time."""
    return utc + interval_literal(UTC_OFFSET)


def local_date(utc: Column) -> Column:
    """Return the local calendar date."""
    return date_from_unix_date(_local_days(utc) + (_FIRST_MONDAY - _EPOCH.date()).days)


def local_weekday(utc: Column) -> Column:
    """Return the local weekday (Monday = 0). It rolls over at midnight, in the middle of a shift."""
    return _local_days(utc) % 7


def local_hour(utc: Column) -> Column:
    """Return the local hour, 0 to 23."""
    return (_local_units(utc, timedelta(hours=1)) % 24).cast("int")


def local_hour_start(utc: Column) -> Column:
    """Return the local wall-clock time truncated to the hour."""
    return local_date(utc).cast("timestamp_ntz") + make_dt_interval(
        hours=local_hour(utc)
    )


def epoch_day(utc: Column) -> Column:
    """Return UTC days since the Unix epoch, for use as a time-bucket join key."""
    return unix_date(utc.cast("date"))


def epoch_day_range(start: Column, end: Column) -> Column:
    """Return an array of every `epoch_day` from `start` to a later `end`, inclusive."""
    return sequence(epoch_day(start), epoch_day(end))


def last_run_date(utc: Column) -> Column:
    """Return the date of the latest daily run starting at or before the timestamp."""
    return (
        utc - interval_literal(timedelta(hours=RUN_TIME.hour, minutes=RUN_TIME.minute))
    ).cast("date")


def next_run_date(utc: Column) -> Column:
    """Return the date of the first daily run starting at or after the timestamp."""
    return date_add(last_run_date(utc - interval_literal(timedelta(microseconds=1))), 1)


def whole_seconds_between(start: Column, end: Column) -> Column:
    """Return the number of whole seconds from `start` to `end`."""
    return _whole_units_between(start, end, timedelta(seconds=1))


def whole_minutes_between(start: Column, end: Column) -> Column:
    """Return the number of whole minutes from `start` to `end`; 59 seconds truncates to 0."""
    return _whole_units_between(start, end, timedelta(minutes=1))


def fractional_minutes_between(start: Column, end: Column) -> Column:
    """Return the minutes from `start` to `end`, including the fractional part."""
    return _whole_units_between(start, end, timedelta(microseconds=1)) / 60e6


def _local_days(utc: Column) -> Column:
    return _local_units(utc, timedelta(days=1)).cast("int")


def _local_units(utc: Column, unit: timedelta) -> Column:
    """Return the number of whole local days or hours since `_FIRST_MONDAY`.

    Timestamp subtraction needs calendar arithmetic, whereas Unix seconds need only a division. Unix
    seconds truncate toward the epoch, so timestamps before 1970 fall back to subtraction.
    """
    origin = datetime.combine(_FIRST_MONDAY, time.min)
    second = timedelta(seconds=1)
    seconds = unix_timestamp(utc) + (_EPOCH - origin + UTC_OFFSET) // second
    by_seconds = call_function("div", seconds, lit(unit // second))
    by_calendar = _whole_units_between(
        timestamp_literal(origin) - interval_literal(UTC_OFFSET), utc, unit
    )
    return when(utc >= timestamp_literal(_EPOCH), by_seconds).otherwise(by_calendar)


def _whole_units_between(start: Column, end: Column, unit: timedelta) -> Column:
    return call_function("div", end - start, interval_literal(unit))

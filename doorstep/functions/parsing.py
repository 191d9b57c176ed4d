"""Parsers for loosely typed columns. Unparseable values become null instead of raising an error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, nanvl, trim, unix_micros, when
from pyspark.sql.types import DataType, NumericType, TimestampNTZType, TimestampType

# Validate strings first, because Spark's casts also accept bare dates, time zone suffixes, "NaN", "inf" and "1d".
_TIME_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"
_NUMBER_PATTERN = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def parse_time(value: Column, data_type: DataType) -> Column:
    """A zone-less UTC time, from a timestamp or from text like `2024-03-05 09:41:07`."""
    if isinstance(data_type, TimestampNTZType):
        return value
    if isinstance(data_type, TimestampType):
        since_epoch = unix_micros(value) * expr("INTERVAL 1 MICROSECOND")
        return lit("1970-01-01").cast("timestamp_ntz") + since_epoch
    return _cast_if_matches(value, _TIME_PATTERN, "timestamp_ntz")


def parse_number(value: Column, data_type: DataType) -> Column:
    """Parse a number or an ASCII decimal string like `16`, `+4.5` or `1e1` into a double. NaN becomes null."""
    if isinstance(data_type, NumericType):
        return nanvl(value.cast("double"), lit(None))
    return _cast_if_matches(value, _NUMBER_PATTERN, "double")


def _cast_if_matches(value: Column, pattern: str, target_type: str) -> Column:
    text = trim(value.cast("string"))
    return when(text.rlike(pattern), text.try_cast(target_type))

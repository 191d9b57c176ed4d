"""Column expressions shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    lit,
    regexp_count,
    shiftrightunsigned,
    struct,
    xxhash64,
)

# A word is a sequence of characters other than ASCII whitespace.
WORD = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def word_count(text: Column | str) -> Column:
    """Return the number of words, or 0 for null."""
    return regexp_count(null_to_empty(text), lit(WORD)).cast("bigint")


def seeded_fraction(seed: int, *values: Column | str) -> Column:
    """Hash the seed and values to a pseudorandom number in [0, 1) that is deterministic across retries."""
    return shiftrightunsigned(xxhash64(lit(seed), *values), 11) / float(2**53)


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division without casting to double."""
    return call_function("div", dividend, lit(divisor))


def columns_except(df: DataFrame, names: Iterable[str]) -> list[Column]:
    """Return the columns of `df` that are not in `names`, compared case-insensitively."""
    excluded = {name.lower() for name in names}
    return [
        col("`{}`".format(name.replace("`", "``")))
        for name in df.columns
        if name.lower() not in excluded
    ]


def pack_row(df: DataFrame, replaced: Iterable[str]) -> Column:
    """Pack all columns except `replaced` into a `row` struct to avoid name collisions with intermediate columns."""
    return struct(*columns_except(df, replaced)).alias("row")

"""Exact quantiles without a global sort or collecting the distinct values.

Each pass builds a histogram with a fixed number of bins. A target rank is resolved if it is the first
or last in its bin, or if the bin has one distinct value; otherwise the next pass subdivides that bin.
Labels with up to two decimals need one pass, and each additional pass is 4,096 times finer.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, lit

from doorstep.functions.choices import first_matching_condition

HISTOGRAM_BINS = 4096
QUARTILE_NAMES = ("Q1", "Q2", "Q3", "Q4")


class Quartiles(NamedTuple):
    """The three quartile boundaries; all None if there were no values."""

    q1: float | None
    q2: float | None
    q3: float | None


def assign_quartile(value: Column, *boundaries: Column) -> Column:
    """Return a value's quartile label. Boundary values go to the lower quartile, so ties share a label."""
    return first_matching_condition(
        {name: value <= boundary for name, boundary in zip(QUARTILE_NAMES, boundaries)},
        otherwise=QUARTILE_NAMES[-1],
    )


def in_quartiles(value: Column, boundaries: Quartiles, names: Sequence[str]) -> Column:
    """Check whether `assign_quartile` maps a finite value to one of `names`, using ranges to allow predicate pushdown."""
    predicate = lit(False)
    for name, (low, high) in zip(
        QUARTILE_NAMES, pairwise((-math.inf, *boundaries, math.inf))
    ):
        if name in names:
            predicate |= (value > low) & (value <= high)
    return predicate


def compute_exact_quartiles(
    df: DataFrame, column: str, low: float, high: float
) -> Quartiles:
    """Compute the quartile boundaries of the values in [`low`, `high`]."""
    return Quartiles(*compute_exact_quantiles(df, column, (0.25, 0.5, 0.75), low, high))


def compute_exact_quantiles(
    df: DataFrame, column: str, probabilities: Sequence[float], low: float, high: float
) -> list[float | None]:
    """Compute quantiles of the n values in [`low`, `high`], interpolating linearly at rank (n - 1) * probability."""
    values_df = df.select(col(column).cast("double").alias("value"))
    histogram = _collect_histogram(values_df, low, high)
    if not histogram:
        return [None] * len(probabilities)
    last_rank = sum(bin_stats.size for bin_stats in histogram) - 1
    ranks = [last_rank * probability for probability in probabilities]
    by_rank = _get_values_at_ranks(
        values_df,
        histogram,
        {round_fn(rank) for rank in ranks for round_fn in (math.floor, math.ceil)},
    )
    return [
        by_rank[int(rank)]
        + (by_rank[math.ceil(rank)] - by_rank[int(rank)]) * (rank - int(rank))
        for rank in ranks
    ]


def _collect_histogram(values_df: DataFrame, low: float, high: float) -> list[Row]:
    value = col("value")
    histogram_df = (
        values_df.filter(value.between(low, high))
        .groupBy(floor((value - low) / (high - low) * HISTOGRAM_BINS).alias("bin"))
        .agg(
            count("*").alias("size"),
            F.min(value).alias("low"),
            F.max(value).alias("high"),
        )
    )
    return sorted(histogram_df.collect())


def _get_values_at_ranks(
    values_df: DataFrame,
    histogram: list[Row],
    ranks: Iterable[int],
    first_rank: int = 0,
) -> dict[int, float]:
    """Return the value at each of `ranks`, given a histogram whose first bin starts at `first_rank`."""
    by_rank = {}
    for bin_stats in histogram:
        last_rank = first_rank + bin_stats.size - 1
        bin_ranks = [rank for rank in ranks if first_rank <= rank <= last_rank]
        if bin_stats.low < bin_stats.high and any(
            first_rank < rank < last_rank for rank in bin_ranks
        ):
            by_rank |= _get_values_at_ranks(
                values_df,
                _collect_histogram(values_df, bin_stats.low, bin_stats.high),
                bin_ranks,
                first_rank,
            )
        else:
            by_rank |= {
                rank: bin_stats.low if rank == first_rank else bin_stats.high
                for rank in bin_ranks
            }
        first_rank = last_rank + 1
    return by_rank

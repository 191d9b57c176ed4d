"""Exact window functions that handle skewed partition keys.

A plain window sends all rows of a key to one task, and one recurring route can hold a third of
the table. This module range-partitions skewed keys into slices, as Spark does for a global
sort: a small sample supplies the boundary rows, each row is assigned to a slice, and the window
runs per key and slice. A slice needs little state from the preceding slices:

* the row before its first row is the boundary row itself, so `with_previous` needs only one shuffle;
* a running aggregate starts from the totals of the preceding slices, one row per boundary.

The sample only affects partitioning. No rows are dropped and results do not depend on it.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    coalesce,
    col,
    collect_list,
    exists,
    get,
    greatest,
    lag,
    least,
    lit,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from doorstep.operators.rows import (
    with_columns_evaluated_once,
    replicate_rows,
    join_null_safe,
    get_shuffle_partitions,
)
from doorstep.sources.scratch import materialize

SLICE = "_slice"
MIN_SLICE_SETTING = "spark.doorstep.minSliceRows"
DEFAULT_MIN_SLICE_ROWS = 5_000

# These cap the size of the sample, the boundary array and every per-slice table, regardless of input size.
MAX_SLICES = 32_768
SAMPLES_PER_SLICE = 20

_SLICES_PER_TASK = 8
_TIE_NUMBER = "_tie_number"


@dataclass(frozen=True)
class OrderedRows:
    """Rows ordered within each key and range-partitioned into slices. Build one with `order_and_slice`.

    Attributes:
        sliced: The rows with their slice ID. For a split key, this counts the boundaries strictly before the row.
        keys: The partition columns. Null is treated as a regular key value.
        order: The sort columns within each key: ascending, nulls first.
        cuts: The sorted array of boundary rows, or None if no key is large enough to be split.
    """

    sliced: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    cuts: Column | None

    @property
    def rows(self) -> DataFrame:
        """The rows with the columns added so far, without the internal helper columns."""
        return self.sliced.drop(SLICE, _TIE_NUMBER)

    @property
    def window(self) -> WindowSpec:
        """The ordered window over one slice of one key."""
        partition_by_keys_only = self.cuts is None and self.keys
        return Window.partitionBy(
            *(self.keys if partition_by_keys_only else (*self.keys, SLICE))
        ).orderBy(*self.order)

    def with_previous(self, **columns: str) -> OrderedRows:
        """Add the previous row's values of `order` columns, excluding tie-breaks; null for a key's first row."""
        lag_exprs = {
            name: lag(column).over(self.window) for name, column in columns.items()
        }
        if self.cuts is not None:
            lower_bound = get(self.cuts, col(SLICE) - 1)
            follows_boundary = lag(SLICE).over(self.window).isNull() & self._shares_key(
                lower_bound
            )
            for name, column in columns.items():
                lag_exprs[name] = when(follows_boundary, lower_bound[column]).otherwise(
                    lag_exprs[name]
                )
        return replace(self, sliced=self.sliced.withColumns(lag_exprs))

    def with_running_sums(self, **values: Column) -> OrderedRows:
        """Add the running sum per key of each non-null value, including the current row."""
        return self._with_running(
            values,
            F.sum,
            lambda slice_sum, offset: coalesce(slice_sum + offset, slice_sum),
            last_row=0,
        )

    def with_earlier_maxima(self, **values: Column) -> OrderedRows:
        """Add the running maximum per key of each value, excluding the current row and ignoring nulls."""
        return self._with_running(values, F.max, greatest, last_row=-1)

    def with_minimum(self, name: str, value: Column) -> OrderedRows:
        """Add a value's minimum over all of the key's rows, ignoring nulls."""
        slice_window = self.window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        slice_min_df = self.sliced.withColumn(name, F.min(value).over(slice_window))
        if self.cuts is None:
            return replace(self, sliced=slice_min_df)

        lower_bound, upper_bound = (
            get(self.cuts, col(SLICE) + offset) for offset in (-1, 0)
        )
        key_min_df = (
            self.sliced.filter(
                self._shares_key(lower_bound) | self._shares_key(upper_bound)
            )
            .groupBy(*self.keys, SLICE)
            .agg(F.min(value).alias("_overall"))
            .withColumn(
                "_overall", F.min("_overall").over(Window.partitionBy(*self.keys))
            )
        )
        # Safe to broadcast: only keys with a boundary span slices, so there are at most two rows per boundary.
        joined_df = join_null_safe(
            slice_min_df, broadcast(key_min_df), [*self.keys, SLICE], "left"
        )
        return replace(
            self,
            sliced=joined_df.withColumn(name, least(name, "_overall")).drop("_overall"),
        )

    def slice_sizes(self) -> dict[int, int]:
        """Return the row count of each non-empty slice."""
        return dict(self.sliced.groupBy(SLICE).count().collect())

    def _with_running(
        self,
        values: Mapping[str, Column],
        aggregate: Callable[[Column], Column],
        combine: Callable[[Column, Column], Column],
        last_row: int,
    ) -> OrderedRows:
        running_window = self.window.rowsBetween(Window.unboundedPreceding, last_row)
        running_df = self.sliced.withColumns(
            {
                name: aggregate(value).over(running_window)
                for name, value in values.items()
            }
        )
        if self.cuts is None:
            return replace(self, sliced=running_df)

        prefix_cols = {name: f"_earlier_{name}" for name in values}
        prefix_window = Window.partitionBy(*self.keys).orderBy(SLICE)
        prefix_agg_df = (
            self.sliced.filter(self._shares_key(get(self.cuts, col(SLICE))))
            .groupBy(*self.keys, SLICE)
            .agg(
                *(
                    aggregate(value).alias(prefix_cols[name])
                    for name, value in values.items()
                )
            )
            .withColumns(
                {
                    name: aggregate(col(name)).over(prefix_window)
                    for name in prefix_cols.values()
                }
            )
            .withColumn(SLICE, col(SLICE) + 1)
        )
        # Safe to broadcast: only a boundary's key continues into the next slice, so there is at most one row per boundary.
        joined_df = join_null_safe(
            running_df, broadcast(prefix_agg_df), [*self.keys, SLICE], "left"
        )
        combined_df = joined_df.withColumns(
            {name: combine(col(name), col(prefix_cols[name])) for name in values}
        )
        return replace(self, sliced=combined_df.drop(*prefix_cols.values()))

    def _shares_key(self, boundary: Column) -> Column:
        return boundary.isNotNull() & _fields_equal(
            boundary, struct(*self.keys), self.keys
        )


def order_and_slice(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    tie_breaks: Sequence[str] = (),
    *,
    sample: DataFrame | None = None,
) -> OrderedRows:
    """Order `df` within `keys`, or globally if there are none, and split skewed keys into slices.

    Boundaries use `order_cols` alone if they are granular enough, and otherwise include `tie_breaks`.
    If tied rows still fill a slice, a deterministic salt is added to split them.

    `df` is read more than once and must not change between reads. If it is expensive to compute, either
    materialize it first or pass a `sample`: a subset of its rows derived from `draw_sample` on a cheaper input.
    """
    keys = tuple(keys)
    all_order_cols = (*order_cols, *tie_breaks)
    sample = draw_sample(df) if sample is None else sample
    boundaries = _find_slice_boundaries(sample, keys, order_cols)
    if boundaries.has_large_tie and tie_breaks:
        boundaries = _find_slice_boundaries(sample, keys, all_order_cols)
    if boundaries.has_large_tie:
        df = materialize(_with_tie_number(df))
        all_order_cols = (*all_order_cols, _TIE_NUMBER)
        boundaries = _find_slice_boundaries(draw_sample(df), keys, all_order_cols)
    return OrderedRows(
        _with_slice(df, boundaries),
        keys,
        all_order_cols,
        boundaries.array if boundaries.count else None,
    )


def draw_sample(df: DataFrame, at_most: int | None = None) -> DataFrame:
    """Sample about `SAMPLES_PER_SLICE` rows per slice. `at_most`, a tight upper bound on the row count, avoids a count."""
    row_count = df.count() if at_most is None else at_most
    min_slice_rows = int(
        df.sparkSession.conf.get(MIN_SLICE_SETTING, str(DEFAULT_MIN_SLICE_ROWS))
    )
    num_slices = min(
        row_count // min_slice_rows,
        _SLICES_PER_TASK * get_shuffle_partitions(df),
        MAX_SLICES,
    )
    if num_slices < 2:
        return df.filter(lit(False))
    return df.sample(
        fraction=min(1.0, num_slices * SAMPLES_PER_SLICE / row_count), seed=0
    )


@dataclass(frozen=True)
class _SliceBoundaries:
    columns: tuple[str, ...]
    array: Column
    count: int
    has_large_tie: bool
    may_cut_key: Column


def _find_slice_boundaries(
    sample_df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> _SliceBoundaries:
    """Split the sorted sample into blocks, and use the last row of each single-key block as a boundary."""

    def get_block_endpoints(row: Column, index: Column) -> Column:
        return struct(
            get("drawn", index + 1 - SAMPLES_PER_SLICE).alias("first"),
            row.alias("last"),
        )

    def is_boundary(block: Column, index: Column) -> Column:
        return ((index + 1) % SAMPLES_PER_SLICE == 0) & _fields_equal(
            block["first"], block["last"], keys
        )

    def hash_key(row: Column) -> Column:
        return F.hash(struct(*(row[key] for key in keys)))

    boundaries_df = (
        sample_df.agg(
            sort_array(collect_list(struct(*keys, *order_cols))).alias("drawn")
        )
        .select(
            F.filter(transform("drawn", get_block_endpoints), is_boundary).alias(
                "blocks"
            )
        )
        .select(
            col("blocks.last").alias("cuts"),
            exists("blocks", lambda block: block["first"] == block["last"]).alias(
                "has_large_tie"
            ),
            array_distinct(transform("blocks.last", hash_key)).alias("key_hashes"),
        )
    )
    # Collect the boundaries to the Spark driver so that a retried task assigns its rows to the same slices.
    collected = boundaries_df.toArrow()
    boundary_array = (
        sample_df.sparkSession.createDataFrame(collected, boundaries_df.schema)
        .select("cuts")
        .scalar()
    )
    may_be_skewed = hash_key(struct(*keys)).isin(collected["key_hashes"][0].as_py())
    return _SliceBoundaries(
        (*keys, *order_cols),
        boundary_array,
        len(collected["cuts"][0]),
        collected["has_large_tie"][0].as_py(),
        may_be_skewed,
    )


def _with_slice(df: DataFrame, boundaries: _SliceBoundaries) -> DataFrame:
    """Assign slice IDs by counting the boundaries before each row, using a binary search unrolled for codegen.

    Most keys have no boundary and fit in one slice. Their search starts from null, which skips every comparison.
    """
    position = col("_cuts_passed")
    df = df.withColumns(
        {
            "_sort_key": struct(*boundaries.columns),
            "_cuts_passed": when(boundaries.may_cut_key, 0),
        }
    )
    for power in reversed(range(boundaries.count.bit_length())):
        step = 2**power
        is_after_boundary = get(boundaries.array, position + (step - 1)) < col(
            "_sort_key"
        )
        df = df.withColumn(
            "_cuts_passed", when(is_after_boundary, position + step).otherwise(position)
        )
    return with_columns_evaluated_once(df, {SLICE: coalesce(position, lit(0))}).drop(
        "_sort_key", "_cuts_passed"
    )


def _with_tie_number(df: DataFrame) -> DataFrame:
    """Add a deterministic salt that breaks ties between rows, including exact duplicates."""
    numbered_df = replicate_rows(
        df.groupBy(*df.columns).agg(F.count("*").alias("_copies")), "_copies"
    )
    return numbered_df.withColumn(_TIE_NUMBER, xxhash64(to_json(struct("*")))).drop(
        "copy_no"
    )


def _fields_equal(left: Column, right: Column, field_names: Sequence[str]) -> Column:
    all_equal = lit(True)
    for name in field_names:
        all_equal &= left[name].eqNullSafe(right[name])
    return all_equal

"""Chronological row numbering and train/valid/test splitting at exact row positions."""

from __future__ import annotations

import json
from bisect import bisect_right
from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, from_json, get, lit, row_number, when

from doorstep.functions.choices import first_matching_condition
from doorstep.operators.ordering import SLICE, OrderedRows, draw_sample, order_and_slice
from doorstep.settings import DEFAULT_RULES, SPLITS, TrainingDataRules

# Whichever of these columns are present break timestamp ties, keeping the order deterministic.
TIE_BREAK_COLUMNS = (
    "item_id",
    "route_id",
    "area",
    "weekday",
    "hour",
    "service_minutes",
)


class EmptySplitError(ValueError):
    """Raised when there are too few rows to populate every split."""


@dataclass(frozen=True)
class Timeline:
    """Rows ordered chronologically without a global window.

    Attributes:
        rows: The materialized input rows.
        ordered: The same rows, range-partitioned into ordered slices.
        starts: The start offset of each slice, followed by the total row count.
        rules: The rules that define the split boundaries.
    """

    rows: DataFrame
    ordered: OrderedRows
    starts: tuple[int, ...]
    rules: TrainingDataRules

    @classmethod
    def of(
        cls,
        df: DataFrame,
        rules: TrainingDataRules = DEFAULT_RULES,
        at_most: int | None = None,
    ) -> Timeline:
        """Build a timeline from materialized rows. `at_most`, a tight upper bound on the row count, saves a pass."""
        tie_break_cols = [name for name in TIE_BREAK_COLUMNS if name in df.columns]
        ordered = order_and_slice(
            df, [], ["completed_at"], tie_break_cols, sample=draw_sample(df, at_most)
        )
        size_by_slice = ordered.slice_sizes()
        dense_sizes = (
            size_by_slice.get(slice_id, 0)
            for slice_id in range(max(size_by_slice, default=0) + 1)
        )
        return cls(df, ordered, tuple(accumulate(dense_sizes, initial=0)), rules)

    @property
    def row_count(self) -> int:
        """The total number of rows."""
        return self.starts[-1]

    @property
    def split_sizes(self) -> dict[str, int]:
        """The row count of each split."""
        train_end, valid_end = self._split_ends
        return dict(
            zip(SPLITS, (train_end, valid_end - train_end, self.row_count - valid_end))
        )

    @property
    def fills_every_split(self) -> bool:
        """Whether every split has at least one row."""
        return all(self.split_sizes.values())

    def require_every_split(self) -> None:
        """Raise an EmptySplitError listing the split sizes if any split is empty."""
        if not self.fills_every_split:
            sizes = ", ".join(
                f"{size} {split}" for split, size in self.split_sizes.items()
            )
            raise EmptySplitError(f"Every split needs rows, but there are {sizes}.")

    def with_position(self, split: str | None = None) -> DataFrame:
        """Add a zero-based `position` column. If `split` is given, return only its rows and sort only its slices."""
        sliced_df = self.ordered.sliced
        position = self._position.alias("position")
        if split is None:
            return self._finish(sliced_df.select(position, "*"))
        start, end = dict(
            zip(SPLITS, pairwise((0, *self._split_ends, self.row_count)))
        )[split]
        pruned_df = sliced_df.filter(
            col(SLICE).between(self._slice_at(start), self._slice_at(end - 1))
        )
        return self._finish(
            pruned_df.select(position, "*").filter(
                col("position").between(start, end - 1)
            )
        )

    def with_split(self) -> DataFrame:
        """Add a `split` column.

        Only rows in the time ranges of the two slices containing a split boundary are sliced, shuffled
        and sorted. All other rows are assigned by timestamp alone.
        """
        completed_at = col("completed_at")
        slice_id = col(SLICE)
        boundary_slices = [self._slice_at(end) for end in self._split_ends]
        lower_bounds, upper_bounds = (
            [self._last_time(index + offset) for index in boundary_slices]
            for offset in (-1, 0)
        )
        outside_train_boundary, outside_valid_boundary = (
            (completed_at < low) | (completed_at > high)
            for low, high in zip(lower_bounds, upper_bounds)
        )
        is_interior = coalesce(
            outside_train_boundary & outside_valid_boundary, lit(False)
        )
        split_by_position = when(
            slice_id.isin(boundary_slices), self.split_at(self._position)
        )
        boundary_df = self.ordered.sliced.filter(~is_interior)
        boundary_df = boundary_df.withColumn(
            "split",
            split_by_position.otherwise(_assign_split(slice_id, boundary_slices)),
        )
        interior_df = self.rows.filter(is_interior).withColumn(
            "split", _assign_split(completed_at, lower_bounds)
        )
        return interior_df.unionByName(self._finish(boundary_df))

    def split_at(self, position: Column) -> Column:
        """Return the split that contains a row position."""
        return _assign_split(position, self._split_ends)

    @property
    def _split_ends(self) -> tuple[int, int]:
        """Exclusive train and valid end positions. Float products are truncated, so 90 rows give 62 to train, not 63."""
        return int(self.row_count * self.rules.train_end), int(
            self.row_count * self.rules.valid_end
        )

    @property
    def _position(self) -> Column:
        offsets = from_json(lit(json.dumps(self.starts)), "array<bigint>")
        return get(offsets, SLICE) + row_number().over(self.ordered.window) - 1

    def _slice_at(self, position: int) -> int:
        return bisect_right(self.starts, position) - 1

    def _last_time(self, slice_id: int) -> Column:
        """Return the timestamp of a slice's upper bound, or null if it has none."""
        return (
            lit(None)
            if self.ordered.cuts is None
            else get(self.ordered.cuts, slice_id)["completed_at"]
        )

    def _finish(self, sliced_df: DataFrame) -> DataFrame:
        return replace(self.ordered, sliced=sliced_df).rows


def _assign_split(value: Column, boundaries: Sequence[int | Column]) -> Column:
    return first_matching_condition(
        {split: value < boundary for split, boundary in zip(SPLITS, boundaries)},
        otherwise=SPLITS[-1],
    )

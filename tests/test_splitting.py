"""Tests that chronological splits are exact for tied timestamps and avoid unnecessary sorting."""

from dataclasses import replace

import pytest
from pyspark.sql.functions import col, floor, raise_error, timestamp_seconds, when

from doorstep.operators.ordering import SLICE
from doorstep.operators.splitting import Timeline
from doorstep.sources.scratch import materialize
from tests.building import values
from tests.measuring import measure_task_metrics

EXPECTED_SPLITS = 700 * ["train"] + 100 * ["valid"] + 200 * ["test"]


def make_timeline(spark, rows_per_timestamp=1, null_count=0):
    row_id = col("id")
    ts_col = when(
        row_id >= null_count,
        timestamp_seconds(floor(row_id / rows_per_timestamp)).cast("timestamp_ntz"),
    )
    return Timeline.of(
        materialize(
            spark.range(1000).select(
                row_id.alias("item_id"), ts_col.alias("completed_at")
            )
        )
    )


@pytest.mark.parametrize(
    ("rows_per_time", "timeless_rows"), [(3, 5), (130, 0), (1000, 0), (1, 750)]
)
def test_split_boundaries_are_exact_with_tied_and_null_timestamps(
    strained_spark, rows_per_time, timeless_rows
):
    timeline = make_timeline(strained_spark, rows_per_time, timeless_rows)
    assert values(timeline.with_split(), "item_id", "split") == list(
        enumerate(EXPECTED_SPLITS)
    )


def test_slice_is_evaluated_only_near_split_boundaries(strained_spark):
    timeline = make_timeline(strained_spark)
    slice_guard = when(col("item_id").between(600, 900), col(SLICE)).otherwise(
        raise_error("sliced needlessly")
    )
    guarded = replace(
        timeline.ordered, sliced=timeline.ordered.sliced.withColumn(SLICE, slice_guard)
    )
    assert values(
        replace(timeline, ordered=guarded).with_split(), "item_id", "split"
    ) == list(enumerate(EXPECTED_SPLITS))


@pytest.mark.parametrize("split", ["train", "valid", "test"])
def test_row_numbering_sorts_only_the_requested_split(strained_spark, tmp_path, split):
    numbered_df = (
        make_timeline(strained_spark).with_position(split).select("position", "item_id")
    )
    rows = []
    metrics = measure_task_metrics(
        strained_spark, tmp_path, lambda: rows.extend(numbered_df.collect())
    )
    assert sorted(rows) == [
        (i, i) for i, row_split in enumerate(EXPECTED_SPLITS) if row_split == split
    ]
    assert metrics.shuffled < len(rows) + 100

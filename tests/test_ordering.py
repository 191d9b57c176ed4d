"""Tests that sliced windows match standard windows and bound the rows per task under data skew."""

from collections import Counter
from itertools import groupby
from random import Random

import pytest
from pyspark.sql.functions import col, count, count_distinct, spark_partition_id

from doorstep.operators.asof import asof_join
from doorstep.operators.ordering import SLICE, order_and_slice
from doorstep.operators.rows import COPIES_PER_TASK, replicate_rows
from doorstep.sources.tables import create_small_df
from tests.building import values

SCHEMA = "key int, at int, tie int"
SKEWED_ROW_GENERATORS = {
    "key": lambda rng: (1, rng.randrange(10**6), rng.randrange(3)),
    "null key": lambda rng: (None, rng.randrange(500), rng.choice([None, 1, 2])),
    "moment": lambda rng: (1, 50, rng.randrange(10**6)),
    "row": lambda rng: (1, 50, None),
}


def make_skewed_rows(kind):
    rng = Random(0)
    uniform_rows = [
        (rng.randrange(100), rng.randrange(100), rng.choice([None, 1]))
        for _ in range(2000)
    ]
    return rng.sample(
        uniform_rows + [SKEWED_ROW_GENERATORS[kind](rng) for _ in range(1000)], 3000
    )


def reference_window_rows(rows):
    sorted_rows = sorted(
        rows, key=lambda row: [-1 if value is None else value for value in row]
    )
    for _, group in groupby(sorted_rows, key=lambda row: row[0]):
        prev_ts, running_sum, prev_max = None, 0, None
        for key, ts, tiebreaker in group:
            running_sum += ts
            yield key, ts, tiebreaker, prev_ts, running_sum, prev_max
            prev_ts, prev_max = ts, max(
                (value for value in (prev_max, tiebreaker) if value is not None),
                default=None,
            )


@pytest.mark.parametrize("kind", SKEWED_ROW_GENERATORS)
def test_skewed_key_is_sliced_and_matches_reference_window(strained_spark, kind):
    rows = make_skewed_rows(kind)
    ordered = order_and_slice(
        create_small_df(strained_spark, rows, SCHEMA), ["key"], ["at"], ["tie"]
    )
    result = (
        ordered.with_previous(previous="at")
        .with_running_sums(total=col("at"))
        .with_earlier_maxima(highest=col("tie"))
    )
    assert Counter(map(tuple, result.rows.collect())) == Counter(
        reference_window_rows(rows)
    )
    assert max(Counter(values(ordered.sliced, "key", SLICE)).values()) < len(rows) / 20


def test_small_groups_are_not_sliced(strained_spark):
    df = create_small_df(strained_spark, [(i // 3, i, 0) for i in range(3000)], SCHEMA)
    assert order_and_slice(df, ["key"], ["at"]).cuts is None


@pytest.mark.parametrize("hot_key", [None, 50])
def test_slice_boundary_lookup_applies_only_to_hot_keys(strained_spark, hot_key):
    rows = [(i // 3, i, 0) for i in range(2000)] + [
        (hot_key, i, 0) for i in range(1000)
    ]
    ordered = order_and_slice(
        create_small_df(strained_spark, rows, SCHEMA), ["tie", "key"], ["at"]
    )
    assert {row.key for row in ordered.sliced.filter(col(SLICE) > 0).collect()} == {
        hot_key
    }


def test_empty_input_returns_no_rows(spark):
    ordered = order_and_slice(create_small_df(spark, [], SCHEMA), [], ["at"])
    assert ordered.with_previous(previous="at").rows.collect() == []


def test_large_replication_is_distributed_across_tasks(spark):
    copies = 8 * COPIES_PER_TASK + 1
    counts_df = create_small_df(
        spark, [("many", copies), ("one", 1)], "name string, copies bigint"
    )
    replicated_df = replicate_rows(counts_df, "copies").withColumn(
        "task", spark_partition_id()
    )
    summary_df = replicated_df.groupBy("name").agg(
        count("*"), count_distinct("copy_no"), count_distinct("task") > 1
    )
    assert sorted(map(tuple, summary_df.collect())) == [
        ("many", copies, copies, True),
        ("one", 1, 1, False),
    ]


def test_asof_join_matches_latest_event_at_or_before_each_row(spark):
    left_df = create_small_df(
        spark,
        [(1, 9), (1, 10), (1, 10), (1, 25), (1, None), (2, 30)],
        "key int, at int",
    )
    event_rows = [(1, 10, 1), (1, 10, 2), (1, 20, 0), (1, 26, 9), (3, 1, 1)]
    events_df = create_small_df(spark, event_rows, "key int, sent int, id int")
    joined_df = asof_join(left_df, events_df, ["key"], "at", ["sent", "id"])
    assert values(joined_df) == [(1, 10, 10, 2), (1, 10, 10, 2), (1, 25, 20, 0)]

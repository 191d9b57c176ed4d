"""Tests for how much data a boosting pass collects and shuffles, using fully grown trees."""

import pytest
from pyspark.sql.functions import col, explode, floor, lit, pmod, xxhash64

from doorstep.model import passes
from doorstep.model.categories import FeatureEncoder
from doorstep.model.passes import fit_leaves, search_splits
from doorstep.model.trees import get_leaf_ids
from doorstep.settings import DEFAULT_BOOSTING_CONFIG
from doorstep.sources.scratch import materialize
from tests.measuring import measure_task_metrics

CODE_COUNTS = {"area": 20, "weekday": 7, "hour": 12}
ENCODER = FeatureEncoder(
    {
        feature: [str(code) for code in range(count)]
        for feature, count in CODE_COUNTS.items()
    }
)
CELLS, ROWS_PER_CELL = 20 * 7 * 12, 50


@pytest.fixture(scope="module")
def cells(spark):
    cell_id = col("id")
    area = cell_id % 20
    weekday = floor(cell_id / 20) % 7
    hour = floor(cell_id / 140)
    noise = pmod(xxhash64(cell_id), lit(1000)) / 1000
    cells_df = spark.range(0, CELLS, numPartitions=1).select(
        explode(lit(["train", "valid"])).alias("split"),
        area.cast("string").alias("area"),
        weekday.alias("weekday"),
        hour.alias("hour"),
        noise.alias("mean_minutes"),
        lit(ROWS_PER_CELL).alias("row_count"),
        (area / 20 + weekday / 7 + hour / 12 + noise).alias("residual"),
        lit(1.0).alias("scatter"),
    )
    return materialize(ENCODER.transform(cells_df).withColumn("inputs", ENCODER.inputs))


def search(cells_df):
    return search_splits(
        cells_df, ENCODER, CELLS * ROWS_PER_CELL, DEFAULT_BOOSTING_CONFIG, range(1, 21)
    )


@pytest.fixture(scope="module")
def shapes(cells):
    return search(cells)


def test_fit_leaves_collects_leaf_values_but_not_overlaps(
    spark, cells, shapes, tmp_path
):
    rounds = []
    metrics = measure_task_metrics(
        spark,
        tmp_path,
        lambda: rounds.extend(fit_leaves(cells, shapes, DEFAULT_BOOSTING_CONFIG)),
    )
    assert [len(get_leaf_ids(fitted_round.tree)) for fitted_round in rounds] == 20 * [
        31
    ]
    assert metrics.fetched < 100_000


def test_fit_errors_are_independent_of_partitioning(cells, shapes):
    baseline_errors, repartitioned_errors = (
        [
            error
            for fitted_round in fit_leaves(df, shapes, DEFAULT_BOOSTING_CONFIG)
            for error in fitted_round[1:]
        ]
        for df in (cells, cells.repartition(3))
    )
    assert repartitioned_errors == pytest.approx(baseline_errors, rel=1e-12)


def test_split_search_collects_only_retained_nodes(cells, monkeypatch):
    collected_tables = []
    original_to_arrow = type(cells).toArrow

    def spy_to_arrow(df):
        collected_tables.append(original_to_arrow(df))
        return collected_tables[-1]

    monkeypatch.setattr(type(cells), "toArrow", spy_to_arrow)
    assert sum(map(len, search(cells))) == sum(map(len, collected_tables)) == 20 * 61


def test_each_task_shuffles_overlaps_as_single_record(spark, cells, shapes, tmp_path):
    assert (
        measure_task_metrics(
            spark,
            tmp_path,
            lambda: list(fit_leaves(cells, shapes, DEFAULT_BOOSTING_CONFIG)),
        ).shuffled
        == 1
    )


def test_pruning_does_not_shuffle_nodes(spark, cells, shapes, tmp_path, monkeypatch):
    shuffle_counts = []
    original_prune = passes._cut_back

    def spy_prune(*args):
        trees = []
        shuffle_counts.append(
            measure_task_metrics(
                spark, tmp_path, lambda: trees.extend(original_prune(*args))
            ).shuffled
        )
        return trees

    monkeypatch.setattr(passes, "_cut_back", spy_prune)
    assert search(cells) == shapes
    assert shuffle_counts == [0]

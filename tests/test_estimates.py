"""Tests for approximate aggregations and the additive model against exact reference results."""

from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit, log2, repeat

from doorstep.functions.clock import timestamp_literal
from doorstep.model.effects import FACTORS, fit_additive_effects
from doorstep.queries import depots, pace, plain_sql, training
from doorstep.queries.snapshot import AS_OF
from doorstep.reports.items import estimate_area_coverage
from doorstep.sources.tables import create_small_df
from tests.building import values
from tests.comparing import run_sql

LABELLED_SCHEMA = (
    "area string, weekday int, hour int, driver_id bigint, service_minutes bigint"
)


@pytest.fixture(params=["medium_dir", "messy_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def run_reference_sql(query_name, data_dir):
    return run_sql(plain_sql.build_statement(query_name), data_dir).to_pandas()


def assert_near_rank(samples, estimate, probability, rank_error):
    assert (samples < estimate).sum() <= (probability + rank_error) * len(samples) + 1
    assert (samples <= estimate).sum() >= (probability - rank_error) * len(samples) - 1


def fit_ridge_effects(pdf):
    levels = pdf.assign(driver=pdf.driver_id.astype("int64"))[list(FACTORS)].astype(str)
    design = pd.get_dummies(levels, prefix_sep="=", dtype=float)
    centered_target = pdf.service_minutes - pdf.service_minutes.mean()
    effects = np.linalg.solve(
        design.T @ design + 10 * np.eye(design.shape[1]), design.T @ centered_target
    )
    return dict(zip(design.columns, effects)), design.sum().to_dict()


def index_by_factor_level(effects, column):
    return {f"{row.factor}={row.category}": row[column] for row in effects}


def test_approx_quartiles_are_within_rank_error(spark, data_dir):
    minutes = run_reference_sql("filter_valid_ranges", data_dir).service_minutes
    quartiles = sorted(depots.approx_target_quartiles(spark, data_dir).collect())
    assert [row[:2] for row in quartiles] == [
        (percent, len(minutes)) for percent in (25, 50, 75)
    ]
    for row in quartiles:
        assert_near_rank(minutes, row.cut_minutes, row.percent / 100, 0.001)


def test_approx_gap_percentiles_are_within_rank_error(spark, data_dir):
    groups = dict(
        list(
            run_reference_sql("route_gaps", data_dir)
            .dropna(subset="gap_seconds")
            .groupby(["area", "hour"])
        )
    )
    percentiles = pace.approx_gap_percentiles(spark, data_dir).collect()
    assert sorted(row[:3] for row in percentiles) == sorted(
        (*key, len(group)) for key, group in groups.items()
    )
    for row in percentiles:
        for percent in (50, 90, 99):
            assert_near_rank(
                groups[row[:2]].gap_seconds.values,
                row[f"p{percent}_seconds"],
                percent / 100,
                0.005,
            )


def test_approx_distinct_counts_ignore_duplicates_and_row_order(spark):
    items_df = spark.range(300_000, numPartitions=1).select(
        repeat(lit("A"), log2(col("id") + 1).cast("int")).alias("sector_code"),
        timestamp_literal(AS_OF).alias("delivery_completed_at"),
        col("id").alias("item_id"),
        (col("id") / 3).cast("bigint").alias("route_id"),
        lit(None).cast("bigint").alias("driver_id"),
    )
    baseline = values(estimate_area_coverage(items_df, AS_OF))
    with_duplicates = values(
        estimate_area_coverage(items_df.union(items_df).repartition(5), AS_OF)
    )
    assert [row[2:] for row in baseline] == [row[2:] for row in with_duplicates]
    assert [row[2] for row in baseline] == pytest.approx(
        [row[1] for row in baseline], rel=0.05
    )
    assert {row[4] for row in baseline} == {0}


def test_additive_effects_match_ridge_regression(spark, data_dir):
    gaps_pdf = run_reference_sql("usable_gaps", data_dir).dropna(subset="driver_id")
    expected_effects, expected_counts = fit_ridge_effects(gaps_pdf)
    actual = pace.additive_time_effects(spark, data_dir).collect()
    assert index_by_factor_level(actual, "effect_minutes") == pytest.approx(
        expected_effects, abs=1e-8
    )
    assert index_by_factor_level(actual, "row_count") == expected_counts
    assert actual[0].base_minutes == pytest.approx(gaps_pdf.service_minutes.mean())


@pytest.mark.parametrize(
    ("areas", "block_values"), [(6, 2**17), (6, 100), (1100, 2**17)]
)
def test_additive_effects_match_ridge_for_any_area_count_and_block_size(
    spark, areas, block_values
):
    rng = Random(0)
    rows = [
        (str(n % areas), *rng.choices(range(7), k=3), rng.randrange(1, 21))
        for n in range(3 * areas)
    ]
    labelled_df = create_small_df(spark, rows, LABELLED_SCHEMA)
    actual = fit_additive_effects(labelled_df, block_values=block_values).collect()
    assert index_by_factor_level(actual, "effect_minutes") == pytest.approx(
        fit_ridge_effects(labelled_df.toPandas())[0], abs=1e-6
    )


def test_empty_input_returns_no_effects(spark):
    assert (
        fit_additive_effects(create_small_df(spark, [], LABELLED_SCHEMA)).collect()
        == []
    )

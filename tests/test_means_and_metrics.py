"""Tests for mean lookup fallbacks and accuracy metrics against hand-computed values."""

import pytest

from doorstep.functions.metrics import accuracy_metrics, r2
from doorstep.operators.means import MeanTables
from doorstep.sources.tables import create_small_df
from tests.building import values

SCORED_SCHEMA = "service_minutes double, guess double, row_count bigint"


def test_mean_lookup_falls_back_to_most_granular_available_level(spark):
    train_rows = [
        ("A", 16, 2.0, 1),
        ("A", 16, 4.0, 1),
        ("A", 17, 9.0, 1),
        ("B", 17, 7.0, 1),
    ]
    means = MeanTables.learn(
        create_small_df(
            spark,
            train_rows,
            "area string, hour int, service_minutes double, row_count int",
        )
    )
    expected = [
        (None, None, 5.5, "global"),
        ("A", None, 5.0, "area"),
        ("A", 16, 3.0, "area_block"),
        ("B", 16, 7.0, "area"),
        ("C", 18, 5.5, "global"),
        ("a", 17, 8.0, "block"),
    ]
    actual_df = means.attach_all(
        create_small_df(spark, expected, "area string, hour int")
    )
    assert values(actual_df, "area", "hour", "mean_minutes", "level") == expected


def test_accuracy_metric_tolerances_are_inclusive(spark):
    scored_df = create_small_df(
        spark, [(10, 11, 3), (10, 7, 3), (4, 6, 3), (8, 8, 1), (8, 8, 2)], SCORED_SCHEMA
    )
    assert scored_df.agg(*accuracy_metrics("guess")).first().asDict() == pytest.approx(
        {
            "row_count": 12,
            "rmse": 3.5**0.5,
            "mae": 1.5,
            "mape": 22.5,
            "r2": 5 / 12,
            "under_10": 50,
            "under_30": 75,
        }
    )


@pytest.mark.parametrize(("guess", "expected"), [(2, 1), (1, 0)])
def test_r2_with_constant_label_is_one_for_perfect_fit_and_zero_otherwise(
    spark, guess, expected
):
    assert (
        create_small_df(spark, [(2, guess, 1), (2, 2, 1)], SCORED_SCHEMA)
        .agg(r2("guess"))
        .first()
        .r2
        == expected
    )

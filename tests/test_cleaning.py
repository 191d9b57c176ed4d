"""Tests for extract parsing, validation, quartile trimming and train/valid/test splitting."""

from datetime import datetime
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from doorstep.operators.cleaning import (
    EmptyExtractError,
    clean_extract,
    validate_rows,
    rejected_rows,
    valid_rows,
)
from doorstep.operators.quantiles import compute_exact_quantiles
from doorstep.operators.splitting import EmptySplitError, Timeline
from doorstep.operators.training_set import TrainingSet
from doorstep.plans.intake import screen_extract, write_splits
from doorstep.reports.labels import build_cleaning_funnel, summarize_quartiles
from doorstep.sources.tables import EXTRACT_ROWS, create_small_df
from tests.building import build, labelled, values

VALID_ROW = {
    "area": "A",
    "completed_at": "2024-03-05 09:41:07",
    "weekday": "1",
    "hour": "16",
    "service_minutes": "5",
}

# The corrupted values are synthetic test data.
VALIDATION_CASES = [
    (
        {
            "completed_at": " 2024-03-05T09:41:07.123456 ",
            "area": "",
            "weekday": "2.7",
            "hour": "16.0",
        },
        None,
    ),
    ({"service_minutes": "2e1", "hour": "-0", "weekday": "+6"}, None),
    ({"completed_at": "2024-02-30 09:41:07", "area": None}, "bad_time"),
    ({"completed_at": "2024-03-05"}, "bad_time"),
    ({"completed_at": "2024-03-05 09:41:07+09:00"}, "bad_time"),
    ({"completed_at": "2024-03-05 09:41:07.1234567"}, "bad_time"),
    ({"area": None, "hour": "x"}, "no_area"),
    ({"weekday": "Tue"}, "bad_weekday"),
    ({"hour": "NaN"}, "bad_hour"),
    ({"service_minutes": "inf"}, "bad_minutes"),
    ({"service_minutes": "5d"}, "bad_minutes"),
    ({"service_minutes": None}, "bad_minutes"),
    ({"service_minutes": "0", "weekday": "9"}, "minutes_range"),
    ({"service_minutes": "20.01"}, "minutes_range"),
    ({"weekday": "6.5"}, "weekday_range"),
    ({"weekday": "-0.5"}, "weekday_range"),
    ({"hour": "16.5"}, "outside_hours"),
    ({"hour": "4"}, "outside_hours"),
]


def make_labelled_df(spark, minutes):
    return labelled(spark, [("A", 0, 16, value) for value in minutes])


def test_rows_are_accepted_or_rejected_with_first_failure_reason(spark, tmp_path):
    rows = [
        {**VALID_ROW, **overrides, "item_id": i}
        for i, (overrides, _) in enumerate(VALIDATION_CASES)
    ]
    result = screen_extract(build(spark, EXTRACT_ROWS, rows), str(tmp_path))
    assert values(result.rejected, "item_id", "reason") == [
        (i, reason) for i, (_, reason) in enumerate(VALIDATION_CASES) if reason
    ]
    assert values(spark.read.parquet(str(tmp_path / "accepted"))) == [
        (0, "", None, datetime(2024, 3, 5, 9, 41, 7, 123456), 2, 16, 5.0),
        (1, "A", None, datetime(2024, 3, 5, 9, 41, 7), 6, 0, 20.0),
    ]


def test_typed_input_is_preserved_in_any_session_timezone(strained_spark):
    typed_df = make_labelled_df(strained_spark, [5, 6]).withColumns(
        {
            "completed_at": lit("2024-03-10 02:30:00Z").cast("timestamp"),
            "service_minutes": when(col("item_id") == 0, 5.5).otherwise(float("nan")),
        }
    )
    assert values(valid_rows(typed_df), "completed_at", "service_minutes") == [
        (datetime(2024, 3, 10, 2, 30), 5.5)
    ]
    assert values(rejected_rows(validate_rows(typed_df)), "reason") == [
        ("bad_minutes",)
    ]


def test_error_lists_missing_columns(spark):
    with pytest.raises(ValueError, match="weekday, hour"):
        clean_extract(make_labelled_df(spark, [5]).drop("hour", "weekday"))


def test_empty_extract_fails_jobs_but_not_reports(spark, tmp_path):
    empty_df = build(spark, EXTRACT_ROWS, [])
    for job in (TrainingSet.from_extract, lambda df: screen_extract(df, str(tmp_path))):
        with pytest.raises(EmptyExtractError):
            job(empty_df)
    cleaned = clean_extract(empty_df)
    assert values(build_cleaning_funnel(cleaned), "rows_before", "rows_after") == 3 * [
        (0, 0)
    ]
    assert values(summarize_quartiles(cleaned), "upper_cut", "row_count") == 4 * [
        (None, 0)
    ]


@pytest.mark.parametrize(
    ("minutes", "cuts", "kept"),
    [
        ([1, 2, 3, 4, 5, 6, 7, 8], (2.75, 4.5, 6.25), [3, 4, 5, 6]),
        ([2, 2, 2, 2, 3, 3, 3, 9], (2, 2.5, 3), [3, 3, 3]),
        ([4, 4, 4], (4, 4, 4), []),
    ],
)
def test_trim_excludes_lower_bound_includes_upper_and_preserves_extra_columns(
    spark, minutes, cuts, kept
):
    cleaned = clean_extract(
        make_labelled_df(spark, minutes).withColumn("depot", lit("east"))
    )
    assert cleaned.quartiles == cuts
    assert values(
        cleaned.processed(), "position", "service_minutes", "time_block", "depot"
    ) == [(position, value, "오후4-5시", "east") for position, value in enumerate(kept)]


def test_quantiles_are_exact_for_tightly_clustered_values(spark):
    rng = Random(0)
    samples = [rng.uniform(0, 20) for _ in range(500)] + [
        7 + rng.random() * 1e-11 for _ in range(9000)
    ]
    probabilities = [0, 0.01, 0.25, 0.5, 1]
    actual = compute_exact_quantiles(
        create_small_df(spark, [(x,) for x in samples], "x double"),
        "x",
        probabilities,
        0,
        20,
    )
    assert actual == pytest.approx(
        np.quantile(samples, probabilities), rel=3e-16, abs=0
    )


@pytest.mark.parametrize(
    ("count", "sizes"), [(4, (2, 1, 1)), (10, (7, 1, 2)), (90, (62, 10, 18))]
)
def test_split_boundaries_use_floating_point_arithmetic(strained_spark, count, sizes):
    timeline = Timeline.of(make_labelled_df(strained_spark, count * [5]))
    expected = [
        split
        for split, size in zip(("train", "valid", "test"), sizes)
        for _ in range(size)
    ]
    assert values(timeline.with_split(), "item_id", "split") == list(
        enumerate(expected)
    )


def test_empty_split_error_reports_all_split_sizes(spark, tmp_path):
    with pytest.raises(EmptySplitError, match="4 train, 0 valid, 2 test"):
        write_splits(make_labelled_df(spark, range(1, 13)), str(tmp_path / "splits"))
    assert not (tmp_path / "splits").exists()


def test_output_is_partitioned_by_split(spark, tmp_path):
    write_splits(make_labelled_df(spark, range(1, 21)), str(tmp_path / "splits"))
    sizes = [
        spark.read.parquet(str(tmp_path / f"splits/split={name}")).count()
        for name in ("train", "valid", "test")
    ]
    assert sizes == [7, 1, 2]

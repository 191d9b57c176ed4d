"""Boundary tests for the training extract rules."""

from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql.functions import col, when

from doorstep.functions.clock import timestamp_literal, version_of
from doorstep.functions.deliveries import area_of
from doorstep.operators.extract import (
    driver_days,
    build_historical_extracts,
    training_extract,
)
from doorstep.settings import TrainingDataRules
from doorstep.sources.tables import DELIVERY_ITEMS, create_small_df
from tests.building import ASSIGNED_AT, build, make_item, values

AS_OF = datetime(2024, 1, 10, 3)


def sunday_at(time_str):
    return datetime.fromisoformat(f"2024-01-07 {time_str}")


@pytest.fixture
def one_route(spark):
    times = "06:55:00 07:02:30 07:03:10 07:06:00 07:10:09 07:31:08 07:52:08 14:58:00 15:03:00 19:00:00".split()
    rows = [
        make_item(item_id, sunday_at(time_str))
        for item_id, time_str in enumerate(times, start=1)
    ]
    rows[3]["delivery_failed_at"] = sunday_at("07:06:00")
    return build(spark, DELIVERY_ITEMS, rows)


def test_gaps_skip_filtered_items_and_can_start_outside_operating_hours(one_route):
    assert values(
        training_extract(one_route, AS_OF),
        "item_id",
        "area",
        "weekday",
        "hour",
        "service_minutes",
    ) == [
        (2, "AB", 6, 16, 7),
        (3, "AB", 6, 16, 0),
        (5, "AB", 6, 16, 6),
        (6, "AB", 6, 16, 20),
        (7, "AB", 6, 16, 21),
        (8, "AB", 6, 23, 425),
        (9, "AB", 0, 0, 5),
    ]


@pytest.mark.parametrize(
    ("rules", "item_ids"),
    [
        (TrainingDataRules(operating_hours=(4,)), [10]),
        (TrainingDataRules(operating_hours=(4,), max_daily_volume=9), []),
        (
            TrainingDataRules(
                operating_hours=(4,), min_daily_volume=10, max_daily_volume=10
            ),
            [10],
        ),
        (TrainingDataRules(lookback_days=2), []),
    ],
)
def test_extract_rules_are_configurable(one_route, rules, item_ids):
    assert [
        row.item_id for row in training_extract(one_route, AS_OF, rules).collect()
    ] == item_ids


def test_daily_volume_has_inclusive_bounds_and_counts_all_statuses(spark):
    rows = [
        make_item(1, None, driver_id=volume, status="CANCELLED")
        for volume in (4, 5, 70, 71)
        for _ in range(volume)
    ]
    driver_days_df = driver_days(
        build(spark, DELIVERY_ITEMS, [*rows, make_item(None, None, driver_id=4)]), AS_OF
    )
    assert values(driver_days_df, "daily_volume", "in_band") == [
        (4, False),
        (5, True),
        (70, True),
        (71, False),
    ]


def test_driver_days_use_local_dates_and_inclusive_cutoff(spark):
    times = [
        ASSIGNED_AT - timedelta(microseconds=1),
        ASSIGNED_AT,
        sunday_at("14:59:59"),
        sunday_at("15:00:00"),
    ]
    items_df = build(
        spark, DELIVERY_ITEMS, [make_item(1, None, box_assigned_at=ts) for ts in times]
    )
    driver_days_df = driver_days(items_df, ASSIGNED_AT + timedelta(days=90))
    assert values(driver_days_df, "assign_date", "daily_volume") == [
        (date(2024, 1, 7), 2),
        (date(2024, 1, 8), 1),
    ]


def test_area_strips_ascii_digits_from_sector_code(spark):
    sectors_df = create_small_df(
        spark, [("A1B22",), ("123",), (None,), (" Ｗ２ 7",)], "sector_code string"
    )
    assert [row[0] for row in sectors_df.select(area_of()).collect()] == [
        "AB",
        "",
        None,
        " Ｗ２ ",
    ]


def test_version_is_formatted_from_local_start_time():
    assert version_of(datetime(2024, 4, 10, 15, 0, 7)) == "20240411T000007"
    assert (
        version_of(datetime(2024, 4, 10, 5, tzinfo=timezone(timedelta(hours=2))))
        == "20240410T120000"
    )


def test_historical_extracts_match_point_in_time_snapshots(strained_spark, messy_dir):
    items_df = DELIVERY_ITEMS.load(strained_spark, messy_dir)
    as_of_times = [datetime(2024, 3, 10, 9), datetime(2024, 4, 7, 8)]
    for as_of, historical_df in zip(
        as_of_times, build_historical_extracts(items_df, as_of_times)
    ):
        completed_at = col("delivery_completed_at")
        snapshot_df = items_df.filter(
            col("box_assigned_at") <= timestamp_literal(as_of)
        ).withColumn(
            "delivery_completed_at",
            when(completed_at <= timestamp_literal(as_of), completed_at),
        )
        assert values(historical_df) == values(training_extract(snapshot_df, as_of))

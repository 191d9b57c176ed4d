"""Tests that the training extract's lookup of normal-volume days is exact and stays compact as driver-days grow."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import col, floor, lit, make_dt_interval, when

from doorstep.functions.clock import timestamp_literal
from doorstep.operators.extract import training_extract
from doorstep.settings import TrainingDataRules
from doorstep.sources.scratch import BROADCAST_SETTING, materialize
from tests.building import values
from tests.measuring import measure_task_metrics

AS_OF, DAYS = datetime(2024, 4, 10, 3), 80
TWO_ITEMS_PER_DAY_RULES = TrainingDataRules(min_daily_volume=2)


def make_uniform_items(spark, num_drivers, as_of=AS_OF):
    """Generate synthetic items where the nth driver-day has a single route with exactly items 2n and 2n + 1."""
    item_id = col("id")
    route_id = floor(col("id") / 2)
    assigned_at = timestamp_literal(as_of - timedelta(days=DAYS)) + make_dt_interval(
        (route_id % DAYS).cast("int")
    )
    return spark.range(0, 2 * DAYS * num_drivers, numPartitions=2).select(
        item_id.alias("item_id"),
        floor(route_id / DAYS).alias("driver_id"),
        route_id.alias("route_id"),
        lit("a1").alias("sector_code"),
        lit("DELIVERY_COMPLETE").alias("status"),
        lit("NORMAL").alias("route_type"),
        assigned_at.alias("box_assigned_at"),
        (assigned_at + make_dt_interval(mins=(300 + item_id % 2).cast("int"))).alias(
            "delivery_completed_at"
        ),
        lit(None).cast("timestamp_ntz").alias("delivery_failed_at"),
    )


@pytest.mark.parametrize("as_of", [AS_OF, datetime(1970, 1, 10, 3)])
def test_extract_keeps_exactly_the_normal_volume_days(spark, as_of):
    nullable_item_id = when(col("item_id") % 6 != 0, col("item_id"))
    items = materialize(
        make_uniform_items(spark, 3, as_of).withColumn("item_id", nullable_item_id)
    )
    expected = [(route_id, 1) for route_id in range(3 * DAYS) if route_id % 3]
    assert (
        values(
            training_extract(items, as_of, TWO_ITEMS_PER_DAY_RULES),
            "route_id",
            "service_minutes",
        )
        == expected
    )


def test_no_extra_shuffle_when_driver_days_exceed_broadcast_limit(spark, tmp_path):
    session = spark.newSession()
    session.conf.set(BROADCAST_SETTING, "5000")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    extract = training_extract(
        materialize(make_uniform_items(session, 10)), AS_OF, TWO_ITEMS_PER_DAY_RULES
    )
    assert (
        measure_task_metrics(session, tmp_path, extract.collect).shuffled
        == 10 * 2 * DAYS
    )


def test_task_result_size_is_under_two_bytes_per_driver_day(spark, tmp_path):
    items = materialize(make_uniform_items(spark, 2000))
    metrics = measure_task_metrics(
        spark,
        tmp_path,
        lambda: materialize(training_extract(items, AS_OF, TWO_ITEMS_PER_DAY_RULES)),
    )
    assert metrics.fetched < 2 * 2000 * DAYS

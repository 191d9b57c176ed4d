"""Tests for query plan and scratch storage properties that matter at cluster scale."""

import re
from pathlib import Path

import pytest

from doorstep.queries import steps, training
from doorstep.sources.scratch import (
    CHECKPOINT_SETTING,
    MaterializedTable,
    materialize,
    scratch_scope,
    get_scratch_root,
)
from doorstep.sources.tables import create_small_df


def capture_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def test_extract_pushes_down_filters_and_shuffles_once(spark, small_dir, capsys):
    plan = capture_query_plan(training.training_extract(spark, small_dir), capsys)
    assert (
        "EqualTo(status,DELIVERY_COMPLETE)" in plan
        and "GreaterThanOrEqual(delivery_completed_at" in plan
    )
    assert len(re.findall(r"\(\d+\) Exchange", plan)) == 1


def test_daily_driver_volume_prunes_unused_columns(spark, small_dir, capsys):
    plan = capture_query_plan(training.daily_driver_volume(spark, small_dir), capsys)
    assert (
        "ReadSchema: struct<item_id:bigint,driver_id:bigint,box_assigned_at:timestamp_ntz>"
        in plan
    )


def test_string_columns_are_parsed_once(spark, small_dir, capsys):
    assert (
        capture_query_plan(steps.filter_valid_ranges(spark, small_dir), capsys).count(
            "RLIKE"
        )
        == 4
    )


@pytest.mark.parametrize(
    "query", [training.route_gaps, training.training_set, training.route_eta]
)
def test_skewed_keys_are_sliced_without_cross_joins_or_python_udfs(
    strained_spark, messy_dir, capsys, query
):
    plan = capture_query_plan(query(strained_spark, messy_dir), capsys)
    assert re.search(r"hashpartitioning\([^)]*_slice", plan)
    assert not re.search("CartesianProduct|NestedLoop|Python", plan)


def test_lookup_is_broadcast_only_below_threshold(spark, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.doorstep.maxBroadcastBytes", "1000")
    for text, is_broadcast in (("short", True), (1000 * "x", False)):
        table = MaterializedTable.store(
            create_small_df(session, [(1, text)], "id bigint, text string")
        )
        assert (
            "Broadcast"
            in capture_query_plan(session.range(9).join(table.lookup, "id"), capsys)
        ) == is_broadcast


def test_lookup_above_broadcast_threshold_enables_skew_join_optimization(spark):
    session = spark.newSession()
    conf_key = "spark.sql.adaptive.forceOptimizeSkewedJoin"
    session.conf.unset(conf_key)
    session.conf.set("spark.doorstep.maxBroadcastBytes", "0")
    session.range(9).join(MaterializedTable.store(session.range(1)).lookup, "id")
    assert session.conf.get(conf_key) == "true"


def test_scratch_uses_shared_directory_and_scope_deletes_only_its_own_files(spark):
    def get_first_input_file(df):
        return Path(df.inputFiles()[0].removeprefix("file://"))

    unscoped_file = get_first_input_file(materialize(spark.range(1)))
    with scratch_scope():
        scoped_file = get_first_input_file(materialize(spark.range(1)))
        assert scoped_file.exists()
    assert unscoped_file.exists() and not scoped_file.exists()
    assert unscoped_file.is_relative_to(
        spark.conf.get(CHECKPOINT_SETTING, get_scratch_root(spark)).removeprefix(
            "file:"
        )
    )

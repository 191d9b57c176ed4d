"""Test stored table loads and updates for idempotency, incremental merges and failure recovery."""

import re
from datetime import date, datetime, timedelta

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error, when

from doorstep.functions.clock import timestamp_literal
from doorstep.operators.extract import training_extract
from doorstep.operators.rows import net
from doorstep.plans.backfill import backfill
from doorstep.plans.item_tables import (
    DatePartitionedItemTable,
    RangePartitionedItemTable,
)
from doorstep.plans.stored_extract import IncrementalExtract
from doorstep.sources.commits import LogStructuredTable
from doorstep.sources.files import HadoopPath
from doorstep.sources.tables import DELIVERY_ITEMS, ITEM_CHANGES, create_small_df
from tests.building import ASSIGNED_AT, build, make_item, values
from tests.measuring import measure_task_metrics
from tests.messy_tables import AS_OF


@pytest.fixture
def items(spark, messy_dir):
    return DELIVERY_ITEMS.load(spark, messy_dir)


@pytest.fixture
def changes(spark, messy_dir):
    return ITEM_CHANGES.load(spark, messy_dir)


def test_load_raises_on_missing_columns(spark, items, tmp_path):
    items.drop("status", "route_id").write.parquet(
        str(tmp_path / "delivery_items.parquet")
    )
    with pytest.raises(ValueError, match="route_id, status"):
        DELIVERY_ITEMS.load(spark, str(tmp_path))


def test_reload_overwrites_only_matching_date_partitions(spark, tmp_path):
    next_day = ASSIGNED_AT + timedelta(days=1)
    rows = [
        make_item(1, None),
        make_item(1, None),
        make_item(2, None, box_assigned_at=next_day),
        make_item(3, None, box_assigned_at=None),
    ]
    table = DatePartitionedItemTable(spark, str(tmp_path))
    assert table.read().count() == 0
    for batch in (rows, rows, [make_item(4, None, box_assigned_at=next_day)], []):
        table.load(build(spark, DELIVERY_ITEMS, batch))
    sunday = date(2024, 1, 7)
    monday = date(2024, 1, 8)
    assert values(table.read(), "item_id", "assign_date") == [
        (1, sunday),
        (1, sunday),
        (3, None),
        (4, monday),
    ]


def test_incremental_and_replayed_merges_match_full_merge(
    spark, items, changes, tmp_path
):
    full_table = RangePartitionedItemTable(spark, str(tmp_path / "whole"))
    incremental_table = RangePartitionedItemTable(spark, str(tmp_path / "sliced"))
    full_table.load(items)
    full_table.merge(changes)
    assert values(full_table.unapplied()) == values(changes.filter("item_id IS NULL"))

    incremental_table.load(items)
    for predicate in ("change_id < 400", "change_id >= 400", "true", "change_id < 400"):
        incremental_table.merge(changes.filter(predicate))
    assert values(incremental_table.read()) == values(full_table.read())


def test_merge_rewrites_only_affected_file(spark, tmp_path):
    table = RangePartitionedItemTable(spark, str(tmp_path), rows_per_file=100)
    table.load(
        build(
            spark, DELIVERY_ITEMS, [make_item(i * 7 % 1000, None) for i in range(1000)]
        )
    )
    initial_files = set(table.files())
    table.merge(
        build(
            spark,
            ITEM_CHANGES,
            [
                make_item(
                    250, None, change_id=1, change_type="UPDATE", status="RETURNED"
                )
            ],
        )
    )
    assert (
        len(initial_files),
        len(initial_files - set(table.files())),
        len(set(table.files()) - initial_files),
    ) == (10, 1, 1)
    assert values(table.read().groupBy("status").count()) == [
        ("DELIVERY_COMPLETE", 999),
        ("RETURNED", 1),
    ]


def test_read_for_run_prunes_partitions_before_lookback(spark, items, tmp_path, capsys):
    table = DatePartitionedItemTable(spark, str(tmp_path))
    table.load(items)
    extract = training_extract(DELIVERY_ITEMS.conform(table.read_for_run(AS_OF)), AS_OF)
    extract.explain("formatted")
    assert re.search(
        r"PartitionFilters: \[.*assign_date#\d+ >= 2024-01-11", capsys.readouterr().out
    )
    assert values(extract) == values(training_extract(items, AS_OF))


def test_daily_update_reads_and_shuffles_less_than_full_rebuild(
    spark, medium_dir, tmp_path
):
    items, changes = (
        table.load(spark, medium_dir) for table in (DELIVERY_ITEMS, ITEM_CHANGES)
    )
    extract = IncrementalExtract(spark, str(tmp_path / "extract"))
    extract.create(items, AS_OF)
    update_metrics = measure_task_metrics(
        spark,
        tmp_path,
        lambda: extract.advance(items, changes, AS_OF + timedelta(days=1)),
    )
    rebuild_metrics = measure_task_metrics(
        spark,
        tmp_path,
        lambda: training_extract(items, AS_OF).write.parquet(str(tmp_path / "new")),
    )
    assert update_metrics.read < rebuild_metrics.read < 3.5 * items.count()
    assert update_metrics.shuffled < rebuild_metrics.shuffled


def test_failed_merge_leaves_table_unchanged(spark, items, changes, tmp_path):
    table = RangePartitionedItemTable(spark, str(tmp_path))
    table.load(items)
    failing_status = when(col("item_id").isNull(), raise_error("stopped")).otherwise(
        col("status")
    )
    with pytest.raises(PySparkException, match="stopped"):
        table.merge(changes.withColumn("status", failing_status))
    assert values(table.read(), *items.columns) == values(items)
    table.merge(changes)
    assert table.read().filter("change_id IS NOT NULL").count() > 0


def test_incremental_extract_matches_full_rebuild_after_each_update(
    spark, items, changes, tmp_path
):
    table = RangePartitionedItemTable(spark, str(tmp_path / "items"))
    extract = IncrementalExtract(spark, str(tmp_path / "extract"))
    table.load(items)
    extract.create(items, AS_OF)
    pending = changes
    for as_of in (AS_OF + timedelta(days=1), AS_OF + timedelta(days=3)):
        previous_snapshot = table.read()
        is_due = col("changed_at") <= timestamp_literal(as_of)
        deltas = values(extract.advance(previous_snapshot, pending, as_of))
        assert (
            deltas
            and values(extract.advance(previous_snapshot, pending, as_of)) == deltas
        )
        table.merge(pending.filter(is_due))
        pending = pending.filter(~is_due)
        assert values(extract.read()) == values(training_extract(table.read(), as_of))
    with pytest.raises(ValueError, match="could follow"):
        extract.advance(items, changes, AS_OF + timedelta(days=2))


def test_restarted_backfill_skips_completed_versions(spark, items, tmp_path):
    first_summary = backfill(
        items, date(2024, 4, 9), date(2024, 4, 9), str(tmp_path)
    ).first()
    means = spark.read.parquet(str(tmp_path / first_summary.model_version / "means"))
    assert values(means.filter("level = 'global'"), "row_count") == [
        (first_summary.train_rows,)
    ]

    single_item = build(spark, DELIVERY_ITEMS, [make_item(1, datetime(2024, 4, 1, 9))])
    rerun_summaries = backfill(
        single_item, date(2024, 4, 9), date(2024, 4, 10), str(tmp_path)
    )
    assert values(rerun_summaries) == [
        tuple(first_summary),
        ("20240410T120000", 0, 0, 0, 0, None, None, None),
    ]


def test_compaction_preserves_log_structured_table_contents(spark, tmp_path):
    table = LogStructuredTable(
        HadoopPath(spark, str(tmp_path)), "name string, delta bigint", net, fold_every=2
    )
    for batch_id in (0, 1, 2, 2, 3, 4):
        table.append(
            batch_id,
            create_small_df(
                spark, [("kept", 1), ("flickering", (-1) ** batch_id)], table.schema
            ),
        )
    assert (
        values(table.read())
        == values(table.entries())
        == [("flickering", 1), ("kept", 5)]
    )
    assert values(table.read(before=4)) == [("kept", 4)]
    assert table.superseded() == [
        table.commits.folder(batch_id) for batch_id in (0, 1, 2)
    ]

"""Tests for the CLI. Published run artifacts and scoring are covered in test_publishing.py."""

import json
import shutil

import pytest

from doorstep.cli import main
from doorstep.queries import plain_sql
from doorstep.queries.catalog import all_queries
from doorstep.sources.tables import DELIVERY_ITEMS
from tests.comparing import assert_same_rows, run_sql


@pytest.fixture
def stated(small_dir):
    return lambda query_name: run_sql(plain_sql.build_statement(query_name), small_dir)


def test_list_prints_every_query_with_description(capsys):
    main(["list"])
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(all_queries())
    assert all(descriptions.values())


def test_query_writes_result_to_parquet(spark, small_dir, stated, tmp_path):
    main(
        [
            "query",
            "daily_driver_volume",
            small_dir,
            "--output",
            str(tmp_path / "result"),
        ]
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "result")).toArrow(),
        stated("daily_driver_volume"),
    )


def test_single_day_backfill_matches_same_day_in_full_week_backfill(
    spark, small_dir, stated, tmp_path, capsys
):
    main(
        [
            "backfill",
            f"{small_dir}/delivery_items.parquet",
            str(tmp_path),
            "2024-04-06",
            "2024-04-06",
        ]
    )
    assert (
        json.loads(capsys.readouterr().out) in stated("backfill_daily_runs").to_pylist()
    )


def test_screen_prints_counts_by_rejection_reason(
    spark, small_dir, stated, tmp_path, capsys
):
    main(["screen", f"{small_dir}/extract_rows.parquet", str(tmp_path)])
    reason_counts = {
        row["reason"]: row["count"]
        for row in map(json.loads, capsys.readouterr().out.splitlines())
    }
    assert (
        reason_counts
        == stated("validate_training_input").to_pandas().reason.value_counts().to_dict()
    )

"""Tests for the model publishing sequence and recovery from a failure at each step."""

import json
from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from doorstep.cli import main
from doorstep.functions.clock import version_of
from doorstep.model.boosting import fit_model
from doorstep.operators.cleaning import EmptyExtractError
from doorstep.operators.training_set import TrainingSet
from doorstep.plans.daily_run import run_training
from doorstep.plans.item_tables import RangePartitionedItemTable
from doorstep.plans.model_store import ModelStore
from doorstep.plans.pointers import rebuild_pointers
from doorstep.plans.refresh import QuoteStore, run_daily_refresh
from doorstep.plans.run_record import build_run_record
from doorstep.plans.scoring import score_stops
from doorstep.reports.registry import audit_runs
from doorstep.settings import BoostingConfig
from doorstep.sources.tables import (
    ARTIFACT_FILES,
    DELIVERY_ITEMS,
    ITEM_CHANGES,
    PLANNED_STOPS,
)
from tests.building import build, values

TODAY = datetime(2024, 4, 10, 3)
YESTERDAY = TODAY - timedelta(days=1)
VERSION = version_of(TODAY)


@pytest.fixture(scope="module")
def fit(spark, small_dir):
    return fit_model(
        TrainingSet.from_items(DELIVERY_ITEMS.load(spark, small_dir), TODAY),
        BoostingConfig(max_rounds=2),
    )


@pytest.fixture(scope="module")
def record(fit):
    return build_run_record(TODAY, fit.training, fit.metrics())


@pytest.fixture
def store(spark, tmp_path, fit, record):
    model_store = ModelStore.at(spark, str(tmp_path / "store"))
    model_store.write_bundle(
        fit.bundle, {**record, "model_version": version_of(YESTERDAY)}
    )
    model_store.publish(version_of(YESTERDAY))
    return model_store


@pytest.fixture
def no_items(spark):
    return build(spark, DELIVERY_ITEMS, [])


def written_at(store):
    return {
        path: path.stat().st_mtime_ns
        for path in Path(store.root.path).rglob("*")
        if path.is_file()
    }


def make_run_files(deployment, body):
    run_dir = f"{deployment}/artifacts/{VERSION}"
    return [
        {"object_key": f"{run_dir}/model_bundle"},
        {"object_key": f"{run_dir}/metadata.json", "body": body},
    ]


def test_failed_run_leaves_store_unchanged(store, no_items):
    initial_mtimes = written_at(store)
    with pytest.raises(EmptyExtractError):
        run_training(no_items, TODAY, store.root.path)
    assert written_at(store) == initial_mtimes


@pytest.mark.parametrize(
    "stopped", ["before the metadata", "within the metadata", "before the pointer"]
)
def test_interrupted_run_resumes_without_retraining(
    store, fit, record, no_items, stopped
):
    store.write_bundle(fit.bundle, record)
    if stopped == "within the metadata":
        # Simulate a truncated metadata file.
        Path(store.root.path, "artifacts", VERSION, "metadata.json").write_text(
            '{"model_ver'
        )
    if stopped == "before the pointer":
        store.write_metadata(record)
    assert store.latest_version() == version_of(YESTERDAY)
    assert (
        store.load_bundle(store.latest_version()).best_iteration
        == fit.bundle.best_iteration
    )

    assert (
        run_training(no_items, TODAY, store.root.path).first().test_rmse
        == record["metrics"]["test_rmse"]
    )
    assert store.latest_version() == VERSION

    published_mtimes = written_at(store)
    for as_of in (TODAY, YESTERDAY):
        run_training(no_items, as_of, store.root.path)
    assert written_at(store) == published_mtimes
    with pytest.raises(FileExistsError):
        store.write_metadata(record)


def test_partial_bundle_is_never_published_and_is_retained_when_replaced(
    store, fit, record
):
    partial_file = Path(
        store.root.path, "artifacts", VERSION, "model_bundle", "trees", "leftover"
    )
    partial_file.parent.mkdir(parents=True)
    partial_file.touch()
    with pytest.raises(FileNotFoundError):
        store.publish(VERSION)
    store.write_bundle(fit.bundle, record)
    store.publish(VERSION)
    assert store.complete_versions() == [version_of(YESTERDAY), VERSION]
    assert not partial_file.exists() and any(
        path.name == "leftover" for path in written_at(store)
    )


def test_refresh_is_idempotent_and_leaves_store_unchanged_on_failure(
    spark, store, no_items, small_dir, tmp_path
):
    table_path = str(tmp_path / "items")
    stops_df = PLANNED_STOPS.load(spark, small_dir)
    item_table = RangePartitionedItemTable(spark, table_path)
    quote_store = QuoteStore(spark, store.root.path)
    item_table.load(no_items)
    quote_store.quote(stops_df)
    initial_mtimes = written_at(store)
    with pytest.raises(EmptyExtractError):
        run_daily_refresh(
            item_table, build(spark, ITEM_CHANGES, []), stops_df, TODAY, store.root.path
        )
    assert written_at(store) == initial_mtimes

    item_table.load(DELIVERY_ITEMS.load(spark, small_dir))
    input_paths = [
        f"{small_dir}/{source.name}.parquet" for source in (ITEM_CHANGES, PLANNED_STOPS)
    ]
    command = [
        "refresh",
        table_path,
        *input_paths,
        store.root.path,
        f"--as-of={TODAY}",
        "--max-rounds=2",
    ]
    main(command)
    assert quote_store.read().count() == stops_df.count()
    assert (
        quote_store.read().agg(F.max("model_version")).first()[0]
        == store.latest_version()
        == VERSION
    )
    refreshed_state = written_at(store), item_table.files()
    main(command)
    assert (written_at(store), item_table.files()) == refreshed_state


def test_export_contains_all_scoring_artifacts(spark, store, fit, tmp_path):
    main(["export", store.root.path, str(tmp_path / "export")])
    nodes_df, codes_df, means_df = (
        spark.read.parquet(str(tmp_path / "export" / name))
        for name in ("nodes", "codes", "means")
    )
    assert nodes_df.count() == sum(map(len, fit.bundle.trees))
    assert values(codes_df) == values(fit.bundle.encoder.code_table(spark))
    assert values(means_df) == values(fit.bundle.means.table.rows)


def test_scoring_requires_published_run(spark, small_dir, tmp_path):
    with pytest.raises(FileNotFoundError, match="No run is published"):
        score_stops(
            PLANNED_STOPS.load(spark, small_dir),
            str(tmp_path),
            str(tmp_path / "scores"),
        )


def test_cli_trains_and_scores(spark, small_dir, tmp_path, capsys):
    root = str(tmp_path / "모델")
    scores_path = str(tmp_path / "scores")
    main(
        [
            "train",
            f"{small_dir}/delivery_items.parquet",
            root,
            "--as-of=2024-04-10T12:00+09:00",
            "--max-rounds=2",
        ]
    )
    main(["score", f"{small_dir}/planned_stops.parquet", root, scores_path])

    pointer = json.loads(Path(root, "latest.json").read_text(encoding="utf-8"))
    assert pointer == {
        "model_version": VERSION,
        "trained_at": "2024-04-10T12:00:00+09:00",
        "output_root": root,
        "model_path": f"artifacts/{VERSION}/model_bundle",
        "metadata_path": f"artifacts/{VERSION}/metadata.json",
    }
    metadata = json.loads(
        Path(root, pointer["metadata_path"]).read_text(encoding="utf-8")
    )
    assert len(metadata["metrics"]) == 14
    assert (metadata["metrics"] | metadata["dataset"]).items() <= json.loads(
        capsys.readouterr().out
    ).items()
    stops_df = PLANNED_STOPS.load(spark, small_dir)
    assert values(
        spark.read.parquet(scores_path).filter(col("predicted_minutes") > 0),
        *stops_df.columns,
    ) == values(stops_df)


def test_complete_run_requires_valid_json_object_with_matching_version(spark):
    # The malformed JSON bodies are synthetic test data.
    valid_json = json.dumps({"model_version": VERSION})
    bodies_by_state = {
        "complete": [
            valid_json,
            f" \n{valid_json}\n",
            valid_json[:-1] + ', "dataset": 3, "metrics": [], "a": 1, "a": 2}',
        ],
        "unreadable": [
            None,
            "",
            "null",
            f"[{valid_json}]",
            valid_json[:-1],
            f"{valid_json}]",
            f"{valid_json}}}",
            2 * valid_json,
            f'{valid_json}, "x"',
        ],
        "wrong_version": [
            "{}",
            valid_json.lower(),
            json.dumps({"model_version": [VERSION]}),
        ],
    }
    cases = [
        (f"{state}-{i}", state, body)
        for state in bodies_by_state
        for i, body in enumerate(bodies_by_state[state])
    ]
    files_df = build(
        spark,
        ARTIFACT_FILES,
        [file for name, _, body in cases for file in make_run_files(name, body)],
    )
    assert values(audit_runs(files_df), "deployment", "state") == [
        case[:2] for case in cases
    ]


def test_rebuild_pointers_overwrites_existing_and_writes_only_under_root(
    spark, tmp_path
):
    body = json.dumps({"model_version": VERSION})
    old_pointer = tmp_path / "root" / "prod" / "latest.json"
    old_pointer.parent.mkdir(parents=True)
    old_pointer.write_text("{}")
    files_df = build(
        spark, ARTIFACT_FILES, make_run_files("prod", body) + make_run_files("..", body)
    )
    rebuild_pointers(files_df, str(tmp_path / "root"))
    assert (
        json.loads(old_pointer.read_text())["model_path"]
        == f"prod/artifacts/{VERSION}/model_bundle"
    )
    assert [path.parent.parent.name for path in tmp_path.rglob("latest.json")] == [
        "root",
        "root",
    ]

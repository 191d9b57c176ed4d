"""Queries that publish training runs, score with published models and inspect the model registry."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col

from doorstep.functions.clock import version_of
from doorstep.functions.deliveries import time_block
from doorstep.functions.metrics import ERROR_METRICS, TOLERANCES
from doorstep.model.bundle import PREDICTION
from doorstep.model.stopping import find_stopping_points
from doorstep.operators.eta import route_arrivals
from doorstep.plans.daily_run import (
    simulate_interruption,
    simulate_restart,
    run_training,
    stage_bundle,
)
from doorstep.plans.item_tables import RangePartitionedItemTable
from doorstep.plans.model_store import ModelStore
from doorstep.plans.pointers import rebuild_pointers
from doorstep.plans.refresh import QuoteStore, run_daily_refresh
from doorstep.plans.run_record import build_run_record
from doorstep.plans.scoring import SCORE_COLUMNS, score_stops
from doorstep.queries.snapshot import (
    AS_OF,
    fit_snapshot_model,
    new_output_path,
    publish_to_scratch,
    load_training_set,
)
from doorstep.reports import registry
from doorstep.settings import CATEGORICAL_FEATURES
from doorstep.sources.files import HadoopPath
from doorstep.sources.tables import (
    ARTIFACT_FILES,
    BOOSTING_ROUNDS,
    DELIVERY_ITEMS,
    ITEM_CHANGES,
    PLANNED_STOPS,
)


def training_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily training job and return its version, published paths, counts and metrics."""
    return run_training(
        DELIVERY_ITEMS.load(spark, data_dir), AS_OF, new_output_path(spark)
    )


def training_run_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a failure during publishing followed by a restart, and return the state visible to readers."""
    return simulate_restart(
        DELIVERY_ITEMS.load(spark, data_dir), AS_OF, new_output_path(spark)
    )


def resumable_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log of a run interrupted after round 100 and resumed from its checkpoint until early stopping."""
    return simulate_interruption(
        DELIVERY_ITEMS.load(spark, data_dir), AS_OF, new_output_path(spark)
    )


def next_day_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the next day's changes, retrain and requote, then return each planned stop's first and current quote."""
    items = RangePartitionedItemTable(spark, new_output_path(spark))
    stops = PLANNED_STOPS.load(spark, data_dir)
    items.load(DELIVERY_ITEMS.load(spark, data_dir))
    root = publish_to_scratch(spark, data_dir)
    QuoteStore(spark, root).quote(stops)
    return run_daily_refresh(
        items,
        ITEM_CHANGES.load(spark, data_dir),
        stops,
        AS_OF + timedelta(days=1),
        root,
    )


def export_model_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the published model as a table of tree nodes for auditing or external scoring."""
    store = ModelStore.at(spark, publish_to_scratch(spark, data_dir))
    return store.load_bundle(store.latest_version()).export(
        HadoopPath(spark, new_output_path(spark))
    )


def publish_model_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predictions for every known area, weekday and hour, before saving and after reloading the bundle."""
    fit = fit_snapshot_model(spark, data_dir)
    store = ModelStore.at(spark, new_output_path(spark))
    store.write_bundle(fit.bundle, build_run_record(AS_OF, fit.training, fit.metrics()))
    reloaded = store.load_bundle(version_of(AS_OF))
    fitted_predictions = fit.bundle.predict_each(reloaded.known_inputs())
    comparison = reloaded.predict_each(
        fitted_predictions.select(
            *CATEGORICAL_FEATURES, col(PREDICTION).alias("fitted_minutes")
        )
    )
    return comparison.select(
        *CATEGORICAL_FEATURES,
        time_block(labels=reloaded.hour_labels).alias("time_block"),
        "mean_minutes",
        "fitted_minutes",
        col(PREDICTION).alias("reloaded_minutes"),
    )


def publish_run_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a run's JSON metadata with the mean baseline's metrics and read it back as one row."""
    array_fields = (
        "feature_columns",
        "categorical_features",
        "allowed_hours",
        "filters.quartiles_kept",
    )
    return _round_trip_baseline_record(spark, data_dir).select(
        "model_version",
        "trained_at",
        *(
            array_join(col(path).cast("array<string>"), ",").alias(path.split(".")[-1])
            for path in array_fields
        ),
        "dataset.*",
        "split_summary.*",
        *(f"metrics.test_{metric}" for metric in ERROR_METRICS),
        *(f"metrics.{name}" for name in TOLERANCES),
    )


def sink_model_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a model bundle, reload it and return its mean tables."""
    root = new_output_path(spark)
    stage_bundle(DELIVERY_ITEMS.load(spark, data_dir), AS_OF, root)
    return ModelStore.at(spark, root).load_bundle(version_of(AS_OF)).means.table.rows


def sink_run_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the run metadata, reload it and return the fourteen baseline metrics, one per row."""
    return (
        _round_trip_baseline_record(spark, data_dir)
        .select("metrics.*")
        .unpivot([], None, "metric", "value")
    )


def score_with_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict minutes per item for each planned stop, using the bundle referenced by the latest-version pointer."""
    scores = score_stops(
        PLANNED_STOPS.load(spark, data_dir),
        publish_to_scratch(spark, data_dir),
        new_output_path(spark),
    )
    return scores.select("stop_id", *CATEGORICAL_FEATURES, *SCORE_COLUMNS)


def route_eta_with_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each planned stop's arrival and departure from travel time and the published model's predictions."""
    scores = score_stops(
        PLANNED_STOPS.load(spark, data_dir),
        publish_to_scratch(spark, data_dir),
        new_output_path(spark),
    )
    return route_arrivals(scores, PREDICTION)


def latest_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a pointer to each deployment's latest complete run and return those runs."""
    return rebuild_pointers(
        ARTIFACT_FILES.load(spark, data_dir), new_output_path(spark)
    )


def run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each complete run's counts and test metrics, with its error relative to the previous run."""
    return registry.build_run_history(ARTIFACT_FILES.load(spark, data_dir))


def registry_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each run directory's status (complete, or the problem found) and storage usage."""
    return registry.audit_runs(ARTIFACT_FILES.load(spark, data_dir))


def early_stopping_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the best round and the early stopping round for each logged experimental fit."""
    return find_stopping_points(BOOSTING_ROUNDS.load(spark, data_dir))


def _round_trip_baseline_record(spark: SparkSession, data_dir: str) -> DataFrame:
    training = load_training_set(spark, data_dir)
    store = ModelStore.at(spark, new_output_path(spark))
    store.write_metadata(build_run_record(AS_OF, training, training.baseline_metrics()))
    return store.read_metadata(version_of(AS_OF))

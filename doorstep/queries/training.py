"""Queries that build training data from delivery items, then fit and evaluate the mean baseline."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from doorstep.functions.deliveries import time_block
from doorstep.model.categories import category_codes
from doorstep.operators.eta import route_arrivals
from doorstep.operators.extract import driver_days
from doorstep.plans.backfill import backfill
from doorstep.plans.stored_extract import IncrementalExtract
from doorstep.queries.snapshot import (
    AS_OF,
    load_extract,
    load_gaps,
    new_output_path,
    load_training_set,
)
from doorstep.reports import baselines
from doorstep.settings import FEATURES, TARGET
from doorstep.sources.tables import DELIVERY_ITEMS, ITEM_CHANGES, PLANNED_STOPS


def daily_driver_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each driver's items per local day and flag the normal-volume days."""
    return driver_days(DELIVERY_ITEMS.load(spark, data_dir), AS_OF)


def route_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every historical completion with the time since the previous completion on its route."""
    return load_gaps(spark, data_dir)


def training_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labelled completions from normal-volume driver-days in the last 90 days."""
    return load_extract(spark, data_dir)


def incremental_training_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply one day of changes to the persisted extract and return the labelled rows added and removed."""
    items = DELIVERY_ITEMS.load(spark, data_dir)
    extract = IncrementalExtract(spark, new_output_path(spark))
    extract.create(items, AS_OF)
    return extract.advance(
        items, ITEM_CHANGES.load(spark, data_dir), AS_OF + timedelta(days=1)
    )


def training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model's input rows: trimmed, numbered chronologically, split and joined to their baseline mean."""
    rows = load_training_set(spark, data_dir).rows()
    return rows.select(
        "position", "split", "item_id", "route_id", "completed_at", *FEATURES, TARGET
    )


def backfill_daily_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the last seven daily runs from point-in-time data and return each run's counts, cutoffs and global mean."""
    last_day = AS_OF.date()
    return backfill(
        DELIVERY_ITEMS.load(spark, data_dir),
        last_day - timedelta(days=6),
        last_day,
        new_output_path(spark),
    )


def mean_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean minutes per item at each level: area and hour, area, hour and global."""
    means = load_training_set(spark, data_dir).means.table.rows
    return means.select(
        "level",
        "area",
        "hour",
        time_block().alias("time_block"),
        "row_count",
        "mean_minutes",
    )


def mean_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each planned stop's mean service time at the most granular level that matches its area or hour."""
    stops = load_training_set(spark, data_dir).means.attach_all(
        PLANNED_STOPS.load(spark, data_dir)
    )
    mean_cols = ("area_block_mean", "area_mean", "block_mean", "mean_minutes")
    return stops.select("stop_id", "area", "hour", *mean_cols, "level")


def route_eta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each planned stop's arrival and departure from travel time and the mean minutes per item."""
    stops = load_training_set(spark, data_dir).means.attach(
        PLANNED_STOPS.load(spark, data_dir)
    )
    return route_arrivals(stops, "mean_minutes")


def encode_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model's category codes for area, weekday and hour, and the values unseen in training."""
    return category_codes(load_training_set(spark, data_dir).tally)


def fallback_mean_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the mean baseline on each split."""
    return load_training_set(spark, data_dir).baseline_metrics()


def fallback_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each split falls back to a coarser mean, and the resulting error."""
    return baselines.compute_fallback_coverage(load_training_set(spark, data_dir))


def baseline_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a constant baseline with increasingly granular means, on the test split and the untrimmed test period."""
    return baselines.compare_baselines(load_training_set(spark, data_dir))


def metric_confidence_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap 95% confidence intervals for the mean baseline's test errors, to separate run-to-run changes from noise."""
    training = load_training_set(spark, data_dir)
    return baselines.bootstrap_metrics(
        training.means.attach(training.tally_of("test")), "mean_minutes"
    )


def daily_retrain_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the mean baseline's next-day error over two weeks of daily runs, with 7-, 30- and 90-day lookbacks."""
    first_day = AS_OF.date() - timedelta(days=14)
    last_day = AS_OF.date() - timedelta(days=1)
    items = DELIVERY_ITEMS.load(spark, data_dir)
    return baselines.backtest_daily_means(
        items, first_day, last_day, lookbacks=(7, 30, 90)
    )

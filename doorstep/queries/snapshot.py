"""Shared query helpers: the snapshot timestamp and the datasets derived from a data directory's input tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from doorstep.model.boosting import FitResult, fit_model
from doorstep.operators.cleaning import CleanedExtract, clean_extract
from doorstep.operators.extract import training_extract
from doorstep.operators.gaps import route_gaps
from doorstep.operators.training_set import TrainingSet
from doorstep.plans.daily_run import run_training
from doorstep.sources.scratch import create_scratch_dir
from doorstep.sources.tables import DELIVERY_ITEMS, EXTRACT_ROWS

# Snapshot time of the item table, in UTC. Also the start time of that day's run.
AS_OF = datetime(2024, 4, 10, 3, 0)


def load_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the snapshot's completions with the gap since the previous completion on each route."""
    return route_gaps(DELIVERY_ITEMS.load(spark, data_dir))


def load_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training extract from the snapshot."""
    return training_extract(DELIVERY_ITEMS.load(spark, data_dir), AS_OF)


def load_depot_rows(spark: SparkSession, data_dir: str) -> CleanedExtract:
    """Load and clean the rows received from other depots."""
    return clean_extract(EXTRACT_ROWS.load(spark, data_dir))


def load_training_set(spark: SparkSession, data_dir: str) -> TrainingSet:
    """Build the training set from the snapshot."""
    return TrainingSet.from_extract(load_extract(spark, data_dir))


def fit_snapshot_model(spark: SparkSession, data_dir: str) -> FitResult:
    """Fit a model on the snapshot's training set."""
    return fit_model(load_training_set(spark, data_dir))


def publish_to_scratch(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> str:
    """Train on the snapshot, publish the run under a new scratch root and return that root."""
    root = new_output_path(spark)
    run_training(DELIVERY_ITEMS.load(spark, data_dir), as_of, root)
    return root


def new_output_path(spark: SparkSession) -> str:
    """Return a path in the shared scratch space that does not exist yet."""
    return (create_scratch_dir(spark, "query") / "output").path

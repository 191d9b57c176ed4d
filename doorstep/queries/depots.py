"""Queries over the labelled rows received from other depots as raw strings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from doorstep.operators.cleaning import clean_extract, validate_extract, valid_rows
from doorstep.plans.intake import screen_extract, write_splits
from doorstep.queries.snapshot import (
    load_depot_rows,
    new_output_path,
    load_training_set,
)
from doorstep.reports import baselines, labels
from doorstep.sources.tables import EXTRACT_ROWS


def validate_training_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the valid and rejected rows, and return the rejected rows with their rejection reasons."""
    return screen_extract(
        EXTRACT_ROWS.load(spark, data_dir), new_output_path(spark)
    ).rejected


def preprocess_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid, typed rows in the middle two quartiles, with chronological position and time block."""
    return clean_extract(
        validate_extract(EXTRACT_ROWS.load(spark, data_dir))
    ).processed()


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows before and after each of the three cleaning steps."""
    return labels.build_cleaning_funnel(load_depot_rows(spark, data_dir))


def target_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the label's exact quartile boundaries and the row count per quartile."""
    return labels.summarize_quartiles(load_depot_rows(spark, data_dir))


def approx_target_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the label's quartile boundaries with a single-pass quantile sketch."""
    return labels.estimate_quartiles(valid_rows(EXTRACT_ROWS.load(spark, data_dir)))


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write chronological train, validation and test splits and return their summary."""
    return labels.summarize_splits(
        write_splits(EXTRACT_ROWS.load(spark, data_dir), new_output_path(spark))
    )


def depot_transfer_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate this depot's mean baseline on the other depots' valid rows, per area."""
    means = load_training_set(spark, data_dir).means
    return baselines.compute_transfer_errors(
        means, valid_rows(EXTRACT_ROWS.load(spark, data_dir))
    )

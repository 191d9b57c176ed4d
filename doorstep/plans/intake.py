"""Ingest labelled extracts from other depots."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from doorstep.operators.cleaning import (
    accepted_rows,
    clean_extract,
    validate_rows,
    rejected_rows,
    validate_extract,
)
from doorstep.settings import DEFAULT_RULES, TrainingDataRules
from doorstep.sources.scratch import scratch_scope
from doorstep.sources.tables import write_table


class ValidationResult(NamedTuple):
    """An extract's valid rows with typed columns, and its rejected rows with their raw values and a `reason`."""

    accepted: DataFrame
    rejected: DataFrame


def screen_extract(
    extract: DataFrame, output_path: str, rules: TrainingDataRules = DEFAULT_RULES
) -> ValidationResult:
    """Validate an extract, write its rows to new `accepted` and `rejected` directories, and return both tables."""
    validated_df = validate_rows(validate_extract(extract), rules)
    return ValidationResult(
        write_table(accepted_rows(validated_df), f"{output_path}/accepted"),
        write_table(rejected_rows(validated_df), f"{output_path}/rejected"),
    )


def write_splits(
    extract: DataFrame, output_path: str, rules: TrainingDataRules = DEFAULT_RULES
) -> DataFrame:
    """Clean an extract, write it to a new directory partitioned by `split`, and return the written table."""
    with scratch_scope():
        cleaned = clean_extract(validate_extract(extract), rules)
        cleaned.timeline.require_every_split()
        splits_df = cleaned.processed().withColumn(
            "split", cleaned.timeline.split_at(col("position"))
        )
        return write_table(splits_df, output_path, "split")

"""Extract cleaning: parse values, reject invalid rows, and trim the label to its middle quartiles.

The same rules apply to the daily run's typed extract and the string-typed rows that other depots send.
Columns beyond the required five pass through unchanged.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import col, count, count_if, lit, struct

from doorstep.functions.choices import first_failed_check
from doorstep.functions.deliveries import time_block
from doorstep.functions.parsing import parse_number, parse_time
from doorstep.operators.quantiles import (
    Quartiles,
    compute_exact_quartiles,
    in_quartiles,
    assign_quartile,
)
from doorstep.operators.rows import with_columns_evaluated_once
from doorstep.operators.splitting import Timeline
from doorstep.settings import DEFAULT_RULES, TARGET, TrainingDataRules
from doorstep.sources.scratch import materialize
from doorstep.sources.tables import require_columns

NUMERIC_COLUMNS = ("weekday", "hour", TARGET)
REQUIRED_COLUMNS = ("completed_at", "area", *NUMERIC_COLUMNS)


class EmptyExtractError(ValueError):
    """Raised when an extract has no rows."""

    def __init__(self) -> None:
        super().__init__("The extract has no rows.")


def validate_extract(extract_df: DataFrame) -> DataFrame:
    """Return the extract, or raise a ValueError if it lacks a required column or has no rows."""
    require_columns(extract_df, REQUIRED_COLUMNS, "The extract")
    if extract_df.isEmpty():
        raise EmptyExtractError
    return extract_df


def validate_rows(
    extract_df: DataFrame, rules: TrainingDataRules = DEFAULT_RULES
) -> DataFrame:
    """Add a `_parsed` struct of typed values and a rejection `_reason`, which is null for valid rows."""
    require_columns(extract_df, REQUIRED_COLUMNS, "The extract")
    schema = extract_df.schema
    parsed_struct = struct(
        parse_time(col("completed_at"), schema["completed_at"].dataType).alias(
            "completed_at"
        ),
        *(
            parse_number(col(name), schema[name].dataType).alias(name)
            for name in NUMERIC_COLUMNS
        ),
    )
    reason = first_failed_check(
        {
            "bad_time": parsed_value("completed_at").isNotNull(),
            "no_area": col("area").isNotNull(),
            "bad_weekday": parsed_value("weekday").isNotNull(),
            "bad_hour": parsed_value("hour").isNotNull(),
            "bad_minutes": parsed_value(TARGET).isNotNull(),
            "minutes_range": (parsed_value(TARGET) > rules.min_minutes)
            & (parsed_value(TARGET) <= rules.max_minutes),
            "weekday_range": parsed_value("weekday").between(0, 6),
            "outside_hours": parsed_value("hour").isin(*rules.operating_hours),
        }
    )
    return with_columns_evaluated_once(
        extract_df, {"_parsed": parsed_struct}
    ).withColumn("_reason", reason)


def parsed_value(name: str) -> Column:
    """Return a timestamp or number parsed by `validate_rows`, or null if parsing failed."""
    return col(f"_parsed.{name}")


def has_required_values() -> Column:
    """Check that a validated row has a parsed timestamp and non-null raw values in the other four columns."""
    is_complete = parsed_value("completed_at").isNotNull()
    for name in ("area", *NUMERIC_COLUMNS):
        is_complete &= col(name).isNotNull()
    return is_complete


def accepted_rows(validated_df: DataFrame) -> DataFrame:
    """Return the rows that passed `validate_rows`, with typed columns. A fractional weekday is truncated."""
    typed_cols = {
        "completed_at": parsed_value("completed_at"),
        "weekday": parsed_value("weekday").try_cast("int"),
        "hour": parsed_value("hour").try_cast("int"),
        TARGET: parsed_value(TARGET),
    }
    return (
        validated_df.filter(col("_reason").isNull())
        .withColumns(typed_cols)
        .drop("_parsed", "_reason")
    )


def rejected_rows(validated_df: DataFrame) -> DataFrame:
    """Return the rows that failed `validate_rows`, with their raw values and the first failed check as `reason`."""
    rejected_df = validated_df.filter(col("_reason").isNotNull())
    return rejected_df.withColumn("reason", col("_reason")).drop("_parsed", "_reason")


def valid_rows(
    extract_df: DataFrame, rules: TrainingDataRules = DEFAULT_RULES
) -> DataFrame:
    """Return an extract's valid rows, typed and untrimmed. Supports streaming DataFrames."""
    return accepted_rows(validate_rows(extract_df, rules))


@dataclass(frozen=True)
class CleanedExtract:
    """An extract's materialized valid rows and cleaning statistics. Build one with `clean_extract`.

    Attributes:
        valid: The valid rows, typed and untrimmed.
        raw_count: The number of input rows.
        filled_count: The number of rows with all required values.
        valid_count: The number of rows that passed validation.
        quartiles: The quartile boundaries of the valid labels.
        rules: The rules that were applied.
    """

    valid: DataFrame
    raw_count: int
    filled_count: int
    valid_count: int
    quartiles: Quartiles
    rules: TrainingDataRules

    @property
    def labelled(self) -> DataFrame:
        """The valid rows with their `target_quartile`."""
        return self.valid.withColumn(
            "target_quartile", assign_quartile(col(TARGET), *map(lit, self.quartiles))
        )

    @property
    def trimmed(self) -> DataFrame:
        """The rows in the retained quartiles. With tied labels, this can be far from half the rows, or empty."""
        return self.labelled.filter(
            in_quartiles(col(TARGET), self.quartiles, self.rules.quartiles_kept)
        )

    @cached_property
    def timeline(self) -> Timeline:
        """The trimmed rows in chronological order."""
        return Timeline.of(self.trimmed, self.rules, at_most=self.valid_count)

    def processed(self) -> DataFrame:
        """Return the trimmed rows with their chronological `position` and their `time_block`."""
        return self.timeline.with_position().withColumn("time_block", time_block())


def clean_extract(
    extract_df: DataFrame, rules: TrainingDataRules = DEFAULT_RULES
) -> CleanedExtract:
    """Scan an extract once, materialize its valid rows and compute their label quartiles."""
    observation = Observation()
    validated_df = validate_rows(extract_df, rules).observe(
        observation,
        count("*").alias("raw_count"),
        count_if(has_required_values()).alias("filled_count"),
        count_if(col("_reason").isNull()).alias("valid_count"),
    )
    valid_df = materialize(accepted_rows(validated_df))
    quartiles = compute_exact_quartiles(
        valid_df, TARGET, rules.min_minutes, rules.max_minutes
    )
    return CleanedExtract(valid_df, **observation.get, quartiles=quartiles, rules=rules)

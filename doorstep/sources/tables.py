"""The input tables and their declared schemas."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import DataType

from doorstep.functions.parsing import parse_time


def require_columns(df: DataFrame, columns: Iterable[str], source_name: str) -> None:
    """Raise a ValueError listing any required columns missing from `df`."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise ValueError(f"{source_name} lacks the columns: {', '.join(missing)}")


def write_table(df: DataFrame, path: str, *partition_cols: str) -> DataFrame:
    """Write `df` as Parquet and read it back. The path must not already exist."""
    df.write.parquet(path, partitionBy=list(partition_cols))
    return df.sparkSession.read.schema(df.schema).parquet(path)


def create_small_df(
    spark: SparkSession, rows: Sequence[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from a few driver-side rows via Arrow, so reading it starts no Python worker."""
    struct_type = DataType.fromDDL(schema)
    columns = {
        name: [row[index] for row in rows]
        for index, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(pa.table(columns), struct_type)


@dataclass(frozen=True)
class Table:
    """A table definition: its name and a mapping of column names to SQL types."""

    name: str
    columns: Mapping[str, str]

    @property
    def schema(self) -> str:
        """The schema as a DDL string."""
        return ", ".join(
            f"{name} {sql_type}" for name, sql_type in self.columns.items()
        )

    def load(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table from `<data_dir>/<name>.parquet`."""
        return self.read(spark, f"{data_dir}/{self.name}.parquet")

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Read Parquet with the declared schema. Raise on missing columns instead of filling them with nulls."""
        require_columns(spark.read.parquet(path), self.columns, path)
        return spark.read.schema(self.schema).parquet(path).select(*self.columns)

    def read_stream(
        self, spark: SparkSession, input_dir: str, **options: str
    ) -> DataFrame:
        """Stream Parquet files from `input_dir` and its subdirectories."""
        return (
            spark.readStream.schema(self.schema)
            .options(recursiveFileLookup="true", **options)
            .parquet(input_dir)
        )

    def conform(self, df: DataFrame) -> DataFrame:
        """Select and cast the columns of a catalog or database table to match the declared schema."""
        require_columns(df, self.columns, self.name)
        cast_exprs = {
            name: (
                parse_time(col(name), df.schema[name].dataType)
                if sql_type == "timestamp_ntz"
                else col(name).cast(sql_type)
            )
            for name, sql_type in self.columns.items()
        }
        return df.withColumns(cast_exprs).select(*self.columns)


DELIVERY_ITEMS = Table(
    "delivery_items",
    {
        "item_id": "bigint",
        "driver_id": "bigint",
        "route_id": "bigint",
        "sector_code": "string",
        "status": "string",
        "route_type": "string",
        "box_assigned_at": "timestamp_ntz",
        "delivery_completed_at": "timestamp_ntz",
        "delivery_failed_at": "timestamp_ntz",
    },
)

ITEM_CHANGES = Table(
    "delivery_item_changes",
    {
        "change_id": "bigint",
        "change_type": "string",
        "changed_at": "timestamp_ntz",
        **DELIVERY_ITEMS.columns,
    },
)

EXTRACT_ROWS = Table(
    "extract_rows",
    {
        "item_id": "bigint",
        "area": "string",
        "route_id": "bigint",
        "completed_at": "string",
        "weekday": "string",
        "hour": "string",
        "service_minutes": "string",
    },
)

PLANNED_STOPS = Table(
    "planned_stops",
    {
        "stop_id": "bigint",
        "route_id": "bigint",
        "stop_seq": "int",
        "area": "string",
        "weekday": "int",
        "hour": "int",
        "departs_at": "timestamp_ntz",
        "travel_seconds": "int",
        "item_count": "int",
        "note": "string",
    },
)

SERVED_PREDICTIONS = Table(
    "served_predictions",
    {
        "prediction_id": "bigint",
        "item_id": "bigint",
        "deployment": "string",
        "model_version": "string",
        "served_at": "timestamp_ntz",
        "area": "string",
        "weekday": "int",
        "hour": "int",
        "quoted_minutes": "double",
    },
)

ARTIFACT_FILES = Table(
    "artifact_files",
    {
        "object_key": "string",
        "written_at": "timestamp_ntz",
        "size_bytes": "bigint",
        "body": "string",
    },
)

BOOSTING_ROUNDS = Table(
    "boosting_rounds",
    {
        "fit_id": "bigint",
        "round_no": "int",
        "train_loss": "double",
        "valid_loss": "double",
    },
)

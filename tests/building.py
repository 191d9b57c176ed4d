"""Helpers for building small test DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from doorstep.operators.extract import EXTRACT
from doorstep.sources.tables import Table, create_small_df

ASSIGNED_AT = datetime(2024, 1, 7, 5)


def build(
    spark: SparkSession, table: Table, rows: Iterable[Mapping[str, Any]]
) -> DataFrame:
    """Build a DataFrame with the table's schema, filling omitted columns with null."""
    return create_small_df(
        spark, [[row.get(name) for name in table.columns] for row in rows], table.schema
    )


def make_item(
    item_id: int | None, completed_at: datetime | None, **overrides: Any
) -> dict[str, Any]:
    """Build a delivered item record for driver 1 on route 1, with optional field overrides."""
    return {
        "item_id": item_id,
        "driver_id": 1,
        "route_id": 1,
        "sector_code": "A1B22",
        "status": "DELIVERY_COMPLETE",
        "route_type": "NORMAL",
        "box_assigned_at": ASSIGNED_AT,
        "delivery_completed_at": completed_at,
        **overrides,
    }


def labelled(
    spark: SparkSession, samples: Iterable[tuple[str, int, int, int]]
) -> DataFrame:
    """An extract with one row per (area, weekday, hour, minutes), completed in that order."""
    rows = [
        (index, area, 1, ASSIGNED_AT + timedelta(minutes=index), weekday, hour, minutes)
        for index, (area, weekday, hour, minutes) in enumerate(samples)
    ]
    return create_small_df(spark, rows, EXTRACT.schema)


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples in ascending order."""
    selected_cols = columns or df.columns
    return [
        tuple(row) for row in df.select(*selected_cols).sort(*selected_cols).collect()
    ]

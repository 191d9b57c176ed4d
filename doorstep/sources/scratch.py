"""Intermediate tables in the cluster's shared checkpoint directory.

Reused results are materialized there as Parquet. This truncates lineage, survives executor loss
and enables column pruning downstream. Each scratch directory is newly created with a random
name, and these are the only paths the library ever deletes.
"""

from __future__ import annotations

import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, count, lit, octet_length

from doorstep.session import SKEW_SETTINGS, apply_default_settings
from doorstep.sources.files import HadoopPath
from doorstep.sources.tables import write_table

CHECKPOINT_SETTING = "spark.checkpoint.dir"
BROADCAST_SETTING = "spark.doorstep.maxBroadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024

# Estimated size of a row in a join's hash table, excluding string data.
_BYTES_PER_ROW = 40
_BYTES_PER_FIELD = 8

_scratch_scope_dirs: ContextVar[list[HadoopPath] | None] = ContextVar(
    "scratch_scope", default=None
)


def get_scratch_root(spark: SparkSession) -> str:
    """Return the checkpoint directory (`spark.checkpoint.dir`). Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="doorstep-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def create_scratch_dir(spark: SparkSession, purpose: str) -> HadoopPath:
    """Create an empty directory, deleted when the enclosing `scratch_scope` (or, if none, the application) exits."""
    scratch_dir = (
        HadoopPath(spark, get_scratch_root(spark)) / f"doorstep-{purpose}-{uuid4().hex}"
    )
    fs = scratch_dir.file_system
    path = scratch_dir.hadoop_path
    fs.mkdirs(path)
    scope_dirs = _scratch_scope_dirs.get()
    if scope_dirs is None:
        fs.deleteOnExit(path)
    else:
        scope_dirs.append(scratch_dir)
    return scratch_dir


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's scratch directories on exit. DataFrames backed by them must not be used afterwards."""
    scope_dirs: list[HadoopPath] = []
    token = _scratch_scope_dirs.set(scope_dirs)
    try:
        yield
    finally:
        _scratch_scope_dirs.reset(token)
        for scratch_dir in scope_dirs:
            scratch_dir.file_system.delete(scratch_dir.hadoop_path, True)


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to a scratch table and read it back, so it is computed only once."""
    return write_table(df, (create_scratch_dir(df.sparkSession, "table") / "rows").path)


@dataclass(frozen=True)
class MaterializedTable:
    """A materialized table with a flat schema, plus its row count and estimated in-memory size."""

    rows: DataFrame
    row_count: int
    size_bytes: int

    @classmethod
    def store(cls, df: DataFrame) -> MaterializedTable:
        """Materialize `df`, collecting size statistics during the write."""
        observation = Observation()
        materialized_df = materialize(df.observe(observation, *_size_aggregates(df)))
        return cls(materialized_df, **observation.get)

    @classmethod
    def of(cls, materialized_df: DataFrame) -> MaterializedTable:
        """Compute size statistics for an already materialized table."""
        return cls(
            materialized_df,
            **materialized_df.agg(*_size_aggregates(materialized_df)).first().asDict(),
        )

    @property
    def lookup(self) -> DataFrame:
        """The table as the small side of a join: broadcast if within the size limit, otherwise shuffled.

        In a shuffle join, adaptive query execution splits the other side's skewed partitions. It does
        not do so when joining to an aggregate in the same query plan, hence the materialization.
        """
        max_broadcast_bytes = int(
            self.rows.sparkSession.conf.get(
                BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES)
            )
        )
        if self.size_bytes <= max_broadcast_bytes:
            return broadcast(self.rows)
        apply_default_settings(self.rows.sparkSession, SKEW_SETTINGS)
        return self.rows


def materialize_lookup(df: DataFrame) -> DataFrame:
    """Materialize the small side of a join and return its `MaterializedTable.lookup`."""
    return MaterializedTable.store(df).lookup


def _size_aggregates(df: DataFrame) -> list[Column]:
    string_sizes = [
        coalesce(octet_length(name), lit(0))
        for name, dtype in df.dtypes
        if dtype == "string"
    ]
    row_bytes = sum(
        string_sizes, lit(_BYTES_PER_ROW + _BYTES_PER_FIELD * len(df.columns))
    )
    return [
        count("*").alias("row_count"),
        coalesce(F.sum(row_bytes), lit(0)).alias("size_bytes"),
    ]

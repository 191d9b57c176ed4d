"""Validation and preprocessing helpers for embedding columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    floor,
    forall,
    lit,
    size,
    transform,
    when,
)


def is_finite(vector: Column) -> Column:
    """Return whether a vector is non-null and contains only finite values."""
    return coalesce(forall(vector, lambda x: F.abs(x) < float("inf")), lit(False))


def squared_norm(vector: Column) -> Column:
    """Return the squared L2 norm as a double."""
    return aggregate(vector.cast("array<double>"), lit(0.0), lambda acc, x: acc + x * x)


def quantize(vector: Column, scale: int) -> Column:
    """Quantize each component to floor(scale * x). Return null if the vector is null or not finite."""
    return when(
        is_finite(vector), transform(vector, lambda x: floor(x.cast("double") * scale))
    )


def deduplicate_by_id(df: DataFrame, id_column: str, vector: Column) -> DataFrame:
    """Return one row per non-null `id` with the `vector` that sorts first, or null if all its vectors are null."""
    vectors_df = df.select(
        col(id_column).cast("bigint").alias("id"), vector.alias("vector")
    )
    return (
        vectors_df.filter(col("id").isNotNull())
        .groupBy("id")
        .agg(F.min("vector").alias("vector"))
    )


def count_and_width(vectors_df: DataFrame) -> tuple[int, int]:
    """Return the row count and the maximum `vector` length."""
    count, width = vectors_df.agg(F.count("*"), F.max(size("vector"))).first()
    return count, width or 0

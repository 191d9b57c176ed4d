"""Generic DataFrame operations: null-safe joins, deduplication, signed deltas and row replication."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    inline,
    least,
    lit,
    max_by,
    sequence,
    struct,
)

# Maximum number of copies of one row that a single task generates.
COPIES_PER_TASK = 50_000


def with_columns_evaluated_once(
    rows: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add expensive columns so that downstream filters reuse their values instead of re-evaluating them.

    Spark inlines a projected expression into every predicate that uses it, but never inlines generator output.
    """
    return rows.select(
        "*",
        inline(array(struct(*(expr.alias(name) for name, expr in columns.items())))),
    )


def tally(rows: DataFrame, *columns: Column | str) -> DataFrame:
    """Group by `columns` and return the size of each group as `row_count`."""
    return rows.groupBy(*columns).agg(count("*").alias("row_count"))


def join_null_safe(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `join_keys` using null-safe equality, keeping the key columns from the left side."""
    right_aliases = {key: f"_right_{key}" for key in join_keys}
    conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def distinct_rows(rows: DataFrame) -> DataFrame:
    """Remove duplicate rows."""
    return rows.distinct()


def get_latest_records(
    rows: DataFrame, keys: Sequence[str], version_col: str
) -> DataFrame:
    """Return the row with the highest `version_col` per key, using partial aggregation to reduce the shuffle."""
    value_cols = [name for name in rows.columns if name not in keys]
    latest_df = rows.groupBy(*keys).agg(
        max_by(struct(*value_cols), version_col).alias("_newest")
    )
    return latest_df.select(*keys, "_newest.*").select(*rows.columns)


def union_with_delta(added: DataFrame, removed: DataFrame) -> DataFrame:
    """Union both DataFrames, with a `delta` of 1 for added rows and -1 for removed rows."""
    one = lit(1).cast("bigint")
    return added.withColumn("delta", one).unionByName(removed.withColumn("delta", -one))


def net(entries: DataFrame) -> DataFrame:
    """Sum `delta` grouped by all other columns, and drop groups that sum to zero."""
    group_cols = [name for name in entries.columns if name != "delta"]
    return (
        entries.groupBy(*group_cols)
        .agg(F.sum("delta").alias("delta"))
        .filter(col("delta") != 0)
    )


def replicate_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Replicate each row `count_col` times (at least once), adding a zero-based `copy_no`.

    Rows with very high counts are first split into chunks and repartitioned to avoid skew.
    """
    num_copies = col(count_col)
    start = col("_start")
    low_count_df = df.filter(num_copies <= COPIES_PER_TASK).withColumn(
        "_start", lit(0).cast("bigint")
    )
    high_count_df = (
        df.filter(num_copies > COPIES_PER_TASK)
        .withColumn(
            "_start", explode(sequence(lit(0), num_copies - 1, lit(COPIES_PER_TASK)))
        )
        .repartition(get_shuffle_partitions(df), "_start", count_col)
    )
    copy_numbers = sequence(start, least(start + COPIES_PER_TASK, num_copies) - 1)
    return (
        low_count_df.unionByName(high_count_df)
        .withColumn("copy_no", explode(copy_numbers))
        .drop("_start", count_col)
    )


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's shuffle partition count before AQE coalesces small partitions."""
    conf = rows.sparkSession.conf
    initial_partitions = conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or conf.get("spark.sql.shuffle.partitions"))

"""Skew-resistant joins and running totals for tables with hot keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    floor,
    least,
    lit,
    log2,
    pmod,
    sequence,
    xxhash64,
)

from doorstep.operators.rows import join_null_safe, get_shuffle_partitions
from doorstep.sources.scratch import materialize_lookup

ROWS_PER_SALT = 128

# Limits the size of the hot-key broadcast. A key is hot only if it accounts for over 1/50,000 of the rows.
MAX_HOT_KEYS = 50_000

_BUCKETS_PER_TASK = 8
_LEVELS_PER_DOUBLING = 8


def salted_join(
    skewed_df: DataFrame,
    other_df: DataFrame,
    key: str,
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Perform an inner or left equi-join that distributes the hot keys of `skewed_df` across tasks.

    Rows with a hot key are salted by a hash of `salt_by`, and the matching rows in `other_df` are replicated
    for each salt. `skewed_df` is read three times, so it should be materialized.
    """
    num_salts = least(
        ceil(col("count") / ROWS_PER_SALT),
        lit(_BUCKETS_PER_TASK * get_shuffle_partitions(skewed_df)),
    )
    is_hot = col("count") > max(ROWS_PER_SALT, skewed_df.count() // MAX_HOT_KEYS)
    hot_keys = broadcast(
        skewed_df.groupBy(key)
        .count()
        .filter(is_hot)
        .select(key, num_salts.alias("_salts"))
    )
    salts_per_key = coalesce("_salts", lit(1))
    left = skewed_df.join(hot_keys, key, "left").withColumn(
        "_salt", pmod(xxhash64(salt_by), salts_per_key)
    )
    right = other_df.join(hot_keys, key, "left").withColumn(
        "_salt", explode(sequence(lit(0), salts_per_key - 1))
    )
    return (
        left.drop("_salts")
        .join(right.drop("_salts"), [key, "_salt"], how)
        .drop("_salt")
    )


def most_frequent(counts: DataFrame, key: str, limit: int) -> DataFrame:
    """Return the top `limit` rows by descending `count`, breaking ties by `key`. `counts` is read twice.

    A plain top-k collects `limit` rows from every task, so a histogram of the counts prunes most rows first.
    """
    bucket = floor(_LEVELS_PER_DOUBLING * log2("count"))
    min_bucket = cumulative_rows = 0
    for min_bucket, num_rows in sorted(
        counts.groupBy(bucket).count().collect(), reverse=True
    ):
        cumulative_rows += num_rows
        if cumulative_rows >= limit:
            break
    return counts.filter(bucket >= min_bucket).orderBy(desc("count"), key).limit(limit)


def with_running_totals(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], value: Column
) -> DataFrame:
    """Add `before`, the sum of `value` over preceding rows with the same key, and `total`, the sum for the whole key.

    The first `order_by` column must be uniformly distributed over [0, 1). That range is split into buckets,
    the window runs within each bucket, and each bucket's offset comes from a table of bucket totals.
    `df` is read twice.
    """
    bucketed_df = df.withColumn(
        "_slice",
        floor(col(order_by[0]) * (_BUCKETS_PER_TASK * get_shuffle_partitions(df))),
    )
    key_window = Window.partitionBy(*keys)
    offsets = (
        bucketed_df.groupBy(*keys, "_slice")
        .agg(F.sum(value).alias("_sum"))
        .select(
            *keys,
            "_slice",
            (F.sum("_sum").over(key_window.orderBy("_slice")) - col("_sum")).alias(
                "_offset"
            ),
            F.sum("_sum").over(key_window).alias("total"),
        )
    )
    running_window = (
        Window.partitionBy(*keys, "_slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    joined_df = join_null_safe(
        bucketed_df, materialize_lookup(offsets), [*keys, "_slice"]
    )
    return joined_df.withColumn(
        "before", col("_offset") + F.sum(value).over(running_window) - value
    ).drop("_slice", "_offset")

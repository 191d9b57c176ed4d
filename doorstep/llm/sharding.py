"""Split a corpus into equal-sized shards that preserve its source distribution, using stratified interleaving.

The rows of each source are shuffled by a seeded hash and spaced evenly over [0, 1). Sorting all
rows by that fractional rank interleaves the sources in proportion to their sizes, so any contiguous
range, and therefore any shard, contains each source's share to within a few rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from doorstep.llm.columns import pack_row, integer_divide, seeded_fraction
from doorstep.llm.skew import with_running_totals


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    *,
    seed: int = 0,
    id_column: str = "doc_id",
    source_column: str = "source",
) -> DataFrame:
    """Add a zero-based `shard` and `slot`, the row's consecutive index in it. Shard sizes differ by at most one row.

    Every row is assigned exactly once, regardless of its text. Null is treated as a separate source. Rows
    with the same source and id, including nulls, get consecutive ranks in arbitrary order. Existing `shard`
    or `slot` columns are replaced, and empty input returns an empty result.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    packed_rows = docs.select(
        pack_row(docs, ["shard", "slot"]),
        col(id_column).alias("id"),
        col(source_column).alias("source"),
        seeded_fraction(seed, id_column).alias("shuffled"),
    )
    # A per-source offset keeps rows from many tiny sources from clustering in the middle of the sort order.
    fractional_rank = (col("before") + seeded_fraction(seed, "source")) / col("total")
    ranked = with_running_totals(packed_rows, ["source"], ["shuffled", "id"], lit(1))
    ranked = ranked.select("row", "source", fractional_rank.alias("fractional_rank"))

    position = col("before")
    row_count = col("total")
    shard = integer_divide(position * num_shards, row_count)
    shard_start = integer_divide(shard * row_count + (num_shards - 1), num_shards)
    return with_running_totals(
        ranked, [], ["fractional_rank", "source"], lit(1)
    ).select(
        "row.*",
        shard.cast("int").alias("shard"),
        (position - shard_start).alias("slot"),
    )


def write_shards(
    sharded_df: DataFrame, path: str, *, rows_per_file: int = 250_000
) -> None:
    """Write rows with `shard` and `slot` columns to a new directory as Parquet, partitioned by shard.

    Reading a shard's files in name order yields its rows in slot order, and every file but the last has
    `rows_per_file` rows. Large shards are written by multiple tasks. `sharded_df` is read twice.
    """
    if rows_per_file < 1:
        raise ValueError("A file must hold at least one row.")
    partitioned_df = sharded_df.repartitionByRange(
        "shard", integer_divide(col("slot"), rows_per_file)
    )
    writer = partitioned_df.sortWithinPartitions("shard", "slot").write.option(
        "maxRecordsPerFile", rows_per_file
    )
    writer.partitionBy("shard").parquet(path)

"""Mixing sources to target weights with a multivariate hypergeometric splitting tree.

Each source forms a stream: its documents in a seeded order, repeated until the source's target size
is reached. The stream is split into blocks, and the block count is the source's exact quota. A binary
tree over the output shards divides the quotas: each node samples its left child's blocks from its own
without replacement, so the counts are distributed as in a global shuffle of the blocks. Each shard
independently computes its counts by traversing the tree from the root, takes a disjoint range of each
source's permuted blocks, and shuffles its rows locally.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    explode,
    greatest,
    lit,
    row_number,
    sequence,
    xxhash64,
)

from doorstep.llm.columns import pack_row, integer_divide, seeded_fraction
from doorstep.llm.skew import with_running_totals
from doorstep.operators.rows import join_null_safe
from doorstep.sources.scratch import materialize_lookup
from doorstep.sources.tables import create_small_df

Source = str | None
Weights = Mapping[Source, float] | Callable[[Sequence[Source]], Mapping[Source, float]]

# Weights are assigned by source name, so source cardinality must be limited. This bounds the targets table.
MAX_SOURCES = 200_000


@dataclass(frozen=True)
class MixConfig:
    """Sampling budget and sharding settings.

    Attributes:
        budget: Output size as a multiple of the corpus size.
        max_epochs: Maximum number of times a document is sampled.
        min_shards: Minimum number of output shards.
        shard_size: Target shard size; more shards are created if they would exceed it.
        blocks_per_shard: Approximate number of blocks assigned to each shard.
        seed: Seed for the document order, the splitting tree, the permutations and the local shuffle.
    """

    budget: float = 1.5
    max_epochs: int = 2
    min_shards: int = 256
    shard_size: int = 2**27
    blocks_per_shard: int = 256
    seed: int = 0


@dataclass(frozen=True)
class MixResult:
    """The result of `mix_sources`.

    Attributes:
        rows: One row per sampled copy of a document, with its zero-based `epoch`, `shard` and contiguous `slot`.
        targets: Each `source` with its `source_size` and `target`; at most `MAX_SOURCES` rows.
    """

    rows: DataFrame
    targets: DataFrame


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    size: Column,
    config: MixConfig = MixConfig(),
    *,
    id_column: str = "doc_id",
    source_column: str = "source",
) -> MixResult:
    """Sample whole documents, upsampling if needed, until each source is within half a document of its target.

    `weights` is a mapping from source to weight, or a callable that builds one from the sources, sorted
    by code point with null last. Null counts as a separate source. Sources without a weight are dropped,
    as are documents whose `size` is null or 0. Duplicate rows count as separate documents; rows with the
    same source and id (null-safe) are adjacent in the source's stream. Existing `epoch`, `shard` and
    `slot` columns are replaced, and empty input produces an empty result.
    """
    spark = docs.sparkSession
    df = docs.select(
        pack_row(docs, ["epoch", "shard", "slot"]),
        col(id_column).alias("id"),
        col(source_column).cast("string").alias("source"),
        greatest(size.cast("bigint"), lit(0)).alias("size"),
        seeded_fraction(config.seed, id_column).alias("shuffled"),
    )
    sources, sizes = _source_sizes(df)
    weight_by_source = weights(sources) if callable(weights) else weights
    source_weights = np.array(
        [weight_by_source.get(source, 0) for source in sources], float
    )
    targets = capped_targets(
        source_weights, config.max_epochs * sizes, config.budget * sizes.sum()
    )
    targets_df = create_small_df(
        spark,
        list(zip(sources, range(len(sources)), sizes.tolist(), targets.tolist())),
        "source string, source_no bigint, source_size bigint, target double",
    )

    n_shards = max(config.min_shards, math.ceil(targets.sum() / config.shard_size))
    block_size = max(1, math.ceil(targets.sum() / (n_shards * config.blocks_per_shard)))
    assignments = _assign_blocks_to_shards(
        spark, np.ceil(targets / block_size).astype(np.int64), n_shards, config.seed
    )

    # Assign each document to the block that contains its midpoint.
    midpoint = (
        col("epoch") * col("total") + col("before") + integer_divide(col("size"), 2)
    )
    offsets_df = with_running_totals(
        df, ["source"], ["shuffled", "id", "size"], col("size")
    )
    shard_window = Window.partitionBy("shard").orderBy(
        xxhash64(lit(config.seed), "source_no", midpoint)
    )
    mixed_df = (
        join_null_safe(offsets_df, broadcast(targets_df), ["source"])
        .withColumn("epoch", explode(sequence(lit(0), lit(config.max_epochs - 1))))
        .filter((col("size") > 0) & (midpoint < col("target")))
        .withColumn("block", integer_divide(midpoint, block_size))
        .join(materialize_lookup(assignments), ["source_no", "block"])
        .withColumn("slot", row_number().over(shard_window).cast("bigint") - 1)
    )
    return MixResult(
        mixed_df.select("row.*", "epoch", "shard", "slot"), targets_df.drop("source_no")
    )


def capped_targets(weights: np.ndarray, caps: np.ndarray, budget: float) -> np.ndarray:
    """Allocate `budget` by weight, redistributing any excess until no source exceeds its cap."""
    if not (np.isfinite(weights) & (weights >= 0)).all():
        raise ValueError("Weights must be finite and not negative.")
    targets = np.zeros(len(weights))
    is_active = weights > 0
    while is_active.any():
        targets[is_active] = (
            (budget - targets[~is_active].sum())
            * weights[is_active]
            / weights[is_active].sum()
        )
        exceeds_cap = targets > caps
        if not exceeds_cap.any():
            break
        targets[exceeds_cap] = caps[exceeds_cap]
        is_active &= ~exceeds_cap
    return targets


def shard_quotas(
    quotas: np.ndarray, shard: int, n_shards: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Traverse the splitting tree to a shard and return its block offset and block count for each source."""
    total = int(quotas.sum())
    offsets = np.zeros_like(quotas)
    low = 0
    high = n_shards
    while high - low > 1:
        mid = (low + high) // 2
        left_blocks = total * mid // n_shards - total * low // n_shards
        left_quotas = np.random.default_rng(
            [seed, low, high]
        ).multivariate_hypergeometric(quotas, left_blocks)
        if shard < mid:
            quotas, high = left_quotas, mid
        else:
            quotas = quotas - left_quotas
            offsets = offsets + left_quotas
            low = mid
    return offsets, quotas


def _source_sizes(df: DataFrame) -> tuple[list[Source], np.ndarray]:
    totals = df.groupBy("source").agg(F.sum("size").alias("size"))
    source_rows = totals.orderBy(asc_nulls_last("source")).take(MAX_SOURCES + 1)
    if len(source_rows) > MAX_SOURCES:
        raise ValueError(
            f"Over {MAX_SOURCES} sources cannot be weighed by name; group them first."
        )
    return [row.source for row in source_rows], np.array(
        [row.size for row in source_rows], np.int64
    )


def _assign_blocks_to_shards(
    spark: SparkSession, quotas: np.ndarray, n_shards: int, seed: int
) -> DataFrame:
    """Assign every block of every source to exactly one shard."""
    rng = np.random.default_rng(seed)
    permutations = [
        _affine_permutation(max(quota, 1), rng) for quota in quotas.tolist()
    ]

    def assign_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
            offsets, counts = shard_quotas(quotas, shard, n_shards, seed)
            assignments = [
                {
                    "shard": shard,
                    "source_no": source_no,
                    "block": permutations[source_no](index),
                }
                for source_no in np.flatnonzero(counts).tolist()
                for index in range(
                    offsets[source_no], offsets[source_no] + counts[source_no]
                )
            ]
            if assignments:
                yield pa.RecordBatch.from_pylist(assignments)

    df = spark.range(n_shards if quotas.any() else 0).mapInArrow(
        assign_blocks, "shard bigint, source_no bigint, block bigint"
    )
    return df.withColumn("shard", col("shard").cast("int"))


def _affine_permutation(count: int, rng: np.random.Generator) -> Callable[[int], int]:
    """Return a random permutation of 0..count-1 that needs no lookup table."""
    multiplier, offset = rng.integers(count, size=2).tolist()
    while math.gcd(multiplier, count) != 1:
        multiplier += 1
    return lambda index: (index * multiplier + offset) % count

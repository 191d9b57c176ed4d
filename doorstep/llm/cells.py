"""Partition vectors into cells with hierarchical spherical k-means (Dhillon and Modha, 2001).

The number of cells grows with the number of vectors, so comparing each vector with every centroid
would be quadratic. Instead, cells are split recursively with a bounded branching factor until they
reach the target size. Each vector probes its nearest few cells at every level. The centroids stay
in a DataFrame, and each task receives only the child centroids of the cell it is processing.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    ceil,
    col,
    collect_list,
    count,
    explode,
    flatten,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    shiftrightunsigned,
    sort_array,
    xxhash64,
)

from doorstep.llm.batches import as_matrix, to_list_array
from doorstep.llm.columns import seeded_fraction
from doorstep.sources.scratch import materialize_lookup, materialize

_ROWS_PER_BLOCK = 4_096


@dataclass(frozen=True)
class CellConfig:
    """Settings for partitioning vectors for similarity search.

    Attributes:
        size: Target number of vectors per cell, and the block size for oversized cells.
        probes: Multiplied by the number of levels to give the cells per vector. Higher values raise recall and cost.
        branches: Approximate maximum number of child cells per parent.
        sample_per_cell: Approximate number of vectors sampled to fit each centroid. All vectors are still assigned.
        iterations: Number of k-means iterations per level.
        seed: Random seed for sampling and centroid initialization.
    """

    size: int = 1_024
    probes: int = 3
    branches: int = 1_024
    sample_per_cell: int = 64
    iterations: int = 4
    seed: int = 0

    def __post_init__(self) -> None:
        if min(self.size, self.probes, self.sample_per_cell) < 1 or self.branches < 2:
            raise ValueError(
                "size, probes and sample_per_cell must be at least 1, and branches at least 2."
            )

    def levels(self, num_vectors: int) -> int:
        """Return the number of levels needed to reach the target cell size."""
        levels = 1
        while self.size * self.branches**levels < num_vectors * self.probes * levels:
            levels += 1
        return levels

    def joined(self, num_vectors: int) -> int:
        """Return the maximum cells per vector. This grows with depth, as each level can separate a similar pair."""
        return self.probes * self.levels(num_vectors)


def assign_cells(
    vectors: DataFrame, num_vectors: int, dim: int, config: CellConfig
) -> DataFrame:
    """Add `cells`, the non-negative ids of each vector's nearest cells (nearest first), and materialize the result.

    `vectors` must be materialized, with `num_vectors` rows, a unique `node` and a `vector` of at most `dim` elements.
    """
    max_cells = config.joined(num_vectors)
    # Start every vector in cell 0. A literal would be constant-folded, turning joins on it into nested loop joins.
    assigned = vectors.withColumn("cells", array(col("node") * 0))
    for levels_left in range(config.levels(num_vectors), 0, -1):
        members = assigned.select("node", "vector", col("cells")[0].alias("parent"))
        centroids = _fit_centroids(
            members, config.size / max_cells, levels_left, dim, config
        )
        candidates = _Blocks.of(
            assigned.select("node", "vector", explode("cells").alias("parent"))
        ).beside(
            centroids,
            lambda block, child_centroids: _nearest_cells(
                block, child_centroids, dim, max_cells
            ),
            "node bigint, cosine array<float>, cell array<bigint>",
        )
        ranked = sort_array(
            flatten(collect_list(arrays_zip("cosine", "cell"))), asc=False
        )
        nearest = candidates.groupBy("node").agg(
            F.slice(array_distinct(ranked["cell"]), 1, max_cells).alias("cells")
        )
        assigned = materialize(vectors.join(nearest, "node"))
    return assigned


def normalize_vectors(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """L2-normalize vectors, first scaling each by its largest absolute component to avoid overflow."""
    matrix = as_matrix(vectors, dim).astype(float)
    tiny = np.finfo(float).tiny
    matrix /= np.abs(matrix).max(axis=1, keepdims=True, initial=tiny)
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), tiny)


@dataclass(frozen=True)
class _Blocks:
    """Vectors hash-partitioned into bounded blocks within each `parent` cell, and the `blocks` count per parent."""

    dealt: DataFrame
    counts: DataFrame

    @classmethod
    def of(cls, df: DataFrame) -> _Blocks:
        counts = materialize_lookup(
            df.groupBy("parent").agg(ceil(count("*") / _ROWS_PER_BLOCK).alias("blocks"))
        )
        block = pmod(xxhash64("node"), "blocks").alias("block")
        return cls(
            df.join(counts, "parent").select("parent", block, "node", "vector"), counts
        )

    def beside(
        self,
        centroids: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Cogroup each block with its parent's child centroids and apply `func`."""
        block_id = explode(sequence(lit(0), col("blocks") - 1)).alias("block")
        replicated = centroids.join(self.counts, "parent").select(
            "parent", block_id, "cell", "vector"
        )
        cogrouped = self.dealt.groupBy("parent", "block").cogroup(
            replicated.groupBy("parent", "block")
        )
        return cogrouped.applyInArrow(func, schema)


def _fit_centroids(
    members: DataFrame, leaf_size: float, levels_left: int, dim: int, config: CellConfig
) -> DataFrame:
    """Fit the child cell centroids of each `parent`, using the vectors whose nearest cell is that parent."""
    randomized = members.withColumn(
        "lot", seeded_fraction(config.seed, "node", lit(levels_left))
    )
    num_children = least(
        ceil(F.pow(count("*") / leaf_size, 1 / levels_left)), lit(config.branches)
    )
    parents = randomized.groupBy("parent").agg(
        (num_children / count("*")).alias("share"), F.min("lot").alias("first")
    )
    draw, fraction = col("lot"), col("share")
    sample = randomized.join(materialize_lookup(parents), "parent").filter(
        draw <= greatest(fraction * config.sample_per_cell, "first")
    )
    sample = materialize(sample)

    cell_id = shiftrightunsigned(xxhash64("parent", "node"), 1).alias("cell")
    centroids = materialize(
        sample.filter(draw <= greatest(fraction, "first")).select(
            "parent", cell_id, "vector"
        )
    )
    blocks = _Blocks.of(sample)
    vector_sum = array(
        *(F.sum(col("vector")[axis]).cast("float") for axis in range(dim))
    )
    for _ in range(config.iterations):
        partial_sums = blocks.beside(
            centroids,
            lambda block, child_centroids: _sum_vectors_by_centroid(
                block, child_centroids, dim
            ),
            "parent bigint, cell bigint, vector array<double>",
        )
        centroids = materialize(
            partial_sums.groupBy("parent", "cell").agg(vector_sum.alias("vector"))
        )
    return centroids


def _cosine_similarities(
    unit_vectors: np.ndarray, centroids: pa.Table, dim: int
) -> np.ndarray:
    return (
        unit_vectors.astype(np.float32)
        @ normalize_vectors(centroids["vector"], dim).astype(np.float32).T
    )


def _sum_vectors_by_centroid(
    block: pa.Table, centroids: pa.Table, dim: int
) -> pa.Table:
    """Sum the block's normalized vectors by nearest centroid, omitting centroids with no assigned vectors."""
    centroids = centroids.sort_by("cell")
    unit_vectors = normalize_vectors(block["vector"], dim)
    used, labels = np.unique(
        _cosine_similarities(unit_vectors, centroids, dim).argmax(axis=1),
        return_inverse=True,
    )
    sums = np.zeros((len(used), dim))
    np.add.at(sums, labels, unit_vectors)
    centroid_keys = centroids.select(["parent", "cell"]).take(used)
    return centroid_keys.append_column(
        "vector", to_list_array(sums.ravel(), [dim] * len(used))
    )


def _nearest_cells(
    block: pa.Table, centroids: pa.Table, dim: int, max_cells: int
) -> pa.Table:
    """Return each vector's nearest cells and cosine similarities (empty if the parent is no vector's nearest cell)."""
    centroids, top_k = centroids.sort_by("cell"), min(max_cells, len(centroids))
    similarities = _cosine_similarities(
        normalize_vectors(block["vector"], dim), centroids, dim
    )
    nearest = np.argpartition(-similarities, top_k - 1)[:, :top_k]
    lengths = [top_k] * len(block)
    return pa.table(
        {
            "node": block["node"],
            "cosine": to_list_array(
                np.take_along_axis(similarities, nearest, axis=1).ravel(), lengths
            ),
            "cell": to_list_array(
                centroids["cell"].to_numpy()[nearest].ravel(), lengths
            ),
        }
    )

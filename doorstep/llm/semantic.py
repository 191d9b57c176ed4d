"""Detect near-duplicate embeddings within spherical k-means cells.

Each vector is assigned to its few nearest cells, so similar pairs across a cell boundary are still
compared. Cells are split into blocks, and each block pair is one matrix multiplication in its own task.
Tasks emit link counts and a spanning forest instead of pairs, so a large group of near-duplicates costs
quadratic compute but no quadratic shuffle. Identical vectors are deduplicated before comparison.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    exists,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from doorstep.llm.batches import as_matrix, limit_arrow_batch_size
from doorstep.llm.cells import CellConfig, assign_cells, normalize_vectors
from doorstep.llm.components import connected_components, local_component_roots
from doorstep.llm.skew import salted_join
from doorstep.llm.vectors import count_and_width, is_finite, deduplicate_by_id
from doorstep.sources.scratch import materialize_lookup, materialize


def find_embedding_duplicates(
    df: DataFrame,
    threshold: float = 0.95,
    cells: CellConfig = CellConfig(),
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return `n_links`, `component_id` (the component's smallest id) and a `kept` flag for each integer `vec_id`.

    Two vectors are linked if they share a cell and their double-precision cosine similarity is at least
    `threshold`. Identical vectors are always linked. Null vectors, zero vectors and vectors with null or
    non-finite elements have no links. Short vectors are zero-padded. Rows with a null id are dropped,
    and duplicate ids keep the vector that sorts first. Other columns are ignored, and empty input
    returns an empty result.
    """
    limit_arrow_batch_size(df.sparkSession)
    raw_vector = col(vector_column)
    valid_vector = when(
        is_finite(raw_vector) & exists(raw_vector, lambda value: value != 0), raw_vector
    )
    digest = struct(*(xxhash64(lit(seed), "vector") for seed in range(2)))
    vectors = materialize(
        deduplicate_by_id(df, id_column, valid_vector).withColumn("digest", digest)
    )
    distinct_vectors = materialize(
        vectors.filter(col("vector").isNotNull())
        .groupBy("digest", "vector")
        .agg(F.min("id").alias("node"), count("*").alias("copies"))
    )

    block_results = materialize(
        _compare_within_cells(distinct_vectors, threshold, cells)
    )
    node_stats = (
        distinct_vectors.select("digest", "node", "copies")
        .join(
            block_results.groupBy("node").agg(F.sum("links").alias("links")),
            "node",
            "left",
        )
        .join(
            connected_components(block_results.select("node", "root")), "node", "left"
        )
    )
    component_id = coalesce("component", "node", "id")
    return salted_join(
        vectors.drop("vector"), node_stats, "digest", "id", "left"
    ).select(
        col("id").alias("vec_id"),
        (coalesce("links", lit(0)) + coalesce("copies", lit(1)) - 1).alias("n_links"),
        component_id.alias("component_id"),
        (col("id") == component_id).alias("kept"),
    )


def _compare_within_cells(
    distinct_vectors: DataFrame, threshold: float, cells: CellConfig
) -> DataFrame:
    """Return each linked `node` per block pair, with its `links` count and its local component's min id as `root`."""
    num_vectors, dim = count_and_width(distinct_vectors)
    if not num_vectors:
        return distinct_vectors.select(
            "node", col("copies").alias("links"), col("node").alias("root")
        )
    assignments = assign_cells(
        distinct_vectors.drop("digest"), num_vectors, dim, cells
    ).withColumn("cell", explode("cells"))
    block_counts = assignments.groupBy("cell").agg(
        ceil(count("*") / cells.size).alias("blocks")
    )
    cells_per_vector = cells.joined(num_vectors)

    def compare_block_pair(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        return _compare_blocks(
            table, *(part.as_py() for part in key), dim, cells_per_vector, threshold
        )

    return (
        assignments.join(materialize_lookup(block_counts), "cell")
        .withColumn("block", pmod(xxhash64("node"), "blocks"))
        .withColumn("facing", explode(sequence(lit(0), col("blocks") - 1)))
        .withColumns(
            {"first": least("block", "facing"), "second": greatest("block", "facing")}
        )
        .groupBy("cell", "first", "second")
        .applyInArrow(compare_block_pair, "node bigint, links bigint, root bigint")
    )


def _compare_blocks(
    table: pa.Table,
    cell: int,
    left_block: int,
    right_block: int,
    dim: int,
    cells_per_vector: int,
    threshold: float,
) -> pa.Table:
    table = table.sort_by("node")
    nodes, copy_counts, block_ids = (
        table[name].to_numpy() for name in ("node", "copies", "block")
    )
    unit_vectors = normalize_vectors(table["vector"], dim)
    assigned_cells = as_matrix(table["cells"], cells_per_vector)
    left = np.flatnonzero(block_ids == left_block)
    right = np.flatnonzero(block_ids == right_block)
    is_similar = unit_vectors[left] @ unit_vectors[right].T >= threshold
    rows, columns = (
        np.triu(is_similar, 1) if left_block == right_block else is_similar
    ).nonzero()
    left, right = left[rows], right[columns]

    # Count each pair only in its highest-numbered shared cell. Zero padding never exceeds a real cell id.
    for cell_ids in assigned_cells.T:
        keep_mask = (cell_ids[left] <= cell) | (
            cell_ids[left, None] != assigned_cells[right]
        ).all(axis=1)
        left, right = left[keep_mask], right[keep_mask]

    src = np.concatenate([left, right])
    dst = np.concatenate([right, left])
    link_counts = np.bincount(src, copy_counts[dst], len(nodes)).astype(np.int64)
    roots = local_component_roots(len(nodes), left, right)
    return pa.table({"node": nodes, "links": link_counts, "root": nodes[roots]}).filter(
        link_counts > 0
    )

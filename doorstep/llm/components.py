"""Connected components of an edge list, using alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    nullif,
    struct,
)

from doorstep.llm.skew import salted_join
from doorstep.sources.scratch import materialize

_MAX_BUFFERED_BATCHES = 100


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each non-root `node` of a two-column edge list to its `component`, the smallest reachable id.

    Each task first merges its own edges locally. Each iteration then reconnects edges to the smallest
    neighbour of one endpoint, until every component is a star rooted at its smallest node. The edge
    count never increases, and the iteration count grows with the logarithm of the longest path. Each
    iteration is materialized, so losing an executor costs at most one iteration.
    """
    # Sort so that a retried task merges the same edges and its output is consistent with the first attempt.
    rebalanced = input_edges.hint("rebalance").sortWithinPartitions(
        *input_edges.columns
    )
    edges = _materialize_edges(
        rebalanced.mapInArrow(_merge_local_components, "node bigint, root bigint"),
        "node",
        "root",
    )
    is_large_star = True
    while True:
        min_neighbours, has_converged = _smallest_neighbours(edges)
        if has_converged:
            return edges.toDF("node", "component")
        if is_large_star:
            joined = salted_join(
                edges,
                min_neighbours.withColumnRenamed("node", "low"),
                "low",
                "high",
                "left",
            )
            edges = _materialize_edges(joined, "high", coalesce("smallest", "low"))
        else:
            joined = salted_join(
                edges, min_neighbours.withColumnRenamed("node", "high"), "high", "low"
            )
            edges = _materialize_edges(
                joined, coalesce(nullif("low", "smallest"), "high"), "smallest"
            )
        is_large_star = not is_large_star


def update_components(components: DataFrame, new_edges: DataFrame) -> DataFrame:
    """Incrementally update `components` with materialized `new_edges`, traversing only their endpoints' roots."""
    endpoints = new_edges.select(
        struct("*").alias("link"), explode(array("*")).alias("node")
    )
    root = coalesce("component", "node")
    root_edges = (
        salted_join(endpoints, components, "node", "link", "left")
        .groupBy("link")
        .agg(F.min(root), F.max(root))
    )
    merged = connected_components(root_edges.drop("link").toDF("low", "high"))
    relabelled = salted_join(
        components, merged.toDF("component", "merged"), "component", "node", "left"
    )
    return merged.union(relabelled.select("node", coalesce("merged", "component")))


def local_component_roots(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest reachable node for each node in `range(num_nodes)`, computed within a single task."""
    src = np.concatenate([left, right])
    dst = np.concatenate([right, left])
    roots = np.arange(num_nodes)
    while (roots[left] != roots[right]).any():
        np.minimum.at(roots, roots[src], roots[dst])
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _merge_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    while buffered := list(islice(batches, _MAX_BUFFERED_BATCHES)):
        nodes, endpoints = np.unique(
            np.concatenate(pa.Table.from_batches(buffered).columns), return_inverse=True
        )
        yield pa.record_batch(
            {
                "node": nodes,
                "root": nodes[
                    local_component_roots(len(nodes), *np.split(endpoints, 2))
                ],
            }
        )


def _materialize_edges(
    df: DataFrame, src: Column | str, dst: Column | str
) -> DataFrame:
    edges = df.select(greatest(src, dst).alias("high"), least(src, dst).alias("low"))
    return materialize(edges.filter(col("high") != col("low")).distinct())


def _smallest_neighbours(edges: DataFrame) -> tuple[DataFrame, bool]:
    """Return the smallest neighbour of each node that has a smaller one, and whether all such nodes have degree 1."""
    bidirectional = edges.union(edges.select("low", "high")).toDF("node", "neighbour")
    nodes = bidirectional.groupBy("node").agg(
        F.min("neighbour").alias("smallest"), count("*").alias("links")
    )
    non_roots = nodes.filter(col("smallest") < col("node"))
    return non_roots.drop("links"), not non_roots.filter(col("links") > 1).count()

"""Exact top-k inner product search using best-first traversal of M-trees (Ciaccia, Patella and Zezula, 1997).

The inner product is not a metric. Adding one dimension gives all vectors in a tree the same norm, so
that maximizing the inner product is equivalent to minimizing Euclidean distance (Bachrach et al., 2014).

Vectors are hash-partitioned into trees of bounded size, whose pages are stored as a table. Each page
entry holds a vector, its distance to the page's parent entry and, if it has a child page, the
covering radius of that subtree. By the triangle inequality, these two values bound an entry's
distance to a query before it is computed. Each pair of query block and tree is searched
independently, and the per-tree top-k results are merged.
"""

from __future__ import annotations

import heapq
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    when,
    xxhash64,
)

from doorstep.llm.batches import as_matrix
from doorstep.llm.vectors import count_and_width, deduplicate_by_id, squared_norm
from doorstep.sources.scratch import materialize

# Below this squared norm, the inner product of any two vectors fits in a 64-bit integer.
MAX_SQUARED_NORM = float(2**62)

_ENTRY_SCHEMA = "tree bigint, id bigint, vector array<bigint>, page bigint, child bigint, radius double, to_parent double"
_ROOT, _NO_CHILD = 0, -1
_NO_SCORE = -np.iinfo(np.int64).max

# Bounds are relaxed by this fraction of the vector norm, which far exceeds any rounding error.
_TOLERANCE = 1e-6


@dataclass(frozen=True)
class MTreeIndex:
    """The materialized `entries` of `trees` M-trees, over vectors of at most `width` dimensions."""

    entries: DataFrame
    trees: int
    width: int

    @classmethod
    def build(
        cls,
        df: DataFrame,
        *,
        tree_size: int = 8_192,
        page_size: int = 64,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
    ) -> MTreeIndex:
        """Index all rows with an integer id and an integer vector, such as the output of `vectors.quantize`.

        Vectors that are null, contain a null, or have a norm large enough to overflow scores are
        skipped. Vectors with fewer dimensions are zero-padded. Rows are deduplicated by id, keeping
        the vector that sorts first. Other columns are ignored.
        """
        if page_size < 2:
            raise ValueError("A page must hold at least two entries.")
        vectors = _materialize_vectors(df, id_column, vector_column)
        count, width = count_and_width(vectors)
        n_trees = max(1, math.ceil(count / tree_size))
        grouped = vectors.withColumn("tree", _hash_partition_id(n_trees)).groupBy(
            "tree"
        )
        entries = grouped.applyInArrow(
            lambda table: bulk_load_tree(table, width, page_size), _ENTRY_SCHEMA
        )
        return cls(materialize(entries), n_trees, width)

    def search(
        self,
        queries: DataFrame,
        k: int,
        *,
        block_size: int = 4_096,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
    ) -> DataFrame:
        """Return up to `k` highest inner products per `query_id`, with a 1-based `rank`, `vec_id` and `score`.

        Ties go to the smaller id, and the vector with the query's own id is excluded. Queries are filtered
        and deduplicated as in `build`. The result is empty if there are no queries or candidates.
        """
        if k < 1:
            raise ValueError("k must be at least 1.")
        query_df = _materialize_vectors(queries, id_column, vector_column)
        count, width = count_and_width(query_df)
        n_blocks, width = max(1, math.ceil(count / block_size)), max(width, self.width)
        query_df = query_df.withColumn(
            "block", _hash_partition_id(n_blocks)
        ).withColumn("tree", _explode_partition_ids(self.trees))
        entries = self.entries.withColumn("block", _explode_partition_ids(n_blocks))
        candidates = (
            entries.groupBy("tree", "block")
            .cogroup(query_df.groupBy("tree", "block"))
            .applyInArrow(
                lambda tree, block: TreeSearch(tree, block, width, k).run(),
                "query_id bigint, vec_id bigint, score bigint",
            )
        )
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        )
        return candidates.select(
            "query_id", rank.alias("rank"), "vec_id", "score"
        ).filter(col("rank") <= k)


def bulk_load_tree(vectors: pa.Table, width: int, page_size: int) -> pa.Table:
    """Bulk-load one tree by repeatedly grouping vectors by nearest sampled pivot until each group fits in a page."""
    vectors = vectors.sort_by("id")
    points = as_matrix(vectors["vector"], width).astype(float)
    sq_norms = (points**2).sum(axis=1)
    points = np.column_stack([points, np.sqrt(sq_norms.max() - sq_norms)])

    rng = np.random.default_rng(0)
    entries = []
    next_page = 1
    stack = [(_ROOT, np.arange(len(points)), np.zeros(len(points)))]
    while stack:
        page, indices, parent_dists = stack.pop()
        if len(indices) <= page_size:
            entries += [
                (row, page, _NO_CHILD, 0.0, distance)
                for row, distance in zip(indices, parent_dists)
            ]
            continue
        pivots = rng.choice(
            len(indices), min(page_size, 2 * len(indices) // page_size), replace=False
        )
        distances = np.sqrt(
            np.maximum(
                2 * (sq_norms.max() - points[indices] @ points[indices[pivots]].T), 0
            )
        )
        # Break ties randomly for vectors that are equidistant from several pivots, as happens with duplicates.
        is_nearest = distances <= distances.min(
            axis=1, keepdims=True
        ) + _TOLERANCE * math.sqrt(sq_norms.max())
        assignments = (is_nearest + rng.random(distances.shape)).argmax(axis=1)
        for cluster in np.unique(assignments):
            child_dists = distances[assignments == cluster, cluster]
            entries.append(
                (
                    indices[pivots[cluster]],
                    page,
                    next_page,
                    child_dists.max(),
                    parent_dists[pivots[cluster]],
                )
            )
            stack.append((next_page, indices[assignments == cluster], child_dists))
            next_page += 1

    rows, *tree_cols = map(np.array, zip(*entries))
    table = vectors.select(["tree", "id", "vector"]).take(rows)
    return pa.table(
        [*table.columns, *tree_cols],
        [*table.column_names, "page", "child", "radius", "to_parent"],
    )


class TreeSearch:
    """Batched search of one tree for a block of queries, reading each page at most once.

    Pages are visited in order of their smallest distance bound for any query. A page is evaluated only for
    queries whose k-th best result it could still beat or tie. `products` counts the inner products computed.
    """

    def __init__(
        self, entries: pa.Table, queries: pa.Table, width: int, k: int
    ) -> None:
        entries = entries.sort_by("page")
        self.ids, self.pages, self.children, self.radii, self.to_parent = (
            entries[name].to_numpy()
            for name in ("id", "page", "child", "radius", "to_parent")
        )
        self.query_ids = queries["id"].to_numpy()
        vectors = as_matrix(entries["vector"], width)
        query_vectors = as_matrix(queries["vector"], width)
        max_sq_norm = (vectors.astype(float) ** 2).sum(axis=1).max(initial=0)
        self.squares = (query_vectors.astype(float) ** 2).sum(
            axis=1, keepdims=True
        ) + max_sq_norm
        # Doubles multiply much faster, and represent every partial sum exactly below this limit.
        exact_type = float if self.squares.max(initial=0) < 2**53 else np.int64
        self.vectors = vectors.astype(exact_type)
        self.asked = query_vectors.astype(exact_type)
        self.best_scores = np.full((len(query_vectors), k), _NO_SCORE)
        self.best_ids = np.zeros((len(query_vectors), k), np.int64)
        self.products = 0

    def run(self) -> pa.Table:
        """Return each query's top-k vectors in this tree."""
        all_queries = np.arange(len(self.asked))
        zeros = np.zeros((len(all_queries), 1))
        heap = [(0.0, _ROOT, all_queries, zeros, zeros)]
        while heap:
            _, page, queries, bounds, parent_dists = heapq.heappop(heap)
            page_rows = np.arange(*np.searchsorted(self.pages, [page, page + 1]))
            bounds = np.maximum(
                bounds,
                np.abs(parent_dists - self.to_parent[page_rows])
                - self.radii[page_rows],
            )
            in_range = bounds <= self._reach(queries)
            queries = queries[in_range.any(axis=1)]
            page_rows = page_rows[in_range.any(axis=0)]
            if not len(page_rows):
                continue
            scores = (self.asked[queries] @ self.vectors[page_rows].T).astype(np.int64)
            self.products += scores.size
            if self.children[page_rows[0]] == _NO_CHILD:
                self._offer(queries, self.ids[page_rows], scores)
                continue
            distances = self._distances(queries, scores)
            bounds = distances - self.radii[page_rows]
            in_range = bounds <= self._reach(queries)
            for entry in np.flatnonzero(in_range.any(axis=0)):
                query_mask = in_range[:, entry]
                child_bounds = bounds[query_mask, entry, None]
                pivot_dists = distances[query_mask, entry, None]
                child = self.children[page_rows[entry]]
                heapq.heappush(
                    heap,
                    (
                        child_bounds.min(),
                        child,
                        queries[query_mask],
                        child_bounds,
                        pivot_dists,
                    ),
                )

        hits = (self.best_scores > _NO_SCORE).nonzero()
        return pa.table(
            {
                "query_id": self.query_ids[hits[0]],
                "vec_id": self.best_ids[hits],
                "score": self.best_scores[hits],
            }
        )

    def _distances(self, queries: np.ndarray, scores: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(self.squares[queries] - 2.0 * scores, 0))

    def _reach(self, queries: np.ndarray) -> np.ndarray:
        """Return each query's search radius: the distance to its current k-th best result, plus tolerance."""
        return self._distances(
            queries, self.best_scores[queries, -1:]
        ) + _TOLERANCE * np.sqrt(self.squares[queries])

    def _offer(self, queries: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        scores[self.query_ids[queries, None] == ids] = _NO_SCORE
        can_improve = scores.max(axis=1) >= self.best_scores[queries, -1]
        queries = queries[can_improve]
        scores = np.hstack([self.best_scores[queries], scores[can_improve]])
        ids = np.hstack(
            [self.best_ids[queries], np.broadcast_to(ids, (len(queries), len(ids)))]
        )
        top_k = np.lexsort((ids, -scores))[:, : self.best_ids.shape[1]]
        self.best_scores[queries] = np.take_along_axis(scores, top_k, axis=1)
        self.best_ids[queries] = np.take_along_axis(ids, top_k, axis=1)


def _materialize_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    vector = col(vector_column)
    if not df.select(vector).dtypes[0][1].endswith("int>"):
        raise TypeError(f"{vector_column} must hold integers; quantize it first.")
    valid_vector = when(
        squared_norm(vector) < MAX_SQUARED_NORM, vector.cast("array<bigint>")
    )
    return materialize(
        deduplicate_by_id(df, id_column, valid_vector).filter(col("vector").isNotNull())
    )


def _hash_partition_id(n_partitions: int) -> Column:
    return pmod(xxhash64("id"), lit(n_partitions))


def _explode_partition_ids(n_partitions: int) -> Column:
    return explode(sequence(lit(0).cast("bigint"), lit(n_partitions - 1)))

"""A boosting pass, which fits several rounds with the same number of Spark jobs as a single round.

Each tree needs one Spark job per level, and training builds hundreds of trees. At a small learning rate
the residuals change slowly, so Spark ML finds the splits of the next few trees in parallel, using the
current residuals. Leaf values are then fitted sequentially, each tree on the residuals left by the
previous ones. Under squared loss, the leaf values and per-round errors depend on the data only through
the Gram matrix of leaf memberships and residuals, which takes a single aggregation to compute.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from doorstep.model.categories import FeatureEncoder
from doorstep.model.matrices import BatchMatrixFn, solve_from_sum
from doorstep.model.trees import (
    ARROW_NODE_SCHEMA,
    NODE_SCHEMA,
    Node,
    Tree,
    collect_trees,
    input_arrays,
    leaf_shares,
    get_leaf_ids,
)
from doorstep.settings import CATEGORICAL_FEATURES, FEATURES, BoostingConfig
from doorstep.sources.scratch import create_scratch_dir, scratch_scope

_MIN_BINS = 255

# The subset of a saved forest's schema needed for pruning.
_SAVED_NODES_SCHEMA = (
    "treeID int, nodeData struct<id: int, impurityStats: array<double>, gain: double, leftChild: int, rightChild: int, "
    "split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>>>"
)


class Round(NamedTuple):
    """A boosting round's tree, and the model's training and validation RMSE after adding it."""

    tree: Tree
    train_rmse: float
    valid_rmse: float


def search_splits(
    cells: DataFrame,
    encoder: FeatureEncoder,
    train_rows: int,
    settings: BoostingConfig,
    round_numbers: range,
) -> list[Tree]:
    """Return one tree structure per round, without leaf values, pruned to its best `max_leaves` leaves."""
    if train_rows < 2 * settings.min_leaf_rows:
        return [{1: Node(train_rows=train_rows)} for _ in round_numbers]
    # Spark ML routes categories unseen at a node to the higher-valued child. Alternate the sign to offset this bias.
    sign = (-1) ** (round_numbers.start // settings.rounds_per_pass)
    forest = RandomForestRegressor(
        weightCol="row_count",
        numTrees=len(round_numbers),
        bootstrap=False,
        maxDepth=settings.max_depth,
        minWeightFractionPerNode=(settings.min_leaf_rows - 0.5) / train_rows,
        featureSubsetStrategy=str(
            max(1, round(settings.feature_share * len(FEATURES)))
        ),
        maxBins=max(_MIN_BINS, *encoder.code_counts),
        seed=settings.seed + round_numbers.start,
    ).fit(
        cells.filter(col("split") == "train").withColumn(
            "label", sign * col("residual")
        )
    )

    # Saving the model is the only public way to get each split's gain and row count.
    with scratch_scope():
        model_dir = create_scratch_dir(cells.sparkSession, "forest") / "model"
        forest.save(model_dir.path)
        nodes_df = cells.sparkSession.read.schema(_SAVED_NODES_SCHEMA).parquet(
            (model_dir / "data").path
        )
        return _cut_back(nodes_df, settings.max_leaves)


def fit_leaves(
    cells: DataFrame, trees: Sequence[Tree], settings: BoostingConfig
) -> Iterator[Round]:
    """Fit the trees sequentially, setting each leaf to its regularized mean residual times the learning rate.

    The Gram matrix is quadratic in the number of leaves per pass, so only leaf values and errors are collected.
    """
    learning_rate = settings.learning_rate
    l1_penalty = settings.l1_penalty
    l2_penalty = settings.l2_penalty
    leaf_counts = [len(get_leaf_ids(tree)) for tree in trees]

    def solve(stacked_grams: np.ndarray) -> list[np.ndarray]:
        grams = np.array(np.split(stacked_grams, 2))
        results = []
        residuals = grams[:, -1, :-1].copy()
        sse = grams[:, -1, -1].copy()
        offset = 0
        for leaf_count in leaf_counts:
            leaf_slice = slice(offset, offset + leaf_count)
            offset = leaf_slice.stop
            tree_grams = grams[:, leaf_slice, leaf_slice]
            residual_sums = residuals[0, leaf_slice]
            thresholded_sums = np.sign(residual_sums) * np.maximum(
                np.abs(residual_sums) - l1_penalty, 0
            )
            leaf_values = (
                learning_rate
                * thresholded_sums
                / (tree_grams[0].diagonal() + l2_penalty)
            )
            sse += (
                tree_grams @ leaf_values - 2 * residuals[:, leaf_slice]
            ) @ leaf_values
            residuals -= grams[:, :-1, leaf_slice] @ leaf_values
            results.append(
                np.append(
                    leaf_values,
                    np.sqrt(np.maximum(sse, 0) / tree_grams.sum(axis=(1, 2))),
                )
            )
        return results

    solutions = solve_from_sum(
        cells.drop("features"), _make_gram_matrix_fn(trees), solve
    )
    for tree, (*leaf_values, train_rmse, valid_rmse) in zip(
        trees, solutions, strict=True
    ):
        fitted_leaves = {
            leaf_id: tree[leaf_id]._replace(leaf_minutes=value)
            for leaf_id, value in zip(get_leaf_ids(tree), leaf_values)
        }
        yield Round(tree | fitted_leaves, train_rmse, valid_rmse)


def _cut_back(forest: DataFrame, max_leaves: int) -> list[Tree]:
    """Prune each tree to match leaf-wise growth, which always takes the split that most reduces squared error.

    Most nodes of a deep tree are discarded, so pruning runs on an executor and only retained nodes are collected.
    The settings bound the node count regardless of data size, and it is too small to justify a shuffle.
    """

    def prune_tree(full_tree: pa.Table) -> pa.Table:
        index_by_id = {
            node_id: index for index, node_id in enumerate(full_tree["id"].to_pylist())
        }
        retained_nodes = {}
        split_heap = []

        def add_leaf(node_no: int, node_id: int) -> None:
            (node,) = full_tree.slice(index_by_id[node_id], 1).to_pylist()
            train_rows = round(node["impurityStats"][0])
            retained_nodes[node_no] = {
                "round_no": node["treeID"],
                "node_no": node_no,
                "train_rows": train_rows,
            }
            if node["leftChild"] in index_by_id:
                heapq.heappush(split_heap, (-node["gain"] * train_rows, node_no, node))

        add_leaf(1, 0)
        while split_heap and math.ceil(len(retained_nodes) / 2) < max_leaves:
            _, node_no, node = heapq.heappop(split_heap)
            feature = FEATURES[node["split"]["featureIndex"]]
            split_values = node["split"]["leftCategoriesOrThreshold"]
            is_categorical = feature in CATEGORICAL_FEATURES
            split_rule = (
                {"left_codes": sorted(map(int, split_values))}
                if is_categorical
                else {"threshold": split_values[0]}
            )
            retained_nodes[node_no] |= {"feature": feature, **split_rule}
            add_leaf(2 * node_no, node["leftChild"])
            add_leaf(2 * node_no + 1, node["rightChild"])
        return pa.Table.from_pylist(list(retained_nodes.values()), ARROW_NODE_SCHEMA)

    nodes_by_tree = forest.select("treeID", "nodeData.*").coalesce(1).groupBy("treeID")
    return collect_trees(nodes_by_tree.applyInArrow(prune_tree, NODE_SCHEMA))


def _make_gram_matrix_fn(trees: Sequence[Tree]) -> BatchMatrixFn:
    """Return a function that computes a batch's stacked training and validation Gram matrices.

    Each matrix is the sum of v v' over the rows, where v holds a row's leaf membership weights and its residual.
    """

    def compute_gram(batch: pa.RecordBatch, split: str) -> np.ndarray:
        split_batch = batch.filter(
            batch["split"].to_numpy(zero_copy_only=False) == split
        )
        inputs = input_arrays(split_batch["inputs"])
        vectors = np.vstack(
            [*(leaf_shares(tree, inputs) for tree in trees), split_batch["residual"]]
        )
        vectors *= np.sqrt(split_batch["row_count"])
        gram = vectors @ vectors.T
        gram[-1, -1] += split_batch["scatter"].to_numpy().sum()
        return gram

    def compute_stacked_grams(batch: pa.RecordBatch) -> np.ndarray:
        return np.vstack([compute_gram(batch, "train"), compute_gram(batch, "valid")])

    return compute_stacked_grams

"""Serialization and prediction for fitted trees represented as node tables."""

from __future__ import annotations

import sys
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, lit

from doorstep.settings import CATEGORICAL_FEATURES, FEATURES
from doorstep.sources.tables import create_small_df

# Pickle this module by value so that the package does not have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

NODE_SCHEMA = (
    "round_no int, node_no int, feature string, left_codes array<int>, threshold double, "
    "leaf_minutes double, train_rows bigint"
)
ARROW_NODE_SCHEMA = pa.schema(
    {
        "round_no": pa.int32(),
        "node_no": pa.int32(),
        "feature": pa.string(),
        "left_codes": pa.list_(pa.int32()),
        "threshold": pa.float64(),
        "leaf_minutes": pa.float64(),
        "train_rows": pa.int64(),
    }
)

# The code for a category that is null or was not seen in training.
UNKNOWN_CODE = -1


class Node(NamedTuple):
    """A leaf, or a split that sends rows left by a set of category codes or by a threshold on `mean_minutes`."""

    feature: str | None = None
    left_codes: list[int] | None = None
    threshold: float | None = None
    leaf_minutes: float | None = None
    train_rows: int = 0


# Nodes keyed by ID, in ascending order. The root is 1, and the children of k are 2k and 2k + 1.
Tree = dict[int, Node]


def get_leaf_ids(tree: Tree) -> list[int]:
    """Return the IDs of a tree's leaves in ascending order."""
    return [node_id for node_id, node in tree.items() if node.feature is None]


def leaf_shares(tree: Tree, features: dict[str, np.ndarray]) -> np.ndarray:
    """Return each row's weight in each leaf, as an array of shape (leaves, rows).

    At a categorical split, a row with an unknown category follows both branches, weighted by their
    training row counts. It thus gets that feature's average effect and the full effect of the others.
    `mean_minutes` is mostly a proxy for area, so an unknown area follows both branches there too.
    """
    weights = {1: np.ones(len(features["mean_minutes"]))}
    for node_id, node in tree.items():
        if node.feature is None:
            continue
        left_fraction = tree[2 * node_id].train_rows / node.train_rows
        if node.feature in CATEGORICAL_FEATURES:
            left_weight_by_code = np.zeros(
                max(features[node.feature].max(initial=0), node.left_codes[-1]) + 2
            )
            left_weight_by_code[node.left_codes] = 1
            left_weight_by_code[UNKNOWN_CODE] = left_fraction
            left_weights = left_weight_by_code[features[node.feature]]
        else:
            left_weights = np.where(
                features["area"] == UNKNOWN_CODE,
                left_fraction,
                features[node.feature] <= node.threshold,
            )
        weights[2 * node_id] = weights[node_id] * left_weights
        weights[2 * node_id + 1] = weights.pop(node_id) - weights[2 * node_id]
    return np.array([weights[leaf_id] for leaf_id in get_leaf_ids(tree)])


def input_arrays(batch: pa.StructArray) -> dict[str, np.ndarray]:
    """Convert an Arrow batch of `Encoder.inputs` to the NumPy arrays that `leaf_shares` expects."""
    return {feature: batch.field(feature).to_numpy() for feature in FEATURES}


def predict_minutes(
    trees: Sequence[Tree], features: Column, start: Column | float = 0.0
) -> Column:
    """Add the trees' predicted minutes for `Encoder.inputs` to `start`.

    Trees are summed in order, so incremental scoring gives the same floating-point result as a single pass.
    """

    @arrow_udf("double")
    def predict_batch(batch: pa.Array, base_predictions: pa.Array) -> pa.Array:
        feature_arrays = input_arrays(batch)
        predictions = base_predictions.to_numpy().copy()
        for tree in trees:
            for leaf_id, weights in zip(
                get_leaf_ids(tree), leaf_shares(tree, feature_arrays)
            ):
                predictions += tree[leaf_id].leaf_minutes * weights
        return pa.array(predictions)

    return predict_batch(features, lit(start))


def trees_to_dataframe(
    spark: SparkSession, trees: Sequence[Tree], first_round: int = 0
) -> DataFrame:
    """Convert trees to a `NODE_SCHEMA` DataFrame with one row per node."""
    rounds = enumerate(trees, first_round)
    node_rows = [
        (round_no, node_id, *node)
        for round_no, tree in rounds
        for node_id, node in tree.items()
    ]
    return create_small_df(spark, node_rows, NODE_SCHEMA)


def read_trees(spark: SparkSession, *paths: str) -> list[Tree]:
    """Load trees from Parquet node tables in round order. The round and leaf limits bound their size."""
    return collect_trees(spark.read.schema(NODE_SCHEMA).parquet(*paths))


def collect_trees(nodes_df: DataFrame) -> list[Tree]:
    """Collect a `NODE_SCHEMA` DataFrame into a list of trees in round order."""
    columns = (
        nodes_df.toArrow()
        .sort_by([("round_no", "ascending"), ("node_no", "ascending")])
        .to_pydict()
        .values()
    )
    trees: dict[int, Tree] = {}
    for round_no, node_id, *node_fields in zip(*columns):
        trees.setdefault(round_no, {})[node_id] = Node(*node_fields)
    return list(trees.values())

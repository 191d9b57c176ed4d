"""Train gradient-boosted trees with early stopping on the validation split.

Under squared loss, count and mean are sufficient statistics for the rows of each (area, weekday,
hour) cell. Trees are therefore fitted on these cells, weighted by row count, and each cell's
residual is carried over between passes. Every training row contributes fully, no tree is fitted
twice, and the cost of a round is independent of the number of input rows.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from hashlib import sha256

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_xor, col, grouping_id, when, xxhash64

from doorstep.functions.metrics import weighted_count, weighted_mean
from doorstep.model.bundle import PREDICTION, ModelBundle
from doorstep.model.categories import FeatureEncoder
from doorstep.model.journal import TrainingJournal
from doorstep.model.passes import Round, fit_leaves, search_splits
from doorstep.model.stopping import find_stopping_point
from doorstep.model.trees import Node, Tree, get_leaf_ids, predict_minutes
from doorstep.operators.training_set import TrainingSet, compute_split_metrics
from doorstep.settings import (
    CATEGORICAL_FEATURES,
    DEFAULT_BOOSTING_CONFIG,
    HOUR_LABELS,
    TARGET,
    BoostingConfig,
)
from doorstep.sources.scratch import materialize, scratch_scope
from doorstep.sources.tables import create_small_df

log = logging.getLogger(__name__)

# Interval, in rounds, for logging training and validation RMSE and checkpointing progress.
PROGRESS_ROUNDS = 100

_AREAS_PER_TASK = 250


@dataclass(frozen=True)
class FitResult:
    """The result of `fit_model`.

    Attributes:
        bundle: The model at its best round.
        training: The dataset it was fitted on.
        settings: The boosting config it was fitted with.
        rounds: All rounds until training stopped, including those after the best round.
    """

    bundle: ModelBundle
    training: TrainingSet
    settings: BoostingConfig
    rounds: list[Round]

    @property
    def valid_rmse(self) -> list[float]:
        """The validation RMSE after each round."""
        return [round_result.valid_rmse for round_result in self.rounds]

    def metrics(self) -> DataFrame:
        """Compute evaluation metrics for each split."""
        return compute_split_metrics(
            self.bundle.predict(self.training.tally), PREDICTION
        )

    def learning_curve(self) -> DataFrame:
        """Return the training and validation RMSE after each round, with the best round flagged."""
        curve = [
            (
                round_no,
                train_rmse,
                valid_rmse,
                round_no == self.bundle.best_iteration,
                self.settings.max_rounds,
            )
            for round_no, (_, train_rmse, valid_rmse) in enumerate(self.rounds, start=1)
        ]
        schema = "round_no int, train_rmse double, valid_rmse double, is_best boolean, round_budget int"
        return create_small_df(self.training.tally.sparkSession, curve, schema)

    def tree_sizes(self) -> DataFrame:
        """Return each tree's weight, depth, leaf count, minimum leaf size and whether it is in the final model."""
        sizes = [
            (
                round_no,
                self.settings.learning_rate,
                max(tree).bit_length() - 1,
                len(get_leaf_ids(tree)),
                min(node.train_rows for node in tree.values()),
                round_no <= self.bundle.best_iteration,
            )
            for round_no, (tree, *_) in enumerate(self.rounds, start=1)
        ]
        schema = "round_no int, weight double, depth int, leaves int, least_leaf_rows bigint, is_kept boolean"
        return create_small_df(self.training.tally.sparkSession, sizes, schema)


def fit_model(
    training: TrainingSet,
    settings: BoostingConfig = DEFAULT_BOOSTING_CONFIG,
    journal: TrainingJournal | None = None,
) -> FitResult:
    """Fit on the training split, starting from its mean label, and select the best round by validation RMSE.

    If `journal` is given, checkpoint progress to it and resume after any rounds it already contains.
    """
    encoder = FeatureEncoder.learn(training.tally)
    with scratch_scope():
        cells = materialize(_weighted_cells(training, encoder))
        is_train = col("split") == "train"
        train_rows, valid_rows, train_mean, checksum = (
            training.tally.filter(col("split") != "test")
            .agg(
                weighted_count(is_train),
                weighted_count(~is_train),
                weighted_mean(when(is_train, col(TARGET))),
                bit_xor(xxhash64("split", *CATEGORICAL_FEATURES, TARGET, "row_count")),
            )
            .first()
        )
        fingerprint = sha256(f"{checksum} {settings}".encode()).hexdigest()[:16]
        rounds = journal.begin(fingerprint, train_rows, valid_rows) if journal else []
        base_tree = {1: Node(leaf_minutes=train_mean, train_rows=train_rows)}

        pending_trees = [base_tree, *_get_trees(rounds)]
        while "stop" not in _get_log_events(rounds, settings):
            negative_residual = predict_minutes(
                pending_trees, col("inputs"), start=-col("residual")
            )
            cells = materialize(cells.withColumn("residual", -negative_residual))
            tree_structures = search_splits(
                cells,
                encoder,
                train_rows,
                settings,
                _next_pass_rounds(len(rounds), settings),
            )
            new_rounds = list(fit_leaves(cells, tree_structures, settings))
            rounds, pending_trees = rounds + new_rounds, _get_trees(new_rounds)
            rounds = rounds[: _get_log_events(rounds, settings).get("stop")]
            _record_events(rounds, _get_log_events(rounds, settings), journal)

    final_trees = [
        base_tree,
        *_get_trees(rounds[: _get_log_events(rounds, settings)["best"]]),
    ]
    return FitResult(
        ModelBundle(training.means, encoder, final_trees, HOUR_LABELS),
        training,
        settings,
        rounds,
    )


def _weighted_cells(training: TrainingSet, encoder: FeatureEncoder) -> DataFrame:
    """Aggregate the training and validation splits into weighted cells.

    `residual` starts as the cell's mean label, and `scatter` is the sum of squared deviations from it.
    Each split also gets a zero-weight padding cell, since Spark ML requires at least as many rows as
    codes. Its `mean_minutes` is 0, so it cannot shift a split threshold between real values.
    """
    label = col(TARGET)
    is_cell = grouping_id() == 0
    weight = when(is_cell, weighted_count()).otherwise(0)
    mean = weighted_mean(label)
    cells = (
        training.tally.filter(col("split") != "test")
        .groupingSets(
            [["split", *CATEGORICAL_FEATURES], ["split"]],
            "split",
            *CATEGORICAL_FEATURES,
        )
        .agg(
            weight.alias("row_count"),
            mean.alias("residual"),
            (weight * (weighted_mean(label * label) - mean * mean)).alias("scatter"),
        )
    )
    mean_minutes = when(col("row_count") > 0, col("mean_minutes")).otherwise(0.0)
    return (
        encoder.transform(
            training.means.attach(cells).withColumn("mean_minutes", mean_minutes)
        )
        .repartition(
            1 + len(encoder.categories["area"]) // _AREAS_PER_TASK,
            *CATEGORICAL_FEATURES,
        )
        .sortWithinPartitions("split", *CATEGORICAL_FEATURES)
        .select(
            "split",
            "features",
            encoder.inputs.alias("inputs"),
            "row_count",
            "residual",
            "scatter",
        )
    )


def _get_trees(rounds: Sequence[Round]) -> list[Tree]:
    return [round_result.tree for round_result in rounds]


def _next_pass_rounds(num_completed: int, settings: BoostingConfig) -> range:
    next_checkpoint = (num_completed // PROGRESS_ROUNDS + 1) * PROGRESS_ROUNDS
    return range(
        num_completed + 1,
        min(
            num_completed + settings.rounds_per_pass,
            next_checkpoint,
            settings.max_rounds,
        )
        + 1,
    )


def _get_log_events(
    rounds: Sequence[Round], settings: BoostingConfig
) -> dict[str, int]:
    """Map each event to log to its round number: `progress` at checkpoints, `best` and `stop` once training ends."""
    events = (
        {"progress": len(rounds)}
        if rounds and len(rounds) % PROGRESS_ROUNDS == 0
        else {}
    )
    best_round, stop_round = find_stopping_point(
        [round_result.valid_rmse for round_result in rounds], settings.patience
    )
    if stop_round or len(rounds) == settings.max_rounds:
        events |= {"best": best_round, "stop": stop_round or len(rounds)}
    return events


def _record_events(
    rounds: Sequence[Round], events: dict[str, int], journal: TrainingJournal | None
) -> None:
    for event, round_no in events.items():
        _, train_rmse, valid_rmse = rounds[round_no - 1]
        log.info(
            "Round %d (%s): train RMSE %.4f, valid RMSE %.4f",
            round_no,
            event,
            train_rmse,
            valid_rmse,
        )
    if journal and events:
        journal.record(rounds, events)

"""Checkpoint training progress so that an interrupted run can resume."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from doorstep.model.passes import Round
from doorstep.model.trees import trees_to_dataframe, read_trees
from doorstep.sources.commits import CommitLog
from doorstep.sources.files import HadoopPath
from doorstep.sources.tables import create_small_df

_LOG_SCHEMA = (
    "event string, round_no int, attempt int, train_rows bigint, valid_rows bigint, "
    "train_rmse double, valid_rmse double"
)


class TrainingJournal:
    """A directory of all attempts at a training run. Each checkpoint commits its rounds and log entries atomically.

    Checkpoints are keyed by a fingerprint of the training data, validation data and settings. An attempt
    with different data or settings therefore starts from scratch.
    """

    def __init__(self, root: HadoopPath) -> None:
        self.root = root
        self._attempts = CommitLog(root, "attempt")

    def begin(self, fingerprint: str, train_rows: int, valid_rows: int) -> list[Round]:
        """Register a new attempt and return the rounds already checkpointed under the same fingerprint."""
        attempt = {"fingerprint": fingerprint, "rows": [train_rows, valid_rows]}
        self._attempts.append(
            lambda attempt_dir: (attempt_dir / "attempt.json").write_json(attempt)
        )
        checkpoints = self._stored_stretches()
        if not checkpoints:
            return []
        trees = read_trees(
            self.root.spark,
            *((checkpoint / "trees").path for checkpoint in checkpoints),
        )
        rmse_pairs = [
            pair
            for checkpoint in checkpoints
            for pair in (checkpoint / "log.json").read_json()["errors"]
        ]
        return [
            Round(tree, *pair) for tree, pair in zip(trees, rmse_pairs, strict=True)
        ]

    def record(self, rounds: Sequence[Round], events: Mapping[str, int]) -> None:
        """Checkpoint any unsaved rounds, with a log entry for each event and its round."""
        attempt_no = self._attempts.next_number()
        attempt = self._last_attempt()
        checkpoint_log = self._stretches()
        last_saved_round = checkpoint_log.last() or 0
        log = {
            "errors": [
                (train_rmse, valid_rmse)
                for _, train_rmse, valid_rmse in rounds[last_saved_round:]
            ],
            "entries": [
                (
                    event,
                    round_no,
                    attempt_no,
                    *attempt["rows"],
                    *rounds[round_no - 1][1:],
                )
                for event, round_no in events.items()
            ],
        }

        def write(output_dir: HadoopPath) -> None:
            trees = [round_result.tree for round_result in rounds[last_saved_round:]]
            trees_to_dataframe(output_dir.spark, trees, last_saved_round + 1).coalesce(
                1
            ).write.parquet((output_dir / "trees").path)
            (output_dir / "log.json").write_json(log)

        checkpoint_log.folder(len(rounds)).write_once(write)

    def entries(self) -> DataFrame:
        """Return the log entries of the latest attempt and those it resumed from. Safe to call during training."""
        logs = (
            (checkpoint / "log.json").read_json()
            for checkpoint in self._stored_stretches()
        )
        return create_small_df(
            self.root.spark,
            [entry for log in logs for entry in log["entries"]],
            _LOG_SCHEMA,
        )

    def _last_attempt(self) -> dict:
        return (
            self._attempts.folder(self._attempts.last()) / "attempt.json"
        ).read_json()

    def _stretches(self) -> CommitLog:
        return CommitLog(self.root / self._last_attempt()["fingerprint"], "round")

    def _stored_stretches(self) -> list[HadoopPath]:
        if self._attempts.last() is None:
            return []
        checkpoint_log = self._stretches()
        return [
            checkpoint_log.folder(round_no) for round_no in checkpoint_log.numbers()
        ]

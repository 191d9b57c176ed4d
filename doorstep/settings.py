"""Business rules and model settings, with the defaults used by the daily run."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, time, timedelta, timezone

# Timestamps are stored as timezone-naive UTC. Dates, weekdays and hours are reported at this fixed offset.
UTC_OFFSET = timedelta(hours=9)
LOCAL_ZONE = timezone(UTC_OFFSET)

# The UTC time of day at which the daily run starts.
RUN_TIME = time(3, 0)

# The hours of the night shift, in shift order, with the labels shown to dispatchers.
HOUR_LABELS = {
    16: "오후4-5시",
    17: "오후5-6시",
    18: "오후6-7시",
    19: "오후7-8시",
    20: "오후8-9시",
    21: "오후9-10시",
    22: "오후10-11시",
    23: "오후11-12시",
    0: "오전12시-01시",
    1: "오전01시-02시",
    2: "오전02시-03시",
    3: "오전03시-04시",
}

TARGET = "service_minutes"
CATEGORICAL_FEATURES = ("area", "weekday", "hour")
FEATURES = (*CATEGORICAL_FEATURES, "mean_minutes")
SPLITS = ("train", "valid", "test")


@dataclass(frozen=True)
class TrainingDataRules:
    """Rules for filtering and splitting the training data.

    Attributes:
        lookback_days: Days of history to include before the run's start time.
        min_daily_volume: Minimum number of items per driver per day.
        max_daily_volume: Maximum number of items per driver per day; None disables the limit.
        operating_hours: Local hours in which a completion is labelled.
        min_minutes: Exclusive lower bound for a valid label.
        max_minutes: Inclusive upper bound for a valid label; longer gaps are breaks, not service time.
        quartiles_kept: Label quartiles retained after trimming.
        train_end: Cumulative fraction of rows, oldest first, at which the training split ends.
        valid_end: Cumulative fraction at which the validation split ends and the test split begins.
    """

    lookback_days: int = 90
    min_daily_volume: int = 5
    max_daily_volume: int | None = 70
    operating_hours: tuple[int, ...] = tuple(HOUR_LABELS)
    min_minutes: int = 0
    max_minutes: int = 20
    quartiles_kept: tuple[str, ...] = ("Q2", "Q3")
    train_end: float = 0.7
    valid_end: float = 0.8

    def __post_init__(self) -> None:
        if not 0 < self.train_end < self.valid_end < 1:
            raise ValueError(
                "The split shares must satisfy 0 < train_end < valid_end < 1."
            )
        if not 0 <= self.min_minutes < self.max_minutes:
            raise ValueError(
                "The label bounds must satisfy 0 <= min_minutes < max_minutes."
            )

    @property
    def shortest_break(self) -> timedelta:
        """The shortest gap that exceeds `max_minutes` when truncated to whole minutes."""
        return timedelta(minutes=self.max_minutes + 1)

    def cutoff(self, as_of: datetime) -> datetime:
        """Return the start of the lookback window for a run starting at `as_of`."""
        return as_of - timedelta(days=self.lookback_days)


@dataclass(frozen=True)
class BoostingConfig:
    """Gradient boosting hyperparameters.

    Attributes:
        max_rounds: Maximum number of boosting rounds, one tree each.
        patience: Stop early after this many rounds without an improvement in validation error.
        learning_rate: Shrinkage factor applied to each tree's output.
        max_depth: Maximum tree depth.
        max_leaves: Maximum number of leaves per tree.
        min_leaf_rows: Minimum number of training rows per leaf.
        feature_share: Fraction of features sampled for each split.
        l1_penalty: L1 regularization, in minutes; shrinks each leaf's residual sum towards 0.
        l2_penalty: L2 regularization; added to each leaf's row count.
        rounds_per_pass: Rounds whose splits are searched together, using the residuals from the start of the
            pass. With 1, each tree's splits account for all previous trees, at the cost of many more Spark jobs.
        seed: Random seed for feature sampling.
    """

    max_rounds: int = 3000
    patience: int = 100
    learning_rate: float = 0.03
    max_depth: int = 8
    max_leaves: int = 31
    min_leaf_rows: int = 30
    feature_share: float = 0.8
    l1_penalty: float = 0.5
    l2_penalty: float = 0.5
    rounds_per_pass: int = 20
    seed: int = 42

    def __post_init__(self) -> None:
        if (
            min(
                self.max_rounds,
                self.patience,
                self.max_leaves,
                self.min_leaf_rows,
                self.rounds_per_pass,
            )
            < 1
        ):
            raise ValueError(
                "max_rounds, patience, max_leaves, min_leaf_rows and rounds_per_pass must be at least 1."
            )


DEFAULT_RULES = TrainingDataRules()
DEFAULT_BOOSTING_CONFIG = BoostingConfig()

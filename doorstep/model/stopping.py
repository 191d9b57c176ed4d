"""Early stopping: keep the best round and stop after `patience` rounds without improvement."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct, when

from doorstep.settings import DEFAULT_BOOSTING_CONFIG


class StoppingPoint(NamedTuple):
    """The best round (1-based) and the round that triggered early stopping, if any."""

    best_round: int
    stop_round: int | None


def find_stopping_point(losses: Sequence[float], patience: int) -> StoppingPoint:
    """Apply early stopping to the validation losses of the fit in progress."""
    best_round = 1
    for round_no, loss in enumerate(losses, start=1):
        if loss < losses[best_round - 1]:
            best_round = round_no
        elif round_no - best_round >= patience:
            return StoppingPoint(best_round, round_no)
    return StoppingPoint(best_round, None)


def find_stopping_points(
    rounds_df: DataFrame, patience: int = DEFAULT_BOOSTING_CONFIG.patience
) -> DataFrame:
    """Apply early stopping to each fit in a log that may have missing or duplicate rounds and null losses.

    A fit without any finite validation loss keeps all its rounds. Rounds are deduplicated first, so
    the size of a window partition is bounded by the fit's maximum number of rounds.
    """
    finite_loss = when(F.abs("valid_loss") < float("inf"), col("valid_loss"))
    losses_df = rounds_df.groupBy("fit_id", "round_no").agg(
        F.min(finite_loss).alias("loss")
    )

    has_loss = col("loss").isNotNull()
    running_window = Window.partitionBy("fit_id").orderBy("round_no")
    running_best_df = losses_df.withColumn(
        "best", F.min(when(has_loss, struct("loss", "round_no"))).over(running_window)
    )

    should_stop = has_loss & (
        col("round_no").cast("bigint") - col("best.round_no") >= patience
    )
    fits_df = running_best_df.groupBy("fit_id").agg(
        F.min(when(should_stop, struct("round_no", "best"))).alias("stop"),
        F.min("best").alias("best_overall"),
        F.max("round_no").alias("last_round"),
    )
    best = coalesce("stop.best", "best_overall")
    return fits_df.select(
        "fit_id",
        coalesce(best["round_no"], "last_round").alias("best_round"),
        best["loss"].alias("best_loss"),
        col("stop.round_no").alias("stop_round"),
    )

"""Live tables that score incoming stops and match served predictions to completions."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode

from doorstep.functions.clock import (
    epoch_day_range,
    interval_literal,
    whole_seconds_between,
)
from doorstep.operators.gaps import completions
from doorstep.operators.rows import distinct_rows
from doorstep.plans.model_store import ModelStore
from doorstep.plans.scoring import LatestModelScorer
from doorstep.sources.commits import LogStructuredTable
from doorstep.sources.tables import PLANNED_STOPS
from doorstep.streaming.archive import DAY_COLUMN, DailyArchive
from doorstep.streaming.live_table import LiveTable


class StopScores(LiveTable):
    """Every planned stop with its prediction.

    Each batch uses the model version referenced by the latest pointer when the batch starts, so a
    newly published model is picked up without a restart. Stops are never rescored.
    """

    def __init__(self, spark: SparkSession, path: str, output_root: str) -> None:
        super().__init__(spark, path)
        self._model = LatestModelScorer(ModelStore.at(spark, output_root))

    @property
    def ledger(self) -> LogStructuredTable:
        schema = f"{PLANNED_STOPS.schema}, model_version string, mean_minutes double, predicted_minutes double"
        return LogStructuredTable(self.root / "scores", schema)

    def prepare(self, stops_df: DataFrame) -> DataFrame:
        return stops_df

    def entries_for(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        return self._model.score(batch_df)


class PredictionMatches(LiveTable):
    """Prediction requests left-joined to completions of the same item that follow within `horizon`.

    Spark's stream-stream outer join requires a watermark, which would drop late rows. Instead, both
    sides are archived, and each batch joins the new rows on each side to the other side's archive.
    """

    def __init__(
        self, spark: SparkSession, path: str, horizon: timedelta = timedelta(hours=24)
    ) -> None:
        super().__init__(spark, path)
        self._horizon = horizon
        self._requests = DailyArchive(
            self.root / "requests",
            "prediction_id bigint, item_id bigint, served_at timestamp_ntz",
            "served_at",
        )
        self._completions = DailyArchive(
            self.root / "completions",
            "item_id bigint, completed_at timestamp_ntz",
            "completed_at",
        )

    @property
    def ledger(self) -> LogStructuredTable:
        return LogStructuredTable(
            self.root / "matches",
            "prediction_id bigint, completed_at timestamp_ntz",
            distinct_rows,
        )

    def prepare(self, predictions_df: DataFrame, items_df: DataFrame) -> DataFrame:
        requests_df = predictions_df.select("prediction_id", "item_id", "served_at")
        completions_df = (
            completions(items_df).select("item_id", "completed_at").dropna()
        )
        return requests_df.unionByName(completions_df, allowMissingColumns=True)

    def entries_for(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        requests_df = batch_df.dropna(subset="prediction_id").drop("completed_at")
        completions_df = batch_df.select("item_id", "completed_at").dropna()
        new_requests_df = self._requests.append(batch_id, requests_df.distinct())
        new_completions_df = self._completions.append(
            batch_id, completions_df.distinct()
        )
        served_at = col("served_at")
        completed_at = col("completed_at")
        horizon = interval_literal(self._horizon)

        # Adding the day to the join key spreads an item's rows across partitions and limits matches to nearby days.
        requests_by_day_df = new_requests_df.withColumn(
            DAY_COLUMN, explode(epoch_day_range(served_at, served_at + horizon))
        )
        completions_by_day_df = new_completions_df.withColumn(
            DAY_COLUMN, explode(epoch_day_range(completed_at - horizon, completed_at))
        )
        candidates_df = requests_by_day_df.join(
            self._completions.on_days_of(requests_by_day_df), ["item_id", DAY_COLUMN]
        ).unionByName(
            completions_by_day_df.join(
                self._requests.on_days_of(completions_by_day_df, before=batch_id),
                ["item_id", DAY_COLUMN],
            )
        )
        return candidates_df.filter(
            completed_at.between(served_at, served_at + horizon)
        ).select("prediction_id", "completed_at")

    def read(self) -> DataFrame:
        next_batch_id = self.ledger.commits.next_number()
        joined_df = self._requests.ledger.read(next_batch_id).join(
            self.ledger.read(next_batch_id), "prediction_id", "left"
        )
        lead_seconds = whole_seconds_between(
            col("served_at"), col("completed_at")
        ).alias("lead_seconds")
        return joined_df.select(
            "prediction_id", "completed_at", "item_id", "served_at", lead_seconds
        )

"""End-to-end daily refresh of the stored tables: merge changes, retrain, publish and rescore pending stops."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, min_by, struct

from doorstep.functions.clock import timestamp_literal, version_of
from doorstep.model.bundle import PREDICTION
from doorstep.plans.daily_run import run_training
from doorstep.plans.item_tables import RangePartitionedItemTable
from doorstep.plans.model_store import ModelStore
from doorstep.settings import (
    CATEGORICAL_FEATURES,
    DEFAULT_BOOSTING_CONFIG,
    DEFAULT_RULES,
    BoostingConfig,
    TrainingDataRules,
)
from doorstep.sources.commits import LogStructuredTable
from doorstep.sources.scratch import scratch_scope
from doorstep.sources.tables import Table

QUOTES = Table(
    "quotes",
    {
        "stop_id": "bigint",
        "area": "string",
        "weekday": "int",
        "hour": "int",
        "model_version": "string",
        "processed_rows": "bigint",
        "mean_minutes": "double",
        PREDICTION: "double",
    },
)


class QuoteStore:
    """Stores a deployment's quotes (predicted minutes) for planned stops. Each version appends only the stops it scores."""

    def __init__(self, spark: SparkSession, output_root: str) -> None:
        self._store = ModelStore.at(spark, output_root)
        self._ledger = LogStructuredTable(self._store.root / QUOTES.name, QUOTES.schema)

    def quote(self, stops: DataFrame) -> None:
        """Score stops with the latest published model, unless that version's quotes are already committed."""
        version = self._store.latest_version()
        commit_id = int(version.replace("T", ""))
        if self._ledger.commits.folder(commit_id).is_finished():
            return
        (processed_rows,) = (
            self._store.read_metadata(version).select("dataset.processed_rows").first()
        )
        with scratch_scope():
            scored_df = self._store.load_bundle(version).predict(
                stops.select("stop_id", *CATEGORICAL_FEATURES)
            )
            quotes_df = scored_df.withColumns(
                {"model_version": lit(version), "processed_rows": lit(processed_rows)}
            )
            self._ledger.append(commit_id, QUOTES.conform(quotes_df))

    def read(self) -> DataFrame:
        """Return the latest quote for each stop, with its earliest prediction as `previous_minutes`."""
        _, *detail_cols, _ = QUOTES.columns
        by_stop = self._ledger.read().groupBy("stop_id")
        return by_stop.agg(
            max_by(struct(*detail_cols, PREDICTION), "model_version").alias("newest"),
            min_by(PREDICTION, "model_version").alias("previous_minutes"),
        ).select(
            "stop_id",
            *(f"newest.{name}" for name in detail_cols),
            "previous_minutes",
            f"newest.{PREDICTION}",
        )


def run_daily_refresh(
    item_table: RangePartitionedItemTable,
    changes: DataFrame,
    stops: DataFrame,
    as_of: datetime,
    output_root: str,
    rules: TrainingDataRules = DEFAULT_RULES,
    settings: BoostingConfig = DEFAULT_BOOSTING_CONFIG,
) -> DataFrame:
    """Refresh the item table, model and quotes up to `as_of`, and return the stored quotes.

    Stops that have already departed are not rescored. If training fails, the latest pointer and the
    quotes are unchanged. Idempotent: a rerun completes any remaining steps and is otherwise a no-op.
    """
    spark = changes.sparkSession
    if not ModelStore.at(spark, output_root).has_bundle(version_of(as_of)):
        item_table.merge(changes.filter(col("changed_at") <= timestamp_literal(as_of)))
    run_training(item_table.read(), as_of, output_root, rules, settings)
    quote_store = QuoteStore(spark, output_root)
    departs_at = col("departs_at")
    quote_store.quote(
        stops.filter(departs_at.isNull() | (departs_at >= timestamp_literal(as_of)))
    )
    return quote_store.read()

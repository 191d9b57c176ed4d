"""Score planned stops with the published model."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from doorstep.model.bundle import PREDICTION, ModelBundle
from doorstep.plans.model_store import ModelStore
from doorstep.sources.scratch import scratch_scope
from doorstep.sources.tables import write_table

SCORE_COLUMNS = ("model_version", "mean_minutes", PREDICTION)


class LatestModelScorer:
    """Scores stops with the store's latest model, caching the bundle until the latest-version pointer changes."""

    def __init__(self, store: ModelStore) -> None:
        self._store = store
        self._loaded: dict[str, ModelBundle] = {}

    def score(self, stops: DataFrame) -> DataFrame:
        """Add the `SCORE_COLUMNS`, preserving every input row."""
        version = self._store.latest_version()
        if version not in self._loaded:
            self._loaded = {version: self._store.load_bundle(version)}
        return self._loaded[version].predict(
            stops.withColumn("model_version", lit(version))
        )


def score_stops(stops: DataFrame, output_root: str, scores_path: str) -> DataFrame:
    """Score stops with the latest model under `output_root`, write the scores to a new directory and return them."""
    with scratch_scope():
        return write_table(
            LatestModelScorer(ModelStore.at(stops.sparkSession, output_root)).score(
                stops
            ),
            scores_path,
        )

"""Daily job that trains a model on delivery items and publishes it."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from contextlib import suppress
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from doorstep.functions.clock import version_of
from doorstep.model.boosting import fit_model
from doorstep.model.journal import TrainingJournal
from doorstep.model.passes import Round
from doorstep.operators.training_set import TrainingSet
from doorstep.plans.model_store import ModelStore
from doorstep.plans.run_record import build_run_record
from doorstep.settings import (
    DEFAULT_BOOSTING_CONFIG,
    DEFAULT_RULES,
    BoostingConfig,
    TrainingDataRules,
)
from doorstep.sources.run_files import POINTER_NAME, metadata_path
from doorstep.sources.scratch import scratch_scope
from doorstep.sources.tables import create_small_df

log = logging.getLogger(__name__)


def run_training(
    items: DataFrame,
    as_of: datetime,
    output_root: str,
    rules: TrainingDataRules = DEFAULT_RULES,
    settings: BoostingConfig = DEFAULT_BOOSTING_CONFIG,
) -> DataFrame:
    """Train and publish the run that starts at `as_of`, and return its stored paths, counts and metrics.

    Idempotent: a complete version is left unchanged, a partially published one is completed, and
    interrupted training resumes from its last checkpoint (every 100 rounds). Poor metrics do not
    block publishing. An error aborts the run and leaves the latest pointer unchanged.
    """
    store = ModelStore.at(items.sparkSession, output_root)
    version = version_of(as_of)
    stage_bundle(items, as_of, output_root, rules, settings)
    store.publish(version)
    log.info("Version %s is published under %s", version, output_root)
    return store.read_metadata(version).select(
        "model_version",
        "model_path",
        lit(metadata_path(version)).alias("metadata_path"),
        lit(POINTER_NAME).alias("latest_path"),
        "dataset.*",
        "metrics.*",
    )


def stage_bundle(
    items: DataFrame,
    as_of: datetime,
    output_root: str,
    rules: TrainingDataRules = DEFAULT_RULES,
    settings: BoostingConfig = DEFAULT_BOOSTING_CONFIG,
) -> None:
    """Fit the model and stage its bundle without making it visible to readers."""
    store = ModelStore.at(items.sparkSession, output_root)
    if store.has_bundle(version_of(as_of)):
        return
    with scratch_scope():
        fit_result = fit_model(
            TrainingSet.from_items(items, as_of, rules),
            settings,
            store.journal(version_of(as_of)),
        )
        store.write_bundle(
            fit_result.bundle,
            build_run_record(as_of, fit_result.training, fit_result.metrics()),
        )


def simulate_restart(
    items: DataFrame,
    as_of: datetime,
    output_root: str,
    rules: TrainingDataRules = DEFAULT_RULES,
    settings: BoostingConfig = DEFAULT_BOOSTING_CONFIG,
) -> DataFrame:
    """Check restart recovery on an empty output root, and report the state visible to readers after each attempt.

    The four attempts publish the previous day's run, stop the `as_of` run after staging its bundle,
    restart it, and rerun it to check idempotency.
    """
    store = ModelStore.at(items.sparkSession, output_root)
    attempts = [
        (run_training, as_of - timedelta(days=1)),
        (stage_bundle, as_of),
        (run_training, as_of),
        (run_training, as_of),
    ]
    results = []
    for attempt_no, (job, start) in enumerate(attempts, start=1):
        job(items, start, output_root, rules, settings)
        latest_version = store.latest_version()
        counts = (
            store.read_metadata(latest_version)
            .select("dataset.raw_rows", "dataset.processed_rows")
            .first()
        )
        results.append(
            (
                attempt_no,
                version_of(start),
                latest_version,
                len(store.complete_versions()),
                *counts,
            )
        )
    schema = (
        "attempt int, model_version string, latest_version string, "
        "complete_runs bigint, raw_rows bigint, processed_rows bigint"
    )
    return create_small_df(items.sparkSession, results, schema)


def simulate_interruption(
    items: DataFrame,
    as_of: datetime,
    output_root: str,
    rules: TrainingDataRules = DEFAULT_RULES,
    settings: BoostingConfig = DEFAULT_BOOSTING_CONFIG,
) -> DataFrame:
    """On an empty output root, interrupt training after its first journal entry, resume it, and return the journal."""
    journal = ModelStore.at(items.sparkSession, output_root).journal(version_of(as_of))
    with suppress(_SimulatedInterruption), scratch_scope():
        fit_model(
            TrainingSet.from_items(items, as_of, rules),
            settings,
            _InterruptingJournal(journal.root),
        )
    run_training(items, as_of, output_root, rules, settings)
    return journal.entries()


class _SimulatedInterruption(Exception):
    """Raised to abort training during a simulated failure."""


class _InterruptingJournal(TrainingJournal):
    def record(self, rounds: Sequence[Round], events: Mapping[str, int]) -> None:
        super().record(rounds, events)
        raise _SimulatedInterruption

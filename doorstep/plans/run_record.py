"""Build the JSON metadata record for a published run."""

from __future__ import annotations

from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame

from doorstep.functions.clock import as_local, version_of
from doorstep.functions.metrics import ERROR_METRICS, TOLERANCES
from doorstep.operators.training_set import TrainingSet
from doorstep.settings import CATEGORICAL_FEATURES, FEATURES, SPLITS, TARGET


def build_run_record(
    as_of: datetime, training_set: TrainingSet, metrics_df: DataFrame
) -> dict[str, Any]:
    """Build a record of a run's version, settings, counts and metrics. `metrics_df` has one row per split."""
    rules = training_set.cleaned.rules
    return {
        "model_version": version_of(as_of),
        "trained_at": as_local(as_of).isoformat(),
        "target": TARGET,
        "feature_columns": FEATURES,
        "categorical_features": CATEGORICAL_FEATURES,
        "allowed_hours": rules.operating_hours,
        "filters": {
            "target_min_exclusive": rules.min_minutes,
            "target_max_inclusive": rules.max_minutes,
            "quartiles_kept": rules.quartiles_kept,
        },
        "dataset": training_set.dataset_summary().first().asDict(),
        "split_summary": _flatten_split_summary(training_set.split_summary()),
        "metrics": _flatten_metrics(metrics_df),
    }


def _flatten_split_summary(summary_df: DataFrame) -> dict[str, int | str]:
    flattened: dict[str, int | str] = {}
    for row in sorted(summary_df.collect(), key=lambda row: SPLITS.index(row.split)):
        flattened[f"{row.split}_rows"] = row.row_count
        flattened |= {
            f"{row.split}_{bound}": row[bound].isoformat(sep=" ")
            for bound in ("min_ts", "max_ts")
        }
    return flattened


def _flatten_metrics(metrics_df: DataFrame) -> dict[str, float]:
    by_split = {row.split: row for row in metrics_df.collect()}
    error_metrics = {
        f"{split}_{metric}": by_split[split][metric]
        for metric in ERROR_METRICS
        for split in SPLITS
    }
    return error_metrics | {name: by_split["test"][name] for name in TOLERANCES}

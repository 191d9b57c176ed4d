"""Backfill the training data and target means of historical daily runs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from doorstep.concurrency import map_concurrently
from doorstep.functions.clock import date_range, run_start, version_of
from doorstep.operators.cleaning import clean_extract
from doorstep.operators.extract import build_historical_extracts
from doorstep.operators.training_set import TrainingSet
from doorstep.settings import DEFAULT_RULES, TrainingDataRules
from doorstep.sources.files import HadoopPath
from doorstep.sources.scratch import scratch_scope

# Number of runs batched together to share one sort of the items.
RUNS_PER_PASS = 14

_SUMMARY_SCHEMA = (
    "model_version string, raw_rows bigint, processed_rows bigint, unique_sector_count bigint, "
    "train_rows bigint, q1 double, q3 double, global_mean double"
)


def backfill(
    items: DataFrame,
    start_date: date,
    end_date: date,
    output_root: str,
    rules: TrainingDataRules = DEFAULT_RULES,
) -> DataFrame:
    """Write `<version>/means` and `<version>/summary.json` for each day's run, and return the summaries.

    Each run uses only data available at its start time. Completed versions are skipped, so an interrupted
    backfill is safe to rerun. Days with too few rows are still reported.
    """
    spark = items.sparkSession
    root = HadoopPath(spark, output_root)
    run_starts = [run_start(day) for day in date_range(start_date, end_date)]
    pending = [
        start for start in run_starts if not (root / version_of(start)).is_finished()
    ]
    for offset in range(0, len(pending), RUNS_PER_PASS):
        batch = pending[offset : offset + RUNS_PER_PASS]
        with scratch_scope():
            runs = zip(
                map(version_of, batch), build_historical_extracts(items, batch, rules)
            )
            map_concurrently(spark, lambda run: _write_version(root, *run, rules), runs)
    summary_paths = [
        (root / version_of(start) / "summary.json").path for start in run_starts
    ]
    return spark.read.schema(_SUMMARY_SCHEMA).json(
        summary_paths, multiLine=True, mode="FAILFAST"
    )


def _write_version(
    root: HadoopPath, version: str, extract: DataFrame, rules: TrainingDataRules
) -> None:
    training_set = TrainingSet.from_cleaned(clean_extract(extract, rules))
    global_mean = training_set.means.level("global").select("mean_minutes").scalar()
    summary = {
        "model_version": version,
        **training_set.dataset_summary()
        .withColumn("global_mean", global_mean)
        .first()
        .asDict(),
        "train_rows": training_set.split_sizes["train"],
        "q1": training_set.cleaned.quartiles.q1,
        "q3": training_set.cleaned.quartiles.q3,
    }

    def write_outputs(output_dir: HadoopPath) -> None:
        training_set.means.table.rows.write.parquet((output_dir / "means").path)
        (output_dir / "summary.json").write_json(summary)

    (root / version).write_once(write_outputs)

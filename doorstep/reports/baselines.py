"""Evaluate baseline predictors built from historical means."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    date_add,
    explode,
    greatest,
    least,
    lit,
    map_from_arrays,
    percentile,
    pmod,
    sequence,
    try_divide,
    when,
    xxhash64,
)

from doorstep.functions.clock import date_range, last_run_date, run_start
from doorstep.functions.deliveries import in_operating_hours
from doorstep.functions.metrics import (
    absolute_error,
    mae,
    mape,
    percent_error,
    rmse,
    squared_error,
    weighted_count,
    weighted_mean,
)
from doorstep.operators.gaps import service_gaps, filter_valid_completions
from doorstep.operators.means import MeanTables
from doorstep.operators.quantiles import Quartiles, assign_quartile
from doorstep.operators.rows import tally
from doorstep.operators.training_set import TrainingSet
from doorstep.settings import DEFAULT_RULES, TARGET, TrainingDataRules
from doorstep.sources.scratch import MaterializedTable, materialize_lookup, materialize
from doorstep.sources.tables import create_small_df

_LABEL_GROUP_KEYS = ("area", "hour", TARGET)
_RUN_KEYS = ["run_date", "lookback_days"]
_BOOTSTRAP_ROWS_PER_GROUP = 1000


def compare_baselines(training_set: TrainingSet) -> DataFrame:
    """Compute error metrics for each mean baseline on the test split and on untrimmed rows from the same period."""
    test_counts = training_set.tally_of("test")
    untrimmed_df = training_set.cleaned.valid.where(
        col("completed_at") >= test_counts.agg(F.min("min_ts")).scalar()
    )
    populations = test_counts.select(
        *_LABEL_GROUP_KEYS, "row_count", lit("test").alias("population")
    ).unionByName(
        tally(untrimmed_df, *_LABEL_GROUP_KEYS).withColumn(
            "population", lit("untrimmed")
        )
    )
    predictors = [
        col("global_mean").alias("global"),
        coalesce("block_mean", "global_mean").alias("block"),
        coalesce("area_mean", "global_mean").alias("area"),
        col("mean_minutes").alias("fallback"),
    ]
    id_columns = ["population", TARGET, "row_count"]
    return (
        training_set.means.attach_all(populations)
        .select(*id_columns, *predictors)
        .unpivot(id_columns, None, "predictor", "prediction")
        .groupBy("population", "predictor")
        .agg(
            weighted_count().alias("row_count"),
            rmse("prediction"),
            mae("prediction"),
            mape("prediction"),
        )
    )


def compute_fallback_coverage(training_set: TrainingSet) -> DataFrame:
    """Compute the share of rows and the RMSE at each fallback level, per split."""
    split_sizes = map_from_arrays(
        lit(list(training_set.split_sizes)),
        lit(list(training_set.split_sizes.values())),
    )
    return (
        training_set.means.attach_all(training_set.tally)
        .groupBy("split", "level")
        .agg(
            weighted_count().alias("row_count"),
            count_distinct("area").alias("area_count"),
            (weighted_count() / split_sizes[col("split")]).alias("share"),
            rmse("mean_minutes"),
        )
    )


def compute_transfer_errors(means: MeanTables, labelled_df: DataFrame) -> DataFrame:
    """Evaluate the mean tables on another dataset, per area. A positive `bias` indicates overprediction."""
    return (
        means.attach_all(tally(labelled_df, *_LABEL_GROUP_KEYS))
        .groupBy("area")
        .agg(
            weighted_count().alias("row_count"),
            weighted_count(col("level") != "area_block").alias("fallback_rows"),
            weighted_mean(col("mean_minutes") - col(TARGET)).alias("bias"),
            rmse("mean_minutes"),
        )
    )


def backtest_daily_means(
    items: DataFrame,
    start_date: date,
    end_date: date,
    lookbacks: Sequence[int],
    rules: TrainingDataRules = DEFAULT_RULES,
) -> DataFrame:
    """Fit trimmed means for each daily run and lookback window, and evaluate them on the next 24 hours.

    Deliveries are read once and pre-aggregated by day, area, hour and label. All runs reuse those counts.
    """
    gaps = service_gaps(
        items, run_start(start_date - timedelta(days=max(lookbacks))), rules
    )
    dated_gaps = filter_valid_completions(gaps, rules).withColumn(
        "day", last_run_date(col("completed_at"))
    )
    daily_counts = materialize(
        tally(
            dated_gaps.where(in_operating_hours(rules) & (col("day") <= end_date)),
            "day",
            *_LABEL_GROUP_KEYS,
        )
    )
    counts = daily_counts.withColumn("lookback_days", explode(lit(list(lookbacks))))

    means = MeanTables.learn(
        _build_trimmed_histories(counts, start_date, end_date, rules), by=_RUN_KEYS
    )
    errors = (
        means.attach(
            counts.where(col("day") >= start_date).withColumnRenamed("day", "run_date")
        )
        .groupBy(*_RUN_KEYS)
        .agg(
            weighted_count().alias("scored_rows"),
            rmse("mean_minutes"),
            mae("mean_minutes"),
        )
    )
    runs = list(product(date_range(start_date, end_date), lookbacks))
    return (
        create_small_df(items.sparkSession, runs, "run_date date, lookback_days int")
        .join(
            means.level("global").select(
                *_RUN_KEYS, col("row_count").alias("history_rows")
            ),
            _RUN_KEYS,
            "left",
        )
        .join(errors, _RUN_KEYS, "left")
        .fillna(0, ["history_rows", "scored_rows"])
    )


def _build_trimmed_histories(
    counts: DataFrame, start_date: date, end_date: date, rules: TrainingDataRules
) -> DataFrame:
    """Aggregate daily counts over each run's lookback window, then trim labels by that run's quartiles."""
    first_run = greatest(date_add("day", 1), lit(start_date))
    last_run = least(date_add("day", "lookback_days"), lit(end_date))
    histories = materialize(
        counts.withColumn(
            "run_date",
            explode(when(first_run <= last_run, sequence(first_run, last_run))),
        )
        .groupBy(*_RUN_KEYS, *_LABEL_GROUP_KEYS)
        .agg(weighted_count().alias("row_count"))
    )
    quartiles = percentile(TARGET, [0.25, 0.5, 0.75], col("row_count"))
    quartile_names = Quartiles._fields
    run_quartiles = materialize_lookup(
        histories.groupBy(*_RUN_KEYS).agg(
            *(quartiles[index].alias(name) for index, name in enumerate(quartile_names))
        )
    )
    return histories.join(run_quartiles, _RUN_KEYS).where(
        assign_quartile(col(TARGET), *map(col, quartile_names)).isin(
            *rules.quartiles_kept
        )
    )


def bootstrap_metrics(
    scored_counts: DataFrame,
    prediction_column: str,
    num_resamples: int = 2000,
    confidence: float = 0.95,
    seed: int = 0,
) -> DataFrame:
    """Compute MSE, MAE and MAPE with bootstrap confidence intervals.

    Uses the Poisson bootstrap: each delivery has a Poisson(1) weight per resample, so a
    pre-aggregated row has a Poisson(`row_count`) weight. Each group of rows samples its weights
    independently, and only the partial sums are combined.
    """
    losses = {
        "mse": squared_error(prediction_column),
        "mae": absolute_error(prediction_column),
        "mape": percent_error(prediction_column),
    }
    metric_names = list(losses)
    loss_counts = MaterializedTable.store(
        scored_counts.withColumns(losses)
        .groupBy(*metric_names)
        .agg(weighted_count().alias("row_count"))
    )

    def resample_group(key: tuple[int], group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(metric_names)
        weights = np.random.default_rng([seed, *key]).poisson(
            group["row_count"], (num_resamples, len(group))
        )
        partial_sums = pd.DataFrame(
            weights @ group[metric_names].to_numpy(), columns=metric_names
        )
        return partial_sums.assign(
            resample=np.arange(num_resamples), weight=weights.sum(axis=1)
        )

    group_count = loss_counts.row_count // _BOOTSTRAP_ROWS_PER_GROUP + 1
    bounds = percentile(
        try_divide("loss", "weight"), [(1 - confidence) / 2, (1 + confidence) / 2]
    )
    confidence_intervals = (
        loss_counts.rows.withColumn(
            "group", pmod(xxhash64(*metric_names), lit(group_count))
        )
        .repartition(group_count, "group")
        .groupBy("group")
        .applyInPandas(
            resample_group,
            ", ".join(f"{name} double" for name in metric_names)
            + ", resample bigint, weight bigint",
        )
        .unpivot(["resample", "weight"], metric_names, "metric", "loss")
        .groupBy("metric", "resample")
        .agg(F.sum("loss").alias("loss"), F.sum("weight").alias("weight"))
        .groupBy("metric")
        .agg(bounds[0].alias("lower_bound"), bounds[1].alias("upper_bound"))
    )
    return (
        loss_counts.rows.unpivot("row_count", metric_names, "metric", "loss")
        .groupBy("metric")
        .agg(
            weighted_count().alias("row_count"),
            weighted_mean(col("loss")).alias("estimate"),
        )
        .join(confidence_intervals, "metric")
    )

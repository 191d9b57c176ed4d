"""Model selection: tree size tuning and rolling-origin backtesting."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date, timedelta
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from doorstep.concurrency import map_concurrently
from doorstep.functions.clock import timestamp_literal, run_start
from doorstep.functions.metrics import rmse
from doorstep.model.boosting import fit_model
from doorstep.model.bundle import PREDICTION
from doorstep.operators.cleaning import clean_extract
from doorstep.operators.gaps import filter_valid_completions
from doorstep.operators.rows import tally
from doorstep.operators.training_set import TrainingSet
from doorstep.settings import (
    CATEGORICAL_FEATURES,
    DEFAULT_BOOSTING_CONFIG,
    DEFAULT_RULES,
    TARGET,
    BoostingConfig,
    TrainingDataRules,
)
from doorstep.sources.scratch import materialize, scratch_scope
from doorstep.sources.tables import create_small_df


def tune_tree_size(
    training_set: TrainingSet,
    depths: Sequence[int] = (4, 8),
    leaf_sizes: Sequence[int] = (30, 100),
    settings: BoostingConfig = DEFAULT_BOOSTING_CONFIG,
) -> DataFrame:
    """Grid search depth and leaf size by validation RMSE, and evaluate only the best model on the test split.

    Ties go to the simpler model: the shallower one, then the one with larger leaves.
    """
    spark = training_set.tally.sparkSession
    param_grid = [
        replace(settings, max_depth=depth, min_leaf_rows=size)
        for depth, size in product(depths, leaf_sizes)
    ]
    fits = map_concurrently(
        spark, lambda config: fit_model(training_set, config), param_grid
    )
    best_fit = min(
        fits,
        key=lambda fit: (
            min(fit.valid_rmse),
            fit.settings.max_depth,
            -fit.settings.min_leaf_rows,
        ),
    )
    (test_rmse,) = (
        best_fit.bundle.predict_each(training_set.tally_of("test"))
        .agg(rmse(PREDICTION))
        .first()
    )
    results = [
        (
            fit.settings.max_depth,
            fit.settings.min_leaf_rows,
            training_set.split_sizes["train"],
            fit.bundle.best_iteration,
            min(fit.valid_rmse),
            fit is best_fit,
            test_rmse if fit is best_fit else None,
        )
        for fit in fits
    ]
    schema = (
        "max_depth int, min_leaf_rows int, train_rows bigint, best_iteration int, "
        "valid_rmse double, chosen boolean, test_rmse double"
    )
    return create_small_df(spark, results, schema)


def backtest_model(
    extract_df: DataFrame,
    origins: Sequence[date],
    horizon: timedelta = timedelta(days=7),
    rules: TrainingDataRules = DEFAULT_RULES,
    settings: BoostingConfig = DEFAULT_BOOSTING_CONFIG,
) -> DataFrame:
    """Retrain on the data before each origin's run start, and score all valid rows in the following `horizon`.

    A run's own test split is trimmed like its train split, so its error is optimistic. These rows are not trimmed.
    """
    spark = extract_df.sparkSession
    with scratch_scope():
        valid_df = materialize(filter_valid_completions(extract_df, rules))
        results = map_concurrently(
            spark,
            lambda origin: _backtest_at(valid_df, origin, horizon, rules, settings),
            origins,
        )
    schema = "origin_date date, train_rows bigint, scored_rows bigint, baseline_rmse double, model_rmse double"
    return create_small_df(spark, results, schema)


def _backtest_at(
    df: DataFrame,
    origin: date,
    horizon: timedelta,
    rules: TrainingDataRules,
    settings: BoostingConfig,
) -> tuple[date, int, int, float | None, float | None]:
    cutoff = run_start(origin)
    completed_at = col("completed_at")
    history = clean_extract(df.filter(completed_at < timestamp_literal(cutoff)), rules)
    holdout_df = df.filter(
        (completed_at >= timestamp_literal(cutoff))
        & (completed_at < timestamp_literal(cutoff + horizon))
    )
    train_count = history.timeline.split_sizes["train"]
    holdout_count = holdout_df.count()
    if not (holdout_count and history.timeline.fills_every_split):
        return origin, train_count, holdout_count, None, None
    bundle = fit_model(TrainingSet.from_cleaned(history), settings).bundle
    scored_df = bundle.predict_each(tally(holdout_df, *CATEGORICAL_FEATURES, TARGET))
    return (
        origin,
        train_count,
        holdout_count,
        *scored_df.agg(rmse("mean_minutes"), rmse(PREDICTION)).first(),
    )

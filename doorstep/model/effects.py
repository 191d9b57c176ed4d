"""An additive model that separates location and time effects on service time from driver effects.

    minutes = base + area effect + weekday effect + hour effect + driver effect

The effects minimize the squared residuals plus a ridge penalty. The number of drivers grows with the
data, so they stay in a distributed table. Each row has one driver, so driver effects can be eliminated
from the normal equations (a Schur complement), leaving one equation per area, weekday and hour. The
solver is matrix-free: each pass over the data multiplies the system matrix by a block of search
directions and takes the optimal step in their span, as conjugate gradient does with a single direction.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    inline,
    lit,
    struct,
    when,
)

from doorstep.functions.metrics import weighted_count
from doorstep.model.matrices import sum_over_batches
from doorstep.settings import CATEGORICAL_FEATURES, TARGET
from doorstep.sources.scratch import MaterializedTable, materialize
from doorstep.sources.tables import create_small_df

FACTORS = (*CATEGORICAL_FEATURES, "driver")

_RESULT_SCHEMA = "factor string, category string, row_count bigint, base_minutes double, effect_minutes double"
_TOLERANCE_MINUTES = 1e-8


def fit_additive_effects(
    labeled_df: DataFrame, penalty: float = 10.0, block_values: int = 2**17
) -> DataFrame:
    """Fit the model and return each factor level's row count, with the global mean and its effect in minutes.

    `block_values` limits the number of elements in a block of search directions. Smaller blocks need
    more passes to converge to the same effects.
    """
    if penalty <= 0:
        raise ValueError("Without a positive penalty the effects are not determined.")
    spark = labeled_df.sparkSession
    cells = materialize(
        labeled_df.dropna(subset=["driver_id", *CATEGORICAL_FEATURES, TARGET])
        .groupBy(*CATEGORICAL_FEATURES, col("driver_id").alias("driver"))
        .agg(count("*").alias("row_count"), F.sum(TARGET).alias("minutes"))
        .withColumns({factor: col(factor).cast("string") for factor in FACTORS})
    )
    levels = sorted(_aggregate_by_level(cells, ["minutes"]).collect())
    if not levels:
        return create_small_df(spark, [], _RESULT_SCHEMA)
    counts = np.array([level.row_count for level in levels])
    global_mean = sum(level.minutes for level in levels) / int(counts.sum())
    cells = cells.withColumn("excess", col("minutes") - global_mean * col("row_count"))

    indexed_levels = [
        (level.factor, level.category, index) for index, level in enumerate(levels)
    ]
    index_df = MaterializedTable.of(
        create_small_df(
            spark, indexed_levels, "factor string, category string, number bigint"
        )
    ).lookup
    cell_terms_df = _normal_equation_terms(cells, CATEGORICAL_FEATURES, index_df, 0.0)
    driver_terms_df = _normal_equation_terms(cells, ("driver",), index_df, penalty)
    terms_df = materialize(
        cell_terms_df.unionByName(driver_terms_df.withColumn("weight", -col("weight")))
    )
    effects = _solve(terms_df, counts + penalty, penalty, block_values).tolist()

    level_effects = [
        (*level[:3], global_mean, effect) for level, effect in zip(levels, effects)
    ]
    level_effects = MaterializedTable.of(
        create_small_df(spark, level_effects, _RESULT_SCHEMA)
    )
    driver_effects_df = _driver_effects(cells, level_effects.lookup, penalty)
    return level_effects.rows.unionByName(
        driver_effects_df.withColumn("base_minutes", lit(global_mean))
    )


def _aggregate_by_level(cells: DataFrame, sum_cols: list[str], *keys: str) -> DataFrame:
    """Unpivot area, weekday and hour, then sum `row_count` and `sum_cols` by `keys` and factor level."""
    levels = [
        struct(lit(name).alias("factor"), col(name).alias("category"))
        for name in CATEGORICAL_FEATURES
    ]
    return (
        cells.select("*", inline(array(*levels)))
        .groupBy(*keys, "factor", "category")
        .agg(*(F.sum(name).alias(name) for name in ("row_count", *sum_cols)))
    )


def _normal_equation_terms(
    cells: DataFrame, keys: tuple[str, ...], index_df: DataFrame, penalty: float
) -> DataFrame:
    """Return each group's contribution to the normal equations.

    A group with per-level row counts v adds weight * v v' to the matrix and weight * excess * v to the right-hand side.
    """
    is_first_factor = col("factor") == CATEGORICAL_FEATURES[0]
    groups = (
        _aggregate_by_level(cells, ["excess"], *keys)
        .join(index_df, ["factor", "category"])
        .groupBy(*keys)
    )
    return groups.agg(
        collect_list(struct("number", "row_count")).alias("levels"),
        (1 / (weighted_count(is_first_factor) + penalty)).alias("weight"),
        F.sum(when(is_first_factor, col("excess"))).alias("excess"),
    ).drop(*keys)


def _solve(
    terms_df: DataFrame, scales: np.ndarray, penalty: float, block_values: int
) -> np.ndarray:
    """Solve the normal equations iteratively.

    Each pass searches along the previous step and the preconditioned residual, which is split
    round-robin across the block's remaining columns.
    """
    num_levels = len(scales)
    by_level = terms_df.select("weight", "excess", inline("levels")).groupBy("number")
    rhs = by_level.agg(
        F.sum(col("weight") * col("excess") * col("row_count")).alias("sum")
    ).toArrow()
    residual = rhs.sort_by("number")["sum"].to_numpy()
    block_width = min(num_levels, max(1, block_values // num_levels))
    effects = np.zeros(num_levels)
    step = np.zeros(num_levels)
    while np.abs(residual / scales).max() > _TOLERANCE_MINUTES:
        directions = np.zeros((num_levels, block_width + 1))
        directions[np.arange(num_levels), np.arange(num_levels) % block_width] = (
            residual / scales
        )
        directions[:, block_width] = step
        directions /= np.maximum(np.sqrt(scales @ directions**2), np.finfo(float).tiny)
        products = _multiply(terms_df, directions) + penalty * directions
        step_sizes, *_ = np.linalg.lstsq(
            directions.T @ products, directions.T @ residual, rcond=None
        )
        step = directions @ step_sizes
        residual = residual - products @ step_sizes
        effects += step
    return effects


def _multiply(terms_df: DataFrame, directions: np.ndarray) -> np.ndarray:
    def multiply_batch(batch: pa.RecordBatch) -> np.ndarray:
        indices, counts = (
            field.to_numpy() for field in batch["levels"].flatten().flatten()
        )
        group_ids = np.repeat(np.arange(len(batch)), batch["levels"].value_lengths())
        projections = (
            np.bincount(group_ids, counts * direction[indices]) * batch["weight"]
            for direction in directions.T
        )
        return np.column_stack(
            [
                np.bincount(indices, counts * projection[group_ids], len(directions))
                for projection in projections
            ]
        )

    return sum_over_batches(terms_df, multiply_batch)


def _driver_effects(
    cells: DataFrame, effects_df: DataFrame, penalty: float
) -> DataFrame:
    """Compute the optimal driver effects given the fitted area, weekday and hour effects."""
    for name in CATEGORICAL_FEATURES:
        factor_effects_df = effects_df.filter(col("factor") == name).select(
            "category", "effect_minutes"
        )
        cells = cells.join(factor_effects_df.toDF(name, f"_{name}"), name)
    explained_minutes = sum(col(f"_{name}") for name in CATEGORICAL_FEATURES) * col(
        "row_count"
    )
    return cells.groupBy(
        lit("driver").alias("factor"), col("driver").alias("category")
    ).agg(
        weighted_count().alias("row_count"),
        (F.sum(col("excess") - explained_minutes) / (weighted_count() + penalty)).alias(
            "effect_minutes"
        ),
    )

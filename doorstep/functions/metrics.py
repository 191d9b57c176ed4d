"""Weighted metrics over pre-aggregated data, where each row represents `row_count` identical deliveries."""

from __future__ import annotations

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, sqrt, try_divide, when

from doorstep.settings import TARGET

ERROR_METRICS = ("rmse", "mae", "mape", "r2")

# Relative error thresholds, in percent. The percentage of predictions within each one is reported.
TOLERANCES = {"under_10": 10, "under_30": 30}


def weighted_count(condition: Column | None = None) -> Column:
    """Count deliveries by summing `row_count`, optionally only where `condition` is true."""
    weight = (
        col("row_count") if condition is None else when(condition, col("row_count"))
    )
    return coalesce(F.sum(weight), lit(0))


def weighted_mean(value: Column) -> Column:
    """Return the mean of the non-null values weighted by `row_count`, or null if there are none."""
    return try_divide(
        F.sum(value * col("row_count")), weighted_count(value.isNotNull())
    )


def squared_error(prediction: str) -> Column:
    """Return the per-row squared error."""
    error = col(TARGET) - col(prediction)
    return error * error


def absolute_error(prediction: str) -> Column:
    """Return the per-row absolute error."""
    return F.abs(col(TARGET) - col(prediction))


def percent_error(prediction: str) -> Column:
    """Return the per-row absolute percentage error, dividing by machine epsilon when the label is 0."""
    return (
        absolute_error(prediction)
        / greatest(F.abs(TARGET), lit(sys.float_info.epsilon))
        * 100
    )


def rmse(prediction: str) -> Column:
    """Return the root mean squared error."""
    return sqrt(weighted_mean(squared_error(prediction))).alias("rmse")


def mae(prediction: str) -> Column:
    """Return the mean absolute error."""
    return weighted_mean(absolute_error(prediction)).alias("mae")


def mape(prediction: str) -> Column:
    """Return the mean absolute percentage error, in percent. It can exceed 100."""
    return weighted_mean(percent_error(prediction)).alias("mape")


def r2(prediction: str) -> Column:
    """Return the coefficient of determination. For a constant label it is 1 if the fit is perfect, else 0."""
    label = col(TARGET).cast("double")
    label_mean = weighted_mean(label)
    mse = weighted_mean(squared_error(prediction))
    r_squared = 1 - try_divide(
        mse, weighted_mean(label * label) - label_mean * label_mean
    )
    return (
        when(F.min(label) < F.max(label), r_squared)
        .otherwise((mse == 0).cast("double"))
        .alias("r2")
    )


def within_tolerances(prediction: str) -> list[Column]:
    """Return the percentage of deliveries with a relative error at or below each tolerance."""
    return [
        (
            try_divide(
                weighted_count(percent_error(prediction) <= tolerance), weighted_count()
            )
            * 100
        ).alias(name)
        for name, tolerance in TOLERANCES.items()
    ]


def accuracy_metrics(prediction: str) -> list[Column]:
    """Return the row count and all accuracy metrics for a prediction column."""
    error_metrics = [metric(prediction) for metric in (rmse, mae, mape, r2)]
    return [
        weighted_count().alias("row_count"),
        *error_metrics,
        *within_tolerances(prediction),
    ]

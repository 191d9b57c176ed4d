"""Prediction intervals for quoting arrival windows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, percentile

from doorstep.functions.metrics import weighted_count
from doorstep.model.bundle import PREDICTION, ModelBundle
from doorstep.settings import TARGET
from doorstep.sources.scratch import MaterializedTable


def predict_with_intervals(
    bundle: ModelBundle,
    df: DataFrame,
    holdout_df: DataFrame,
    coverage: float = 0.8,
    prior_weight: int = 50,
) -> DataFrame:
    """Score `df` and add intervals expected to contain the actual minutes with probability `coverage`.

    The bounds come from residual quantiles on `holdout_df`, a frequency table not used for training.
    Errors differ between fast and slow deliveries, so quantiles are computed per bucket of rounded
    predicted minutes. They are shrunk toward the global quantiles, weighted as `prior_weight` extra
    rows, to stabilize sparse buckets. Residuals are rounded to 0.001 minutes to bound the memory
    used by the exact percentile.
    """
    prediction = col(PREDICTION)
    bucket = F.round(prediction).cast("int")
    residuals_df = bundle.predict_each(holdout_df).select(
        bucket.alias("_band"),
        F.round(col(TARGET) - prediction, 3).alias("error"),
        "row_count",
    )
    quantiles = percentile(
        "error", [(1 - coverage) / 2, (1 + coverage) / 2], col("row_count")
    )
    margins = MaterializedTable.store(
        residuals_df.rollup("_band").agg(
            weighted_count().alias("_rows"),
            quantiles[0].alias("_below"),
            quantiles[1].alias("_above"),
        )
    )
    global_margins_df = margins.rows.filter(col("_band").isNull())

    def smooth_margin(margin_col: str) -> Column:
        global_margin = global_margins_df.select(margin_col).scalar()
        bucket_weight = col("_rows") / (col("_rows") + prior_weight)
        return global_margin + coalesce(
            bucket_weight * (col(margin_col) - global_margin), lit(0.0)
        )

    return (
        bundle.predict(df)
        .withColumn("_band", bucket)
        .join(margins.lookup, "_band", "left")
        .withColumn(
            "lower_minutes", prediction + least(smooth_margin("_below"), lit(0.0))
        )
        .withColumn(
            "upper_minutes", prediction + greatest(smooth_margin("_above"), lit(0.0))
        )
        .drop(*margins.rows.columns)
    )

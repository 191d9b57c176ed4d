"""Monitoring queries for served predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from doorstep.reports import registry, serving
from doorstep.sources.tables import ARTIFACT_FILES, DELIVERY_ITEMS, SERVED_PREDICTIONS


def prediction_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each delivery to the latest prediction that each deployment had served for it by delivery time."""
    return _load_outcomes(spark, data_dir).select(
        *serving.DELIVERY_COLUMNS, *serving.QUOTE_COLUMNS
    )


def served_accuracy_by_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model version's accuracy on the deliveries it scored."""
    return serving.compute_accuracy_by_version(_load_outcomes(spark, data_dir))


def served_error_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twenty area-hour pairs with the largest production prediction error in minutes."""
    return serving.find_error_hotspots(_load_outcomes(spark, data_dir))


def served_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and actual service times across the range of predictions."""
    return serving.calibration(_load_outcomes(spark, data_dir))


def shadow_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare beta with production per day, on the deliveries that both scored."""
    return serving.compare_deployments(_load_outcomes(spark, data_dir))


def serving_feature_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often the actual area, weekday or hour differed from the request, and the impact on error."""
    return serving.compute_feature_skew(_load_outcomes(spark, data_dir))


def stale_model_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the daily requests served by the latest, a stale or an unknown model version."""
    return registry.compute_version_freshness(
        SERVED_PREDICTIONS.load(spark, data_dir), ARTIFACT_FILES.load(spark, data_dir)
    )


def version_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each stored run's size and request count, to identify runs that can be retired."""
    return registry.summarize_run_usage(
        SERVED_PREDICTIONS.load(spark, data_dir), ARTIFACT_FILES.load(spark, data_dir)
    )


def _load_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return serving.match_outcomes(
        DELIVERY_ITEMS.load(spark, data_dir), SERVED_PREDICTIONS.load(spark, data_dir)
    )

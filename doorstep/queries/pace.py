"""Delivery pace queries by route, location, time, driver and volume."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from doorstep.model.effects import fit_additive_effects
from doorstep.operators.gaps import filter_valid_completions
from doorstep.queries.snapshot import AS_OF, load_extract, load_gaps
from doorstep.reports import pace, routes
from doorstep.sources.tables import DELIVERY_ITEMS


def route_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each route's volume, drivers, duration and pace."""
    return routes.summarize_routes(DELIVERY_ITEMS.load(spark, data_dir))


def multi_item_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group items delivered together into stops, with each stop's duration in seconds."""
    return routes.group_completions_into_stops(DELIVERY_ITEMS.load(spark, data_dir))


def handover_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the labels that span a driver handover in each area and compare them with the other labels."""
    return routes.summarize_handovers(DELIVERY_ITEMS.load(spark, data_dir))


def service_time_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, spread, median and upper tail of service time by area, weekday and hour."""
    return pace.profile_service_times(load_extract(spark, data_dir))


def trim_bias_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how global quartile trimming shifts each area's mean, and which areas lose all their rows."""
    return pace.compute_trim_bias(load_extract(spark, data_dir))


def area_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each area's service time drift between the last two weeks and the preceding period."""
    return pace.compute_drift(
        load_extract(spark, data_dir), recent_from=AS_OF - timedelta(days=14)
    )


def volume_pace_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute minutes per item by daily volume, inside and outside the normal volume range."""
    return pace.compute_pace_by_volume(DELIVERY_ITEMS.load(spark, data_dir), AS_OF)


def slowest_sectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three slowest sectors in each area."""
    return pace.find_slowest_sectors(load_gaps(spark, data_dir))


def driver_pace_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each driver's service time with the baseline for the same areas and hours."""
    return pace.compute_driver_pace(load_gaps(spark, data_dir))


def area_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each area's daily service time, with trailing one-week and four-week means."""
    return pace.compute_daily_trend(load_gaps(spark, data_dir))


def approx_gap_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 of the gap between completions, in seconds."""
    return pace.estimate_gap_percentiles(load_gaps(spark, data_dir))


def additive_time_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The minutes that each area, weekday, hour and driver adds, with the other three held equal."""
    return fit_additive_effects(filter_valid_completions(load_gaps(spark, data_dir)))

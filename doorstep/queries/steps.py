"""Individual steps of the daily run, for tracing a row or metric through the pipeline.

Each query applies one rule, using the same expression as the daily run.
"""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from doorstep.functions import clock, deliveries, metrics
from doorstep.model.categories import CODE_COLUMNS, FeatureEncoder
from doorstep.operators import cleaning, extract
from doorstep.operators.extract import EXTRACT
from doorstep.queries.snapshot import (
    AS_OF,
    load_depot_rows,
    load_gaps,
    load_training_set,
)
from doorstep.settings import TARGET
from doorstep.sources.scratch import MaterializedTable
from doorstep.sources.tables import DELIVERY_ITEMS, EXTRACT_ROWS, PLANNED_STOPS


def scan_delivery_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the item table with its declared schema."""
    return DELIVERY_ITEMS.load(spark, data_dir)


def filter_lookback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the items completed within the lookback window."""
    return DELIVERY_ITEMS.load(spark, data_dir).filter(
        deliveries.in_lookback("delivery_completed_at", AS_OF)
    )


def filter_completed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the items that are marked complete, have a completion time and never failed."""
    return DELIVERY_ITEMS.load(spark, data_dir).filter(deliveries.is_delivered())


def filter_route_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the items whose route type is neither excluded nor missing."""
    return DELIVERY_ITEMS.load(spark, data_dir).filter(deliveries.on_included_route())


def area_from_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each item's area from its sector code."""
    return DELIVERY_ITEMS.load(spark, data_dir).select(
        "item_id", "sector_code", deliveries.area_of().alias("area")
    )


def local_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each item's local assignment date."""
    items = DELIVERY_ITEMS.load(spark, data_dir)
    return items.select(
        "item_id", "box_assigned_at", deliveries.assign_date().alias("assign_date")
    )


def local_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each item's completion timestamp to local time."""
    return _select_with_completion_time(
        spark,
        data_dir,
        clock.local_time(col("delivery_completed_at")).alias("local_time"),
    )


def local_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the local weekday of each item's completion."""
    return _select_with_completion_time(
        spark,
        data_dir,
        clock.local_weekday(col("delivery_completed_at")).alias("weekday"),
    )


def local_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the local hour of each item's completion."""
    return _select_with_completion_time(
        spark, data_dir, clock.local_hour(col("delivery_completed_at")).alias("hour")
    )


def driver_volume_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the driver-days within the normal volume range."""
    return extract.normal_volume_days(DELIVERY_ITEMS.load(spark, data_dir), AS_OF)


def join_eligible_driver_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the items on normal-volume driver-days, regardless of status."""
    items = DELIVERY_ITEMS.load(spark, data_dir)
    eligible_days = MaterializedTable.store(extract.normal_volume_days(items, AS_OF))
    return extract.join_driver_days(
        items.withColumn("assign_date", deliveries.assign_date()), eligible_days
    ).select(*items.columns)


def previous_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the completions eligible for the extract, each with the previous completion time on its route."""
    return _load_eligible_gaps(spark, data_dir).select(
        "item_id", "route_id", "completed_at", "previous_at"
    )


def filter_has_previous(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labelled eligible completions except each route's first, before the operating-hours filter."""
    return (
        _load_eligible_gaps(spark, data_dir)
        .filter(col("previous_at").isNotNull())
        .select(*EXTRACT.columns)
    )


def filter_operating_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the items completed within local operating hours."""
    return local_hour(spark, data_dir).filter(deliveries.in_operating_hours())


def service_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the label: whole minutes between consecutive completions."""
    return load_gaps(spark, data_dir).select(
        "item_id", "previous_at", "completed_at", TARGET
    )


def coerce_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each depot row's raw and parsed completion timestamp."""
    return _select_raw_and_parsed(spark, data_dir, "completed_at")


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and parsed values of each depot row's three numeric columns."""
    return _select_raw_and_parsed(spark, data_dir, *cleaning.NUMERIC_COLUMNS)


def drop_incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop depot rows with missing required values, leaving the columns unparsed."""
    rows = EXTRACT_ROWS.load(spark, data_dir)
    return (
        cleaning.validate_rows(rows)
        .filter(cleaning.has_required_values())
        .select(*rows.columns)
    )


def filter_valid_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed depot rows whose numeric values parse and are in range."""
    return cleaning.valid_rows(EXTRACT_ROWS.load(spark, data_dir))


def quartile_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid depot rows with their label quartile."""
    return load_depot_rows(spark, data_dir).labelled


def filter_middle_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid depot rows in the second and third quartiles."""
    return load_depot_rows(spark, data_dir).trimmed


def chronological_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the depot rows that remain after trimming in chronological order."""
    return (
        load_depot_rows(spark, data_dir)
        .timeline.with_position()
        .select("position", "item_id", "completed_at")
    )


def time_block_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each planned stop's time block, which is null outside operating hours."""
    return PLANNED_STOPS.load(spark, data_dir).select(
        "stop_id", "hour", deliveries.time_block().alias("time_block")
    )


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and time range of each split."""
    return load_training_set(spark, data_dir).split_summary()


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the row counts before and after cleaning, and the areas covered."""
    return load_training_set(spark, data_dir).dataset_summary()


def mean_by_area_block(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the train split's mean service time per area and hour."""
    return load_training_set(spark, data_dir).means.level("area_block")


def mean_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the train split's mean service time per area."""
    return load_training_set(spark, data_dir).means.level("area")


def mean_by_block(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the train split's mean service time per hour."""
    return load_training_set(spark, data_dir).means.level("block")


def mean_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the train split's global mean service time."""
    return load_training_set(spark, data_dir).means.level("global")


def join_area_block_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left-join each planned stop to the mean for its area and hour."""
    return _join_stops_with_mean(spark, data_dir, "area_block")


def join_area_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left-join each planned stop to the mean for its area."""
    return _join_stops_with_mean(spark, data_dir, "area")


def join_block_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left-join each planned stop to the mean for its hour."""
    return _join_stops_with_mean(spark, data_dir, "block")


def project_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each training row's encoded feature vector as four columns, along with its label."""
    training = load_training_set(spark, data_dir)
    feature_array = vector_to_array(col("features"))
    feature_cols = (
        feature_array[index].alias(name)
        for index, name in enumerate((*CODE_COLUMNS, "mean_minutes"))
    )
    return (
        FeatureEncoder.learn(training.tally)
        .transform(training.rows())
        .select("position", "split", *feature_cols, TARGET)
    )


def metric_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean baseline's root mean squared error per split."""
    return _aggregate_by_split(spark, data_dir, metrics.rmse("mean_minutes"))


def metric_mae(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean baseline's mean absolute error per split."""
    return _aggregate_by_split(spark, data_dir, metrics.mae("mean_minutes"))


def metric_mape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean baseline's mean absolute percentage error per split."""
    return _aggregate_by_split(spark, data_dir, metrics.mape("mean_minutes"))


def metric_r2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean baseline's R-squared per split."""
    return _aggregate_by_split(spark, data_dir, metrics.r2("mean_minutes"))


def metric_within_tolerance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of rows per split where the mean baseline's error is at most 10% and 30%."""
    return _aggregate_by_split(
        spark, data_dir, *metrics.within_tolerances("mean_minutes")
    )


def _select_with_completion_time(
    spark: SparkSession, data_dir: str, value: Column
) -> DataFrame:
    return DELIVERY_ITEMS.load(spark, data_dir).select(
        "item_id", "delivery_completed_at", value
    )


def _load_eligible_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    items = DELIVERY_ITEMS.load(spark, data_dir)
    return extract.gaps_for_driver_days(
        items, MaterializedTable.store(extract.normal_volume_days(items, AS_OF)), AS_OF
    )


def _select_raw_and_parsed(
    spark: SparkSession, data_dir: str, *names: str
) -> DataFrame:
    parsed_cols = (
        cleaning.parsed_value(name).alias(f"parsed_{name}") for name in names
    )
    return cleaning.validate_rows(EXTRACT_ROWS.load(spark, data_dir)).select(
        "item_id", *names, *parsed_cols
    )


def _join_stops_with_mean(spark: SparkSession, data_dir: str, level: str) -> DataFrame:
    stops = load_training_set(spark, data_dir).means.attach_level(
        PLANNED_STOPS.load(spark, data_dir), level
    )
    return stops.select("stop_id", "area", "hour", f"{level}_mean")


def _aggregate_by_split(
    spark: SparkSession, data_dir: str, *aggregates: Column
) -> DataFrame:
    training = load_training_set(spark, data_dir)
    return training.means.attach(training.tally).groupBy("split").agg(*aggregates)

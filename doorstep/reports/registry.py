"""Training run reports built from a file listing of the model store.

Each window partition holds one row per run of a deployment, so its size grows with the number of
runs rather than with delivery volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    format_string,
    from_json,
    get,
    lag,
    regexp_extract,
    schema_of_variant,
    sha2,
    struct,
    try_divide,
    when,
)

from doorstep.functions.choices import first_failed_check
from doorstep.functions.clock import local_date
from doorstep.operators.rows import with_columns_evaluated_once
from doorstep.sources.run_files import ARTIFACTS, BUNDLE_NAME, METADATA_NAME, RUN_RECORD
from doorstep.sources.scratch import materialize_lookup

_RUN_FILE_PATTERN = rf"(?s)\A([^/]+)/{ARTIFACTS}/([0-9]{{8}}T[0-9]{{6}})/(.*)\z"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Read string fields as variants because Spark would otherwise coerce any JSON value to a string.
_RECORD_SCHEMA = (
    "model_version variant, trained_at variant, "
    f"dataset {RUN_RECORD.columns['dataset']}, metrics {RUN_RECORD.columns['metrics']}"
)
_RUN_KEYS = ["deployment", "model_version"]


def audit_runs(files: DataFrame) -> DataFrame:
    """Return each run directory's storage usage and `state`, which identifies why a run is incomplete."""
    return _summarize_runs(files).select(
        *_RUN_KEYS, "state", "file_count", "total_bytes", "last_written_at"
    )


def get_latest_runs(files: DataFrame) -> DataFrame:
    """Return the complete run with the highest version for each deployment, regardless of write order."""
    run_struct = struct("model_version", "trained_at", "model_path", "metadata_path")
    return (
        _get_complete_runs(files)
        .groupBy("deployment")
        .agg(F.max(run_struct).alias("run"))
        .select("deployment", "run.*")
    )


def build_run_history(files: DataFrame) -> DataFrame:
    """List complete runs with their row counts, test metrics and RMSE relative to the previous version."""
    version_window = Window.partitionBy("deployment").orderBy("model_version")
    test_rmse = col("metrics.test_rmse")
    return _get_complete_runs(files).select(
        *_RUN_KEYS,
        "published_at",
        "dataset.raw_rows",
        "dataset.processed_rows",
        *(
            f"metrics.{name}"
            for name in (
                "test_rmse",
                "test_mae",
                "test_mape",
                "test_r2",
                "under_10",
                "under_30",
            )
        ),
        lag("model_version").over(version_window).alias("previous_version"),
        try_divide(test_rmse, lag(test_rmse).over(version_window)).alias("rmse_ratio"),
    )


def compute_version_freshness(predictions: DataFrame, files: DataFrame) -> DataFrame:
    """Count requests served by current, stale and unknown model versions, per deployment and local date.

    A version is current from its publication until a higher one is published. This validity
    interval is precomputed per run, so classifying a request takes a single lookup by version.
    """
    newer_versions_window = (
        Window.partitionBy("deployment")
        .orderBy(desc("model_version"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    validity_intervals = materialize_lookup(
        _get_complete_runs(files).select(
            *_RUN_KEYS,
            "published_at",
            F.min("published_at").over(newer_versions_window).alias("superseded_at"),
        )
    )
    is_published = (col("served_at") >= col("published_at")).eqNullSafe(True)
    is_superseded = (col("served_at") >= col("superseded_at")).eqNullSafe(True)
    return (
        predictions.select("prediction_id", *_RUN_KEYS, "served_at")
        .distinct()
        .join(validity_intervals, _RUN_KEYS, "left")
        .groupBy("deployment", local_date(col("served_at")).alias("served_date"))
        .agg(
            count("*").alias("prediction_count"),
            count_if(is_published & ~is_superseded).alias("current_count"),
            count_if(is_published & is_superseded).alias("stale_count"),
            count_if(~is_published).alias("unknown_count"),
        )
    )


def summarize_run_usage(predictions: DataFrame, files: DataFrame) -> DataFrame:
    """Return each run's state, storage usage and request statistics, to identify runs that are still needed."""
    usage_stats = predictions.groupBy(*_RUN_KEYS).agg(
        count_distinct("prediction_id").alias("prediction_count"),
        F.min("served_at").alias("first_served_at"),
        F.max("served_at").alias("last_served_at"),
    )
    runs = audit_runs(files).select(*_RUN_KEYS, "state", "total_bytes")
    return runs.join(usage_stats, _RUN_KEYS, "left").fillna(0, ["prediction_count"])


def _get_complete_runs(files: DataFrame) -> DataFrame:
    return _summarize_runs(files).filter(col("state") == "complete")


def _summarize_runs(files: DataFrame) -> DataFrame:
    object_key = col("object_key")
    body = col("body")
    path_parts = {
        part: regexp_extract(object_key, _RUN_FILE_PATTERN, index + 1)
        for index, part in enumerate((*_RUN_KEYS, "name"))
    }
    run_files = files.filter(object_key.rlike(_RUN_FILE_PATTERN)).withColumns(
        path_parts
    )
    is_metadata = col("name") == METADATA_NAME
    record = col("record")
    parsed_record = when(
        is_metadata & _is_json_object(body),
        from_json(body, _RECORD_SCHEMA, _STRICT_JSON_OPTIONS),
    )
    metadata = struct(
        object_key.alias("metadata_path"),
        col("written_at").alias("published_at"),
        record.isNotNull().alias("is_readable"),
        _string_or_null(record["model_version"]).alias("stated_version"),
        _string_or_null(record["trained_at"]).alias("trained_at"),
        record["dataset"].alias("dataset"),
        record["metrics"].alias("metrics"),
    )
    state = first_failed_check(
        {
            "no_metadata": col("metadata_path").isNotNull(),
            "no_bundle": col("model_path").isNotNull(),
            "unreadable": col("is_readable"),
            "wrong_version": col("stated_version") == col("model_version"),
        },
        otherwise="complete",
    )
    return (
        with_columns_evaluated_once(run_files, {"record": parsed_record})
        .groupBy(*_RUN_KEYS)
        .agg(
            count("*").alias("file_count"),
            F.sum("size_bytes").alias("total_bytes"),
            F.max("written_at").alias("last_written_at"),
            F.max(when(col("name") == BUNDLE_NAME, object_key)).alias("model_path"),
            F.max(when(is_metadata, metadata)).alias("metadata"),
        )
        .select("*", "metadata.*")
        .withColumn("state", state)
    )


def _is_json_object(text: Column) -> Column:
    """Check whether the entire text is a single JSON object.

    Spark's parser ignores trailing content after the first value. To detect it, wrap the text in an
    array followed by its digest. The digest is the second element only if there is no trailing content.
    """
    digest = sha2(text, 256)
    elements = from_json(
        format_string('[%s,"%s"]', text, digest), "array<string>", _STRICT_JSON_OPTIONS
    )
    return text.rlike(r"\A\s*\{") & (get(elements, 1) == digest)


def _string_or_null(value: Column) -> Column:
    return when(schema_of_variant(value) == "STRING", value.cast("string"))

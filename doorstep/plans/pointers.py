"""Rebuild the latest pointers from a model store file listing after a restore or a bad copy."""

from __future__ import annotations

from urllib.parse import quote

from pyspark.sql import DataFrame

from doorstep.reports.registry import get_latest_runs
from doorstep.sources.files import HadoopPath
from doorstep.sources.run_files import POINTER_NAME
from doorstep.sources.scratch import materialize


def rebuild_pointers(files_df: DataFrame, output_root: str) -> DataFrame:
    """Point `<deployment>/latest.json` at each deployment's latest complete run, and return those runs.

    Runs are selected on the executors. The driver fetches one row and writes one small file per deployment.
    """
    latest_runs_df = materialize(get_latest_runs(files_df))
    root = HadoopPath(files_df.sparkSession, output_root)
    for run in latest_runs_df.toLocalIterator():
        pointer = {**run.asDict(), "output_root": output_root}
        (
            root / _escape_folder_name(pointer.pop("deployment")) / POINTER_NAME
        ).write_json(pointer)
    return latest_runs_df


def _escape_folder_name(deployment: str) -> str:
    """Percent-encode a deployment name from the listing to prevent path traversal."""
    return (
        deployment.replace(".", "%2E")
        if deployment in (".", "..")
        else quote(deployment, safe="")
    )

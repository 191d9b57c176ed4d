"""Artifact paths and the metadata schema for a published run."""

from __future__ import annotations

from doorstep.functions.metrics import ERROR_METRICS, TOLERANCES
from doorstep.settings import SPLITS
from doorstep.sources.tables import Table

ARTIFACTS = "artifacts"
BUNDLE_NAME = "model_bundle"
METADATA_NAME = "metadata.json"
POINTER_NAME = "latest.json"

_SPLIT_FIELDS = ", ".join(
    f"{split}_rows bigint, {split}_min_ts timestamp_ntz, {split}_max_ts timestamp_ntz"
    for split in SPLITS
)
_METRIC_NAMES = (
    *(f"{split}_{metric}" for metric in ERROR_METRICS for split in SPLITS),
    *TOLERANCES,
)
_METRIC_FIELDS = ", ".join(f"{name} double" for name in _METRIC_NAMES)

RUN_RECORD = Table(
    "metadata",
    {
        "model_version": "string",
        "trained_at": "string",
        "output_root": "string",
        "model_path": "string",
        "target": "string",
        "feature_columns": "array<string>",
        "categorical_features": "array<string>",
        "allowed_hours": "array<int>",
        "filters": "struct<target_min_exclusive double, target_max_inclusive double, quartiles_kept array<string>>",
        "dataset": "struct<raw_rows bigint, processed_rows bigint, unique_sector_count bigint>",
        "split_summary": f"struct<{_SPLIT_FIELDS}>",
        "metrics": f"struct<{_METRIC_FIELDS}>",
    },
)


def bundle_path(version: str) -> str:
    """Return a model version's bundle path, relative to the deployment root."""
    return f"{ARTIFACTS}/{version}/{BUNDLE_NAME}"


def metadata_path(version: str) -> str:
    """Return a model version's metadata path, relative to the deployment root."""
    return f"{ARTIFACTS}/{version}/{METADATA_NAME}"

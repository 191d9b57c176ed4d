"""File-based store for a deployment's published runs.

    training/<version>/                  training checkpoints, used to resume after a restart
    artifacts/<version>/model_bundle/    written first
    artifacts/<version>/metadata.json    written second; marks the run as complete
    latest.json                          replaced last

Readers resolve runs only through the latest pointer, so they see either the previous run or the complete new one.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from doorstep.model.bundle import ModelBundle
from doorstep.model.journal import TrainingJournal
from doorstep.sources.files import HadoopPath
from doorstep.sources.run_files import (
    ARTIFACTS,
    POINTER_NAME,
    RUN_RECORD,
    bundle_path,
    metadata_path,
)

# Copy of the run record stored in the bundle, so a restart can finish publishing without retraining.
_STAGED_RECORD_FILE = "run.json"


@dataclass(frozen=True)
class ModelStore:
    """Reads and writes one deployment's published runs."""

    root: HadoopPath

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> ModelStore:
        """Return the store rooted at `path`, which need not exist yet."""
        return cls(HadoopPath(spark, path))

    def journal(self, version: str) -> TrainingJournal:
        """Return the journal that holds a version's training checkpoints."""
        return TrainingJournal(self.root / "training" / version)

    def write_bundle(self, bundle: ModelBundle, record: dict[str, Any]) -> None:
        """Write the bundle for the run described by `record`, unless that version already has one."""

        def write_artifacts(bundle_dir: HadoopPath) -> None:
            bundle.save(bundle_dir)
            (bundle_dir / _STAGED_RECORD_FILE).write_json(record)

        (self.root / bundle_path(record["model_version"])).write_once(write_artifacts)

    def write_metadata(self, record: dict[str, Any]) -> None:
        """Write a run record with the store and bundle paths. Raise a FileExistsError if the run is already complete."""
        version = record["model_version"]
        if self.is_complete(version):
            raise FileExistsError(
                f"Version {version} is already published under {self.root.path}"
            )
        metadata = {
            **record,
            "output_root": self.root.path,
            "model_path": bundle_path(version),
        }
        (self.root / metadata_path(version)).write_json(
            {name: metadata[name] for name in RUN_RECORD.columns}
        )

    def publish(self, version: str) -> None:
        """Write a staged version's metadata if missing and advance the latest pointer, never to an older run."""
        if not self.is_complete(version):
            self.write_metadata(
                (self._finished_bundle(version) / _STAGED_RECORD_FILE).read_json()
            )
        if (self.root / POINTER_NAME).exists() and self.latest_version() >= version:
            return
        record = (self.root / metadata_path(version)).read_json()
        pointer = {
            name: record[name]
            for name in ("model_version", "trained_at", "output_root", "model_path")
        }
        (self.root / POINTER_NAME).write_json(
            {**pointer, "metadata_path": metadata_path(version)}
        )

    def has_bundle(self, version: str) -> bool:
        """Check whether a version's bundle was fully written."""
        return (self.root / bundle_path(version)).is_finished()

    def is_complete(self, version: str) -> bool:
        """Check whether a version has a bundle and readable metadata with a matching `model_version`."""
        metadata_file = self.root / metadata_path(version)
        if not (self.has_bundle(version) and metadata_file.exists()):
            return False
        try:
            record = metadata_file.read_json()
        except ValueError:
            return False
        return isinstance(record, dict) and record.get("model_version") == version

    def complete_versions(self) -> list[str]:
        """List the complete versions, oldest first."""
        return [
            version
            for version in (self.root / ARTIFACTS).names()
            if self.is_complete(version)
        ]

    def latest_version(self) -> str:
        """Return the version in the latest pointer. Raise a FileNotFoundError if nothing is published."""
        pointer_file = self.root / POINTER_NAME
        if not pointer_file.exists():
            raise FileNotFoundError(f"No run is published under {self.root.path}")
        return pointer_file.read_json()["model_version"]

    def load_bundle(self, version: str) -> ModelBundle:
        """Load a version's model bundle."""
        return ModelBundle.load(self._finished_bundle(version))

    def read_metadata(self, version: str) -> DataFrame:
        """Read a version's metadata as a single row with the `RUN_RECORD` schema."""
        reader = self.root.spark.read.schema(RUN_RECORD.schema).options(
            multiLine="true", mode="FAILFAST"
        )
        return reader.json((self.root / metadata_path(version)).path)

    def _finished_bundle(self, version: str) -> HadoopPath:
        if not self.has_bundle(version):
            raise FileNotFoundError(
                f"Version {version} has no bundle under {self.root.path}"
            )
        return self.root / bundle_path(version)

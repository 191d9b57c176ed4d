"""Small-file I/O and write-once directories on any Hadoop-compatible file system."""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass
from typing import Any
from uuid import uuid4

from py4j.java_gateway import JavaObject, is_instance_of
from pyspark.sql import SparkSession

# Empty completion marker, written after all other files in a directory.
FINISHED_MARKER = "_FINISHED"

_CHECKSUM_FILE_SYSTEM = "org.apache.hadoop.fs.ChecksumFileSystem"


@dataclass(frozen=True)
class HadoopPath:
    """A path accessed with the session's Hadoop configuration. Use `/` to build a child path."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> HadoopPath:
        return HadoopPath(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def hadoop_path(self) -> JavaObject:
        """The path as a JVM Hadoop `Path`."""
        return self.spark._jvm.org.apache.hadoop.fs.Path(self.path)

    @property
    def file_system(self) -> JavaObject:
        """The path's file system. Skips local checksum files, which cannot be renamed atomically with the data."""
        fs = self.hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())
        has_checksums = is_instance_of(
            self.spark.sparkContext._gateway, fs, _CHECKSUM_FILE_SYSTEM
        )
        return fs.getRawFileSystem() if has_checksums else fs

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self.file_system.exists(self.hadoop_path)

    def names(self) -> list[str]:
        """Return the sorted names of this directory's children, or an empty list if it does not exist."""
        if not self.exists():
            return []
        # Concatenate in the JVM to fetch the listing in one Py4J call instead of several per entry.
        jvm = self.spark._jvm
        paths = jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
            self.file_system.listStatus(self.hadoop_path)
        )
        listing = jvm.scala.Predef.genericWrapArray(paths).mkString("\0")
        return sorted(path.rpartition("/")[2] for path in listing.split("\0") if path)

    def move_to(self, target: HadoopPath) -> None:
        """Move this file or directory to `target`, which must not already exist."""
        self.file_system.mkdirs(target.hadoop_path.getParent())
        if target.exists() or not self.file_system.rename(
            self.hadoop_path, target.hadoop_path
        ):
            raise OSError(f"Could not move {self.path} to {target.path}")

    def read_json(self) -> Any:
        """Parse a small UTF-8 JSON file."""
        stream = self.file_system.open(self.hadoop_path)
        try:
            return json.loads(bytes(stream.readAllBytes()).decode("utf-8"))
        finally:
            stream.close()

    def write_json(self, record: Any) -> None:
        """Write UTF-8 JSON to a temporary file and rename it into place, so readers never see a partial write."""
        temp_path = self._hidden_sibling("draft")
        temp_path._write_bytes(
            json.dumps(record, ensure_ascii=False, allow_nan=False, indent=2).encode(
                "utf-8"
            )
        )
        fs = self.file_system
        if self.exists() and fs.getUri().getScheme() != "file":
            self._replace_with(temp_path)
        elif not fs.rename(temp_path.hadoop_path, self.hadoop_path):
            raise OSError(f"Could not write {self.path}")

    def is_finished(self) -> bool:
        """Return whether this directory has the completion marker written by `write_once`."""
        return (self / FINISHED_MARKER).exists()

    def write_once(self, write_fn: Callable[[HadoopPath], None]) -> bool:
        """Populate this directory with `write_fn` and mark it complete. Return False if already complete.

        Partial output from an interrupted attempt is moved to a hidden directory for inspection.
        Concurrent writers to the same directory are not supported.
        """
        if self.is_finished():
            return False
        if self.exists():
            self.move_to(self._hidden_sibling("unfinished"))
        write_fn(self)
        (self / FINISHED_MARKER)._write_bytes(b"")
        return True

    def _hidden_sibling(self, purpose: str) -> HadoopPath:
        parent = HadoopPath(
            self.spark,
            self.file_system.makeQualified(self.hadoop_path).getParent().toString(),
        )
        return parent / f".{self.hadoop_path.getName()}.{purpose}-{uuid4().hex}"

    def _write_bytes(self, content: bytes) -> None:
        stream = self.file_system.create(self.hadoop_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def _replace_with(self, source: HadoopPath) -> None:
        """Overwrite this file by renaming `source`. A plain rename only overwrites on the local file system."""
        hadoop_fs = self.spark._jvm.org.apache.hadoop.fs
        options = self.spark.sparkContext._gateway.new_array(
            hadoop_fs.Options.Rename, 1
        )
        options[0] = hadoop_fs.Options.Rename.OVERWRITE
        file_context = hadoop_fs.FileContext.getFileContext(
            self.file_system.getUri(), self.file_system.getConf()
        )
        file_context.rename(source.hadoop_path, self.hadoop_path, options)

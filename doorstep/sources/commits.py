"""Tables stored as append-only logs of numbered, immutable Parquet directories.

A commit becomes visible only once it has a completion marker. Readers therefore never see partial
writes, a failed job leaves the table unchanged, and rewriting the same commit ID is a no-op.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from doorstep.sources.files import HadoopPath
from doorstep.sources.ranges import near_keys, write_sorted
from doorstep.sources.tables import create_small_df


@dataclass(frozen=True)
class CommitLog:
    """A log of commit directories named `<root>/<kind>=<commit_id>`."""

    root: HadoopPath
    kind: str = "commit"

    def folder(self, commit_id: int) -> HadoopPath:
        """Return the directory for a commit."""
        return self.root / f"{self.kind}={commit_id}"

    def numbers(self, after: int | None = None, before: int | None = None) -> list[int]:
        """Return completed commit IDs in ascending order, within optional exclusive bounds."""
        return [
            commit_id
            for commit_id in self._begun(after, before)
            if self.folder(commit_id).is_finished()
        ]

    def last(self, before: int | None = None) -> int | None:
        """Return the latest completed commit ID, optionally below `before`, or None if there is none."""
        newest_first = reversed(self._begun(None, before))
        return next(
            (
                commit_id
                for commit_id in newest_first
                if self.folder(commit_id).is_finished()
            ),
            None,
        )

    def next_number(self) -> int:
        """Return the ID following the latest completed commit, or 0 if there is none."""
        last_id = self.last()
        return 0 if last_id is None else last_id + 1

    def append(self, write_fn: Callable[[HadoopPath], None]) -> None:
        """Write the next commit."""
        self.folder(self.next_number()).write_once(write_fn)

    def _begun(self, after: int | None, before: int | None) -> list[int]:
        prefix = f"{self.kind}="
        commit_ids = (
            int(name.removeprefix(prefix))
            for name in self.root.names()
            if name.startswith(prefix)
        )
        low = -math.inf if after is None else after
        high = math.inf if before is None else before
        return sorted(commit_id for commit_id in commit_ids if low < commit_id < high)


@dataclass(frozen=True)
class LogStructuredTable:
    """A merge-on-read table stored as a log of entries, so updates write only what changed.

    Attributes:
        root: The table's root directory.
        schema: DDL schema of the log entries.
        merge: Reduces entries to the current rows with the same schema, e.g. by summing signed
            counts or keeping the latest version per key. None for an append-only table.
        fold_every: Compaction interval in commits. Reads start from the latest compacted snapshot.
        key: Integer column by which files are sorted, enabling data skipping in `entries_near`.
    """

    root: HadoopPath
    schema: str
    merge: Callable[[DataFrame], DataFrame] | None = None
    fold_every: int = 32
    key: str | None = None

    @property
    def commits(self) -> CommitLog:
        """The table's commit log."""
        return CommitLog(self.root)

    def append(self, commit_id: int, entries_df: DataFrame) -> DataFrame:
        """Commit entries idempotently and read them back. A new commit's ID must exceed all earlier IDs."""
        self.commits.folder(commit_id).write_once(
            lambda directory: self._write(entries_df, directory)
        )
        if self.merge and len(self._live_folders()) > self.fold_every:
            merged_df = self.read(commit_id + 1)
            snapshot_df = (
                merged_df.repartitionByRange(
                    self.key, *merged_df.drop(self.key).columns
                )
                if self.key
                else merged_df
            )
            self._folds.folder(commit_id).write_once(
                lambda directory: self._write(snapshot_df, directory)
            )
        return self.entries_of(commit_id)

    def entries_of(self, commit_id: int) -> DataFrame:
        """Return the entries of a single commit."""
        return self._load([self.commits.folder(commit_id)])

    def entries(self, before: int | None = None) -> DataFrame:
        """Return the unmerged entries, so callers can filter them before any shuffle."""
        return self._load(self._live_folders(before))

    def entries_near(self, keys_df: DataFrame, before: int | None = None) -> DataFrame:
        """Return unmerged entries whose `key` is in `keys_df`, using data skipping. May include nearby keys."""
        return self.entries(before).filter(near_keys(keys_df, self.key))

    def read(self, before: int | None = None) -> DataFrame:
        """Return the current rows, or the table's state before the given commit."""
        return self.merge(self.entries(before)) if self.merge else self.entries(before)

    def superseded(self) -> list[HadoopPath]:
        """List directories a retention job can delete without affecting reads or a retry of the last commit."""
        snapshot_id = self._folds.last(before=self.commits.last())
        if snapshot_id is None:
            return []
        old_commits = self.commits.numbers(before=snapshot_id + 1)
        old_snapshots = self._folds.numbers(before=snapshot_id)
        return [
            *map(self.commits.folder, old_commits),
            *map(self._folds.folder, old_snapshots),
        ]

    @property
    def _folds(self) -> CommitLog:
        return CommitLog(self.root, "fold")

    def _live_folders(self, before: int | None = None) -> list[HadoopPath]:
        snapshot_id = self._folds.last(before)
        commit_dirs = [
            self.commits.folder(commit_id)
            for commit_id in self.commits.numbers(after=snapshot_id, before=before)
        ]
        return (
            commit_dirs
            if snapshot_id is None
            else [self._folds.folder(snapshot_id), *commit_dirs]
        )

    def _write(self, entries_df: DataFrame, directory: HadoopPath) -> None:
        if self.key:
            write_sorted(entries_df, self.key, directory.path)
        else:
            entries_df.write.parquet(directory.path)

    def _load(self, directories: list[HadoopPath]) -> DataFrame:
        if not directories:
            return create_small_df(self.root.spark, [], self.schema)
        return self.root.spark.read.schema(self.schema).parquet(
            *(directory.path for directory in directories)
        )

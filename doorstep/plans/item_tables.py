"""Item table storage: a date-partitioned table for batch loads and a range-partitioned table for CDC merges."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, spark_partition_id

from doorstep.functions.clock import as_local
from doorstep.functions.deliveries import assign_date
from doorstep.operators.changes import deciding_changes, is_deletion
from doorstep.settings import DEFAULT_RULES, TrainingDataRules
from doorstep.sources.commits import CommitLog
from doorstep.sources.files import HadoopPath
from doorstep.sources.ranges import near_keys, write_sorted
from doorstep.sources.scratch import MaterializedTable, scratch_scope
from doorstep.sources.tables import DELIVERY_ITEMS, ITEM_CHANGES, create_small_df

_MANIFEST_FILE = "files.json"


class DatePartitionedItemTable:
    """Item table partitioned by local assignment date. Each partition is read from the latest load containing it."""

    SCHEMA = f"{DELIVERY_ITEMS.schema}, assign_date date"

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._loads = CommitLog(HadoopPath(spark, path), "load")

    def load(self, items: DataFrame) -> None:
        """Write the rows unchanged, replacing only the date partitions present in `items`."""
        dated_df = DELIVERY_ITEMS.conform(items).withColumn(
            "assign_date", assign_date()
        )
        # Unlike repartitioning by date, a rebalance lets Spark split a skewed date across tasks.
        writer = dated_df.hint("rebalance", "assign_date").write.partitionBy(
            "assign_date"
        )
        self._loads.append(lambda load_dir: writer.parquet(load_dir.path))

    def read(self) -> DataFrame:
        """Read the current rows with their `assign_date` column, which supports partition pruning."""
        partition_paths = {}
        for load_dir in map(self._loads.folder, self._loads.numbers()):
            partition_paths |= {
                name: (load_dir / name).path
                for name in load_dir.names()
                if name.startswith("assign_date=")
            }
        if not partition_paths:
            return create_small_df(self._spark, [], self.SCHEMA)
        reader = self._spark.read.schema(self.SCHEMA).option(
            "basePath", self._loads.root.path
        )
        return reader.parquet(*partition_paths.values()).drop(self._loads.kind)

    def read_for_run(
        self, as_of: datetime, rules: TrainingDataRules = DEFAULT_RULES
    ) -> DataFrame:
        """Read the partitions a run needs. Unassigned items and those before the cutoff date are outside its driver-days."""
        return self.read().filter(
            col("assign_date") >= as_local(rules.cutoff(as_of)).date()
        )


class RangePartitionedItemTable:
    """Copy-on-write item table, range-partitioned by item ID. A merge rewrites only the affected files.

    Each snapshot has a manifest of its files, most of them reused from earlier snapshots, and readers see the
    latest committed snapshot. Rows use the change log schema. Each changed item retains its latest change,
    including tombstones, so replaying an older part of the log cannot overwrite newer changes.
    """

    def __init__(
        self, spark: SparkSession, path: str, rows_per_file: int = 2_000_000
    ) -> None:
        self._spark = spark
        self._snapshots = CommitLog(HadoopPath(spark, path), "snapshot")
        self._rows_per_file = rows_per_file

    def load(self, items: DataFrame) -> None:
        """Replace the table's contents with a full load of `items`."""
        self._snapshots.append(
            lambda snapshot_dir: self._write(
                snapshot_dir, DELIVERY_ITEMS.conform(items), kept_files=[]
            )
        )

    def merge(self, changes: DataFrame) -> None:
        """Upsert each item's latest change, replacing all its rows. Changes with a null `item_id` are quarantined."""
        files = self.files()
        has_change_id = col("change_id").isNotNull()

        def write_snapshot(snapshot_dir: HadoopPath) -> None:
            changed_ids = MaterializedTable.store(
                changes.select("item_id").dropna().distinct()
            )
            affected_files = self._holding(changed_ids, files)
            existing_df = self._read_files(affected_files)
            latest_changes_df = deciding_changes(
                existing_df.filter(has_change_id).unionByName(
                    ITEM_CHANGES.conform(changes)
                )
            )
            unchanged_df = existing_df.filter(~has_change_id).join(
                changed_ids.lookup, "item_id", "left_anti"
            )
            self._write(
                snapshot_dir,
                latest_changes_df.unionByName(unchanged_df),
                kept_files=sorted(set(files) - set(affected_files)),
            )
            changes.filter(col("item_id").isNull()).write.parquet(
                (snapshot_dir / "unapplied").path
            )

        with scratch_scope():
            self._snapshots.append(write_snapshot)

    def read(self) -> DataFrame:
        """Read the current rows, each with the `change_id` that wrote it, or null if it came from a full load."""
        return (
            self._read_files(self.files())
            .filter(~is_deletion())
            .select(*DELIVERY_ITEMS.columns, "change_id")
        )

    def unapplied(self) -> DataFrame:
        """Read the changes quarantined by the last merge."""
        return self._spark.read.schema(ITEM_CHANGES.schema).parquet(
            (self._last_snapshot() / "unapplied").path
        )

    def files(self) -> list[str]:
        """List the current snapshot's data files, relative to the table root. Retention jobs must keep these."""
        return (self._last_snapshot() / _MANIFEST_FILE).read_json()

    def _last_snapshot(self) -> HadoopPath:
        snapshot_id = self._snapshots.last()
        if snapshot_id is None:
            raise FileNotFoundError(
                f"No item table is stored under {self._snapshots.root.path}"
            )
        return self._snapshots.folder(snapshot_id)

    def _holding(self, item_ids: MaterializedTable, files: list[str]) -> list[str]:
        candidates_df = (
            self._read_files(files)
            .filter(near_keys(item_ids.rows, "item_id"))
            .select("item_id", "_metadata.file_name")
        )
        matched_files_df = (
            candidates_df.join(item_ids.lookup, "item_id", "left_semi")
            .select("file_name")
            .distinct()
        )
        matched_names = {name for (name,) in matched_files_df.collect()}
        return [file for file in files if file.rpartition("/")[2] in matched_names]

    def _read_files(self, files: list[str]) -> DataFrame:
        if not files:
            return create_small_df(self._spark, [], ITEM_CHANGES.schema)
        paths = ((self._snapshots.root / file).path for file in files)
        return self._spark.read.schema(ITEM_CHANGES.schema).parquet(*paths)

    def _write(
        self, snapshot_dir: HadoopPath, df: DataFrame, kept_files: list[str]
    ) -> None:
        # Salt with the source partition ID so that rows with a skewed or null item ID can span partitions.
        partitioned_df = (
            df.withColumn("_task", spark_partition_id())
            .repartitionByRange("item_id", "_task")
            .drop("_task")
        )
        write_sorted(
            partitioned_df, "item_id", (snapshot_dir / "rows").path, self._rows_per_file
        )
        relative_dir = f"{snapshot_dir.path.rpartition('/')[2]}/rows"
        new_files = [
            f"{relative_dir}/{name}"
            for name in (snapshot_dir / "rows").names()
            if name.endswith(".parquet")
        ]
        (snapshot_dir / _MANIFEST_FILE).write_json(kept_files + new_files)

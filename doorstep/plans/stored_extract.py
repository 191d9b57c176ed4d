"""A persisted training extract that is updated incrementally from the change log."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, lit

from doorstep.functions.clock import as_utc, epoch_day, timestamp_literal
from doorstep.functions.deliveries import in_lookback, in_volume_range
from doorstep.operators.changes import deciding_changes, written_rows
from doorstep.operators.extract import (
    DRIVER_DAY_KEYS,
    EXTRACT,
    candidate_completions,
    driver_days,
    label_completions,
    label_subsets,
    join_driver_days,
)
from doorstep.operators.rows import (
    replicate_rows,
    join_null_safe,
    net,
    union_with_delta,
)
from doorstep.settings import DEFAULT_RULES, TrainingDataRules
from doorstep.sources.commits import LogStructuredTable
from doorstep.sources.files import HadoopPath
from doorstep.sources.scratch import (
    MaterializedTable,
    materialize_lookup,
    materialize,
    scratch_scope,
)
from doorstep.sources.tables import DELIVERY_ITEMS

# The commit number is the run's start time in UTC.
_COMMIT_FORMAT = "%Y%m%d%H%M%S"

_ROUTE_DAY_KEYS = ["route_id", "day"]


class IncrementalExtract:
    """Stores extract rows, driver-day volumes and route-day completion counts as logs of signed count deltas.

    An update scans the items twice: once for changed or expired rows, and once for the affected route-days
    plus the route's previous and next day. Those days are labelled in both their old and new state.
    If a previous completion falls outside them, both labels have the same error and their deltas cancel.
    No other day is shuffled or rewritten, even for a route that runs daily.
    """

    def __init__(
        self, spark: SparkSession, path: str, rules: TrainingDataRules = DEFAULT_RULES
    ) -> None:
        root = HadoopPath(spark, path)
        self._rules = rules
        self._rows = LogStructuredTable(
            root / "rows", f"{EXTRACT.schema}, delta bigint", net
        )
        count_schema = "driver_id bigint, assign_date date, delta bigint"
        self._volumes = LogStructuredTable(root / "volumes", count_schema, net)
        self._route_days = LogStructuredTable(
            root / "route_days", f"route_id bigint, day int, {count_schema}", net
        )

    def create(self, items: DataFrame, as_of: datetime) -> None:
        """Build and persist the initial extract for the run starting at `as_of`."""
        commit = _commit_number(as_of)
        if self._volumes.commits.numbers() not in ([], [commit]):
            raise FileExistsError(
                f"{self._rows.root.path} already holds the extract of another run."
            )
        with scratch_scope():
            volumes = self._volumes.append(commit, self._volume_of(items, as_of))
            route_days = self._route_days.append(
                commit, self._route_days_of(items, as_of)
            )
            eligible_days = MaterializedTable.of(
                volumes.filter(in_volume_range(col("delta"), self._rules)).select(
                    *DRIVER_DAY_KEYS
                )
            )
            (max_rows,) = route_days.agg(F.sum("delta")).first()
            labelled = label_completions(
                items, eligible_days, as_of, self._rules, at_most=max_rows
            ).select(*EXTRACT.columns)
            self._rows.append(
                commit, labelled.withColumn("delta", lit(1).cast("bigint"))
            )

    def advance(
        self, items: DataFrame, changes: DataFrame, as_of: datetime
    ) -> DataFrame:
        """Update the extract to `as_of` and return the added and removed rows with their count `delta`.

        `items` is the snapshot that the persisted extract reflects, and `changes` is its change log since then.
        Changes after `as_of` are deferred to a later update. Updates are idempotent.
        """
        commit = _commit_number(as_of)
        last_commit = self._rows.commits.last()
        if not self._rows.commits.folder(commit).is_finished():
            if last_commit is None or commit < last_commit:
                raise ValueError(
                    f"{self._rows.root.path} holds no extract that {as_of} could follow."
                )
            if self._volumes.commits.last() not in (last_commit, commit):
                raise ValueError(
                    "An update to another time stopped halfway. Repeat that one first."
                )
            with scratch_scope():
                latest_changes = deciding_changes(
                    changes.filter(col("changed_at") <= timestamp_literal(as_of))
                )
                prev_as_of = datetime.strptime(str(last_commit), _COMMIT_FORMAT)
                self._update(
                    DELIVERY_ITEMS.conform(items),
                    materialize(latest_changes),
                    prev_as_of,
                    as_of,
                )
        return self._rows.entries_of(commit)

    def read(self) -> DataFrame:
        """Return the current extract."""
        return replicate_rows(self._rows.read(), "delta").drop("copy_no")

    def _update(
        self,
        items: DataFrame,
        latest_changes: DataFrame,
        prev_as_of: datetime,
        as_of: datetime,
    ) -> None:
        commit, rules = _commit_number(as_of), self._rules
        changed_ids = MaterializedTable.of(
            latest_changes.select("item_id", lit(True).alias("is_changed"))
        ).lookup
        existing_items = items.join(changed_ids, "item_id", "left").select(
            *items.columns,
            lit(True).alias("was_there"),
            col("is_changed").isNull().alias("is_there"),
        )
        upserts = written_rows(latest_changes).withColumns(
            {"was_there": lit(False), "is_there": lit(True)}
        )
        item_versions = existing_items.unionByName(upserts)

        def is_newly_expired(time_col: str) -> Column:
            return in_lookback(time_col, prev_as_of, rules) & ~in_lookback(
                time_col, as_of, rules
            )

        is_changed = col("was_there") != col("is_there")
        affected_items = materialize(
            item_versions.filter(
                is_changed
                | is_newly_expired("box_assigned_at")
                | is_newly_expired("delivery_completed_at")
            )
        )
        for table, count_fn in (
            (self._volumes, self._volume_of),
            (self._route_days, self._route_days_of),
        ):
            retractions = _negate_deltas(
                count_fn(affected_items.filter("was_there"), prev_as_of)
            )
            table.append(
                commit,
                net(
                    count_fn(affected_items.filter("is_there"), as_of).unionByName(
                        retractions
                    )
                ),
            )

        eligible_days = self._ever_normal_days(commit)
        changed_route_days = self._route_days_of(
            affected_items.filter(
                is_changed | is_newly_expired("delivery_completed_at")
            ),
            prev_as_of,
        )
        completions = join_driver_days(
            candidate_completions(item_versions, prev_as_of, rules), eligible_days
        ).withColumn("day", epoch_day(col("completed_at")))
        rows_to_label = join_null_safe(
            completions,
            materialize_lookup(self._days_to_label(changed_route_days, eligible_days)),
            _ROUTE_DAY_KEYS,
            "left_semi",
        )
        subset_filters = {
            "old": col("was_there") & col("was_normal"),
            "new": col("is_there")
            & col("is_normal")
            & in_lookback("completed_at", as_of, rules),
        }
        old_rows, new_rows = label_subsets(rows_to_label, subset_filters, rules)
        self._rows.append(
            commit, net(union_with_delta(added=new_rows, removed=old_rows))
        )

    def _ever_normal_days(self, commit: int) -> MaterializedTable:
        """Return the driver-days within the normal volume range either before or after `commit`."""
        prior_entries = self._volumes.entries(before=commit).withColumn(
            "old", col("delta")
        )
        entries = prior_entries.unionByName(
            self._volumes.entries_of(commit).withColumn("old", lit(0))
        )
        was_normal, is_normal = (
            in_volume_range(F.sum(name), self._rules) for name in ("old", "delta")
        )
        flagged_days = entries.groupBy(*DRIVER_DAY_KEYS).agg(
            was_normal.alias("was_normal"), is_normal.alias("is_normal")
        )
        return MaterializedTable.store(
            flagged_days.filter(col("was_normal") | col("is_normal"))
        )

    def _days_to_label(
        self, changed_route_days: DataFrame, eligible_days: MaterializedTable
    ) -> DataFrame:
        """Return the route-days whose completions changed, plus the route's previous and next day with completions."""
        entries = self._route_days.entries().withColumn("moved", lit(False))
        is_affected = col("moved") | (col("was_normal") != col("is_normal"))
        adjacent_days_window = (
            Window.partitionBy("route_id").orderBy("day").rowsBetween(-1, 1)
        )
        return (
            join_driver_days(
                entries.unionByName(changed_route_days.withColumn("moved", lit(True))),
                eligible_days,
            )
            .groupBy(*_ROUTE_DAY_KEYS)
            .agg(
                bool_or(is_affected).alias("is_touched"),
                F.sum("delta").alias("completions"),
            )
            .filter(col("is_touched") | (col("completions") > 0))
            .withColumn("is_near", bool_or("is_touched").over(adjacent_days_window))
            .filter("is_near")
            .select(*_ROUTE_DAY_KEYS)
        )

    def _volume_of(self, items: DataFrame, as_of: datetime) -> DataFrame:
        volumes = driver_days(
            items.filter(col("driver_id").isNotNull()), as_of, self._rules
        )
        return volumes.select(*DRIVER_DAY_KEYS, col("daily_volume").alias("delta"))

    def _route_days_of(self, items: DataFrame, as_of: datetime) -> DataFrame:
        completions = candidate_completions(items, as_of, self._rules).withColumn(
            "day", epoch_day(col("completed_at"))
        )
        return completions.groupBy(*_ROUTE_DAY_KEYS, *DRIVER_DAY_KEYS).agg(
            count("*").alias("delta")
        )


def _commit_number(as_of: datetime) -> int:
    if as_of.microsecond:
        raise ValueError("A run starts on a whole second.")
    return int(as_utc(as_of).strftime(_COMMIT_FORMAT))


def _negate_deltas(entries: DataFrame) -> DataFrame:
    return entries.withColumn("delta", -col("delta"))

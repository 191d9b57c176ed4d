"""Mean service minutes at four aggregation levels, with a lookup that falls back from finest to coarsest."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, grouping

from doorstep.functions.choices import first_matching_condition
from doorstep.functions.metrics import weighted_count, weighted_mean
from doorstep.settings import TARGET
from doorstep.sources.scratch import MaterializedTable

# Aggregation levels and their grouping keys, in fallback order. A block is one hour of the shift.
LEVELS = {
    "area_block": ("area", "hour"),
    "area": ("area",),
    "block": ("hour",),
    "global": (),
}
MEANS_SCHEMA = (
    "level string, area string, hour int, row_count bigint, mean_minutes double"
)


@dataclass(frozen=True)
class MeanTables:
    """Four lookup tables of means, materialized as one table with a `level` column.

    Attributes:
        table: One row per level and group. Keys that a level does not use are null.
        by: Grouping columns that identify independent sets of tables, such as the runs of a backtest.
    """

    table: MaterializedTable
    by: tuple[str, ...] = ()

    @classmethod
    def learn(cls, counts_df: DataFrame, by: Sequence[str] = ()) -> MeanTables:
        """Compute every level's weighted mean from label counts in one pass. No level is a mean of means."""
        uses_area = grouping("area") == 0
        uses_hour = grouping("hour") == 0
        level = first_matching_condition(
            {
                "area_block": uses_area & uses_hour,
                "area": uses_area,
                "block": uses_hour,
            },
            "global",
        )
        means_df = counts_df.groupingSets(
            [[*by, *keys] for keys in LEVELS.values()], *by, "area", "hour"
        ).agg(
            level.alias("level"),
            weighted_count().alias("row_count"),
            weighted_mean(col(TARGET)).alias("mean_minutes"),
        )
        return cls(
            MaterializedTable.store(
                means_df.select(
                    *by, "level", "area", "hour", "row_count", "mean_minutes"
                )
            ),
            tuple(by),
        )

    def level(self, name: str) -> DataFrame:
        """Return one level's table: its keys, `row_count` and `mean_minutes`."""
        level_df = self.table.rows.filter(col("level") == name)
        return level_df.select(*self.by, *LEVELS[name], "row_count", "mean_minutes")

    def attach_level(self, df: DataFrame, name: str) -> DataFrame:
        """Add one level's mean as `<name>_mean`. It is null for unmatched or null join keys."""
        join_keys = [*self.by, *LEVELS[name]]
        mean_col = f"{name}_mean"
        if not join_keys:
            return df.withColumn(
                mean_col, self.level(name).select("mean_minutes").scalar()
            )
        means_df = self.table.lookup.filter(col("level") == name).select(
            *join_keys, col("mean_minutes").alias(mean_col)
        )
        return df.join(means_df, join_keys, "left")

    def attach(self, df: DataFrame) -> DataFrame:
        """Add `mean_minutes` from the finest level that has a mean for the row."""
        return self._with_every_level(df).select(*df.columns, "mean_minutes")

    def attach_all(self, df: DataFrame) -> DataFrame:
        """Add `mean_minutes`, the `level` it came from, and the mean at every level."""
        level = first_matching_condition(
            {name: col(f"{name}_mean").isNotNull() for name in LEVELS}
        )
        return self._with_every_level(df).withColumn("level", level)

    def _with_every_level(self, df: DataFrame) -> DataFrame:
        for name in LEVELS:
            df = self.attach_level(df, name)
        return df.withColumn(
            "mean_minutes", coalesce(*(f"{name}_mean" for name in LEVELS))
        )

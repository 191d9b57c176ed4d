"""Running averages of the labelled rows that other depots send between daily runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from doorstep.operators.cleaning import accepted_rows, validate_rows, rejected_rows
from doorstep.settings import DEFAULT_RULES, TARGET, TrainingDataRules
from doorstep.sources.commits import LogStructuredTable
from doorstep.sources.tables import EXTRACT_ROWS
from doorstep.streaming.live_table import LiveTable


class AreaHourMeans(LiveTable):
    """Untrimmed mean service minutes per area and hour. Invalid rows are quarantined without failing the stream."""

    def __init__(
        self, spark: SparkSession, path: str, rules: TrainingDataRules = DEFAULT_RULES
    ) -> None:
        super().__init__(spark, path)
        self._rules = rules
        self._rejected = LogStructuredTable(
            self.root / "rejected", f"{EXTRACT_ROWS.schema}, reason string"
        )

    @property
    def ledger(self) -> LogStructuredTable:
        schema = "area string, hour int, row_count bigint, minutes double, last_completed_at timestamp_ntz"
        return LogStructuredTable(self.root / "totals", schema, _merge_totals)

    def prepare(self, extract_df: DataFrame) -> DataFrame:
        return validate_rows(extract_df, self._rules)

    def entries_for(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        self._rejected.append(batch_id, rejected_rows(batch_df))
        per_row_totals = {
            "row_count": lit(1),
            "minutes": col(TARGET),
            "last_completed_at": col("completed_at"),
        }
        return _merge_totals(accepted_rows(batch_df).withColumns(per_row_totals))

    def read(self) -> DataFrame:
        mean_minutes = (col("minutes") / col("row_count")).alias("mean_minutes")
        return self.ledger.read().select(
            "area", "hour", "row_count", mean_minutes, "last_completed_at"
        )

    def rejected(self) -> DataFrame:
        """Return all quarantined rows with their original values and rejection `reason`."""
        return self._rejected.read()


def _merge_totals(totals: DataFrame) -> DataFrame:
    return totals.groupBy("area", "hour").agg(
        F.sum("row_count").alias("row_count"),
        F.sum("minutes").alias("minutes"),
        F.max("last_completed_at").alias("last_completed_at"),
    )

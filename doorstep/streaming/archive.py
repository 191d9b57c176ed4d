"""An archive of streamed rows, organized so each micro-batch reads only the days it needs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from doorstep.functions.clock import epoch_day
from doorstep.operators.rows import distinct_rows
from doorstep.sources.commits import LogStructuredTable
from doorstep.sources.files import HadoopPath

DAY_COLUMN = "day"


class DailyArchive:
    """Archived rows with a `day` column derived from event time. Files are sorted by day for data skipping."""

    def __init__(self, root: HadoopPath, schema: str, timestamp_col: str) -> None:
        self.ledger = LogStructuredTable(
            root, f"{schema}, {DAY_COLUMN} int", distinct_rows, key=DAY_COLUMN
        )
        self._time = timestamp_col

    def append(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Archive a micro-batch and return its stored rows."""
        return self.ledger.append(
            batch_id, df.withColumn(DAY_COLUMN, epoch_day(col(self._time)))
        )

    def on_days_of(self, days_df: DataFrame, before: int | None = None) -> DataFrame:
        """Return archived rows for the days in `days_df`. Distinct days are few enough to collect safely."""
        days = [day for (day,) in days_df.select(DAY_COLUMN).distinct().collect()]
        return self.ledger.entries(before).filter(col(DAY_COLUMN).isin(days))

"""Build the model's training set from delivery items."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, when

from doorstep.functions.metrics import TOLERANCES, accuracy_metrics, weighted_count
from doorstep.operators.cleaning import CleanedExtract, EmptyExtractError, clean_extract
from doorstep.operators.extract import training_extract
from doorstep.operators.means import MeanTables
from doorstep.settings import (
    CATEGORICAL_FEATURES,
    DEFAULT_RULES,
    TARGET,
    TrainingDataRules,
)
from doorstep.sources.scratch import materialize

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TrainingSet:
    """Cleaned, chronologically split data with target means computed from the train split.

    Every feature is a function of area, weekday and hour, so rows that share those values and a label
    are interchangeable. Means, training and all metrics use the pre-aggregated counts in `tally`, which
    is lossless and bounded regardless of delivery volume: at most 3 x 84 x 20 rows per area.

    Attributes:
        cleaned: The cleaned extract.
        tally: `row_count`, `min_ts` and `max_ts` per split, area, weekday, hour and label.
        means: The target means of the train split.
    """

    cleaned: CleanedExtract
    tally: DataFrame
    means: MeanTables

    @classmethod
    def from_items(
        cls, items: DataFrame, as_of: datetime, rules: TrainingDataRules = DEFAULT_RULES
    ) -> TrainingSet:
        """Build the training set for a run that starts at `as_of`."""
        return cls.from_extract(training_extract(items, as_of, rules), rules)

    @classmethod
    def from_extract(
        cls, extract: DataFrame, rules: TrainingDataRules = DEFAULT_RULES
    ) -> TrainingSet:
        """Clean and split an extract. Raise a ValueError if the extract or any split is empty."""
        cleaned = clean_extract(extract, rules)
        if not cleaned.raw_count:
            raise EmptyExtractError
        cleaned.timeline.require_every_split()
        return cls.from_cleaned(cleaned)

    @classmethod
    def from_cleaned(cls, cleaned: CleanedExtract) -> TrainingSet:
        """Split a cleaned extract, allowing empty splits."""
        log.info(
            "Of %d extracted rows, %d are filled in and %d valid; the trim leaves %s",
            cleaned.raw_count,
            cleaned.filled_count,
            cleaned.valid_count,
            cleaned.timeline.split_sizes,
        )
        counts_df = materialize(
            cleaned.timeline.with_split()
            .groupBy("split", *CATEGORICAL_FEATURES, TARGET)
            .agg(
                count("*").alias("row_count"),
                F.min("completed_at").alias("min_ts"),
                F.max("completed_at").alias("max_ts"),
            )
        )
        return cls(
            cleaned,
            counts_df,
            MeanTables.learn(counts_df.filter(col("split") == "train")),
        )

    @property
    def split_sizes(self) -> dict[str, int]:
        """The row count of each split."""
        return self.cleaned.timeline.split_sizes

    def tally_of(self, split: str) -> DataFrame:
        """Return the aggregated counts for one split."""
        return self.tally.filter(col("split") == split)

    def rows(self, split: str | None = None) -> DataFrame:
        """Return unaggregated rows with `position`, `split` and `mean_minutes`, optionally filtered to one `split`."""
        timeline = self.cleaned.timeline
        numbered_df = timeline.with_position(split)
        return self.means.attach(
            numbered_df.withColumn("split", timeline.split_at(col("position")))
        )

    def split_summary(self) -> DataFrame:
        """Return each split's row count and its earliest and latest completion timestamps."""
        return self.tally.groupBy("split").agg(
            weighted_count().alias("row_count"),
            F.min("min_ts").alias("min_ts"),
            F.max("max_ts").alias("max_ts"),
        )

    def dataset_summary(self) -> DataFrame:
        """Return one row with the raw row count, processed row count and distinct area count."""
        return self.tally.agg(
            lit(self.cleaned.raw_count).cast("bigint").alias("raw_rows"),
            weighted_count().alias("processed_rows"),
            count_distinct("area").alias("unique_sector_count"),
        )

    def baseline_metrics(self) -> DataFrame:
        """Compute per-split metrics for the means-only baseline that the model should outperform."""
        return compute_split_metrics(self.means.attach(self.tally), "mean_minutes")


def compute_split_metrics(
    scored_counts_df: DataFrame, prediction_col: str
) -> DataFrame:
    """Compute a run's 14 metrics: four error metrics per split and two within-tolerance rates for the test split."""
    test_only_metrics = {
        name: when(col("split") == "test", col(name)) for name in TOLERANCES
    }
    return (
        scored_counts_df.groupBy("split")
        .agg(*accuracy_metrics(prediction_col))
        .withColumns(test_only_metrics)
    )

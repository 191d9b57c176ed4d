"""Encode area, weekday and hour as unordered categorical features, fitted on the training split only."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.feature import StringIndexerModel, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, struct, when

from doorstep.functions.metrics import weighted_count
from doorstep.model.trees import UNKNOWN_CODE
from doorstep.operators.ordering import order_and_slice
from doorstep.settings import CATEGORICAL_FEATURES
from doorstep.sources.tables import create_small_df

CODE_COLUMNS = [f"{feature}_code" for feature in CATEGORICAL_FEATURES]


def category_codes(counts_df: DataFrame) -> DataFrame:
    """Return each categorical feature value with its code and its row counts in the training and later splits.

    Codes start at 0 and follow ascending value order. Values absent from the training split have a null code.
    """
    is_known = col("train_rows") > 0
    ordered = order_and_slice(
        _category_counts(counts_df), ["feature"], ["number", "category"]
    )
    ranked_df = ordered.with_running_sums(known_so_far=is_known.cast("int")).rows
    code = when(is_known, col("known_so_far") - 1).cast("int")
    return ranked_df.select(
        "feature", "category", code.alias("code"), "train_rows", "later_rows"
    )


@dataclass(frozen=True)
class FeatureEncoder:
    """Builds the `features` vector. `categories` lists each feature's values in code order."""

    categories: Mapping[str, list[str]]

    @classmethod
    def learn(cls, counts_df: DataFrame) -> FeatureEncoder:
        """Fit an encoder on the training split's areas, weekdays and hours. Codes match `category_codes`."""
        train_counts_df = _category_counts(counts_df.filter(col("split") == "train"))
        sorted_rows = sorted(
            train_counts_df.collect(), key=lambda row: (row.number, row.category)
        )
        return cls(
            {
                name: [row.category for row in sorted_rows if row.feature == name]
                for name in CATEGORICAL_FEATURES
            }
        )

    @property
    def code_counts(self) -> list[int]:
        """The number of codes per feature: one per category, plus a final code for null and unseen values."""
        return [len(self.categories[feature]) + 1 for feature in CATEGORICAL_FEATURES]

    @property
    def inputs(self) -> Column:
        """The four features of transformed rows as a struct, with `UNKNOWN_CODE` for null and unseen values."""
        codes = (
            when(col(code_col) < num_codes - 1, col(code_col))
            .otherwise(UNKNOWN_CODE)
            .cast("bigint")
            .alias(feature)
            for feature, code_col, num_codes in zip(
                CATEGORICAL_FEATURES, CODE_COLUMNS, self.code_counts
            )
        )
        return struct(*codes, "mean_minutes")

    def code_table(self, spark: SparkSession) -> DataFrame:
        """Return a lookup table that maps `feature` and `code` to `category`."""
        rows = [
            (feature, *entry)
            for feature, labels in self.categories.items()
            for entry in enumerate(labels)
        ]
        return create_small_df(spark, rows, "feature string, code int, category string")

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the three code columns and assemble them with `mean_minutes` into the `features` vector."""
        # Use one indexer per column: in Spark 4.1, a multi-column indexer gives every unseen value
        # the first column's unseen code.
        for feature, code_col in zip(CATEGORICAL_FEATURES, CODE_COLUMNS):
            indexer = StringIndexerModel.from_labels(
                self.categories[feature], "_category", code_col, "keep"
            )
            df = indexer.transform(
                df.withColumn("_category", _as_category(feature))
            ).drop("_category")
        assembler = VectorAssembler(
            inputCols=[*CODE_COLUMNS, "mean_minutes"], outputCol="features"
        )
        return assembler.transform(df)


def _as_category(feature: str) -> Column:
    """Return a feature's value as a string label. For example, hour 16.0 becomes "16"."""
    return (
        col(feature)
        if feature == "area"
        else col(feature).try_cast("int").cast("string")
    )


def _category_counts(counts_df: DataFrame) -> DataFrame:
    feature_structs = [
        struct(
            lit(feature).alias("feature"),
            (lit(0) if feature == "area" else col(feature)).alias("number"),
            _as_category(feature).alias("category"),
        )
        for feature in CATEGORICAL_FEATURES
    ]
    is_train = col("split") == "train"
    return (
        counts_df.select("split", "row_count", inline(array(*feature_structs)))
        .groupBy("feature", "number", "category")
        .agg(
            weighted_count(is_train).alias("train_rows"),
            weighted_count(~is_train).alias("later_rows"),
        )
    )

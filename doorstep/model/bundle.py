"""Bundle a fitted model with the artifacts needed for scoring, and save or load it."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, col, explode, lit

from doorstep.model.categories import FeatureEncoder
from doorstep.model.trees import Tree, trees_to_dataframe, read_trees, predict_minutes
from doorstep.operators.means import MEANS_SCHEMA, MeanTables
from doorstep.operators.rows import join_null_safe
from doorstep.settings import CATEGORICAL_FEATURES, FEATURES
from doorstep.sources.files import HadoopPath
from doorstep.sources.scratch import MaterializedTable, materialize_lookup
from doorstep.sources.tables import require_columns, write_table

PREDICTION = "predicted_minutes"


@dataclass(frozen=True)
class ModelBundle:
    """Predicts minutes per item from area, weekday and hour, any of which may be null or unseen.

    A null or unseen feature contributes its average effect in the trees. Known features
    contribute as usual.

    Attributes:
        means: Target means from the training split, used to look up the `mean_minutes` feature.
        encoder: The encoder for the three categorical features.
        trees: A single-leaf tree with the base prediction, followed by one tree per round up to the best round.
        hour_labels: The time block labels as of training time.
    """

    means: MeanTables
    encoder: FeatureEncoder
    trees: list[Tree]
    hour_labels: Mapping[int, str]

    @property
    def best_iteration(self) -> int:
        """The 1-based boosting round used for prediction."""
        return len(self.trees) - 1

    def predict(self, df: DataFrame, inputs_df: DataFrame | None = None) -> DataFrame:
        """Add `mean_minutes` and `predicted_minutes`, evaluating the trees once per distinct input.

        To avoid scanning `df` twice, pass a smaller `inputs_df` that contains every feature combination in `df`.
        """
        require_columns(df, CATEGORICAL_FEATURES, "The input to score")
        distinct_df = (
            (df if inputs_df is None else inputs_df)
            .select(*CATEGORICAL_FEATURES)
            .distinct()
        )
        scored_df = materialize_lookup(self.predict_each(distinct_df))
        return join_null_safe(
            df.drop("mean_minutes", PREDICTION), scored_df, CATEGORICAL_FEATURES, "left"
        )

    def predict_each(self, df: DataFrame) -> DataFrame:
        """Like `predict`, but evaluate the trees for every row. This is faster when inputs rarely repeat."""
        prediction = predict_minutes(self.trees, self.encoder.inputs).alias(PREDICTION)
        return self.encoder.transform(self.means.attach(df)).select(
            *df.columns, "mean_minutes", prediction
        )

    def known_inputs(self) -> DataFrame:
        """Return every combination of training area, weekday and shift hour."""
        areas_df = self.means.level("area").select("area")
        area_weekdays_df = areas_df.withColumn("weekday", explode(lit(list(range(7)))))
        return area_weekdays_df.withColumn("hour", explode(lit(list(self.hour_labels))))

    def save(self, model_dir: HadoopPath) -> None:
        """Save the bundle to a new directory."""
        trees_to_dataframe(model_dir.spark, self.trees).coalesce(1).write.parquet(
            (model_dir / "trees").path
        )
        self.means.table.rows.write.parquet((model_dir / "means").path)
        (model_dir / "manifest.json").write_json(
            {
                "best_iteration": self.best_iteration,
                "feature_columns": FEATURES,
                "categorical_features": CATEGORICAL_FEATURES,
                "hour_labels": self.hour_labels,
                "categories": self.encoder.categories,
            }
        )

    def export(self, output_dir: HadoopPath) -> DataFrame:
        """Write the flat `nodes`, `codes` and `means` tables for external scoring, and return `nodes`.

        A row's prediction is the sum of its leaf values, one per round starting at round 0.
        """
        self.encoder.code_table(output_dir.spark).coalesce(1).write.parquet(
            (output_dir / "codes").path
        )
        self.means.table.rows.write.parquet((output_dir / "means").path)
        left_codes = array_join(col("left_codes").cast("array<string>"), ",")
        nodes_df = trees_to_dataframe(output_dir.spark, self.trees).withColumn(
            "left_codes", left_codes
        )
        return write_table(nodes_df.coalesce(1), (output_dir / "nodes").path)

    @classmethod
    def load(cls, model_dir: HadoopPath) -> ModelBundle:
        """Load a bundle from its self-contained directory."""
        manifest = (model_dir / "manifest.json").read_json()
        if tuple(manifest["feature_columns"]) != FEATURES:
            raise ValueError(
                f"{model_dir.path} was fitted on other features: {manifest['feature_columns']}"
            )
        means_df = model_dir.spark.read.schema(MEANS_SCHEMA).parquet(
            (model_dir / "means").path
        )
        return cls(
            means=MeanTables(MaterializedTable.of(means_df)),
            encoder=FeatureEncoder(manifest["categories"]),
            trees=read_trees(model_dir.spark, (model_dir / "trees").path),
            hour_labels={
                int(hour): label for hour, label in manifest["hour_labels"].items()
            },
        )

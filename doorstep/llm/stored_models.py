"""Save and load fitted models, so that one application can fit a model and later ones can apply it to new documents.

A model is a directory of Parquet tables and a JSON manifest, on any file system that Spark can access. It
can be loaded only once it is marked complete, and is never overwritten. A PII model contains a SQL
expression that Spark evaluates, so load PII models only from trusted locations.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import asdict
from io import BytesIO
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from doorstep.llm.gru import Network, GruConfig
from doorstep.llm.language import LanguageModel
from doorstep.llm.likelihood import Lexicon, RecurrentModel
from doorstep.llm.pii import PiiModel
from doorstep.sources.files import HadoopPath
from doorstep.sources.tables import create_small_df

_MANIFEST = "model.json"


def save_language_model(spark: SparkSession, model: LanguageModel, path: str) -> None:
    """Save a model returned by `fit_language_model` to a new directory."""
    arrays = asdict(model)
    values = {"languages": arrays.pop("languages")}
    _save_model(
        HadoopPath(spark, path),
        "language",
        values,
        {"arrays": _arrays_to_dataframe(spark, arrays)},
    )


def load_language_model(spark: SparkSession, path: str) -> LanguageModel:
    """Load a model for use with `identify_languages`."""
    model_dir = HadoopPath(spark, path)
    return LanguageModel(
        **_read_manifest_values(model_dir, "language"), **_read_arrays(model_dir)
    )


def save_recurrent_model(spark: SparkSession, model: RecurrentModel, path: str) -> None:
    """Save a model returned by `fit_recurrent_model` to a new directory. Executors write the full word counts."""
    lexicon = model.lexicon
    values = {
        "settings": asdict(model.network.settings),
        "totals": {
            name: getattr(lexicon, name)
            for name in ("named", "documents", "tokens", "distinct")
        },
        "words": lexicon.words.to_pylist(),
    }
    arrays_df = _arrays_to_dataframe(
        spark, {"counts": lexicon.counts, "weights": model.weights}
    )
    _save_model(
        HadoopPath(spark, path),
        "recurrent",
        values,
        {"arrays": arrays_df, "word_counts": model.word_counts},
    )


def load_recurrent_model(spark: SparkSession, path: str) -> RecurrentModel:
    """Load a model for use with `score_texts`. The full word counts are not collected to the driver."""
    model_dir = HadoopPath(spark, path)
    values = _read_manifest_values(model_dir, "recurrent")
    arrays = _read_arrays(model_dir)
    lexicon = Lexicon(
        pa.array(values["words"], pa.string()), arrays["counts"], **values["totals"]
    )
    network = Network(lexicon.symbol_shares(), GruConfig(**values["settings"]))
    return RecurrentModel(
        spark.read.parquet((model_dir / "word_counts").path),
        lexicon,
        network,
        arrays["weights"],
    )


def save_pii_model(spark: SparkSession, model: PiiModel, path: str) -> None:
    """Save a model returned by `fit_pii_model` to a new directory."""
    _save_model(HadoopPath(spark, path), "personal-data", asdict(model), {})


def load_pii_model(spark: SparkSession, path: str) -> PiiModel:
    """Load a model for use with `find_pii` and `redact_pii`."""
    return PiiModel(**_read_manifest_values(HadoopPath(spark, path), "personal-data"))


def _save_model(
    model_dir: HadoopPath,
    kind: str,
    values: Mapping[str, Any],
    tables: Mapping[str, DataFrame],
) -> None:
    def write(output_dir: HadoopPath) -> None:
        for name, df in tables.items():
            df.write.parquet((output_dir / name).path)
        (output_dir / _MANIFEST).write_json({"kind": kind, "values": values})

    if model_dir.exists():
        raise FileExistsError(f"{model_dir.path} is taken; a model needs a new folder.")
    model_dir.write_once(write)


def _read_manifest_values(model_dir: HadoopPath, kind: str) -> dict[str, Any]:
    if not model_dir.is_finished():
        raise FileNotFoundError(f"{model_dir.path} holds no finished model.")
    manifest = (model_dir / _MANIFEST).read_json()
    if manifest["kind"] != kind:
        raise ValueError(
            f"{model_dir.path} holds a {manifest['kind']} model, not a {kind} model."
        )
    return manifest["values"]


def _arrays_to_dataframe(
    spark: SparkSession, arrays: Mapping[str, np.ndarray]
) -> DataFrame:
    """Serialize each array to one row in `.npy` format, which preserves its shape and dtype."""

    def serialize(array: np.ndarray) -> bytes:
        np.save(buffer := BytesIO(), array, allow_pickle=False)
        return buffer.getvalue()

    return create_small_df(
        spark,
        [(name, serialize(array)) for name, array in arrays.items()],
        "name string, npy binary",
    )


def _read_arrays(model_dir: HadoopPath) -> dict[str, np.ndarray]:
    rows = model_dir.spark.read.parquet((model_dir / "arrays").path).collect()
    return {row.name: np.load(BytesIO(row.npy), allow_pickle=False) for row in rows}

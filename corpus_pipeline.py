"""Corpus pipeline: language filtering, near-duplicate removal, secret redaction, source mixing and tokenization.

Each stage reads the full output of the previous stage, which is checkpointed to storage first.
Rerunning with the same output directory resumes an interrupted run from its first incomplete stage:

    python corpus_pipeline.py DATA_DIR OUTPUT_DIR
"""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    length,
    lit,
    size,
)

from doorstep.llm import bpe
from doorstep.llm.columns import word_count
from doorstep.llm.credentials import redact_secrets
from doorstep.llm.jaccard import drop_near_duplicates
from doorstep.llm.language import fit_language_model, identify_languages
from doorstep.llm.mixing import mix_sources
from doorstep.llm.queries import DOCUMENTS, VOCABULARY_FILE, rotating_weights
from doorstep.session import build_session
from doorstep.sources.files import HadoopPath
from doorstep.sources.scratch import create_scratch_dir, scratch_scope

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language is undetermined or ambiguous, and fill missing labels with the prediction.

    The model is trained on the documents' own labels, so the result is empty if none is labeled.
    """
    identified = identify_languages(
        docs.select(*DOCUMENTS.columns), fit_language_model(docs)
    )
    unambiguous = identified.filter(~col("ambiguous"))
    return unambiguous.withColumn("lang", coalesce("lang", "lang_pred")).select(
        *DOCUMENTS.columns
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the smallest id per group. Documents with no words are kept."""
    return drop_near_duplicates(docs.select(*DOCUMENTS.columns))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact exposed credentials and adjust `n_chars` by the change in length. No documents are dropped."""
    with_length = docs.select(*DOCUMENTS.columns, length("text").alias("length_before"))
    n_chars = col("n_chars") + coalesce(length("text") - col("length_before"), lit(0))
    return (
        redact_secrets(with_length)
        .withColumn("n_chars", n_chars)
        .select(*DOCUMENTS.columns)
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight into shuffled shards. Each document appears zero to two times."""
    mixed = mix_sources(
        docs.select(*DOCUMENTS.columns), rotating_weights, word_count("text")
    )
    return mixed.rows.select(*DOCUMENTS.columns)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with `token_ids` and `n_tokens`. Null text produces no tokens."""
    encoded = bpe.encode(
        docs.select(*DOCUMENTS.columns), bpe.Vocabulary.load(VOCABULARY_FILE)
    )
    return encoded.withColumn("n_tokens", size("token_ids").cast("bigint"))


STAGES = [
    ("language_id", keep_identified),
    ("near_duplicates", keep_one_of_each_group),
    ("secrets", mask_secrets),
    ("mixing", mix),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, writing to a scratch directory."""
    return run_pipeline(spark, sf_dir, create_scratch_dir(spark, "corpus").path)


def run_pipeline(spark: SparkSession, sf_dir: str, output_dir: str) -> DataFrame:
    """Write each stage's output to `output_dir/<stage name>` and return the last. Completed stages are skipped.

    Raises ValueError if `output_dir` was initialized with a different data directory or stage list. The
    input must not change between attempts. Each stage's scratch tables are cleaned up when it ends.
    """
    docs = DOCUMENTS.load(spark, sf_dir)
    output = HadoopPath(spark, output_dir)
    config_path = output / "recipe.json"
    config = {"data_dir": sf_dir.rstrip("/"), "stages": [name for name, _ in STAGES]}
    if not config_path.exists():
        config_path.write_json(config)
    elif (saved_config := config_path.read_json()) != config:
        raise ValueError(f"{output_dir} belongs to another run: {saved_config}")
    for name, stage in STAGES:
        docs = _run_or_load_stage(stage, docs, sf_dir, output / name)
    return docs


def build_stage_report(spark: SparkSession, sf_dir: str, output_dir: str) -> DataFrame:
    """Count `rows`, distinct `documents` and `characters` per `source` for the input and each completed stage."""
    stage_dirs = {name: HadoopPath(spark, output_dir) / name for name, _ in STAGES}
    tables = {"input": DOCUMENTS.load(spark, sf_dir)}
    tables |= {
        name: spark.read.parquet(stage_dir.path)
        for name, stage_dir in stage_dirs.items()
        if stage_dir.is_finished()
    }
    stage_dfs = (
        df.select(
            lit(step).alias("step"),
            lit(name).alias("stage"),
            "source",
            "doc_id",
            "n_chars",
        )
        for step, (name, df) in enumerate(tables.items())
    )
    metrics = {
        "rows": count("*"),
        "documents": count_distinct("doc_id"),
        "characters": F.sum("n_chars"),
    }
    by_source = reduce(DataFrame.union, stage_dfs).groupBy("step", "stage", "source")
    return by_source.agg(*(metric.alias(name) for name, metric in metrics.items()))


def main() -> None:
    """Run the pipeline from the command line and print per-stage totals."""
    parser = ArgumentParser(
        description="Turn raw documents into token ids. A stopped run can be started again."
    )
    parser.add_argument("data_dir", help="folder that holds documents.parquet")
    parser.add_argument("output_dir", help="folder that gets the result of each stage")
    arguments = parser.parse_args()
    spark = build_session("doorstep-corpus")
    run_pipeline(spark, arguments.data_dir, arguments.output_dir)
    report = build_stage_report(spark, arguments.data_dir, arguments.output_dir)
    totals = (F.sum(name).alias(name) for name in ("rows", "documents", "characters"))
    report.groupBy("step", "stage").agg(*totals).orderBy("step").show()


def _run_or_load_stage(
    stage: Stage, docs: DataFrame, sf_dir: str, stage_dir: HadoopPath
) -> DataFrame:
    with scratch_scope():
        stage_dir.write_once(
            lambda target_dir: stage(stage_dir.spark, docs, sf_dir).write.parquet(
                target_dir.path
            )
        )
    return stage_dir.spark.read.parquet(stage_dir.path)


if __name__ == "__main__":
    main()

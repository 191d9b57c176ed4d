"""Queries that apply each corpus operator to a full table in a data directory and return compact per-row results."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    array_remove,
    broadcast,
    col,
    concat,
    crc32,
    length,
    lit,
    sha2,
    size,
    struct,
    transform,
)

from doorstep.llm import bpe
from doorstep.llm.columns import null_to_empty, word_count
from doorstep.llm.credentials import exposed_secret_spans, find_secrets
from doorstep.llm.jaccard import JaccardIndex
from doorstep.llm.language import fit_language_model, identify_languages
from doorstep.llm.likelihood import fit_recurrent_model, score_texts
from doorstep.llm.mixing import Source, mix_sources
from doorstep.llm.mtree import MTreeIndex
from doorstep.llm.pii import find_pii, fit_pii_model
from doorstep.llm.pii_examples import generate_synthetic_examples
from doorstep.llm.semantic import find_embedding_duplicates
from doorstep.llm.sharding import assign_shards
from doorstep.llm.spans import format_spans, sort_spans
from doorstep.llm.vectors import quantize
from doorstep.operators.rows import join_null_safe
from doorstep.sources.scratch import materialize
from doorstep.sources.tables import Table

DOCUMENTS = Table(
    "documents",
    {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
)

VOCABULARY_FILE = "byte_bpe_50k.tiktoken"
SHARDS = 16

# Span kinds counted in the reports, in output order.
SECRET_KINDS = ["assign", "access", "hex"]
PII_KINDS = ["email", "ip", "card", "phone"]


def rotating_weights(sources: Sequence[Source]) -> dict[Source, float]:
    """Assign mixing weights to the sources, cycling through 3, 1 and 2."""
    return dict(zip(sources, cycle((3.0, 1.0, 2.0))))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A third of the documents are held out of training to measure accuracy."""
    docs = DOCUMENTS.load(spark, data_dir).withColumn("held_out", _fold_id(3) == 1)
    model = fit_language_model(docs.filter(~col("held_out")))
    return identify_languages(docs.select("doc_id", "held_out", "text"), model).drop(
        "text"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document contributes to a mix 1.5 times the corpus size, alongside its source's target."""
    doc_sizes = materialize(
        DOCUMENTS.load(spark, data_dir).select(
            "doc_id", "source", word_count("text").alias("size")
        )
    )
    mix = mix_sources(doc_sizes, rotating_weights, col("size"))
    contributions = mix.rows.groupBy("doc_id").agg(
        F.sum("size").alias("taken"), F.min("shard").alias("first_shard")
    )
    return (
        join_null_safe(doc_sizes, broadcast(mix.targets), ["source"])
        .join(contributions, "doc_id", "left")
        .fillna({"taken": 0})
        .select(
            "doc_id", "size", "source_size", "target", "taken", "source", "first_shard"
        )
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded bytes."""
    vocabulary = bpe.Vocabulary.load(VOCABULARY_FILE)
    return bpe.encode(
        DOCUMENTS.load(spark, data_dir).select("doc_id", "text"), vocabulary
    ).select(
        "doc_id",
        size("token_ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2(bpe.decode("token_ids", vocabulary), 256).alias("decoded_sha256"),
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's matches of the three basic secret patterns, plus its exposed secrets.

    Exposure is inferred from ownership, treating each document as a repository and its source as the owner.
    """

    def format_sorted_spans(spans: Column) -> Column:
        kind_order = lit([*SECRET_KINDS, "secret"])
        return format_spans(
            sort_spans(
                spans, lambda span: [span.start, array_position(kind_order, span.kind)]
            )
        )

    secrets = col("secrets")
    basic_spans = transform(
        F.filter(secrets, lambda secret: secret.kind.isin(SECRET_KINDS)),
        lambda secret: struct(
            *(secret[name].alias(name) for name in ("kind", "start", "end"))
        ),
    )
    return find_secrets(DOCUMENTS.load(spark, data_dir)).select(
        "doc_id",
        *_count_spans_by_value(basic_spans, "kind", SECRET_KINDS),
        sha2(format_sorted_spans(basic_spans), 256).alias("base_sha256"),
        format_sorted_spans(concat(basic_spans, exposed_secret_spans(secrets))).alias(
            "spans"
        ),
        *_count_spans_by_value(
            secrets, "status", ["live", "shared", "example", "placeholder"]
        ),
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's log10 probability under unigram and recurrent models. A tenth are held out of training."""
    docs = DOCUMENTS.load(spark, data_dir).select(
        "doc_id", (_fold_id(10) == 0).alias("held_out"), "text"
    )
    model = fit_recurrent_model(docs.filter(~col("held_out")))
    train_tokens = lit(model.lexicon.tokens).cast("bigint").alias("train_tokens")
    scored = score_texts(docs, model)
    return scored.select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII per document: counts and a digest of the spans confirmed by format alone, plus all detected spans."""
    docs = DOCUMENTS.load(spark, data_dir).select("doc_id", "text")
    certain_spans = F.filter("pii", lambda span: span.certain)
    return find_pii(docs, fit_pii_model(generate_synthetic_examples(docs))).select(
        "doc_id",
        *_count_spans_by_value(certain_spans, "kind", PII_KINDS),
        sha2(format_spans(certain_spans), 256).alias("base_sha256"),
        format_spans(col("pii")).alias("spans"),
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's neighbour count at cosine similarity >= 0.95, its duplicate group and a `kept` flag."""
    return find_embedding_duplicates(_read_embeddings(spark, data_dir))


def stratified_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a position in one of 16 shards, balanced by row count and stratified by source."""
    text_bytes = null_to_empty("text").cast("binary")
    doc_stats = DOCUMENTS.load(spark, data_dir).select(
        "doc_id",
        "source",
        (length(text_bytes).cast("bigint") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
    )
    return assign_shards(doc_stats, SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "source",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents, linking pairs whose five-word shingles have Jaccard similarity >= 0.75."""
    return JaccardIndex.build(DOCUMENTS.load(spark, data_dir)).groups()


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five neighbours by inner product for every fiftieth embedding, quantized to steps of 1/256."""
    vectors = _read_embeddings(spark, data_dir).withColumn(
        "embedding", quantize(col("embedding"), 256)
    )
    return MTreeIndex.build(vectors).search(
        vectors.filter(col("vec_id") % 50 == 0), k=5
    )


def _read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the embeddings table, preserving its stored precision."""
    return spark.read.parquet(f"{data_dir}/embeddings.parquet").select(
        "vec_id", "embedding"
    )


def _count_spans_by_value(
    spans: Column, field: str, values: Sequence[str]
) -> list[Column]:
    """Return one `n_<value>` column per value, counting the spans whose `field` equals it."""
    labels = spans[field]
    return [
        (size(labels) - size(array_remove(labels, value)))
        .cast("bigint")
        .alias(f"n_{value}")
        for value in values
    ]


def _fold_id(num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds

"""Convert documents to sets of word shingles, ordered by ascending document frequency.

Most shingles occur in only one document and cannot contribute to an intersection. All shingles are
therefore counted in a single shuffle, packed into seven bytes each, and each set retains only its size
and its shared shingles. Identical sets are deduplicated before counting and comparison.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftright, struct, when, xxhash64

from doorstep.llm.batches import limit_arrow_batch_size, lengths_to_offsets, split_words
from doorstep.llm.skew import most_frequent, salted_join
from doorstep.operators.rows import get_shuffle_partitions
from doorstep.sources.scratch import materialize_lookup, materialize

# Shingles are identified by a hash of this width. About 1 in 700 million pairs of 10,000-shingle sets has a collision.
_HASH_BYTES, _TOKEN_BYTES = 7, 8
_HASH_BITS = 8 * _HASH_BYTES
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# A shingle is common if it occurs in at least this many documents of one batch. Counts for the most common
# are precomputed and sent to every task, so their occurrences need not be shuffled to the same partition.
_MIN_COMMON_BATCH_COUNT = 4
MAX_COMMON_SHINGLES = 2**18

_SHINGLES_PER_TASK = 2_000_000

# One row per input batch and target task: packed values with their run-length encoded document ids.
_SHUFFLE_BLOCK_SCHEMA = "task int, docs array<bigint>, runs array<int>, packed binary"


@dataclass(frozen=True)
class ShingleSets:
    """A corpus represented as shingle sets. Create one with `build_shingle_sets`.

    Attributes:
        documents: One row per `id` with its set `size` and `doc`, the smallest id with an identical, non-empty set.
        shared: Each representative `doc` with the sorted `tokens` of its potentially shared shingles. A token is a
            shingle hash prefixed with its frequency bucket, so tokens sort from rare to common.
    """

    documents: DataFrame
    shared: DataFrame


def build_shingle_sets(df: DataFrame, words: int) -> ShingleSets:
    """Shingle the `text` of each non-null `id`. Duplicate ids keep the text with the smallest hash."""
    limit_arrow_batch_size(df.sparkSession)
    df = df.filter(col("id").isNotNull()).withColumn("version", xxhash64("text"))
    schema = "id bigint, version bigint, digest binary, shingle bigint, size bigint"
    shingle_stats = materialize(
        df.mapInArrow(partial(_compute_shingle_stats, words=words), schema)
    )
    versions = shingle_stats.filter(col("id").isNotNull())
    documents = _with_representatives(versions)

    common = _common_shingles(shingle_stats.filter(col("id").isNull()))
    representatives = documents.filter(col("id") == col("doc"))
    (total_shingles,) = representatives.agg(F.sum("size")).first()
    tasks = max(
        get_shuffle_partitions(df),
        math.ceil((total_shingles or 0) / _SHINGLES_PER_TASK),
    )
    duplicates = versions.select("id", "version").join(
        representatives, ["id", "version"], "left_anti"
    )
    shared_tokens = (
        df.join(materialize_lookup(duplicates), ["id", "version"], "left_anti")
        .mapInArrow(
            partial(_partition_by_shingle, words=words, tasks=tasks, common=common),
            _SHUFFLE_BLOCK_SCHEMA,
        )
        .repartitionById(tasks, "task")
        .mapInArrow(
            partial(_emit_shared_tokens, tasks=tasks, common=common),
            _SHUFFLE_BLOCK_SCHEMA,
        )
        .repartitionById(tasks, "task")
        .mapInArrow(_build_token_sets, "doc bigint, tokens array<bigint>")
    )
    return ShingleSets(documents.drop("version"), shared_tokens)


def token_frequency(token: Column) -> Column:
    """Estimate the number of sets that contain a token from its frequency bucket."""
    return F.pow(2, shiftright(token, _HASH_BITS) / 2)


def _with_representatives(versions: DataFrame) -> DataFrame:
    deduplicated = versions.groupBy("id").agg(
        F.min(struct("version", "digest", "size")).alias("chosen")
    )
    documents = materialize(deduplicated.select("id", "chosen.*"))
    min_ids = documents.groupBy("digest").agg(F.min("id").alias("first"))
    doc = when(col("size") > 0, col("first")).otherwise(col("id"))
    return materialize(
        salted_join(documents, min_ids, "digest", "id").select(
            "id", "version", "size", doc.alias("doc")
        )
    )


def _common_shingles(batch_counts: DataFrame) -> pa.Table:
    counts = batch_counts.groupBy("shingle").agg(F.sum("size").alias("count"))
    return (
        most_frequent(counts, "shingle", MAX_COMMON_SHINGLES).toArrow().combine_chunks()
    )


def _hash_shingles(texts: pa.Array, words: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct shingle hashes. Zero padding completes the single shingle of a short text."""
    encoded_words, lengths = split_words(texts)
    vocabulary = encoded_words.dictionary.cast(pa.binary()).to_numpy(
        zero_copy_only=False
    )
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    offsets = lengths_to_offsets(lengths + words)
    padded = np.zeros(offsets[-1] + words, np.uint64)
    padded[
        np.arange(len(encoded_words))
        + np.repeat(words * np.arange(len(texts)), lengths)
    ] = word_hashes[encoded_words.indices]
    hashes = np.zeros(offsets[-1], np.uint64)
    for position in range(words):
        hashes ^= hashes >> 29
        hashes += padded[position : position + len(hashes)]
        hashes *= _MULTIPLIER
    hashes = (hashes >> 64 - _HASH_BITS).view(np.int64)
    counts = np.maximum(lengths - words + 1, lengths > 0)
    return [
        _run_length_encode(np.sort(hashes[start : start + count]))[0]
        for start, count in zip(offsets, counts)
    ]


def _run_length_encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the value and length of each run of consecutive equal elements."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    (boundaries,) = is_boundary.nonzero()
    return values[boundaries[:-1]], boundaries[1:] - boundaries[:-1]


def _compute_shingle_stats(
    batches: Iterator[pa.RecordBatch], words: int
) -> Iterator[pa.RecordBatch]:
    """Yield a row per document with its set's digest and size, and a null-id row per common shingle with its count."""
    for batch in filter(len, batches):
        shingle_sets = _hash_shingles(batch["text"], words)
        doc_stats = {
            "id": batch["id"],
            "version": batch["version"],
            "digest": [xxhash.xxh3_128_digest(hashes) for hashes in shingle_sets],
            "shingle": pa.nulls(len(shingle_sets), pa.int64()),
            "size": list(map(len, shingle_sets)),
        }
        shingles, counts = _run_length_encode(np.sort(np.concatenate(shingle_sets)))
        common = pa.table({"shingle": shingles, "size": counts}).filter(
            counts >= _MIN_COMMON_BATCH_COUNT
        )
        yield from pa.concat_tables(
            [pa.table(doc_stats), common], promote_options="default"
        ).to_batches()


def _partition_by_shingle(
    batches: Iterator[pa.RecordBatch], words: int, tasks: int, common: pa.Table
) -> Iterator[pa.RecordBatch]:
    """Hash-partition shingles for counting, salting the common ones by document id to avoid skew."""
    for batch in filter(len, batches):
        shingle_sets = _hash_shingles(batch["text"], words)
        hashes = np.concatenate(shingle_sets)
        doc_ids = np.repeat(batch["id"], list(map(len, shingle_sets)))
        is_common = pc.is_in(hashes, common["shingle"]).to_numpy(zero_copy_only=False)
        yield from _pack(
            doc_ids,
            hashes,
            (hashes + is_common * _hash_doc_ids(doc_ids)) % tasks,
            _HASH_BYTES,
        )


def _emit_shared_tokens(
    parcels: Iterator[pa.RecordBatch], tasks: int, common: pa.Table
) -> Iterator[pa.RecordBatch]:
    """Count a task's shingles and emit tokens for those that occur more than once, partitioned by document id."""
    for doc_ids, hashes in _unpack(parcels, _HASH_BYTES):
        shingles, counts = _run_length_encode(np.sort(hashes))
        # `index_in` returns the first match, so common shingles use the same precomputed count in every task.
        shared_shingles = np.concatenate([common["shingle"], shingles[counts > 1]])
        frequency_buckets = (
            2 * np.log2(np.concatenate([common["count"], counts[counts > 1]]))
        ).astype(np.int64)
        indices = pc.index_in(hashes, pa.array(shared_shingles))
        is_shared = indices.is_valid().to_numpy(zero_copy_only=False)
        doc_ids = doc_ids[is_shared]
        tokens = (
            frequency_buckets[indices.drop_null()] << _HASH_BITS | hashes[is_shared]
        )
        yield from _pack(doc_ids, tokens, _hash_doc_ids(doc_ids) % tasks, _TOKEN_BYTES)


def _build_token_sets(parcels: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for doc_ids, tokens in _unpack(parcels, _TOKEN_BYTES):
        order = np.argsort(doc_ids, kind="stable")
        unique_doc_ids, sizes = _run_length_encode(doc_ids[order])
        token_sets = [
            _run_length_encode(np.sort(group))[0]
            for group in np.split(tokens[order], lengths_to_offsets(sizes)[1:-1])
        ]
        yield pa.record_batch({"doc": unique_doc_ids, "tokens": token_sets})


def _pack(
    doc_ids: np.ndarray, values: np.ndarray, task_ids: np.ndarray, byte_width: int
) -> Iterator[pa.RecordBatch]:
    """Pack values into one shuffle block per target task, keeping the low `byte_width` bytes of each value."""
    if not len(task_ids):
        return
    order = np.argsort(
        task_ids.astype(np.min_scalar_type(task_ids.max())), kind="stable"
    )
    unique_task_ids, counts = _run_length_encode(task_ids[order])
    indices_by_task = np.split(order, lengths_to_offsets(counts)[1:-1])
    doc_runs = [_run_length_encode(doc_ids[indices]) for indices in indices_by_task]
    yield pa.record_batch(
        {
            "task": unique_task_ids.astype(np.int32),
            "docs": [ids for ids, _ in doc_runs],
            "runs": [run_lengths.astype(np.int32) for _, run_lengths in doc_runs],
            "packed": [
                _as_bytes(values[indices])[:, :byte_width].tobytes()
                for indices in indices_by_task
            ],
        }
    )


def _unpack(
    parcels: Iterator[pa.RecordBatch], byte_width: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Unpack a task's shuffle blocks into parallel arrays of document ids and values. Empty input yields nothing."""
    if batches := list(parcels):
        table = pa.Table.from_batches(batches)
        doc_ids = np.repeat(
            pc.list_flatten(table["docs"]), pc.list_flatten(table["runs"])
        )
        values = np.zeros(len(doc_ids), np.int64)
        packed = b"".join(table["packed"].to_pylist())
        _as_bytes(values)[:, :byte_width] = np.frombuffer(packed, np.uint8).reshape(
            -1, byte_width
        )
        yield doc_ids, values


def _hash_doc_ids(doc_ids: np.ndarray) -> np.ndarray:
    return (doc_ids.view(np.uint64) * _MULTIPLIER >> 32).view(np.int64)


def _as_bytes(hashes: np.ndarray) -> np.ndarray:
    """Return a view of each hash as a row of eight bytes, least significant first."""
    return hashes.view(np.uint8).reshape(-1, 8)

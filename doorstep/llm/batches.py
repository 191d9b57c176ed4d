"""Helpers for processing Arrow batches of text and vectors on executors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from doorstep.session import apply_default_settings


def limit_arrow_batch_size(spark: SparkSession, megabytes: int = 4) -> None:
    """Limit the size of Arrow batches sent to Python workers, unless the session already configures a limit."""
    apply_default_settings(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": f"{megabytes}m"}
    )


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_list_array(
    values: np.ndarray | pa.Array, lengths: np.ndarray | list[int]
) -> pa.ListArray:
    """Build an Arrow list array by splitting `values` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the flattened, ASCII-lowercased words in order and the word count per text (0 for null)."""
    texts = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
    words = pc.ascii_split_whitespace(pc.if_else(pc.equal(texts, ""), None, texts))
    words, lengths = (
        words.flatten().dictionary_encode(),
        words.value_lengths().fill_null(0),
    )
    # Splitting allocates many times the batch size. Release that memory so idle workers do not retain it.
    pa.default_memory_pool().release_unused()
    return words, lengths.to_numpy().astype(np.int64)


def as_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Stack vectors as matrix rows, zero-padded to `width`. The input must not contain nulls."""
    values = pc.list_flatten(vectors).to_numpy()
    matrix = np.zeros((len(vectors), width), values.dtype)
    matrix[np.arange(width) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        values
    )
    return matrix

"""Byte-level BPE encoding and decoding, with overlapping chunks for encoding long texts.

A regex pre-tokenizes text into pieces, which are encoded independently. Long texts are first split
into overlapping chunks that are pre-tokenized in parallel. A chunk starts at an arbitrary character,
so its first piece boundaries may be wrong. Pre-tokenization is stateless, however, so once a chunk
shares a boundary with the previous chunk, the boundaries after it are correct. Chunks are merged at
that point and the pieces are then encoded, giving the same token ids as encoding without chunking.
"""

from __future__ import annotations

import base64
import os
import sys
from array import array
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    collect_set,
    explode,
    left,
    length,
    lit,
    md5,
    posexplode_outer,
    sort_array,
    struct,
    when,
)

from doorstep.llm.batches import limit_arrow_batch_size, to_list_array
from doorstep.llm.columns import pack_row, null_to_empty
from doorstep.operators.rows import get_shuffle_partitions

# GPT-2-style pre-tokenization pattern, used by the public byte-level vocabularies of about 50,000 tokens.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Truncating a text can change this many trailing pieces, e.g. "'ll" becomes "'" and "l".
_UNSTABLE_BOUNDARY_PIECES = 2

_MAX_CACHED_PIECES = 400_000
_MAX_CACHED_PIECE_LENGTH = 64


@dataclass(frozen=True)
class Vocabulary:
    """A mapping from token bytes to ids (merge ranks), and a split pattern whose matches must cover any text."""

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN

    @classmethod
    def load(
        cls, filename: str, directory: str | None = None, pattern: str = SPLIT_PATTERN
    ) -> Vocabulary:
        """Load base64-encoded tokens and their ranks from a file in `directory` (default: $TOKENIZER_DIR)."""
        lines = (
            Path(directory or os.environ["TOKENIZER_DIR"], filename)
            .read_bytes()
            .splitlines()
        )
        return cls(
            {
                base64.b64decode(token): int(rank)
                for token, rank in map(bytes.split, lines)
            },
            pattern,
        )

    def splitter(self) -> regex.Pattern:
        """Compile the split pattern, restricting its Unicode classes to match tiktoken's."""
        return regex.compile(
            regex.sub(
                r"\\p\{\w+\}",
                lambda match: _restrict_unicode_class(match[0]),
                self.pattern,
            ),
            regex.V1,
        )


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    *,
    chunk_chars: int = 32_768,
    overlap_chars: int = 256,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Replace the text column with `token_ids`, without truncation. Special tokens are treated as ordinary text.

    Null or empty text produces an empty array. Texts that fit in one chunk are encoded without a
    shuffle; only longer ones are shuffled. Each input row produces one output row, even with null
    or duplicate document ids. An existing `token_ids` column is overwritten.
    """
    if chunk_chars < 1 or overlap_chars < 0:
        raise ValueError(
            "Chunks need at least one character, and their overlap cannot be negative."
        )
    limit_arrow_batch_size(docs.sparkSession)
    splitter = vocabulary.splitter()
    ranks = vocabulary.ranks

    @arrow_udf("array<int>")
    def encode_single_chunk(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _PieceEncoder(ranks)
        for texts in batches:
            yield encoder.encode(map(splitter.findall, texts.to_pylist()))

    @arrow_udf("array<string>")
    def split_into_chunks(texts: pa.Array) -> pa.Array:
        width = chunk_chars + overlap_chars
        return pa.array(
            [
                [text[i : i + width] for i in range(0, len(text), chunk_chars)]
                for text in texts.tolist()
            ]
        )

    @arrow_udf("array<int>")
    def get_piece_lengths(chunks: pa.Array) -> pa.Array:
        stable_pieces = (
            splitter.findall(chunk)[:-_UNSTABLE_BOUNDARY_PIECES]
            for chunk in chunks.to_pylist()
        )
        return pa.array(
            [list(map(len, pieces)) for pieces in stable_pieces], pa.list_(pa.int32())
        )

    @arrow_udf("array<int>")
    def encode_multi_chunk(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _PieceEncoder(ranks)
        for texts in batches:
            parts = (
                (
                    text.values.field("body").tolist(),
                    text.values.field("lengths").tolist(),
                )
                for text in texts
            )
            yield encoder.encode(
                merge_chunk_pieces(bodies, lengths, splitter)
                for bodies, lengths in parts
            )

    packed_df = docs.select(
        pack_row(docs, [text_column, "token_ids"]),
        col(id_column).alias("id"),
        null_to_empty(text_column).alias("text"),
    )
    fits_one_chunk = length("text") <= chunk_chars
    single_chunk_df = packed_df.filter(fits_one_chunk).select(
        "row", encode_single_chunk("text").alias("token_ids")
    )
    chunk_struct = struct(
        "chunk_no",
        left("chunk", lit(chunk_chars)).alias("body"),
        get_piece_lengths("chunk").alias("lengths"),
    )
    multi_chunk_df = (
        packed_df.filter(~fits_one_chunk)
        .withColumn("digest", md5("text"))
        .select(
            "row",
            "id",
            "digest",
            posexplode_outer(split_into_chunks("text")).alias("chunk_no", "chunk"),
        )
        .withColumn("row", when(col("chunk_no") == 0, col("row")))
        .repartition(get_shuffle_partitions(docs), "id", "digest", "chunk_no")
        .select("row", "id", "digest", chunk_struct.alias("chunk"))
        .groupBy("id", "digest")
        .agg(
            collect_list("row").alias("rows"),
            sort_array(collect_set("chunk")).alias("chunks"),
        )
        .select("rows", encode_multi_chunk("chunks").alias("token_ids"))
        .select(explode("rows").alias("row"), "token_ids")
    )
    return single_chunk_df.union(multi_chunk_df).select("row.*", "token_ids")


def decode(token_ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode token ids to their concatenated bytes. A partial sequence may not be valid UTF-8.

    Returns null if the array is null or contains a null or unknown id.
    """
    ids = pa.array(vocabulary.ranks.values(), pa.int32())
    tokens = pa.array(list(vocabulary.ranks), pa.binary())

    @arrow_udf("binary")
    def decode_batch(batch: pa.Array) -> pa.Array:
        parts = to_list_array(
            tokens.take(pc.index_in(batch.flatten(), ids)),
            batch.value_lengths().fill_null(0).to_numpy(),
        )
        return pc.if_else(batch.is_valid(), pc.binary_join(parts, b""), None)

    return decode_batch(token_ids)


def merge_chunk_pieces(
    bodies: Sequence[str],
    piece_lengths: Sequence[Sequence[int]],
    splitter: regex.Pattern,
) -> list[str]:
    """Reconstruct a text's pieces from its non-overlapping chunk bodies and per-chunk piece lengths.

    If adjacent chunks share no boundary, e.g. when a piece is longer than the overlap, splitting
    resumes from the last confirmed boundary until it reaches a boundary of a later chunk.
    """
    text, boundaries = "".join(bodies), [0]
    for start, lengths in zip(accumulate(map(len, bodies), initial=0), piece_lengths):
        candidates = list(accumulate(lengths, initial=start))
        candidate_set = set(candidates)
        while boundaries[-1] < candidates[-1] and boundaries[-1] not in candidate_set:
            boundaries.append(splitter.match(text, boundaries[-1]).end())
        if boundaries[-1] in candidate_set:
            boundaries += candidates[candidates.index(boundaries[-1]) + 1 :]
    return [text[start:end] for start, end in pairwise(boundaries)] + splitter.findall(
        text, boundaries[-1]
    )


@cache
def _restrict_unicode_class(unicode_class: str) -> str:
    """Restrict a Unicode class to the characters tiktoken also matches, as `regex` may have newer Unicode tables."""
    members = "".join(
        regex.findall(unicode_class, "".join(map(chr, range(sys.maxunicode + 1))))
    )
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    probe = tiktoken.Encoding(
        "probe", pat_str=unicode_class, mergeable_ranks=byte_ranks, special_tokens={}
    )
    excluded = np.array(
        sorted(
            map(ord, set(members) - set(probe.decode(probe.encode_ordinary(members))))
        )
    )
    if not len(excluded):
        return unicode_class
    runs = np.split(excluded, np.flatnonzero(np.diff(excluded) > 1) + 1)
    bounding_range, *ranges = (
        rf"\U{run[0]:08x}-\U{run[-1]:08x}" for run in [excluded, *runs]
    )
    # Check the bounding range first so that Latin text skips the individual range checks.
    return f"[{unicode_class}--[[{bounding_range}]&&[{''.join(ranges)}]]]"


class _PieceEncoder(dict):
    """Bounded per-task cache mapping pieces to packed token ids. A cache miss runs the BPE merges."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        super().__init__()
        piece_encoding = tiktoken.Encoding(
            "pieces", pat_str=r"(?s).+", mergeable_ranks=ranks, special_tokens={}
        )
        self._merge = piece_encoding.encode_ordinary

    def __missing__(self, piece: str) -> bytes:
        packed = array("i", self._merge(piece)).tobytes()
        if len(self) >= _MAX_CACHED_PIECES:
            self.clear()
        if len(piece) <= _MAX_CACHED_PIECE_LENGTH:
            self[piece] = packed
        return packed

    def encode(self, texts: Iterable[list[str]]) -> pa.ListArray:
        """Encode pre-tokenized texts, each a list of pieces, into token ids."""
        packed = [b"".join(map(self.__getitem__, pieces)) for pieces in texts]
        ids = np.frombuffer(b"".join(packed), np.int32)
        return to_list_array(ids, [len(buffer) // ids.itemsize for buffer in packed])

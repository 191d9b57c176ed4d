"""Tests that chunked BPE encoding matches unchunked encoding and decodes to the original bytes."""

from hashlib import sha256
from random import Random

import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from doorstep.llm.bpe import Vocabulary, decode, encode, merge_chunk_pieces
from doorstep.llm.queries import VOCABULARY_FILE, token_round_trip
from doorstep.sources.tables import create_small_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    preserves_conflicting_columns,
    random_text,
    collect_records,
    make_documents_df,
    with_conflicting_columns,
    write_texts,
)

FRAGMENTS = [
    "'",
    "s",
    "l",
    "ll",
    "re",
    " ",
    "  ",
    "\n",
    "\u00a0",
    "a",
    "é",
    "1",
    "22",
    "!",
    "\U0001f69a",
    "\u0558",
]


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load(VOCABULARY_FILE)


@pytest.fixture(scope="module")
def in_one_go(vocabulary):
    reference_encoder = tiktoken.Encoding(
        "whole",
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
    return lambda text: reference_encoder.encode_ordinary(text or "")


@pytest.mark.parametrize("groups_digits", [False, True])
@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join),
    st.integers(1, 12),
    st.integers(0, 8),
)
def test_merged_pieces_match_unchunked_split_for_any_chunk_boundary(
    vocabulary, groups_digits, text, chunk_size, overlap
):
    # Once misaligned, three-digit groups never resynchronize within a run of digits.
    splitter = regex.compile(r"\d{1,3}|\D+") if groups_digits else vocabulary.splitter()
    chunks = [
        text[start : start + chunk_size + overlap]
        for start in range(0, len(text), chunk_size)
    ]
    piece_lengths = [
        [len(piece) for piece in splitter.findall(chunk)[:-2]] for chunk in chunks
    ]
    assert merge_chunk_pieces(
        [chunk[:chunk_size] for chunk in chunks], piece_lengths, splitter
    ) == splitter.findall(text)


def test_small_chunks_match_unchunked_token_ids(spark, vocabulary, in_one_go):
    rng = Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(120))) for _ in range(150)]
    texts += [90 * "a" + " b", 90 * " " + "b", "<|endoftext|>", *EDGE_CASE_TEXTS]
    actual = collect_records(
        encode(
            make_documents_df(spark, texts), vocabulary, chunk_chars=16, overlap_chars=6
        ),
        "doc_id",
    )
    assert [row["token_ids"] for row in actual] == [in_one_go(text) for text in texts]


def test_round_trip_report_hashes_match_token_ids_and_original_bytes(
    spark, in_one_go, tmp_path
):
    multi_plane_text = "a".join(
        chr(code_point)
        for code_point in range(0, 0x40000, 13)
        if not 0xD800 <= code_point < 0xE000
    )
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(Random(1), 60_000),
        100_000 * "z",
        multi_plane_text,
    ]
    actual = collect_records(
        token_round_trip(spark, write_texts(tmp_path, texts)), "doc_id"
    )
    for row, text in zip(actual, texts, strict=True):
        expected_ids = in_one_go(text)
        assert row["n_tokens"] == len(expected_ids)
        assert (
            row["ids_sha256"]
            == sha256(" ".join(map(str, expected_ids)).encode()).hexdigest()
        )
        assert row["decoded_sha256"] == sha256((text or "").encode()).hexdigest()


def test_encode_preserves_rows_and_columns_with_duplicate_or_null_ids(
    spark, vocabulary, in_one_go
):
    texts = [
        "one text of several chunks",
        "one text of several chunks",
        "another long one",
        "no id at all",
        "a",
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, texts, ids=[1, 1, 1, None, 2]), "token_ids"
    )
    actual = collect_records(encode(docs, vocabulary, chunk_chars=5, overlap_chars=3))
    assert sorted(row["token_ids"] for row in actual) == sorted(map(in_one_go, texts))
    assert preserves_conflicting_columns(actual)
    assert encode(docs.limit(0), vocabulary).collect() == []


def test_decode_preserves_partial_utf8_and_returns_null_for_unknown_ids(
    spark, vocabulary
):
    lead_byte_id = vocabulary.ranks[b"\xc3"]
    df = create_small_df(
        spark,
        list(enumerate([[lead_byte_id], [], None, [1, None], [1, 10**6]])),
        "n int, ids array<int>",
    )
    actual = collect_records(df.withColumn("decoded", decode("ids", vocabulary)), "n")
    assert [row["decoded"] for row in actual] == [b"\xc3", b"", None, None, None]

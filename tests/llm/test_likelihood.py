"""Tests for the recurrent language model: numerical correctness, token counts and training quality."""

import math
from collections import Counter
from dataclasses import replace
from itertools import product
from random import Random
from zlib import crc32

import numpy as np
import pytest

from doorstep.llm import gru
from doorstep.llm.gru import END_SYMBOL, Network, GruConfig
from doorstep.llm.likelihood import fit_recurrent_model, score_texts
from doorstep.llm.queries import document_likelihoods
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    preserves_conflicting_columns,
    random_text,
    collect_records,
    make_documents_df,
    with_conflicting_columns,
    write_texts,
)

TINY_RNN_CONFIG = GruConfig(embedding=3, hidden=4, classes=3, window=12, lanes=1)
TOKEN_PROBABILITIES = np.array([0.4, 0.25, 0.15, 0.1, 0.05, 0.03, 0.02])


@pytest.fixture(scope="module")
def weights():
    return np.random.default_rng(0).normal(
        0, 0.7, len(Network(TOKEN_PROBABILITIES, TINY_RNN_CONFIG).first_weights())
    )


def reference_tokenize(text):
    return [*(text or "").encode().lower().split(), None]


def expected_unigram_stats(text, counts):
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    score = sum(
        math.log10((counts[token] + 0.1) / smoothed_total)
        for token in reference_tokenize(text)
    )
    return (
        len(reference_tokenize(text)),
        sum(token in counts for token in reference_tokenize(text)),
        pytest.approx(score),
    )


def test_backpropagation_matches_finite_differences(weights):
    network = Network(TOKEN_PROBABILITIES, TINY_RNN_CONFIG)
    token_ids = np.array([3, 1, 6, 2, END_SYMBOL, 5, 5, 4, 1, END_SYMBOL])
    lengths = np.array([5, 5])

    def compute_loss(perturbed_weights):
        return -network.log_likelihoods(
            perturbed_weights, token_ids, lengths
        ).sum() / len(token_ids)

    (gradient,) = network.window_gradients(weights, token_ids)
    perturbations = 1e-6 * np.eye(len(weights))
    assert gradient == pytest.approx(
        [
            (compute_loss(weights + delta) - compute_loss(weights - delta)) / 2e-6
            for delta in perturbations
        ],
        abs=1e-7,
    )


def test_hidden_state_persists_across_windows_and_resets_between_documents(
    weights, monkeypatch
):
    rng = np.random.default_rng(1)
    documents = [
        np.append(rng.integers(1, 7, length), END_SYMBOL)
        for length in (0, 3, 200, 41, 41)
    ]
    network = Network(TOKEN_PROBABILITIES, replace(TINY_RNN_CONFIG, lanes=3))
    unbatched_scores = [
        network.log_likelihoods(weights, token_ids, np.array([len(token_ids)]))[0]
        for token_ids in documents
    ]
    monkeypatch.setattr(gru, "_SCORED_AT_ONCE", 6)
    batched_scores = network.log_likelihoods(
        weights, np.concatenate(documents), np.array(list(map(len, documents)))
    )
    assert batched_scores == pytest.approx(unbatched_scores)


def test_sequence_probabilities_sum_to_one():
    network = Network(np.array([0.9, 0.04, 0.03, 0.02, 0.01]), TINY_RNN_CONFIG)
    weights = network.first_weights() + np.random.default_rng(2).normal(
        0, 0.2, len(network.first_weights())
    )
    sequences = [
        [*token_ids, END_SYMBOL]
        for length in range(7)
        for token_ids in product(range(1, 5), repeat=length)
    ]
    batched_network = Network(network.shares, replace(TINY_RNN_CONFIG, lanes=512))
    probabilities = np.exp(
        batched_network.log_likelihoods(
            weights, np.concatenate(sequences), np.array(list(map(len, sequences)))
        )
    )
    assert probabilities.sum() == pytest.approx(1, abs=1e-4)


def test_model_uses_context_beyond_previous_token(spark):
    rng = Random(0)
    train_texts = [
        " ".join(rng.choices(["red and ripe", "green and sour"], k=10))
        for _ in range(1500)
    ]
    model = fit_recurrent_model(
        make_documents_df(spark, train_texts).coalesce(3), GruConfig(lanes=4)
    )
    eval_texts = ["red and ripe green and sour", "red and sour green and ripe"]
    correct, swapped = collect_records(
        score_texts(make_documents_df(spark, eval_texts), model), "doc_id"
    )
    assert correct["base_score"] == pytest.approx(swapped["base_score"])
    assert correct["score"] > max(correct["base_score"], swapped["score"]) + 2


def test_words_beyond_vocabulary_limit_are_counted_exactly(spark):
    rng = Random(1)
    train_texts = [
        *(random_text(rng, 30, "abC") for _ in range(60)),
        *EDGE_CASE_TEXTS,
        90 * "w",
        90 * "w",
    ]
    eval_texts = [
        *train_texts,
        train_texts[0],
        "unseen words",
        random_text(rng, 8_000, "abc"),
    ]
    model = fit_recurrent_model(
        make_documents_df(spark, train_texts),
        named_words=5,
        listed_words=20,
        average_after=(),
    )
    docs = with_conflicting_columns(
        make_documents_df(spark, eval_texts, ids=[None, *len(eval_texts) * [7]]),
        "score",
        "row_no",
    )
    actual = collect_records(score_texts(docs.withColumn("original", docs.text), model))
    counts = Counter(
        token for text in train_texts for token in reference_tokenize(text)
    )
    assert len(actual) == len(eval_texts) and preserves_conflicting_columns(actual)
    for row in actual:
        assert (
            row["n_tokens"],
            row["n_known"],
            row["base_score"],
        ) == expected_unigram_stats(row["original"], counts)
        assert -math.inf < row["score"] < 0


def test_model_beats_unigram_baseline_on_held_out_documents(spark, medium_dir):
    actual = collect_records(document_likelihoods(spark, medium_dir), "doc_id")
    texts = [
        row["text"]
        for row in collect_records(
            spark.read.parquet(f"{medium_dir}/documents.parquet"), "doc_id"
        )
    ]
    assert all(
        row["held_out"] == (crc32(str(row["doc_id"]).encode()) % 10 == 0)
        for row in actual
    )
    counts = Counter(
        token
        for row, text in zip(actual, texts)
        if not row["held_out"]
        for token in reference_tokenize(text)
    )
    held_out = [
        (row, text) for row, text in zip(actual, texts, strict=True) if row["held_out"]
    ]
    for row, text in held_out:
        assert (
            row["n_tokens"],
            row["n_known"],
            row["base_score"],
        ) == expected_unigram_stats(text, counts)
        assert row["train_tokens"] == counts.total()
    assert sum(row["score"] > row["base_score"] for row, _ in held_out) > 0.8 * len(
        held_out
    )


def test_empty_table_yields_no_rows_and_no_known_tokens(spark, tmp_path):
    assert document_likelihoods(spark, write_texts(tmp_path, [])).collect() == []
    model = fit_recurrent_model(make_documents_df(spark, []), average_after=())
    (row,) = collect_records(
        score_texts(make_documents_df(spark, ["two words"]), model)
    )
    assert (row["n_tokens"], row["n_known"], row["base_score"]) == (3, 0, 0)
    assert row["score"] == pytest.approx(0, abs=1e-6)

"""Tests for language identification on synthetic languages and held-out documents."""

from itertools import combinations
from random import Random
from zlib import crc32

import numpy as np
import pandas as pd
import pytest

from doorstep.llm.language import (
    LanguageModel,
    fit_language_model,
    identify_languages,
    make_codewords,
)
from doorstep.llm.queries import document_languages
from doorstep.sources.tables import create_small_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    preserves_conflicting_columns,
    random_text,
    collect_records,
    make_documents_df,
    with_conflicting_columns,
    write_documents,
)

ALPHABETS = {
    "aa": "aeklmn",
    "bb": "aeprst",
    "cc": "oulmrs",
    "dd": "iuktpn",
    "ee": "äöüßch",
    "ff": "абвгде",
    "gg": "日本語文字",
}
LABELLED_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(0)
    rows = [
        (random_text(rng, 40, alphabet), lang)
        for lang, alphabet in ALPHABETS.items()
        for _ in range(30)
    ]
    rows += [(random_text(rng, 40, ALPHABETS["aa"]), "aa") for _ in range(300)]
    rows += [(None, "void"), ("123", "void"), ("unlabelled", None), rows[0], rows[0]]
    return fit_language_model(
        with_conflicting_columns(
            create_small_df(spark, rows, LABELLED_SCHEMA), "label"
        ),
        calibration_texts=25,
    )


def test_identifies_languages_of_held_out_documents(spark, medium_dir):
    predictions = (
        document_languages(spark, medium_dir)
        .toPandas()
        .merge(pd.read_parquet(f"{medium_dir}/documents.parquet"))
    )
    assert list(predictions.held_out) == [
        crc32(str(doc_id).encode()) % 3 == 1 for doc_id in predictions.doc_id
    ]
    assert (predictions.lang == predictions.lang_pred)[
        predictions.held_out
    ].mean() > 0.98
    assert predictions.score.between(0, 1).all() and predictions.ambiguous.mean() < 0.01


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    rows = [
        ("some words", "hidden" if crc32(str(doc_id).encode()) % 3 == 1 else "en", None)
        for doc_id in range(20)
    ]
    assert {
        row.lang_pred
        for row in document_languages(spark, write_documents(tmp_path, rows)).collect()
    } == {"en"}


def test_identifies_all_languages_despite_class_imbalance(spark, model):
    rng = Random(1)
    texts = [random_text(rng, 8, alphabet).upper() for alphabet in ALPHABETS.values()]
    predictions = collect_records(
        identify_languages(make_documents_df(spark, texts), model), "doc_id"
    )
    assert (
        model.languages == [row["lang_pred"] for row in predictions] == list(ALPHABETS)
    )
    assert not any(row["ambiguous"] for row in predictions)


def test_long_text_is_classified_without_truncation(spark, model):
    rng = Random(2)
    text = f"{random_text(rng, 30_000, ALPHABETS['bb'])} {random_text(rng, 200_000, ALPHABETS['dd'])}"
    predictions = collect_records(
        identify_languages(
            make_documents_df(spark, ["kale", text, "где"]).coalesce(1), model
        ),
        "doc_id",
    )
    assert [row["lang_pred"] for row in predictions] == ["aa", "dd", "ff"]


def test_classifies_edge_case_rows_and_preserves_other_columns(spark, model):
    docs = with_conflicting_columns(
        make_documents_df(spark, EDGE_CASE_TEXTS, ids=[1, 1, 2, 3, 4, 5, None]),
        "SCORE",
        "lang_pred",
    )
    predictions = collect_records(identify_languages(docs, model), "doc_id")
    assert [row["lang_pred"] == "und" for row in predictions] == [
        True,
        True,
        True,
        False,
        True,
        False,
        False,
    ]
    assert all(
        (row["score"], row["ambiguous"]) == (0, True)
        for row in predictions
        if row["lang_pred"] == "und"
    )
    assert preserves_conflicting_columns(predictions) and "SCORE" not in predictions[0]


def test_indistinguishable_languages_are_flagged_ambiguous(spark):
    train_df = create_small_df(
        spark, 9 * [("the same words", "b"), ("the same words", "a")], LABELLED_SCHEMA
    )
    (prediction,) = collect_records(
        identify_languages(train_df.limit(1), fit_language_model(train_df))
    )
    assert (prediction["lang_pred"], prediction["score"], prediction["ambiguous"]) == (
        "a",
        pytest.approx(0.5),
        True,
    )


def test_empty_training_set_predicts_undetermined(spark, model):
    empty_df = create_small_df(spark, [], LABELLED_SCHEMA)
    (prediction,) = collect_records(
        identify_languages(
            make_documents_df(spark, ["words"]), fit_language_model(empty_df)
        )
    )
    assert (prediction["lang_pred"], prediction["score"], prediction["ambiguous"]) == (
        "und",
        0,
        True,
    )
    assert identify_languages(empty_df, model).collect() == []


@pytest.mark.parametrize("languages", [4, 5, 12, 100])
def test_decode_corrects_bit_errors(languages):
    codewords = make_codewords(languages)
    correctable_bits = (
        min((left != right).sum() for left, right in combinations(codewords, 2)) - 1
    ) // 2
    model = LanguageModel(
        [],
        codewords,
        np.empty(0),
        np.empty(0),
        np.full(codewords.shape, 1 / codewords.shape[1]),
    )
    logits = 4.0 * codewords
    logits[:, :correctable_bits] *= -1
    assert correctable_bits >= 1
    assert list(model.decode(logits).argmax(axis=1)) == list(range(languages))


def test_decode_downweights_unreliable_bits():
    codewords = np.array([[1, 1], [-1, -1]])
    logits = np.array([[2.0, -3.0]])
    for reliability, expected_class in (([0.5, 0.5], 1), ([0.9, 0.1], 0)):
        model = LanguageModel(
            [], codewords, np.empty(0), np.empty(0), np.array(2 * [reliability])
        )
        assert model.decode(logits).argmax() == expected_class

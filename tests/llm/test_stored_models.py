"""Tests that models give the same results after a save/load round trip. The phone number is fictitious."""

from random import Random

import pytest

from doorstep.llm import stored_models
from doorstep.llm.language import fit_language_model, identify_languages
from doorstep.llm.likelihood import fit_recurrent_model, score_texts
from doorstep.llm.pii import PiiModel, redact_pii
from doorstep.sources.tables import create_small_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    random_text,
    collect_records,
    make_documents_df,
)

LABELLED_TEXTS = [
    (random_text(Random(seed), 30, letters), letters)
    for seed in range(10)
    for letters in ("abc", "äöü", "xyz")
]
TEXTS = [*(text for text, _ in LABELLED_TEXTS), *EDGE_CASE_TEXTS]
ANY_PHONE_MODEL = PiiModel("0.9D", {"local_phone": 0.5})


@pytest.mark.parametrize(
    "labelled", [LABELLED_TEXTS, []], ids=["three languages", "none"]
)
def test_language_model_round_trip_preserves_predictions(spark, tmp_path, labelled):
    path = str(tmp_path / "model")
    docs = make_documents_df(spark, TEXTS).coalesce(1)
    model = fit_language_model(
        create_small_df(spark, labelled, "text string, lang string").coalesce(1)
    )
    stored_models.save_language_model(spark, model, path)
    loaded = stored_models.load_language_model(spark, path)
    assert collect_records(identify_languages(docs, loaded)) == collect_records(
        identify_languages(docs, model)
    )


def test_recurrent_model_round_trip_preserves_scores_including_unlisted_words(
    spark, tmp_path
):
    path = str(tmp_path / "model")
    docs = make_documents_df(spark, TEXTS).coalesce(1)
    model = fit_recurrent_model(docs, named_words=5, listed_words=20, average_after=())
    stored_models.save_recurrent_model(spark, model, path)
    loaded = stored_models.load_recurrent_model(spark, path)
    assert all(path in file for file in loaded.word_counts.inputFiles())
    assert collect_records(score_texts(docs, loaded), "doc_id") == collect_records(
        score_texts(docs, model), "doc_id"
    )


def test_pii_model_round_trip_preserves_redaction(spark, tmp_path):
    stored_models.save_pii_model(spark, ANY_PHONE_MODEL, str(tmp_path / "model"))
    loaded = stored_models.load_pii_model(spark, str(tmp_path / "model"))
    assert loaded == ANY_PHONE_MODEL
    assert (
        redact_pii(make_documents_df(spark, ["call 7025550143"]), loaded).first().text
        == "call [LOCAL_PHONE]"
    )


def test_rejects_existing_directory_incomplete_model_and_wrong_model_type(
    spark, tmp_path
):
    stored_models.save_pii_model(spark, ANY_PHONE_MODEL, str(tmp_path / "model"))
    with pytest.raises(FileExistsError):
        stored_models.save_pii_model(spark, ANY_PHONE_MODEL, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        stored_models.load_pii_model(spark, str(tmp_path))
    with pytest.raises(ValueError, match="not a language model"):
        stored_models.load_language_model(spark, str(tmp_path / "model"))

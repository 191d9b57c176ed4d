"""Per-stage and end-to-end tests for the corpus pipeline. The credential in this file is fake."""

from collections import Counter
from random import Random

import pytest

import corpus_pipeline
from doorstep.llm.bpe import Vocabulary, decode
from doorstep.llm.queries import DOCUMENTS, VOCABULARY_FILE
from doorstep.sources.scratch import materialize
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    random_text,
    collect_records,
    with_conflicting_columns,
    write_documents,
)

ALPHABETS = {"aa": "aeklmn", "bb": "oupsrt"}
CLEAN_DOC_COUNT = 60
COPY, NEAR_COPY, LEAKY, UNLABELLED, LONG, FIRST_BLANK = range(
    CLEAN_DOC_COUNT, CLEAN_DOC_COUNT + 6
)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    rng = Random(0)
    languages = rng.choices(list(ALPHABETS), k=CLEAN_DOC_COUNT)
    rows = [
        (random_text(rng, 80, ALPHABETS[lang]), lang, rng.choice(["x", "y", None]))
        for lang in languages
    ]
    rows += [rows[0], (f"{rows[1][0]} more", *rows[1][1:])]
    rows += [
        (f"{random_text(rng, 80, 'aeklmn')} token=k8s7d6f5g4", "aa", "x"),
        (random_text(rng, 80, "oupsrt"), None, "x"),
    ]
    rows += [
        (random_text(rng, 9_000, "oupsrt"), "bb", "y"),
        (None, "aa", "x"),
        ("", None, None),
        ("12 34", "bb", "y"),
    ]
    return write_documents(tmp_path_factory.mktemp("corpus"), rows)


@pytest.fixture(scope="module")
def stages(spark, folder):
    docs = DOCUMENTS.load(spark, folder)
    stage_outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(
            stage(
                spark,
                with_conflicting_columns(docs, "score", "shard", "token_ids"),
                folder,
            )
        )
        stage_outputs[name] = docs
    return stage_outputs


def collect_doc_ids(docs):
    return [row["doc_id"] for row in collect_records(docs, "doc_id")]


def test_intermediate_stages_preserve_documents_schema(stages):
    *intermediate_outputs, _ = stages.values()
    assert all(dict(docs.dtypes) == DOCUMENTS.columns for docs in intermediate_outputs)


def test_language_id_drops_undetermined_texts_and_fills_missing_labels(stages):
    assert collect_doc_ids(stages["language_id"]) == list(range(FIRST_BLANK))
    assert collect_records(stages["language_id"], "doc_id")[UNLABELLED]["lang"] == "bb"


def test_removes_exact_and_near_duplicates(stages):
    assert collect_doc_ids(stages["near_duplicates"]) == [
        doc_id for doc_id in range(FIRST_BLANK) if doc_id not in (COPY, NEAR_COPY)
    ]


def test_secrets_stage_redacts_only_the_credential(stages):
    (redacted_row,) = collect_records(
        stages["secrets"].exceptAll(stages["near_duplicates"])
    )
    assert collect_doc_ids(stages["secrets"]) == collect_doc_ids(
        stages["near_duplicates"]
    )
    assert (redacted_row["doc_id"], redacted_row["n_chars"]) == (
        LEAKY,
        len(redacted_row["text"]),
    )
    assert redacted_row["text"].endswith(" token=[SECRET]")


def test_highest_weighted_source_is_sampled_twice(stages):
    sample_counts = Counter(collect_doc_ids(stages["mixing"]))
    assert (
        {
            sample_counts[doc_id]
            for doc_id in collect_doc_ids(stages["secrets"].filter("source = 'x'"))
        }
        == {2}
        == {max(sample_counts.values())}
    )


def test_token_ids_decode_to_mixed_texts(stages):
    decoded_col = (
        decode("token_ids", Vocabulary.load(VOCABULARY_FILE))
        .cast("string")
        .alias("text")
    )
    expected = collect_records(stages["mixing"].select("doc_id", "text"), "doc_id")
    assert (
        collect_records(stages["byte_bpe"].select("doc_id", decoded_col), "doc_id")
        == expected
    )


def test_end_to_end_run_matches_stage_by_stage_output(spark, folder, stages):
    assert collect_records(
        corpus_pipeline.run(spark, folder), "doc_id"
    ) == collect_records(stages["byte_bpe"], "doc_id")


def test_pipeline_resumes_from_failed_stage(spark, folder, tmp_path, monkeypatch):
    stage_calls = []
    output_dir = str(tmp_path / "output")

    def make_filter_stage(condition):
        def stage(spark, docs, sf_dir):
            stage_calls.append(condition)
            return docs.filter(condition)

        return stage

    first_filter = "doc_id < 10"
    failing_filter = "assert_true(doc_id < 5) IS NULL"
    fixed_filter = "doc_id < 5"
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [
            ("ten", make_filter_stage(first_filter)),
            ("five", make_filter_stage(failing_filter)),
        ],
    )
    with pytest.raises(Exception, match="is not true"):
        corpus_pipeline.run_pipeline(spark, folder, output_dir)
    assert {
        row["stage"]
        for row in collect_records(
            corpus_pipeline.build_stage_report(spark, folder, output_dir)
        )
    } == {"input", "ten"}

    corpus_pipeline.STAGES[1] = ("five", make_filter_stage(fixed_filter))
    assert collect_doc_ids(
        corpus_pipeline.run_pipeline(spark, folder, output_dir)
    ) == list(range(5))
    assert stage_calls == [first_filter, failing_filter, fixed_filter]
    totals = (
        corpus_pipeline.build_stage_report(spark, folder, output_dir)
        .groupBy("stage")
        .sum("documents")
    )
    assert dict(totals.collect()) == {"input": FIRST_BLANK + 3, "ten": 10, "five": 5}
    with pytest.raises(ValueError, match="another run"):
        corpus_pipeline.run_pipeline(spark, write_documents(tmp_path, []), output_dir)


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_documents(tmp_path, [])).collect() == []


@pytest.mark.parametrize(
    ("name", "rows"),
    [
        ("language_id", 6),
        ("near_duplicates", 15),
        ("secrets", 15),
        ("byte_bpe", 15),
        ("mixing", None),
    ],
)
def test_each_stage_handles_nulls_and_duplicate_rows(spark, tmp_path, name, rows):
    docs = DOCUMENTS.load(
        spark,
        write_documents(tmp_path, [(text, "aa", None) for text in EDGE_CASE_TEXTS]),
    )
    null_row_df = spark.range(1).selectExpr(
        *(f"cast(null AS {dtype})" for dtype in DOCUMENTS.columns.values())
    )
    actual = dict(corpus_pipeline.STAGES)[name](
        spark, docs.union(docs).union(null_row_df), str(tmp_path)
    )
    assert (
        len(collect_doc_ids(actual)) == rows
        if rows
        else set(collect_doc_ids(actual)) == {3, 4, 5, 6}
    )

"""Tests for PII detection and redaction. All addresses and numbers in this file are fake."""

import re
from hashlib import sha256
from random import Random

import pytest

from doorstep.llm.pii import find_pii, fit_pii_model, redact_pii
from doorstep.llm.pii_examples import generate_synthetic_examples
from doorstep.llm.queries import DOCUMENTS, personal_data_report
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    preserves_conflicting_columns,
    collect_records,
    make_documents_df,
    with_conflicting_columns,
    write_texts,
)

FRAGMENTS = [
    *(
        "ann",
        "@",
        "a.example",
        "_",
        ".",
        ".",
        " ",
        "-",
        "+",
        "+49 ",
        "(",
        ")",
        "é",
        "\U0001f69a",
        "\n",
    ),
    *(
        "1.",
        "25.",
        "0255.",
        "256",
        "7",
        "555",
        "4111 1111 1111 1111",
        "5500000000000004",
    ),
]


def extract_digits(value):
    return [int(digit) for digit in re.sub("[^0-9]", "", value)]


def is_card(value):
    luhn_terms = (
        sum(divmod(digit << i % 2, 10))
        for i, digit in enumerate(reversed(extract_digits(value)))
    )
    return 16 <= len(extract_digits(value)) <= 19 and sum(luhn_terms) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}


def plain_spans(text):
    return [
        f"{kind}:{match.start()}:{match.end()}"
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def docs(spark, small_dir):
    return DOCUMENTS.load(spark, small_dir)


@pytest.fixture(scope="module")
def model(docs):
    return fit_pii_model(generate_synthetic_examples(docs))


def test_report_matches_reference_regexes(spark, tmp_path, capsys):
    rng = Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(150))) for _ in range(400)]
    texts += [
        *EDGE_CASE_TEXTS,
        "a@b.example_c@d.example",
        "1.2.3.4.5.6.7.8",
        "999.1.2.3.4",
        3_000 * "10.0.0.1, ",
    ]
    report = personal_data_report(spark, write_texts(tmp_path, texts))
    actual = collect_records(report, "doc_id")
    assert all(
        sum(row[f"n_{kind}"] > 0 for row in actual) > 5 for kind in REFERENCE_RULES
    )
    for row, spans in zip(actual, map(plain_spans, texts), strict=True):
        assert row["base_sha256"] == sha256(",".join(spans).encode()).hexdigest()
        assert all(
            row[f"n_{kind}"] == sum(span.startswith(kind) for span in spans)
            for kind in REFERENCE_RULES
        )
        assert set(spans) <= set(row["spans"].split(","))
    report.explain()
    assert not re.search("Python|Arrow|Pandas|Exchange", capsys.readouterr().out)


def test_high_recall_and_low_false_positive_rate_on_unseen_examples(docs, model):
    rows = collect_records(
        find_pii(generate_synthetic_examples(docs, examples=1_500, seed=9), model)
    )
    overlapping_spans = [
        [
            span
            for span in row["pii"]
            if span["start"] < row["end"] and span["end"] > row["start"]
        ]
        for row in rows
    ]
    true_positive_flags = [
        any(
            (span["start"], span["end"]) == (row["start"], row["end"])
            for span in row_spans
        )
        for row, row_spans in zip(rows, overlapping_spans)
        if row["kind"]
    ]
    false_positive_flags = [
        any(not span["certain"] for span in row_spans)
        for row, row_spans in zip(rows, overlapping_spans)
        if not row["kind"]
    ]
    assert sum(true_positive_flags) > 0.97 * len(true_positive_flags) > 500
    assert sum(false_positive_flags) < 0.03 * len(false_positive_flags)


def test_redaction_depends_on_format_and_context(spark, model):
    cases = {
        "Please call 7025550143 today": "Please call [LOCAL_PHONE] today",
        "we counted 7025550143 grains": None,
        "reach us on (202) 555-0143 now": "reach us on [LOCAL_PHONE] now",
        "your order 202-555-0143 has left": None,
        "her SSN: 123-45-6789 is on file": "her SSN: [NATIONAL_ID] is on file",
        "write to annie [at] nowhere [dot] example soon": "write to [MASKED_EMAIL] soon",
        "é ann@a.example or +1 (202) 555-0143 é": "é [EMAIL] or [PHONE] é",
        "on 2024-03-15 at 12:30:45 we paid 1299.50 for it": None,
    }
    actual = collect_records(
        redact_pii(make_documents_df(spark, cases), model), "doc_id"
    )
    assert [row["text"] for row in actual] == [
        redacted or text for text, redacted in cases.items()
    ]


def test_long_repetitive_input_does_not_overflow_or_hang(spark, model):
    prefixes = [
        200_000 * "a",
        100_000 * "1 ",
        200_000 * "7",
        "a@" + 50_000 * "b.",
        50_000 * "a:",
    ]
    actual = collect_records(
        find_pii(
            make_documents_df(
                spark, [f"{prefix}; ann@a.example" for prefix in prefixes]
            ),
            model,
        )
    )
    assert all(
        any(span["end"] == len(row["text"]) for span in row["pii"]) for row in actual
    )


def test_redacts_edge_case_rows_and_preserves_columns(spark, model):
    texts = ["ann@a.example", "ann@a.example", "", None]
    docs = with_conflicting_columns(
        make_documents_df(spark, texts, ids=[1, 1, None, 2]),
        "pii",
        "candidates",
        "candidate",
    )
    redacted_df = redact_pii(docs, model)
    actual = collect_records(redacted_df, "text")
    assert [row["text"] for row in actual] == ["", "[EMAIL]", "[EMAIL]", None]
    assert redacted_df.columns == docs.columns and preserves_conflicting_columns(actual)
    assert find_pii(docs.limit(0), model).collect() == []


def test_empty_training_set_redacts_only_rule_based_matches(spark, docs):
    examples = generate_synthetic_examples(docs.limit(0), examples=5)
    assert examples.dropna(subset="text").count() == 5
    df = make_documents_df(spark, ["call 7025550143 or ann@a.example"])
    assert (
        redact_pii(df, fit_pii_model(examples.limit(0))).first().text
        == "call 7025550143 or [EMAIL]"
    )

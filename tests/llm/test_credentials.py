"""Tests for secret scanning. All credentials in this file are fake."""

import re
from hashlib import sha256
from random import Random

from doorstep.llm.credentials import OwnershipConfig, find_secrets, redact_secrets
from doorstep.llm.queries import secret_report
from doorstep.sources.tables import create_small_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    preserves_conflicting_columns,
    collect_records,
    make_documents_df,
    with_conflicting_columns,
    write_texts,
)

# Maps each base secret kind to (regex, capture group to check, minimum length of that group).
REFERENCE_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}
FRAGMENTS = [
    *(
        "token",
        "API_KEY",
        "apikey",
        "Passwd",
        "to\u212aen",
        "=",
        ": ",
        " ",
        "'",
        '"',
        "\n",
        "é",
        "\U0001f69a",
    ),
    *("AKIA", "Q7W8E9R0", "0123456789ab", "cdef", "x_y"),
]


def plain_spans(text):
    matches = [
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, (pattern, group, min_length)) in enumerate(
            REFERENCE_RULES.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [span for *_, span in sorted(matches)]


def test_report_matches_reference_regexes(spark, tmp_path, capsys):
    rng = Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(200))) for _ in range(300)]
    texts += [
        *EDGE_CASE_TEXTS,
        "token: token: abcdefgh",
        300_000 * "f",
        5_000 * "token=k8s7d6f5 ",
        50_000 * "eyJ",
    ]
    report = secret_report(spark, write_texts(tmp_path, texts))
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
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)


def test_ownership_determines_secret_status(spark):
    rows = [("token=Tu70r1alKey", f"owner{i}", "demo") for i in range(12)]
    rows += [("token=0neOwn3rKey", "firm", f"service{i}") for i in range(300)]
    rows += [("token=F0rk3dOnce", owner, "app") for owner in ("firm", "firm", None)]
    rows += [("token=your_token_here", "firm", "docs")]
    rows_with_ids = [(doc_id, *row) for doc_id, row in enumerate(rows)]
    docs = create_small_df(
        spark, rows_with_ids, "doc_id int, text string, by string, at string"
    )
    ownership = OwnershipConfig(repository_column="at", owner_column="by")
    classifications = {
        (row["text"], secret["status"], secret["repositories"], secret["owners"])
        for row in collect_records(find_secrets(docs, ownership))
        for secret in row["secrets"]
    }
    assert classifications == {
        ("token=Tu70r1alKey", "example", 12, 12),
        ("token=0neOwn3rKey", "live", 300, 1),
        ("token=F0rk3dOnce", "shared", 2, 2),
        ("token=your_token_here", "placeholder", 1, 1),
    }
    redacted_texts = {
        row["text"] for row in collect_records(redact_secrets(docs, ownership))
    }
    assert redacted_texts == {
        "token=Tu70r1alKey",
        "token=[SECRET]",
        "token=your_token_here",
    }


def test_redacts_only_the_value_for_each_secret_kind(strained_spark):
    fake_secret = "Zq8Lm2Xv9Rt4Kp7Wn3Hs6Jd1Gc5Yb0Uf"
    cases = {
        f"key ghp_{fake_secret}.": "key [SECRET].",
        f"eyJ{fake_secret}.{fake_secret}.{fake_secret} é": "[SECRET] é",
        f"Authorization: Bearer {fake_secret}": "Authorization: Bearer [SECRET]",
        "db://ann:t0k9s8x7@host.invalid/": "db://ann:[SECRET]@host.invalid/",
        f"PRIVATE KEY-----\n{fake_secret}\n{fake_secret}\n-----END": "PRIVATE KEY-----\n[SECRET]-----END",
        "\U0001f69a secret = 'a1b2c3d4e5f6a7b8c9d0e1f2a3';": "\U0001f69a secret = '[SECRET]';",
        "token = settings.api_token": "token = settings.api_token",
        "a token of thanks": "a token of thanks",
    }
    actual = collect_records(
        redact_secrets(make_documents_df(strained_spark, cases)), "doc_id"
    )
    assert [row["text"] for row in actual] == list(cases.values())


def test_redacts_edge_case_rows_independently_and_preserves_columns(spark):
    texts = [
        "token=k8s7d6f5",
        "token=k8s7d6f5",
        "my token=m1n2b3v4",
        "passwd:z9x8c7v6",
        None,
        "",
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, texts, ids=[1, 1, 1, None, 2, 3]), "secrets", "start"
    )
    redacted_df = redact_secrets(docs)
    actual = collect_records(redacted_df, "text")
    expected = [
        "",
        "my token=[SECRET]",
        "passwd:[SECRET]",
        "token=[SECRET]",
        "token=[SECRET]",
        None,
    ]
    assert [row["text"] for row in actual] == expected
    assert redacted_df.columns == docs.columns and preserves_conflicting_columns(actual)
    assert find_secrets(docs.limit(0)).collect() == []

"""Tests for match offsets and span redaction."""

import re
from random import Random

from pyspark.sql.functions import col

from doorstep.llm.spans import find_matches, redact
from doorstep.sources.tables import create_small_df
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_records, make_documents_df


def test_match_offsets_are_in_code_points(spark):
    rng = Random(0)
    texts = [
        "".join(rng.choices("1é \U0001f69a", k=length))
        for length in (*range(40), 60_000)
    ] + EDGE_CASE_TEXTS
    actual = collect_records(
        make_documents_df(spark, texts).withColumn(
            "found", find_matches(col("text"), "[0-9]{1,2}")
        ),
        "doc_id",
    )
    for row in actual:
        expected = [
            (*match.span(), match[0])
            for match in re.finditer("[0-9]{1,2}", row["text"] or "")
        ]
        assert [
            (match["start"], match["end"], match["value"]) for match in row["found"]
        ] == expected


def test_context_is_truncated_at_adjacent_matches(spark):
    (row,) = collect_records(
        make_documents_df(spark, ["abcd1e2fghi"]).select(
            find_matches(col("text"), "[0-9]", 3).alias("found")
        )
    )
    assert [(match["before"], match["after"]) for match in row["found"]] == [
        ("bcd", "e"),
        ("e", "fgh"),
    ]


def test_redact_merges_overlapping_spans(spark):
    cases = [
        (
            "0123456789",
            [("b", 2, 4), ("a", 2, 6), ("c", 5, 7), ("d", 7, 8)],
            "01[A][D]89",
        ),
        ("0123456789", [("a", 0, 10), ("b", 1, 2), ("c", 4, 5)], "[A]"),
        ("\ufeff\U0001f69axx\ufeffé", [("a", 2, 4)], "\ufeff\U0001f69a[A]\ufeffé"),
        ("clean", [], "clean"),
        (None, [], None),
    ]
    rows = [
        (text, [dict(zip(("kind", "start", "end"), span)) for span in spans], expected)
        for text, spans, expected in cases
    ]
    df = create_small_df(
        spark,
        rows,
        "text string, spans array<struct<kind string, start int, end int>>, want string",
    )
    results = collect_records(df.withColumn("got", redact(col("text"), col("spans"))))
    assert [row["got"] for row in results] == [row["want"] for row in results]

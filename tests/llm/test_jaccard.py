"""Tests for the Jaccard similarity join against a brute-force pairwise comparison."""

from itertools import combinations
from random import Random

import pytest

from doorstep.llm import plain_sql
from doorstep.llm.jaccard import JaccardIndex, SimilarityConfig, drop_near_duplicates
from doorstep.llm.queries import near_duplicate_groups
from tests.building import values
from tests.comparing import assert_same_rows, run_sql
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    preserves_conflicting_columns,
    random_text,
    collect_records,
    reference_connected_components,
    make_documents_df,
    with_conflicting_columns,
    write_texts,
)


def reference_shingles(text, shingle_size):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + shingle_size])
        for start in range(max(len(words) - shingle_size + 1, bool(words)))
    }


def mutate_text(rng, text, num_edits):
    words = text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = random_text(rng, 1)
    return " ".join(words)


def make_edge_case_corpus():
    """Build texts covering pairs near and at the threshold, a dense cluster, a chain, boilerplate and repetition."""
    rng = Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "Few Words",
        "few\n words",
        "few words more",
        "É",
        "é",
        50 * "la ",
        9 * "la ",
    ]
    for length in (6, 12, 30, 60, 120, 400):
        original = random_text(rng, length)
        texts += [
            mutate_text(rng, original, rng.randrange(2 + length // 25))
            for _ in range(12)
        ]
    cluster_text = random_text(rng, 90)
    boilerplate = random_text(rng, 60)
    chain_words = random_text(rng, 400).split()
    texts += [mutate_text(rng, cluster_text, rng.randint(1, 3)) for _ in range(200)]
    texts += [
        f"{boilerplate} {random_text(rng, rng.randint(5, 40))}" for _ in range(60)
    ]
    texts += [" ".join(chain_words[start : start + 74]) for start in range(0, 300, 10)]
    for num_shingles, num_shared in ((100, 75), (100, 74), (4, 3)):
        words = random_text(rng, num_shingles + 4).split()
        texts += [" ".join(words), " ".join(words[: num_shared + 4])]
    texts += [" ".join(rng.choices("ab", k=rng.randint(5, 60))) for _ in range(60)]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "similarity",
    [SimilarityConfig(), SimilarityConfig(words=2, percent=50, max_matches=7)],
)
def test_links_and_groups_match_brute_force(spark, similarity):
    texts = make_edge_case_corpus()
    shingle_sets = [reference_shingles(text, similarity.words) for text in texts]
    edges = [
        (src, dst)
        for (src, src_shingles), (dst, dst_shingles) in combinations(
            enumerate(shingle_sets), 2
        )
        if src_shingles
        and 100 * len(src_shingles & dst_shingles)
        >= similarity.percent * len(src_shingles | dst_shingles)
    ]
    components = reference_connected_components(range(len(shingle_sets)), edges)
    canonical_ids = [
        shingle_sets.index(shingles) if shingles else doc_id
        for doc_id, shingles in enumerate(shingle_sets)
    ]

    index = JaccardIndex.build(make_documents_df(spark, texts), similarity)
    assert values(index.groups()) == [
        (doc_id, len(shingles), components[doc_id], canonical_ids[doc_id])
        for doc_id, shingles in enumerate(shingle_sets)
    ]
    assert values(index.links()) == [
        (src, dst)
        for src, dst in edges
        if (canonical_ids[src], canonical_ids[dst]) == (src, dst)
    ]
    assert index.postings.select("entry.matches").distinct().count() > 2


def test_near_duplicate_groups_match_reference_sql(spark, medium_dir):
    expected = run_sql(plain_sql.NEAR_DUPLICATE_GROUPS, medium_dir)
    assert_same_rows(near_duplicate_groups(spark, medium_dir).toArrow(), expected)


def test_deduplication_keeps_one_document_per_group_and_preserves_columns(spark):
    rng = Random(1)
    long_text = random_text(rng, 60_000)
    unrelated_text = random_text(rng, 30_000)
    rows = [
        (1, long_text),
        (2, mutate_text(rng, long_text, 500)),
        (3, f"{long_text[: len(long_text) // 2]} {unrelated_text}"),
        (4, None),
        (5, None),
    ]
    rows += [
        (6, "said twice"),
        (6, "said twice"),
        (-7, "ask me"),
        (8, "ask me"),
        (None, "ask me"),
        (9, "a"),
        (9, "b"),
    ]
    docs = with_conflicting_columns(
        make_documents_df(
            spark, [text for _, text in rows], ids=[doc_id for doc_id, _ in rows]
        ),
        "component_id",
    )
    deduplicated = collect_records(drop_near_duplicates(docs), "doc_id")
    assert [row["doc_id"] for row in deduplicated] == [-7, 1, 3, 4, 5, 6, 6, 9, 9, None]
    assert (
        preserves_conflicting_columns(deduplicated)
        and list(deduplicated[0]) == docs.columns
    )


def test_empty_table_returns_no_groups(spark, tmp_path):
    assert near_duplicate_groups(spark, write_texts(tmp_path, [])).collect() == []

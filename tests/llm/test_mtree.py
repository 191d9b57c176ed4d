"""Tests for M-tree top-k search against brute-force pairwise scoring."""

import numpy as np
import pyarrow as pa
import pytest

from doorstep.llm import plain_sql
from doorstep.llm.mtree import MTreeIndex, TreeSearch, bulk_load_tree
from doorstep.llm.queries import nearest_embeddings
from doorstep.sources.tables import create_small_df
from tests.building import values
from tests.comparing import assert_same_rows, run_sql
from tests.llm.corpora import with_conflicting_columns, write_embeddings

VECTOR_SCHEMA = "vec_id bigint, embedding array<bigint>"


def brute_force_knn(vectors, query_ids, k):
    neighbors = []
    for query_id in query_ids:
        scores = (vectors @ vectors[query_id]).tolist()
        top_k_ids = sorted(
            set(range(len(vectors))) - {query_id},
            key=lambda vec_id: (-scores[vec_id], vec_id),
        )[:k]
        neighbors += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_k_ids, start=1)
        ]
    return neighbors


@pytest.mark.parametrize("scale", [1, 2**27 + 1], ids=["small", "beyond doubles"])
def test_multi_tree_search_matches_brute_force_with_ties_and_duplicates(spark, scale):
    rng = np.random.default_rng(0)
    base_vectors = rng.integers(-3, 4, (600, 4)) * scale + rng.integers(0, 2, (600, 4))
    vectors = rng.permutation(
        np.vstack(
            [base_vectors, np.tile(base_vectors[0], (300, 1)), np.zeros((20, 4), int)]
        )
    )
    df = create_small_df(spark, list(enumerate(vectors.tolist())), VECTOR_SCHEMA)
    actual = MTreeIndex.build(df, tree_size=300, page_size=4).search(
        df.filter("vec_id % 7 = 0"), 5, block_size=50
    )
    assert values(actual) == brute_force_knn(vectors, range(0, len(vectors), 7), 5)


def test_pruning_skips_most_dot_products_for_clustered_vectors():
    rng = np.random.default_rng(1)
    vectors = (
        rng.normal(0, 100, (40, 16))[np.arange(4000) % 40]
        + rng.normal(0, 4, (4000, 16))
    ).astype(int)
    vector_table = pa.table(
        {"tree": np.zeros(4000, int), "id": np.arange(4000), "vector": vectors.tolist()}
    )
    search = TreeSearch(
        bulk_load_tree(vector_table, 16, page_size=32),
        vector_table.slice(0, 80),
        16,
        k=3,
    )
    actual = sorted(zip(*search.run().to_pydict().values()))
    assert actual == sorted(
        (query_id, vec_id, score)
        for query_id, _, vec_id, score in brute_force_knn(vectors, range(80), 3)
    )
    assert search.products < 0.25 * 80 * 4000


def test_nearest_embeddings_match_reference_sql(spark, medium_dir):
    assert_same_rows(
        nearest_embeddings(spark, medium_dir).toArrow(),
        run_sql(plain_sql.NEAREST_EMBEDDINGS, medium_dir),
    )


def test_invalid_vectors_are_excluded(spark, tmp_path):
    vectors = {
        0: [1.0, -0.001],
        1: [0.5, 1.0],
        2: [-1.0],
        3: [],
        4: [1.0, None],
        5: [1e30, 0.0],
    }
    vectors |= {50: None, 100: [float("nan"), 1.0], 150: [float("-inf"), 1.0]}
    actual = values(nearest_embeddings(spark, write_embeddings(tmp_path, vectors)))
    assert actual == [(0, 1, 1, 256 * 128 - 256), (0, 2, 3, 0), (0, 3, 2, -256 * 256)]


def test_search_deduplicates_ids_and_returns_no_rows_for_empty_inputs(spark):
    df = with_conflicting_columns(
        create_small_df(
            spark, [(1, [2]), (1, [2]), (2, [3]), (None, [9])], VECTOR_SCHEMA
        ),
        "score",
        "tree",
    )
    index = MTreeIndex.build(df)
    assert values(index.search(df, 5)) == [(1, 1, 2, 6), (2, 1, 1, 6)]
    assert (
        values(index.search(df.limit(0), 5))
        == values(MTreeIndex.build(df.limit(0)).search(df, 5))
        == []
    )
    with pytest.raises(TypeError, match="quantize"):
        MTreeIndex.build(df.withColumn("embedding", df.embedding.cast("array<float>")))

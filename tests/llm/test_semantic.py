"""Tests for embedding near-duplicate detection against a brute-force pairwise comparison."""

import numpy as np
import pytest

from doorstep.llm.cells import CellConfig
from doorstep.llm.queries import embedding_groups
from doorstep.llm.semantic import find_embedding_duplicates
from doorstep.sources.tables import create_small_df
from tests.building import values
from tests.llm.corpora import (
    reference_connected_components,
    with_conflicting_columns,
    write_embeddings,
)

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def random_vectors_at_cosine(rng, vectors, cosines):
    """For each unit vector, return a random unit vector with the given cosine similarity to it."""
    noise = rng.normal(size=vectors.shape)
    orthogonal = l2_normalize(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosines[:, None] * vectors + np.sqrt(1 - cosines**2)[:, None] * orthogonal


def brute_force_duplicates(vectors):
    is_similar = l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.95
    roots = reference_connected_components(
        range(len(vectors)), zip(*is_similar.nonzero())
    )
    return [
        (vec_id, is_similar[vec_id].sum() - 1, roots[vec_id], roots[vec_id] == vec_id)
        for vec_id in range(len(vectors))
    ]


def collect_duplicate_groups(spark, vectors, cell_config):
    return values(
        find_embedding_duplicates(
            create_small_df(spark, list(enumerate(vectors.tolist())), VECTOR_SCHEMA),
            cells=cell_config,
        )
    )


def test_pairs_are_counted_once_across_cells_and_blocks(spark):
    rng = np.random.default_rng(0)
    scattered = l2_normalize(rng.normal(size=(60, 8)))
    cluster = random_vectors_at_cosine(
        rng, np.tile(scattered[:1], (100, 1)), rng.uniform(0.93, 1, 100)
    )
    angles = np.arange(15)[:, None] * 0.2
    chain = np.cos(angles) * np.eye(8)[0] + np.sin(angles) * np.eye(8)[1]
    vectors = rng.permutation(
        np.vstack(
            [
                scattered,
                3 * scattered[:9],
                cluster,
                chain,
                np.tile(cluster[0], (150, 1)),
            ]
        )
    )
    assert collect_duplicate_groups(
        spark, vectors, CellConfig(size=64, probes=4)
    ) == brute_force_duplicates(vectors)


@pytest.mark.parametrize(("branches", "levels"), [(1_024, 1), (32, 2), (10, 3)])
def test_recall_near_threshold_is_at_least_90_percent_with_no_false_positives(
    spark, branches, levels
):
    rng = np.random.default_rng(1)
    originals = l2_normalize(rng.normal(size=(2500, 64)))
    vectors = np.vstack(
        [
            originals,
            random_vectors_at_cosine(
                rng, originals, np.where(np.arange(2500) % 5, 0.951, 0.949)
            ),
        ]
    )
    cell_config = CellConfig(size=64, branches=branches)
    assert cell_config.levels(len(vectors)) == levels
    actual = np.array(collect_duplicate_groups(spark, vectors, cell_config))
    expected = np.array(brute_force_duplicates(vectors))
    assert (actual[:, 1] <= expected[:, 1]).all()
    assert actual[:, 1].sum() >= 0.9 * expected[:, 1].sum() == 3600


def test_finds_all_pairs_when_probes_exceed_cell_count(spark):
    vectors = np.array(
        [[1.0, 0.0], [2.0, 0.1], [3.0, 0.0], [-1.0, 0.0], [-1.0, 0.1], [0.0, 1.0]]
    )
    assert collect_duplicate_groups(
        spark, vectors, CellConfig(size=16, probes=6, branches=2, iterations=1)
    ) == brute_force_duplicates(vectors)


def test_levels_grow_logarithmically_with_vector_count():
    assert [CellConfig().levels(10**power) for power in (0, 5, 8, 11)] == [1, 1, 2, 3]
    with pytest.raises(ValueError, match="branches"):
        CellConfig(branches=1)


def test_invalid_vectors_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [1.0, None],
        [float("nan"), 1.0],
        [float("inf"), 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors),
        (10, [1e300, 0.0]),
        (10, [1e300, 0.0]),
        (10, None),
        (11, [1e-300]),
        (None, [1.0, 0.0]),
    ]
    actual = values(
        find_embedding_duplicates(
            with_conflicting_columns(
                create_small_df(spark, rows, VECTOR_SCHEMA), "kept", "vector"
            )
        )
    )
    assert actual == [
        *((vec_id, 0, vec_id, True) for vec_id in range(len(invalid_vectors))),
        (10, 1, 10, True),
        (11, 1, 10, False),
    ]


@pytest.mark.parametrize("vectors", [{}, {4: None}])
def test_keeps_all_rows_when_no_vectors_are_valid(spark, tmp_path, vectors):
    assert values(embedding_groups(spark, write_embeddings(tmp_path, vectors))) == [
        (4, 0, 4, True)
    ] * len(vectors)

"""Tests for the helpers that mitigate data skew."""

from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, floor, spark_partition_id, when

from doorstep.llm.components import connected_components, update_components
from doorstep.llm.skew import most_frequent, salted_join
from doorstep.sources.tables import create_small_df
from tests.building import values
from tests.llm.corpora import reference_connected_components


@pytest.fixture(scope="module")
def session(spark):
    """Return a session with auto-broadcast and partition coalescing disabled, so small inputs span all tasks."""
    shuffle_session = spark.newSession()
    shuffle_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    shuffle_session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return shuffle_session


def test_salted_join_matches_plain_join_and_spreads_hot_key(session):
    skewed_df = session.range(9000).select(
        "id", when(col("id") % 3 > 0, col("id")).otherwise(0).alias("key")
    )
    lookup_df = create_small_df(
        session, [(0, "a"), (0, "b"), (1, "c"), (None, "d")], "key bigint, name string"
    )
    for how in ("inner", "left"):
        assert values(salted_join(skewed_df, lookup_df, "key", "id", how)) == values(
            skewed_df.join(lookup_df, "key", how)
        )
    partition_sizes = (
        salted_join(skewed_df, lookup_df, "key", "id")
        .groupBy(spark_partition_id())
        .count()
    )
    assert partition_sizes.agg(F.max("count")).first()[0] < 6000 / 2


def test_component_root_is_smallest_node_in_long_chains_and_large_stars(session):
    def compute_expected_roots(edges):
        roots = reference_connected_components(
            {node for edge in edges for node in edge}, edges
        )
        return sorted((node, root) for node, root in roots.items() if node != root)

    chain = Random(0).sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(100, 900)),
        (-3, -2),
        (-2, -3),
        (99, 99),
    ]
    components = connected_components(
        create_small_df(session, edges, "one bigint, other bigint")
    )
    assert values(components) == compute_expected_roots(edges)

    new_edges = [(39, 950), (950, 777), (5, 6), (-2, -9), (960, 961)]
    assert values(
        update_components(
            components, create_small_df(session, new_edges, "a bigint, b bigint")
        )
    ) == compute_expected_roots(edges + new_edges)


def test_most_frequent_matches_global_sort(session):
    counts = session.range(1, 3000).withColumn("count", floor(5000 / col("id")))
    for limit in (1, 700, 5000):
        assert most_frequent(counts, "id", limit).collect() == counts.orderBy(
            desc("count"), "id"
        ).take(limit)

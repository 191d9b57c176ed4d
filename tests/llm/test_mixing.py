"""Tests for weighted source mixing and the tree-based splitting of quotas across shards."""

from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from doorstep.llm.columns import word_count
from doorstep.llm.mixing import MixConfig, capped_targets, mix_sources, shard_quotas
from doorstep.llm.queries import source_mix
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    preserves_conflicting_columns,
    random_text,
    collect_records,
    make_documents_df,
    with_conflicting_columns,
    write_documents,
)


def test_excess_is_redistributed_until_no_source_exceeds_its_cap():
    weights = np.array([3.0, 1.0, 2.0, 0.0])
    assert list(
        capped_targets(weights, np.array([10, 500, 70, 9]), 150)
    ) == pytest.approx([10, 70, 70, 0])
    assert list(capped_targets(weights, np.array([1, 0, 3, 9]), 150)) == [1, 0, 3, 0]
    with pytest.raises(ValueError, match="not negative"):
        capped_targets(-weights, weights, 1)


@pytest.mark.parametrize("shards", [1, 7, 64, 2000])
def test_shard_ranges_are_disjoint_and_cover_quotas(shards):
    quotas = np.array([1000, 0, 37, 400])
    offsets, counts = map(
        np.array,
        zip(*(shard_quotas(quotas, shard, shards, seed=1) for shard in range(shards))),
    )
    assert (counts.sum(axis=0) == quotas).all()
    assert (offsets == counts.cumsum(axis=0) - counts).all()
    assert np.ptp(counts.sum(axis=1)) <= 1


def test_shard_quota_follows_hypergeometric_distribution():
    counts = [
        shard_quotas(np.array([200, 600]), 5, 8, seed)[1][0] for seed in range(3000)
    ]
    assert np.mean(counts) == pytest.approx(25, abs=0.3)
    assert np.var(counts) == pytest.approx(100 * 0.25 * 0.75 * 700 / 799, rel=0.1)


def test_each_source_is_sampled_within_half_a_document_of_its_target(
    spark, strained_spark, tmp_path
):
    rng = Random(0)
    doc_counts = {"Zeit": 20, "big": 400, "éa": 200, "\U0001f69a": 150, None: 100}
    rows = [
        (random_text(rng, rng.randint(1, 60)), None, source)
        for source, count in doc_counts.items()
        for _ in range(count)
    ]
    rows += [*((text, None, "big") for text in EDGE_CASE_TEXTS), ("", None, "void")]
    data_dir = write_documents(tmp_path, rows)
    actual = collect_records(source_mix(spark, data_dir), "doc_id")
    assert actual == collect_records(source_mix(strained_spark, data_dir), "doc_id")
    assert [row["size"] for row in actual] == [
        len((text or "").encode().split()) for text, _, _ in rows
    ]
    assert all(row["taken"] in (0, row["size"], 2 * row["size"]) for row in actual)

    sorted_sources = ["Zeit", "big", "void", "éa", "\U0001f69a", None]
    source_groups = [
        [row for row in actual if row["source"] == source] for source in sorted_sources
    ]
    sizes = np.array([sum(row["size"] for row in group) for group in source_groups])
    targets = capped_targets(
        np.array([3.0, 1, 2, 3, 1, 2]), 2 * sizes, 1.5 * sizes.sum()
    )
    assert targets.sum() == pytest.approx(1.5 * sizes.sum())
    for group, size, target in zip(source_groups, sizes, targets):
        assert {(row["source_size"], row["target"]) for row in group} == {
            (size, target)
        }
        assert abs(sum(row["taken"] for row in group) - target) <= 31


def test_shards_are_balanced_mixed_and_shuffled(spark):
    docs = spark.range(6000).select(
        col("id").alias("doc_id"), (col("id") % 3).alias("source")
    )
    config = MixConfig(budget=0.8, min_shards=4, blocks_per_shard=200)
    mixed = (
        mix_sources(docs, {"0": 3, "1": 1}, lit(5), config)
        .rows.toPandas()
        .sort_values(["shard", "slot"])
    )
    assert mixed.source.value_counts().to_dict() == {0: 3600, 1: 1200}
    assert not mixed.duplicated(["doc_id", "epoch"]).any()
    for _, shard in mixed.groupby("shard"):
        assert list(shard.slot) == list(range(1200))
        assert shard.source.mean() == pytest.approx(0.25, abs=0.1)
        assert (shard.source.diff() != 0).mean() > 0.25


def test_samples_edge_case_rows_as_separate_documents_and_preserves_columns(spark):
    texts = [None, "", "twice", "twice", "no id", 300_000 * "long "]
    docs = with_conflicting_columns(
        make_documents_df(spark, texts, ids=[0, 1, 2, 2, None, 3]), "shard", "target"
    )
    actual = collect_records(
        mix_sources(
            docs, {"web": 1}, word_count("text"), MixConfig(budget=2, min_shards=3)
        ).rows
    )
    assert Counter(row["doc_id"] for row in actual) == {2: 4, None: 2, 3: 2}
    assert preserves_conflicting_columns(actual) and {
        row["shard"] for row in actual
    } <= {0, 1, 2}


def test_empty_table_returns_empty_mix(spark, tmp_path):
    assert source_mix(spark, write_documents(tmp_path, [])).collect() == []

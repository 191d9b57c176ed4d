"""Tests for stratified sharding."""

import re
from zlib import crc32

import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from doorstep.llm.queries import stratified_shards
from doorstep.llm.sharding import assign_shards, write_shards
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    preserves_conflicting_columns,
    collect_records,
    make_documents_df,
    with_conflicting_columns,
    write_texts,
)


@pytest.fixture(scope="module")
def uneven(spark):
    source = when(col("id") < 2000, "hot").when(
        col("id") < 4500, (col("id") % 5).cast("string")
    )
    return spark.range(5003).select(col("id").alias("doc_id"), source.alias("source"))


def test_shards_are_balanced_contiguous_and_stratified_by_source(uneven):
    assignments = assign_shards(uneven, 7).toPandas()
    assert sorted(set(assignments.shard)) == list(range(7))
    assert set(assignments.shard.value_counts()) == {714, 715}
    assert all(
        sorted(shard.slot) == list(range(len(shard)))
        for _, shard in assignments.groupby("shard")
    )
    counts = pd.crosstab(assignments.shard, assignments.source.fillna("none"))
    assert ((counts - counts.mean()).abs() <= 2).all(axis=None)


def test_assignment_depends_on_seed_but_not_partitioning(spark, uneven):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "19")
    baseline = collect_records(assign_shards(uneven, 7), "doc_id")
    assert (
        collect_records(
            assign_shards(session.createDataFrame(uneven.toArrow()).repartition(5), 7),
            "doc_id",
        )
        == baseline
    )
    assert collect_records(assign_shards(uneven, 7, seed=1), "doc_id") != baseline


def test_each_shard_is_written_as_one_file_in_slot_order(uneven, tmp_path):
    write_shards(assign_shards(uneven, 3), str(tmp_path / "shards"))
    files = sorted(tmp_path.glob("shards/shard=*/*.parquet"))
    assert [list(pd.read_parquet(file).slot) for file in files] == [
        list(range(row_count)) for row_count in (1668, 1668, 1667)
    ]


def test_large_shard_is_written_by_multiple_tasks_into_ordered_files(
    spark, uneven, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    sharded_df = assign_shards(session.createDataFrame(uneven.toArrow()), 1)
    write_shards(sharded_df, str(tmp_path / "shards"), rows_per_file=250)
    files = sorted(tmp_path.glob("shards/shard=0/*.parquet"))
    expected = [list(range(5003))[start : start + 250] for start in range(0, 5003, 250)]
    assert [list(pd.read_parquet(file).slot) for file in files] == expected
    assert len({file.name.split("-")[1] for file in files}) > 4


def test_duplicate_rows_get_distinct_slots_and_keep_their_columns(spark):
    docs = with_conflicting_columns(
        make_documents_df(spark, 6 * ["same"], ids=[1, 1, 1, None, None, 2]),
        "Shard",
        "slot",
    )
    actual = collect_records(assign_shards(docs, 3), "shard", "slot")
    assert [(row["shard"], row["slot"]) for row in actual] == [
        divmod(position, 2) for position in range(6)
    ]
    assert preserves_conflicting_columns(actual)


@pytest.mark.parametrize(
    "texts", [[], [*EDGE_CASE_TEXTS, 500_000 * "é "]], ids=["empty", "odd"]
)
def test_report_computes_full_text_size_and_checksum_without_python_udfs(
    spark, tmp_path, capsys, texts
):
    report = stratified_shards(spark, write_texts(tmp_path, texts))
    actual = collect_records(report, "doc_id")
    encoded = [(text or "").encode() for text in texts]
    assert [(row["size"], row["text_crc32"]) for row in actual] == [
        (len(text) + 1, crc32(text)) for text in encoded
    ]
    assert len({row["shard"] for row in actual}) == len(texts)
    report.explain()
    assert not re.search("Python|Arrow|Pandas|SinglePartition", capsys.readouterr().out)

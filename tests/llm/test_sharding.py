"""Test that rendezvous sharding respects weights, minimizes reassignment, and assigns contiguous slots."""

import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, greatest, lit, substring

from basketry.llm import queries
from basketry.llm.queries import document_shards
from basketry.llm.rows import assign_row_numbers, split_skewed_groups
from basketry.llm.sharding import assign_shards, rendezvous_shard, write_shards
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, documents, write_corpus
from tests.support import sort_rows, collect_sorted


def assert_contiguous_slots(rows) -> None:
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_shard_sizes_follow_weights_and_rebalancing_is_minimal(spark):
    weight_configs = [[1, 2, 1], [1, 2, 1, 4], [1, 0, 1], [1, 2, 3]]
    shards_df = spark.range(20_000).select(
        *(rendezvous_shard(col("id"), weights) for weights in weight_configs)
    )
    baseline, after_add, after_remove, after_reweight = zip(
        *shards_df.collect(), strict=True
    )
    assert [
        baseline.count(shard) / len(baseline) for shard in range(3)
    ] == pytest.approx([0.25, 0.5, 0.25], abs=0.015)
    assert {new for old, new in zip(baseline, after_add) if old != new} == {3}
    assert after_add.count(3) / len(after_add) == pytest.approx(0.5, abs=0.015)
    assert {old for old, new in zip(baseline, after_remove) if old != new} == {
        1
    } and 1 not in after_remove
    assert {new for old, new in zip(baseline, after_reweight) if old != new} == {2}


@pytest.mark.parametrize("weights", [[], [0], [1, -1], [float("nan")], [float("inf")]])
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError):
        rendezvous_shard(col("id"), weights)


def test_slots_are_independent_of_partitioning_and_written_in_order(
    spark, tmp_path, configure
):
    sharded_df = assign_shards(spark.range(3000, numPartitions=2), "id", [1, 3])
    expected = collect_sorted(sharded_df)
    write_shards(sharded_df, str(tmp_path / "shards"))
    configure({"spark.sql.shuffle.partitions": "3"})
    assert (
        collect_sorted(assign_shards(spark.range(3000, numPartitions=7), "id", [1, 3]))
        == expected
    )
    written_rows = spark.read.parquet(
        *sorted(map(str, tmp_path.glob("shards/shard=1/*.parquet")))
    ).collect()
    assert [row.slot for row in written_rows] == list(
        range(sum(shard for _, shard, _ in expected))
    )


def test_hot_key_gets_distinct_slots(spark):
    df = spark.range(9000).withColumn("key", greatest("id", lit(3000)))
    sharded_rows = assign_shards(df, "key", [1] * 4).collect()
    assert (
        len(sharded_rows) == 9000
        and len({row.shard for row in sharded_rows if row.key == 3000}) == 1
    )
    assert_contiguous_slots(sharded_rows)


def test_splits_only_skewed_groups(spark):
    df, _ = assign_row_numbers(
        spark.range(3000).select(greatest("id", lit(2000)).alias("cell"))
    )
    sizes = Counter(
        (row.cell, row.part) for row in split_skewed_groups(df, ["cell"], 200).collect()
    )
    assert max(sizes.values()) < 260 and {cell for cell, part in sizes if part} == {
        2000
    }


def test_preserves_edge_case_rows_and_other_columns(spark):
    docs = documents(spark, EDGE_CASE_DOCUMENTS)
    sharded_df = assign_shards(docs.withColumn("slot", lit("stale")), "doc_id", [1, 1])
    assert collect_sorted(sharded_df.drop("shard", "slot")) == collect_sorted(docs)
    assert_contiguous_slots(sharded_df.collect())
    assert assign_shards(documents(spark, []), "doc_id", [1, 1]).isEmpty()


def test_report_computes_size_and_checksum_of_full_text(spark, tmp_path):
    report = document_shards(
        spark, write_corpus(tmp_path, documents=EDGE_CASE_DOCUMENTS)
    ).collect()
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in EDGE_CASE_DOCUMENTS]
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "key") for doc_id, text in encoded
    ]
    assert sort_rows(row[:4] for row in report) == sort_rows(expected)
    assert all(row.grown_shard in (row.shard, 8) for row in report)


def test_report_computes_size_and_checksum_after_sharding(spark, tmp_path, monkeypatch):
    def assign_shards_and_truncate(*args):
        # Simulate data corruption during sharding, which the report must reflect.
        return assign_shards(*args).withColumn("text", substring("text", 1, 5))

    monkeypatch.setattr(queries, "assign_shards", assign_shards_and_truncate)
    (row,) = document_shards(
        spark, write_corpus(tmp_path, documents=[(1, "whole text")])
    ).collect()
    assert (row.size, row.text_crc32) == (6, zlib.crc32(b"whole"))

"""Tests that the digest index deduplicates across batches and is joined without being shuffled."""

import hashlib
from importlib.resources import files

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from basketry.llm import exact_dedup
from basketry.llm.exact_dedup import (
    BUCKET_ORDERING_CONF,
    DigestIndex,
    drop_exact_duplicates,
    text_digest,
)
from basketry.llm.queries import exact_duplicate_groups
from basketry.llm.rows import assign_row_numbers, salted_join
from basketry.sources.scratch import materialize
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    documents,
    run_reference_sql,
    read_stored_rows,
    write_corpus,
)
from tests.support import (
    assert_table_equal,
    get_executed_plan,
    sort_rows,
    collect_sorted,
)

WHITESPACE_VARIANTS = [
    (5, "a b"),
    (3, "a \t\r\n b"),
    (4, "a\x0bb"),
    (6, " a b"),
    (7, "A b"),
    (8, "a\N{NO-BREAK SPACE}b"),
]


def test_duplicate_groups_match_reference_sql(spark, tmp_path, small_dir):
    sample_rows = [
        (1000 + doc_id, text)
        for doc_id, text in read_stored_rows(small_dir, "documents", "doc_id", "text")
    ]
    data_dir = write_corpus(
        tmp_path, documents=sample_rows + WHITESPACE_VARIANTS + EDGE_CASE_DOCUMENTS
    )
    reference_sql = (
        files("basketry.llm") / "sql/exact_duplicate_groups.sql"
    ).read_text()
    assert_table_equal(
        exact_duplicate_groups(spark, data_dir).toArrow(),
        run_reference_sql(data_dir, reference_sql),
    )


def test_reopened_index_retains_digests_and_ingests_idempotently(spark, tmp_path):
    index_dir = str(tmp_path / "the index")
    DigestIndex(spark, index_dir, buckets=3).admit(
        documents(spark, [(10, "old"), (11, "older")])
    )
    batch_df = documents(spark, [(1, "old"), (3, "new  text"), (2, "new text")])
    for _ in range(2):
        assert collect_sorted(
            DigestIndex(spark, index_dir).admit(batch_df).drop("row_key")
        ) == [
            (1, 10, 1, False, hashlib.sha256(b"old").hexdigest()),
            (2, 2, 2, True, hashlib.sha256(b"new text").hexdigest()),
            (3, 2, 2, False, hashlib.sha256(b"new text").hexdigest()),
        ]
    index = DigestIndex(spark, index_dir)
    with index.as_table() as table:
        assert collect_sorted(spark.table(table).select("keep_id")) == [
            (2,),
            (10,),
            (11,),
        ]
        plan = get_executed_plan(
            index.unseen(
                batch_df.select(text_digest(col("text")).alias("digest")), table
            )
        )
    assert "SortMergeJoin" in plan and "LeftAnti" in plan and "Bucketed: true" in plan
    assert plan.count("Exchange") == 1
    with pytest.raises(ValueError):
        DigestIndex(spark, index_dir, buckets=4)


def test_compacted_index_joins_without_sort_and_returns_same_results(spark, tmp_path):
    uncompacted_index = DigestIndex(spark, str(tmp_path / "grown"), buckets=2)
    for start_id in (0, 40):
        uncompacted_index.admit(
            documents(spark, [(n, f"text {n}") for n in range(start_id, start_id + 60)])
        )
    compacted_index = uncompacted_index.compacted(str(tmp_path / "compact"), buckets=5)
    assert len(list((tmp_path / "compact/digests").glob("*.parquet"))) == 5

    batch_df = documents(spark, [(1000 + n, f"text {n}") for n in range(120)])
    for index, n_sorts in ((uncompacted_index, 2), (compacted_index, 1)):
        with index.as_table() as table:
            plan = get_executed_plan(
                index.unseen(
                    batch_df.select(text_digest(col("text")).alias("digest")), table
                )
            )
        assert plan.count("Sort [") == n_sorts
        canonical_ids = collect_sorted(
            index.admit(batch_df).select("doc_id", "keep_id")
        )
        assert canonical_ids == [
            (1000 + n, n if n < 100 else 1000 + n) for n in range(120)
        ]
    assert spark.conf.get(BUCKET_ORDERING_CONF) == "false"
    with pytest.raises(FileExistsError):
        uncompacted_index.compacted(str(tmp_path / "compact"))


def test_looks_up_existing_canonical_ids_only_when_needed_without_sorting_index(
    spark, monkeypatch
):
    plans = []

    def materialize_spy(df):
        plans.append(get_executed_plan(df))
        return materialize(df)

    monkeypatch.setattr(exact_dedup, "materialize", materialize_spy)
    index = DigestIndex(spark, buckets=2)
    index.admit(documents(spark, [(n, f"text {n}") for n in range(60)]))
    assert not plans
    index.admit(documents(spark, [(100 + n, f"text {n}") for n in range(40, 100)]))
    assert [(plan.count("Sort ["), plan.count("Exchange")) for plan in plans] == [
        (1, 1)
    ]


def test_deduplication_keeps_one_row_per_text_and_preserves_columns(spark):
    docs = documents(spark, WHITESPACE_VARIANTS + EDGE_CASE_DOCUMENTS)
    duplicate_rows = [(5, "a b"), (4, "a\x0bb"), (902, ""), (None, None)]
    deduplicated_df = drop_exact_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted(deduplicated_df) == sort_rows(
        {row for row in collect_sorted(docs) if row[:2] not in duplicate_rows}
    )


def test_empty_batch_returns_empty_result(spark):
    assert DigestIndex(spark).admit(documents(spark, [])).isEmpty()


def test_salted_join_spreads_skewed_key_across_partitions(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    skewed_df, _ = assign_row_numbers(spark.range(8000).select(lit(1).alias("key")))
    joined_df = salted_join(
        skewed_df, spark.range(3).selectExpr("int(id) AS key", "-id AS partner"), "key"
    )
    partition_counts = (
        joined_df.groupBy(spark_partition_id(), "partner").count().collect()
    )
    assert (
        sum(row["count"] for row in partition_counts) == 8000
        and max(row["count"] for row in partition_counts) < 4000
    )

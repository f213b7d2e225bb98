"""Test filtering with too many keys to broadcast: results are unchanged and unique documents are not shuffled."""

import pytest
from pyspark.sql.functions import coalesce, col

from basketry.llm.near_dedup import drop_near_duplicates
from basketry.llm.rows import filter_kept_documents, row_key
from basketry.operators import joins
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    documents,
    apply_random_edits,
    generate_text,
)
from tests.support import sort_rows, collect_sorted
from tests.work import measured


@pytest.fixture(autouse=True)
def broadcast_no_keys(monkeypatch, configure):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})


@pytest.mark.parametrize("filter_words", [1, joins.FILTER_WORDS])
def test_shuffles_only_dropped_and_duplicate_rows_unless_filter_is_saturated(
    spark, monkeypatch, filter_words
):
    monkeypatch.setattr(joins, "FILTER_WORDS", filter_words)
    docs = documents(
        spark,
        [
            *EDGE_CASE_DOCUMENTS,
            *((doc_id, f"text {doc_id}") for doc_id in range(1000, 3000)),
        ],
    )
    keep_condition = coalesce(col("doc_id") % 100 != 1, col("text").isNotNull())
    filtered_df = filter_kept_documents(
        docs, docs.select(row_key().alias("row_key"), keep_condition.alias("kept"))
    )
    with measured(spark) as metrics:
        actual = collect_sorted(filtered_df)
    assert (
        actual == sort_rows(set(docs.filter(keep_condition).collect()))
        and filtered_df.columns == docs.columns
    )
    assert (metrics.rows_shuffled < 200) == (filter_words > 1)


def test_drops_near_duplicates_without_broadcast_join(spark):
    originals = [(doc_id, generate_text(doc_id, 200)) for doc_id in range(20)]
    duplicates = [
        (None, apply_random_edits(generate_text(1, 200), 1, 0)),
        (31, apply_random_edits(generate_text(2, 200), 2, 0)),
        originals[3],
    ]
    assert collect_sorted(
        drop_near_duplicates(documents(spark, originals + duplicates))
    ) == collect_sorted(documents(spark, originals))

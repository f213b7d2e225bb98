"""Test that skew handling distributes hot keys across tasks without changing results."""

import pytest
from pyspark.sql.functions import col, spark_partition_id

from basketry.analytics import products
from basketry.operators import joins, ordering
from basketry.operators.frames import top_k_per_group
from basketry.operators.joins import skew_join
from tests.support import get_executed_plan, collect_sorted


@pytest.fixture
def skewed(spark):
    """Return a DataFrame of 30,000 rows, a third of which have key 0."""
    return spark.range(30_000, numPartitions=6).selectExpr(
        "id",
        "if(id % 3 = 0, 0, id % 500) AS key",
        "id % 2 AS number",
        "xxhash64(id) % 1000 AS value",
    )


@pytest.mark.parametrize(
    ("key", "within"), [("key", []), ("key", ["number"]), (None, [])]
)
def test_sliced_scan_matches_plain_window(skewed, monkeypatch, key, within):
    monkeypatch.setattr(ordering, "SLICE_ROWS", 500)
    order_by = ("number", "id")
    value_col = col("value")
    scan_kwargs = {
        kind: {kind: value_col} for kind in ("running", "totals", "previous", "first")
    }
    sliced_plan = ordering.plan_ordering(skewed, key, order_by)
    assert len(sliced_plan.slicing.cuts) > 10
    plain_plan = ordering.OrderingPlan(key, order_by)
    assert collect_sorted(
        sliced_plan.scan(skewed, within=within, **scan_kwargs)
    ) == collect_sorted(plain_plan.scan(skewed, within=within, **scan_kwargs))


def test_sliced_scan_preserves_order_beyond_double_precision(spark, monkeypatch):
    monkeypatch.setattr(ordering, "SLICE_ROWS", 20)
    df = spark.range(3000).selectExpr(
        "shiftleft(id % 3 - 1, 53) + id % 41 - 20 AS number", "xxhash64(id) AS id"
    )
    scanned_df = ordering.plan_ordering(df, None, ["number", "id"]).scan(df)
    assert [row_number for *_, row_number in collect_sorted(scanned_df)] == list(
        range(1, 3001)
    )


def test_hot_key_sort_is_split_across_tasks(skewed, monkeypatch, configure):
    monkeypatch.setattr(ordering, "SLICE_ROWS", 200)
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    scanned_df = ordering.plan_ordering(skewed, "key", ["number", "id"]).scan(skewed)
    tasks_pdf = scanned_df.withColumn("task", spark_partition_id()).toPandas()
    assert tasks_pdf[tasks_pdf.key == 0].task.value_counts(normalize=True).max() < 0.35


def test_skew_join_splits_hot_key_between_two_aggregations(skewed, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    joined_df = skew_join(skewed, skewed.groupBy("key").count(), "key")
    assert "skew=true" in get_executed_plan(
        joined_df.groupBy("key", "value").sum("count")
    )


def test_skew_join_never_broadcasts_left_side(skewed):
    small_left_df = skewed.limit(10)
    large_lookup_df = skewed.selectExpr("id AS key").where("key > 1")
    joined_df = skew_join(small_left_df, large_lookup_df, "key")
    assert "BuildLeft" not in get_executed_plan(joined_df)
    assert joined_df.count() == 5


def test_hot_keys_on_either_join_side_are_not_shuffled(spark):
    left_df = spark.range(90_000).selectExpr(
        "if(id % 2 = 0, 1, id) AS key", "'left' AS a"
    )
    right_df = spark.range(90_000).selectExpr(
        "if(id % 2 = 0, 3, id) AS key", "'right' AS b"
    )
    regular_df, *hot_key_dfs = (
        left.join(right, "key")
        for left, right in joins.split_hot_keys(left_df, right_df, "key")
    )
    assert [joined_df.count() for joined_df in (regular_df, *hot_key_dfs)] == [
        44_998,
        45_001,
        45_001,
    ]
    assert not any(
        "hashpartitioning" in get_executed_plan(joined_df) for joined_df in hot_key_dfs
    )


def test_top_k_per_group_applies_limit_before_shuffle(skewed):
    assert "row_number(), 3, Partial" in get_executed_plan(
        top_k_per_group(skewed, ["key"], ["id"], 3)
    )

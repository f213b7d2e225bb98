"""With auto-broadcast disabled, incremental cost scales with batch size and no task receives all rows of a hot key."""

import pytest
from pyspark.sql.functions import col

from basketry.analytics.sketches import approx_cumulative_reach
from basketry.models.marts import FACT_TABLE
from basketry.models.staging import stage_lines, stage_orders
from basketry.operators import joins
from basketry.quality.audits import reorder_flag_audit
from basketry.quality.lateness import stale_feature_audit
from basketry.quality.violations import check_relationships
from basketry.sources.dataset import Dataset
from basketry.sources.scratch import materialize
from basketry.streaming import lines, marts
from tests.samples import CLEAN_TABLES, START_TIME
from tests.support import write_tables
from tests.work import measured

N_ORDERS = N_COPIES = 3000
HISTORY_TABLES = {
    **CLEAN_TABLES,
    "raw_orders": [
        (order_id, order_id // 3, "prior", order_id % 3 + 1, 0, "08", None)
        for order_id in range(N_ORDERS)
    ],
    "raw_order_products_prior": [
        (order_id, product_id, 1, 0)
        for order_id in range(N_ORDERS)
        for product_id in (100, 101)
    ],
}
SMALL_DELIVERY = {
    "delivered_orders": [(5000, 7, "prior", 4, 0, "08", 1.0, 1, START_TIME)],
    "delivered_lines": [
        (order_id, 102, 3, 0, "prior", 1, START_TIME) for order_id in (1, 2500, 5000)
    ],
}


@pytest.fixture(autouse=True)
def shuffle_every_join(configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.fixture(scope="module")
def dataset(spark, tmp_path_factory):
    return Dataset(
        spark,
        write_tables(
            tmp_path_factory.mktemp("history"), HISTORY_TABLES | SMALL_DELIVERY
        ),
    )


@pytest.fixture(scope="module")
def hot_dir(tmp_path_factory):
    """Write skewed data where a third of the raw lines, and most delivered lines, duplicate one invalid line."""
    duplicates = [(7, 999, 2, 1)] * N_COPIES
    skewed_tables = {
        "raw_order_products_prior": HISTORY_TABLES["raw_order_products_prior"]
        + duplicates,
        "delivered_orders": [(7, 2, "prior", 2, 0, "09", None, 1, START_TIME)],
        "delivered_lines": SMALL_DELIVERY["delivered_lines"]
        + [(*line, "prior", 1, START_TIME) for line in duplicates],
    }
    return write_tables(tmp_path_factory.mktemp("hot"), HISTORY_TABLES | skewed_tables)


def test_small_delivery_updates_cumulative_reach_without_shuffling_history(
    spark, dataset, warehouse, tmp_path
):
    approx_cumulative_reach(
        spark, write_tables(tmp_path / "landed", HISTORY_TABLES), warehouse.folder
    )
    with measured(spark) as metrics:
        assert (
            approx_cumulative_reach(spark, dataset.folder, warehouse.folder)
            .filter("run_no = 1")
            .first()[2]
            == 3
        )
    assert metrics.rows_shuffled < N_ORDERS / 20


def test_small_micro_batch_does_not_shuffle_all_orders(spark, dataset, warehouse):
    batch_df = stage_lines(dataset.read).filter("source_eval_set = 'train'")
    job = marts.build_fact_job(batch_df, stage_orders(dataset.read), warehouse)
    with measured(spark) as metrics:
        job.store_batch(batch_df, 0)
    assert job.read().count() == 2 and metrics.rows_shuffled < N_ORDERS / 100


@pytest.mark.parametrize("broadcast_rows", [0, 100])
def test_micro_batch_with_late_lines_scans_orders_once(
    spark, dataset, warehouse, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    sparse_batch_df = materialize(
        stage_lines(dataset.read).filter(col("order_id").isin(50, N_ORDERS - 1))
    )
    job = marts.build_fact_job(sparse_batch_df, stage_orders(dataset.read), warehouse)
    with measured(spark) as metrics:
        job.store_batch(sparse_batch_df, 0)
    assert job.read().count() == 4 and metrics.rows_read < 1.1 * N_ORDERS


def test_batch_join_over_broadcast_limit_does_not_shuffle_hot_key_rows(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 100)
    batch_df = spark.range(150_000).selectExpr("if(id % 3 = 0, 0, id) AS id")
    with measured(spark) as metrics:
        join_pairs = joins.plan_batch_join(batch_df, spark.range(200_000), "id")
        assert [
            left_df.join(right_df, "id").count() for left_df, right_df in join_pairs
        ] == [100_000, 50_000]
    assert metrics.most_rows_received < 50_000


def test_lookup_join_over_broadcast_limit_does_not_shuffle_hot_or_unmatched_rows(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    skewed_df = spark.range(150_000).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "1 AS other"
    )
    lookup_df = spark.range(300).selectExpr(
        "id AS key", "1 AS other", "sign(id) AS found"
    )
    with measured(spark) as metrics:
        counts = dict(
            joins.lookup_join(skewed_df, lookup_df, ["key", "other"])
            .groupBy("found")
            .count()
            .collect()
        )
    assert counts == {0: 50_000, 1: 200, None: 99_800} and metrics.rows_shuffled < 1000

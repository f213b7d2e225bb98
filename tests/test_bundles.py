"""Large order histories are shuffled in bundles with bounded task sizes, without changing the results."""

import random

import pytest
from pyspark.sql.functions import count, spark_partition_id

from basketry.definitions import get_sql_definition
from basketry.learning import reorders, targets
from basketry.models import jobs
from basketry.models.sales import Sales
from basketry.operators import bundles, grouping, joins
from basketry.plans import build
from basketry.streaming.marts import stream_fact_append
from tests.samples import CLEAN_TABLES, START_TIME
from tests.support import assert_table_equal, run_sql, write_tables
from tests.work import measured

N_USERS, USER_ORDERS, BASKET = 500, 8, 10
N_ORDERS = N_USERS * USER_ORDERS
N_LINES = N_ORDERS * BASKET


@pytest.fixture(autouse=True)
def small_tasks(configure, monkeypatch):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(grouping, "TASK_ROWS", N_ORDERS - 1)
    monkeypatch.setattr(joins, "RANGE_ROWS", N_LINES // 4)


@pytest.fixture(scope="module")
def history_dir(tmp_path_factory):
    """Write random baskets, a few duplicate and orphaned rows, and a delivery with a new order and two late lines."""
    rng = random.Random(0)
    orders = []
    lines = {"prior": [], "train": []}
    for index, order_id in enumerate(rng.sample(range(1, 10**6), N_ORDERS)):
        user_id, order_index = divmod(index, USER_ORDERS)
        split = "train" if order_index == USER_ORDERS - 1 else "prior"
        gap_days = float(rng.randrange(30)) if order_index else None
        orders.append(
            (
                order_id,
                user_id,
                split,
                order_index + 1,
                rng.randrange(7),
                f"{rng.randrange(25):02}",
                gap_days,
            )
        )
        products = enumerate(rng.sample(range(100, 400), BASKET), start=1)
        lines[split] += [
            (order_id, product_id, position, rng.randrange(2))
            for position, product_id in products
        ]
    first_line = lines["prior"][0]
    delivered_keys = [first_line[:2], (first_line[0], 999), (10**6, 100), (10**6, 101)]
    tables = {
        "raw_orders": [*orders, orders[5]],
        "raw_order_products_prior": [*lines["prior"], first_line, (-1, 100, 1, 0)],
        "raw_order_products_train": lines["train"],
        "delivered_orders": [(10**6, *orders[9][1:], 1, START_TIME)],
        "delivered_lines": [
            (*key, 41, 0, "prior", 1, START_TIME) for key in delivered_keys
        ],
    }
    return write_tables(tmp_path_factory.mktemp("history"), CLEAN_TABLES | tables)


def measure_shuffle_bytes_per_line(spark, job, data_dir: str) -> float:
    """Return the job's shuffle bytes per order line, asserting that its output matches its SQL definition."""
    with measured(spark) as metrics:
        result = job(spark, data_dir).toArrow()
    assert_table_equal(result, run_sql(data_dir, get_sql_definition(job)))
    return metrics.bytes_shuffled / N_LINES


def test_repartition_by_task_routes_rows_unchanged(spark, monkeypatch, configure):
    monkeypatch.setattr(bundles, "HELD_ROWS", 8)
    monkeypatch.setattr(bundles, "BUNDLE_ROWS", 3)
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "4"})
    value_ranges = [
        (7, 7 + 2**bits - offset) for bits in (8, 16, 32) for offset in (0, 1)
    ]
    value_ranges += [
        (-(2**63), 2**63 - 1),
        (2**63 - 2, 2**63 - 1),
        (-(2**63), -(2**63)),
        (None, None),
    ]
    other_values = [("", 0.0), ("größe", -0.0), (None, float("nan")), ("prior", None)]
    rows = [
        (position, number, *other_values[position], task)
        for task, bounds in enumerate(value_ranges)
        for position, number in enumerate([*bounds, None, bounds[0]])
    ]
    schema = (
        f"place int, number bigint, text string, gap double, {bundles.TASK_COLUMN} int"
    )
    df = spark.createDataFrame([*rows, rows[0]], schema).coalesce(1)
    shuffled_df = bundles.repartition_by_task(
        df, len(value_ranges), "place"
    ).withColumn(bundles.TASK_COLUMN, spark_partition_id())
    assert sorted(repr(tuple(row)) for row in shuffled_df.collect()) == sorted(
        map(repr, [*rows, rows[0]])
    )
    assert bundles.repartition_by_task(df.filter("place < 0"), 2, "place").count() == 0


def test_range_partition_count_scales_with_rows_beyond_shuffle_partitions(
    spark, monkeypatch, configure
):
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 1000)
    configure({"spark.sql.shuffle.partitions": "2"})
    joined_df = joins.range_partitioned_join(
        spark.range(N_LINES), spark.range(N_LINES), "id", bundled=True
    )
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == N_LINES and max(partition_sizes) < joins.RANGE_ROWS


def test_bundled_shuffle_distributes_regular_keys_and_skips_hot_key(spark, monkeypatch):
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 1000)
    skewed_df = spark.range(N_LINES, numPartitions=8).selectExpr(
        "if(id % 2 = 0, 0, nullif(id, 1)) AS key"
    )
    lookup_df = spark.range(100).selectExpr("id AS key", "1 AS found")
    partitioned_df = grouping.aggregate_by_key(
        skewed_df, ["key"], lambda df, _: df, lookup_df
    )
    partition_stats = (
        partitioned_df.groupBy(spark_partition_id())
        .agg(count("*"), count("found"))
        .collect()
    )
    _, sizes, match_counts = zip(*partition_stats, strict=True)
    assert (
        sum(sizes) == N_LINES
        and max(sizes) < N_LINES / 8
        and sum(match_counts) == N_LINES // 2 + 49
    )


def test_next_basket_prediction_stays_within_shuffle_budget(spark, history_dir):
    with measured(spark) as metrics:
        assert (
            reorders.next_basket_prediction(spark, history_dir)
            .filter("size(product_ids) > 0")
            .count()
            == N_USERS
        )
    assert metrics.bytes_shuffled / N_LINES < 40


def test_bundling_preserves_candidate_histories_and_repeat_basket_baseline(
    spark, odd_dir, monkeypatch
):
    sales = Sales(spark, odd_dir)
    baseline = targets.repeat_basket_baseline
    monkeypatch.setattr(grouping, "TASK_ROWS", 10**6)
    unbundled = reorders.build_candidate_histories(
        sales, targets.get_target_orders(sales)
    ).toArrow()
    monkeypatch.setattr(grouping, "TASK_ROWS", sales.orders().count() // 3)
    monkeypatch.setattr(joins, "RANGE_ROWS", sales.lines.count() // 3)
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 8)
    monkeypatch.setattr(joins, "HOT_KEY_HITS", 8)
    bundled = reorders.build_candidate_histories(
        sales, targets.get_target_orders(sales)
    ).toArrow()
    assert_table_equal(bundled.select(unbundled.column_names), unbundled)
    assert_table_equal(
        baseline(spark, odd_dir).toArrow(),
        run_sql(odd_dir, get_sql_definition(baseline)),
    )


def test_dim_user_and_warehouse_build_stay_within_shuffle_budget(spark, history_dir):
    assert measure_shuffle_bytes_per_line(spark, jobs.dim_user, history_dir) < 1.5
    assert (
        measure_shuffle_bytes_per_line(spark, build.build_warehouse, history_dir) < 15
    )


def test_user_product_features_stay_within_shuffle_budget(spark, history_dir):
    assert (
        measure_shuffle_bytes_per_line(
            spark, jobs.fct_user_product_features, history_dir
        )
        < 14
    )


def test_fact_orders_stays_within_shuffle_budget(spark, history_dir):
    assert measure_shuffle_bytes_per_line(spark, jobs.fact_orders, history_dir) < 8

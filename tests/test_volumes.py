"""Test that full-history jobs stay within shuffle and storage budgets and match their SQL definitions."""

import random
from pathlib import Path

import pytest

from basketry.definitions import get_sql_definition
from basketry.learning import reorders, targets
from basketry.models import jobs, marts
from basketry.models.sales import Sales
from basketry.models.staging import stage_lines, stage_orders
from basketry.operators import checks, grouping, joins
from basketry.plans.quarantine import split_valid_and_quarantined
from basketry.quality.audits import reorder_flag_audit
from basketry.quality.lateness import stale_feature_audit
from basketry.quality.violations import check_unique
from basketry.sources.dataset import Dataset
from tests.samples import CLEAN_TABLES, START_TIME
from tests.support import assert_table_equal, collect_sorted, run_sql, write_tables
from tests.work import WorkloadMetrics, measured

N_ORDERS, BASKET = 1000, 30
N_LINES = N_ORDERS * BASKET


@pytest.fixture(autouse=True)
def shuffle_every_join(configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(grouping, "TASK_ROWS", 2000)


@pytest.fixture(scope="module")
def history_dir(tmp_path_factory):
    """Write a dataset of large baskets with no repeat purchases, plus a few duplicate, orphaned and late rows."""
    rng, orders, lines = random.Random(0), [], []
    for user_id in range(N_ORDERS // 4):
        for order_index, eval_set in enumerate(["prior", "prior", "prior", "train"]):
            orders.append(
                (
                    4 * user_id + order_index,
                    user_id,
                    eval_set,
                    order_index + 1,
                    rng.randrange(7),
                    str(rng.randrange(24)),
                    None,
                )
            )
        products = enumerate(rng.sample(range(100, 400), 4 * BASKET))
        lines += [
            (4 * user_id + index // BASKET, product_id, index % BASKET + 1, 0)
            for index, product_id in products
        ]
    tables = {
        "raw_products": [
            (product_id, f"Product {product_id}", 1, product_id % 2 + 1)
            for product_id in range(100, 400)
        ],
        "raw_orders": [*orders, orders[5]],
        "raw_order_products_prior": [
            *lines,
            lines[0],
            (1, lines[0][1], 40, 0),
            (2, 999, 40, 1),
            (-1, 100, 1, 0),
        ],
        "raw_order_products_train": [
            (3, lines[1][1], 40, 1),
            (*lines[2][:2], 0, 0),
            (7, 100, 40, 9),
        ],
        "delivered_orders": [
            (9, 1, *orders[9][2:], 1, START_TIME),
            (5000, 1, *orders[9][2:], 1, START_TIME),
        ],
        "delivered_lines": [
            (order_id, 102, 41, 0, "prior", 1, START_TIME) for order_id in (1, 5000)
        ],
    }
    tables["delivered_orders"].append((5000, 2, *orders[9][2:], 1, START_TIME))
    return write_tables(tmp_path_factory.mktemp("history"), CLEAN_TABLES | tables)


def measure_work(spark, job, data_dir: str, *args) -> WorkloadMetrics:
    with measured(spark) as metrics:
        result = job(spark, data_dir, *args).toArrow()
    assert len(result)
    assert_table_equal(result, run_sql(data_dir, get_sql_definition(job)))
    return metrics


def test_unique_check_with_violations_shuffles_less_than_key_size(spark):
    models = {"model": spark.range(50_000).selectExpr("md5(string(id % 49999)) AS key")}
    with measured(spark) as metrics:
        report = checks.run_checks(models, [checks.Unique("model", "key")])
        violations = collect_sorted(report.offenders(spark, models))
    assert violations == [("model", "unique", "key", models["model"].first().key, 2)]
    assert report.results[0][1] == 1 and metrics.bytes_shuffled < 16 * 50_000


def test_find_duplicate_keys_is_exact_with_hash_collisions_nulls_and_hot_key(
    spark, monkeypatch
):
    monkeypatch.setattr(grouping, "FINGERPRINT_BITS", 12)
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 1000)
    keys_df = spark.range(20_000).selectExpr(
        "if(id % 2 = 0, 0, nullif(id % 19996, 1)) AS a", "'b' AS b"
    )
    with measured(spark) as metrics:
        assert collect_sorted(grouping.find_duplicate_keys(keys_df)) == [
            (None, "b", 2),
            (0, "b", 10_000),
            (3, "b", 2),
        ]
    assert metrics.most_rows_received < 10_000


def test_quarantine_shuffles_full_rows_only_for_suspect_lines(
    spark, history_dir, monkeypatch
):
    def run_quarantine() -> tuple[WorkloadMetrics, list]:
        with measured(spark) as metrics:
            valid_tables, quarantined_df = split_valid_and_quarantined(
                Dataset(spark, history_dir).raw_tables()
            )
        return metrics, [
            collect_sorted(df) for df in (*valid_tables.values(), quarantined_df)
        ]

    metrics, prefiltered_result = run_quarantine()
    assert metrics.rows_shuffled < 1.5 * N_LINES
    monkeypatch.setattr(grouping, "TASK_ROWS", 2 * N_LINES)
    assert prefiltered_result == run_quarantine()[1]


def test_stored_hash_key_uses_under_twenty_bytes_per_row(spark, warehouse):
    warehouse.store(
        "keys",
        spark.range(N_LINES, numPartitions=1).selectExpr(
            "id", "md5(string(id)) AS key"
        ),
    )
    assert (
        sum(file.stat().st_size for file in Path(warehouse.folder).rglob("*.parquet"))
        < 20 * N_LINES
    )


def test_feature_build_bounds_task_size_under_user_skew(
    spark, history_dir, monkeypatch
):
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 2000)
    fact_df = jobs.fact_orders(spark, history_dir).replace(
        list(range(80)), 0, subset="user_id"
    )
    with measured(spark) as metrics:
        features = collect_sorted(
            marts.build_user_product_features(fact_df, is_stored=True)
        )
    assert metrics.most_rows_received < N_LINES / 8
    assert features == collect_sorted(
        marts.build_features_from_totals(marts.feature_totals(fact_df))
    )


def test_labeling_reorder_candidates_adds_no_shuffle(spark, history_dir):
    sales = Sales(spark, history_dir)
    columns = ["user_id", "product_id", "label"]
    with measured(spark) as metrics:
        candidates = reorders.build_candidate_histories(
            sales, targets.get_target_orders(sales)
        ).toArrow()
    assert metrics.rows_shuffled < 3 * len(candidates)
    expected = run_sql(
        history_dir, get_sql_definition(targets.reorder_labeled_features)
    )
    assert_table_equal(candidates.select(columns), expected.select(columns))


def test_stale_feature_audit_aggregates_only_pairs_from_missed_orders(
    spark, history_dir
):
    assert (
        measure_work(spark, stale_feature_audit, history_dir).rows_shuffled
        < 1.5 * N_LINES
    )


def test_reorder_flag_audit_shuffles_valid_lines_twice(spark, history_dir):
    assert (
        measure_work(spark, reorder_flag_audit, history_dir).rows_shuffled
        < 2.5 * N_LINES
    )


def test_date_key_adds_no_shuffle_bytes_to_fact_table(spark, history_dir):
    read_table = Dataset(spark, history_dir).read
    fact_df = marts.build_clustered_fact(
        stage_lines(read_table), stage_orders(read_table)
    )
    with measured(spark) as metrics_with_key:
        assert_table_equal(
            fact_df.toArrow(),
            run_sql(history_dir, get_sql_definition(jobs.fact_orders)),
        )
    with measured(spark) as metrics_without_key:
        fact_df.drop("date_key").toArrow()
    assert metrics_with_key.bytes_shuffled == metrics_without_key.bytes_shuffled


def test_duplicate_fact_key_check_uses_one_join_without_shuffling_all_keys(
    spark, history_dir
):
    metrics = measure_work(spark, check_unique, history_dir)
    assert (
        metrics.rows_shuffled < 2.5 * N_LINES and metrics.bytes_shuffled < 32 * N_LINES
    )

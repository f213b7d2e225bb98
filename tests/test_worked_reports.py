"""Test reports and audits against hand-computed results on a small synthetic dataset with ties, duplicates and orphan keys."""

from datetime import timedelta

import pytest

from basketry.analytics import baskets, customers, products
from basketry.learning.targets import repeat_basket_baseline
from basketry.quality import audits, lateness, violations
from tests.samples import START_TIME
from tests.support import sort_rows, collect_sorted, write_tables

EXAMPLE_TABLES = {
    "raw_orders": [
        *[(1, 1, "prior", 1, 0, "08", None)] * 2,
        (2, 1, "prior", 2, 1, "13", 4.0),
        (3, 1, "prior", 2, 1, " 13", 2.0),
        (5, 1, "train", 4, 6, "24", None),
        (9, 2, "prior", 2, 0, "08", -1.0),
        (8, 2, "test", 3, 0, "08", 6.0),
        (7, 3, "prior", 1, 7, "18", 3.0),
    ],
    "raw_order_products_prior": [
        *[(1, 10, 1, 0), (1, 20, 2, 0)],
        *[(2, 10, 1, 1), (2, 10, 1, 1), (2, 30, 2, 1)],
        *[(3, 20, 1, 1), (3, 10, 1, 1), (3, 99, 3, 0)],
        (9, 20, 1, 0),
        (77, 30, 1, 2),
    ],
    "raw_order_products_train": [(5, 10, 1, 1), (5, 30, 2, 1), (9, 20, 2, 1)],
    "raw_products": [
        (10, "A", 1, 1),
        (10, "A", 1, 1),
        (20, "B", 1, 2),
        (30, "C", 9, 2),
        (40, "D", 1, 1),
    ],
    "raw_aisles": [(1, "one")],
    "raw_departments": [(1, "first"), (2, "second")],
    "delivered_orders": [
        (20, 3, "prior", 2, 0, "08", 1.0, 1, START_TIME + timedelta(days=10)),
        (15, 2, "prior", 4, 0, "08", 1.0, 2, START_TIME + timedelta(days=2)),
    ],
    "delivered_lines": [
        (20, 10, 1, 0, "prior", 1, START_TIME + timedelta(days=10)),
        (1, 30, 3, 0, "prior", 1, START_TIME + timedelta(days=9)),
        (15, 20, 1, 1, "prior", 1, START_TIME + timedelta(days=10)),
        (20, 40, 2, 0, "prior", 2, START_TIME + timedelta(days=3)),
    ],
}

BUSY_HOURS = {(0, 8): (3, 2, 2, 3, 1.5), (1, 13): (2, 1, 2, 5, 2.5)}

EXPECTED_ROWS_BY_REPORT = {
    baskets.basket_summary: [
        (1, 1, 2, 0, 1, 2, 0, 10),
        (2, 1, 2, 2, 2, 2, 1, 10),
        (3, 1, 3, 2, 1, 2, 2 / 3, 10),
        (5, 1, 2, 2, 2, 2, 1, 10),
        (7, 3, 0, 0, 0, 0, None, None),
        (8, 2, 0, 0, 0, 0, None, None),
        (9, 2, 1, 1, 1, 1, 1, 20),
    ],
    baskets.cart_aisle_transitions: [(1, 1, 2, 1 / 2), (1, 9, 2, 1 / 2)],
    baskets.consecutive_basket_overlap: [
        (2, 1, 1, 1, 1, 1, 1 / 3),
        (3, 1, 2, 1, 2, 1, 1 / 4),
        (5, 1, 3, 1, 1, 2, 1 / 4),
    ],
    baskets.department_mix_by_time_of_day: [
        (True, "morning", 1, 1, 1 / 3, 7 / 9),
        (True, "morning", 2, 2, 2 / 3, 7 / 6),
        (False, "afternoon", 1, 2, 1 / 2, 7 / 6),
        (False, "afternoon", 2, 2, 1 / 2, 7 / 8),
    ],
    baskets.reorder_rate_by_cart_position: [
        (1, 7, 5, 5 / 7, 5 / 7),
        (2, 4, 3, 3 / 4, 8 / 11),
        (3, 1, 0, 0, 8 / 12),
    ],
    baskets.time_of_week_demand: [
        (day, hour, *BUSY_HOURS.get((day, hour), (0, 0, 0, 0, None)))
        for day in range(7)
        for hour in range(24)
    ],
    products.catalog_cube: [
        ("department_aisle", 1, 1, 4, 4, 1, 3 / 4),
        ("department_aisle", 2, 1, 3, 3, 2, 2 / 3),
        ("department_aisle", 2, 9, 2, 2, 1, 1),
        ("department", 1, None, 4, 4, 1, 3 / 4),
        ("department", 2, None, 5, 5, 2, 4 / 5),
        ("aisle", None, 1, 7, 5, 2, 5 / 7),
        ("aisle", None, 9, 2, 2, 1, 1),
        ("total", None, None, 9, 5, 2, 7 / 9),
    ],
    products.product_abc_classes: [
        (10, 4, 1, 4 / 11, "A"),
        (20, 3, 2, 7 / 11, "A"),
        (30, 3, 3, 10 / 11, "A"),
        (99, 1, 4, 1, "B"),
    ],
    products.product_repeat_drivers: [
        (10, "A", 4, 1, 1, 3 / 4, 1, 1),
        (20, "B", 3, 2, 1, 2 / 3, 1 / 2, 1),
        (30, "C", 2, 1, 1, 1, 1, 1),
        (40, "D", 0, 0, 0, None, None, 4),
    ],
    products.product_repurchase_interval: [
        (10, 3, 1, 2, 2),
        (20, 1, 1, 6, 6),
        (30, 1, 1, 2, 2),
    ],
    products.top_products_per_aisle: [
        (1, 1, "one", 10, "A", 4, 4 / 7),
        (1, 2, "one", 20, "B", 3, 3 / 7),
        (9, 1, None, 30, "C", 3, 1),
    ],
    customers.retention_by_order_count: [
        (1, 3, 1, 2 / 3, 0),
        (2, 2, 2 / 3, 1 / 2, 5),
        (3, 1, 1 / 3, 1, 6),
        (4, 1, 1 / 3, 0, 6),
    ],
    customers.segment_behavior: [
        ("occasional", 2, 6, 10, 2, 7 / 10, 3),
        ("one_time", 1, 1, 0, None, None, 3),
    ],
    customers.user_product_recency: [
        (1, 10, 4, 1, 0, 4, 4),
        (1, 20, 2, 1 / 2, 1, 1, 0),
        (1, 30, 2, 1 / 2, 0, 1, 1),
        (1, 99, 1, 1 / 4, 1, 1, 0),
        (2, 20, 1, 1, 0, 1, 1),
    ],
    customers.user_staples: [(1, 1, 10, 4, 4, 1)],
    repeat_basket_baseline: [(1, 5, 3, 2, 1, 2 / 5)],
    audits.basket_rule_audit: [
        (2, "bad_positions", 3),
        (3, "bad_positions", 3),
        (5, "no_time_slot", 2),
        (7, "no_lines", 0),
        (9, "wrong_table", 2),
        (9, "in_both_tables", 2),
    ],
    audits.order_history_audit: [
        (3, "repeated_number", 1, 2),
        (5, "skipped_number", 1, 4),
        (5, "gap_missing", 1, 4),
        (7, "gap_on_first", 3, 1),
        (8, "id_not_rising", 2, 3),
        (9, "bad_start", 2, 2),
        (9, "gap_negative", 2, 2),
    ],
    audits.reorder_flag_audit: [
        (2, 30, "prior", 1, 2, 1, 0),
        (9, 20, "train", 2, 2, 1, 0),
    ],
    audits.row_count_audit: [
        ("prior", 10, 1, 2, 11, 2, 4, 4, 5),
        ("train", 3, 0, 0, 3, 2, 2, 3, 3),
        ("all", 13, 1, 2, 14, 2, 5, 4, 5),
    ],
    violations.check_relationships: [
        ("stg_order_products", "order_id", 77, 77),
        ("stg_order_products", "product_id", 3, 99),
        ("stg_products", "aisle_id", 30, 9),
        ("fact_orders", "product_id", 3, 99),
    ],
    lateness.late_line_audit: [
        (1, 1, 9, 2, True),
        (2, 15, 20, 1, False),
        (2, 20, 20, 1, True),
    ],
    lateness.stale_feature_audit: [
        (1, 30, 2, 2, 1),
        (2, 20, 2, 1, 2),
        (3, 40, 0, 1, 2),
    ],
    lateness.delivery_lateness: [
        ("delivered_lines", 1, 3, 0, 0, 0),
        ("delivered_lines", 2, 1, 1, 0, 7 * 24),
        ("delivered_orders", 1, 1, 0, 0, 0),
        ("delivered_orders", 2, 1, 1, 1, 8 * 24),
    ],
}


@pytest.fixture(scope="module")
def shop_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("shop"), EXAMPLE_TABLES)


@pytest.mark.parametrize("job", EXPECTED_ROWS_BY_REPORT, ids=lambda job: job.__name__)
def test_report_matches_expected_rows(spark, shop_dir, job):
    assert collect_sorted(job(spark, shop_dir)) == [
        pytest.approx(row) for row in sort_rows(EXPECTED_ROWS_BY_REPORT[job])
    ]


def test_column_profile_matches_expected_statistics(spark, shop_dir):
    profile = {
        row[:2]: row[2:]
        for row in collect_sorted(audits.column_profile(spark, shop_dir))
    }
    assert len(profile) == 23
    assert profile["raw_orders", "order_hour_of_day"] == ("string", 8, 0, 5, 2, 3)
    assert profile["raw_orders", "days_since_prior_order"] == ("double", 8, 3, 5, -1, 6)

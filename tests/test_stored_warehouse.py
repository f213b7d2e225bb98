"""Test a built warehouse: SQL queries, checks on stored tables, extra source columns, and user erasure."""

import pytest
from basketry.models.marts import FACT_TABLE, FEATURES_TABLE
from basketry.plans.quarantine import QUARANTINE_TABLE, quarantine_then_build
from basketry.quality import violations
from basketry.sources.warehouse import Table
from tests.samples import CLEAN_TABLES, START_TIME, make_tables_with_rows
from tests.support import collect_sorted, write_tables

# Order 40 is new. The line for order 10 arrives late with an unknown product, and order 30 is duplicated under user 2.
DELIVERED_TABLES = {
    "delivered_orders": [
        (40, 3, "prior", 2, 0, "08", 1.0, 1, START_TIME),
        (30, 2, "prior", 3, 0, "08", 1.0, 1, START_TIME),
    ],
    "delivered_lines": [
        (40, 100, 1, 0, "train", 1, START_TIME),
        (10, 999, 3, 0, "prior", 1, START_TIME),
    ],
}


def test_quarantines_invalid_rows_and_cascades_to_dependent_rows(
    spark, tmp_path, warehouse
):
    dirty_tables = make_tables_with_rows(
        raw_aisles=[(5, "")],
        raw_products=[(105, "On a nameless shelf", 5, 1)],
        raw_orders=[(31, 3, "prior", 2, 0, "noon", 1.0), CLEAN_TABLES["raw_orders"][0]],
        raw_order_products_prior=[(31, 100, 1, 0), (30, 105, 2, 0), (30, 102, 0, 9)],
        raw_order_products_train=[(10, 100, 0, 0)] * 2,
    )
    report_df = quarantine_then_build(
        spark, write_tables(tmp_path / "data", dirty_tables), warehouse.folder
    )
    assert {row.run_status for row in report_df.collect()} == {
        "passed"
    } and warehouse.table("catalog").exists()
    assert {name: collect_sorted(warehouse.read(name)) for name in CLEAN_TABLES} == {
        name: sorted(CLEAN_TABLES[name]) for name in CLEAN_TABLES
    }
    assert collect_sorted(
        warehouse.read(QUARANTINE_TABLE).select(
            "table_name", "reason", "order_id", "product_id", "aisle_id"
        )
    ) == [
        ("raw_aisles", "missing", None, None, 5),
        ("raw_order_products_prior", "invalid", 30, 102, None),
        ("raw_order_products_prior", "orphan", 30, 105, None),
        ("raw_order_products_prior", "orphan", 31, 100, None),
        *[("raw_order_products_train", "duplicate", 10, 100, None)] * 2,
        ("raw_orders", "duplicate", 10, None, None),
        ("raw_orders", "invalid", 31, None, None),
        ("raw_products", "orphan", None, 105, 5),
    ]

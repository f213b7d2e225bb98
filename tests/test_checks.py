"""Tests for the data quality check operators, and for the declared checks against injected faults."""

from collections import Counter

import pytest

from basketry.models.expectations import ALL_CHECKS, MART_CHECKS, STAGING_CHECKS
from basketry.models.registry import NamedTables
from basketry.operators import checks
from basketry.operators.frames import create_local_dataframe
from basketry.sources.dataset import Dataset
from tests.samples import make_tables_with_rows
from tests.support import write_tables


def test_declared_checks_are_complete():
    assert (len(STAGING_CHECKS), len(MART_CHECKS), len(set(ALL_CHECKS))) == (32, 37, 69)
    assert Counter(check.name for check in ALL_CHECKS) == {
        "not_null": 39,
        "unique": 9,
        "accepted_values": 9,
        "relationships": 10,
        "unique_combination": 1,
        "accepted_range": 1,
    }


def test_run_checks_counts_violations_per_check(spark):
    child_rows = [
        (1, "a"),
        (1, "a"),
        (2, "b"),
        (7, "B"),
        (7, "B "),
        (7, "B"),
        (None, None),
        (None, None),
    ]
    models = {
        "child": create_local_dataframe(spark, child_rows, "id bigint, tag string"),
        "parent": create_local_dataframe(
            spark, [(1,), (2,), (2,), (3,), (None,)], "key bigint"
        ),
    }
    expected = {
        checks.NotNull("child", "id"): 2,
        checks.Unique("child", "id"): 2,
        checks.Unique("parent", "key"): 1,
        checks.UniqueCombination("child", "id,tag"): 3,
        checks.AcceptedValues("child", "tag", ("a", "b")): 2,
        checks.AcceptedRange("child", "id", 1, 7): 0,
        checks.AcceptedRange("child", "id", 1, 7, inclusive=False): 5,
        checks.Relationship("child", "id", "parent", "key"): 3,
        checks.Relationship("child", "id", "parent", "key", allow_null=False): 5,
    }
    report = checks.run_checks(models, list(expected))
    assert dict(report.results) == expected
    assert {check: check.violations(models).count() for check in expected} == expected
    with pytest.raises(checks.ChecksFailedError, match="8 of 9 checks failed"):
        report.raise_if_failed()


@pytest.mark.parametrize(
    ("extra_rows", "failing"),
    [
        pytest.param(
            {"raw_order_products_prior": [(99, 100, 1, 0), (10, 999, 3, 0)]},
            {
                "stg_order_products.order_id relationships",
                "stg_order_products.product_id relationships",
                "fact_orders.product_id relationships",
                "fct_user_product_features.product_id relationships",
            },
            id="an unknown product reaches the marts and an unknown order does not",
        ),
        pytest.param(
            {"raw_order_products_train": [(10, 100, 1, 0)]},
            {"fact_orders.order_product_key unique"},
            id="a line in both splits",
        ),
        pytest.param(
            {
                "raw_orders": [(40, 4, "prior", 1, 0, "24", None)],
                "raw_order_products_prior": [(40, 100, 1, 2)],
            },
            {
                "stg_orders.order_hour_of_day accepted_values",
                "stg_order_products.reordered accepted_values",
                "fact_orders.reordered accepted_values",
                "fct_user_product_features.reorder_rate accepted_range",
            },
            id="an hour and a flag out of range",
        ),
        pytest.param(
            {
                "raw_aisles": [(1, "fresh produce")],
                "raw_products": [(105, "Stray", 9, 1)],
            },
            {
                "stg_aisles.aisle_id unique",
                "dim_product.product_id unique",
                "stg_products.aisle_id relationships",
                "dim_product.aisle not_null",
            },
            id="a repeated and a missing aisle",
        ),
    ],
)
def test_injected_fault_fails_only_expected_checks(
    spark, tmp_path, extra_rows, failing
):
    models = NamedTables.of(
        Dataset(spark, write_tables(tmp_path, make_tables_with_rows(**extra_rows)))
    )
    report = checks.run_checks(models, ALL_CHECKS)
    assert {
        f"{check.model}.{check.column} {check.name}"
        for check, n_violations in report.results
        if n_violations
    } == failing

"""Test sketch-based estimates against exact results."""

from collections import defaultdict

import pytest

from basketry.analytics import sketches
from tests.samples import START_TIME, make_tables_with_rows
from tests.support import collect_sorted, fetch_sql_rows, write_tables

ALL_LINES_SQL = (
    "(FROM raw_order_products_prior UNION ALL FROM raw_order_products_train)"
)


@pytest.fixture(params=["medium_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_close(estimates: dict, exact_counts: dict) -> None:
    assert estimates.keys() == exact_counts.keys()
    assert all(
        abs(estimates[key] - count) <= max(2, 0.05 * count)
        for key, count in exact_counts.items()
    )


def test_approx_product_buyers_is_within_tolerance(spark, data_dir):
    expected = fetch_sql_rows(
        data_dir,
        f"""SELECT product_id, count(*), count(DISTINCT user_id)
            FROM {ALL_LINES_SQL} JOIN (SELECT DISTINCT * FROM raw_orders) USING (order_id) GROUP BY ALL ORDER BY ALL""",
    )
    actual = collect_sorted(sketches.approx_product_buyers(spark, data_dir))
    assert_close(
        {row[:2]: row[2] for row in actual}, {row[:2]: row[2] for row in expected}
    )


def test_approx_reach_per_aisle_and_run_is_within_tolerance(spark, data_dir):
    buyers = defaultdict(set)
    for aisle_id, run, user_id in fetch_sql_rows(
        data_dir,
        f"""SELECT DISTINCT aisle_id, greatest(0, l.delivery_no, o.delivery_no), user_id
            FROM (FROM {ALL_LINES_SQL} UNION ALL BY NAME FROM delivered_lines) l
            JOIN (FROM raw_orders UNION ALL BY NAME FROM delivered_orders) o USING (order_id)
            JOIN raw_products USING (product_id)""",
    ):
        buyers[aisle_id, run].add(user_id)
    cumulative_buyers = {
        (aisle_id, run): set().union(
            *(buyers.get((aisle_id, r), ()) for r in range(run + 1))
        )
        for aisle_id, run in buyers
    }
    actual = collect_sorted(sketches.approx_cumulative_reach(spark, data_dir))
    assert_close(
        {row[:2]: row[2] for row in actual},
        {key: len(users) for key, users in buyers.items()},
    )
    assert_close(
        {row[:2]: row[3] for row in actual},
        {key: len(users) for key, users in cumulative_buyers.items()},
    )


def test_cumulative_reach_reuses_stored_sketches(spark, clean_dir, tmp_path, warehouse):
    sketches.approx_cumulative_reach(spark, clean_dir, warehouse.folder)
    next_day_tables = make_tables_with_rows(
        delivered_lines=[(30, 100, 2, 0, "prior", 1, START_TIME)]
    )
    tables_without_old_lines = {
        name: rows
        for name, rows in next_day_tables.items()
        if "order_products" not in name
    }
    reach_df = sketches.approx_cumulative_reach(
        spark, write_tables(tmp_path, tables_without_old_lines), warehouse.folder
    )
    assert collect_sorted(reach_df.filter("aisle_id = 1")) == [
        (1, 0, 2, 2),
        (1, 1, 1, 3),
    ]


def test_quantile_rank_error_is_within_half_a_percentile(spark, data_dir):
    values_by_group = defaultdict(list)
    for weekday, basket_size, gap_days in fetch_sql_rows(
        data_dir,
        f"""SELECT order_dow, nullif(count(DISTINCT product_id), 0), days_since_prior_order
            FROM raw_orders LEFT JOIN {ALL_LINES_SQL} USING (order_id) GROUP BY order_id, order_dow, days_since_prior_order""",
    ):
        for measure, value in (("basket_size", basket_size), ("gap_days", gap_days)):
            if value is not None:
                values_by_group[weekday, measure].append(value)
    actual = collect_sorted(sketches.approx_basket_quantiles(spark, data_dir))
    assert [row[:3] for row in actual] == [
        (*group_key, p)
        for group_key in sorted(values_by_group)
        for p in (25, 50, 75, 90, 99)
    ]
    for weekday, measure, percentile, n_values, estimate in actual:
        group_values = values_by_group[weekday, measure]
        assert n_values == len(group_values)
        assert estimate in group_values
        assert (
            100 * sum(value < estimate for value in group_values)
            <= (percentile + 0.5) * n_values
        )
        assert (
            100 * sum(value <= estimate for value in group_values)
            >= (percentile - 0.5) * n_values
        )

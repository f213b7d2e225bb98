"""Models must beat their baselines on holdout users, avoid data leakage, and handle dirty and missing rows."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from basketry.definitions import get_sql_definition
from basketry.learning.cadence import next_order_gap_prediction
from basketry.learning.recommendations import product_recommendations
from basketry.learning.reorders import next_basket_prediction, reorder_prediction
from basketry.learning.substitutes import product_substitutes
from basketry.learning.targets import reorder_labeled_features, repeat_basket_baseline
from basketry.learning.tastes import user_taste_clusters
from tests.samples import CLEAN_TABLES, generate_dirty_tables
from tests.support import collect_sorted, run_sql, fetch_sql_rows, write_tables


def quality(warehouse, job) -> dict[str, tuple]:
    return {
        row.measure: (row.model, row.baseline)
        for row in warehouse.read(f"{job.__name__}_quality").collect()
    }


def area_under_roc(labels, scores) -> float:
    n_positives = labels.sum()
    u_statistic = scores.rank()[labels == 1].sum() - n_positives * (n_positives + 1) / 2
    return u_statistic / (n_positives * (len(labels) - n_positives))


def products_per_user(data_dir: str, table: str) -> dict[int, set]:
    sql = f"SELECT user_id, list(product_id) FROM {table} JOIN raw_orders USING (order_id) GROUP BY ALL"
    return defaultdict(
        set, {user: set(products) for user, products in fetch_sql_rows(data_dir, sql)}
    )


def test_reorder_prediction_beats_purchase_count_baseline(spark, medium_dir, warehouse):
    scored = reorder_prediction(spark, medium_dir, warehouse.folder).toPandas()
    candidates = run_sql(
        medium_dir, get_sql_definition(reorder_labeled_features)
    ).to_pandas()
    merged = scored.merge(
        candidates, on=["user_id", "product_id", "label"], validate="1:1"
    )
    assert len(merged) == len(scored) == len(candidates)
    assert merged.probability.between(0, 1).all()
    expected_roles = np.select(
        [merged.eval_set == "test", merged.user_id % 5 == 0],
        ["score", "holdout"],
        "fit",
    )
    assert (merged.role == expected_roles).all()

    holdout = merged[merged.role == "holdout"]
    base_rate = merged[merged.role == "fit"].label.mean()
    aucs = [
        area_under_roc(holdout.label, holdout[score_col])
        for score_col in ("probability", "times_purchased")
    ]
    errors = [
        ((prediction - holdout.label) ** 2).mean()
        for prediction in (holdout.probability, base_rate)
    ]
    assert aucs[0] > aucs[1] + 0.05
    assert errors[0] < 0.9 * errors[1]
    reported = quality(warehouse, reorder_prediction)
    assert reported["holdout_auc"] == pytest.approx(aucs, abs=0.005)
    assert reported["holdout_squared_error"] == pytest.approx(errors)


def test_holdout_labels_do_not_leak_into_reorder_model(spark, odd_dir, tmp_path):
    tables = generate_dirty_tables()
    holdout_order_ids = {
        order[0] for order in tables["raw_orders"] if order[1] % 5 == 0
    }
    tables["raw_order_products_train"] = [
        row
        for row in tables["raw_order_products_train"]
        if row[0] not in holdout_order_ids
    ]
    original, altered = (
        collect_sorted(reorder_prediction(spark, data_dir))
        for data_dir in (odd_dir, write_tables(tmp_path, tables))
    )
    assert [row[3] for row in original] != [row[3] for row in altered]
    assert [row[4] for row in original] == pytest.approx(
        [row[4] for row in altered], abs=1e-6
    )


def test_next_basket_prediction_beats_repeat_basket_baseline(
    spark, medium_dir, warehouse
):
    predictions = next_basket_prediction(spark, medium_dir, warehouse.folder).collect()
    candidates = defaultdict(set)
    for user, product, *_ in fetch_sql_rows(
        medium_dir, get_sql_definition(reorder_labeled_features)
    ):
        candidates[user].add(product)
    for row in predictions:
        assert row.n_candidates == len(candidates[row.user_id])
        assert row.product_ids == sorted(
            candidates[row.user_id].intersection(row.product_ids)
        )

    actual = dict(
        fetch_sql_rows(
            medium_dir,
            "SELECT order_id, list(product_id) FROM raw_order_products_train GROUP BY ALL",
        )
    )
    holdout = [
        (set(r.product_ids), set(actual.get(r.target_order_id, [])))
        for r in predictions
        if r.role == "holdout"
    ]
    f1 = np.mean(
        [2 * len(a & b) / (len(a) + len(b)) if a or b else 1 for a, b in holdout]
    )
    baseline_results = run_sql(
        medium_dir, get_sql_definition(repeat_basket_baseline)
    ).to_pandas()
    baseline_f1 = baseline_results[baseline_results.user_id % 5 == 0].f1.mean()
    assert f1 > baseline_f1 + 0.05
    assert quality(warehouse, next_basket_prediction)["holdout_f1"] == pytest.approx(
        (f1, baseline_f1)
    )


def test_order_gap_prediction_beats_mean_baseline(spark, medium_dir, warehouse):
    users = next_order_gap_prediction(spark, medium_dir, warehouse.folder).toPandas()
    assert users.predicted_days.between(0, 30).all()
    holdout = users[users.user_id % 5 == 0]
    train_mean = users[users.user_id % 5 != 0].actual_days.mean()
    errors = [
        ((prediction - holdout.actual_days) ** 2).mean()
        for prediction in (holdout.predicted_days, train_mean)
    ]
    assert errors[0] < 0.9 * errors[1]
    assert quality(warehouse, next_order_gap_prediction)[
        "holdout_squared_error"
    ] == pytest.approx(errors)


def test_order_gap_prediction_handles_cold_start_without_target_leakage(
    spark, tmp_path
):
    gaps = {1: 4.0, 2: 8.0, 5: 30.0, 10: -1.0, 3: None}
    orders = [(user, user, "train", 1, 0, "08", gap) for user, gap in gaps.items()]
    predictions_df = next_order_gap_prediction(
        spark, write_tables(tmp_path, {"raw_orders": orders * 2})
    )
    assert dict(
        predictions_df.select("user_id", "predicted_days").collect()
    ) == pytest.approx(dict.fromkeys([1, 2, 5, 10], 6))


@pytest.mark.parametrize("data", ["medium_dir", "odd_dir"])
def test_recommendations_are_novel_complete_and_beat_popularity_baseline(
    spark, request, warehouse, data
):
    data_dir = request.getfixturevalue(data)
    prior_purchases, next_purchases = (
        products_per_user(data_dir, f"raw_order_products_{split}")
        for split in ("prior", "train")
    )
    buyer_counts = Counter(
        product for products in prior_purchases.values() for product in products
    )
    popular = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    baseline = {
        user: [p for p in popular[: len(seen) + 10] if p not in seen][:10]
        for user, seen in prior_purchases.items()
    }

    recommended = defaultdict(list)
    scores = defaultdict(list)
    for user, rank, product, score in collect_sorted(
        product_recommendations(spark, data_dir, warehouse.folder)
    ):
        recommended[user].append(product)
        scores[user].append(score)
        assert rank == len(recommended[user])
        assert product in buyer_counts
    for user, seen in prior_purchases.items():
        assert (
            len(recommended[user])
            == len(set(recommended[user]) - seen)
            == len(baseline[user])
        )
        assert scores[user] == sorted(scores[user], reverse=True)

    hits = tuple(
        sum(len(next_purchases[user] & set(recs[user])) for user in prior_purchases)
        for recs in (recommended, baseline)
    )
    coverage = tuple(
        len(set().union(*recs.values())) for recs in (recommended, baseline)
    )
    assert quality(warehouse, product_recommendations) == {
        "hits": hits,
        "distinct_products": coverage,
    }
    if data == "medium_dir":
        assert hits[0] >= hits[1] >= 100
        assert coverage[0] >= 2 * coverage[1]


@pytest.mark.parametrize("data", ["medium_dir", "odd_dir"])
def test_taste_clusters_are_compact_with_exact_centroid_distances(
    spark, request, warehouse, data
):
    data_dir = request.getfixturevalue(data)
    purchases = run_sql(
        data_dir,
        """SELECT DISTINCT order_id, product_id, user_id, department_id
           FROM (FROM raw_order_products_prior UNION FROM raw_order_products_train)
           JOIN raw_orders USING (order_id) JOIN raw_products USING (product_id)""",
    ).to_pandas()
    counts = (
        purchases.groupby(["user_id", "department_id"]).size().unstack(fill_value=0)
    )
    profiles = counts.div(counts.sum(axis=1), axis=0)
    users = (
        user_taste_clusters(spark, data_dir, warehouse.folder)
        .toPandas()
        .set_index("user_id")
        .sort_index()
    )
    assert users.purchases.to_dict() == counts.sum(axis=1).to_dict()

    centroids = profiles.groupby(users.cluster_id).mean()
    assert list(centroids.index) == list(range(8))
    distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert users.distance.to_numpy() == pytest.approx(
        distances[range(len(users)), users.cluster_id]
    )
    assert (distances.argmin(axis=1) == users.cluster_id).mean() >= 0.95
    assert (users.distance**2).sum() <= 0.7 * (
        (profiles - profiles.mean()) ** 2
    ).to_numpy().sum()
    stored_centroids = [
        row[-1] for row in collect_sorted(warehouse.read("taste_profiles"))
    ]
    assert np.array(stored_centroids) == pytest.approx(centroids.to_numpy())


def test_interchangeable_products_are_mutual_top_substitutes(spark, tmp_path):
    rng, lines = random.Random(0), []
    for order_id in range(1200):
        basket_type = order_id % 6
        basket = [
            2 * basket_type + rng.randrange(2),
            *rng.sample(range(100 + 5 * basket_type, 105 + 5 * basket_type), 3),
            999,
        ]
        lines += [(order_id, product, 1, 0) for product in basket + basket[:1]]
    catalog = [
        (product, None, product // 100, 1) for product in (*range(13), *range(100, 130))
    ]
    data_dir = write_tables(
        tmp_path, {"raw_order_products_prior": lines, "raw_products": catalog * 2}
    )
    substitutes = product_substitutes(spark, data_dir).where("aisle_id = 0").collect()
    assert len(substitutes) == 12 * 5
    assert {
        row.product_id: row.substitute_id for row in substitutes if row.place == 1
    } == {p: p ^ 1 for p in range(12)}


def test_substitutes_and_recommendations_cover_long_tail_products(spark, tmp_path):
    """Each of 1,000 popular products outsells each of 22 niche products, of which 5000 and 5001 are interchangeable."""
    rng = random.Random(0)
    baskets = [
        rng.sample(range(100 * (user % 10), 100 * (user % 10 + 1)), 60)
        for user in range(2000)
    ]
    baskets += [
        [5000 + user % 2, *rng.sample(range(6000, 6020), 10)] for user in range(120)
    ]
    tables = {
        "raw_orders": [
            (user, user, "prior", 1, 0, "08", None) for user in range(len(baskets))
        ],
        "raw_order_products_prior": [
            (user, item, 1, 0) for user, basket in enumerate(baskets) for item in basket
        ],
        "raw_products": [
            (product, None, int(product >= 6000), 1)
            for product in set().union(*baskets)
        ],
    }
    sales_counts = Counter(product for basket in baskets for product in basket)
    assert max(product for product, _ in sales_counts.most_common(1000)) == 999
    data_dir = write_tables(tmp_path, tables)
    top_substitutes_df = product_substitutes(spark, data_dir).where(
        "place = 1 AND product_id IN (5000, 5001)"
    )
    assert collect_sorted(top_substitutes_df.select("product_id", "substitute_id")) == [
        (5000, 5001),
        (5001, 5000),
    ]
    recommendations = (
        product_recommendations(spark, data_dir).where("user_id >= 2000").collect()
    )
    assert (
        len(recommendations) == 1200
        and min(row.product_id for row in recommendations) >= 5000
    )


@pytest.mark.parametrize(
    ("job", "n_rows"),
    [
        (reorder_prediction, 1),
        (next_basket_prediction, 1),
        (next_order_gap_prediction, 1),
        (product_recommendations, 0),
        (user_taste_clusters, 1),
        (product_substitutes, 0),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_models_handle_single_line_and_empty_input(
    spark, empty_dir, tmp_path, job, n_rows
):
    single_line_tables = {
        **CLEAN_TABLES,
        "raw_orders": CLEAN_TABLES["raw_orders"][:5],
        "raw_order_products_prior": [(10, 100, 1, 0)],
    }
    del single_line_tables["raw_order_products_train"]
    result = job(spark, write_tables(tmp_path, single_line_tables)).toPandas()
    assert len(result) == n_rows
    assert not result.isna().any(axis=None)
    assert job(spark, empty_dir).collect() == []

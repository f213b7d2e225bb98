"""Test graph algorithms, set similarity and nearest neighbours against brute-force results."""

import random
from collections import defaultdict
from itertools import combinations, pairwise

import numpy as np
import pytest

from basketry.mining import networks
from basketry.operators import pairs, similarity
from basketry.operators.frames import create_local_dataframe
from basketry.operators.graphs import connected_components
from basketry.operators.neighbours import nearest_by_cosine
from tests.support import sort_rows, collect_sorted, fetch_sql_rows


def test_connected_components_handles_long_chains_and_high_degree_nodes(spark):
    shuffled_nodes = random.Random(1).sample(range(-200, 200), 400)
    chains = [shuffled_nodes, range(1000, 1300), range(2**40, 2**40 + 2)]
    edges = [edge for chain in chains for edge in pairwise(chain)] + [
        (5999, leaf) for leaf in range(5000, 5999)
    ]
    expected = [
        (node, min(component))
        for component in (*chains, range(5000, 6000))
        for node in component
    ]
    assert collect_sorted(
        connected_components(
            create_local_dataframe(spark, edges * 2, "a bigint, b bigint")
        )
    ) == sort_rows(expected)


def test_frequent_pairs_counts_huge_basket_without_pair_explosion(spark):
    huge_basket_df = spark.range(200_000).selectExpr(
        "0L AS order_id", "id AS product_id"
    )
    regular_rows = [
        (order_id, product_id)
        for order_id in (1, 2, 3, 4)
        for product_id in (7, 8, 10 + order_id)
    ]
    lines_df = huge_basket_df.union(
        create_local_dataframe(spark, regular_rows, huge_basket_df.schema)
    )
    assert collect_sorted(
        pairs.find_frequent_pairs(lines_df.union(lines_df).union(lines_df), 3)
    ) == [(7, 8, 5, 5, 5)]


@pytest.mark.parametrize("broadcast_rows", [0, pairs.BROADCAST_ROWS])
def test_frequent_pairs_max_ratio_is_inclusive(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(pairs, "BROADCAST_ROWS", broadcast_rows)
    purchases = [
        (order_id, product_id)
        for product_id, n_baskets in enumerate((2, 20, 21))
        for order_id in range(n_baskets)
    ]
    lines_df = create_local_dataframe(
        spark, purchases + [(0, 1)] * 50, "order_id bigint, product_id bigint"
    )
    assert collect_sorted(pairs.find_frequent_pairs(lines_df, 2, max_ratio=10)) == [
        (0, 1, 2, 2, 20),
        (1, 2, 20, 20, 21),
    ]


@pytest.mark.parametrize(("data", "tile"), [("small_dir", pairs.TILE), ("odd_dir", 4)])
def test_pagerank_matches_exact_solution(spark, request, monkeypatch, data, tile):
    monkeypatch.setattr(pairs, "TILE", tile)
    data_dir = request.getfixturevalue(data)
    edges = np.array(
        fetch_sql_rows(
            data_dir,
            """WITH items AS (SELECT order_id, product_id FROM raw_order_products_prior
                              UNION SELECT order_id, product_id FROM raw_order_products_train)
               SELECT a.product_id AS a, b.product_id AS b, count(*) FROM items a JOIN items b USING (order_id)
               WHERE a.product_id <> b.product_id GROUP BY ALL""",
        )
    )
    nodes = np.unique(edges[:, 0])
    weights = np.zeros((len(nodes), len(nodes)))
    weights[
        np.searchsorted(nodes, edges[:, 0]), np.searchsorted(nodes, edges[:, 1])
    ] = edges[:, 2]
    coefficients = np.eye(len(nodes)) - 0.85 * weights / weights.sum(axis=0)
    exact_scores = np.linalg.solve(coefficients, np.full(len(nodes), 0.15 / len(nodes)))

    product_ids, degrees, scores = zip(
        *collect_sorted(networks.product_pagerank(spark, data_dir))
    )
    assert product_ids == tuple(nodes)
    assert degrees == tuple((weights > 0).sum(axis=0))
    assert scores == pytest.approx(exact_scores, rel=1e-3)
    assert sum(scores) == pytest.approx(1)


def assert_finds_similar_pairs(actual: list[tuple], sets: dict[int, set]) -> None:
    eligible_sets = sorted(
        (set_id, members) for set_id, members in sets.items() if len(members) >= 10
    )
    overlaps = (
        (a, b, len(x & y), len(x) + len(y))
        for (a, x), (b, y) in combinations(eligible_sets, 2)
    )
    expected = {
        (a, b, n_shared, n_shared / (size_sum - n_shared))
        for a, b, n_shared, size_sum in overlaps
        if 3 * n_shared >= size_sum
    }
    assert expected
    assert len(set(actual)) == len(actual) >= 0.9 * len(expected)
    assert set(actual) <= expected


@pytest.mark.parametrize("crowded_above", [similarity.CROWDED_BUCKET, 1])
def test_similar_sets_include_borderline_pairs_and_exact_duplicates(
    spark, monkeypatch, crowded_above
):
    monkeypatch.setattr(similarity, "CROWDED_BUCKET", crowded_above)
    sets = {-1: set(range(9)), -2: set(range(9)), -3: set(range(3000))}
    for index in range(100):
        sets[2 * index] = {0, *range(100 * index + 1, 100 * index + 10)}
        sets[2 * index + 1] = {0, *range(100 * index + 4, 100 * index + 14)}
    sets |= {1000 + offset: sets[4] for offset in range(5)}
    sets_df = create_local_dataframe(
        spark, zip(sets, map(list, sets.values())), "id long, members array<long>"
    )
    actual = collect_sorted(similarity.find_similar_sets(sets_df, 10, 0.5))
    assert_finds_similar_pairs(actual, sets)
    assert sum(jaccard == 1 for *_, jaccard in actual) == 15


def test_large_bucket_yields_all_similar_pairs_with_few_false_positives(spark):
    rng, common_members = random.Random(3), range(6)
    sets = [
        {*common_members, *rng.sample(range(10, 10**6), rng.randint(6, 12))}
        for _ in range(600)
    ]
    sets += [
        {
            *rng.sample(sorted(members), rng.randint(8, 12)),
            *range(-rng.randint(2, 5), 0),
        }
        for members in sets[:60]
    ]
    similar_pairs = {
        (a, b)
        for (a, x), (b, y) in combinations(enumerate(sets), 2)
        if 2 * len(x & y) >= len(x | y)
    }
    sets_df = create_local_dataframe(
        spark, enumerate(map(list, sets)), "set long, members array<long>"
    )
    single_bucket_df = sets_df.selectExpr(
        "0L AS bucket", "set", "size(members) AS size"
    )
    candidates = set(
        collect_sorted(
            similarity.generate_candidate_pairs(sets_df, single_bucket_df, 0.5)
        )
    )
    assert similar_pairs <= candidates
    assert 20 < len(similar_pairs) <= len(candidates) < len(sets) ** 2 / 200


def test_finds_similar_users(spark, medium_dir):
    products_by_user = defaultdict(set)
    lines_sql = "FROM raw_order_products_prior UNION FROM raw_order_products_train"
    for user_id, product_id in fetch_sql_rows(
        medium_dir,
        f"SELECT user_id, product_id FROM raw_orders NATURAL JOIN ({lines_sql})",
    ):
        products_by_user[user_id].add(product_id)
    assert_finds_similar_pairs(
        collect_sorted(networks.similar_users(spark, medium_dir)), products_by_user
    )


def test_nearest_neighbours_are_exact_across_blocks(spark):
    points = np.random.default_rng(0).normal(size=(120, 4))
    points[5] = 0
    groups = [0] * 100 + [1] * 17 + [2] * 2 + [3]
    unit_vectors = points / np.maximum(
        np.linalg.norm(points, axis=1, keepdims=True), 1e-300
    )
    expected = []
    for query_id, group in enumerate(groups):
        other_ids = (
            other_id
            for other_id in range(120)
            if other_id != query_id and groups[other_id] == group
        )
        ranked = sorted(
            (-unit_vectors[query_id] @ unit_vectors[other_id], other_id)
            for other_id in other_ids
        )
        expected += [
            (query_id, other_id, rank)
            for rank, (_, other_id) in enumerate(ranked[:3], start=1)
        ]
    vectors_df = create_local_dataframe(
        spark,
        zip(groups, range(120), points.tolist()),
        "group long, id long, vector array<double>",
    )
    assert collect_sorted(
        nearest_by_cosine(vectors_df, 3, block_rows=16).drop("similarity")
    ) == sort_rows(expected)


@pytest.mark.parametrize(
    "job",
    [networks.product_pagerank, networks.similar_users],
    ids=lambda job: job.__name__,
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []


def test_candidate_pairs_exclude_random_overlaps(spark):
    rng = random.Random(4)
    sets = [rng.sample(range(3000), rng.choice([20, 60, 400])) for _ in range(600)]
    sets_df = create_local_dataframe(
        spark, enumerate([*sets, sets[0][1:]]), "set long, members array<long>"
    )
    single_bucket_df = sets_df.selectExpr(
        "0L AS bucket", "set", "size(members) AS size"
    )
    assert collect_sorted(
        similarity.generate_candidate_pairs(sets_df, single_bucket_df, 0.5)
    ) == [(0, 600)]


@pytest.mark.parametrize(
    ("tile_sets", "min_jaccard"), [(similarity.TILE_SETS, 0.5), (8, 0.5), (8, 0.7)]
)
def test_similar_sets_have_full_recall_across_set_and_tile_sizes(
    spark, monkeypatch, tile_sets, min_jaccard
):
    monkeypatch.setattr(similarity, "TILE_SETS", tile_sets)
    rng = random.Random(5)
    sets = [set(rng.sample(range(-20, 20), rng.randint(10, 30))) for _ in range(250)]
    sets += [set(range(2**40, 2**40 + 11 * 2**exponent)) for exponent in range(9)]
    overlaps = (
        (a, b, len(x & y), len(x & y) / len(x | y))
        for (a, x), (b, y) in combinations(enumerate(sets), 2)
    )
    expected = [pair for pair in overlaps if pair[3] >= min_jaccard]
    sets_df = create_local_dataframe(
        spark, enumerate(map(list, sets)), "id long, members array<long>"
    )
    assert (
        expected
        and collect_sorted(similarity.find_similar_sets(sets_df, 10, min_jaccard))
        == expected
    )

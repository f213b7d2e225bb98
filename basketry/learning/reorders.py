"""Predict which previously purchased products a user will reorder in their next order.

Models, predictions and metrics are stored in the warehouse at `warehouse_dir`, or in a scratch warehouse by default.
"""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    exp,
    explode,
    lit,
    log,
    max_by,
    sort_array,
    struct,
)

from basketry.functions.numbers import coalesce_zero
from basketry.learning import targets as task
from basketry.learning.evaluation import compute_roc_aucs, report_metrics
from basketry.learning.linear import LinearModel
from basketry.models.sales import Sales
from basketry.operators.frames import union_with_source
from basketry.operators.grouping import aggregate_by_key
from basketry.operators.joins import BROADCAST_ROWS, skew_join
from basketry.sources.scratch import materialize
from basketry.sources.warehouse import Warehouse

MODEL_TABLE = "reorder_model"
MAX_ITER = 50

# Exponential decay: the fraction of a purchase's weight retained after each subsequent order.
DECAY_FACTORS = {"short": 0.6, "long": 0.9}

# Smoothing pseudo-count: purchases needed before a product's observed repeat rate outweighs the prior of 0.5.
PRODUCT_PRIOR = 10


def build_candidate_histories(sales: Sales, targets: DataFrame) -> DataFrame:
    """Build one row per user and product bought before the target, with user-product, user and product aggregates.

    The result is backed by materialized data, so rereading it does not trigger a shuffle.
    """
    orders = materialize(
        task.get_orders_with_age(sales, targets).select("order_id", "user_id", "age")
    )
    baskets = task.with_prior_basket(sales, orders)

    def decayed_counts(prefix: str) -> list[Column]:
        return [
            F.sum(F.pow(decay, col("age") - 1)).alias(f"{prefix}_{name}")
            for name, decay in DECAY_FACTORS.items()
        ]

    def aggregate_pairs(purchases: DataFrame, keys: Sequence[str]) -> DataFrame:
        user_window = Window.partitionBy(
            *(name for name in keys if name != "product_id")
        )
        totals = purchases.groupBy(*keys).agg(
            count("*").alias("bought"),
            F.min("age").alias("newest"),
            F.max("age").alias("oldest"),
            *decayed_counts("bought"),
        )
        return totals.withColumns(
            {
                "variety": count("*").over(user_window),
                "user_purchases": F.sum("bought").over(user_window),
            }
        )

    purchases = materialize(
        baskets.select("user_id", "age", explode("products").alias("product_id"))
    )
    users = orders.groupBy("user_id").agg(
        count("*").alias("orders"), *decayed_counts("orders")
    )
    users = materialize(users.join(task.with_target_basket(sales, targets), "user_id"))
    # Join users and their labels in the tasks that aggregate the pairs, to avoid shuffling the pairs again.
    pairs = materialize(
        task.with_label(
            aggregate_by_key(
                purchases, ["user_id", "product_id"], aggregate_pairs, users
            )
        )
    )
    product_aggs = count("*").alias("buyers"), F.sum("bought").alias(
        "product_purchases"
    )
    products = materialize(pairs.groupBy("product_id").agg(*product_aggs))
    if products.count() <= BROADCAST_ROWS:
        candidates = skew_join(pairs, broadcast(products), "product_id")
    else:
        candidates = materialize(skew_join(pairs, products, "product_id"))
    return candidates.withColumn("role", task.basket_split())


def reorder_features() -> dict[str, Column]:
    """Return the model's features as column expressions over the candidate histories."""
    times_bought = col("bought")
    n_orders = col("orders")
    decayed_shares = {
        name: col(f"bought_{name}") / (col(f"orders_{name}") + 1)
        for name in DECAY_FACTORS
    }
    product_repeats = col("product_purchases") - col("buyers")
    return {
        "log_times_bought": log(times_bought),
        "bought_once": (times_bought == 1).cast("double"),
        "share_of_orders": times_bought / (n_orders + 1),
        "share_since_first": times_bought / (col("oldest") + 1),
        **{f"{name}_memory_share": share for name, share in decayed_shares.items()},
        "log_orders_since_last": log("newest"),
        "log_orders_since_first": log("oldest"),
        "log_user_orders": log(n_orders),
        "log_user_basket_size": log(col("user_purchases") / n_orders),
        "user_novelty": col("variety") / col("user_purchases"),
        "product_repeat_rate": (product_repeats + PRODUCT_PRIOR / 2)
        / (col("product_purchases") + PRODUCT_PRIOR),
        "log_product_buyers": log("buyers"),
    }


def fit_reorder_model(
    candidates: DataFrame, warehouse: Warehouse, max_passes: int = MAX_ITER
) -> None:
    """Train a logistic regression on the `fit` split and store it in the warehouse."""
    estimator = LogisticRegression(
        family="binomial", regParam=1e-4, maxIter=max_passes, tol=1e-4
    )
    model = LinearModel.fit(
        estimator, candidates.filter(col("role") == "fit"), reorder_features(), "label"
    )
    model.store(warehouse.table(MODEL_TABLE))


def with_reorder_probability(candidates: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Add each candidate's reorder `probability`, as predicted by the stored model."""
    log_odds = LinearModel.load(warehouse.table(MODEL_TABLE)).apply(reorder_features())
    return candidates.withColumn("probability", 1 / (1 + exp(-log_odds)))


def predict_baskets(scored: DataFrame) -> DataFrame:
    """Return each user's `n_candidates` and the top-ranked `product_ids` that maximize expected F1."""
    return aggregate_by_key(
        scored.select("user_id", "product_id", "probability"),
        ["user_id"],
        _select_max_f1_baskets,
    )


def _select_max_f1_baskets(scored: DataFrame, grain: Sequence[str]) -> DataFrame:
    """Select each user's top k candidates by expected F1. Windows are bounded: one row per product at most."""
    user_window = Window.partitionBy(*grain)
    top_k_window = user_window.orderBy(desc("probability"), "product_id").rowsBetween(
        Window.unboundedPreceding, 0
    )
    basket_size = count("*").over(top_k_window)
    expected_hits = F.sum("probability").over(top_k_window)
    expected_f1 = (
        2 * expected_hits / (basket_size + F.sum("probability").over(user_window))
    )
    ranked = scored.select(
        *grain,
        "product_id",
        basket_size.alias("taken"),
        expected_f1.alias("expected_f1"),
    )
    ranked_products = sort_array(collect_list(struct("taken", "product_id")))[
        "product_id"
    ]
    best_size = max_by("taken", "expected_f1").cast("int")
    return ranked.groupBy(*grain).agg(
        count("*").alias("n_candidates"),
        sort_array(F.slice(ranked_products, 1, best_size)).alias("product_ids"),
    )


def _fit_and_score(sales: Sales, targets: DataFrame, warehouse: Warehouse) -> DataFrame:
    candidates = build_candidate_histories(sales, targets)
    fit_reorder_model(candidates, warehouse)
    return with_reorder_probability(candidates, warehouse)


def reorder_prediction(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Predict the probability that each user reorders each previously purchased product in their target order.

    On the holdout split, ROC AUC is compared with a baseline that ranks by purchase count, and mean squared error
    with a baseline that always predicts the mean label of the `fit` split.
    """
    sales = Sales(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    scored = _fit_and_score(
        sales, materialize(task.get_target_orders(sales)), warehouse
    )

    label = col("label")
    probability = col("probability")
    times_bought = col("bought")
    holdout = scored.filter(col("role") == "holdout")
    mean_label = scored.filter(col("role") == "fit").agg(avg(label)).first()[0]
    errors = holdout.agg(
        avg((probability - label) ** 2), avg((lit(mean_label) - label) ** 2)
    ).first()
    aucs = compute_roc_aucs(
        holdout, "label", probability, times_bought / (times_bought + 1)
    )
    report_metrics(
        warehouse,
        "reorder_prediction",
        {"holdout_auc": aucs, "holdout_squared_error": errors},
    )
    return scored.select("user_id", "product_id", "role", label, probability)


def next_basket_prediction(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Predict each user's next basket from the products they are most likely to reorder, to pre-fill their cart.

    Mean F1 on the holdout split is reported alongside that of a baseline that repeats the user's last basket.
    """
    sales = Sales(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    targets = materialize(task.get_target_orders(sales))
    predictions = warehouse.store(
        "predicted_baskets",
        targets.join(
            predict_baskets(_fit_and_score(sales, targets, warehouse)),
            "user_id",
            "left",
        ).select(
            "user_id",
            "target_order_id",
            task.basket_split().alias("role"),
            coalesce_zero("n_candidates").alias("n_candidates"),
            coalesce("product_ids", array()).alias("product_ids"),
        ),
    )

    baseline_baskets = task.get_last_baskets(
        sales, targets.filter(task.basket_split() == "holdout")
    )
    model_baskets = predictions.filter(col("role") == "holdout").select(
        *baseline_baskets.columns
    )
    all_baskets = union_with_source(
        {"model": model_baskets, "baseline": baseline_baskets}, "forecaster"
    )
    f1 = dict(
        task.evaluate_baskets(sales, all_baskets)
        .groupBy("forecaster")
        .avg("f1")
        .collect()
    )
    report_metrics(
        warehouse,
        "next_basket_prediction",
        {"holdout_f1": (f1.get("model"), f1.get("baseline"))},
    )
    return predictions

"""Define the prediction task: each user's target order and the history available before it.

A user's target is their last order in the train or test split. Their history consists of the prior lines of
orders with a lower order number. Train lines are used only as labels.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_intersect,
    array_size,
    coalesce,
    col,
    collect_set,
    lit,
    try_divide,
    when,
)

from basketry.functions.numbers import coalesce_zero
from basketry.models import marts
from basketry.models.sales import ORDER_SORT_COLUMNS, Sales
from basketry.operators.frames import greatest_per_key, union_all
from basketry.operators.grouping import aggregate_by_key
from basketry.operators.joins import (
    skew_join,
    plan_bundled_join,
    join_splits,
    split_hot_keys,
)
from basketry.sources.scratch import materialize

# One in this many users is held out of training for model evaluation.
HOLDOUT_MODULUS = 5


def get_target_orders(sales: Sales) -> DataFrame:
    """Return one row per user with a target order: target_order_id, target_number, eval_set and target_gap."""
    train_test_orders = sales.read("raw_orders").filter(
        col("eval_set").isin("train", "test")
    )
    return greatest_per_key(train_test_orders, ["user_id"], ORDER_SORT_COLUMNS).select(
        "user_id",
        col("order_id").alias("target_order_id"),
        col("order_number").alias("target_number"),
        "eval_set",
        col("days_since_prior_order").alias("target_gap"),
    )


def get_orders_before_target(
    sales: Sales, targets: DataFrame, *columns: str
) -> DataFrame:
    """Return the deduplicated orders before each target, with the requested columns and the target's columns."""
    raw_orders = sales.read("raw_orders").select(
        "user_id", "order_id", "order_number", *columns
    )
    orders = aggregate_by_key(
        raw_orders,
        ["user_id", "order_id"],
        lambda df, keys: df.dropDuplicates(keys),
        targets,
    )
    return orders.filter(col("order_number") < col("target_number"))


def get_orders_with_age(sales: Sales, targets: DataFrame, *columns: str) -> DataFrame:
    """Return the orders before each target with their `age` in order numbers, where the most recent has age 1."""
    orders = get_orders_before_target(sales, targets, *columns)
    orders = materialize(orders.select("user_id", "order_id", "order_number", *columns))
    latest_order_numbers = orders.groupBy("user_id").agg(
        F.max("order_number").alias("latest")
    )
    orders_with_latest = aggregate_by_key(
        orders, ["user_id"], lambda df, _: df, latest_order_numbers
    )
    return orders_with_latest.withColumn("age", col("latest") - col("order_number") + 1)


def with_prior_basket(sales: Sales, orders: DataFrame) -> DataFrame:
    """Add distinct prior-line `products` to `orders` (materialized, one row per order). Drop orders without lines."""

    def collect_baskets(lines: DataFrame) -> DataFrame:
        return lines.groupBy(*lines.drop("product_id").columns).agg(
            collect_set("product_id").alias("products")
        )

    splits = plan_bundled_join(
        sales.read("raw_order_products_prior").select("order_id", "product_id"),
        orders,
        "order_id",
    )
    return join_splits(
        [
            (collect_baskets(split_lines), split_orders)
            for split_lines, split_orders in splits
        ],
        "order_id",
    )


def with_target_basket(sales: Sales, targets: DataFrame) -> DataFrame:
    """Add the `actual` products of each row's target order from the train lines, or null if it has none."""
    actual_baskets = (
        sales.read("raw_order_products_train")
        .groupBy("order_id")
        .agg(collect_set("product_id"))
    )
    return targets.join(
        actual_baskets.toDF("target_order_id", "actual"), "target_order_id", "left"
    )


def with_label(candidates: DataFrame) -> DataFrame:
    """Replace `actual` with `label`: 1 if the target order contains the product, 0 if not, null for test orders."""
    in_target = array_contains("actual", col("product_id")).cast("bigint")
    return candidates.withColumn(
        "label", when(col("eval_set") == "train", coalesce_zero(in_target))
    ).drop("actual")


def user_split() -> Column:
    return when(col("user_id") % HOLDOUT_MODULUS == 0, "holdout").otherwise("fit")


def basket_split() -> Column:
    """Return the user's split for basket models: `fit`, `holdout`, or `score` if the target is an unlabeled test order."""
    return when(col("eval_set") == "test", "score").otherwise(user_split())


def evaluate_baskets(sales: Sales, predictions: DataFrame) -> DataFrame:
    """Evaluate each train target's predicted `product_ids` against its actual basket. Null counts as empty."""
    n_predicted, n_actual, hits = (
        coalesce_zero(array_size(products)).cast("bigint")
        for products in (
            "product_ids",
            "actual",
            array_intersect("product_ids", "actual"),
        )
    )
    return with_target_basket(sales, predictions).select(
        *(name for name in predictions.columns if name != "product_ids"),
        n_predicted.alias("n_predicted"),
        n_actual.alias("n_actual"),
        hits.alias("hits"),
        coalesce(try_divide(2 * hits, n_predicted + n_actual), lit(1.0)).alias("f1"),
    )


def get_last_baskets(sales: Sales, targets: DataFrame) -> DataFrame:
    """Return each target with the `product_ids` of the user's most recent prior basket, or null if there is none."""
    history = with_prior_basket(
        sales,
        materialize(
            get_orders_before_target(sales, targets).select(
                "user_id", *ORDER_SORT_COLUMNS
            )
        ),
    )
    last_baskets = greatest_per_key(
        history, ["user_id"], ORDER_SORT_COLUMNS
    ).selectExpr("user_id", "products AS product_ids")
    return targets.select("user_id", "target_order_id").join(
        last_baskets, "user_id", "left"
    )


def reorder_labeled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a training set for reorder models. The stored feature mart is unsuitable because it leaks the labels.

    Features are computed from the history before each user's target order. `label` indicates whether the target
    order contains the product, and is null for test orders, whose lines are withheld.
    """
    sales = Sales(spark, data_dir)
    orders = materialize(get_orders_before_target(sales, get_target_orders(sales)))
    splits = split_hot_keys(sales.read("raw_order_products_prior"), orders, "order_id")
    history = union_all(skew_join(*split, "order_id") for split in splits)
    grain = (*marts.USER_PRODUCT_KEY, "target_order_id", "eval_set")
    features = marts.build_features_from_totals(
        marts.feature_totals(history, grain), grain
    ).drop("user_product_key")
    return with_label(with_target_basket(sales, features)).select(
        *features.columns, "label"
    )


def repeat_basket_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the baseline that repeats each user's last basket, as a reference for a model's F1.

    Returns one row per user whose target order is in the train split.
    """
    sales = Sales(spark, data_dir)
    targets = materialize(get_target_orders(sales).filter(col("eval_set") == "train"))
    return evaluate_baskets(sales, get_last_baskets(sales, targets))

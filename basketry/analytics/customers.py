"""Customer reports: segmentation, retention and repeat purchase behavior."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    lit,
    try_divide,
    when,
)

from basketry.functions.labels import customer_segment
from basketry.functions.numbers import coalesce_zero
from basketry.models.sales import Sales, explode_baskets
from basketry.operators.frames import top_k_per_group
from basketry.operators.joins import skew_join
from basketry.operators.ordering import histogram_median
from basketry.sources.scratch import materialize

STAPLES_PER_USER = 10
STAPLE_MIN_BASKETS = 3
STAPLE_MIN_LOYALTY = 0.5


def segment_behavior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate shopping metrics for the one-time, occasional, regular and frequent customer segments.

    Basket size is averaged over orders that have lines, and `median_gap` is exact.
    """
    sales = Sales(spark, data_dir)
    gap_column = "days_since_prior_order"
    orders = sales.orders("user_id", gap_column)
    users = orders.groupBy("user_id").agg(
        customer_segment(count("*")).alias("customer_segment"),
        F.min("order_id").alias("first_order_id"),
    )
    size_columns = {
        "n_products": array_size("products"),
        "n_reordered": array_size("reorders"),
    }
    orders_with_sizes = sales.with_basket(orders, keep_empty=True).withColumns(
        size_columns
    )
    gap_histogram = materialize(
        skew_join(orders_with_sizes, users, "user_id")
        .groupBy("customer_segment", gap_column)
        .agg(
            count_if(col("order_id") == col("first_order_id")).alias("users"),
            count("*").alias("orders"),
            count("n_products").alias("baskets"),
            F.sum("n_products").alias("purchases"),
            F.sum("n_reordered").alias("reorders"),
        )
    )
    segments = gap_histogram.groupBy("customer_segment").agg(
        F.sum("users").alias("n_users"),
        F.sum("orders").alias("n_orders"),
        coalesce_zero(F.sum("purchases")).alias("purchases"),
        try_divide(F.sum("purchases"), F.sum("baskets")).alias("avg_basket_size"),
        try_divide(F.sum("reorders"), F.sum("purchases")).alias("reorder_share"),
    )
    medians = histogram_median(
        gap_histogram.filter(col(gap_column).isNotNull()),
        "customer_segment",
        gap_column,
        "orders",
    )
    return segments.join(
        medians.withColumnRenamed("median", "median_gap"), "customer_segment", "left"
    )


def retention_by_order_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the retention curve by order count, to show after which order customers churn.

    `seq` numbers a user's orders from 1. `reach_share` is the fraction of all users who reach that order, and
    `continue_share` is the fraction of those users who order again.
    """
    sales = Sales(spark, data_dir)
    gap_days = coalesce("days_since_prior_order", lit(0.0))
    orders = sales.timeline.scan(
        sales.orders("user_id", "order_number", "days_since_prior_order"),
        place="seq",
        running={"day": gap_days},
        first={"first_day": gap_days},
    )
    retention = materialize(
        orders.groupBy("seq").agg(
            count("*").alias("n_users"),
            avg(col("day") - col("first_day")).alias("avg_elapsed_days"),
        )
    )
    next_order_counts = retention.select(
        (col("seq") - 1).alias("seq"), col("n_users").alias("continuing")
    )
    total_users = retention.agg(F.max("n_users")).scalar()
    return retention.join(next_order_counts, "seq", "left").select(
        "seq",
        "n_users",
        (col("n_users") / total_users).alias("reach_share"),
        (coalesce_zero("continuing") / col("n_users")).alias("continue_share"),
        "avg_elapsed_days",
    )


def _purchases_with_basket_number(sales: Sales) -> DataFrame:
    """Return purchases with the user, basket sequence number (`basket_no`) and user's basket count (`baskets`)."""
    baskets = sales.timeline.scan(
        sales.with_basket(sales.orders("user_id", "order_number")),
        place="basket_no",
        totals={"baskets": lit(1)},
    )
    return explode_baskets(baskets)


def user_staples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to ten staple products per user, for "buy again" recommendations.

    A staple appears in at least three of the user's baskets, and in at least half of their baskets since they
    first bought it.
    """
    user_product_stats = (
        _purchases_with_basket_number(Sales(spark, data_dir))
        .groupBy("user_id", "product_id")
        .agg(
            count("*").alias("baskets_with"),
            (F.max("baskets") - F.min("basket_no") + 1).alias("baskets_since_first"),
        )
        .withColumn("loyalty", col("baskets_with") / col("baskets_since_first"))
    )
    is_staple = (col("baskets_with") >= STAPLE_MIN_BASKETS) & (
        col("loyalty") >= STAPLE_MIN_LOYALTY
    )
    sort_keys = [desc("baskets_with"), "baskets_since_first", "product_id"]
    top_staples = top_k_per_group(
        user_product_stats.filter(is_staple), ["user_id"], sort_keys, STAPLES_PER_USER
    )
    return top_staples.select(
        "user_id",
        "place",
        "product_id",
        "baskets_with",
        "baskets_since_first",
        "loyalty",
    )


def user_product_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute purchase recency and streaks for each user and product.

    Returns the number of baskets since the last purchase, and the longest and current streaks of consecutive
    baskets with the product. Unlike the feature mart's counts, these distinguish active from lapsed buyers.
    """
    sales = Sales(spark, data_dir)
    purchases = sales.timeline.scan(
        _purchases_with_basket_number(sales), within=["product_id"]
    )
    # Gaps and islands: basket_no - place counts earlier baskets without the product, so it is constant in a streak.
    streaks = purchases.groupBy(
        "user_id", "product_id", col("basket_no") - col("place")
    ).agg(
        count("*").alias("length"),
        F.min(col("baskets") - col("basket_no")).alias("baskets_after"),
        F.max("baskets").alias("baskets"),
    )
    return streaks.groupBy("user_id", "product_id").agg(
        F.sum("length").alias("baskets_with"),
        (F.sum("length") / F.max("baskets")).alias("basket_share"),
        F.min("baskets_after").alias("baskets_since_last"),
        F.max("length").alias("longest_streak"),
        F.max(when(col("baskets_after") == 0, col("length")).otherwise(0)).alias(
            "current_streak"
        ),
    )

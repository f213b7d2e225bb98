"""Basket reports: order timing, basket composition and add-to-cart sequence."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_size,
    col,
    collect_set,
    count,
    count_distinct,
    lead,
    size,
    struct,
    try_divide,
    when,
)

from basketry.functions.labels import is_valid_hour, is_weekend, time_of_day_bucket
from basketry.models.expectations import REORDER_FLAGS
from basketry.models.marts import build_date_dimension
from basketry.models.sales import Sales, explode_baskets
from basketry.operators.ordering import plan_ordering
from basketry.sources.scratch import materialize

TIME_SLOT = ["order_dow", "order_hour_of_day"]


def _orders_with_valid_hour(sales: Sales, *columns: str) -> DataFrame:
    """Return orders whose hour casts to an integer from 0 to 23, with their weekday and the cast hour."""
    hour = col("order_hour_of_day")
    orders = sales.orders(*TIME_SLOT, *columns).withColumn(
        "order_hour_of_day", hour.try_cast("bigint")
    )
    return orders.filter(is_valid_hour(hour))


def time_of_week_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate demand for each of the week's 168 hours, for planning staff and delivery slots.

    Empty slots are zero-filled, and orders with an invalid weekday or hour are excluded. `baskets` counts the
    orders that have lines.
    """
    sales = Sales(spark, data_dir)
    orders = _orders_with_valid_hour(sales, "user_id")
    demand = (
        sales.with_basket(orders, keep_empty=True)
        .groupBy(*TIME_SLOT)
        .agg(
            count("*").alias("n_orders"),
            count_distinct("user_id").alias("n_users"),
            count("products").alias("baskets"),
            F.sum(array_size("products")).alias("purchases"),
        )
    )
    slots = (
        build_date_dimension(orders, all_days=True)
        .select(*TIME_SLOT)
        .join(demand, TIME_SLOT, "left")
        .fillna(0)
    )
    return slots.withColumn("avg_basket_size", try_divide("purchases", "baskets"))


def department_mix_by_time_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each department's share of purchases per time-of-day bucket, for scheduling promotions.

    Weekdays and weekends are reported separately. A `lift` above 1 means the share exceeds the department's
    overall share.
    """
    sales = Sales(spark, data_dir)
    period_keys = ["is_weekend", "time_of_day_bucket"]
    purchases = explode_baskets(sales.with_basket(_orders_with_valid_hour(sales)))
    mix = materialize(
        sales.with_product(purchases, "department_id")
        .groupBy(
            is_weekend(col("order_dow")).alias("is_weekend"),
            time_of_day_bucket(col("order_hour_of_day")).alias("time_of_day_bucket"),
            "department_id",
        )
        .agg(count("*").alias("purchases"))
    )
    # These window partitions are small: at most one row per department, or one per period.
    share = col("purchases") / F.sum("purchases").over(Window.partitionBy(*period_keys))
    department_total = F.sum("purchases").over(Window.partitionBy("department_id"))
    overall_share = department_total / mix.agg(F.sum("purchases")).scalar()
    return mix.select("*", share.alias("share"), (share / overall_share).alias("lift"))


def basket_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each order in one row, for analyses that do not need line-level detail.

    Each row has distinct counts of products, reorders, aisles and departments, and the first product added to
    the cart. Orders without lines have zero counts.
    """
    sales = Sales(spark, data_dir)
    product_id = col("product_id")
    # collect_set gives all four distinct counts in a single shuffle. Set sizes are bounded by the catalog.
    baskets = (
        sales.with_product(sales.lines, "aisle_id", "department_id", keep_unknown=True)
        .groupBy("order_id")
        .agg(
            *(
                size(collect_set(value)).cast("bigint").alias(name)
                for name, value in {
                    "n_products": product_id,
                    "n_reordered": when(col("reordered") == 1, product_id),
                    "n_aisles": col("aisle_id"),
                    "n_departments": col("department_id"),
                }.items()
            ),
            F.min(struct("add_to_cart_order", product_id))["product_id"].alias(
                "first_product_id"
            ),
        )
    )
    count_columns = ["n_products", "n_reordered", "n_aisles", "n_departments"]
    orders = (
        sales.orders("user_id")
        .join(baskets, "order_id", "left")
        .fillna(0, count_columns)
    )
    reorder_share = try_divide("n_reordered", "n_products").alias("reorder_share")
    return orders.select(
        "order_id", "user_id", *count_columns, reorder_share, "first_product_id"
    )


def reorder_rate_by_cart_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the reorder rate for each add-to-cart position.

    This motivates using mean cart position as a feature for habitual purchases. Lines with an invalid reorder
    flag are excluded, and `cumulative_rate` covers all positions up to and including the current one.
    """
    n_lines = col("n_lines")
    n_reordered = col("n_reordered")
    position_counts = materialize(
        Sales(spark, data_dir)
        .lines.filter(col("reordered").isin(*REORDER_FLAGS))
        .groupBy("add_to_cart_order")
        .agg(count("*").alias("n_lines"), F.sum("reordered").alias("n_reordered"))
    )
    running_totals = plan_ordering(position_counts, None, ["add_to_cart_order"]).scan(
        position_counts,
        running={"lines_so_far": n_lines, "reordered_so_far": n_reordered},
    )
    return running_totals.select(
        *position_counts.columns,
        (n_reordered / n_lines).alias("reorder_rate"),
        (col("reordered_so_far") / col("lines_so_far")).alias("cumulative_rate"),
    )


def cart_aisle_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute aisle-to-aisle transition probabilities within carts, to predict a shopper's next aisle.

    Each catalog product counts once per order, at its first position. `probability` is the share of transitions
    from the source aisle that go to the destination aisle.
    """
    sales = Sales(spark, data_dir)
    # Lines are deduplicated by order and product, so the catalog size bounds each window partition.
    cart_window = Window.partitionBy("order_id").orderBy("position", "product_id")
    items = sales.lines.groupBy("order_id", "product_id").agg(
        F.min("add_to_cart_order").alias("position")
    )
    transitions = (
        sales.with_product(items, "aisle_id")
        .select(
            col("aisle_id").alias("from_aisle_id"),
            lead("aisle_id").over(cart_window).alias("to_aisle_id"),
        )
        .filter(col("to_aisle_id").isNotNull())
        .groupBy("from_aisle_id", "to_aisle_id")
        .agg(count("*").alias("moves"))
    )
    outgoing_total = F.sum("moves").over(Window.partitionBy("from_aisle_id"))
    return transitions.withColumn("probability", col("moves") / outgoing_total)


def consecutive_basket_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each basket's Jaccard similarity to the user's previous basket, to identify routine orders.

    Products are counted as kept, added or dropped. Orders without lines are skipped, and a user's first basket
    produces no row.
    """
    sales = Sales(spark, data_dir)
    baskets = sales.timeline.scan(
        sales.with_basket(sales.orders("user_id", "order_number")),
        previous={
            "previous_order_id": col("order_id"),
            "previous_products": col("products"),
        },
    )
    n_kept = size(array_intersect("products", "previous_products")).cast("bigint")
    n_added = size("products") - n_kept
    n_dropped = size("previous_products") - n_kept
    return baskets.filter(col("place") > 1).select(
        "order_id",
        "user_id",
        "previous_order_id",
        n_kept.alias("n_kept"),
        n_added.alias("n_added"),
        n_dropped.alias("n_dropped"),
        (n_kept / (n_kept + n_added + n_dropped)).alias("jaccard"),
    )

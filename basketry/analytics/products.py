"""Product reports: sales rankings, catalog rollups and repeat purchases."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    count_if,
    desc,
    explode,
    inline,
    lit,
    nullif,
    struct,
    try_divide,
    when,
)

from basketry.models.sales import Sales, aggregate_baskets, explode_baskets
from basketry.operators.frames import union_with_missing_columns, top_k_per_group
from basketry.operators.joins import skew_join
from basketry.operators.ordering import histogram_median, plan_ordering
from basketry.sources.scratch import materialize

BEST_SELLERS_PER_AISLE = 5

# A product gets the first class whose threshold exceeds the cumulative sales percentage of higher-ranked products.
ABC_CLASSES = {"A": 80, "B": 95}
LONG_TAIL_CLASS = "C"

CUBE_IDS = ("department_id", "aisle_id")


def _count_orders_per_product(sales: Sales) -> DataFrame:
    purchases = explode_baskets(aggregate_baskets(sales.lines))
    return purchases.groupBy("product_id").agg(count("*").alias("n_orders"))


def product_repeat_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by number of repeat buyers, to prioritize which ones to keep in stock.

    A repeat buyer has the product in two or more orders. Unsold products have zero counts, and ties share a rank.
    """
    sales = Sales(spark, data_dir)
    product_sales = (
        sales.purchases("user_id")
        .groupBy("product_id", "user_id")
        .agg(count("*").alias("purchases"), count_if("is_reorder").alias("reorders"))
        .groupBy("product_id")
        .agg(
            F.sum("purchases").alias("purchases"),
            count("*").alias("buyers"),
            count_if(col("purchases") > 1).alias("repeat_buyers"),
            F.sum("reorders").alias("reorders"),
        )
    )
    products = materialize(
        sales.products("product_name")
        .join(product_sales, "product_id", "left")
        .fillna(0)
    )

    histogram = (
        products.groupBy("repeat_buyers")
        .count()
        .withColumn("standing", -col("repeat_buyers"))
    )
    running_counts = plan_ordering(histogram, None, ["standing"]).scan(
        histogram, running={"through": col("count")}
    )
    ranks = running_counts.select(
        "repeat_buyers", (col("through") - col("count") + 1).alias("repeat_rank")
    )
    return skew_join(products, ranks, "repeat_buyers").select(
        "product_id",
        "product_name",
        "purchases",
        "buyers",
        "repeat_buyers",
        try_divide("reorders", "purchases").alias("reorder_share"),
        try_divide("repeat_buyers", "buyers").alias("repeat_buyer_share"),
        "repeat_rank",
    )


def top_products_per_aisle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products in each aisle by order count, for allocating shelf space.

    `aisle_share` is the product's share of the aisle total. Ties are broken by ascending product id.
    """
    sales = Sales(spark, data_dir)
    product_sales = materialize(
        sales.with_product(_count_orders_per_product(sales), "product_name", "aisle_id")
    )
    top_products = top_k_per_group(
        product_sales,
        ["aisle_id"],
        [desc("n_orders"), "product_id"],
        BEST_SELLERS_PER_AISLE,
    )
    aisle_sales = product_sales.groupBy("aisle_id").agg(
        F.sum("n_orders").alias("aisle_orders")
    )
    share = (col("n_orders") / col("aisle_orders")).alias("aisle_share")
    return (
        top_products.join(aisle_sales, "aisle_id")
        .join(sales.read("raw_aisles").distinct(), "aisle_id", "left")
        .select(
            "aisle_id",
            "place",
            "aisle",
            "product_id",
            "product_name",
            "n_orders",
            share,
        )
    )


def _count_distinct_per_cube_group(df: DataFrame, count_column: str) -> DataFrame:
    """Count each row once in every cube group covered by its `shelves` set of (department, aisle) pairs."""
    null_ids = array(lit(None).cast("bigint"))
    departments, aisles = (col("shelves")[id_column] for id_column in CUBE_IDS)
    levels = [
        (departments, aisles),
        (array_distinct(departments), null_ids),
        (null_ids, array_distinct(aisles)),
    ]
    # arrays_zip pads the shorter array with nulls, which matches how cube() marks a rolled-up dimension.
    groups = (
        arrays_zip(a.alias(CUBE_IDS[0]), b.alias(CUBE_IDS[1]))
        for a, b in (*levels, (null_ids, null_ids))
    )
    return (
        df.select(inline(concat(*groups)))
        .groupBy(*CUBE_IDS)
        .agg(count("*").alias(count_column))
    )


def catalog_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute sales at every catalog level, since distinct order and buyer counts are not additive.

    `level` is department_aisle, department, aisle or total, and rolled-up ids are null.
    Spark's built-in cube would expand each purchase into twelve rows for the two distinct counts. Instead,
    purchases are pre-aggregated per product, and each order and user is reduced to a set of (department, aisle)
    pairs, whose size is bounded by the catalog.
    """
    sales = Sales(spark, data_dir)
    product_sales = (
        sales.purchases().groupBy("product_id").agg(count("*"), count_if("is_reorder"))
    )
    volumes = (
        sales.with_product(
            product_sales.toDF("product_id", "purchases", "reorders"), *CUBE_IDS
        )
        .cube(*CUBE_IDS)
        .agg(F.sum("purchases").alias("purchases"), F.sum("reorders").alias("reorders"))
    )
    orders = (
        sales.with_product(sales.lines, *CUBE_IDS)
        .groupBy("order_id")
        .agg(collect_set(struct(*CUBE_IDS)).alias("shelves"))
        .join(sales.orders("user_id").hint("merge"), "order_id")
    )
    user_aisles = orders.select("user_id", explode("shelves").alias("shelf"))
    users = user_aisles.groupBy("user_id").agg(collect_set("shelf").alias("shelves"))

    measures = union_with_missing_columns(
        volumes,
        _count_distinct_per_cube_group(orders, "n_orders"),
        _count_distinct_per_cube_group(users, "buyers"),
    )
    level_parts = (
        when(col(id_column).isNotNull(), id_column.removesuffix("_id"))
        for id_column in CUBE_IDS
    )
    level = coalesce(nullif(concat_ws("_", *level_parts), lit("")), lit("total"))
    return measures.groupBy(level.alias("level"), *CUBE_IDS).agg(
        *(F.sum(name).alias(name) for name in ("purchases", "n_orders", "buyers")),
        (F.sum("reorders") / F.sum("purchases")).alias("reorder_share"),
    )


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign ABC inventory classes: A covers the first 80% of sales, B the next 15%, and C the rest.

    Sales are measured as the number of orders containing the product. A product that straddles a threshold
    gets the higher class.
    """
    n_orders = col("n_orders")
    running_total = col("through")
    grand_total = col("everything")
    product_sales = materialize(
        _count_orders_per_product(Sales(spark, data_dir)).withColumn(
            "standing", -n_orders
        )
    )
    ranked = plan_ordering(product_sales, None, ["standing", "product_id"]).scan(
        product_sales, running={"through": n_orders}, totals={"everything": n_orders}
    )
    classes = (
        when(100 * (running_total - n_orders) < percent * grand_total, name)
        for name, percent in ABC_CLASSES.items()
    )
    return ranked.select(
        "product_id",
        n_orders,
        "place",
        (running_total / grand_total).alias("cumulative_share"),
        coalesce(*classes, lit(LONG_TAIL_CLASS)).alias("abc_class"),
    )


def product_repurchase_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the days between a user's consecutive purchases of each product, for timing reminders.

    Orders have no date, so the day is a running sum of the user's order gaps, with null gaps treated as 0. The
    mean and median are exact.
    """
    sales = Sales(spark, data_dir)
    dated_orders = sales.timeline.scan(
        sales.orders("user_id", "order_number", "days_since_prior_order"),
        running={"day": coalesce("days_since_prior_order", lit(0.0))},
    ).select("order_id", "user_id", "order_number", "day")
    purchases = sales.timeline.scan(
        explode_baskets(sales.with_basket(dated_orders)),
        within=["product_id"],
        previous={"previous_day": col("day")},
    )
    # Every repeat buyer has exactly one second purchase of the product, so counting those gives distinct users.
    histogram = materialize(
        purchases.filter(col("place") > 1)
        .groupBy("product_id", (col("day") - col("previous_day")).alias("days"))
        .agg(count("*").alias("intervals"), count_if(col("place") == 2).alias("users"))
    )
    totals = histogram.groupBy("product_id").agg(
        F.sum("intervals").alias("n_intervals"),
        F.sum("users").alias("n_users"),
        (F.sum(col("days") * col("intervals")) / F.sum("intervals")).alias("mean_days"),
    )
    medians = histogram_median(histogram, "product_id", "days", "intervals")
    return totals.join(medians.withColumnRenamed("median", "median_days"), "product_id")

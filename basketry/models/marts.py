"""Transformations that build the star schema and the feature mart from the staging models.

Nothing is deduplicated here: duplicate source rows are preserved so that the data quality checks can detect them.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, explode, lit, sequence

from basketry.functions.keys import date_key, surrogate_key
from basketry.functions.labels import (
    HOURS,
    WEEKDAYS,
    customer_segment,
    day_name,
    is_weekend,
    time_of_day_bucket,
)
from basketry.functions.numbers import rounded_mean, rounded_quotient
from basketry.models.staging import TableReader
from basketry.operators.frames import union_all
from basketry.operators.grouping import aggregate_by_key
from basketry.operators.joins import (
    plan_batch_join,
    plan_bundled_join,
    range_partitioned_join,
    join_splits,
    split_hot_keys,
)
from basketry.sources.scratch import materialize

FACT_TABLE = "fact_orders"
FEATURES_TABLE = "fct_user_product_features"

FACT_COLUMNS = (
    "order_product_key",
    "order_id",
    "product_id",
    "user_id",
    "date_key",
    "add_to_cart_order",
    "reordered",
    "source_eval_set",
    "order_number",
    "order_dow",
    "order_hour_of_day",
    "days_since_prior_order",
)
USER_PRODUCT_KEY = ("user_id", "product_id")
FEATURE_INPUTS = (
    "user_id",
    "order_number",
    "product_id",
    "add_to_cart_order",
    "reordered",
)


def build_date_dimension(orders: DataFrame, all_days: bool = False) -> DataFrame:
    """Build 24 labelled hourly rows for each weekday in the orders, or for all seven weekdays if `all_days` is set."""
    weekday = col("order_dow")
    hour = col("order_hour_of_day")
    if all_days:
        weekdays = orders.sparkSession.range(len(WEEKDAYS), numPartitions=1).toDF(
            "order_dow"
        )
    else:
        weekdays = orders.select(weekday).distinct()
    hours = sequence(lit(HOURS[0]), lit(HOURS[-1])).cast("array<bigint>")
    return weekdays.withColumn("order_hour_of_day", explode(hours)).select(
        surrogate_key(weekday, hour).alias("date_key"),
        weekday,
        hour,
        day_name(weekday).alias("day_name"),
        is_weekend(weekday).alias("is_weekend"),
        time_of_day_bucket(hour).alias("time_of_day_bucket"),
    )


def build_product_dimension(
    products: DataFrame, aisles: DataFrame, departments: DataFrame
) -> DataFrame:
    """Left join all products, including unsold ones, to their aisle and department names. Unmatched names are null."""
    joined = products.join(aisles, "aisle_id", "left").join(
        departments, "department_id", "left"
    )
    return joined.select(
        "product_id", "product_name", "aisle_id", "aisle", "department_id", "department"
    )


def user_totals(orders: DataFrame, grain: Sequence[str] = ("user_id",)) -> DataFrame:
    """Compute the unrounded aggregates for the user dimension, using orders from all splits."""
    return orders.groupBy(*grain).agg(
        count_distinct("order_id").alias("total_orders"),
        F.min("order_number").alias("first_order_number"),
        F.max("order_number").alias("most_recent_order_number"),
        F.sum("days_since_prior_order").alias("gap_sum"),
        count("days_since_prior_order").alias("gap_count"),
    )


def combine_user_totals(totals: DataFrame) -> DataFrame:
    """Merge partial user aggregates, which must cover disjoint sets of orders."""
    return totals.groupBy("user_id").agg(
        F.sum("total_orders").alias("total_orders"),
        F.min("first_order_number").alias("first_order_number"),
        F.max("most_recent_order_number").alias("most_recent_order_number"),
        F.sum("gap_sum").alias("gap_sum"),
        F.sum("gap_count").alias("gap_count"),
    )


def build_users_from_totals(totals: DataFrame) -> DataFrame:
    return totals.select(
        "user_id",
        "total_orders",
        "first_order_number",
        "most_recent_order_number",
        rounded_mean(col("gap_sum"), col("gap_count"), 1).alias(
            "avg_days_between_orders"
        ),
        customer_segment(col("total_orders")).alias("customer_segment"),
    )


def build_user_dimension(orders: DataFrame) -> DataFrame:
    """Build one row per user with order count, order number range, average days between orders and segment."""
    order_history = orders.select(
        "user_id", "order_id", "order_number", "days_since_prior_order"
    )
    return build_users_from_totals(
        aggregate_by_key(order_history, ["user_id"], user_totals)
    )


def _select_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.select(*(name for name in df.columns if name.lower() in columns))


def _add_surrogate_keys(joined: DataFrame) -> DataFrame:
    """Add both surrogate keys after the join to avoid shuffling hashes. The date key needs no dimension lookup."""
    keys = {
        "order_product_key": surrogate_key(col("order_id"), col("product_id")),
        "date_key": date_key(col("order_dow"), col("order_hour_of_day")),
    }
    return joined.withColumns(keys).select(*FACT_COLUMNS)


def build_order_fact(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Inner join lines to all matching order rows, dropping orphaned lines and orders without lines."""
    return _add_surrogate_keys(lines.join(orders, "order_id"))


def build_skew_aware_fact(
    lines: DataFrame, orders: DataFrame, condition: Column | None = None
) -> DataFrame:
    """Build the fact from static tables, optionally filtered by `condition`. Hot keys stay spread across tasks."""
    joined = union_all(
        left.join(right, "order_id")
        for left, right in split_hot_keys(lines, orders, "order_id")
    )
    return _add_surrogate_keys(
        joined if condition is None else joined.filter(condition)
    )


def build_batch_fact(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Build the fact rows for a batch of lines, with a single scan of the orders in the batch's id range."""
    splits = plan_batch_join(
        _select_columns(lines, FACT_COLUMNS),
        _select_columns(orders, FACT_COLUMNS),
        "order_id",
    )
    return _add_surrogate_keys(join_splits(splits, "order_id"))


def build_clustered_fact(
    lines: DataFrame, orders: DataFrame, bundled: bool = False
) -> DataFrame:
    """Build the fact in its storage layout. `bundled` reduces shuffle size but requires filtering before the join.

    Non-skewed orders are range partitioned by id, so that later merges and scans can skip most files.
    """
    return _add_surrogate_keys(
        range_partitioned_join(
            _select_columns(lines, FACT_COLUMNS),
            _select_columns(orders, FACT_COLUMNS),
            "order_id",
            bundled,
        )
    )


def build_feature_fact(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Build all fact rows with only the columns needed to compute the features."""
    columns = ("order_id", *FEATURE_INPUTS)
    return join_splits(
        plan_bundled_join(
            _select_columns(lines, columns),
            _select_columns(orders, columns),
            "order_id",
        ),
        "order_id",
    )


def feature_totals(
    fact: DataFrame, grain: Sequence[str] = USER_PRODUCT_KEY
) -> DataFrame:
    """Compute exact counts, sums and min/max values for the features. Unlike rounded means, these can be merged."""
    return fact.groupBy(*grain).agg(
        count("*").alias("times_purchased"),
        F.sum("reordered").alias("reordered_sum"),
        F.min("order_number").alias("first_purchased_order_number"),
        F.max("order_number").alias("last_purchased_order_number"),
        F.sum("add_to_cart_order").alias("position_sum"),
    )


def aggregate_feature_totals(fact: DataFrame, is_stored: bool = False) -> DataFrame:
    """Aggregate totals per user and product in tasks of bounded size.

    Unless `is_stored` is set, the fact is materialized first so that it is evaluated only once.
    """
    lines = fact.select(*FEATURE_INPUTS)
    return aggregate_by_key(
        lines if is_stored else materialize(lines), USER_PRODUCT_KEY, feature_totals
    )


def combine_feature_totals(totals: DataFrame) -> DataFrame:
    """Merge partial feature aggregates computed from disjoint sets of fact rows."""
    return totals.groupBy(*USER_PRODUCT_KEY).agg(
        F.sum("times_purchased").alias("times_purchased"),
        F.sum("reordered_sum").alias("reordered_sum"),
        F.min("first_purchased_order_number").alias("first_purchased_order_number"),
        F.max("last_purchased_order_number").alias("last_purchased_order_number"),
        F.sum("position_sum").alias("position_sum"),
    )


def build_features_from_totals(
    totals: DataFrame, grain: tuple[str, ...] = USER_PRODUCT_KEY
) -> DataFrame:
    """Compute rounded means and add the surrogate key. Hashing after aggregation means only integers are shuffled."""
    purchase_count = col("times_purchased")
    return totals.select(
        surrogate_key(col("user_id"), col("product_id")).alias("user_product_key"),
        *grain,
        purchase_count,
        rounded_quotient(col("reordered_sum"), purchase_count, 3).alias("reorder_rate"),
        "first_purchased_order_number",
        "last_purchased_order_number",
        rounded_quotient(col("position_sum"), purchase_count, 2).alias(
            "avg_add_to_cart_position"
        ),
    )


def build_user_product_features(fact: DataFrame, is_stored: bool = False) -> DataFrame:
    """Build purchase frequency, recency and cart position features for each user and product."""
    return build_features_from_totals(aggregate_feature_totals(fact, is_stored))


def _build_product_model(read: TableReader) -> DataFrame:
    return build_product_dimension(
        read("stg_products"), read("stg_aisles"), read("stg_departments")
    )


# Builder function for each mart. A builder reads its upstream models by name.
DIMENSIONS = {
    "dim_date": lambda read: build_date_dimension(read("stg_orders")),
    "dim_product": _build_product_model,
    "dim_user": lambda read: build_user_dimension(read("stg_orders")),
}
MART_MODELS = {
    **DIMENSIONS,
    FACT_TABLE: lambda read: build_skew_aware_fact(
        read("stg_order_products"), read("stg_orders")
    ),
    FEATURES_TABLE: lambda read: build_user_product_features(read(FACT_TABLE)),
}

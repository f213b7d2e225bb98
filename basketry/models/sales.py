"""Deduplicated base views for analytics."""

from functools import cache, cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_contains, col, collect_set, explode, when

from basketry.models.staging import stage_lines
from basketry.operators.frames import union_all
from basketry.operators.joins import skew_join, split_hot_keys
from basketry.operators.ordering import OrderingPlan, plan_ordering
from basketry.sources.dataset import Dataset

# Chronological sort key for a user's orders. Order numbers are not unique, so the id breaks ties.
ORDER_SORT_COLUMNS = ("order_number", "order_id")


def aggregate_baskets(lines: DataFrame) -> DataFrame:
    """Aggregate lines into one row per order id, with its distinct `products` and `reorders`.

    The sets are partially aggregated before the shuffle and bounded by the number of distinct products, however many
    lines an order has. A single shuffle both deduplicates the lines and co-partitions the baskets with their orders.
    """
    product_id = col("product_id")
    return lines.groupBy("order_id").agg(
        collect_set(product_id).alias("products"),
        collect_set(when(col("reordered") == 1, product_id)).alias("reorders"),
    )


def explode_baskets(baskets: DataFrame) -> DataFrame:
    """Explode baskets into one row per product, keeping the other basket columns and adding `is_reorder`."""
    purchases = baskets.withColumn("product_id", explode("products"))
    is_reorder = array_contains("reorders", col("product_id"))
    return purchases.withColumn("is_reorder", is_reorder).drop("products", "reorders")


class Sales:
    """Orders, baskets and purchases derived from the raw tables in a data directory or warehouse.

    Raw rows with the same order, product or aisle id are exact duplicates, so deduplication can keep any of them.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.read = cache(Dataset(spark, data_dir).read)

    @cached_property
    def lines(self) -> DataFrame:
        """The union of both line tables, including duplicates."""
        return stage_lines(self.read)

    @cached_property
    def timeline(self) -> OrderingPlan:
        """The plan for sorting each user's orders, with very long histories split across several tasks."""
        return plan_ordering(self.read("raw_orders"), "user_id", ORDER_SORT_COLUMNS)

    def orders(self, *columns: str) -> DataFrame:
        """Return one row per order, with `order_id` and the given columns."""
        return (
            self.read("raw_orders")
            .select("order_id", *columns)
            .dropDuplicates(["order_id"])
        )

    def products(self, *columns: str) -> DataFrame:
        """Return one row per catalog product, with `product_id` and the given columns."""
        return self.read("raw_products").select("product_id", *columns).distinct()

    def with_order(self, lines: DataFrame, *columns: str) -> DataFrame:
        """Join the given order columns to each line. Orphaned lines are dropped and duplicate lines are kept."""
        splits = split_hot_keys(
            lines, self.read("raw_orders").select("order_id", *columns), "order_id"
        )
        return union_all(
            skew_join(left, right.dropDuplicates(["order_id"]), "order_id")
            for left, right in splits
        )

    def with_product(
        self, df: DataFrame, *columns: str, keep_unknown: bool = False
    ) -> DataFrame:
        """Join the given product columns. Unmatched rows get nulls if `keep_unknown` is set, or are dropped."""
        return skew_join(df, self.products(*columns), "product_id", keep_unknown)

    def with_basket(
        self,
        orders: DataFrame,
        keep_empty: bool = False,
        lines: DataFrame | None = None,
    ) -> DataFrame:
        """Join `products` and `reorders`, aggregated from `lines` (all lines by default), to deduplicated orders.

        Orders without lines get nulls if `keep_empty` is set, or are dropped.
        """
        # Use a sort-merge join: both sides are already partitioned by order and scale with the data, so don't broadcast.
        baskets = aggregate_baskets(self.lines if lines is None else lines).hint(
            "merge"
        )
        return orders.join(baskets, "order_id", "left" if keep_empty else "inner")

    def purchases(
        self, *order_columns: str, lines: DataFrame | None = None
    ) -> DataFrame:
        """Return one row per product in each known order, with `is_reorder` and the given order columns."""
        return explode_baskets(
            self.with_basket(self.orders(*order_columns), lines=lines)
        )

"""Market basket analysis and sequential pattern mining.

A basket is the set of products for one order id across both order line tables, including unknown orders and
unknown products.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from basketry.models.sales import Sales
from basketry.operators.pairs import find_frequent_pairs, drop_rare_products
from basketry.operators.patterns import (
    find_frequent_sequences,
    find_frequent_itemsets,
    derive_association_rules,
)


class MinSupport(NamedTuple):
    """Minimum support threshold: an absolute count of `at_least` and a relative support of 1 / `one_in`."""

    at_least: int
    one_in: int

    def min_count(self, total: int) -> int:
        return max(self.at_least, (total + self.one_in - 1) // self.one_in)


PAIR_SUPPORT = MinSupport(at_least=5, one_in=10_000)
HEAVY_PAIR_SUPPORT = MinSupport(at_least=1, one_in=200)
ITEMSET_SUPPORT = MinSupport(at_least=10, one_in=500)
SEQUENCE_SUPPORT = MinSupport(at_least=10, one_in=20)
MIN_CONFIDENCE = 0.5


def _load_lines_and_basket_count(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, int]:
    lines = Sales(spark, data_dir).lines
    return lines, lines.select("order_id").distinct().count()


def product_pair_affinity(
    spark: SparkSession, data_dir: str, support: MinSupport = PAIR_SUPPORT
) -> DataFrame:
    """Score product pairs for "frequently bought together" recommendations.

    `support` is the fraction of all baskets that contain the pair, each confidence is the fraction of one product's
    baskets that do, and `lift` is the ratio of the observed support to that expected under independence.
    """
    lines, n_baskets = _load_lines_and_basket_count(spark, data_dir)
    pair_count = col("baskets")
    count_a = col("baskets_a")
    count_b = col("baskets_b")
    return find_frequent_pairs(lines, support.min_count(n_baskets)).select(
        "product_a",
        "product_b",
        pair_count,
        (pair_count / n_baskets).alias("support"),
        (pair_count / count_a).alias("confidence_a_to_b"),
        (pair_count / count_b).alias("confidence_b_to_a"),
        (pair_count / count_a * n_baskets / count_b).alias("lift"),
    )


def approx_heavy_pairs(
    spark: SparkSession, data_dir: str, support: MinSupport = HEAVY_PAIR_SUPPORT
) -> DataFrame:
    """Find the heavy-hitter product pairs, at a much lower cost than the full affinity table.

    If a pair occurs in 1 in 200 baskets, so do both of its products, and the number of such products is at most
    200 times the mean number of lines per basket. The number of counters therefore does not grow with
    the data, and the estimates happen to be exact.
    """
    lines, n_baskets = _load_lines_and_basket_count(spark, data_dir)
    pairs = find_frequent_pairs(lines, support.min_count(n_baskets))
    return pairs.select(
        "product_a", "product_b", col("baskets").alias("approx_baskets")
    )


def frequent_itemsets(
    spark: SparkSession, data_dir: str, support: MinSupport = ITEMSET_SUPPORT
) -> DataFrame:
    """Find all itemsets that meet the minimum support, as candidates for product bundles.

    Single products are included, and there is no limit on itemset size.
    """
    lines, n_baskets = _load_lines_and_basket_count(spark, data_dir)
    return find_frequent_itemsets(lines, support.min_count(n_baskets)).select(
        "product_ids",
        size("product_ids").cast("bigint").alias("set_size"),
        "baskets",
        (col("baskets") / n_baskets).alias("support"),
    )


def association_rules(
    spark: SparkSession,
    data_dir: str,
    support: MinSupport = ITEMSET_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Derive association rules with a single-product consequent, for cart completion recommendations.

    `confidence` is the fraction of baskets with the antecedent that also contain the consequent, and `lift` is
    the confidence divided by the consequent's support.
    """
    lines, n_baskets = _load_lines_and_basket_count(spark, data_dir)
    return derive_association_rules(
        find_frequent_itemsets(lines, support.min_count(n_baskets)),
        n_baskets,
        min_confidence,
    )


def purchase_sequences(
    spark: SparkSession, data_dir: str, support: MinSupport = SEQUENCE_SUPPORT
) -> DataFrame:
    """Find frequent sequences of two or three products across each user's orders.

    Each product must come from a later order than the previous one. Gaps are allowed, and a product may repeat.
    """
    sales = Sales(spark, data_dir)
    non_empty_orders = sales.orders("user_id").join(
        sales.lines.select("order_id").distinct(), "order_id", "left_semi"
    )
    n_users = non_empty_orders.select("user_id").distinct().count()
    min_users = support.min_count(n_users)
    purchases = sales.purchases(
        "user_id", "order_number", lines=drop_rare_products(sales.lines, min_users)
    )
    return find_frequent_sequences(purchases, min_users).withColumn(
        "support", col("n_users") / n_users
    )

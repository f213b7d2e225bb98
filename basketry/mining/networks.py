"""Graph analytics on purchases: product clustering, product PageRank and user similarity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, count

from basketry.models.sales import Sales
from basketry.operators.graphs import (
    CoPurchaseGraph,
    symmetrize_edges,
    connected_components,
)
from basketry.operators.joins import skew_join
from basketry.operators.pairs import find_frequent_pairs
from basketry.operators.similarity import find_similar_sets
from basketry.sources.scratch import materialize

# An edge requires at least LINK_MIN_BASKETS shared baskets and a Jaccard similarity of at least 1 / LINK_ONE_IN.
LINK_MIN_BASKETS = 5
LINK_ONE_IN = 10

DAMPING = 0.85
SCORE_TOLERANCE = 0.001

SIMILAR_MIN_PRODUCTS = 10
SIMILAR_MIN_JACCARD = 0.5


def product_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster frequently co-purchased products into families for shelf placement and joint promotions.

    A family is a connected component of the thresholded co-purchase graph, identified by its smallest product id.
    Products without an edge are omitted.
    """
    pair_count = col("baskets")
    union_count = col("baskets_a") + col("baskets_b") - pair_count
    # Prune pairs whose basket counts differ by more than a factor of LINK_ONE_IN: they cannot meet the Jaccard threshold.
    pairs = find_frequent_pairs(
        Sales(spark, data_dir).lines, LINK_MIN_BASKETS, max_ratio=LINK_ONE_IN
    )
    edges = materialize(
        pairs.filter(pair_count * LINK_ONE_IN >= union_count).select(
            "product_a", "product_b"
        )
    )
    components = connected_components(edges)
    component_sizes = components.groupBy("component").agg(
        count("*").alias("family_size")
    )
    degrees = symmetrize_edges(edges).groupBy("node").agg(count("*").alias("n_links"))
    return skew_join(
        components.join(degrees, "node"), component_sizes, "component"
    ).select(
        col("node").alias("product_id"),
        col("component").alias("family_id"),
        "family_size",
        "n_links",
    )


def product_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score products by their centrality in the co-purchase graph, using weighted PageRank.

    The scores sum to 1 and are within 0.1% of the exact solution.
    """
    graph = CoPurchaseGraph(Sales(spark, data_dir).lines)
    ranked = graph.degrees().join(graph.pagerank(DAMPING, SCORE_TOLERANCE), "node")
    return ranked.withColumnRenamed("node", "product_id")


def similar_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of users who likely share a household, based on the Jaccard similarity of their purchased products.

    Every qualifying pair is returned, with exact overlap counts and similarities.
    """
    sales = Sales(spark, data_dir)
    user_products = (
        sales.purchases("user_id").groupBy("user_id").agg(collect_set("product_id"))
    )
    pairs = find_similar_sets(
        user_products.toDF("id", "members"), SIMILAR_MIN_PRODUCTS, SIMILAR_MIN_JACCARD
    )
    return pairs.toDF("user_a", "user_b", "shared_products", "jaccard")

"""Find substitutes for out-of-stock products: products in the same aisle with similar co-occurrence patterns.

A product's embedding is its positive pointwise mutual information (PPMI) with every product it has shared a
basket with, reduced to a fixed dimension by signed feature hashing, which preserves cosine similarity on average.
This is the count-based form of word2vec (Levy and Goldberg, 2014), which needs one pass instead of many epochs.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    col,
    collect_list,
    concat,
    count,
    explode,
    greatest,
    lit,
    log,
    pmod,
    sequence,
    signum,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from basketry.models.sales import Sales
from basketry.operators.graphs import symmetrize_edges
from basketry.operators.joins import skew_join, broadcast_if_small
from basketry.operators.neighbours import nearest_by_cosine
from basketry.operators.pairs import Baskets
from basketry.sources.scratch import materialize_with_metrics
from basketry.sources.warehouse import Warehouse

EMBEDDING_DIM = 256
SUBSTITUTES_PER_PRODUCT = 5
SEED = 42


def learn_product_vectors(
    lines: DataFrame, dimensions: int = EMBEDDING_DIM, seed: int = SEED
) -> DataFrame:
    """Compute an embedding `vector` for each product that co-occurs with another product in a basket."""
    baskets = Baskets.from_lines(lines)
    basket_size = size("products")
    basket_items = baskets.rows.filter(basket_size > 1).withColumn(
        "node", explode("products")
    )
    marginals, stats = materialize_with_metrics(
        basket_items.groupBy("node").agg(F.sum(basket_size - 1).alias("meetings")),
        n=count("*"),
        all=F.sum("meetings"),
    )
    cooccurrences = symmetrize_edges(baskets.pair_counts(), "baskets")
    for key in ("node", "neighbour"):
        cooccurrences = skew_join(
            cooccurrences,
            broadcast_if_small(marginals.toDF(key, f"{key}_meetings"), stats["n"]),
            key,
        )

    lift = (
        col("baskets")
        / col("node_meetings")
        * (stats["all"] or 0)
        / col("neighbour_meetings")
    )
    feature_hash = xxhash64("neighbour", lit(seed))
    bucket_weights = cooccurrences.groupBy(
        "node", pmod(feature_hash, lit(dimensions)).cast("int").alias("slot")
    ).agg(F.sum(signum(feature_hash) * log(greatest(lift, lit(1.0)))).alias("weight"))
    empty_buckets = array_except(sequence(lit(0), lit(dimensions - 1)), "used.slot")
    zero_weights = transform(
        empty_buckets,
        lambda bucket: struct(bucket.alias("slot"), lit(0.0).alias("weight")),
    )
    return (
        bucket_weights.groupBy(col("node").alias("product_id"))
        .agg(collect_list(struct("slot", "weight")).alias("used"))
        .select(
            "product_id",
            sort_array(concat("used", zero_weights))["weight"].alias("vector"),
        )
    )


def product_substitutes(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return each catalog product's five nearest neighbours in the same aisle, by cosine similarity.

    The embeddings are stored in `product_vectors`. A product that never co-occurs with another has no embedding,
    so it gets no substitutes and is never suggested as one.
    """
    sales = Sales(spark, data_dir)
    vectors = Warehouse(spark, warehouse_dir).store(
        "product_vectors", learn_product_vectors(sales.lines)
    )
    vectors_with_aisle = sales.with_product(vectors, "aisle_id").select(
        "aisle_id", "product_id", "vector"
    )
    neighbours = nearest_by_cosine(
        vectors_with_aisle.toDF("group", "id", "vector"), SUBSTITUTES_PER_PRODUCT
    )
    return (
        neighbours.toDF("product_id", "substitute_id", "similarity", "place")
        .join(sales.products("product_name", "aisle_id"), "product_id")
        .join(
            sales.products("product_name").toDF("substitute_id", "substitute_name"),
            "substitute_id",
        )
        .select(
            "product_id",
            "place",
            "substitute_id",
            "similarity",
            "aisle_id",
            "product_name",
            "substitute_name",
        )
    )

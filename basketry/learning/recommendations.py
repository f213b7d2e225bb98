"""Recommend products a user has never bought, based on the purchases of similar users.

Users are clustered by the full set of products they have purchased, and each cluster ranks products
by the fraction of its users who bought them. Cost is linear in the purchase history: there are no pairwise
user comparisons, and no user is scored against the full catalog.
"""

from pyspark.ml import Pipeline
from pyspark.ml.feature import IDF, HashingTF, Normalizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    try_divide,
    when,
)

from basketry.functions.numbers import coalesce_zero
from basketry.learning.evaluation import report_metrics
from basketry.learning.tastes import MAX_ITER, assign_clusters
from basketry.models.sales import Sales
from basketry.operators.frames import union_with_source
from basketry.operators.joins import skew_join, broadcast_if_small
from basketry.sources.scratch import materialize_with_metrics
from basketry.sources.warehouse import Warehouse

RECOMMENDATIONS_PER_USER = 10
N_CLUSTERS = 16
HASHED_DIMENSIONS = 1 << 14

# Pseudo-count that smooths cluster scores toward global popularity, to stabilize the rankings of small clusters.
PRIOR_USERS = 10


def cluster_users(histories: DataFrame, max_passes: int = MAX_ITER) -> DataFrame:
    """Add a `cluster_id` to each user based on all their `owned` products, IDF-weighted so rarer ones count more."""
    if histories.isEmpty():
        return histories.withColumn("cluster_id", lit(0).cast("bigint"))
    pipeline = Pipeline(
        stages=[
            HashingTF(
                numFeatures=HASHED_DIMENSIONS,
                binary=True,
                inputCol="owned",
                outputCol="flags",
            ),
            IDF(inputCol="flags", outputCol="weights"),
            Normalizer(inputCol="weights", outputCol="features"),
        ]
    )
    vectors = pipeline.fit(histories).transform(histories)
    return assign_clusters(
        vectors.select(*histories.columns, "features"), N_CLUSTERS, max_passes
    )


def score_products(users: DataFrame, n_users: int) -> DataFrame:
    """Compute each product's `score` per cluster and its `popularity`, the fraction of all users who bought it."""
    cluster_sizes = dict(users.groupBy("cluster_id").count().collect())
    popularity = try_divide(count("*"), lit(n_users))

    def smoothed_score(cluster_id: int) -> Column:
        n_buyers = count_if(col("cluster_id") == cluster_id)
        return (n_buyers + PRIOR_USERS * popularity) / (
            cluster_sizes.get(cluster_id, 0) + PRIOR_USERS
        )

    return (
        users.select("cluster_id", explode("owned").alias("product_id"))
        .groupBy("product_id")
        .agg(
            popularity.alias("popularity"),
            array(*map(smoothed_score, range(N_CLUSTERS))).alias("scores"),
        )
        .select(
            "product_id",
            "popularity",
            posexplode("scores").alias("cluster_id", "score"),
        )
    )


def recommend(users: DataFrame, scores: DataFrame, by: str = "score") -> DataFrame:
    """Return each user's top products, ranked within their cluster by the `by` column, excluding past purchases.

    A user with n purchased products needs only the top n + 10 of the ranking, so the result is exact. The rankings
    are broadcast if the row count of `scores` is small enough.
    """
    ranked_products = sort_array(collect_list(struct(-col(by), "product_id")))[
        "product_id"
    ]
    rankings = broadcast_if_small(
        scores.groupBy("cluster_id").agg(ranked_products.alias("ranking")),
        scores.count(),
    )
    unpurchased = array_except(
        F.slice("ranking", 1, size("owned") + RECOMMENDATIONS_PER_USER), "owned"
    )
    top_products = skew_join(users, rankings, "cluster_id").select(
        "user_id",
        "cluster_id",
        posexplode(F.slice(unpurchased, 1, RECOMMENDATIONS_PER_USER)).alias(
            "index", "product_id"
        ),
    )
    return top_products.join(scores, ["cluster_id", "product_id"]).select(
        "user_id",
        (col("index") + 1).cast("bigint").alias("place"),
        "product_id",
        col(by).alias("score"),
    )


def _compare_recommendations(
    sales: Sales, model: DataFrame, baseline: DataFrame
) -> dict[str, list[int]]:
    """Count hits against the train lines and distinct recommended products, for the model and the baseline."""
    join_keys = ["user_id", "product_id"]
    actual_purchases = (
        sales.purchases("user_id", lines=sales.read("raw_order_products_train"))
        .select(*join_keys)
        .distinct()
    )
    variants = {"model": model, "baseline": baseline}
    product_hits = (
        union_with_source(variants, "rival")
        .join(actual_purchases.withColumn("hit", lit(True)), join_keys, "left")
        .groupBy("rival", "product_id")
        .agg(count("hit").alias("hits"))
    )
    hit_columns = [when(col("rival") == variant, col("hits")) for variant in variants]
    totals = product_hits.agg(
        array(*(coalesce_zero(F.sum(column)) for column in hit_columns)).alias("hits"),
        array(*map(count, hit_columns)).alias("distinct_products"),
    )
    return totals.first().asDict()


def product_recommendations(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Recommend ten products per user that they have not bought and that are popular in their cluster.

    The model is trained on prior lines only and stored as `recommender_users` and `recommender_scores`. Its
    hits against the train lines and its number of distinct products are reported alongside those of a
    most-popular baseline.
    """
    sales = Sales(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    prior_purchases = sales.purchases(
        "user_id", lines=sales.read("raw_order_products_prior")
    )
    histories, stats = materialize_with_metrics(
        prior_purchases.groupBy("user_id").agg(
            collect_set("product_id").alias("owned")
        ),
        users=count("*"),
    )
    users = warehouse.store("recommender_users", cluster_users(histories))
    scores = warehouse.store(
        "recommender_scores", score_products(users, stats["users"])
    )
    recommendations = warehouse.store(
        "product_recommendations", recommend(users, scores)
    )
    metrics = _compare_recommendations(
        sales, recommendations, baseline=recommend(users, scores, by="popularity")
    )
    report_metrics(warehouse, "product_recommendations", metrics)
    return recommendations

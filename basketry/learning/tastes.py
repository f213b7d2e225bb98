"""Cluster users by their purchases."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    col,
    collect_list,
    count,
    lit,
    map_from_entries,
    sqrt,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from basketry.functions.numbers import coalesce_zero
from basketry.learning.evaluation import warn_if_max_iter_reached
from basketry.models.sales import Sales
from basketry.sources.scratch import materialize
from basketry.sources.warehouse import Warehouse

N_TASTE_CLUSTERS = 8
MAX_ITER = 40
SEED = 42


def assign_clusters(df: DataFrame, k: int, max_passes: int) -> DataFrame:
    """Replace the `features` vector of each row with its k-means `cluster_id`."""
    # Spark's k-means fails on fewer than two distinct points. Both checks short-circuit at the first row found.
    point_hashes = df.select(xxhash64("features").alias("point"))
    first_row = point_hashes.first()
    if (
        first_row is None
        or point_hashes.filter(col("point") != first_row.point).isEmpty()
    ):
        clustered = df.withColumn("cluster_id", lit(0))
    else:
        kmeans = KMeans(
            k=k, maxIter=max_passes, tol=1e-3, seed=SEED, predictionCol="cluster_id"
        )
        model = kmeans.fit(df)
        warn_if_max_iter_reached("k-means", model.summary.numIter, max_passes)
        clustered = model.transform(df)
    return clustered.withColumn("cluster_id", col("cluster_id").cast("bigint")).drop(
        "features"
    )


def user_taste_clusters(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    max_passes: int = MAX_ITER,
) -> DataFrame:
    """Cluster users into eight marketing segments by their share of purchases in each department.

    Each cluster's centroid (its mean shares) is stored in `taste_profiles`. `distance` is the Euclidean distance
    from a user to that centroid.
    """
    sales = Sales(spark, data_dir)
    departments = sorted(
        row[0]
        for row in sales.read("raw_products")
        .select("department_id")
        .distinct()
        .collect()
    )
    department_ids = lit(departments).cast("array<bigint>")
    department_counts = map_from_entries(collect_list(struct("department_id", "count")))
    shares = transform(
        department_ids, lambda key: coalesce_zero(col("counts")[key]) / col("purchases")
    )
    profiles = materialize(
        sales.with_product(sales.purchases("user_id"), "department_id")
        .groupBy("user_id", "department_id")
        .count()
        .groupBy("user_id")
        .agg(F.sum("count").alias("purchases"), department_counts.alias("counts"))
        .select("user_id", "purchases", shares.alias("shares"))
    )
    users = assign_clusters(
        profiles.withColumn("features", array_to_vector("shares")),
        N_TASTE_CLUSTERS,
        max_passes,
    )

    mean_shares = array(
        *(avg(col("shares")[index]) for index in range(len(departments)))
    )
    centroids = Warehouse(spark, warehouse_dir).store(
        "taste_profiles",
        users.groupBy("cluster_id").agg(
            count("*").alias("n_users"),
            department_ids.alias("department_ids"),
            mean_shares.cast("array<double>").alias("mean_shares"),
        ),
    )
    squared_diffs = zip_with(
        "shares", "mean_shares", lambda share, mean: (share - mean) ** 2
    )
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    return users.join(centroids, "cluster_id").select(
        "user_id", "purchases", "cluster_id", distance.alias("distance")
    )

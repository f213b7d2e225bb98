"""Approximate distinct counts and quantiles using mergeable, bounded-size sketches."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrays_zip,
    col,
    collect_set,
    count,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
)

from basketry.models.arrivals import Arrivals
from basketry.models.sales import Sales
from basketry.sources.dataset import Dataset
from basketry.sources.warehouse import Warehouse

# HyperLogLog with 2**13 registers: about 1.2% standard error, at most 8 KB, and near-exact at low cardinality.
SKETCH_PRECISION = 13

PERCENTILES = (25, 50, 75, 90, 99)

# The relative rank error of a quantile is about 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def approx_product_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact line counts and approximate distinct buyers per product, for frequently refreshed dashboards.

    Only one sketch per product and task is shuffled, instead of a row per user and product.
    """
    sales = Sales(spark, data_dir)
    approx_buyers = hll_sketch_estimate(hll_sketch_agg("user_id", SKETCH_PRECISION))
    per_product = sales.with_order(sales.lines, "user_id").groupBy("product_id")
    return per_product.agg(
        count("*").alias("n_lines"), approx_buyers.alias("approx_buyers")
    )


def estimate_reach_from_sketches(sketches: DataFrame) -> DataFrame:
    """Estimate per-run and cumulative distinct buyers for each aisle, using only the stored sketches."""
    cumulative_sketch = hll_union_agg("buyers").over(
        Window.partitionBy("aisle_id").orderBy("run_no")
    )
    return sketches.select(
        "aisle_id",
        "run_no",
        hll_sketch_estimate("buyers").alias("approx_buyers"),
        hll_sketch_estimate(cumulative_sketch).alias("approx_buyers_so_far"),
    )


def approx_cumulative_reach(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Estimate each aisle's cumulative distinct buyers across daily runs.

    Stores one buyer sketch per aisle and run. Processing is incremental: only runs after the last stored one
    are sketched.
    """
    table = Warehouse(spark, warehouse_dir).table("aisle_buyer_sketches")
    arrivals = Arrivals(Dataset(spark, data_dir))
    last_run = table.read().agg(F.max("run_no")).first()[0] if table.exists() else None
    is_new = col("run_no") > (-1 if last_run is None else last_run)
    lines, orders = (
        (arrivals.lines, arrivals.orders)
        if last_run is None
        else arrivals.touched_by(is_new)
    )
    new_purchases = (
        lines.groupBy("order_id", col("run_no").alias("line_run"))
        .agg(collect_set("product_id").alias("products"))
        .join(orders.select("order_id", "user_id", "run_no").distinct(), "order_id")
        .select("user_id", greatest("line_run", "run_no"), explode("products"))
        .toDF("user_id", "run_no", "product_id")
        .filter(is_new)
    )
    table.append(
        Sales(spark, data_dir)
        .with_product(new_purchases, "aisle_id")
        .groupBy("aisle_id", "run_no")
        .agg(hll_sketch_agg("user_id", SKETCH_PRECISION).alias("buyers"))
    )
    return estimate_reach_from_sketches(table.read())


def approx_basket_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of basket size and order gap per weekday, without sorting the orders.

    Each estimate is an observed value, within about a tenth of a percentile of the exact one.
    """
    sales = Sales(spark, data_dir)
    orders = sales.with_basket(
        sales.orders("order_dow", "days_since_prior_order"), keep_empty=True
    )
    measures = [
        array_size("products").alias("basket_size"),
        col("days_since_prior_order").alias("gap_days"),
    ]
    fractions = [percentile / 100 for percentile in PERCENTILES]
    summaries = (
        orders.unpivot("order_dow", measures, "measure", "value")
        .filter(col("value").isNotNull())
        .groupBy("order_dow", "measure")
        .agg(
            count("*").alias("n_values"),
            percentile_approx("value", fractions, QUANTILE_ACCURACY).alias("estimate"),
            lit(list(PERCENTILES)).cast("array<bigint>").alias("percentile"),
        )
    )
    quantiles = summaries.select(
        "order_dow", "measure", "n_values", inline(arrays_zip("percentile", "estimate"))
    )
    return quantiles.select(
        "order_dow", "measure", "percentile", "n_values", "estimate"
    )

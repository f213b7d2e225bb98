"""Audits of late-arriving data: rows that the high-water mark skips or that a streaming watermark would drop."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, lit, unix_micros, when

from basketry.models.arrivals import FIRST_RUN, Arrivals
from basketry.operators.frames import (
    create_local_dataframe,
    union_all,
    union_with_source,
)
from basketry.operators.joins import KeyBloomFilter, broadcast_if_small, split_hot_keys
from basketry.sources.dataset import Dataset
from basketry.sources.scratch import materialize
from basketry.streaming.jobs import ALLOWED_LATENESS

MICROSECOND = timedelta(microseconds=1)


def _max_before_run(
    max_by_run: dict[int, int], run: int, default: int | None
) -> int | None:
    return max(
        (value for other_run, value in max_by_run.items() if other_run < run),
        default=default,
    )


def find_missed_orders(arrivals: Arrivals) -> DataFrame:
    """Return orders that gain fact rows in a run while their id is at or below that run's high-water mark.

    Only orders with a row delivered after the initial load can be missed. For the rest, only the max id matters.
    """
    is_incremental = col("run_no") > FIRST_RUN
    lines, orders = (
        df.select("order_id", "run_no") for df in (arrivals.lines, arrivals.orders)
    )
    affected_order_ids = materialize(
        lines.union(orders).filter(is_incremental).select("order_id").distinct()
    )

    def count_affected_rows(df: DataFrame) -> DataFrame:
        return (
            df.groupBy("order_id", "run_no")
            .count()
            .join(affected_order_ids, "order_id", "left_semi")
        )

    fact_counts = materialize(
        count_affected_rows(lines)
        .toDF("order_id", "line_run", "lines")
        .join(
            count_affected_rows(orders).toDF("order_id", "order_run", "copies"),
            "order_id",
        )
        .groupBy("order_id", greatest("line_run", "order_run").alias("run_no"))
        .agg(F.sum(col("lines") * col("copies")).alias("fact_rows"))
        .withColumn(
            "seen_before",
            col("run_no") > F.min("run_no").over(Window.partitionBy("order_id")),
        )
    )
    initial_orders = (
        lines.filter(~is_incremental)
        .distinct()
        .join(orders.filter(~is_incremental).distinct(), "order_id", "left_semi")
    )
    max_id_by_run = dict(
        initial_orders.union(fact_counts.select(*initial_orders.columns))
        .groupBy("run_no")
        .max("order_id")
        .collect()
    )
    high_water_marks = [
        (run, _max_before_run(max_id_by_run, run, default=0))
        for run in max_id_by_run
        if run > FIRST_RUN
    ]
    high_water_marks_df = broadcast_if_small(
        create_local_dataframe(
            fact_counts.sparkSession, high_water_marks, "run_no bigint, mark bigint"
        ),
        len(high_water_marks),
    )
    return (
        fact_counts.join(high_water_marks_df, "run_no")
        .filter(col("order_id") <= col("mark"))
        .select(
            "run_no",
            "order_id",
            "mark",
            col("fact_rows").alias("missed_rows"),
            "seen_before",
        )
    )


def late_line_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the orders with rows missing from the incrementally loaded fact table, with the missing row count.

    Returns one row per order and run that delivered such rows. `seen_before` distinguishes late additions to an
    order that already had lines from orders that arrived late in full.
    """
    return find_missed_orders(Arrivals(Dataset(spark, data_dir)))


def stale_feature_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the user-product features that the incremental load leaves stale until the next full refresh.

    `loaded_purchases` is the pair's count in the mart (0 if the pair is absent), and
    `missed_purchases` is the count a full refresh would add.
    """
    arrivals = Arrivals(Dataset(spark, data_dir))
    join_inputs = split_hot_keys(arrivals.lines, arrivals.orders, "order_id")
    fact = union_all(
        lines.withColumnRenamed("run_no", "line_run").join(orders, "order_id")
        for lines, orders in join_inputs
    )
    missed_orders = materialize(
        find_missed_orders(arrivals).select(
            "run_no", "order_id", lit(True).alias("missed")
        )
    )
    # Only user-product pairs with a missed row can be stale, so filter out the rest before aggregating.
    missed_order_filter = KeyBloomFilter(missed_orders, "order_id")
    order_products = (
        missed_order_filter.narrow(arrivals.lines)
        .selectExpr("order_id", "product_id", "run_no AS line_run")
        .distinct()
    )
    order_users = (
        missed_order_filter.narrow(arrivals.orders)
        .select("order_id", "user_id", "run_no")
        .distinct()
    )
    candidate_pairs = order_products.join(order_users, "order_id").withColumn(
        "run_no", greatest("line_run", "run_no")
    )
    return (
        KeyBloomFilter(
            candidate_pairs.join(missed_orders, ["run_no", "order_id"]),
            "user_id",
            "product_id",
        )
        .narrow(fact)
        .groupBy(
            greatest("line_run", "run_no").alias("run_no"),
            "order_id",
            "user_id",
            "product_id",
        )
        .count()
        .join(missed_orders, ["run_no", "order_id"], "left")
        .groupBy("user_id", "product_id")
        .agg(
            F.sum(when(col("missed"), 0).otherwise(col("count"))).alias(
                "loaded_purchases"
            ),
            F.sum(when(col("missed"), col("count"))).alias("missed_purchases"),
            F.min(when(col("missed"), col("run_no"))).alias("stale_since_run"),
        )
        .filter(col("missed_purchases") > 0)
    )


def delivery_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how far each delivery's rows lag behind the max event time of earlier deliveries.

    The stateful streams may drop rows that lag by more than a week, so `too_late_rows` should stay 0.
    """
    dataset = Dataset(spark, data_dir)
    sent_micros = unix_micros("sent_at").alias("sent")
    tables = {
        name: dataset.read(name).select("delivery_no", sent_micros)
        for name in ("delivered_orders", "delivered_lines")
    }
    events = union_with_source(tables, "table_name")
    max_sent_by_delivery = dict(events.groupBy("delivery_no").max("sent").collect())
    prior_max_sent = [
        (delivery, _max_before_run(max_sent_by_delivery, delivery, default=None))
        for delivery in max_sent_by_delivery
    ]
    lag = greatest(col("newest_seen") - col("sent"), lit(0))
    return (
        events.join(
            create_local_dataframe(
                spark, prior_max_sent, "delivery_no bigint, newest_seen bigint"
            ),
            "delivery_no",
        )
        .groupBy("table_name", "delivery_no")
        .agg(
            count("*").alias("n_rows"),
            count_if(lag > 0).alias("late_rows"),
            count_if(lag > ALLOWED_LATENESS // MICROSECOND).alias("too_late_rows"),
            (F.max(lag) / (timedelta(hours=1) // MICROSECOND)).alias("max_lag_hours"),
        )
    )

"""Streaming jobs on delivered order lines: deduplicate, upsert, join to orders, aggregate and validate.

Each `build_*_job` function accepts streams from any source. Each `stream_*` function replays the deliveries in
`data_dir` through one job, writes to the warehouse at `warehouse_dir` (or a scratch one), and returns the result.
"""

import math
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, greatest, lit, rand

from basketry.models.arrivals import Arrivals
from basketry.models.expectations import REORDER_FLAGS
from basketry.models.staging import stage_lines
from basketry.operators.frames import greatest_per_key, union_with_missing_columns
from basketry.operators.joins import KeyBloomFilter, skew_join, lookup_join
from basketry.operators.steps import run_concurrently
from basketry.operators.upserts import KeyedTable
from basketry.sources import files
from basketry.sources.dataset import Dataset
from basketry.sources.schemas import LINE_SCHEMA
from basketry.sources.scratch import materialize
from basketry.sources.warehouse import Table, Warehouse
from basketry.streaming.feeds import DeliveryReplay
from basketry.streaming.jobs import WATERMARK_DELAY, StreamJob

LINE_KEY = ("order_id", "product_id")

# The current version of a line is the one that sorts highest by these columns.
LINE_PRECEDENCE = ("sent_at", "add_to_cart_order", "reordered", "source_eval_set")

MATCH_WINDOW = "INTERVAL 1 HOUR"
# Each order row is replicated once per salt, so the salt count scales with the core count only up to this cap.
MAX_MATCH_SALTS = 32
# Lines with equal values in these columns join to the same order rows.
MATCH_KEY = ["order_id", "line_sent_at"]

LINE_ERROR_TYPES = ("bad_flag", "unknown_product", "unknown_order")


def _deduplicate_locally(df: DataFrame) -> DataFrame:
    """Deduplicate within each Arrow batch before the shuffle, since streaming deduplication has no map-side step."""

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema)


def build_dedup_job(lines: DataFrame, warehouse: Warehouse) -> StreamJob:
    """Build a job that appends deduplicated messages to `unique_lines`. State older than the watermark is evicted."""
    table = warehouse.table("unique_lines")
    messages_df = _deduplicate_locally(lines.drop("delivery_no")).withWatermark(
        "sent_at", WATERMARK_DELAY
    )
    return StreamJob(messages_df.dropDuplicates(), table, table.append, table.read)


def build_upsert_job(
    lines: DataFrame, landed_lines: DataFrame, warehouse: Warehouse
) -> StreamJob:
    """Build a job that upserts the latest version of each line into `current_lines`, seeded from `landed_lines`."""
    get_latest = partial(greatest_per_key, keys=LINE_KEY, precedence=LINE_PRECEDENCE)
    current_table = KeyedTable(warehouse.table("current_lines"), LINE_KEY, get_latest)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        current_table.add(get_latest(batch_df), batch_id)

    if not current_table.table.exists():
        current_table.add(
            get_latest(landed_lines.withColumn("sent_at", lit(None).cast("timestamp")))
        )
    return StreamJob(
        lines.drop("delivery_no"), current_table.table, write_batch, current_table.read
    )


def _get_persisted_salt_count(table: Table, requested_salts: int | None) -> int:
    """Return the salt count that the job's state was built with, persisting it on first use."""
    salts_path = f"{table.folder}/salts.txt"
    if not files.exists(table.spark, salts_path):
        num_cores = table.spark.sparkContext.defaultParallelism
        files.create_file(
            table.spark,
            salts_path,
            str(requested_salts or min(num_cores, MAX_MATCH_SALTS)),
        )
    return int(files.read_first_line(table.spark, salts_path))


def estimate_salt_count(backlog_df: DataFrame) -> int | None:
    """Estimate the fewest salts needed so that no order sends one task more than half a core's share of the lines.

    Each extra salt adds another copy of every order to the join state. Returns None for an empty backlog.
    """
    max_lines, total_lines = (
        backlog_df.groupBy("order_id")
        .count()
        .agg(F.max("count"), F.sum("count"))
        .first()
    )
    num_cores = backlog_df.sparkSession.sparkContext.defaultParallelism
    return (
        min(
            math.ceil(2 * num_cores * max_lines / total_lines),
            num_cores,
            MAX_MATCH_SALTS,
        )
        if total_lines
        else None
    )


def _get_pending_lines(lines: DataFrame, settled_df: DataFrame) -> DataFrame:
    """Return the stored lines that have no join result in `settled_df` (an anti-join on `MATCH_KEY`)."""
    settled_keys_df = settled_df.select(
        *MATCH_KEY, lit(True).alias("is_settled")
    ).distinct()
    return (
        lookup_join(lines, settled_keys_df, MATCH_KEY)
        .filter(col("is_settled").isNull())
        .select(*lines.columns)
    )


def waiting_lines(warehouse: Warehouse, among: DataFrame | None = None) -> DataFrame:
    """Return the lines in `among` (by default `delayed_lines`) that are still waiting for a matching order."""
    lines = warehouse.read("delayed_lines") if among is None else among
    return _get_pending_lines(
        lines, KeyBloomFilter(lines, *MATCH_KEY).narrow(warehouse.read("settled_lines"))
    )


def build_match_job(
    lines: DataFrame,
    orders: DataFrame,
    warehouse: Warehouse,
    num_salts: int | None = None,
) -> StreamJob:
    """Build a stream-stream left join of lines to the order rows sent within an hour of them, in any arrival order.

    Matched lines go to `settled_lines`, as do unmatched lines once the watermark passes them a week later. Lines
    not resolved in their own micro-batch are recorded in `delayed_lines`, so the result always includes every
    line. To limit skew, an order's lines, including duplicates, are salted across `num_salts` join state keys.
    The salt count defaults to a value based on cluster size and is fixed when the job first starts.
    """
    settled_table = warehouse.table("settled_lines")
    delayed_table = warehouse.table("delayed_lines")
    num_salts = _get_persisted_salt_count(settled_table, num_salts)
    line_time = col("line_sent_at")
    order_time = col("order_sent_at")
    window = F.expr(MATCH_WINDOW)
    incoming_df = lines.select(*LINE_SCHEMA.names, col("sent_at").alias("line_sent_at"))
    salted_lines = incoming_df.withColumn(
        "salt", (rand(seed=0) * num_salts).cast("int")
    )
    salted_orders = orders.select(
        col("order_id").alias("matched_id"),
        "user_id",
        "order_number",
        col("sent_at").alias("order_sent_at"),
        explode(lit(list(range(num_salts)))).alias("order_salt"),
    )
    joined_df = salted_lines.withWatermark("line_sent_at", WATERMARK_DELAY).join(
        salted_orders.withWatermark("order_sent_at", WATERMARK_DELAY),
        (col("order_id") == col("matched_id"))
        & (col("salt") == col("order_salt"))
        & order_time.between(line_time - window, line_time + window),
        "left",
    )
    events_df = union_with_missing_columns(
        joined_df.drop("matched_id", "salt", "order_salt").withColumn(
            "is_outcome", lit(True)
        ),
        incoming_df.withColumn("is_outcome", lit(False)),
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df)
        settled_df = batch_df.filter("is_outcome").drop("is_outcome")
        pending_df = _get_pending_lines(
            batch_df.filter("not is_outcome").drop("is_outcome"), settled_df
        )
        settled_table.append(settled_df, batch_id)
        delayed_table.append(
            pending_df, batch_id, fold=partial(waiting_lines, warehouse)
        )

    return StreamJob(
        events_df,
        settled_table,
        write_batch,
        lambda: settled_table.read().unionByName(waiting_lines(warehouse)),
    )


def build_demand_job(
    lines: DataFrame, products: DataFrame, warehouse: Warehouse
) -> StreamJob:
    """Build a job that upserts line counts per hour and department into `hourly_demand`, including late lines."""
    key_columns = ["hour_start", "department_id"]
    # Counts only increase, so the row with the highest count is the latest.
    get_latest = partial(greatest_per_key, keys=key_columns, precedence=["n_lines"])
    demand_table = KeyedTable(warehouse.table("hourly_demand"), key_columns, get_latest)
    counts_df = (
        lines.withWatermark("sent_at", WATERMARK_DELAY)
        .join(products.select("product_id", "department_id").distinct(), "product_id")
        .groupBy(F.window("sent_at", "1 hour"), "department_id")
        .agg(
            count("*").alias("n_lines"),
            count_if(col("reordered") == 1).alias("n_reordered"),
        )
        .select(
            col("window.start").alias("hour_start"),
            "department_id",
            "n_lines",
            "n_reordered",
        )
    )
    return StreamJob(
        counts_df,
        demand_table.table,
        demand_table.add,
        demand_table.read,
        output_mode="update",
    )


def build_checks_job(
    lines: DataFrame, orders: DataFrame, products: DataFrame, warehouse: Warehouse
) -> StreamJob:
    """Build a validation job that writes invalid lines to `faulty_lines` and counts to `line_check_counts`.

    `orders` holds each order ID with the `run_no` of the delivery it arrived in, and may contain duplicates.
    """
    invalid_table = warehouse.table("faulty_lines")
    counts_table = warehouse.table("line_check_counts")
    catalog_df = products.select("product_id", lit(True).alias("in_catalog")).distinct()
    is_invalid = greatest(*LINE_ERROR_TYPES)
    metrics = {
        "n_lines": count("*"),
        **{error_type: count_if(error_type) for error_type in LINE_ERROR_TYPES},
        "bad_lines": count_if(is_invalid),
    }

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Prefilter orders by the batch's keys to avoid shuffling the full order history in every micro-batch.
        candidate_orders = KeyBloomFilter(batch_df, "order_id").narrow(orders)
        known_orders = candidate_orders.groupBy("order_id").agg(
            F.min("run_no").alias("known_since")
        )
        is_known_order = col("known_since") <= col("delivery_no")
        joined_df = skew_join(batch_df, known_orders, "order_id", keep_unmatched=True)
        flagged_df = materialize(
            skew_join(joined_df, catalog_df, "product_id", keep_unmatched=True).select(
                *batch_df.columns,
                (~col("reordered").isin(*REORDER_FLAGS)).alias("bad_flag"),
                col("in_catalog").isNull().alias("unknown_product"),
                (~is_known_order.eqNullSafe(True)).alias("unknown_order"),
            )
        )
        counts_df = flagged_df.groupBy("delivery_no").agg(
            *(expr.alias(name) for name, expr in metrics.items())
        )
        writes = [
            partial(invalid_table.append, flagged_df.filter(is_invalid), batch_id),
            partial(counts_table.append, counts_df, batch_id),
        ]
        run_concurrently(warehouse.spark, writes)

    def read_result() -> DataFrame:
        totals_df = (
            counts_table.read()
            .groupBy("delivery_no")
            .agg(*(F.sum(name).alias(name) for name in metrics))
        )
        return totals_df.withColumn("passed", col("bad_lines") == 0)

    return StreamJob(lines, counts_table, write_batch, read_result)


def stream_dedup_lines(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Deduplicate the source's at-least-once feed of lines so that each message appears exactly once.

    Rows are duplicates if they differ only in `delivery_no`, so an amended line counts as a new message.
    """
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    replay = DeliveryReplay(dataset, warehouse.inbox("dedup"))
    return replay.feed(build_dedup_job(replay.stream("delivered_lines"), warehouse))


def stream_line_upsert(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert delivered updates into the landed lines and return the latest row for each line.

    Versions are ordered by event time (`sent_at`), not arrival time, so a late old version never overwrites a newer one.
    """
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    replay = DeliveryReplay(dataset, warehouse.inbox("upsert"))
    job = build_upsert_job(
        replay.stream("delivered_lines"), stage_lines(dataset.read), warehouse
    )
    return replay.feed(job)


def stream_order_line_match(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Enrich each delivered line with its user by joining to the order rows sent within an hour of it.

    A line appears once per matching order row, or once with null order columns if there is no match. The salt
    count is estimated from the deliveries present on the first call.
    """
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    replay = DeliveryReplay(dataset, warehouse.inbox("match"))
    num_salts = estimate_salt_count(dataset.read("delivered_lines"))
    job = build_match_job(
        replay.stream("delivered_lines"),
        replay.stream("delivered_orders"),
        warehouse,
        num_salts,
    )
    return replay.feed(job)


def stream_hourly_demand(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count lines and reorders per department and UTC hour of `sent_at`, for a live demand dashboard.

    Lines with unknown products are excluded. A late-arriving line is counted in the hour in which it was sent.
    """
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    replay = DeliveryReplay(dataset, warehouse.inbox("demand"))
    job = build_demand_job(
        replay.stream("delivered_lines"), dataset.read("raw_products"), warehouse
    )
    return replay.feed(job)


def stream_line_checks(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Check each delivery on arrival for invalid reorder flags, unknown products and unknown orders.

    An order is known if it is in the landed data or arrived in the same or an earlier delivery.
    """
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    replay = DeliveryReplay(dataset, warehouse.inbox("checks"))
    orders = Arrivals(dataset).orders
    products = dataset.read("raw_products")
    job = build_checks_job(
        replay.stream("delivered_lines"), orders, products, warehouse
    )
    return replay.feed(job)

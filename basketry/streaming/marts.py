"""Streaming jobs that incrementally update the fact table, the feature mart and the user dimension."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from basketry.models.live_marts import LiveFeatures, LiveUsers
from basketry.models.marts import build_batch_fact
from basketry.models.staging import stage_lines, stage_orders
from basketry.sources.dataset import Dataset
from basketry.sources.warehouse import Warehouse
from basketry.streaming.feeds import table_stream
from basketry.streaming.jobs import BatchWriter, StreamJob


def _make_fact_batch_writer(orders: DataFrame, write_fact: BatchWriter) -> BatchWriter:
    def write_batch(lines: DataFrame, batch_id: int) -> None:
        write_fact(build_batch_fact(lines, orders), batch_id)

    return write_batch


def build_fact_job(
    lines: DataFrame, orders: DataFrame, warehouse: Warehouse
) -> StreamJob:
    """Build a job that joins a stream of staged lines to static staged orders and appends to `live_fact_orders`."""
    table = warehouse.table("live_fact_orders")
    return StreamJob(
        lines, table, _make_fact_batch_writer(orders, table.append), table.read
    )


def build_features_job(
    lines: DataFrame, orders: DataFrame, warehouse: Warehouse
) -> StreamJob:
    """Build a job that joins a stream of staged lines to static staged orders and updates the stored features."""
    features = LiveFeatures(warehouse, "streamed_user_product_features")
    return StreamJob(
        lines,
        features.totals.table,
        _make_fact_batch_writer(orders, features.add),
        features.read,
    )


def build_users_job(orders: DataFrame, warehouse: Warehouse) -> StreamJob:
    """Build a job that merges a stream of orders into the stored user dimension."""
    users = LiveUsers(warehouse)
    return StreamJob(orders, users.totals.table, users.add, users.read)


def _read_line_stream_and_orders(dataset: Dataset) -> tuple[DataFrame, DataFrame]:
    return stage_lines(partial(table_stream, dataset)), stage_orders(dataset.read)


def stream_fact_append(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Update the live fact table from the order-line files that have arrived since the last call.

    Progress is tracked by file rather than by order ID, so late-arriving lines for old orders are still
    appended.
    """
    job = build_fact_job(
        *_read_line_stream_and_orders(Dataset(spark, data_dir)),
        Warehouse(spark, warehouse_dir)
    )
    job.catch_up()
    return job.read()


def stream_user_product_features(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Update the live features from the order-line files that have arrived since the last call.

    The result matches a full rebuild of the feature mart, regardless of how the lines are split across files.
    """
    job = build_features_job(
        *_read_line_stream_and_orders(Dataset(spark, data_dir)),
        Warehouse(spark, warehouse_dir)
    )
    job.catch_up()
    return job.read()


def stream_dim_user(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Update the live user dimension from the order files that have arrived since the last call.

    An order that is redelivered in a later file is counted only once.
    """
    job = build_users_job(
        table_stream(Dataset(spark, data_dir), "raw_orders"),
        Warehouse(spark, warehouse_dir),
    )
    job.catch_up()
    return job.read()

"""Development samples: a subset of users with their full order histories, preserving referential integrity."""

import logging
from collections.abc import Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, try_divide

from basketry.models.marts import FEATURES_TABLE
from basketry.models.sales import Sales, explode_baskets
from basketry.models.staging import LINE_TABLES, stage_lines
from basketry.operators.frames import count_table_rows, union_all
from basketry.operators.joins import skew_join, skew_semi_join
from basketry.operators.sampling import KeySampler
from basketry.operators.steps import run_concurrently
from basketry.plans.daily import run_daily
from basketry.plans.exports import read_export, export_to_scratch, write_export
from basketry.sources.dataset import Dataset
from basketry.sources.schemas import RAW_TABLES
from basketry.sources.scratch import materialize, create_scratch_folder
from basketry.sources.warehouse import Warehouse

SAMPLE_USERS = 5000
SEED = 42

log = logging.getLogger(__name__)


class SampleReport(NamedTuple):
    """Distinct counts of users, orders and sold products in a sample, and the row count of each file."""

    users: int
    orders: int
    products: int
    rows: dict[str, int]


def sample_users(
    orders: DataFrame, n_users: int | None = None, seed: int = SEED
) -> DataFrame:
    """Sample `n_users` user ids. Defaults to 5,000, or half of all users if that is fewer."""
    sampler = KeySampler(orders, "user_id", seed)
    return sampler.take(
        min(SAMPLE_USERS, (sampler.population + 1) // 2) if n_users is None else n_users
    )


def sample_tables(
    tables: Mapping[str, DataFrame], n_users: int | None = None, seed: int = SEED
) -> dict[str, DataFrame]:
    """Sample users, then filter the six raw tables with semi joins on their foreign keys, keeping all columns."""

    def filter_table(name: str, sampled_df: DataFrame, join_key: str) -> DataFrame:
        return materialize(skew_semi_join(tables[name], sampled_df, join_key))

    orders = filter_table(
        "raw_orders", sample_users(tables["raw_orders"], n_users, seed), "user_id"
    )
    steps = (
        partial(filter_table, name, orders, "order_id") for name in LINE_TABLES.values()
    )
    lines = dict(
        zip(
            LINE_TABLES.values(),
            run_concurrently(orders.sparkSession, steps),
            strict=True,
        )
    )
    products = filter_table(
        "raw_products", stage_lines(lines.__getitem__), "product_id"
    )
    return {
        "raw_orders": orders,
        "raw_products": products,
        "raw_aisles": skew_semi_join(tables["raw_aisles"], products, "aisle_id"),
        "raw_departments": skew_semi_join(
            tables["raw_departments"], products, "department_id"
        ),
        **lines,
    }


def write_sample(
    spark: SparkSession, sample: Mapping[str, DataFrame], output_dir: str
) -> SampleReport:
    """Write the sampled tables as a CSV export and return a report of their counts."""
    write_export(spark, sample, output_dir)
    counts = count_table_rows(
        {
            "users": sample["raw_orders"].select("user_id").distinct(),
            "orders": sample["raw_orders"].select("order_id").distinct(),
            "products": stage_lines(sample.__getitem__).select("product_id").distinct(),
            **{table.file_name: sample[table.name] for table in RAW_TABLES},
        }
    )
    report = SampleReport(
        counts.pop("users"), counts.pop("orders"), counts.pop("products"), counts
    )
    log.info("wrote %s to %s", report, output_dir)
    return report


def sample_folder(
    spark: SparkSession,
    source_dir: str,
    output_dir: str,
    n_users: int | None = None,
    seed: int = SEED,
) -> SampleReport:
    """Sample the CSV files in `source_dir` into `output_dir`, keeping the same file names and columns."""
    tables = read_export(spark, source_dir)
    # The orders are scanned three times, so materializing them as Parquet is cheaper than reparsing the CSV.
    tables["raw_orders"] = materialize(tables["raw_orders"])
    return write_sample(spark, sample_tables(tables, n_users, seed), output_dir)


def sample_referential(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run CSV-to-CSV sampling in scratch space and return the row count per id in each sampled table.

    The counts come from the written files. Use `sample_folder` to sample a real export.
    """
    output_dir = create_scratch_folder(spark, "sample")
    sample_folder(spark, export_to_scratch(spark, data_dir), output_dir)
    sampled_tables = read_export(spark, output_dir)
    ids = union_all(
        sampled_tables[table.name].select(
            lit(table.name).alias("table_name"), col(table.id_column).alias("id")
        )
        for table in RAW_TABLES
    )
    return ids.groupBy("table_name", "id").agg(count("*").alias("row_count"))


def sample_then_build(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Run the whole build on a sample of users, for quick feedback while changing a model.

    Return the sample's feature mart. The build is a full refresh, because a new sample's order ids are not
    necessarily above the previous sample's high-water mark.
    """
    sample_dir = create_scratch_folder(spark, "sample")
    write_export(
        spark, sample_tables(Dataset(spark, data_dir).raw_tables()), sample_dir
    )
    return run_daily(
        sample_dir, Warehouse(spark, warehouse_dir), full_refresh=True
    ).tables[FEATURES_TABLE]


def sample_bias_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how representative the default sample is of all users.

    For each department, compare purchase count, product count and purchase share in the sample and the full data.
    """
    sales = Sales(spark, data_dir)
    sampled_users = sample_users(sales.read("raw_orders")).withColumn(
        "drawn", lit(True)
    )
    orders = skew_join(
        sales.orders("user_id"), sampled_users, "user_id", keep_unmatched=True
    )
    product_counts = (
        explode_baskets(sales.with_basket(orders))
        .groupBy("product_id")
        .agg(count("*").alias("in_full"), count("drawn").alias("in_sample"))
    )
    department_counts = materialize(
        sales.with_product(product_counts, "department_id")
        .groupBy("department_id")
        .agg(
            F.sum("in_full").alias("full_purchases"),
            F.sum("in_sample").alias("sample_purchases"),
            count("*").alias("full_products"),
            count_if(col("in_sample") > 0).alias("sample_products"),
        )
    )
    full_total, sample_total = department_counts.agg(
        F.sum("full_purchases"), F.sum("sample_purchases")
    ).first()
    return department_counts.select(
        "*",
        try_divide("full_purchases", lit(full_total)).alias("full_share"),
        try_divide("sample_purchases", lit(sample_total)).alias("sample_share"),
    )

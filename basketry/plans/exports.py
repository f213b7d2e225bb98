"""Export the raw tables to a folder of CSV files and read them back."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from basketry.operators.frames import union_with_source
from basketry.operators.steps import run_concurrently
from basketry.sources import csv_files
from basketry.sources.dataset import Dataset
from basketry.sources.schemas import RAW_TABLES
from basketry.sources.scratch import create_scratch_folder

# The text column of each raw table that is most likely to be corrupted by a CSV round trip.
ROUND_TRIP_TEXT_COLUMNS = {
    "raw_orders": "order_hour_of_day",
    "raw_products": "product_name",
    "raw_aisles": "aisle",
    "raw_departments": "department",
}


def write_export(
    spark: SparkSession, tables: Mapping[str, DataFrame], folder: str
) -> None:
    """Write the six raw tables as the CSV files that ingestion expects, overwriting existing files."""
    run_concurrently(
        spark,
        (
            partial(
                csv_files.write_csv, tables[table.name], f"{folder}/{table.file_name}"
            )
            for table in RAW_TABLES
        ),
    )


def read_export(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Read a folder's six CSV files, keyed by raw table name: typed schema columns, then extra columns as strings."""
    read_csv = partial(csv_files.read_typed, spark, keep_undeclared=True)
    dfs = run_concurrently(
        spark,
        (
            partial(read_csv, f"{folder}/{table.file_name}", table.schema)
            for table in RAW_TABLES
        ),
    )
    return {table.name: df for table, df in zip(RAW_TABLES, dfs, strict=True)}


def export_to_scratch(spark: SparkSession, data_dir: str) -> str:
    """Export the raw tables in `data_dir` to a scratch folder and return its path."""
    folder = create_scratch_folder(spark, "export")
    write_export(spark, Dataset(spark, data_dir).raw_tables(), folder)
    return folder


def csv_export_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw tables as CSV and read them back, to show that the export is lossless.

    Each result row has its table name, its id and the values most prone to corruption in CSV: a text column and
    `days_since_prior_order` (as `gap`). Empty strings are read back as null.
    """
    reloaded = read_export(spark, export_to_scratch(spark, data_dir))
    select_exprs = {
        table.name: (
            f"{table.id_column} AS id",
            f"string({ROUND_TRIP_TEXT_COLUMNS.get(table.name, 'null')}) AS text_value",
            f"double({'days_since_prior_order' if table.name == 'raw_orders' else 'null'}) AS gap",
        )
        for table in RAW_TABLES
    }
    combined = union_with_source(
        {name: df.selectExpr(*select_exprs[name]) for name, df in reloaded.items()},
        "table_name",
    )
    return combined.select("table_name", "id", "text_value", "gap")

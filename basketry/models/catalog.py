"""Data catalog: descriptions and lineage of the warehouse tables."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from basketry.models.expectations import ALL_CHECKS
from basketry.models.marts import FACT_TABLE, FEATURES_TABLE
from basketry.models.staging import LINE_TABLES
from basketry.operators.frames import create_local_dataframe, count_table_rows
from basketry.sources.schemas import RAW_TABLES


class TableInfo(NamedTuple):
    layer: str
    kind: str
    description: str
    made_from: tuple[str, ...]


TABLES = {
    **{
        table.name: TableInfo(
            "raw", "table", "The source file, unchanged.", (table.file_name,)
        )
        for table in RAW_TABLES
    },
    "stg_orders": TableInfo(
        "staging", "view", "Orders, with the hour as a number.", ("raw_orders",)
    ),
    "stg_order_products": TableInfo(
        "staging", "view", "Lines of both splits.", tuple(LINE_TABLES.values())
    ),
    "stg_products": TableInfo("staging", "view", "Products.", ("raw_products",)),
    "stg_aisles": TableInfo("staging", "view", "Aisles.", ("raw_aisles",)),
    "stg_departments": TableInfo(
        "staging", "view", "Departments.", ("raw_departments",)
    ),
    "dim_date": TableInfo(
        "mart", "table", "One row per weekday and hour.", ("stg_orders",)
    ),
    "dim_product": TableInfo(
        "mart",
        "table",
        "One row per product.",
        ("stg_products", "stg_aisles", "stg_departments"),
    ),
    "dim_user": TableInfo("mart", "table", "One row per user.", ("stg_orders",)),
    FACT_TABLE: TableInfo(
        "mart",
        "incremental",
        "One row per order line.",
        ("stg_order_products", "stg_orders"),
    ),
    FEATURES_TABLE: TableInfo(
        "mart", "table", "One row per user and product ever bought.", (FACT_TABLE,)
    ),
}

# A column has the same meaning in every table. Extra columns added by a source have no description.
COLUMNS = {
    "add_to_cart_order": "Position of the product in the cart, from 1.",
    "aisle": "Name of the aisle.",
    "aisle_id": "The aisle that a product is shelved in.",
    "avg_add_to_cart_position": "Mean cart position; habitual purchases tend to come early.",
    "avg_days_between_orders": "Mean of the user's known gaps between orders.",
    "customer_segment": "Band of the user's order count.",
    "date_key": "Hash of weekday and hour; null in the fact if the hour is not 0 to 23.",
    "day_name": "Name of the weekday.",
    "days_since_prior_order": "Days since the user's previous order; null on a first order.",
    "department": "Name of the department.",
    "department_id": "The department that a product belongs to, independent of its aisle.",
    "eval_set": "Split of the order: prior, train, or test, whose lines are withheld.",
    "first_order_number": "The user's smallest order number.",
    "first_purchased_order_number": "Number of the user's first order with the product.",
    "is_weekend": "Whether the day is a Saturday or a Sunday.",
    "last_purchased_order_number": "Number of the user's last order with the product.",
    "most_recent_order_number": "The user's largest order number.",
    "order_dow": "Weekday, from 0 for Sunday to 6 for Saturday. Orders carry no date.",
    "order_hour_of_day": "Hour of the day; zero-padded text in the raw layer.",
    "order_id": "The order. Ids tend to rise with time, which the incremental load relies on.",
    "order_number": "Place of the order in its user's history, from 1.",
    "order_product_key": "Hash of order and product.",
    "product_id": "The product.",
    "product_name": "Display name of the product.",
    "reorder_rate": "Mean of the reorder flag over the user's lines with the product.",
    "reordered": "1 if the user had bought the product in an earlier order, else 0.",
    "source_eval_set": "Split of the line table that the row came from.",
    "time_of_day_bucket": "Part of the day that the hour falls in.",
    "times_purchased": "Number of the user's lines with the product.",
    "total_orders": "Number of the user's distinct orders, of every split.",
    "user_id": "The buyer.",
    "user_product_key": "Hash of user and product.",
}


def describe_tables(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per table column with its type, description and checks, plus table row count and lineage."""

    def get_check_names(table: str, column: str) -> list[str]:
        return [
            check.name
            for check in ALL_CHECKS
            if check.model == table and column in check.column.split(",")
        ]

    return create_local_dataframe(
        spark,
        [
            (
                table,
                *TABLES[table],
                row_count,
                position,
                column,
                data_type,
                COLUMNS.get(column),
                get_check_names(table, column),
            )
            for table, row_count in count_table_rows(tables).items()
            for position, (column, data_type) in enumerate(
                tables[table].dtypes, start=1
            )
        ],
        "table_name string, layer string, kind string, table_description string, made_from array<string>, "
        "row_count bigint, column_no bigint, column_name string, data_type string, description string, "
        "checks array<string>",
    )

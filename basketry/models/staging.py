"""Staging layer: casts and unions the raw tables without dropping any rows."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from basketry.functions.numbers import parse_padded_integer
from basketry.operators.frames import union_with_source
from basketry.sources.schemas import (
    AISLE_SCHEMA,
    DEPARTMENT_SCHEMA,
    LINE_SCHEMA,
    ORDER_SCHEMA,
    PRODUCT_SCHEMA,
)

# Reads a raw table by name, as a static or streaming DataFrame.
TableReader = Callable[[str], DataFrame]

# Maps each dataset split to its raw order line table.
LINE_TABLES = {"prior": "raw_order_products_prior", "train": "raw_order_products_train"}


def cast_hour_to_int(orders: DataFrame) -> DataFrame:
    """Cast the zero-padded hour to an integer. An unparseable value fails the job."""
    hour_column = "order_hour_of_day"
    return orders.withColumn(
        hour_column, parse_padded_integer(col(hour_column), hour_column)
    )


def stage_orders(read: TableReader) -> DataFrame:
    """Stage orders from all splits. `days_since_prior_order` stays null for first orders, which have no prior order."""
    return cast_hour_to_int(read("raw_orders").select(*ORDER_SCHEMA.names))


def stage_lines(read: TableReader) -> DataFrame:
    """Union both line tables, tagging each row with the split of its source table."""
    tables = {
        split: read(name).select(*LINE_SCHEMA.names)
        for split, name in LINE_TABLES.items()
    }
    return union_with_source(tables, "source_eval_set")


def stage_products(read: TableReader) -> DataFrame:
    return read("raw_products").select(*PRODUCT_SCHEMA.names)


def stage_aisles(read: TableReader) -> DataFrame:
    return read("raw_aisles").select(*AISLE_SCHEMA.names)


def stage_departments(read: TableReader) -> DataFrame:
    return read("raw_departments").select(*DEPARTMENT_SCHEMA.names)


STAGING_MODELS = {
    "stg_orders": stage_orders,
    "stg_order_products": stage_lines,
    "stg_products": stage_products,
    "stg_aisles": stage_aisles,
    "stg_departments": stage_departments,
}


def build_staging_models(read: TableReader) -> dict[str, DataFrame]:
    return {name: build_model(read) for name, build_model in STAGING_MODELS.items()}


def create_staging_view(read: TableReader, name: str) -> DataFrame:
    """Return a staging model and register it as a temp view of the same name. No data is materialized."""
    df = STAGING_MODELS[name](read)
    df.createOrReplaceTempView(name)
    return df

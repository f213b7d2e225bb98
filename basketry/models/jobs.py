"""Jobs that each build a single model from the raw tables in `data_dir`.

Marts are written to the warehouse at `warehouse_dir`, or to a temporary warehouse, and read back from there.
Use `basketry.plans.build` to build all models together.
"""

from pyspark.sql import DataFrame, SparkSession

from basketry.models import catalog, marts, staging
from basketry.models.registry import NamedTables
from basketry.sources.dataset import Dataset
from basketry.sources.warehouse import Warehouse


def stg_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the orders SQL view, with the hour cast to an integer for comparison and grouping.

    All rows and splits are kept. An hour that cannot be parsed as an integer fails the query that reads it.
    """
    return staging.create_staging_view(Dataset(spark, data_dir).read, "stg_orders")


def stg_order_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the order lines SQL view as the union of the two source line tables.

    `source_eval_set` identifies each row's source table. Duplicate and orphaned rows are kept.
    """
    return staging.create_staging_view(
        Dataset(spark, data_dir).read, "stg_order_products"
    )


def dim_date(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the date dimension at weekday-hour grain, since orders have no calendar date.

    Each weekday value in the orders gets all 24 hours, so that reports can show hours without orders.
    """
    orders = staging.stage_orders(Dataset(spark, data_dir).read)
    return Warehouse(spark, warehouse_dir).store(
        "dim_date", marts.build_date_dimension(orders)
    )


def dim_product(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the product dimension, denormalized with aisle and department names for reporting."""
    read = Dataset(spark, data_dir).read
    products = marts.build_product_dimension(
        staging.stage_products(read),
        staging.stage_aisles(read),
        staging.stage_departments(read),
    )
    return Warehouse(spark, warehouse_dir).store("dim_product", products)


def dim_user(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the user dimension from orders, since the source has no user table.

    `total_orders` and the segment are based on distinct orders across all splits. The average days between
    orders uses every row with a non-null `days_since_prior_order`.
    """
    orders = staging.stage_orders(Dataset(spark, data_dir).read)
    return Warehouse(spark, warehouse_dir).store(
        "dim_user", marts.build_user_dimension(orders)
    )


def fact_orders(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the fact table of the star schema by joining each order line to its order.

    A duplicate order row duplicates its lines. `date_key` is null for an hour outside 0 to 23.
    """
    read = Dataset(spark, data_dir).read
    fact = marts.build_clustered_fact(
        staging.stage_lines(read), staging.stage_orders(read), bundled=True
    )
    return Warehouse(spark, warehouse_dir).store(marts.FACT_TABLE, fact)


def fct_user_product_features(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the table of affinity features for each user and product they have purchased.

    Features are computed directly from lines and orders, so no stored fact table is needed. The reorder flag is
    averaged as supplied.
    """
    read = Dataset(spark, data_dir).read
    fact = marts.build_feature_fact(
        staging.stage_lines(read), staging.stage_orders(read)
    )
    return Warehouse(spark, warehouse_dir).store(
        marts.FEATURES_TABLE, marts.build_user_product_features(fact)
    )


def warehouse_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Describe every column of the sixteen tables, as a daily run does once all checks pass.

    A built warehouse is described as stored. Marts missing from `data_dir` are computed to get their row counts.
    """
    return catalog.describe_tables(spark, NamedTables.of(Dataset(spark, data_dir)))

"""Build the ten staging and mart models from the raw tables."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession

from basketry.models import marts
from basketry.models.catalog import TABLES
from basketry.models.staging import STAGING_MODELS, TableReader, create_staging_view
from basketry.operators.frames import create_local_dataframe, count_table_rows
from basketry.operators.loading import Load, above_mark, load_above_mark
from basketry.operators.steps import run_concurrently
from basketry.sources.dataset import Dataset
from basketry.sources.warehouse import Warehouse


def get_load_predicate(warehouse: Warehouse, full_refresh: bool = False) -> Column:
    """Return the `order_id` predicate that selects the lines and orders for the next fact table load."""
    return above_mark(warehouse.table(marts.FACT_TABLE), "order_id", full_refresh)


def load_fact(
    warehouse: Warehouse, fact: DataFrame, full_refresh: bool = False
) -> Load:
    """Create the fact table, or append the orders above its `order_id` high-water mark."""
    return load_above_mark(
        warehouse.table(marts.FACT_TABLE), fact, "order_id", full_refresh
    )


def build_fact_and_features(
    warehouse: Warehouse, fact: DataFrame, full_refresh: bool = False
) -> Load:
    """Load the fact table, then rebuild the features from the stored rows. Safe to rerun after any interruption."""
    load = load_fact(warehouse, fact, full_refresh)
    warehouse.store(
        marts.FEATURES_TABLE,
        marts.build_user_product_features(
            warehouse.read(marts.FACT_TABLE), is_stored=True
        ),
    )
    return load


def build_marts(
    warehouse: Warehouse, staged: Mapping[str, DataFrame], full_refresh: bool = False
) -> dict[str, DataFrame]:
    """Write and return the five marts. The dimensions are written concurrently with the fact load."""
    dimensions = {
        name: model(staged.__getitem__) for name, model in marts.DIMENSIONS.items()
    }

    def build_fact() -> None:
        predicate = get_load_predicate(warehouse, full_refresh)
        lines = staged["stg_order_products"].filter(predicate)
        orders = staged["stg_orders"].filter(predicate)
        build_fact_and_features(
            warehouse,
            marts.build_clustered_fact(lines, orders, bundled=True),
            full_refresh,
        )

    run_concurrently(
        warehouse.spark,
        [build_fact, *(partial(warehouse.store, *item) for item in dimensions.items())],
    )
    return {
        name: warehouse.read(name)
        for name in (*dimensions, marts.FACT_TABLE, marts.FEATURES_TABLE)
    }


def build_models(
    warehouse: Warehouse,
    full_refresh: bool = False,
    read_raw: TableReader | None = None,
) -> dict[str, DataFrame]:
    """Create the staging views, write the marts and return all ten models by name.

    Raw tables are read with `read_raw` if provided, otherwise from the warehouse.
    """
    staged = {
        name: create_staging_view(read_raw or warehouse.read, name)
        for name in STAGING_MODELS
    }
    return {**staged, **build_marts(warehouse, staged, full_refresh)}


def build_warehouse(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    full_refresh: bool = False,
) -> DataFrame:
    """Build all ten models and return the kind and row count of each.

    Raw tables are read from `data_dir`. The build is idempotent for the same input.
    """
    models = build_models(
        Warehouse(spark, warehouse_dir), full_refresh, Dataset(spark, data_dir).read
    )
    return create_local_dataframe(
        spark,
        [
            (name, TABLES[name].kind, count)
            for name, count in count_table_rows(models).items()
        ],
        "model string, kind string, row_count bigint",
    )

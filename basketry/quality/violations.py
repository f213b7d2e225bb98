"""Reports of the rows and values that fail data quality checks, for fixing the source data.

Each report covers the declared checks of one type that source data can violate directly. A built warehouse is
checked as stored. Otherwise, the marts that a report needs are computed from the raw tables.
"""

from collections import ChainMap
from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from basketry.models.expectations import ALL_CHECKS
from basketry.models.marts import FACT_TABLE, FEATURES_TABLE
from basketry.models.registry import NamedTables
from basketry.operators.checks import (
    AcceptedRange,
    AcceptedValues,
    Check,
    NotNull,
    Relationship,
    Unique,
    UniqueCombination,
)
from basketry.operators.frames import union_all
from basketry.sources.dataset import Dataset
from basketry.sources.scratch import materialize


def _iter_violations(
    spark: SparkSession,
    data_dir: str,
    check_type: type[Check],
    columns_by_model: Mapping[str, Sequence[str]],
) -> Iterator[tuple[Check, DataFrame]]:
    """Yield (check, violations) for each declared check of the given type on the given columns."""
    models = NamedTables.of(Dataset(spark, data_dir))
    for check in ALL_CHECKS:
        if check.name == check_type.name and check.column in columns_by_model.get(
            check.model, ()
        ):
            df = models[check.model]
            if (
                check_type is Unique
                and check.model == FACT_TABLE
                and FACT_TABLE not in models.stored_marts
            ):
                # Duplicate detection scans the keys several times, so materialize them to avoid recomputing the join.
                df = materialize(df.select(check.column))
            yield check, check.violations(ChainMap({check.model: df}, models))


def _check_label_columns(check: Check) -> tuple[Column, Column]:
    return lit(check.model).alias("model"), lit(check.column).alias("column_name")


def _union_violation_counts(
    violations: Iterator[tuple[Check, DataFrame]], value_col: str
) -> DataFrame:
    return union_all(
        df.select(
            *_check_label_columns(check),
            col(check.column).cast("string").alias(value_col),
            "n_records",
        )
        for check, df in violations
    )


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the rows with a null hour or name, identified by the id in their first column."""
    columns_by_model = {
        "stg_orders": ["order_hour_of_day"],
        "stg_products": ["product_name"],
        "stg_aisles": ["aisle"],
        "stg_departments": ["department"],
        "dim_product": ["product_name", "aisle", "department"],
    }
    return union_all(
        df.select(*_check_label_columns(check), col(df.columns[0]).alias("id"))
        for check, df in _iter_violations(spark, data_dir, NotNull, columns_by_model)
    )


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate keys with their counts."""
    columns_by_model = {
        "stg_orders": ["order_id"],
        "stg_products": ["product_id"],
        "stg_aisles": ["aisle_id"],
        "stg_departments": ["department_id"],
        "dim_product": ["product_id"],
        FACT_TABLE: ["order_product_key"],
    }
    return _union_violation_counts(
        _iter_violations(spark, data_dir, Unique, columns_by_model), "key_value"
    )


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the splits, weekdays, hours and flags that are not among the accepted values, with their counts."""
    columns_by_model = {
        "stg_orders": ["eval_set", "order_dow", "order_hour_of_day"],
        "stg_order_products": ["reordered"],
        FACT_TABLE: ["reordered"],
    }
    return _union_violation_counts(
        _iter_violations(spark, data_dir, AcceptedValues, columns_by_model), "bad_value"
    )


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the lines and products whose foreign key has no parent row, with the missing id."""
    columns_by_model = {
        "stg_order_products": ["order_id", "product_id"],
        "stg_products": ["aisle_id", "department_id"],
        FACT_TABLE: ["product_id"],
    }
    return union_all(
        df.select(
            *_check_label_columns(check),
            col("product_id" if check.model == "stg_products" else "order_id").alias(
                "child_id"
            ),
            col(check.column).alias("missing_id"),
        )
        for check, df in _iter_violations(
            spark, data_dir, Relationship, columns_by_model
        )
    )


def check_unique_combination(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the combinations of order, product and split that occur on more than one line."""
    columns_by_model = {"stg_order_products": ["order_id,product_id,source_eval_set"]}
    return union_all(
        df
        for _, df in _iter_violations(
            spark, data_dir, UniqueCombination, columns_by_model
        )
    )


def check_accepted_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the feature rows whose reorder rate is outside the range [0, 1]."""
    columns_by_model = {FEATURES_TABLE: ["reorder_rate"]}
    return union_all(
        df
        for _, df in _iter_violations(spark, data_dir, AcceptedRange, columns_by_model)
    )

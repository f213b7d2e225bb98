"""Quarantine invalid rows and their dependants, so that the rest of an export passes the data quality checks."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, trim, when

from basketry.functions.labels import WEEKDAYS, is_valid_hour
from basketry.functions.numbers import coalesce_zero, parse_integer
from basketry.models.expectations import EVAL_SETS, REORDER_FLAGS
from basketry.models.staging import LINE_TABLES
from basketry.operators.frames import (
    repeat_rows,
    union_all,
    union_with_missing_columns,
    union_with_source,
)
from basketry.operators.grouping import find_duplicate_keys, estimate_task_count
from basketry.operators.joins import KeyBloomFilter, skew_join
from basketry.operators.steps import run_concurrently
from basketry.plans.daily import build_and_check
from basketry.plans.ingest import land_tables
from basketry.sources import files
from basketry.sources.dataset import Dataset
from basketry.sources.scratch import materialize
from basketry.sources.warehouse import Warehouse

QUARANTINE_TABLE = "quarantined_rows"

# In order of precedence.
QUARANTINE_REASONS = ("missing", "invalid", "orphan", "duplicate")


def _is_blank(name: str) -> Column:
    return coalesce(name, lit("")) == ""


def _split_suspect_rows(
    df: DataFrame, key_cols: Sequence[str], parent_ids: Mapping[str, DataFrame]
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those that may have a duplicate key or an orphaned foreign key, and those that have neither."""
    if estimate_task_count(df) <= 1:
        return df, df.limit(0)
    suspect_keys = [find_duplicate_keys(df.select(*key_cols)).select(*key_cols)]
    for column, ids in parent_ids.items():
        flagged_ids = df.select(column, lit(False).alias("is_kept")).union(
            ids.select(column, lit(True))
        )
        suspect_keys.append(
            flagged_ids.groupBy(column)
            .agg(F.max("is_kept").alias("is_kept"))
            .filter("not is_kept")
            .select(column)
        )
    suspect_dfs = []
    for bloom_filter in run_concurrently(
        df.sparkSession,
        (partial(KeyBloomFilter, keys, *keys.columns) for keys in suspect_keys),
    ):
        suspect_dfs.append(bloom_filter.narrow(df))
        df = bloom_filter.rule_out(df)
    return union_all(suspect_dfs), df


def _classify_rows(
    tables: Mapping[str, DataFrame],
    key_cols: Sequence[str],
    rules: Mapping[str, Column],
    parents: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Return the distinct rows of same-schema tables with `table_name`, `copies` and `reason` (null if valid).

    `parents` maps each foreign key to the classified rows it references. Among valid rows with the same key, the
    first is kept, ordered by table name and then by each column. Only suspect rows are shuffled for deduplication.
    """
    combined = union_with_source(tables, "table_name")
    parent_ids = {
        column: parent.filter(col("reason").isNull()).select(column)
        for column, parent in (parents or {}).items()
    }
    suspect_rows, unique_rows = _split_suspect_rows(combined, key_cols, parent_ids)
    df = suspect_rows.groupBy(*combined.columns).agg(count("*").alias("copies"))
    is_orphan = lit(False)
    for column, ids in parent_ids.items():
        df = skew_join(
            df,
            ids.withColumn(f"known_{column}", lit(True)),
            column,
            keep_unmatched=True,
        )
        is_orphan |= col(f"known_{column}").isNull()
    rule_error = coalesce(
        *(when(condition, reason) for reason, condition in rules.items())
    )
    error = coalesce(rule_error, when(is_orphan, "orphan"))
    row_number = F.row_number().over(
        Window.partitionBy(*key_cols).orderBy(
            error.isNotNull(), "table_name", *combined.columns
        )
    )
    reason = coalesce(error, when(row_number > 1, "duplicate"))
    classified = df.select(*combined.columns, "copies", reason.alias("reason"))
    return materialize(
        classified.union(
            unique_rows.select(*combined.columns, lit(1).cast("bigint"), rule_error)
        )
    )


def split_valid_and_quarantined(
    raw_tables: Mapping[str, DataFrame],
) -> tuple[dict[str, DataFrame], DataFrame]:
    """Split the six raw tables into valid rows, and quarantined rows tagged with their table name and reason."""

    def classify(names: Sequence[str], *args) -> dict[str, DataFrame]:
        return dict.fromkeys(
            names, _classify_rows({name: raw_tables[name] for name in names}, *args)
        )

    is_invalid_order = (
        ~is_valid_hour(parse_integer(trim("order_hour_of_day"))).eqNullSafe(True)
        | ~col("order_dow").isin(*WEEKDAYS)
        | ~col("eval_set").isin(*EVAL_SETS)
    )
    order_rules = {
        "missing": _is_blank("order_hour_of_day"),
        "invalid": is_invalid_order,
    }
    orders, aisles, departments = run_concurrently(
        raw_tables["raw_orders"].sparkSession,
        [
            partial(classify, ["raw_orders"], ["order_id"], order_rules),
            partial(
                classify, ["raw_aisles"], ["aisle_id"], {"missing": _is_blank("aisle")}
            ),
            partial(
                classify,
                ["raw_departments"],
                ["department_id"],
                {"missing": _is_blank("department")},
            ),
        ],
    )
    classified = orders | aisles | departments
    product_parents = {
        "aisle_id": classified["raw_aisles"],
        "department_id": classified["raw_departments"],
    }
    classified |= classify(
        ["raw_products"],
        ["product_id"],
        {"missing": _is_blank("product_name")},
        product_parents,
    )
    line_parents = {
        "order_id": classified["raw_orders"],
        "product_id": classified["raw_products"],
    }
    is_invalid_flag = ~col("reordered").isin(*REORDER_FLAGS)
    classified |= classify(
        list(LINE_TABLES.values()),
        list(line_parents),
        {"invalid": is_invalid_flag},
        line_parents,
    )

    is_valid = col("reason").isNull()
    rows_by_table = {
        name: df.filter(col("table_name") == name) for name, df in classified.items()
    }
    quarantined = union_with_missing_columns(*rows_by_table.values()).withColumns(
        {
            "copies": col("copies") - is_valid.cast("bigint"),
            "reason": coalesce("reason", lit("duplicate")),
        }
    )
    valid_tables = {
        name: df.filter(is_valid).select(*raw_tables[name].columns)
        for name, df in rows_by_table.items()
    }
    return valid_tables, repeat_rows(quarantined, "copies")


def quarantine_then_build(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build a warehouse that passes all checks from the valid raw rows, and quarantine the rest.

    A row goes to `quarantined_rows` if a name or hour is missing, a value is invalid, its order, product, aisle
    or department is absent or quarantined, or its key is a duplicate. Return the run summary with quarantine
    counts per table and reason.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    if files.qualify_path(spark, warehouse.folder) == files.qualify_path(
        spark, data_dir
    ):
        raise ValueError(
            "the sound rows need a warehouse of their own, so that the source stays as it is"
        )
    valid_tables, rejected_rows = split_valid_and_quarantined(
        Dataset(spark, data_dir).raw_tables()
    )
    quarantined = warehouse.store(QUARANTINE_TABLE, rejected_rows)
    land_tables(valid_tables, warehouse)
    summary = build_and_check(warehouse).summary(spark)
    counts = (
        quarantined.groupBy("table_name")
        .pivot("reason", list(QUARANTINE_REASONS))
        .count()
    )
    return summary.join(counts, "table_name", "left").select(
        "table_name",
        "row_count",
        *(
            coalesce_zero(reason).alias(f"{reason}_rows")
            for reason in QUARANTINE_REASONS
        ),
        "checks_run",
        "checks_failed",
        "run_status",
    )

"""Audits of rules that the source documents but the declared checks do not cover."""

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    arrays_overlap,
    bit_count,
    bit_or,
    bool_or,
    col,
    collect_set,
    concat,
    count_if,
    explode,
    expr,
    inline,
    length,
    lit,
    shiftright,
    stack,
    struct,
    when,
)

from basketry.functions.labels import is_valid_hour
from basketry.functions.numbers import coalesce_zero
from basketry.models.sales import Sales
from basketry.models.staging import LINE_TABLES
from basketry.operators.frames import (
    create_local_dataframe,
    repeat_rows,
    union_all,
    union_with_missing_columns,
)
from basketry.operators.grouping import aggregate_by_key
from basketry.operators.joins import KeyBloomFilter
from basketry.sources.dataset import Dataset
from basketry.sources.scratch import materialize

# Metrics reported by the row count audit, in output column order.
RECONCILIATION_METRICS = (
    "raw_lines",
    "orphan_lines",
    "extra_rows",
    "fact_rows",
    "n_users",
    "n_orders",
    "n_products",
    "n_user_products",
)


def _explode_violated_rules(rules: Mapping[str, Column]) -> Column:
    """Return a generator expression that emits one row per violated rule, holding the rule's name."""
    rule_names = array(
        *(when(is_violated, name) for name, is_violated in rules.items())
    )
    return explode(array_compact(rule_names)).alias("rule")


def _summarize_orders_by_split(lines: DataFrame) -> DataFrame:
    """Return each order's line count (`<split>`) and distinct product ids (`<split>_products`) per split."""
    product_by_split = {
        split: when(col("source_eval_set") == split, col("product_id"))
        for split in LINE_TABLES
    }
    return lines.groupBy("order_id").agg(
        *(F.count(product).alias(split) for split, product in product_by_split.items()),
        *(
            collect_set(product).alias(f"{split}_products")
            for split, product in product_by_split.items()
        ),
    )


def order_history_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders that are inconsistent with their user's order history, which sequence features depend on.

    Returns one row per order and violated `rule`. `id_not_rising` matters most, since the incremental load assumes
    that later orders have higher ids.
    """
    sales = Sales(spark, data_dir)
    order_number = col("order_number")
    days_since_prior = col("days_since_prior_order")
    orders = sales.timeline.scan(
        sales.orders("user_id", "order_number", "days_since_prior_order"),
        previous={"previous_number": order_number, "previous_id": col("order_id")},
    )
    order_number_diff = order_number - col("previous_number")
    rules = {
        "bad_start": (col("place") == 1) & (order_number != 1),
        "repeated_number": order_number_diff == 0,
        "skipped_number": order_number_diff > 1,
        "id_not_rising": col("order_id") < col("previous_id"),
        "gap_on_first": (order_number == 1) & days_since_prior.isNotNull(),
        "gap_missing": (order_number > 1) & days_since_prior.isNull(),
        "gap_negative": days_since_prior < 0,
    }
    return orders.select(
        "order_id", _explode_violated_rules(rules), "user_id", "order_number"
    )


def basket_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders that violate basket-level rules, even if each line passes the row-level checks.

    Returns one row per known order and violated `rule`, with the order's line count, including duplicates.
    """
    sales = Sales(spark, data_dir)
    position = col("add_to_cart_order")
    # Count distinct cart positions with 64-bit bitmaps to avoid shuffling every line.
    bitmaps = sales.lines.groupBy("order_id", shiftright(position, 6)).agg(
        F.min(position).alias("lowest"),
        F.max(position).alias("highest"),
        bit_count(bit_or(expr("shiftleft(1L, int(add_to_cart_order & 63))"))).alias(
            "positions"
        ),
    )
    position_stats = bitmaps.groupBy("order_id").agg(
        F.min("lowest").alias("lowest"),
        F.max("highest").alias("highest"),
        F.sum("positions").alias("positions"),
    )
    orders = (
        sales.orders("eval_set", "order_hour_of_day")
        .join(_summarize_orders_by_split(sales.lines).hint("merge"), "order_id", "left")
        .join(position_stats.hint("merge"), "order_id", "left")
    )
    split = col("eval_set")
    n_prior = col("prior")
    n_train = col("train")
    n_lines = coalesce_zero(n_prior + n_train).alias("n_lines")
    has_valid_hour = is_valid_hour(
        col("order_hour_of_day").try_cast("bigint")
    ).eqNullSafe(True)
    rules = {
        "no_lines": split.isin(*LINE_TABLES) & (n_lines == 0),
        "test_with_lines": (split == "test") & (n_lines > 0),
        "wrong_table": ((split == "prior") & (n_train > 0))
        | ((split == "train") & (n_prior > 0)),
        "in_both_tables": arrays_overlap("prior_products", "train_products"),
        "bad_positions": (col("lowest") != 1)
        | (col("highest") != n_lines)
        | (col("positions") != n_lines),
        "no_time_slot": (n_lines > 0) & ~has_valid_hour,
    }
    return orders.select("order_id", _explode_violated_rules(rules), n_lines)


def _find_reorder_flag_mismatches(lines: DataFrame, pair: Sequence[str]) -> DataFrame:
    """Return user-product pairs whose reorder flag is not 0 in their first order, or not 1 in any other order."""
    order_number = col("order_number")
    reordered = col("reordered")
    has_null_key = (
        order_number.isNull() | col("user_id").isNull() | col("product_id").isNull()
    )
    has_mismatch = (
        (F.min(when(reordered != 0, order_number)) == F.min(order_number))
        | (F.max(when(reordered != 1, order_number)) > F.min(order_number))
        | bool_or(has_null_key & (reordered != 1))
    )
    return lines.groupBy(*pair).agg(has_mismatch.alias("is_faulty")).filter("is_faulty")


def reorder_flag_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the reorder flag from the order history and return the lines where the source value differs.

    `expected` is 1 if the user bought the product in an order with a lower order number. The accuracy of the
    reorder rate depends on this flag.
    """
    sales = Sales(spark, data_dir)
    output_cols = [
        "order_id",
        "product_id",
        "source_eval_set",
        "user_id",
        "order_number",
        "reordered",
    ]
    history = materialize(
        sales.with_order(sales.lines, "user_id", "order_number").select(*output_cols)
    )
    flags = history.select("user_id", "product_id", "order_number", "reordered")
    mismatch_filter = KeyBloomFilter(
        aggregate_by_key(
            flags, ["user_id", "product_id"], _find_reorder_flag_mismatches
        ),
        "user_id",
        "product_id",
    )
    candidate_lines = materialize(
        mismatch_filter.narrow(history).groupBy(*output_cols).count()
    )
    first_purchases = candidate_lines.groupBy("user_id", "product_id").agg(
        F.min("order_number").alias("order_number"), lit(True).alias("is_first")
    )
    # Include order_number in the join key to avoid skew on frequently purchased user-product pairs.
    compared = candidate_lines.join(
        first_purchases, ["user_id", "product_id", "order_number"], "left"
    )
    compared = compared.select(
        *output_cols, col("is_first").isNull().cast("bigint").alias("expected"), "count"
    )
    return repeat_rows(compared.filter(col("reordered") != col("expected")), "count")


def row_count_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the fact table's row count with the line tables, per split and overall.

    `fact_rows` equals `raw_lines`, minus `orphan_lines` (no matching order), plus `extra_rows` (join fan-out from
    duplicate orders). The distinct counts are exact and describe the fact rows.
    """
    sales = Sales(spark, data_dir)
    orders = (
        sales.read("raw_orders").groupBy("order_id").agg(F.max("user_id"), F.count("*"))
    )
    orders = orders.toDF("order_id", "user_id", "copies")
    baskets = _summarize_orders_by_split(sales.lines).join(
        orders.hint("merge"), "order_id", "left"
    )
    line_count_by_scope = {
        "prior": col("prior"),
        "train": col("train"),
        "all": col("prior") + col("train"),
    }

    def aggregate_by_scope(
        df: DataFrame, build_metrics: Callable[[Column], list[Column]]
    ) -> DataFrame:
        totals = (
            struct(lit(scope).alias("scope"), *build_metrics(n))
            for scope, n in line_count_by_scope.items()
        )
        return df.agg(array(*totals).alias("scopes")).select(inline("scopes"))

    copies = col("copies")
    order_metrics = aggregate_by_scope(
        baskets,
        lambda lines: [
            F.sum(lines).alias("raw_lines"),
            F.sum(when(copies.isNull(), lines)).alias("orphan_lines"),
            F.sum(lines * (copies - 1)).alias("extra_rows"),
            F.sum(lines * copies).alias("fact_rows"),
            count_if((lines > 0) & copies.isNotNull()).alias("n_orders"),
        ],
    )
    user = col("user_id")
    product = col("product_id")
    user_products = (
        baskets.filter(copies.isNotNull())
        .withColumn("product_id", explode(concat("prior_products", "train_products")))
        .groupBy(user, product)
        .agg(
            *(
                count_if(array_contains(f"{split}_products", product)).alias(split)
                for split in LINE_TABLES
            )
        )
    )
    grouping_sets = user_products.groupingSets(
        [(user, product), (user,), (product,)], user, product
    )
    distinct_counts = aggregate_by_scope(
        grouping_sets.agg(*(F.sum(split).alias(split) for split in LINE_TABLES)),
        lambda lines: [
            count_if((lines > 0) & product.isNull()).alias("n_users"),
            count_if((lines > 0) & user.isNull()).alias("n_products"),
            count_if((lines > 0) & user.isNotNull() & product.isNotNull()).alias(
                "n_user_products"
            ),
        ],
    )
    metrics = union_with_missing_columns(order_metrics, distinct_counts)
    return metrics.groupBy("scope").agg(
        *(coalesce_zero(F.sum(name)).alias(name) for name in RECONCILIATION_METRICS)
    )


def profile_columns(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the row count, null count, exact distinct count, min and max of every column in the given tables.

    Columns of the same type share one value histogram, from which all statistics are derived. For string
    columns, min and max refer to the string length.
    """
    columns = [
        (table, name, data_type)
        for table, df in tables.items()
        for name, data_type in df.dtypes
    ]
    stack_args_by_type = defaultdict(lambda: defaultdict(list))
    for index, (table, name, data_type) in enumerate(columns):
        stack_args_by_type[data_type][table] += [lit(index), col(name)]

    def profile_type(data_type: str) -> DataFrame:
        value, count = col("value"), col("count")
        value_or_length = length(value) if data_type == "string" else value
        unpivoted = union_all(
            tables[table].select(
                stack(lit(len(stack_args) // 2), *stack_args).alias("number", "value")
            )
            for table, stack_args in stack_args_by_type[data_type].items()
        )
        return (
            unpivoted.groupBy("number", value)
            .count()
            .groupBy("number")
            .agg(
                F.sum(count).alias("row_count"),
                F.sum(when(value.isNull(), count)).alias("null_count"),
                F.count(value).alias("distinct_count"),
                F.min(value_or_length).cast("double").alias("min_value"),
                F.max(value_or_length).cast("double").alias("max_value"),
            )
        )

    column_metadata = create_local_dataframe(
        spark,
        [(index, *column) for index, column in enumerate(columns)],
        "number int, table_name string, column_name string, data_type string",
    )
    profiles = column_metadata.join(
        union_all(map(profile_type, stack_args_by_type)), "number", "left"
    ).drop("number")
    return profiles.fillna(0, ["row_count", "null_count", "distinct_count"])


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness, cardinality and value range of every column in the raw tables."""
    return profile_columns(spark, Dataset(spark, data_dir).raw_tables())

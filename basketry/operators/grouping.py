"""High-cardinality aggregations with bounded task sizes.

Spark runs a partial aggregation before the shuffle. With nearly as many groups as rows this saves nothing, and the
hash table grows with the input split until it spills. These functions read their input several times, so it should
be a table scan or already materialized.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

from basketry.operators.bundles import TASK_COLUMN, repartition_by_task
from basketry.operators.joins import KeyBloomFilter, skew_join, find_hot_keys

TASK_ROWS = 1_000_000

# With a billion keys, about one in a thousand has a fingerprint collision.
FINGERPRINT_BITS = 40

# Aggregates a DataFrame by the given grouping columns and keeps those columns in the result.
Aggregate = Callable[[DataFrame, Sequence[str]], DataFrame]


def estimate_task_count(df: DataFrame) -> int:
    return math.ceil(df.count() / TASK_ROWS)


def aggregate_by_key(
    df: DataFrame,
    group_columns: Sequence[str],
    aggregate: Aggregate,
    lookup_df: DataFrame | None = None,
) -> DataFrame:
    """Aggregate by `group_columns` and left-join the optional `lookup_df`, which has one row per key.

    The key is the first grouping column. Regular rows are hash-partitioned by key in bundles and aggregated after
    the shuffle, while hot keys are partially aggregated before it. Bundles are sorted by the first column of `df`.
    """
    key = group_columns[0]
    if (n_tasks := estimate_task_count(df)) <= 1:
        aggregated_df = aggregate(df, group_columns)
        return (
            aggregated_df
            if lookup_df is None
            else skew_join(aggregated_df, lookup_df, key, keep_unmatched=True)
        )
    n_tasks = max(n_tasks, df.sparkSession.sparkContext.defaultParallelism)
    task_id = pmod(F.hash(key), lit(n_tasks))
    is_hot = col(key).isNull() | col(key).isin(find_hot_keys(df, key))
    partitioned_df = repartition_by_task(
        df.filter(~is_hot).withColumn(TASK_COLUMN, task_id), n_tasks, df.columns[0]
    )
    regular_df = aggregate(partitioned_df, [*group_columns, TASK_COLUMN])
    hot_df = aggregate(df.filter(is_hot), group_columns)
    if lookup_df is not None:
        partitioned_lookup_df = lookup_df.withColumn(
            TASK_COLUMN, task_id
        ).repartitionById(n_tasks, TASK_COLUMN)
        regular_df = regular_df.join(
            partitioned_lookup_df.hint("merge"), [key, TASK_COLUMN], "left"
        )
        hot_df = hot_df.join(
            broadcast(lookup_df.filter(is_hot & col(key).isNotNull())), key, "left"
        )
    return regular_df.drop(TASK_COLUMN).unionByName(hot_df)


def find_duplicate_keys(keys: DataFrame) -> DataFrame:
    """Return the keys that occur more than once, with their exact count in `n_records`. Nulls compare equal.

    For large inputs, short fingerprints are shuffled first. Only keys with a duplicate fingerprint are shuffled in full.
    """

    def count_duplicates(
        df: DataFrame, group_columns: Sequence[str] = keys.columns
    ) -> DataFrame:
        return (
            df.groupBy(*group_columns)
            .agg(count("*").alias("n_records"))
            .filter(col("n_records") > 1)
        )

    if estimate_task_count(keys) <= 1:
        return count_duplicates(keys)
    fingerprint = shiftrightunsigned(xxhash64(*keys.columns), 64 - FINGERPRINT_BITS)
    # Bundles are sorted by the high bits, so only the four low bytes take up space.
    fingerprint_parts = {
        "_high": shiftrightunsigned(fingerprint, 32),
        "_low": fingerprint.bitwiseAND(2**32 - 1),
    }
    fingerprinted_df = keys.withColumns(fingerprint_parts)
    candidates_df = aggregate_by_key(
        fingerprinted_df.select(*fingerprint_parts), ["_low", "_high"], count_duplicates
    )
    return count_duplicates(
        KeyBloomFilter(candidates_df, *fingerprint_parts)
        .narrow(fingerprinted_df)
        .drop(*fingerprint_parts)
    )

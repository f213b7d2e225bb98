"""Joins that handle skewed keys and stay cheap when one side is a small batch."""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    count,
    desc,
    expr,
    lit,
    percentile_approx,
    pmod,
    shiftright,
    xxhash64,
)

from basketry.operators.bundles import TASK_COLUMN, repartition_by_task
from basketry.operators.frames import union_with_missing_columns, union_with_source
from basketry.sources.scratch import materialize, materialize_with_metrics

BROADCAST_ROWS = 1_000_000

# A key is hot from about HOT_KEY_ROWS rows, which corresponds to HOT_KEY_HITS occurrences in the sample.
HOT_KEY_ROWS = 20_000
HOT_KEY_HITS = 20
MAX_HOT_KEYS = 1000

# Minimum number of sampled keys for a range partition to justify its own task and file.
SAMPLES_PER_RANGE = 100
# Approximate maximum number of rows per range partition, so that a task can sort it in memory.
RANGE_ROWS = 1_000_000

# Maximum Bloom filter size in 64-bit words, for any batch size. The false positive rate is 1% at 20 million keys.
FILTER_WORDS = 1 << 22
# With this many keys per word, the false positive rate is about one in six.
FULL_WORD_KEYS = 16

JoinSplits = list[tuple[DataFrame, DataFrame]]


def skew_join(
    df: DataFrame, lookup_df: DataFrame, key: str, keep_unmatched: bool = False
) -> DataFrame:
    """Join a possibly skewed `df` to `lookup_df`, which has one row per integer key.

    Adaptive query execution (AQE) splits a skewed join partition only if both sides come directly from a
    shuffle and nothing downstream relies on the join's partitioning. An aggregation on the join key,
    before or after the join, silently disables the split. Recomputing the key before and after the join
    stops the planner from reusing the partitioning.

    A left outer join is used even when unmatched rows are dropped, so `lookup_df` is the only side
    that Spark can broadcast, if it is small enough.
    """
    left_key, right_key = col(key), col("_found")
    rekeyed_df = lookup_df.withColumn("_found", left_key.bitwiseOR(0)).drop(key)
    joined_df = df.join(rekeyed_df, left_key == right_key, "left")
    result_df = (
        joined_df
        if keep_unmatched
        else joined_df.filter(left_key.eqNullSafe(right_key))
    )
    return result_df.withColumn(key, left_key.bitwiseOR(0)).drop("_found")


def skew_semi_join(df: DataFrame, other_df: DataFrame, key: str) -> DataFrame:
    """Semi-join `df` to `other_df` on `key`, handling hot keys on either side."""
    return skew_join(df, other_df.select(key).distinct(), key)


def _sample_key_counts(keys: DataFrame) -> DataFrame:
    return (
        keys.sample(min(1.0, HOT_KEY_HITS / HOT_KEY_ROWS), seed=0)
        .dropna()
        .groupBy(*keys.columns)
        .count()
    )


def _sample_key_counts_per_side(
    left: DataFrame, right: DataFrame, key: str
) -> DataFrame:
    return _sample_key_counts(
        union_with_source(
            {"left": left.select(key), "right": right.select(key)}, "side"
        )
    )


def _collect_hot_keys(hits: DataFrame) -> list:
    return (
        hits.filter(col("count") >= HOT_KEY_HITS)
        .orderBy(desc("count"))
        .take(MAX_HOT_KEYS)
    )


def find_hot_keys(df: DataFrame, key: str) -> list:
    """Return up to MAX_HOT_KEYS non-null hot values of a column, detected by sampling."""
    return [row[key] for row in _collect_hot_keys(_sample_key_counts(df.select(key)))]


def _build_join_splits(
    left: DataFrame, right: DataFrame, key: str, hits: DataFrame
) -> JoinSplits:
    def prepare_build_side(df: DataFrame) -> DataFrame:
        materialized_df, metrics = materialize_with_metrics(df, n=count("*"))
        return broadcast_if_small(materialized_df, metrics["n"])

    skewed_side_by_key = {
        row[key]: row.side for row in reversed(_collect_hot_keys(hits))
    }
    if not skewed_side_by_key:
        return [(left, right)]

    is_regular = ~col(key).isin(list(skewed_side_by_key))
    splits = [(left.filter(is_regular), right.filter(is_regular))]
    for side in sorted(set(skewed_side_by_key.values())):
        is_hot = col(key).isin(
            [
                value
                for value, skewed_side in skewed_side_by_key.items()
                if skewed_side == side
            ]
        )
        hot_left = left.filter(is_hot)
        hot_right = right.filter(is_hot)
        splits.append(
            (hot_left, prepare_build_side(hot_right))
            if side == "left"
            else (prepare_build_side(hot_left), hot_right)
        )
    return splits


def split_hot_keys(left: DataFrame, right: DataFrame, key: str) -> JoinSplits:
    """Split the two scans of an inner join into pairs that can be joined independently, regular keys first.

    AQE measures skew in compressed bytes, so it underestimates keys whose rows are duplicates. Sampling
    detects those keys by row count instead. Their matching rows on the other side are counted and
    broadcast if there are few, so the hot rows are joined without a shuffle.
    """
    return _build_join_splits(
        left, right, key, _sample_key_counts_per_side(left, right, key)
    )


def plan_batch_join(batch: DataFrame, history: DataFrame, key: str) -> JoinSplits:
    """Return the splits for an inner join of a batch with a large history table, which is scanned only once.

    Candidate matches are materialized and counted. If there are few, they are broadcast, avoiding sampling and shuffles.
    If the history is large and the batch is at least as large, prefiltering is skipped because a full join is cheaper.
    """
    if (
        n_rows := batch.count()
    ) > RANGE_ROWS and BROADCAST_ROWS < history.count() <= n_rows:
        return plan_bundled_join(batch, history, key)
    candidates_df, metrics = materialize_with_metrics(
        KeyBloomFilter(batch, key).narrow(history), n=count("*")
    )
    return (
        [(batch, broadcast(candidates_df))]
        if metrics["n"] <= BROADCAST_ROWS
        else plan_bundled_join(batch, candidates_df, key)
    )


def _plan_splits_and_bounds(
    left: DataFrame, right: DataFrame, key: str
) -> tuple[JoinSplits, list[float], bool]:
    """Use one sample to compute the join splits, the range bounds and whether the rows need multiple partitions."""
    n_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    observation = Observation()
    fractions = expr(
        f"array({', '.join(f'{(i + 1) / n_partitions}D' for i in range(n_partitions))})"
    )
    metric_exprs = count("*").alias("n"), percentile_approx(
        key, fractions, 10 * n_partitions
    ).alias("quantiles")
    hits = _sample_key_counts_per_side(left, right, key)
    splits = _build_join_splits(
        left,
        right,
        key,
        hits.observe(observation, *metric_exprs, F.sum("count").alias("hits")),
    )
    metrics = observation.get
    step = math.ceil(n_partitions / max(1, metrics["n"] // SAMPLES_PER_RANGE))
    bounds = (metrics["quantiles"] or [])[step - 1 : -1 : step]
    min_partitions = math.ceil(
        (metrics["hits"] or 0) * HOT_KEY_ROWS / HOT_KEY_HITS / RANGE_ROWS
    )
    if min_partitions > len(bounds) + 1:
        bounds = hits.approxQuantile(
            key,
            [i / min_partitions for i in range(1, min_partitions)],
            0.1 / min_partitions,
        )
    return splits, sorted(set(map(float, bounds))), min_partitions > 1


def _range_partition_splits(
    splits: JoinSplits, key: str, bounds: list[float], bundled: bool
) -> JoinSplits:
    if not bounds:
        return splits
    bucketizer = Bucketizer(
        splits=[-math.inf, *bounds, math.inf], inputCol=key, outputCol=TASK_COLUMN
    )

    def partition_by_range(df: DataFrame) -> DataFrame:
        bucketed_df = bucketizer.transform(df.dropna(subset=key)).withColumn(
            TASK_COLUMN, col(TASK_COLUMN).cast("int")
        )
        return (
            repartition_by_task(bucketed_df, len(bounds) + 1, key)
            if bundled
            else bucketed_df.repartitionById(len(bounds) + 1, TASK_COLUMN)
        )

    (left, right), *hot_splits = splits
    return [
        (partition_by_range(left), partition_by_range(right).hint("merge")),
        *hot_splits,
    ]


def plan_bundled_join(left: DataFrame, right: DataFrame, key: str) -> JoinSplits:
    """Plan a numeric-key join for `join_splits`.

    Like `split_hot_keys`, but for large inputs the regular rows are also range-partitioned in bundles.
    """
    splits, bounds, is_large = _plan_splits_and_bounds(left, right, key)
    return (
        _range_partition_splits(splits, key, bounds, bundled=True)
        if is_large
        else splits
    )


def join_splits(splits: JoinSplits, key: str) -> DataFrame:
    """Inner-join each split and union the results. Co-partitioned splits are joined within their partitions."""
    joined_dfs = (
        left.join(
            right, [key, TASK_COLUMN] if TASK_COLUMN in left.columns else key
        ).drop(TASK_COLUMN)
        for left, right in splits
    )
    return reduce(DataFrame.union, joined_dfs)


def range_partitioned_join(
    left: DataFrame, right: DataFrame, key: str, bundled: bool = False
) -> DataFrame:
    """Inner-join on a numeric key with one key range per task, without repartitioning the rows of hot keys.

    One sample provides both the hot keys and the range bounds. Range partitioning is the join's only shuffle.
    For large inputs, `bundled` greatly reduces the shuffle size but blocks pushdown of later filters to the scans.
    """
    splits, bounds, is_large = _plan_splits_and_bounds(left, right, key)
    return join_splits(
        _range_partition_splits(splits, key, bounds, bundled and is_large), key
    )


def lookup_join(df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left-join a lookup table with at most one row per key, without shuffling a hot key into one partition.

    A small lookup table is broadcast. Otherwise only rows that may have a match are shuffled. Hot keys, detected
    by sampling, use a broadcast join instead, as they match at most MAX_HOT_KEYS lookup rows.
    """
    keys, key_hash = list(keys), xxhash64(*keys)
    lookup_df, metrics = materialize_with_metrics(lookup_df, n=count("*"))
    if metrics["n"] <= BROADCAST_ROWS:
        return df.join(broadcast(lookup_df), keys, "left")
    bloom_filter = KeyBloomFilter(lookup_df, *keys)
    candidates_df = materialize(bloom_filter.narrow(df))
    is_hot = key_hash.isin(
        find_hot_keys(candidates_df.select(key_hash.alias("key")), "key")
    )
    return union_with_missing_columns(
        candidates_df.filter(~is_hot).join(lookup_df, keys, "left"),
        candidates_df.filter(is_hot).join(
            broadcast(lookup_df.filter(is_hot)), keys, "left"
        ),
        bloom_filter.rule_out(df),
    )


class KeyBloomFilter:
    """A Bloom filter on a batch's keys, used to prefilter a large table before it is shuffled for an exact join.

    Each key sets three bits in one word and only non-zero words are stored, so the broadcast is small for a small
    batch and always bounded. The min/max range of the first key column is pushed down to the scan for file skipping.
    """

    def __init__(self, batch: DataFrame, *keys: str):
        first_key = col(keys[0])
        key_hash = xxhash64(*keys)
        word_index = pmod(shiftright(key_hash, 18), lit(FILTER_WORDS))
        bit_positions = (
            shiftright(key_hash, shift).bitwiseAND(63).cast("int")
            for shift in (0, 6, 12)
        )
        bit1, bit2, bit3 = (
            call_function("shiftleft", lit(1).cast("bigint"), position)
            for position in bit_positions
        )
        mask = bit1.bitwiseOR(bit2).bitwiseOR(bit3)
        words_df, key_range = materialize_with_metrics(
            batch.groupBy(word_index.alias("_word")).agg(
                bit_or(mask).alias("_bits"),
                F.min(keys[0]).alias("low"),
                F.max(keys[0]).alias("high"),
            ),
            low=F.min("low"),
            high=F.max("high"),
        )
        self.words = broadcast(words_df.select("_word", "_bits"))
        self.in_range = first_key.isNull() | first_key.between(
            key_range["low"], key_range["high"]
        )
        self.passes = (word_index == col("_word")) & (
            col("_bits").bitwiseAND(mask) == mask
        )

    @staticmethod
    def pays_off(n_keys: int) -> bool:
        """Return whether `n_keys` is too large to broadcast directly but small enough not to saturate the filter."""
        return BROADCAST_ROWS < n_keys <= FULL_WORD_KEYS * FILTER_WORDS

    def narrow(self, df: DataFrame) -> DataFrame:
        """Return all rows whose key is in the batch, plus some false positives."""
        return df.filter(self.in_range).join(self.words, self.passes, "left_semi")

    def rule_out(self, df: DataFrame) -> DataFrame:
        """Return exactly the rows that `narrow` filters out."""
        return df.join(self.words, self.in_range & self.passes, "left_anti")


def broadcast_if_small(df: DataFrame, n_rows: int) -> DataFrame:
    """Add a broadcast hint if the known row count is at most BROADCAST_ROWS. Assumes that rows are narrow."""
    return broadcast(df) if n_rows <= BROADCAST_ROWS else df

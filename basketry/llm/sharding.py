"""Sharding by weighted rendezvous hashing: each key is assigned to the shard with the highest score for that key.

A score depends only on the key, the shard index and its weight. Adding a shard or raising its weight therefore moves
rows only into that shard, removing one moves only its own rows, and shard sizes are proportional to their weights.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    lit,
    log,
    row_number,
    shiftright,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)

from basketry.llm.rows import (
    unused_column_name,
    assign_row_numbers,
    shuffle_partitions,
    split_skewed_groups,
    with_struct_fields,
)
from basketry.operators.joins import broadcast_if_small

DRAW_BITS = 52
BUCKETS_PER_PARTITION = 8
MIN_SKEWED_ROWS = 1000


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """Return the shard for a key, as an index into `weights`. A weight of 0 disables a shard.

    Keys are hashed as strings, so 7 and "7" map to the same shard. Null is treated as an ordinary key.
    """
    if not any(weights) or not all(0 <= weight < math.inf for weight in weights):
        raise ValueError(
            "shard weights must be finite and not negative, and one must be positive"
        )

    def score_shard(weight: Column, shard: Column) -> Column:
        hash_bits = shiftrightunsigned(
            xxhash64(key.cast("string"), shard), 64 - DRAW_BITS
        )
        return struct(
            (-weight / log((hash_bits + 0.5) / 2**DRAW_BITS)).alias("bid"),
            shard.alias("shard"),
        )

    return array_max(
        transform(lit([float(weight) for weight in weights]), score_shard)
    )["shard"]


def assign_shards(df: DataFrame, key: str, weights: Sequence[float]) -> DataFrame:
    """Add each row's `shard` and `slot`, its position within the shard, contiguous from 0.

    Slots are ordered by key hash, giving the same pseudorandom order on every run. No task holds a whole shard:
    it is split into hash-range buckets, which are numbered independently and offset by the preceding buckets' sizes.

    Rows with equal keys, including null, share a shard and get distinct slots in unspecified order. A bucket
    skewed by such a key is split and loses its hash order. Columns other than `shard` and `slot` pass through.
    Empty input gives an empty result.
    """
    target_buckets = BUCKETS_PER_PARTITION * shuffle_partitions(df.sparkSession)
    range_bits = math.ceil(target_buckets / max(len(weights), 1)).bit_length()
    n_buckets = len(weights) << range_bits
    key_str = col(key).cast("string")
    numbered, n_rows = assign_row_numbers(
        df.select(
            struct("*").alias("row"),
            key_str.alias("name"),
            rendezvous_shard(key_str, weights).alias("shard"),
            shiftright(xxhash64(key_str), 64 - range_bits).alias("cell"),
        )
    )
    bucketed = split_skewed_groups(
        numbered,
        ["shard", "cell"],
        max(MIN_SKEWED_ROWS, BUCKETS_PER_PARTITION * n_rows // n_buckets),
    )

    part_keys = ["shard", "cell", "part"]
    shard_window = Window.partitionBy("shard").orderBy("cell", "part")
    offsets = (
        bucketed.groupBy(*part_keys)
        .count()
        .withColumn("offset", F.sum("count").over(shard_window) - col("count"))
    )
    rank_in_part = row_number().over(
        Window.partitionBy(*part_keys).orderBy(xxhash64("name"), "name")
    )
    assignment_col = unused_column_name(df)
    assigned = bucketed.join(
        broadcast_if_small(offsets, 2 * n_buckets), part_keys
    ).select(
        "row.*",
        struct("shard", (col("offset") + rank_in_part - 1).alias("slot")).alias(
            assignment_col
        ),
    )
    return with_struct_fields(assigned, col(assignment_col)).drop(assignment_col)


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the result of `assign_shards` to a new directory, partitioned by shard with files in slot order."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)

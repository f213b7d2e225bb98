"""Exact set similarity self-join: prefix and bitmap filters with no false negatives, followed by verification.

Prefix filtering pairs sets only if they share one of their rarest members, so a product that nearly everybody buys
generates no candidates. False positives still grow quadratically with the number of sets, so short bitmaps
(Sandes et al., 2017) prune them in the task that generates them, before they are stored or shuffled.
Identical sets are deduplicated and compared once, however many ids share them.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_intersect,
    array_remove,
    call_function,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    explode,
    explode_outer,
    greatest,
    least,
    lit,
    log2,
    md5,
    pmod,
    posexplode,
    sequence,
    shiftright,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from basketry.operators.joins import skew_join, broadcast_if_small
from basketry.sources.scratch import (
    materialize,
    materialize_with_metrics,
    ensure_parallelism,
)

CROWDED_BUCKET = 200

# Sets per tile when a large bucket is split across tasks, and sets per vectorized comparison block within a task.
TILE_SETS = 200_000
BLOCK_SETS = 32

# Bits per member needed to prune most pairs, and the minimum and maximum bitmap length in 64-bit words.
BITS_PER_MEMBER = 3
MIN_WORDS = 8
MAX_WORDS = 64

# Loosens the filter bounds so that rounding errors cannot prune a pair right at the threshold.
ROUNDING_TOLERANCE = 1e-6


def find_similar_sets(sets: DataFrame, min_size: int, min_jaccard: float) -> DataFrame:
    """Return exactly the pairs of sets with a Jaccard similarity of at least `min_jaccard`.

    `sets` has an `id` and an array of distinct `members`. Sets with fewer than `min_size` members are ignored.
    The result has `id_a` < `id_b`, the number of `shared` members and `jaccard`.
    """
    members = sort_array("members")
    hashed_sets = materialize(
        sets.filter(F.size("members") >= min_size).select(
            "id", members.alias("members"), md5(members.cast("string")).alias("digest")
        )
    )
    distinct_sets, metrics = materialize_with_metrics(
        hashed_sets.groupBy("digest", "members").agg(
            F.min("id").alias("set"), count("*").alias("copies")
        ),
        repeated=count_if(col("copies") > 1),
    )
    single_bucket = distinct_sets.select(
        lit(0).cast("bigint").alias("bucket"), "set", F.size("members").alias("size")
    )
    pairs = generate_candidate_pairs(distinct_sets, single_bucket, min_jaccard)
    if metrics["repeated"]:
        pairs = pairs.union(
            distinct_sets.filter(col("copies") > 1).select("set", "set")
        )

    for side in "ab":
        pairs = skew_join(
            pairs,
            distinct_sets.select("set", "members").toDF(f"set_{side}", side),
            f"set_{side}",
        )
    overlap = F.size(array_intersect("a", "b")).cast("bigint")
    jaccard = overlap / (F.size("a") + F.size("b") - overlap)
    verified = pairs.filter(jaccard >= min_jaccard).select(
        "set_a", "set_b", overlap.alias("shared"), jaccard.alias("jaccard")
    )
    if not metrics["repeated"]:
        return verified.toDF("id_a", "id_b", "shared", "jaccard")
    return _expand_to_id_pairs(
        verified,
        hashed_sets.join(distinct_sets.select("digest", "set"), "digest").select(
            "set", "id"
        ),
    )


def generate_candidate_pairs(
    sets: DataFrame, buckets: DataFrame, min_jaccard: float
) -> DataFrame:
    """Return the pairs (`set_a`, `set_b`) that share a bucket and pass the prefix, size and bitmap filters."""
    is_large = col("count") > CROWDED_BUCKET
    bucket_counts, metrics = materialize_with_metrics(
        buckets.groupBy("bucket").count().filter(col("count") > 1),
        n=count("*"),
        crowded=count_if(is_large),
    )
    bucketed_sets = buckets.join(
        broadcast_if_small(bucket_counts, metrics["n"]), "bucket"
    )
    bucketed_sets = _with_bitmap(
        ensure_parallelism(
            materialize(
                skew_join(bucketed_sets, _sort_members_by_frequency(sets), "set")
            )
        )
    )
    entries = bucketed_sets.filter(~is_large).withColumn("from_here", col("size"))
    if metrics["crowded"]:
        entries = entries.unionByName(
            _split_buckets_by_prefix(bucketed_sets.filter(is_large), min_jaccard)
        )

    def filter_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _filter_bucket_pairs(pa.Table.from_batches(batches), min_jaccard)

    tiles = _tile_large_buckets(
        entries.select("bucket", "set", "size", "from_here", "words", "bitmap")
    )
    pairs = tiles.groupBy("bucket").applyInArrow(
        filter_pairs, sets.selectExpr("set AS a", "set AS b").schema.toNullable()
    )
    pairs = pairs.filter(col("a") != col("b"))
    return (
        pairs.select(least("a", "b"), greatest("a", "b"))
        .toDF("set_a", "set_b")
        .distinct()
    )


def _sort_members_by_frequency(sets: DataFrame) -> DataFrame:
    """Return each `set` with its `members` sorted by ascending frequency across all sets."""
    members = sets.select("set", explode("members").alias("member"))
    counts, metrics = materialize_with_metrics(
        members.groupBy("member").count(), n=count("*")
    )
    return (
        members.join(broadcast_if_small(counts, metrics["n"]), "member", "left")
        .groupBy("set")
        .agg(
            sort_array(collect_list(struct("count", "member")))["member"].alias(
                "members"
            )
        )
    )


def _with_bitmap(sets: DataFrame) -> DataFrame:
    """Add a `bitmap` in which each member flips one bit, and the number of `words` to use in the first filter pass.

    The Hamming distance between two equal-length bitmaps is at most the size of their sets' symmetric difference.
    """
    required_words = F.pow(2, ceil(log2(col("size") * BITS_PER_MEMBER / 64)))
    n_words = least(greatest(required_words, lit(1)), lit(MAX_WORDS)).cast("int")
    last_index = greatest("words", lit(MIN_WORDS)) - 1
    zero = lit(0).cast("bigint")

    def build_word(index: Column) -> Column:
        def flip_bit(acc: Column, member: Column) -> Column:
            member_hash = F.hash(member)
            bit = call_function(
                "shiftleft", lit(1).cast("bigint"), member_hash.bitwiseAND(63)
            )
            return when(
                shiftright(member_hash, 6).bitwiseAND(last_index) == index,
                acc.bitwiseXOR(bit),
            ).otherwise(acc)

        return aggregate("members", zero, flip_bit)

    return sets.withColumn("words", n_words).withColumn(
        "bitmap", transform(sequence(lit(0), last_index), build_word)
    )


def _split_buckets_by_prefix(entries: DataFrame, min_jaccard: float) -> DataFrame:
    """Split buckets by prefix filtering (Xiao et al., 2008).

    With members sorted rarest first, the overlap of two sets is at most either set's suffix length (`from_here`)
    at their first common member. A qualifying pair shares at least `min_jaccard` of each set, so members beyond
    the prefix need no entry.
    """
    return (
        entries.select("*", posexplode("members").alias("position", "member"))
        .withColumns(
            {
                "bucket": xxhash64("bucket", "member"),
                "from_here": col("size") - col("position"),
            }
        )
        .filter(col("from_here") / col("size") >= min_jaccard)
        .drop("position", "member")
    )


def _tile_large_buckets(entries: DataFrame) -> DataFrame:
    """Replace each bucket that is too large for a single task with one bucket per pair of its tiles."""
    n_tiles = col("tiles")
    tile_counts = entries.groupBy("bucket").agg(
        ceil(count("*") / TILE_SETS).alias("tiles")
    )
    large_buckets, metrics = materialize_with_metrics(
        tile_counts.filter(n_tiles > 2), n=count("*")
    )
    if not metrics["n"]:
        return entries
    tile = pmod(xxhash64("set"), n_tiles)
    other_tile = col("other")
    return (
        entries.join(broadcast_if_small(large_buckets, metrics["n"]), "bucket", "left")
        .withColumn(
            "other", explode_outer(array_remove(sequence(lit(0), n_tiles - 1), tile))
        )
        .withColumn(
            "bucket",
            xxhash64("bucket", least(tile, other_tile), greatest(tile, other_tile)),
        )
        .select(*entries.columns)
    )


def _fold_bitmaps(bitmaps: np.ndarray, n_words: int) -> np.ndarray:
    """XOR-fold bitmaps down to `n_words` words, which is equivalent to building them at that length."""
    return np.bitwise_xor.reduce(bitmaps.reshape(len(bitmaps), -1, n_words), axis=1)


def _filter_bucket_pairs(
    bucket: pa.Table, min_jaccard: float
) -> Iterator[pa.RecordBatch]:
    """Yield the pairs of sets in a bucket that pass the size, positional and bitmap filters."""
    bucket = bucket.sort_by([("size", "ascending"), ("from_here", "ascending")])
    size, suffix_length, n_words = (
        bucket[name].to_numpy() for name in ("size", "from_here", "words")
    )
    ids = bucket["set"].combine_chunks()
    bitmap_lists = bucket["bitmap"].combine_chunks()
    lengths = bitmap_lists.value_lengths().to_numpy()
    bitmaps = np.zeros((len(size), lengths.max()), np.uint64)
    bitmaps[np.arange(lengths.max()) < lengths[:, None]] = (
        bitmap_lists.flatten().to_numpy().view(np.uint64)
    )

    # For each set, the maximum size of a matching set, and its share of the pair's allowed symmetric difference.
    max_match_size = (
        suffix_length * (1 + 1 / min_jaccard) - size + ROUNDING_TOLERANCE
    ).astype(size.dtype)
    diff_budget = size * ((1 - min_jaccard) / (1 + min_jaccard)) + ROUNDING_TOLERANCE
    int_diff_budget = np.minimum(np.ceil(diff_budget), 64 * MAX_WORDS).astype(np.int16)
    may_be_smaller = max_match_size >= size
    for width in np.unique(n_words[may_be_smaller]):
        smaller = np.flatnonzero(may_be_smaller & (n_words == width))
        folded = _fold_bitmaps(bitmaps, width).T.copy()
        for start in range(0, len(smaller), BLOCK_SETS):
            block = smaller[start : start + BLOCK_SETS]
            first = block[0] + 1
            end = np.searchsorted(size, max_match_size[block].max(), "right")
            larger = first + np.flatnonzero(max_match_size[first:end] >= size[block[0]])
            remaining_budget = int_diff_budget[block, None] + int_diff_budget[larger]
            for word in folded:
                remaining_budget -= np.bitwise_count(word[block, None] ^ word[larger])
            rows, columns = np.divmod(
                np.flatnonzero(remaining_budget >= 0), len(larger)
            )
            a, b = block[rows], larger[columns]
            a, b = a[a < b], b[a < b]
            if len(a):
                hamming_distance = np.bitwise_count(
                    _fold_bitmaps(bitmaps[a] ^ bitmaps[b], lengths[block[0]])
                ).sum(axis=1)
                if (
                    is_candidate := hamming_distance <= diff_budget[a] + diff_budget[b]
                ).any():
                    yield pa.record_batch(
                        {"a": ids.take(a[is_candidate]), "b": ids.take(b[is_candidate])}
                    )


def _expand_to_id_pairs(set_pairs: DataFrame, ids_by_set: DataFrame) -> DataFrame:
    """Expand pairs of deduplicated sets into pairs of their original ids, which need no further verification."""
    for side in "ab":
        set_pairs = set_pairs.join(
            ids_by_set.toDF(f"set_{side}", f"id_{side}"), f"set_{side}"
        )
    is_unique_pair = (col("set_a") != col("set_b")) | (col("id_a") < col("id_b"))
    return set_pairs.filter(is_unique_pair).select(
        least("id_a", "id_b").alias("id_a"),
        greatest("id_a", "id_b").alias("id_b"),
        "shared",
        "jaccard",
    )

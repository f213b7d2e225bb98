"""Exact product co-occurrence counts with bounded work per basket.

Three techniques limit the quadratic number of pairs in a wide basket. Products below the minimum support are
pruned before baskets are built. The widest (bulk) baskets are never expanded into pairs, only probed for the
candidate pairs found elsewhere. Other wide baskets are split into bounded-size tiles that are distributed across
tasks. Counts are partially aggregated before the shuffle, so a hot product costs no more than any other.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_size,
    broadcast,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    greatest,
    least,
    lit,
    sequence,
    size,
    sort_array,
)

from basketry.functions.numbers import coalesce_zero
from basketry.operators.joins import BROADCAST_ROWS, skew_join
from basketry.sources.scratch import (
    materialize,
    materialize_with_metrics,
    ensure_parallelism,
)

# A basket with more than TILE products is wide, and its pairs are generated in TILE x TILE tiles.
TILE = 256
MAX_BULK_BASKETS = 256


@dataclass(frozen=True)
class Baskets:
    """Materialized `rows` of order_id and sorted, distinct products. `wide` counts the baskets larger than TILE."""

    rows: DataFrame
    wide: int

    @classmethod
    def from_lines(cls, lines: DataFrame) -> "Baskets":
        baskets_df = lines.groupBy("order_id").agg(
            sort_array(collect_set("product_id")).alias("products")
        )
        materialized_df, metrics = materialize_with_metrics(
            baskets_df, wide=count_if(is_wide())
        )
        return cls(materialized_df, metrics["wide"])

    def members(self) -> DataFrame:
        return self.rows.select("order_id", explode("products").alias("product_id"))

    def split_off_bulk(self, max_bulk: int) -> tuple["Baskets", "Baskets"]:
        """Split off up to `max_bulk` of the widest baskets and return (remaining baskets, bulk baskets)."""
        if max_bulk >= self.wide:
            is_bulk, n_bulk = is_wide(), self.wide
        else:
            basket_sizes = self.rows.filter(is_wide()).select(
                "order_id", size("products").alias("width")
            )
            bulk_order_ids = [
                row.order_id
                for row in basket_sizes.orderBy(desc("width")).take(max_bulk)
            ]
            is_bulk = col("order_id").isin(bulk_order_ids)
            n_bulk = max_bulk
        return Baskets(self.rows.filter(~is_bulk), self.wide - n_bulk), Baskets(
            self.rows.filter(is_bulk), n_bulk
        )

    def pair_counts(
        self, pair_filter: Callable[[DataFrame], DataFrame] | None = None
    ) -> DataFrame:
        """Count the `baskets` shared by each co-occurring product pair, with `product_a` < `product_b`.

        `pair_filter` is applied to the pairs as they are generated, before they are counted or shuffled.
        """
        products = col("products")
        tiles = (
            ensure_parallelism(self.rows)
            .filter(~is_wide())
            .select(products.alias("left"), products.alias("right"))
        )
        if self.wide:
            tiles = tiles.unionByName(_tiles(self.rows.filter(is_wide())))
        pairs = (
            tiles.select(explode("left").alias("product_a"), "right")
            .select("product_a", explode("right").alias("product_b"))
            .filter(col("product_a") < col("product_b"))
        )
        return (
            (pair_filter(pairs) if pair_filter else pairs)
            .groupBy("product_a", "product_b")
            .agg(count("*").alias("baskets"))
        )


def is_wide() -> Column:
    return size("products") > TILE


def _tiles(baskets: DataFrame) -> DataFrame:
    """Tile the upper triangle of each basket's pair matrix into (`left`, `right`) slices of its products."""

    def explode_tile_offsets(start: Column) -> Column:
        return explode(sequence(start, size("products"), lit(TILE)))

    return (
        baskets.withColumn("row", explode_tile_offsets(lit(1)))
        .withColumn("column", explode_tile_offsets(col("row")))
        .select(
            F.slice("products", "row", TILE).alias("left"),
            F.slice("products", "column", TILE).alias("right"),
        )
        .repartition(baskets.sparkSession.sparkContext.defaultParallelism)
    )


def drop_rare_products(lines: DataFrame, min_count: int) -> DataFrame:
    """Drop products on fewer than `min_count` order lines, as they cannot be part of a frequent itemset."""
    frequent_products = (
        lines.groupBy("product_id").count().filter(col("count") >= min_count)
    )
    return lines.join(materialize(frequent_products), "product_id", "left_semi")


def find_frequent_pairs(
    lines: DataFrame, min_count: int, max_ratio: int | None = None
) -> DataFrame:
    """Return every product pair that co-occurs in at least `min_count` baskets.

    The columns are `product_a` < `product_b`, their co-occurrence count in `baskets`, and each product's
    own basket count in `baskets_a` and `baskets_b`. If `max_ratio` is set, a pair is dropped when one of
    those two counts is more than `max_ratio` times the other.
    """
    baskets = Baskets.from_lines(drop_rare_products(lines, min_count))
    product_counts = baskets.members().groupBy("product_id").count()
    pair_filter = None
    if max_ratio:
        product_counts, metrics = materialize_with_metrics(product_counts, n=count("*"))
        pair_filter = (
            partial(_filter_pairs_by_ratio, product_counts, max_ratio)
            if metrics["n"] <= BROADCAST_ROWS
            else None
        )
    # With fewer than `min_count` bulk baskets, every frequent pair also occurs in a non-bulk basket.
    regular_baskets, bulk_baskets = baskets.split_off_bulk(
        min(min_count - 1, MAX_BULK_BASKETS)
    )
    pairs = regular_baskets.pair_counts(pair_filter).filter(
        col("baskets") + bulk_baskets.wide >= min_count
    )
    if bulk_baskets.wide:
        bulk_orders = (
            bulk_baskets.members().groupBy("product_id").agg(collect_list("order_id"))
        )
        n_shared_bulk = coalesce_zero(array_size(array_intersect("bulk_a", "bulk_b")))
        pairs = _join_product_values(pairs, bulk_orders, "bulk").withColumn(
            "baskets", col("baskets") + n_shared_bulk
        )
    frequent_pairs = _join_product_values(
        pairs.filter(col("baskets") >= min_count), product_counts, "baskets"
    )
    filtered_pairs = (
        frequent_pairs.filter(_within_ratio(max_ratio)) if max_ratio else frequent_pairs
    )
    return filtered_pairs.select(
        "product_a", "product_b", "baskets", "baskets_a", "baskets_b"
    )


def _within_ratio(max_ratio: int) -> Column:
    return greatest("baskets_a", "baskets_b") <= max_ratio * least(
        "baskets_a", "baskets_b"
    )


def _filter_pairs_by_ratio(
    own_counts: DataFrame, max_ratio: int, pairs: DataFrame
) -> DataFrame:
    """Keep the pairs within `max_ratio`, without a shuffle. `own_counts` must be known to be small enough to broadcast."""
    for side in "ab":
        pairs = pairs.join(
            broadcast(own_counts.toDF(f"product_{side}", f"baskets_{side}")),
            f"product_{side}",
        )
    return pairs.filter(_within_ratio(max_ratio))


def _join_product_values(
    pairs: DataFrame, product_values: DataFrame, prefix: str
) -> DataFrame:
    """Left-join a (product, value) DataFrame to both products of each pair, as `<prefix>_a` and `<prefix>_b`."""
    for side in "ab":
        lookup_df = product_values.toDF(f"product_{side}", f"{prefix}_{side}")
        pairs = skew_join(pairs, lookup_df, f"product_{side}", keep_unmatched=True)
    return pairs

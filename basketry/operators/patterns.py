"""Level-wise mining of frequent product itemsets and sequences.

Only frequent patterns are extended (Agrawal and Srikant, 1994 and 1995). Each level is a streaming
aggregation with map-side partial counts. Unlike in FP-growth or PrefixSpan, no task holds a pattern's
transactions in memory, so a product that appears in most baskets does not cause memory pressure.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_intersect,
    array_max,
    array_min,
    array_remove,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    inline,
    lag,
    posexplode,
    shiftright,
    size,
    struct,
)

from basketry.operators.frames import union_all
from basketry.operators.joins import skew_join
from basketry.operators.pairs import Baskets, drop_rare_products
from basketry.sources.scratch import (
    materialize,
    materialize_with_metrics,
    ensure_parallelism,
)

# Each segment covers 2 ** SEGMENT_BITS order numbers.
SEGMENT_BITS = 14


def find_frequent_itemsets(lines: DataFrame, min_count: int) -> DataFrame:
    """Return itemsets found in at least `min_count` baskets, as sorted `product_ids` with a `baskets` count."""
    baskets = Baskets.from_lines(drop_rare_products(lines, min_count))
    # One row per basket and frequent itemset in it, with the basket's higher product ids as candidate extensions.
    occurrences = ensure_parallelism(baskets.rows).select(
        array().cast("array<bigint>").alias("product_ids"),
        col("products").alias("extensions"),
    )
    levels = []
    while True:
        candidates = occurrences.select(
            "*", posexplode("extensions").alias("position", "product_id")
        ).select(
            array_append("product_ids", col("product_id")).alias("product_ids"),
            F.slice("extensions", col("position") + 2, size("extensions")).alias(
                "extensions"
            ),
        )
        counts = candidates.groupBy("product_ids").agg(count("*").alias("baskets"))
        frequent, metrics = materialize_with_metrics(
            counts.filter(col("baskets") >= min_count), sets=count("*")
        )
        levels.append(frequent)
        # A frequent itemset of size k + 1 requires k + 1 frequent subsets of size k.
        if metrics["sets"] <= len(levels):
            return union_all(levels)
        occurrences = candidates.join(frequent, "product_ids", "left_semi").filter(
            size("extensions") > 0
        )
        if len(levels) > 1:
            occurrences = materialize(occurrences)


def derive_association_rules(
    itemsets: DataFrame, n_baskets: int, min_confidence: float
) -> DataFrame:
    """Return the single-consequent association rules with a confidence of at least `min_confidence`."""
    antecedents = itemsets.toDF("antecedent", "antecedent_baskets")
    consequents = itemsets.filter(size("product_ids") == 1).select(
        col("product_ids")[0].alias("consequent"),
        (col("baskets") / n_baskets).alias("consequent_share"),
    )
    confidence = (col("baskets") / col("antecedent_baskets")).alias("confidence")
    lift = (confidence / col("consequent_share")).alias("lift")
    return (
        itemsets.withColumn("consequent", explode("product_ids"))
        .withColumn("antecedent", array_remove("product_ids", col("consequent")))
        .join(antecedents, "antecedent")
        .join(consequents, "consequent")
        .select("antecedent", "consequent", "baskets", confidence, lift)
        .filter(col("confidence") >= min_confidence)
    )


def find_frequent_sequences(purchases: DataFrame, min_users: int) -> DataFrame:
    """Return sequences of two or three `product_ids` that at least `min_users` users bought in that order.

    `purchases` has user_id, product_id and order_number. A user supports (a, b) if their first a precedes
    their last b, and (a, b, c) if their first b after an a precedes their last c. So a and c only need one
    (first, last) span per user and frequent product, and the orders containing b can be processed in segments
    of bounded length. A user's full history is never collected into one row, however long it is.
    """

    def count_frequent(df: DataFrame, *group_cols: str) -> DataFrame:
        counts = df.groupBy(*group_cols).agg(count("*").alias("n_users"))
        return counts.filter(col("n_users") >= min_users)

    def explode_spans(name: str) -> Column:
        return inline("spans").alias(name, f"first_{name}", f"last_{name}")

    segments = materialize(_build_order_segments(purchases))
    spans = segments.filter(col("before").isNull())
    user_spans = materialize(
        spans.join(
            materialize(count_frequent(spans, "product_id")), "product_id", "left_semi"
        )
        .groupBy("user_id")
        .agg(collect_list(struct("product_id", "first", "last")).alias("spans"))
    )
    span_pairs = (
        ensure_parallelism(user_spans)
        .select("spans", explode_spans("a"))
        .select("a", "first_a", explode_spans("b"))
    )
    pairs = materialize(
        count_frequent(span_pairs.filter(col("first_a") < col("last_b")), "a", "b")
    )

    # Apriori pruning: (a, b, c) is a candidate only if both (a, c) and (b, c) are frequent.
    successors = pairs.groupBy("a").agg(collect_list("b"))
    prefixes = (
        pairs.join(successors.toDF("a", "after_a"), "a")
        .join(successors.toDF("b", "after_b"), "b")
        .select("a", "b", array_intersect("after_a", "after_b").alias("endings"))
    )
    first_a = col("first_a")
    contains_earliest_b = (first_a < array_max("numbers")) & ~(
        first_a < col("before")
    ).eqNullSafe(True)
    earliest_b = array_min(
        F.filter("numbers", lambda order_number: order_number > first_a)
    )
    triples = (
        skew_join(segments.withColumnRenamed("product_id", "b"), user_spans, "user_id")
        .select("b", "numbers", "before", "spans", explode_spans("a"))
        .filter(contains_earliest_b)
        .join(materialize(prefixes), ["a", "b"])
        .select("a", "b", "endings", "spans", earliest_b.alias("earliest_b"))
        .select("a", "b", "endings", "earliest_b", explode_spans("c"))
        .filter(
            (col("earliest_b") < col("last_c")) & array_contains("endings", col("c"))
        )
    )
    return union_all(
        sequences.select(array(*sequences.columns[:-1]).alias("product_ids"), "n_users")
        for sequences in (pairs, count_frequent(triples, "a", "b", "c"))
    )


def _build_order_segments(purchases: DataFrame) -> DataFrame:
    """Collect the order `numbers` per user, product and segment (the `stretch` column).

    Each row also has the last order number `before` its segment, and the `first` and `last` across all segments.
    """
    order_number = col("order_number")
    segment_window = Window.partitionBy("user_id", "product_id").orderBy("stretch")
    unbounded_window = segment_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        purchases.groupBy(
            "user_id",
            "product_id",
            shiftright(order_number, SEGMENT_BITS).alias("stretch"),
        )
        .agg(collect_set(order_number).alias("numbers"))
        .withColumns(
            {
                "before": lag(array_max("numbers")).over(segment_window),
                "first": F.min(array_min("numbers")).over(unbounded_window),
                "last": F.max(array_max("numbers")).over(unbounded_window),
            }
        )
    )

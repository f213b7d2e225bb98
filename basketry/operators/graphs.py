"""Connected components and PageRank on the product co-purchase graph.

Nodes are products, so node degree is bounded by the catalogue size regardless of the number of orders.
Iterations are materialized to shared storage, so losing an executor recomputes one iteration, not all of them.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_min,
    bit_count,
    bit_or,
    col,
    collect_set,
    count,
    count_if,
    explode,
    inline,
    least,
    lit,
    size,
    struct,
    when,
)

from basketry.operators.frames import union_with_missing_columns
from basketry.operators.joins import skew_join, broadcast_if_small
from basketry.operators.ordering import plan_ordering
from basketry.operators.pairs import Baskets, is_wide
from basketry.sources.scratch import materialize, materialize_with_metrics

STAR_PASSES_PER_JOB = 2

# An iteration with hubs reads the scores twice, which doubles the query plan, so fewer are chained per job.
WALK_STEPS_PER_JOB = 5
WALK_STEPS_WITH_HUBS = 2


def symmetrize_edges(edges: DataFrame, *extra_columns: str) -> DataFrame:
    """Expand each edge (the first two columns) to a (`node`, `neighbour`) row per direction, with `extra_columns`."""
    src, dst = edges.columns[:2]
    directions = (
        struct(col(a).alias("node"), col(b).alias("neighbour"))
        for a, b in ((src, dst), (dst, src))
    )
    return edges.select(inline(array(*directions)), *extra_columns)


def _build_adjacency_lists(directed_edges: DataFrame) -> DataFrame:
    return directed_edges.groupBy("node").agg(
        collect_set("neighbour").alias("neighbours")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of a two-column edge list with its `component`, the smallest node reachable from it.

    Alternates large-star and small-star steps (Kiveris et al., 2014) until every component is a star
    centred on its smallest node. The number of iterations is roughly logarithmic in the graph diameter.
    """
    node = col("node")
    neighbours = col("neighbours")
    min_node = least(node, array_min(neighbours))
    graph = _build_adjacency_lists(symmetrize_edges(edges))
    while True:
        for _ in range(STAR_PASSES_PER_JOB):
            candidate_edges = graph.select(
                node, explode(neighbours).alias("moved"), min_node.alias("target")
            )
            large_star = (
                candidate_edges.filter(col("moved") > node)
                .drop("node")
                .toDF("node", "neighbour")
            )
            small_star = _build_adjacency_lists(large_star).select(
                explode(array_append(neighbours, node)).alias("moved"),
                min_node.alias("target"),
            )
            graph = _build_adjacency_lists(
                symmetrize_edges(small_star.filter(col("moved") != col("target")))
            )
        graph, metrics = materialize_with_metrics(
            graph, unsettled=count_if((min_node < node) & (size(neighbours) > 1))
        )
        if not metrics["unsettled"]:
            return graph.select(node, min_node.alias("component"))


class CoPurchaseGraph:
    """A product graph whose edges are weighted by the number of shared baskets.

    Regular baskets are aggregated into weighted edges once. A wide basket is stored as a hub (hyperedge):
    the flow between its products is a single sum over the basket, so its cost is linear in the basket size.
    """

    def __init__(self, lines: DataFrame):
        baskets = Baskets.from_lines(lines)
        regular_baskets, wide_baskets = baskets.split_off_bulk(baskets.wide)
        self.edges = materialize(regular_baskets.pair_counts())
        self.hubs = wide_baskets.members().toDF("hub", "node") if baskets.wide else None
        basket_size = size("products")
        self.nodes, metrics = materialize_with_metrics(
            baskets.rows.filter(basket_size > 1)
            .withColumn("node", explode("products"))
            .groupBy("node")
            .agg(
                F.sum(basket_size - 1).alias("strength"),
                count_if(is_wide()).alias("n_hubs"),
            ),
            size=count("*"),
        )
        self.size = metrics["size"]

    def degrees(self) -> DataFrame:
        """Return each `node` with its degree in `neighbours`."""
        directed_edges = symmetrize_edges(self.edges)
        if self.hubs is None:
            return directed_edges.groupBy("node").agg(count("*").alias("neighbours"))
        # Union the neighbour sets as bitmaps, with 64 products per word.
        node_bits = (
            plan_ordering(self.nodes, None, ["node"])
            .scan(self.nodes)
            .selectExpr(
                "node AS neighbour",
                "place DIV 64 AS word",
                "shiftleft(1L, int(place % 64)) AS bits",
            )
        )
        hub_words = skew_join(
            self.hubs.toDF("hub", "neighbour"), node_bits, "neighbour"
        ).groupBy("hub", "word")
        hub_neighbours = skew_join(
            self.hubs, hub_words.agg(bit_or("bits").alias("bits")), "hub"
        )
        words = union_with_missing_columns(
            skew_join(directed_edges, node_bits, "neighbour"), hub_neighbours
        )
        bitmaps = words.groupBy("node", "word").agg(
            bit_or("bits").alias("bits"), F.max("hub").alias("hub")
        )
        includes_self = F.max("hub").isNotNull().cast("int")
        return bitmaps.groupBy("node").agg(
            (F.sum(bit_count("bits")) - includes_self).alias("neighbours")
        )

    def pagerank(self, damping: float, tolerance: float) -> DataFrame:
        """Return each `node` with its weighted PageRank `score`, accurate to the relative `tolerance`."""
        n_nodes = max(self.size, 1)
        teleport_prob = (1 - damping) / n_nodes
        # Scores are at least `teleport_prob`, and changes decay by `damping` per iteration. The remaining
        # error is therefore at most this factor times the last iteration's largest relative change.
        error_factor = math.log(teleport_prob, damping) + 1 / (1 - damping)
        # Self-loops preserve each node's strength and previous score, and cancel its own contribution via hubs.
        self_loops = self.nodes.select(
            "node", col("node").alias("neighbour"), (-col("n_hubs")).alias("baskets")
        )
        directed_edges = self_loops.union(self.edges).union(
            self.edges.select("product_b", "product_a", "baskets")
        )
        scores = self.nodes.withColumn("score", lit(1 / n_nodes))
        while True:
            for _ in range(
                WALK_STEPS_PER_JOB if self.hubs is None else WALK_STEPS_WITH_HUBS
            ):
                scores = self._walk(directed_edges, scores, damping, teleport_prob)
            scores, metrics = materialize_with_metrics(
                scores, change=F.max(F.abs(col("previous") / col("score") - 1))
            )
            if (metrics["change"] or 0) * error_factor <= tolerance:
                return scores.select("node", "score")

    def _walk(
        self,
        directed_edges: DataFrame,
        scores: DataFrame,
        damping: float,
        teleport_prob: float,
    ) -> DataFrame:
        """Run one step of the power iteration."""
        outflow = col("score") / col("strength")
        is_self_loop = col("node") == col("neighbour")
        scores = broadcast_if_small(scores, self.size)
        flows = skew_join(directed_edges, scores, "node").select(
            col("neighbour").alias("node"),
            (col("baskets") * outflow).alias("flow"),
            when(is_self_loop, col("strength")).alias("strength"),
            when(is_self_loop, col("score")).alias("previous"),
        )
        if self.hubs is not None:
            hub_flows = (
                skew_join(self.hubs, scores, "node")
                .groupBy("hub")
                .agg(F.sum(outflow).alias("flow"))
            )
            flows = union_with_missing_columns(
                flows, skew_join(self.hubs, hub_flows, "hub").drop("hub")
            )
        return flows.groupBy("node").agg(
            F.max("strength").alias("strength"),
            F.max("previous").alias("previous"),
            (teleport_prob + damping * F.sum("flow")).alias("score"),
        )

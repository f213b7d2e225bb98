"""Connected components for highly skewed graphs, where one node may be incident to a third of all edges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, least, when

from basketry.operators.graphs import symmetrize_edges
from basketry.operators.joins import skew_join
from basketry.sources.scratch import materialize, materialize_with_metrics


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` with the smallest node in its connected component as its `label`.

    `edges` must be a materialized two-column edge list without self-loops. Large-star and small-star steps
    (Kiveris et al., 2014) alternate until all components are stars. Each step is a min aggregation and a join
    that Spark can split, so no task has to collect all of a node's neighbours.
    """
    node = col("node")
    neighbour = col("neighbour")
    label = col("label")
    min_neighbour = col("low")
    while True:
        symmetric_edges = symmetrize_edges(edges)
        neighbour_bounds, metrics = materialize_with_metrics(
            symmetric_edges.groupBy(node).agg(
                F.min(neighbour).alias("low"), F.max(neighbour).alias("high")
            ),
            unsettled=count_if((min_neighbour < node) & (min_neighbour < col("high"))),
        )
        labels = neighbour_bounds.select(
            node, least(node, min_neighbour).alias("label")
        )
        if not metrics["unsettled"]:
            return labels
        large_star = (
            skew_join(symmetric_edges.filter(neighbour > node), labels, "node")
            .select(neighbour, label)
            .toDF("node", "neighbour")
        )
        min_labels = large_star.groupBy(node).agg(F.min(neighbour).alias("label"))
        small_star = skew_join(large_star, min_labels, "node").select(
            when(neighbour == label, node).otherwise(neighbour), label
        )
        edges = materialize(small_star.toDF("node", "label").distinct())

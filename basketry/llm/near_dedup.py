"""Near-duplicate clustering with bottom-k MinHash sketches, without enumerating all pairs in a cluster.

1. Sketch every text with one hash function, and keep one representative per distinct shingle set.
2. Build an inverted index on each sketch's rarest values (prefix filtering), using just enough values that any two
   sketches that could pass the estimate share a posting list. Boilerplate is frequent, so it is rarely indexed.
3. Choose the most typical text of each posting list as its leader. Lists with the same leader form a candidate group.
4. Each task takes one block of a group plus its leader, filters by the union-sketch estimate, verifies on the full
   shingle sets, and returns one edge per text. This resolves a cluster of near duplicates in linear time.
5. In groups with several blocks, compare texts not yet connected to the leader against all other blocks. If there are
   many, as when texts share a common passage, first prune those that an exact bound shows cannot match in the group.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from basketry.llm.bottom_k import SKETCH_SCHEMA, BlockLinker, SimilarityConfig
from basketry.llm.components import connected_components
from basketry.llm.rows import (
    filter_kept_documents,
    limit_arrow_batch_size,
    assign_row_numbers,
    row_key,
    salted_join,
    shuffle_partitions,
    prefilter_documents,
    materialize_result,
)
from basketry.llm.words import chunk_texts
from basketry.operators.joins import skew_join, broadcast_if_small
from basketry.sources.scratch import materialize, materialize_with_metrics

TEXTS_PER_BLOCK = 1024
# A text's load on a block is its size divided by this many bytes, with a minimum of one.
BYTES_PER_LOAD_UNIT = 2048
# Each outlier block costs another copy of its group's texts. Above this limit, pruning by shingle counts is cheaper.
MAX_OUTLIER_BLOCKS = 4


def find_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig | None = None,
    block_texts: int = TEXTS_PER_BLOCK,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id`, `kept` and `row_key` for each input row.

    `component_id` is the smallest id in the row's connected component, and the row with that id is kept.
    `block_texts` bounds the work per task and does not affect the result.

    Null texts and texts without words match nothing. A text shorter than the shingle width is a single shingle. Rows
    with null or duplicate ids are matched on their own texts; a null id is kept only if its component has no other
    id. Other columns are ignored, and empty input gives an empty result.
    """
    return materialize_result(
        docs.sparkSession,
        lambda: _verdicts(docs, config or SimilarityConfig(), block_texts),
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig | None = None
) -> DataFrame:
    """Return the documents kept by `find_near_duplicates`, with all their columns. Duplicate rows appear once."""
    return filter_kept_documents(docs, find_near_duplicates(docs, config))


def _verdicts(docs: DataFrame, config: SimilarityConfig, block_texts: int) -> DataFrame:
    sketches = _compute_sketches(docs, config)
    non_empty = sketches.filter(col("n_shingles") > 0)
    duplicate_edges, metrics = materialize_with_metrics(
        _identical_set_edges(non_empty), n=count("*")
    )
    representatives = non_empty.join(
        broadcast_if_small(duplicate_edges.select("node"), metrics["n"]),
        "node",
        "left_anti",
    )
    groups = _CandidateGroups(
        docs, _build_probes(representatives, config), config, block_texts
    )

    labels = connected_components(
        materialize(groups.links_within_blocks()).union(duplicate_edges)
    )
    if (cross_block_edges := groups.links_across_blocks(labels)) is not None:
        labels = connected_components(
            labels.filter(col("node") != col("label")).union(cross_block_edges)
        )

    doc_id = col("doc_id")
    component_id = col("component_id")
    nodes = sketches.select("node", "row_no", "row_key", "row_key.doc_id", "n_shingles")
    labelled = materialize(nodes.join(labels, "node", "left"))
    clustered = labelled.filter(col("label").isNotNull())
    component_ids = clustered.groupBy("label").agg(F.min(doc_id).alias("component_id"))
    return (
        salted_join(clustered, component_ids, "label")
        .unionByName(
            labelled.filter(col("label").isNull()).withColumn("component_id", doc_id)
        )
        .select(
            doc_id,
            "n_shingles",
            component_id,
            doc_id.eqNullSafe(component_id).alias("kept"),
            "row_key",
        )
    )


def _compute_sketches(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each row's `node` id, row key, block `load` and sketch fields."""

    @arrow_udf(SKETCH_SCHEMA)
    def compute_sketch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([config.sketch(chunk) for chunk in chunk_texts(texts)])

    limit_arrow_batch_size(docs.sparkSession)
    load = greatest(octet_length("text") / BYTES_PER_LOAD_UNIT, lit(1.0))
    sketches = docs.select(
        row_key().alias("row_key"),
        load.alias("load"),
        compute_sketch("text").alias("fields"),
    )
    numbered, _ = assign_row_numbers(sketches.select("row_key", "load", "fields.*"))
    return numbered.withColumn("node", col("row_no"))


def _identical_set_edges(sketches: DataFrame) -> DataFrame:
    """Return an edge from each duplicate node to the smallest node with the same shingle set."""
    set_counts = sketches.groupBy("set_digest").agg(
        F.min("node").alias("label"), count("*").alias("n_rows")
    )
    duplicate_sets = set_counts.filter(col("n_rows") > 1)
    members = salted_join(
        sketches.select("set_digest", "node", "row_no"), duplicate_sets, "set_digest"
    )
    return members.filter(col("node") != col("label")).select("node", "label")


def _build_probes(sketches: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return the candidate nodes, each with the sketch `values` to index it under and its `typicality`.

    A match can lack only a bounded number of a sketch's values. A rarest-first prefix one longer than that bound
    includes the rarest shared value. Values unique to one sketch count toward the prefix but are not indexed.
    """
    postings = sketches.select("node", explode("sketch").alias("value"))
    frequencies = postings.groupBy("value").count().filter(col("count") > 1)
    shared_values = (
        skew_join(postings, frequencies, "value")
        .groupBy("node")
        .agg(
            collect_list(struct("count", "value")).alias("shared"),
            F.sum("count").alias("typicality"),
        )
    )
    size = col("n_shingles")
    slack = 1 / config.fraction() - 1
    max_missing = least(
        lit(config.tolerance()), floor(size * slack.numerator / slack.denominator)
    )
    n_probes = max_missing + 1 - (least(size, lit(config.k)) - F.size("shared"))
    values = F.slice(sort_array("shared")["value"], 1, n_probes.cast("int"))
    candidates = shared_values.join(sketches, "node").filter(n_probes > 0)
    return candidates.select(
        "node", "row_key", "load", "typicality", values.alias("values")
    )


class _CandidateGroups:
    """Groups of nodes, keyed by their leader in the `cell` column, such that any two matching nodes share a group."""

    def __init__(
        self,
        docs: DataFrame,
        probes: DataFrame,
        config: SimilarityConfig,
        block_texts: int,
    ):
        self.rule, self.block_texts = config, block_texts
        probes, probe_metrics = materialize_with_metrics(probes, n=count("*"))
        postings = probes.select(
            "node", "load", "typicality", explode("values").alias("value")
        )
        leader = F.max(struct("typicality", "node"))["node"]
        posting_lists = postings.groupBy("value").agg(
            leader.alias("cell"), count("*").alias("length")
        )
        shared_postings = skew_join(
            postings, posting_lists.filter(col("length") > 1), "value"
        )
        self.members = materialize(
            shared_postings.select("cell", "node", "load").distinct()
        )
        group_sizes = self.members.groupBy("cell").agg(
            self._blocks(col("load")).alias("n_blocks")
        )
        large_groups, large_metrics = materialize_with_metrics(
            group_sizes.filter(col("n_blocks") > 1), n=count("*")
        )
        self.large = broadcast_if_small(large_groups, large_metrics["n"])
        self.n_large = large_metrics["n"]

        probe_keys = broadcast_if_small(
            probes.select("row_key", "node"), probe_metrics["n"]
        )
        candidate_docs, _ = prefilter_documents(
            docs.select("doc_id", "text"), probes, probe_metrics["n"]
        )
        texts = candidate_docs.select(row_key().alias("row_key"), "text").join(
            probe_keys, "row_key"
        )
        self.texts = materialize(texts.select("node", "text").dropDuplicates(["node"]))

    def links_within_blocks(self) -> DataFrame:
        """Return the edges found within each block of a group. The leader is replicated to every block."""
        node = col("node")
        n_blocks = coalesce("n_blocks", lit(1))
        assigned_block = array(pmod(xxhash64(node), n_blocks))
        blocks = when(node == col("cell"), sequence(lit(0), n_blocks - 1)).otherwise(
            assigned_block
        )
        members = self.members.join(self.large, "cell", "left")
        return self._links(
            members.select("cell", node, node.alias("label"), blocks.alias("tiles"))
        )

    def links_across_blocks(self, labels: DataFrame) -> DataFrame | None:
        """Return materialized edges between components that match across blocks, or None if there are none.

        Outliers (`is_stray`) are the members of a large group outside the leader's component. They fill the first
        blocks, and each of those is paired with every block to form a tile. Other blocks are never paired together.
        """
        if not self.n_large:
            return None
        node = col("node")
        label = col("label")
        load = col("load")
        is_outlier = col("is_stray")
        members = self.members.join(self.large, "cell", "left_semi").join(
            labels, "node", "left"
        )
        members = members.withColumn("label", coalesce(label, node))
        leaders = members.filter(node == col("cell")).select(
            "cell", label.alias("main")
        )
        members = members.join(broadcast_if_small(leaders, self.n_large), "cell")
        members, metrics = materialize_with_metrics(
            members.withColumn("is_stray", label != col("main")),
            strays=F.sum(when(is_outlier, load)),
        )
        if not metrics["strays"]:
            return None
        if metrics["strays"] > MAX_OUTLIER_BLOCKS * self.block_texts:
            members = self._linkable(members)

        n_outlier_blocks = col("n_stray")
        n_inlier_blocks = col("n_settled")
        block_counts = members.groupBy("cell").agg(
            self._blocks(load * is_outlier.cast("int")).alias("n_stray"),
            self._blocks(load * (~is_outlier).cast("int")).alias("n_settled"),
        )
        node_hash = xxhash64(node)
        block = when(is_outlier, pmod(node_hash, n_outlier_blocks)).otherwise(
            n_outlier_blocks + pmod(node_hash, n_inlier_blocks)
        )
        paired_blocks = sequence(
            lit(0),
            when(is_outlier, n_outlier_blocks + n_inlier_blocks).otherwise(
                n_outlier_blocks
            )
            - 1,
        )
        tiles = transform(
            paired_blocks,
            lambda other: greatest(block, other) * n_outlier_blocks
            + least(block, other),
        )
        unresolved = members.join(
            broadcast_if_small(block_counts.filter(n_outlier_blocks > 0), self.n_large),
            "cell",
        )
        edges = self._links(
            unresolved.select("cell", node, label, tiles.alias("tiles"))
        )
        edges, metrics = materialize_with_metrics(edges, n=count("*"))
        return edges if metrics["n"] else None

    def _linkable(self, members: DataFrame) -> DataFrame:
        """Return the members whose upper bound on Jaccard similarity within their group reaches the threshold.

        An intersection excludes the shingles unique to a member (`own`). Any other member adds to the union at least
        the group's minimum unique count, and at least the smallest set's size minus the largest possible intersection.
        """
        config, member_keys = self.rule, ["cell", "node"]

        @arrow_udf("array<bigint>")
        def compute_shingles(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [config.shingle_sets(chunk).to_arrow() for chunk in chunk_texts(texts)]
            )

        sets = materialize(
            members.join(self.texts, "node").select(
                *member_keys, compute_shingles("text").alias("set")
            )
        )
        by_shingle = sets.withColumn("set", explode("set")).groupBy("cell", "set")
        unique_shingles = by_shingle.agg(
            F.min("node").alias("node"), count("*").alias("n")
        ).filter(col("n") == 1)
        unique_counts = unique_shingles.groupBy(*member_keys).agg(
            count("*").alias("own")
        )
        stats = materialize(
            sets.select(*member_keys, F.size("set").alias("size"))
            .join(unique_counts, member_keys, "left")
            .fillna(0)
        )
        group_minimums = stats.groupBy("cell").agg(
            F.min("size").alias("least_size"), F.min("own").alias("least_own")
        )

        max_intersection = col("size") - col("own")
        threshold = config.fraction()
        min_union = col("size") + greatest(
            col("least_size") - max_intersection, "least_own"
        )
        candidates = stats.join(
            broadcast_if_small(group_minimums, self.n_large), "cell"
        ).filter(
            threshold.denominator * max_intersection >= threshold.numerator * min_union
        )
        return materialize(members.join(candidates, member_keys, "left_semi"))

    def _blocks(self, load: Column) -> Column:
        return ceil(F.sum(load) / self.block_texts)

    def _links(self, members: DataFrame) -> DataFrame:
        """Shuffle each member's text to its `tiles`, and return an edge for each label merged into a smaller one."""
        linker = BlockLinker(self.rule)

        def link_tile(tile: pa.Table) -> pa.Table:
            old_labels = tile["label"].to_numpy()
            new_labels = linker.merge(
                tile["text"].cast(pa.large_binary()).to_pylist(), old_labels
            )
            merged_labels, first_indices = np.unique(
                old_labels[old_labels != new_labels], return_index=True
            )
            return pa.table(
                {
                    "node": merged_labels,
                    "label": new_labels[old_labels != new_labels][first_indices],
                }
            )

        return (
            members.join(self.texts, "node")
            .select("cell", explode("tiles").alias("tile"), "label", "text")
            .repartition(shuffle_partitions(members.sparkSession), "cell", "tile")
            .groupBy("cell", "tile")
            .applyInArrow(link_tile, "node bigint, label bigint")
        )

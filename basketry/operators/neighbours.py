"""Exact k-nearest-neighbour search within groups of vectors, using matrix multiplication on bounded-size tiles."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    col,
    count,
    desc,
    explode,
    inline,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from basketry.operators.frames import top_k_per_group
from basketry.operators.joins import skew_join

BLOCK_ROWS = 2048


def nearest_by_cosine(
    vectors: DataFrame, k: int, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return the k nearest neighbours of each id within its group, by cosine similarity.

    Takes (`group`, `id`, `vector`) rows and returns (`id`, `neighbour`, `similarity`, `place`) rows.
    Large groups are hash-partitioned into blocks, and each task compares one pair of blocks. A task emits
    only the top candidates for each row, so the full set of pairs is never materialized.
    """

    def find_top_k_in_tile(tile: pd.DataFrame) -> pd.DataFrame:
        tile = tile.sort_values("id")
        ids = tile["id"].to_numpy()
        matrix = np.stack(tile["vector"])
        matrix = matrix / np.maximum(
            np.linalg.norm(matrix, axis=1, keepdims=True), np.finfo(float).tiny
        )
        is_query, is_candidate = (
            (tile["block"] == tile[side]).to_numpy() for side in ("asking", "offered")
        )
        similarity = np.clip(matrix[is_query] @ matrix[is_candidate].T, -1, 1)
        top_indices = np.argsort(-similarity, axis=1, kind="stable")[:, : k + 1]
        neighbours = pd.DataFrame(
            {
                "id": ids[is_query].repeat(top_indices.shape[1]),
                "neighbour": ids[is_candidate][top_indices].ravel(),
                "similarity": np.take_along_axis(
                    similarity, top_indices, axis=1
                ).ravel(),
            }
        )
        return neighbours[neighbours["id"] != neighbours["neighbour"]]

    block_counts = vectors.groupBy("group").agg(
        ceil(count("*") / block_rows).alias("blocks")
    )
    block = col("block")
    other_block = col("other")
    tiles = (
        struct(a.alias("asking"), b.alias("offered"))
        for a, b in ((block, other_block), (other_block, block))
    )
    candidates = (
        skew_join(vectors, block_counts, "group")
        .withColumn("block", pmod(xxhash64("id"), "blocks"))
        .withColumn("other", explode(sequence(lit(0), col("blocks") - 1)))
        .select("group", "id", "vector", block, inline(array_distinct(array(*tiles))))
        .groupBy("group", "asking", "offered")
        .applyInPandas(
            find_top_k_in_tile, "id bigint, neighbour bigint, similarity double"
        )
    )
    return top_k_per_group(candidates, ["id"], [desc("similarity"), "neighbour"], k)

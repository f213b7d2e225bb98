"""Test near-duplicate clusters against a brute-force pairwise comparison of full shingle sets."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from basketry.llm.bottom_k import BlockLinker, SimilarityConfig
from basketry.llm.components import connected_components
from basketry.llm.near_dedup import find_near_duplicates
from basketry.llm.queries import near_duplicate_groups
from basketry.operators.frames import create_local_dataframe
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    documents,
    apply_random_edits,
    generate_text,
    spaced_words,
    read_stored_rows,
)
from tests.support import sort_rows, collect_sorted
from tests.work import measured


def brute_force_clusters(rows: list[tuple], width: int, threshold: str) -> list[tuple]:
    shingle_sets = [
        {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, bool(words)))
        }
        for words in (spaced_words(text) for _, text in rows)
    ]
    clusters = [{idx} for idx in range(len(rows))]
    min_jaccard = Fraction(threshold)
    for i, j in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[i] & shingle_sets[j])
        if overlap and overlap >= min_jaccard * (
            len(shingle_sets[i]) + len(shingle_sets[j]) - overlap
        ):
            for idx in (merged := clusters[i] | clusters[j]):
                clusters[idx] = merged
    min_ids = [
        min({rows[idx][0] for idx in cluster} - {None}, default=None)
        for cluster in clusters
    ]
    return sort_rows(
        (row[0], len(shingles), min_id, row[0] == min_id)
        for row, shingles, min_id in zip(rows, shingle_sets, min_ids)
    )


def generate_near_duplicate_texts() -> list[str]:
    """Generate edited copies above and below the threshold, a chain of overlapping texts, and boilerplate-heavy texts."""
    original = generate_text(1, 300)
    boilerplate = generate_text(2, 150)
    long_text = generate_text(3, 700).split()
    texts = [apply_random_edits(original, seed % 9, seed) for seed in range(90)] + [
        original.upper(),
        original.replace(" ", "\n"),
    ]
    texts += [" ".join(long_text[start : start + 200]) for start in range(0, 500, 14)]
    texts += [
        f"{boilerplate} {generate_text(100 + seed, 5 + seed)}" for seed in range(60)
    ]
    texts += ["two words", "Two\twords", "two words more", "la " * 50, "la " * 9]
    random.Random(0).shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("width", "threshold", "block_texts"), [(3, "0.85", 8), (5, "0.8", 1024)]
)
def test_adversarial_and_edge_case_texts_match_brute_force(
    spark, width, threshold, block_texts
):
    edge_case_duplicates = [
        (None, generate_text(1, 300)),
        (950, apply_random_edits(generate_text(905, 60_000), 9, 0)),
    ]
    rows = [
        *enumerate(generate_near_duplicate_texts()),
        *EDGE_CASE_DOCUMENTS,
        *edge_case_duplicates,
    ]
    result_df = find_near_duplicates(
        documents(spark, rows), SimilarityConfig(width, float(threshold)), block_texts
    )
    assert collect_sorted(result_df.drop("row_key")) == brute_force_clusters(
        rows, width, threshold
    )


def test_near_duplicate_groups_match_brute_force(spark, medium_dir):
    rows = read_stored_rows(medium_dir, "documents", "doc_id", "text")
    assert collect_sorted(
        near_duplicate_groups(spark, medium_dir)
    ) == brute_force_clusters(rows, 3, "0.85")


def test_links_pairs_at_threshold_but_not_below(spark):
    sizes = [(17, 20), (16, 19), (170, 200), (169, 200), (1700, 2000), (1699, 2000)]
    texts = [
        " ".join(f"p{pair_idx}w{n}" for n in range(size))
        for pair_idx, pair in enumerate(sizes)
        for size in pair
    ]
    result_df = find_near_duplicates(
        documents(spark, list(enumerate(texts))), SimilarityConfig(1, 0.85)
    )
    assert collect_sorted(
        result_df.filter("NOT kept").select("doc_id", "component_id")
    ) == [(1, 0), (5, 4), (9, 8)]


def test_shuffle_scales_linearly_with_large_cluster_and_shared_boilerplate(spark):
    def count_shuffled_rows(size: int) -> int:
        near_duplicates = [f"{generate_text(1, 40)} edit{n}" for n in range(size)]
        boilerplate_texts = [
            f"{generate_text(2, 18)} one{n} two{n} three{n}" for n in range(size)
        ]
        with measured(spark) as metrics:
            result_df = find_near_duplicates(
                documents(spark, list(enumerate(near_duplicates + boilerplate_texts))),
                block_texts=8,
            )
        assert collect_sorted(result_df.filter("kept").select("doc_id")) == [
            (0,),
            *zip(range(size, 2 * size)),
        ]
        return metrics.rows_shuffled

    assert count_shuffled_rows(1200) < 4.2 * count_shuffled_rows(300)


def test_empty_input_returns_no_clusters(spark):
    assert find_near_duplicates(documents(spark, [])).isEmpty()


def test_block_linker_merges_clusters_connected_by_one_edge():
    texts = [
        generate_text(1, 50),
        generate_text(2, 50),
        generate_text(2, 51),
        generate_text(3, 50),
    ]
    labels = BlockLinker(SimilarityConfig()).merge(
        [text.encode() for text in texts], np.array([7, 7, 4, 9])
    )
    assert labels.tolist() == [4, 4, 4, 9]


@pytest.mark.parametrize(
    "parameters", [{"width": 0}, {"threshold": 0}, {"threshold": 1.1}, {"k": 8}]
)
def test_rejects_invalid_similarity_config(parameters):
    with pytest.raises(ValueError):
        SimilarityConfig(**parameters)


def test_connected_components_on_chain_and_star_graphs(spark):
    chain = random.Random(0).sample(range(60), 60)
    edges = [*zip(chain, chain[1:]), *((5000, leaf) for leaf in range(100, 2000))]
    labels = connected_components(
        create_local_dataframe(spark, edges, "one bigint, other bigint")
    )
    assert collect_sorted(labels) == [
        (node, 0 if node < 100 else 100)
        for node in (*range(60), *range(100, 2000), 5000)
    ]

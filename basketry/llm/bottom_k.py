"""Bottom-k sketches of shingle sets: per-task logic for sketching texts and clustering near-duplicates in a block."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa

from basketry.llm.words import (
    WHITESPACE_TABLE,
    PerText,
    TokenizedTexts,
    counts_to_offsets,
    mix64,
    concat_ranges,
)

SKETCH_SCHEMA = "n_shingles bigint, set_digest binary, sketch array<bigint>"
MISSING_SENTINEL = np.iinfo(np.int32).max // 2


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts match if their sets of `width`-word shingles have a Jaccard similarity of at least `threshold`.

    A sketch holds a set's `k` smallest hashes. Sketches only prefilter candidate pairs, with a false negative
    probability below `miss_rate`. Shingles are compared by their 64-bit hashes.
    """

    width: int = 5
    threshold: float = 0.8
    k: int = 128
    miss_rate: float = 1e-9

    def __post_init__(self):
        if (
            self.width < 1
            or self.k < 1
            or not 0 < self.threshold <= 1
            or not 0 < self.miss_rate < 1
        ):
            raise ValueError(f"parameters out of range: {self}")
        if self.tolerance() >= self.k:
            raise ValueError(
                f"sketches of {self.k} values are too short for this threshold and miss rate"
            )

    def fraction(self) -> Fraction:
        """Return the threshold as an exact ratio, so that a pair exactly at the threshold matches."""
        return Fraction(self.threshold).limit_denominator(10**6)

    def tolerance(self) -> int:
        """Return the number of unshared values allowed in a matching pair's union sketch, from the binomial tail."""
        tail_prob, p_shared = 0.0, self.fraction()
        for n_unshared in range(self.k, 0, -1):
            tail_prob += float(
                math.comb(self.k, n_unshared)
                * (1 - p_shared) ** n_unshared
                * p_shared ** (self.k - n_unshared)
            )
            if tail_prob >= self.miss_rate:
                return n_unshared
        return 0

    def shingle_sets(self, texts: Sequence[bytes]) -> PerText:
        return TokenizedTexts(texts, WHITESPACE_TABLE).shingles(self.width).tally()[0]

    def sketch(self, texts: Sequence[bytes]) -> pa.StructArray:
        """Return each text's distinct shingle count, a 128-bit digest of its shingle set, and its bottom-k sketch."""
        sets = self.shingle_sets(texts)
        sums = np.stack(
            [
                sets.reduce(np.add),
                PerText(mix64(sets.values), sets.bounds).reduce(np.add),
            ],
            axis=1,
        )
        digests = pa.array([pair.tobytes() for pair in sums], pa.binary())
        sketches = sets.first(np.minimum(sets.counts, self.k)).to_arrow()
        return pa.StructArray.from_arrays(
            [sets.counts, digests, sketches], ["n_shingles", "set_digest", "sketch"]
        )


class BlockLinker:
    """Merges the clusters of matching texts within a block of bounded size."""

    def __init__(self, config: SimilarityConfig):
        self.rule = config
        self.tolerance = config.tolerance()
        self.numerator, self.denominator = config.fraction().as_integer_ratio()

    def merge(self, texts: Sequence[bytes], labels: np.ndarray) -> np.ndarray:
        """Return the smallest label in each text's connected component.

        Every text must contain at least one word. Texts already in the same cluster are not compared.
        """
        sets = self.rule.shingle_sets(texts)
        labels = labels.copy()
        sizes = sets.counts
        starts = sets.bounds[:-1]
        columns = np.arange(self.rule.k)
        distinct_hashes, shingle_ids = np.unique(sets.values, return_inverse=True)
        bottom_k_ids = shingle_ids.take(starts[:, None] + columns, mode="clip")
        sketches = np.where(
            columns < sizes[:, None], bottom_k_ids, len(distinct_hashes)
        )
        rank_in_text = np.full(len(distinct_hashes) + 1, MISSING_SENTINEL, np.int32)

        for text_idx, size in enumerate(sizes[:-1]):
            is_candidate = (labels != labels[text_idx]) & self._reaches(
                np.minimum(sizes, size), np.maximum(sizes, size)
            )
            candidates = np.flatnonzero(is_candidate[text_idx:]) + text_idx
            if not len(candidates):
                continue
            text_shingles = shingle_ids[starts[text_idx] : starts[text_idx] + size]
            rank_in_text[text_shingles] = np.arange(size)
            candidates = candidates[
                self._plausible(
                    rank_in_text[sketches[candidates]], size, sizes[candidates]
                )
            ]
            is_shared = (
                rank_in_text[
                    shingle_ids[concat_ranges(starts[candidates], sizes[candidates])]
                ]
                != MISSING_SENTINEL
            )
            n_shared = PerText(is_shared, counts_to_offsets(sizes[candidates])).reduce(
                np.add
            )
            rank_in_text[text_shingles] = MISSING_SENTINEL
            if len(
                matches := candidates[
                    self._reaches(n_shared, size + sizes[candidates] - n_shared)
                ]
            ):
                labels_to_merge = labels[np.append(matches, text_idx)]
                labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
        return labels

    def _reaches(self, intersection: np.ndarray, union: np.ndarray) -> np.ndarray:
        return self.denominator * intersection >= self.numerator * union

    def _plausible(
        self, ranks: np.ndarray, size: int, candidate_sizes: np.ndarray
    ) -> np.ndarray:
        """Return the indices of the candidates that pass the union-sketch similarity estimate.

        `ranks` holds the rank of each candidate sketch value within the current text. The k smallest values of
        two combined sketches are a uniform sample of the union of their sets, and the fraction present in both
        estimates the Jaccard similarity.
        """
        k = self.rule.k
        is_shared = ranks < k
        overlap = is_shared.sum(axis=1)
        min_overlap = (
            np.minimum(k, min(size, k) + np.minimum(candidate_sizes, k) - overlap)
            - self.tolerance
        )
        candidates = np.flatnonzero(overlap >= min_overlap)
        is_shared = is_shared[candidates]
        rank_in_union = (
            ranks[candidates] + np.arange(k) - (is_shared.cumsum(axis=1) - 1)
        )
        return candidates[
            (is_shared & (rank_in_union < k)).sum(axis=1) >= min_overlap[candidates]
        ]

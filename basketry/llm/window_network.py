"""A small neural network that predicts a masked token from its left and right context.

The context embeddings feed one tanh layer. The output is a class-factored softmax (class, then token within the
class), which keeps probabilities exact at about twice the square root of a full softmax's cost. The last
token is the root of a hierarchical softmax tree over the remaining words, each with its own embedding.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from basketry.llm.matrices import (
    aligned_zeros,
    put_rows,
    scale_rows,
    tiles,
    gather_windows,
)
from basketry.llm.word_tree import LeafBatch
from basketry.llm.words import PerText, counts_to_offsets

INIT_SCALE = 0.1
# Matrix multiplication is fastest on tiles of about this many values, which fit in the CPU cache.
VALUES_PER_CHUNK = 28_672
MAX_SAFE_SUM = 1e25


@dataclass(frozen=True)
class Architecture:
    """Network hyperparameters. `reach` is the number of context tokens on each side.

    Tokens are the most frequent words plus the root of the tree of all other words, so `n_tokens` limits the weights
    every task holds, not the vocabulary. In the tree, each word with at least `min_count` occurrences has its own leaf.
    """

    n_tokens: int = 8192
    n_classes: int = 64
    reach: int = 2
    embedding_size: int = 16
    hidden_size: int = 32
    batch_tokens: int = 8192
    min_count: int = 3

    def __post_init__(self):
        if self.embedding_size > self.hidden_size:
            raise ValueError(
                "the tree reads one hidden unit per embedding value, so there must be as many"
            )


class _GroupedSoftmax:
    """Softmax over a separate range of output units for each consecutive group of examples.

    Each entry of `parts` is (first unit, number of units, number of examples). `scores` holds the log-probabilities
    of the `targets`. All groups share one buffer of exponentiated logits, so most steps are vectorized across groups.
    """

    def __init__(
        self,
        weights: np.ndarray,
        hidden: np.ndarray,
        parts: list[tuple[int, int, int]],
        targets: np.ndarray,
    ):
        first_units, widths, sizes = np.array(parts).T
        offsets = counts_to_offsets(np.repeat(widths, sizes))
        self.weights = weights
        self.hidden = hidden
        self.chosen = offsets[:-1] + targets - np.repeat(first_units, sizes)
        self.odds = np.empty(offsets[-1], weights.dtype)
        self.totals = np.empty(len(hidden), weights.dtype)
        self.tiles, start, offset = [], 0, 0
        for first_unit, width, size in parts:
            group_buffer = self.odds[offset : offset + size * width].reshape(
                size, width
            )
            for tile in tiles(size, math.ceil(VALUES_PER_CHUNK / width)):
                examples = slice(start + tile.start, start + tile.stop)
                self.tiles.append(
                    (
                        slice(first_unit, first_unit + width),
                        examples,
                        group_buffer[tile],
                    )
                )
            start = start + size
            offset = offset + size * width
        # Subtracting each example's max logit costs two passes, so only do it when close to overflow or underflow.
        with np.errstate(over="ignore", invalid="ignore"):
            target_logits = self._exponentiate(shifted=False)
        if not 1 / MAX_SAFE_SUM < self.totals.min() <= self.totals.max() < MAX_SAFE_SUM:
            target_logits = self._exponentiate(shifted=True)
        self.scores = target_logits - np.log(self.totals)

    def _exponentiate(self, shifted: bool) -> np.ndarray:
        """Fill `odds` with the exponentiated logits and `totals` with their sums, and return the target logits."""
        for units, examples, logits in self.tiles:
            # A contiguous matrix multiplies faster, which is worth the copy unless there are few examples.
            weights_t = self.weights[units].T
            self.hidden[examples].dot(
                weights_t.copy() if len(logits) > 2 * len(weights_t) else weights_t,
                logits,
            )
            if shifted:
                logits -= logits.max(axis=1, keepdims=True)
        target_logits = self.odds[self.chosen]
        ones = np.ones(len(self.weights), self.weights.dtype)
        np.exp(self.odds, out=self.odds)
        for units, examples, exp_logits in self.tiles:
            exp_logits.dot(ones[units], self.totals[examples])
        return target_logits

    def backward(self, d_weights: np.ndarray) -> np.ndarray:
        """Add the negative log-likelihood gradient to `d_weights`, and return the gradient for the hidden units."""
        self.odds[self.chosen] -= self.totals
        inv_totals = 1 / self.totals
        inputs = scale_rows(inv_totals, self.hidden)
        d_hidden = np.empty_like(self.hidden)
        for units, examples, errors in self.tiles:
            d_unit_weights = d_weights[units]
            d_unit_weights += errors.T.dot(inputs[examples])
            errors.dot(self.weights[units], d_hidden[examples])
        return scale_rows(inv_totals, d_hidden, out=inputs)


class WindowNetwork:
    """Network layout for the given token counts. The weights are a single flat array owned by the caller."""

    def __init__(self, counts: np.ndarray, shape: Architecture):
        self.counts = counts
        self.shape = shape
        self.border = len(counts)
        # Bin tokens by cumulative square-root frequency, so that frequent tokens fall into small classes.
        cum_mass = np.cumsum(np.sqrt(counts))
        _, classes = np.unique(
            (cum_mass - cum_mass[0]) * shape.n_classes // cum_mass[-1],
            return_inverse=True,
        )
        self.class_bounds = counts_to_offsets(np.bincount(classes))
        self.class_of = np.append(classes, classes[-1] + 1).astype(np.uint16)
        self.sides = [
            position
            for position in range(2 * shape.reach + 1)
            if position != shape.reach
        ]
        self.layer_shapes = [
            (len(counts) + 1, shape.embedding_size),
            (len(self.sides) * shape.embedding_size, shape.hidden_size),
            (len(self.class_bounds) - 1, shape.hidden_size),
            (len(counts), shape.hidden_size),
        ]
        self.stretches = [
            slice(*span)
            for span in pairwise(
                counts_to_offsets([*map(math.prod, self.layer_shapes)]).tolist()
            )
        ]

    def layers(self, weights: np.ndarray) -> list[np.ndarray]:
        """Return views of the embedding, hidden, class and token weights. The last hidden unit is a constant 1 (bias)."""
        return [
            weights[span].reshape(shape)
            for span, shape in zip(self.stretches, self.layer_shapes, strict=True)
        ]

    def initial_weights(self, seed: int) -> np.ndarray:
        """Return initial weights that predict the unigram distribution."""
        weights = np.zeros(sum(map(math.prod, self.layer_shapes)), np.float32)
        rng = np.random.default_rng(seed)
        embeddings, hidden_weights, class_weights, token_weights = self.layers(weights)
        embeddings[:] = rng.normal(0, INIT_SCALE, embeddings.shape)
        hidden_weights[:] = rng.normal(
            0, len(hidden_weights) ** -0.5, hidden_weights.shape
        )
        class_weights[:, -1] = np.log(
            PerText(self.counts, self.class_bounds).reduce(np.add)
        )
        token_weights[:, -1] = np.log(self.counts)
        return weights

    def batches(self, tokens: PerText, batch_size: int = 0) -> Iterator[np.ndarray]:
        """Yield batches of texts separated by padding. Batches overlap so that each token is predicted exactly once."""
        radius = self.shape.reach
        batch_size = batch_size or self.shape.batch_tokens
        stream = np.append(
            np.full(radius, self.border), tokens.padded(radius, self.border).values
        )
        for start in range(0, len(stream) - 2 * radius, batch_size):
            yield stream[start : start + batch_size + 2 * radius]

    def log_probabilities(
        self,
        weights: np.ndarray,
        batch: np.ndarray,
        gradient: np.ndarray | None = None,
        leaves: LeafBatch | None = None,
    ) -> np.ndarray:
        """Return each token's log-probability given its context.

        If `gradient` is given, the gradient of the negative log-likelihood is added to it.
        """
        embeddings, hidden_weights, *output_weights = self.layers(weights)
        radius = self.shape.reach
        n_positions = len(batch) - 2 * self.shape.reach
        embedded = embeddings.take(batch, axis=0)
        by_token = np.argsort(
            batch.astype(np.min_scalar_type(self.border)), kind="stable"
        )
        in_tree = slice(
            *np.searchsorted(batch[by_token], [self.border - 1, self.border])
        )
        if leaves:
            by_token[in_tree] = leaves.in_tree_order(by_token[in_tree])
            leaves.embed(embedded, by_token[in_tree])
        order = by_token[: in_tree.stop] - radius
        order = order[(order >= 0) & (order < n_positions)]
        if not len(order):
            return np.zeros(0)

        context = gather_windows(
            embedded, np.stack([order, order + radius + 1], axis=1).ravel(), radius
        ).reshape(len(order), -1)
        hidden = np.empty((len(order), hidden_weights.shape[1]), weights.dtype)
        example_tiles = tiles(
            len(order), math.ceil(VALUES_PER_CHUNK / max(hidden_weights.shape))
        )
        for tile in example_tiles:
            context[tile].dot(hidden_weights, hidden[tile])
        np.tanh(hidden, out=hidden)
        hidden[:, -1] = 1

        targets = batch[order + radius]
        class_softmax, token_softmax = self._softmaxes(*output_weights, hidden, targets)
        scores = class_softmax.scores + token_softmax.scores
        tree_rows = slice(np.searchsorted(targets, self.border - 1), None)
        if gradient is not None:
            d_embeddings, d_hidden_weights, d_class_weights, d_token_weights = (
                self.layers(gradient)
            )
            d_hidden = token_softmax.backward(d_token_weights)
            d_hidden += class_softmax.backward(d_class_weights)
        if leaves:
            d_tree_hidden = None if gradient is None else d_hidden[tree_rows]
            scores[tree_rows] += leaves.log_probabilities(
                order[tree_rows] + radius, hidden[tree_rows], d_tree_hidden
            )

        if gradient is not None:
            d_preactivation = np.zeros((n_positions, hidden.shape[1]), weights.dtype)
            d_hidden *= np.subtract(1, np.square(hidden, out=hidden), out=hidden)
            put_rows(d_preactivation, order, d_hidden)
            for tile in example_tiles:
                d_hidden_weights += context[tile].T.dot(d_hidden[tile])
            d_embedded = self._embedding_gradients(d_preactivation, hidden_weights)
            tokens = batch
            if leaves:
                leaves.learn_embeddings(d_embedded, by_token[in_tree])
                non_leaf_positions = np.flatnonzero(leaves.rows == 0)
                d_embedded = d_embedded.take(non_leaf_positions, axis=0)
                tokens = batch[non_leaf_positions]
            flat_indices = np.add.outer(
                tokens * d_embedded.shape[1], np.arange(d_embedded.shape[1])
            )
            np.add.at(
                d_embeddings.reshape(-1), flat_indices.ravel(), d_embedded.ravel()
            )
        scores_by_position = np.zeros(n_positions)
        scores_by_position[order] = scores
        return scores_by_position[batch[radius : radius + n_positions] != self.border]

    def _softmaxes(
        self,
        class_weights: np.ndarray,
        token_weights: np.ndarray,
        hidden: np.ndarray,
        targets: np.ndarray,
    ) -> Iterator[_GroupedSoftmax]:
        """Yield the softmax over classes, then the softmax over tokens within each class. `targets` must be sorted."""
        yield _GroupedSoftmax(
            class_weights,
            hidden,
            [(0, len(class_weights), len(targets))],
            self.class_of[targets],
        )
        offsets = self.class_bounds
        parts = np.stack(
            [
                offsets[:-1],
                np.diff(offsets),
                np.diff(np.searchsorted(targets, offsets)),
            ],
            axis=1,
        )
        yield _GroupedSoftmax(token_weights, hidden, parts.tolist(), targets)

    def _embedding_gradients(
        self, d_preactivation: np.ndarray, hidden_weights: np.ndarray
    ) -> np.ndarray:
        """Return the embedding gradient at each position of a batch."""
        embedding_size = self.shape.embedding_size
        d_embedded = np.zeros(
            (len(d_preactivation) + 2 * self.shape.reach, embedding_size),
            d_preactivation.dtype,
        )
        blocks = np.ascontiguousarray(
            hidden_weights.reshape(len(self.sides), embedding_size, -1).transpose(
                0, 2, 1
            )
        )
        for tile in tiles(
            len(d_preactivation), math.ceil(VALUES_PER_CHUNK / d_preactivation.shape[1])
        ):
            for offset, d_context in zip(
                self.sides, d_preactivation[tile] @ blocks, strict=True
            ):
                d_embedded[offset + tile.start : offset + tile.stop] += d_context
        return d_embedded


class Adagrad:
    """Adagrad optimizer over a copy of the weights. Each `step` applies the accumulated `gradient` and resets it."""

    def __init__(self, weights: np.ndarray, learning_rate: float):
        self.weights, self.gradient, sum_squares = (
            aligned_zeros(weights.shape, weights.dtype) for _ in range(3)
        )
        self.weights[:], sum_squares[:], self.learning_rate = weights, 1, learning_rate
        self._tiles = [
            (self.weights[tile], self.gradient[tile], sum_squares[tile])
            for tile in tiles(len(weights), VALUES_PER_CHUNK)
        ]

    def step(self) -> None:
        for weights, gradient, sum_squares in self._tiles:
            sum_squares += gradient * gradient
            gradient /= np.sqrt(sum_squares)
            gradient *= self.learning_rate
            weights -= gradient
            gradient.fill(0)

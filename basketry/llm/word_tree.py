"""Hierarchical softmax over all but the most frequent words: the part of the model that grows with the corpus.

Node 1 is the root, and node k has children 2k and 2k + 1. An internal node's weights choose between its children
given the context, and a leaf's weights are its embedding. Each task loads only the paths to its own words.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

from basketry.llm.matrices import aligned_zeros, put_rows, weighted_run_sums, scale_rows
from basketry.llm.words import TokenizedTexts, mix64

INIT_RANGE = 0.2
UNSEEN_COUNT = 0.5
# Weights are serialized and deserialized in chunks, so that a task never holds a second full copy.
NODES_PER_CHUNK = 1 << 16
# Apart from the weights, the per-node state that a training step accesses is stored contiguously for memory locality.
NODE_STATE_DTYPE = np.dtype(
    [("parent", "i4"), ("prior", "f4"), ("squares", "f4"), ("uses", "f4")]
)


def spelling_codes(
    words: TokenizedTexts, positions: np.ndarray | slice = slice(None)
) -> np.ndarray:
    """Pack each word's first byte and last two bytes into an integer, the fallback key for words too rare to learn."""
    data = np.frombuffer(words.folded, np.uint8)
    starts = words.starts[positions]
    ends = starts + words.lengths[positions]
    return (
        data[starts].astype(np.int64) << 16
        | data[ends - 2].astype(np.int64) << 8
        | data[ends - 1]
    )


def with_ancestors(leaves: np.ndarray) -> np.ndarray:
    """Return the distinct nodes on the paths from the given leaves to the root."""

    def deduplicate(sorted_nodes: np.ndarray) -> np.ndarray:
        return sorted_nodes[np.diff(sorted_nodes, prepend=0) > 0]

    levels = [deduplicate(np.sort(leaves))]
    while len(levels[-1]):
        levels.append(deduplicate(levels[-1] >> 1))
    return deduplicate(np.sort(np.concatenate(levels)))


def serialize_weights(
    weights: np.ndarray, is_valid: np.ndarray | None = None
) -> pa.Array:
    """Serialize each row of weights to float16 bytes, or to null where `is_valid` is false."""
    validity = (
        None
        if is_valid is None
        else pa.py_buffer(np.packbits(is_valid, bitorder="little"))
    )
    data = pa.py_buffer(weights.astype("<f2").tobytes())
    return pa.Array.from_buffers(
        pa.binary(2 * weights.shape[1]), len(weights), [validity, data]
    ).cast(pa.binary())


def deserialize_weights(weights: pa.ChunkedArray, width: int) -> np.ndarray:
    """Deserialize the non-null rows of weights into a float16 matrix."""
    rows = weights.drop_null().combine_chunks().cast(pa.binary(2 * width))
    values = np.frombuffer(
        rows.buffers()[1] or b"", "<f2", len(rows) * width, 2 * width * rows.offset
    )
    return values.reshape(-1, width)


class Subtree:
    """An in-memory subset of a model's `words` and `nodes` tables. Row 0 of the node arrays is a "no node" sentinel."""

    def __init__(self, words: pa.Table, nodes: pa.Table, width: int, total: int):
        priors = nodes.select(["node", "prior"]).sort_by("node")
        self.nodes = np.append(0, priors["node"].to_numpy())
        self._states = np.zeros(len(self.nodes), NODE_STATE_DTYPE)
        self.parents, self.priors, self.squares, self.uses = (
            self._states[name] for name in NODE_STATE_DTYPE.names
        )
        self.parents[:], self.squares[:] = (
            np.searchsorted(self.nodes, self.nodes >> 1),
            1,
        )
        self.priors[1:] = priors["prior"].fill_null(0).to_numpy()
        # All leaves are on the last two levels.
        self.depth = max(int(self.nodes[-1]).bit_length() - 1, 1)
        self.last_level = np.searchsorted(self.nodes, 1 << self.depth)

        self.words = pd.Index(words["word"].to_numpy(), copy=True)
        self.counts = np.append(words["n"].to_numpy(), UNSEEN_COUNT)
        self.leaves = np.append(
            np.searchsorted(self.nodes, words["leaf"].fill_null(0).to_numpy()), 0
        )
        self.leaf_counts = np.ones(len(self.nodes))
        self.leaf_counts[self.leaves] = self.counts
        self.leaf_counts[0] = max(total, UNSEEN_COUNT)

        self.weights = aligned_zeros((len(self.nodes), width), np.float32)
        is_trained = np.zeros(len(self.nodes), bool)
        for start in range(0, len(nodes), NODES_PER_CHUNK):
            chunk = (
                nodes.select(["node", "weights"])
                .slice(start, NODES_PER_CHUNK)
                .drop_null()
            )
            rows = np.searchsorted(self.nodes, chunk["node"].to_numpy())
            self.weights[rows], is_trained[rows] = (
                deserialize_weights(chunk["weights"], width),
                True,
            )
        self._untrained = self.leaves[(self.leaves > 0) & ~is_trained[self.leaves]]

    def draw_untrained(self, seed: int) -> None:
        """Initialize each untrained leaf with a pseudorandom embedding that is identical across tasks."""
        rng_state = mix64(self.nodes[self._untrained].view(np.uint64)) + np.uint64(seed)
        embeddings = np.empty((self.weights.shape[1], len(rng_state)), np.float32)
        for column in embeddings:
            rng_state = mix64(rng_state)
            column[:] = INIT_RANGE * rng_state.view(np.int64) / 2.0**63
        self.weights[self._untrained] = embeddings.T

    def used(self) -> Iterator[pa.Table]:
        """Yield the nodes updated during training in chunks, with each node's usage count in `n`."""
        updated_rows = np.flatnonzero(self.uses[1:]) + 1
        for start in range(0, len(updated_rows), NODES_PER_CHUNK):
            rows = updated_rows[start : start + NODES_PER_CHUNK]
            columns = [
                self.nodes[rows],
                self.priors[rows],
                serialize_weights(self.weights[rows]),
                self.uses[rows],
            ]
            yield pa.table(columns, ["node", "prior", "weights", "n"])

    def locate(
        self, words: TokenizedTexts, positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the leaf of the word at each position, and the word's log-probability within that leaf.

        A word without its own leaf falls back to the leaf of its spelling code.
        """
        word_indices = self.words.get_indexer(words.hashes.view(np.int64)[positions])
        leaves = self.leaves[word_indices]
        log_probs = np.zeros(len(positions))
        rare = np.flatnonzero(leaves == 0)
        leaves[rare] = self.leaves[
            self.words.get_indexer(spelling_codes(words, positions[rare]))
        ]
        log_probs[rare] = np.log(
            self.counts[word_indices[rare]] / self.leaf_counts[leaves[rare]]
        )
        return leaves, log_probs

    def ways(self, leaves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the leaves' ancestors (one row per level) and the sign of each branch taken (one row per leaf)."""
        on_last_level = leaves >= self.last_level
        ancestors = np.empty((self.depth, len(leaves)), np.intp)
        current = np.where(on_last_level, self.parents[leaves], leaves)
        ancestors[0] = current * on_last_level
        for level in ancestors[1:]:
            level[:], current = self.parents[current], level
        path_codes = (
            (self.nodes[leaves] << ~on_last_level).astype("<i8")[:, None].view(np.uint8)
        )
        signs = (
            2
            * np.unpackbits(
                path_codes, axis=1, count=self.depth, bitorder="little"
            ).view(np.int8)
            - 1
        )
        signs[:, 0] *= on_last_level
        signs[leaves == 0] = 0
        return ancestors, signs

    def descend(
        self,
        rows: np.ndarray,
        errors: np.ndarray,
        inputs: np.ndarray,
        learning_rate: float,
    ) -> None:
        """Apply one Adagrad step. The gradient of `rows[level, example]` is `errors[level, example] * inputs[example]`.

        All occurrences of a node in `rows` must be contiguous.
        """
        updated_rows, usage_counts, gradient = weighted_run_sums(rows, errors, inputs)
        states = self._states.take(updated_rows)
        states["uses"] += usage_counts
        states["squares"] += (
            np.einsum("rw,rw->r", gradient, gradient) / gradient.shape[1]
        )
        self._states.put(updated_rows, states)
        new_weights = scale_rows(-learning_rate / np.sqrt(states["squares"]), gradient)
        new_weights += self.weights.take(
            updated_rows, axis=0, out=gradient, mode="clip"
        )
        put_rows(self.weights, updated_rows, new_weights)


@dataclass(frozen=True)
class LeafBatch:
    """The leaf row at each batch position, or 0 if none. A nonzero `learning_rate` trains the subtree on the batch."""

    branches: Subtree
    rows: np.ndarray
    learning_rate: float = 0.0

    def in_tree_order(self, positions: np.ndarray) -> np.ndarray:
        """Sort positions by leaf from left to right, so that the positions under any node are contiguous."""
        rows, tree = self.rows[positions], self.branches
        return positions[
            np.argsort(rows + len(tree.nodes) * ((rows > 0) & (rows < tree.last_level)))
        ]

    def embed(self, embedded: np.ndarray, positions: np.ndarray) -> None:
        positions = positions[self.rows[positions] > 0]
        put_rows(
            embedded,
            positions,
            self.branches.weights.take(self.rows[positions], axis=0),
        )

    def learn_embeddings(self, d_embedded: np.ndarray, positions: np.ndarray) -> None:
        """Apply a gradient step to the leaf embeddings at `positions`, which must be sorted by `in_tree_order`."""
        positions = positions[self.rows[positions] > 0]
        errors = np.ones(len(positions), d_embedded.dtype)
        self.branches.descend(
            self.rows[positions],
            errors,
            d_embedded.take(positions, axis=0),
            self.learning_rate,
        )

    def log_probabilities(
        self, positions: np.ndarray, hidden: np.ndarray, d_hidden: np.ndarray | None
    ) -> np.ndarray:
        """Return the log-probability of the path to each position's leaf. `positions` must be sorted by `in_tree_order`.

        If `d_hidden` is given, the negative log-likelihood gradient is added to it and the path's nodes are updated.
        """
        tree = self.branches
        width = self.branches.weights.shape[1]
        (ancestors, signs), inputs = tree.ways(
            self.rows[positions]
        ), np.ascontiguousarray(hidden[:, -width:])
        rows = ancestors.T.copy()
        signs = signs.astype(np.float32)
        weights = tree.weights.take(rows, axis=0)
        logits = signs * ((weights @ inputs[:, :, None])[..., 0] + tree.priors[rows])
        branch_log_probs = (
            np.minimum(logits, 0) - np.log(1 + np.exp(-np.abs(logits)))
        ) * np.abs(signs)
        if d_hidden is not None:
            errors = signs * (np.exp(branch_log_probs) - 1)
            d_hidden[:, -width:] += (errors[:, None] @ weights)[:, 0]
            tree.descend(ancestors, errors.T, inputs, self.learning_rate)
        return np.einsum("el->e", branch_log_probs)

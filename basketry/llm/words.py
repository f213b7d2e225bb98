"""Tokenize batches of texts into words and word n-grams, represented as 64-bit hashes in NumPy arrays."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 19
SPACE = ord(" ")
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def _make_translation_table(separators: bytes) -> bytes:
    return bytes(SPACE if byte in separators else byte for byte in range(256)).lower()


# Byte translation tables that map separators to a space. The word-level tables also lowercase A-Z.
WHITESPACE_TABLE = _make_translation_table(b" \t\n\v\f\r")
ALPHANUMERIC_TABLE = _make_translation_table(
    bytes(byte for byte in range(128) if not chr(byte).isalnum())
)
LINE_TABLE = bytes.maketrans(b" \n", b"\n ")


def chunk_texts(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[list[bytes]]:
    """Yield one or more chunks of whole UTF-8 texts, each about `chunk_bytes` in size. Nulls become empty texts."""
    encoded = texts.cast(pa.large_binary())
    ends = np.cumsum(pc.binary_length(encoded).fill_null(0).to_numpy() + 1)
    splits = np.flatnonzero(np.diff(ends // chunk_bytes)) + 1
    for start, stop in pairwise([0, *splits.tolist(), len(texts)]):
        yield [text or b"" for text in encoded[start:stop].to_pylist()]


def counts_to_offsets(counts: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + count)` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of unsigned 64-bit values."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def _hash_spans(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash spans in eight-byte blocks. `data` must have at least seven bytes of padding after the last span."""
    blocks = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    hashes = mix64(
        blocks[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.view(np.uint64)
    long_spans = np.flatnonzero(lengths > 8)
    n_tail_blocks = (lengths[long_spans] - 1) // 8
    span = np.repeat(long_spans, n_tail_blocks)
    offset = 8 * concat_ranges(np.ones_like(long_spans), n_tail_blocks)
    tail = (
        blocks[starts[span] + offset]
        & LOW_BYTE_MASKS[np.minimum(lengths[span] - offset, 8)]
    )
    hashes[long_spans] += PerText(
        mix64(mix64(tail) + offset.view(np.uint64)), counts_to_offsets(n_tail_blocks)
    ).reduce(np.add)
    return mix64(hashes)


@dataclass(frozen=True)
class PerText:
    """A ragged array with one list of values per text. The values of text i are `values[bounds[i]:bounds[i + 1]]`."""

    values: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return self.bounds[1:] - self.bounds[:-1]

    def to_arrow(self) -> pa.ListArray:
        """Convert to one Arrow list per text, reinterpreting the hashes as signed integers for Spark."""
        return pa.ListArray.from_arrays(
            self.bounds.astype(np.int32), self.values.view(np.int64)
        )

    def reduce(self, ufunc: np.ufunc) -> np.ndarray:
        """Aggregate each text's values with `ufunc`, returning 0 for a text without values."""
        non_empty = self.counts > 0
        reduced = ufunc.reduceat(self.values, self.bounds[:-1][non_empty])
        result = np.zeros(len(non_empty), reduced.dtype)
        result[non_empty] = reduced
        return result

    def first(self, counts: np.ndarray) -> "PerText":
        """Return the first `counts[i]` values of each text i."""
        return PerText(
            self.values[concat_ranges(self.bounds[:-1], counts)],
            counts_to_offsets(counts),
        )

    def padded(self, pad_width: int, fill_value: int) -> "PerText":
        """Append `pad_width` copies of `fill_value` to each text's values."""
        offsets = counts_to_offsets(self.counts + pad_width)
        values = np.full(offsets[-1], fill_value, self.values.dtype)
        values[concat_ranges(offsets[:-1], self.counts)] = self.values
        return PerText(values, offsets)

    def tally(self) -> tuple["PerText", "PerText"]:
        """Return each text's distinct values in ascending order, and their counts within the text."""
        values = self.values.copy()
        for start, stop in pairwise(self.bounds.tolist()):
            values[start:stop].sort()
        is_run_start = np.ones(len(values) + 1, bool)
        is_run_start[1:-1] = values[1:] != values[:-1]
        is_run_start[self.bounds] = True
        run_starts = np.flatnonzero(is_run_start)
        offsets = np.searchsorted(run_starts, self.bounds)
        return PerText(values[run_starts[:-1]], offsets), PerText(
            np.diff(run_starts), offsets
        )


class TokenizedTexts:
    """Texts split into words using a translation table. `starts` and `text_starts` are byte offsets into `folded`."""

    def __init__(self, texts: Sequence[bytes], translation_table: bytes):
        self.folded = (
            b" "
            + b" ".join(text.translate(translation_table) for text in texts)
            + b" " * 8
        )
        in_word = np.frombuffer(self.folded, np.uint8) != SPACE
        edges = np.flatnonzero(in_word[1:] != in_word[:-1])
        self.starts = edges[0::2] + 1
        self.lengths = edges[1::2] - edges[0::2]
        self.text_starts = counts_to_offsets([len(text) + 1 for text in texts]) + 1
        self.bounds = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.bounds)
        self.hashes = _hash_spans(self.folded, self.starts, self.lengths)

    def per_text(self, values: np.ndarray) -> PerText:
        """Group per-word values by text."""
        return PerText(values, self.bounds)

    def spelling(self, first: int, n_words: int) -> list[bytes]:
        """Return the normalized bytes of `n_words` consecutive words, starting at word index `first`."""
        last = first + n_words - 1
        return self.folded[
            self.starts[first] : self.starts[last] + self.lengths[last]
        ].split()

    def shingles(self, n: int) -> PerText:
        """Return the hash of every word n-gram. A non-empty text with fewer than `n` words produces one shingle."""
        padded = self.per_text(self.hashes).padded(n - 1, 0)
        *_, ngrams = ngram_hashes(padded.values, n)
        n_shingles = np.maximum(self.counts - n + 1, np.minimum(self.counts, 1))
        return PerText(ngrams, padded.bounds).first(n_shingles)


def ngram_hashes(hashes: np.ndarray, max_n: int) -> Iterator[np.ndarray]:
    """For each n from 1 to `max_n`, yield the hash of the n-gram starting at each position."""
    ngrams = hashes
    yield ngrams
    for offset in range(1, max_n):
        ngrams = ngrams[:-1] * HASH_MULTIPLIER
        ngrams += hashes[offset:]
        yield ngrams

"""Token counting and encoding with a published byte-level BPE vocabulary."""

import base64
import os
import re
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from basketry.llm.rows import limit_arrow_batch_size
from basketry.llm.words import PerText, counts_to_offsets, chunk_texts, concat_ranges

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"
# Pre-tokenization regex that these vocabularies apply before BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The tokenizer's regex engine overflows its stack on a million whitespace characters, so split runs at this length.
MAX_WHITESPACE_RUN = 100_000
ENCODE_CHUNK_BYTES = 4 << 20


@lru_cache(1)
def load_encoding(rank_lines: bytes) -> tuple[tiktoken.Encoding, np.ndarray]:
    """Parse the contents of a rank file and return the encoding and each token's length in bytes."""
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, rank_lines.splitlines())
    }
    token_lengths = np.zeros(max(ranks.values()) + 1, np.int32)
    token_lengths[list(ranks.values())] = list(map(len, ranks))
    special = {"<|endoftext|>": len(token_lengths)}
    return (
        tiktoken.Encoding(
            "ranks",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=special,
        ),
        token_lengths,
    )


def _token_ids(encoding: tiktoken.Encoding, data: bytes) -> np.ndarray:
    """Encode to a NumPy array to avoid a Python object per id. Special token strings are treated as plain text."""
    text = data.decode(errors="replace")
    if len(text) <= MAX_WHITESPACE_RUN or not _may_have_long_whitespace_run(text):
        return encoding.encode_to_numpy(text, disallowed_special=())
    splits = [
        pos
        for match in re.finditer(r"\s\s+", text)
        for pos in range(*match.span(), MAX_WHITESPACE_RUN)[1:]
    ]
    segments = (text[start:end] for start, end in pairwise([0, *splits, None]))
    return np.concatenate(
        [
            encoding.encode_to_numpy(segment, disallowed_special=())
            for segment in segments
        ]
    )


def _may_have_long_whitespace_run(text: str) -> bool:
    """Check for an all-whitespace block of half the maximum run length. Any run over the limit must contain one."""
    block_size = MAX_WHITESPACE_RUN // 2
    return any(
        text[start : start + block_size].isspace()
        for start in range(0, len(text), block_size)
    )


def _is_split_point(before: np.ndarray, after: np.ndarray) -> np.ndarray:
    return (
        (before >= ord("!"))
        & (before <= ord("~"))
        & ((after == ord(" ")) | (after == ord("\n")))
    )


def _split_on_whitespace(texts: Sequence[bytes]) -> tuple[pa.Array, np.ndarray]:
    """Split texts where a space or newline follows a visible ASCII character. No token spans such a boundary.

    Returns the words and each text's offset into them.
    """
    joined = b"".join(texts)
    text_offsets = counts_to_offsets([len(text) for text in texts])
    data = np.frombuffer(joined, np.uint8)
    is_split = np.zeros(len(data) + 1, bool)
    is_split[1:-1] = _is_split_point(data[:-1], data[1:])
    is_split[text_offsets] = True
    splits = np.flatnonzero(is_split)
    words = pa.Array.from_buffers(
        pa.large_binary(),
        len(splits) - 1,
        [None, pa.py_buffer(splits), pa.py_buffer(joined)],
    )
    return words, np.searchsorted(splits, text_offsets)


def _encode_words(
    rank_lines: bytes, words: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the token ids of all words, along with each word's start offset and token count.

    Words that keep their boundaries when concatenated in any order are batched to avoid a tokenizer call per word.
    """
    encoding, token_lengths = load_encoding(rank_lines)
    byte_offsets = np.frombuffer(words.buffers()[1], np.int64, len(words) + 1)
    data = np.frombuffer(words.buffers()[2], np.uint8, byte_offsets[-1])
    lengths = np.diff(byte_offsets)
    can_batch = _is_split_point(data[byte_offsets[1:] - 1], data[byte_offsets[:-1]])
    batch_ids = _token_ids(encoding, data[np.repeat(can_batch, lengths)].tobytes())
    other_ids = [
        _token_ids(encoding, word)
        for word in words.filter(pa.array(~can_batch)).to_pylist()
    ]

    batch_offsets = np.searchsorted(
        counts_to_offsets(token_lengths[batch_ids]),
        counts_to_offsets(lengths[can_batch]),
    )
    starts, counts = np.empty((2, len(words)), np.int64)
    for mask, offsets in (
        (can_batch, batch_offsets),
        (~can_batch, len(batch_ids) + counts_to_offsets(list(map(len, other_ids)))),
    ):
        starts[mask], counts[mask] = offsets[:-1], np.diff(offsets)
    return np.concatenate([batch_ids, *other_ids]).view(np.int32), starts, counts


def _dictionary_encode_words(texts: Sequence[bytes]) -> tuple[pa.Array, PerText]:
    """Return the dictionary of distinct words and each text's indices into it."""
    words, offsets = _split_on_whitespace(
        [text.decode(errors="replace").encode() for text in texts]
    )
    encoded = words.dictionary_encode()
    return encoded.dictionary, PerText(encoded.indices.to_numpy(), offsets)


def count_tokens_per_text(rank_lines: bytes, texts: Sequence[bytes]) -> np.ndarray:
    """Count the ids that `encode_texts` would return for each text, without materializing them."""
    words, indices = _dictionary_encode_words(texts)
    *_, counts = _encode_words(rank_lines, words)
    return PerText(counts.take(indices.values), indices.bounds).reduce(np.add) + 1


def encode_texts(rank_lines: bytes, texts: Sequence[bytes]) -> PerText:
    """Return each text's token ids, ending in end-of-text. Words repeat, so each distinct word is encoded once."""
    words, indices = _dictionary_encode_words(texts)
    ids, starts, counts = _encode_words(rank_lines, words)
    # Treat the end-of-text token as an extra dictionary entry.
    ids = np.append(
        ids.take(concat_ranges(starts, counts)),
        np.int32(load_encoding(rank_lines)[0].eot_token),
    )
    ids_per_word = pa.LargeListArray.from_arrays(
        counts_to_offsets(np.append(counts, 1)), ids
    )
    with_eot = ids_per_word.take(
        np.insert(indices.values, indices.bounds[1:], len(words))
    )
    return PerText(
        with_eot.flatten().to_numpy(),
        with_eot.offsets.to_numpy()[indices.bounds + np.arange(len(indices.bounds))],
    )


class Tokenizer:
    """BPE tokenizer whose rank file is read on the driver and broadcast. Defaults to the file in TOKENIZER_DIR.

    Every text ends with one end-of-text token, the first id after the vocabulary. Null texts are treated as empty.
    """

    def __init__(self, spark: SparkSession, rank_file: str | None = None):
        if not rank_file and "TOKENIZER_DIR" not in os.environ:
            raise ValueError(
                f"pass a rank file, or set TOKENIZER_DIR to the folder that holds {DEFAULT_VOCABULARY}"
            )
        limit_arrow_batch_size(spark)
        with open(
            rank_file or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY),
            "rb",
        ) as file:
            self.rank_lines = spark.sparkContext.broadcast(file.read())

    def count(self, text: Column) -> Column:
        """Return a column with the exact token count of each text."""
        rank_lines = self.rank_lines

        @arrow_udf("bigint")
        def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                counts = [
                    count_tokens_per_text(rank_lines.value, texts)
                    for texts in chunk_texts(batch, ENCODE_CHUNK_BYTES)
                ]
                yield pa.array(np.concatenate(counts))

        return count_tokens(text)

    def encode(self, text: Column) -> Column:
        """Return an array column with the token ids of each text."""
        rank_lines = self.rank_lines

        @arrow_udf("array<int>")
        def token_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                encoded = (
                    encode_texts(rank_lines.value, texts)
                    for texts in chunk_texts(batch, ENCODE_CHUNK_BYTES)
                )
                yield pa.concat_arrays(
                    [
                        pa.ListArray.from_arrays(ids.bounds, ids.values)
                        for ids in encoded
                    ]
                )

        return token_ids(text)

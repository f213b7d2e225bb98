"""Test that vectorized hashing produces the same words and shingles as regex tokenization."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from basketry.llm.words import (
    ALPHANUMERIC_TABLE,
    WHITESPACE_TABLE,
    PerText,
    TokenizedTexts,
    chunk_texts,
)
from tests.llm.corpora import alphanumeric_words, spaced_words

TEXT_FRAGMENTS = [
    "a",
    "A",
    "b",
    "abcdefgh",
    " ",
    "\n",
    "\x00",
    ".",
    "é",
    "É",
    "\N{NO-BREAK SPACE}",
    "7",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=20).map("".join), max_size=6
)


@pytest.mark.parametrize(
    ("rule", "split"),
    [(WHITESPACE_TABLE, spaced_words), (ALPHANUMERIC_TABLE, alphanumeric_words)],
    ids=[1, 2],
)
@given(texts=TEXTS, width=st.integers(1, 4))
def test_hashes_are_equal_iff_shingles_are_equal(rule, split, texts, width):
    shingles_per_text = [
        [
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, bool(words)))
        ]
        for words in map(split, texts)
    ]
    hashed = TokenizedTexts([text.encode() for text in texts], rule).shingles(width)
    assert hashed.counts.tolist() == list(map(len, shingles_per_text))
    all_shingles = [shingle for shingles in shingles_per_text for shingle in shingles]
    hashes = hashed.values.tolist()
    assert (
        len(set(all_shingles))
        == len(set(hashes))
        == len(set(zip(all_shingles, hashes, strict=True)))
    )


def test_tally_counts_values_per_text():
    values, counts = PerText(
        np.array([3, 1, 3, 3, 4]), np.array([0, 0, 3, 5, 5])
    ).tally()
    assert (values.values.tolist(), counts.values.tolist()) == (
        [1, 3, 3, 4],
        [1, 2, 1, 1],
    )
    assert counts.reduce(np.maximum).tolist() == [0, 2, 1, 0]


def test_chunking_preserves_text_boundaries_and_order():
    chunks = list(chunk_texts(pa.array(["ab", None, "é" * 30, "", "c"]), chunk_bytes=8))
    assert len(chunks) > 1
    assert [text for chunk in chunks for text in chunk] == [
        b"ab",
        b"",
        "é".encode() * 30,
        b"",
        b"c",
    ]

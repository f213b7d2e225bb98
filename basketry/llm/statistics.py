"""Language-agnostic text quality statistics: character composition, word length and repetition."""

import string
from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from basketry.llm.words import LINE_TABLE, WHITESPACE_TABLE, TokenizedTexts, chunk_texts

BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "white_space": string.whitespace.encode(),
    "stops_and_commas": b".,;:",
    "exclamations": b"!?",
    "symbols": b"#$%&*+/<=>@[\\]^_`{|}~",
    "non_ascii": bytes(range(128, 256)),
}
SENTENCE_ENDS = b'.!?"'
SHORT_WORD_BYTES = 3
REPEATED_NGRAM_SIZES = (2, 5)


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def text_statistics(texts: Sequence[bytes]) -> dict[str, np.ndarray]:
    """Return a mapping from statistic name to one value per text. All statistics are 0 for an empty text."""
    byte_counts = [
        np.bincount(np.frombuffer(text, np.uint8), minlength=256) for text in texts
    ]
    histograms = np.array(byte_counts).reshape(-1, 256)
    n_bytes = histograms.sum(axis=1)
    byte_probs = _safe_ratio(histograms, n_bytes[:, None])
    words = TokenizedTexts(texts, WHITESPACE_TABLE)
    lines = TokenizedTexts(texts, LINE_TABLE)
    _, word_freqs = words.per_text(words.hashes).tally()
    distinct_lines, _ = lines.per_text(lines.hashes).tally()
    last_bytes = np.frombuffer(lines.folded, np.uint8)[lines.starts + lines.lengths - 1]

    def mean_per_text(tokens: TokenizedTexts, values: np.ndarray) -> np.ndarray:
        return _safe_ratio(tokens.per_text(values).reduce(np.add), tokens.counts)

    def repeated_ngram_ratio(n: int) -> np.ndarray:
        ngrams = words.shingles(n)
        return _safe_ratio(ngrams.counts - ngrams.tally()[0].counts, ngrams.counts)

    return {
        "n_bytes": n_bytes,
        "n_words": words.counts,
        **{
            name: _safe_ratio(histograms[:, list(members)].sum(axis=1), n_bytes)
            for name, members in BYTE_CLASSES.items()
        },
        "byte_entropy": -(
            byte_probs * np.log2(np.where(histograms, byte_probs, 1))
        ).sum(axis=1),
        "mean_word_bytes": mean_per_text(words, words.lengths),
        "longest_word_bytes": words.per_text(words.lengths).reduce(np.maximum),
        "short_words": mean_per_text(words, words.lengths <= SHORT_WORD_BYTES),
        "distinct_words": _safe_ratio(word_freqs.counts, words.counts),
        "commonest_word": _safe_ratio(word_freqs.reduce(np.maximum), words.counts),
        **{
            f"repeated_{n}_grams": repeated_ngram_ratio(n) for n in REPEATED_NGRAM_SIZES
        },
        "words_per_line": _safe_ratio(words.counts, lines.counts),
        "repeated_lines": _safe_ratio(
            lines.counts - distinct_lines.counts, lines.counts
        ),
        "finished_lines": mean_per_text(
            lines, np.isin(last_bytes, list(SENTENCE_ENDS))
        ),
    }


def statistics_matrix(texts: pa.Array) -> np.ndarray:
    """Return a float32 feature matrix with one row per text and one column per statistic."""
    return np.vstack(
        [
            np.column_stack(list(text_statistics(chunk).values()))
            for chunk in chunk_texts(texts)
        ]
    ).astype("f4")

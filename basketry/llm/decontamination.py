"""Detect benchmark passages in training documents, and remove either the passages or the documents.

The hashes of the benchmark's word windows (n-grams) are broadcast. Each task slides a window over its documents
and verifies every hash match against the actual words. A benchmark that fits in one broadcast needs a single
pass and no shuffle.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    coalesce,
    col,
    concat_ws,
    lit,
    octet_length,
    pmod,
    size,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from basketry.llm.rows import (
    unused_column_name,
    limit_arrow_batch_size,
    with_struct_fields,
)
from basketry.llm.words import (
    ALPHANUMERIC_TABLE,
    TokenizedTexts,
    chunk_texts,
    concat_ranges,
    ngram_hashes,
)
from basketry.operators.frames import union_all
from basketry.operators.joins import lookup_join
from basketry.sources.scratch import materialize, materialize_with_metrics

WINDOW_WORDS = 13
CONTAMINATION_THRESHOLD_PERCENT = 5
# Target size of the benchmark text in each broadcast. Its index is about six times as large.
BROADCAST_BYTES = 16 << 20
FILTER_SLOTS_PER_WINDOW = 8
MIN_FILTER_BITS = 20

MATCHES_SCHEMA = """n_words bigint, item_ids array<string>,
    spans array<struct<first_word: bigint, n_words: bigint, start: bigint, end: bigint>>"""


class WindowSet(NamedTuple):
    """An index of a benchmark's distinct windows, sorted by hash.

    Each window covers `widths` words of the benchmark items, starting at word `firsts`. `holders` is the index of
    the `id_sets` entry listing the items that contain the window. `sieve` is a bitmap prefilter on the leading
    bits of the hashes, which lets most lookups skip the binary search.
    """

    hashes: np.ndarray
    holders: np.ndarray
    firsts: np.ndarray
    widths: np.ndarray
    sieve: np.ndarray
    distinct_widths: frozenset[int]
    id_sets: list[tuple[str, ...]]
    letters: bytes
    word_starts: np.ndarray

    @classmethod
    def build(
        cls, item_ids: list[str | None], texts: Sequence[bytes], window_words: int
    ) -> "WindowSet":
        words = TokenizedTexts(texts, ALPHANUMERIC_TABLE)
        n_windows = np.maximum(
            words.counts - window_words + 1, np.minimum(words.counts, 1)
        )
        item_indices = np.repeat(np.arange(len(texts), dtype=np.int32), n_windows)
        first_words = concat_ranges(words.bounds[:-1], n_windows).astype(np.int32)
        widths = np.minimum(words.counts, window_words).astype(np.int32)[item_indices]
        hashes = np.zeros(len(first_words), np.uint64)
        for width, ngrams in enumerate(ngram_hashes(words.hashes, window_words), 1):
            hashes[widths == width] = ngrams[first_words[widths == width]]
        prefilter = np.zeros(
            1
            << max(
                MIN_FILTER_BITS, (FILTER_SLOTS_PER_WINDOW * len(hashes)).bit_length()
            ),
            bool,
        )
        prefilter[_filter_slots(hashes, prefilter)] = True
        order = np.argsort(hashes)
        sorted_columns = (
            column[order] for column in (hashes, item_indices, first_words, widths)
        )
        word_starts = np.append(words.starts, len(words.folded))
        id_sets = [() if item_id is None else (item_id,) for item_id in item_ids]
        return cls(
            *sorted_columns,
            prefilter,
            frozenset(np.unique(widths).tolist()),
            id_sets,
            words.folded,
            word_starts
        )._merged()

    def _merged(self) -> "WindowSet":
        """Deduplicate windows by content, so that a match costs one comparison even if all items share an instruction."""
        same_hash = self.hashes[1:] == self.hashes[:-1]
        candidates = np.flatnonzero(
            np.append(same_hash, False) | np.append(False, same_hash)
        )
        id_set_indices = self.holders.copy()
        is_first = np.ones(len(self.hashes), bool)
        merged_id_sets = {}
        for _, hash_group in groupby(candidates.tolist(), self.hashes.item):
            windows_by_content = defaultdict(list)
            for window in hash_group:
                windows_by_content[tuple(self._spelling(window))].append(window)
            for duplicates in windows_by_content.values():
                ids = tuple(sorted(self.item_ids(self.holders[duplicates].tolist())))
                id_set_indices[duplicates[0]] = merged_id_sets.setdefault(
                    ids, len(self.id_sets) + len(merged_id_sets)
                )
                is_first[duplicates[1:]] = False
        return self._replace(
            hashes=self.hashes[is_first],
            holders=id_set_indices[is_first],
            firsts=self.firsts[is_first],
            widths=self.widths[is_first],
            id_sets=[*self.id_sets, *merged_id_sets],
        )

    def item_ids(self, id_set_indices: Iterable[int]) -> set[str]:
        return set().union(*(self.id_sets[idx] for idx in id_set_indices))

    def occurrences(self, words: TokenizedTexts) -> Iterator[tuple[int, int, int, int]]:
        """Yield (text index, first word within the text, width, `id_sets` index) for each verified window match."""
        for width, ngrams in enumerate(
            ngram_hashes(words.hashes, max(self.distinct_widths, default=1)), 1
        ):
            if width not in self.distinct_widths:
                continue
            positions = np.flatnonzero(self.sieve[_filter_slots(ngrams, self.sieve)])
            lows, highs = (
                np.searchsorted(self.hashes, ngrams[positions], side)
                for side in ("left", "right")
            )
            text_indices = np.searchsorted(words.bounds, positions, "right") - 1
            is_hit = (lows < highs) & (
                positions + width <= words.bounds[text_indices + 1]
            )
            for pos, text_idx, low, high in np.stack(
                [positions, text_indices, lows, highs], axis=1
            )[is_hit].tolist():
                candidate_words = words.spelling(pos, width)
                for window in range(low, high):
                    if self._spelling(window) == candidate_words:
                        yield text_idx, pos - words.bounds[
                            text_idx
                        ], width, self.holders.item(window)

    def _spelling(self, window: int) -> list[bytes]:
        first_word = self.firsts[window]
        return self.letters[
            self.word_starts[first_word] : self.word_starts[
                first_word + self.widths[window]
            ]
        ].split()


def _filter_slots(hashes: np.ndarray, prefilter: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(65 - len(prefilter).bit_length())).view(np.int64)


def _find_hit_spans(
    is_hit: np.ndarray, text: bytes, starts: np.ndarray, lengths: np.ndarray
) -> Iterator[dict]:
    """Yield the maximal runs of matched words, with their code point offsets."""
    byte_offset = end = 0
    for first, stop in (
        np.flatnonzero(np.diff(is_hit, prepend=False, append=False))
        .reshape(-1, 2)
        .tolist()
    ):
        start = end + len(text[byte_offset : starts[first]].decode(errors="replace"))
        byte_offset = starts[stop - 1] + lengths[stop - 1]
        end = start + len(text[starts[first] : byte_offset].decode(errors="replace"))
        yield {"first_word": first, "n_words": stop - first, "start": start, "end": end}


def _text_outside_spans(
    text: bytes, starts: list[int], ends: list[int]
) -> Iterator[str]:
    """Return the segments of a text before, between and after its spans."""
    decoded = text.decode(errors="replace")
    return (
        decoded[start:stop]
        for start, stop in zip([0, *ends], [*starts, None], strict=True)
    )


def _find_matches(
    texts: Sequence[bytes], previous_matches: Iterator[dict | None], windows: WindowSet
) -> Iterator[dict]:
    """Yield each text's matches against `windows`, merged with its matches from previous benchmark parts."""
    words = TokenizedTexts(texts, ALPHANUMERIC_TABLE)
    is_hit = np.zeros(len(words.hashes), bool)
    id_sets_by_text = defaultdict(set)
    for text_idx, first_word, width, id_set_idx in windows.occurrences(words):
        is_hit[words.bounds[text_idx] + first_word :][:width] = True
        id_sets_by_text[text_idx].add(id_set_idx)
    for text_idx, n_words in enumerate(words.counts.tolist()):
        matches = next(previous_matches) or {
            "n_words": n_words,
            "item_ids": [],
            "spans": [],
        }
        if text_idx in id_sets_by_text:
            word_slice = slice(words.bounds[text_idx], words.bounds[text_idx + 1])
            for span in matches["spans"]:
                is_hit[word_slice][span["first_word"] :][: span["n_words"]] = True
            starts = words.starts[word_slice] - words.text_starts[text_idx]
            matches["spans"] = list(
                _find_hit_spans(
                    is_hit[word_slice],
                    texts[text_idx],
                    starts,
                    words.lengths[word_slice],
                )
            )
            matches["item_ids"] = sorted(
                windows.item_ids(id_sets_by_text[text_idx]).union(matches["item_ids"])
            )
        yield matches


def _split_benchmark(benchmark: DataFrame, broadcast_bytes: int) -> list[DataFrame]:
    """Deduplicate the benchmark items and hash-partition them into parts of about `broadcast_bytes` each."""
    texts = benchmark.select(
        col("item_id").cast("string"), col("text").cast("string")
    ).dropna(subset="text")
    items, metrics = materialize_with_metrics(
        texts.distinct(), size=F.sum(octet_length(concat_ws(" ", *texts.columns)))
    )
    n_parts = math.ceil((metrics["size"] or 1) / broadcast_bytes)
    return [
        items.where(pmod(xxhash64("item_id", "text"), lit(n_parts)) == part)
        for part in range(n_parts)
    ]


def _scan_benchmark_part(
    items: DataFrame, previous_matches: Column, window_words: int
) -> Column:
    """Return a column of each text's matches against one benchmark part, merged with `previous_matches`."""
    table = items.toArrow()
    schema = StructType.fromDDL(MATCHES_SCHEMA)
    window_set = WindowSet.build(
        table["item_id"].to_pylist(),
        table["text"].cast(pa.binary()).to_pylist(),
        window_words,
    )
    broadcast_windows = items.sparkSession.sparkContext.broadcast(tuple(window_set))
    arrow_type = to_arrow_type(schema)

    @arrow_udf(schema)
    def find_windows(texts: pa.Array, previous: pa.Array) -> pa.Array:
        windows = WindowSet(*broadcast_windows.value)
        previous_iter = iter(previous.to_pylist())
        return pa.array(
            [
                matches
                for chunk in chunk_texts(texts)
                for matches in _find_matches(chunk, previous_iter, windows)
            ],
            arrow_type,
        )

    # Mark the UDF as nondeterministic so the optimizer does not re-evaluate it in every filter on its result.
    return find_windows.asNondeterministic()("text", previous_matches)


def _apply_scans_sequentially(
    docs: DataFrame, matches_col: str, scans: Sequence[Column]
) -> DataFrame:
    """Accumulate the matches of several scans in `matches_col`, so that a task holds one scan's windows at a time.

    Each scan first records which texts it matches. Only those are materialized between scans, not the whole corpus.
    """
    text_hash = xxhash64("text").alias("text_hash")
    is_hit = col("is_hit")
    hits = union_all(
        materialize(docs.where(size(scan["spans"]) > 0).select(text_hash))
        for scan in scans
    )
    keyed = docs.select(struct("*").alias("row"), text_hash)
    flagged = lookup_join(
        keyed, hits.distinct().withColumn("is_hit", lit(True)), ["text_hash"]
    )
    matched, unmatched = (
        flagged.where(condition).select("row.*")
        for condition in (is_hit, is_hit.isNull())
    )
    for scan in scans:
        matched = materialize(matched.withColumn(matches_col, scan))
    return matched.union(unmatched)


class Decontaminator:
    """Checks documents for overlap with a benchmark of (`item_id`, `text`) rows.

    Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased. A window is `window_words`
    consecutive words of an item, or the whole item if it is shorter. A word is matched if it falls inside an
    occurrence of a window. A document is contaminated if it has matched words and they make up at least `percent`
    percent of its words. A benchmark larger than `broadcast_bytes` is processed in parts, which gives the same
    result and costs about one pass over the documents per part.

    Null texts and texts without words have no windows. Items with a null id still match but are not listed, and
    duplicate items count once. Each document row is evaluated independently, regardless of its id. An empty
    benchmark matches nothing, and empty input gives an empty result.
    """

    def __init__(
        self,
        benchmark: DataFrame,
        window_words: int = WINDOW_WORDS,
        percent: int = CONTAMINATION_THRESHOLD_PERCENT,
        broadcast_bytes: int = BROADCAST_BYTES,
    ):
        if window_words < 1:
            raise ValueError("a window needs at least one word")
        self.window_words = window_words
        self.percent = percent
        self.parts = _split_benchmark(benchmark, broadcast_bytes)

    def mark(self, docs: DataFrame) -> DataFrame:
        """Add or overwrite the columns `n_words`, sorted `item_ids`, matched `spans`, `n_hit` and `contaminated`."""
        matches_col = unused_column_name(docs)
        return with_struct_fields(
            self._with_findings(docs, matches_col), col(matches_col)
        ).drop(matches_col)

    def drop_documents(self, docs: DataFrame) -> DataFrame:
        """Drop contaminated documents and return the rest unchanged."""
        matches_col = unused_column_name(docs)
        return (
            self._with_findings(docs, matches_col)
            .where(~col(matches_col)["contaminated"])
            .drop(matches_col)
        )

    def cut_spans(self, docs: DataFrame, marker: str = "") -> DataFrame:
        """Replace every matched span of `text` with `marker`, keeping all rows and leaving other columns unchanged.

        The words on either side of a removed span become adjacent and may form a new match, unless the marker
        contains a word.
        """

        # Use a UDF because Spark's substring rescans from the start for each span, which is quadratic on long texts.
        @arrow_udf("string")
        def replace_spans(
            texts: pa.Array, starts: pa.Array, ends: pa.Array
        ) -> pa.Array:
            rows = zip(
                texts.cast(pa.large_binary()).to_pylist(),
                starts.to_pylist(),
                ends.to_pylist(),
                strict=True,
            )
            return pa.array(
                [
                    text and marker.join(_text_outside_spans(text, *offsets))
                    for text, *offsets in rows
                ],
                pa.string(),
            )

        matches_col = unused_column_name(docs)
        spans = col(matches_col)["spans"]
        cleaned = replace_spans(
            when(size(spans) > 0, col("text")), spans["start"], spans["end"]
        )
        return (
            self._with_findings(docs, matches_col)
            .withColumn("text", coalesce(cleaned, "text"))
            .drop(matches_col)
        )

    def _with_findings(self, docs: DataFrame, matches_col: str) -> DataFrame:
        limit_arrow_batch_size(docs.sparkSession)
        matches = col(matches_col)
        scanned = docs.withColumn(
            matches_col, lit(None).cast(StructType.fromDDL(MATCHES_SCHEMA))
        )
        *earlier_scans, last_scan = (
            _scan_benchmark_part(items, matches, self.window_words)
            for items in self.parts
        )
        scanned = (
            _apply_scans_sequentially(scanned, matches_col, earlier_scans)
            if earlier_scans
            else scanned
        ).withColumn(matches_col, last_scan)
        n_hit = aggregate(
            matches["spans"]["n_words"], lit(0).cast("bigint"), lambda acc, x: acc + x
        )
        contaminated = (n_hit > 0) & (100 * n_hit >= self.percent * matches["n_words"])
        return scanned.withColumn(
            matches_col,
            matches.withField("n_hit", n_hit).withField("contaminated", contaminated),
        )

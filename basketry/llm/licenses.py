"""License detection with a positional inverted index of rare words, using only DataFrame operations.

The first pass computes the document frequency of each template word. The words with the highest inverse document
frequency (IDF) are indexed by their positions in the templates. In the second pass, each indexed word in a document
votes for a template start offset. Candidates with enough votes are checked for key phrases and scored. The index
is only as large as the templates and is embedded in the query plan as a literal, so documents are never shuffled.
"""

import json
import math
from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_compact,
    array_distinct,
    array_intersect,
    coalesce,
    col,
    explode,
    flatten,
    floor,
    forall,
    from_json,
    get,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    replace,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from basketry.llm.license_templates import TEMPLATES, WORD_PATTERN, LicenseTemplate
from basketry.llm.rows import unused_column_name

MIN_SCORE = 0.5

INDEX_TYPE = "map<string, array<struct<template: int, position: bigint>>>"
TEMPLATES_TYPE = """array<struct<label: string, quorum: int,
    postings: array<struct<word: string, position: int, idf: double, mandatory: boolean>>>>"""


def _tokenize(text: Column) -> Column:
    """Split text into lowercase words, first masking the Kelvin sign: the only non-ASCII character lowercasing to a-z."""
    sanitized = replace(
        coalesce(text, lit("")),
        lit("\N{KELVIN SIGN}"),
        lit("\N{REPLACEMENT CHARACTER}"),
    )
    return regexp_extract_all(lower(sanitized), lit(WORD_PATTERN), 0)


def license_word_idf(
    docs: DataFrame, templates: Sequence[LicenseTemplate] = TEMPLATES
) -> dict[str, float]:
    """Compute the smoothed IDF of every template word over all documents. Values are always positive."""
    vocabulary = sorted(
        {word for template in templates for word, _ in template.words()}
    )
    matched_words = array_intersect(_tokenize(col("text")), lit(vocabulary))
    # Words are never empty, so the empty string serves as a sentinel for counting documents.
    doc_freqs = dict(
        docs.select(explode(array_append(matched_words, "")).alias("word"))
        .groupBy("word")
        .count()
        .collect()
    )
    return {
        word: math.log((doc_freqs.get("", 0) + 1) / (doc_freqs.get(word, 0) + 0.5))
        for word in vocabulary
    }


def _select_rare_postings(
    postings: list[dict], min_score: float
) -> tuple[list[dict], int]:
    """Return the smallest set of a template's rarest postings of which every match has a quorum, and that quorum."""
    by_rarity = sorted(postings, key=lambda posting: -posting["idf"])
    weights = [posting["idf"] for posting in by_rarity]
    for n_rare in range(2, len(weights) + 1):
        has_two_mandatory = (
            sum(posting["mandatory"] for posting in by_rarity[:n_rare]) >= 2
        )
        if has_two_mandatory or weights[0] + sum(weights[n_rare:]) < min_score * sum(
            weights
        ):
            return by_rarity[:n_rare], 2
    return [posting for posting in by_rarity if posting["mandatory"]], 1


class _RareWordIndex:
    """Builds column expressions for template matching. An alignment encodes a template and start offset as one integer."""

    def __init__(
        self,
        templates: Sequence[LicenseTemplate],
        idf: Mapping[str, float],
        min_score: float,
    ):
        template_specs, index = [], defaultdict(list)
        for template_id, template in enumerate(templates):
            postings = [
                {
                    "word": word,
                    "position": position,
                    "idf": idf[word],
                    "mandatory": mandatory,
                }
                for position, (word, mandatory) in enumerate(template.words())
            ]
            rare_postings, quorum = _select_rare_postings(postings, min_score)
            template_specs.append(
                {"label": template.label, "quorum": quorum, "postings": postings}
            )
            for posting in rare_postings:
                index[posting["word"]].append(
                    {"template": template_id, "position": posting["position"]}
                )
        self.n_templates = len(templates)
        self.rare_words = list(index)
        self.min_score = min_score
        self.index = from_json(lit(json.dumps(index)), INDEX_TYPE)
        self.templates = from_json(lit(json.dumps(template_specs)), TEMPLATES_TYPE)

    def votes(self, words: Column) -> Column:
        """Return a sorted array with one alignment per posting of each rare word in the document."""

        def get_alignments(position: Column) -> Column:
            postings = self.index[words[position]]
            return transform(
                postings,
                lambda posting: (position - posting["position"]) * self.n_templates
                + posting["template"],
            )

        positions = array_compact(
            transform(
                words, lambda word, position: when(word.isin(self.rare_words), position)
            )
        )
        return sort_array(flatten(transform(positions, get_alignments)))

    def matches(self, words: Column, votes: Column) -> Column:
        """Return matches for the alignments that reach quorum, contain all key phrases and score at least `min_score`."""

        def has_quorum(vote: Column, i: Column) -> Column:
            return (
                get(votes, i + self.templates[self._template(vote)]["quorum"] - 1)
                == vote
            )

        candidates = array_distinct(F.filter(votes, has_quorum))
        scored = transform(
            candidates, lambda alignment: self._verified(words, alignment)
        )
        return F.filter(scored, lambda match: match["score"] >= self.min_score)

    def _template(self, alignment: Column) -> Column:
        return pmod(alignment, lit(self.n_templates)).cast("int")

    def _verified(self, words: Column, alignment: Column) -> Column:
        """Return the scored match at an alignment, or null if a key phrase is missing."""
        template_id = self._template(alignment)
        start = floor(alignment / self.n_templates)
        label = self.templates[template_id]["label"]
        postings = self.templates[template_id]["postings"]

        def is_matched(posting: Column) -> Column:
            return get(words, (start + posting["position"]).cast("int")).eqNullSafe(
                posting["word"]
            )

        def sum_idf(posting_list: Column) -> Column:
            return aggregate(
                posting_list, lit(0.0), lambda acc, posting: acc + posting["idf"]
            )

        score = sum_idf(F.filter(postings, is_matched)) / sum_idf(postings)
        match = struct(
            label.alias("label"),
            template_id.alias("template"),
            start.alias("start"),
            score.alias("score"),
        )
        return when(
            forall(
                postings, lambda posting: ~posting["mandatory"] | is_matched(posting)
            ),
            match,
        )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Add `n_words` and `matches`, which lists every template occurrence in text order.

    Each match has a `label`, the `template` index, a zero-based `start` word offset (negative if the text
    begins partway through the template) and a `score`: the fraction of the template's total IDF that matched.

    A null text has no words. Rows are scanned independently, regardless of id, and duplicate rows each count
    toward the IDF. All other columns pass through unchanged, and empty input gives empty output.
    """
    if not templates:
        raise ValueError("a scan needs at least one template")
    index = _RareWordIndex(templates, license_word_idf(docs, templates), min_score)
    tokenized_df = docs.withColumn(
        words_col := unused_column_name(docs), _tokenize(col("text"))
    )
    votes_df = tokenized_df.withColumn(
        votes_col := unused_column_name(tokenized_df), index.votes(col(words_col))
    )
    output_columns = {
        "n_words": size(words_col).cast("bigint"),
        "matches": index.matches(col(words_col), col(votes_col)),
    }
    return votes_df.withColumns(output_columns).drop(words_col, votes_col)

"""Test the rare-word license index against a brute-force sliding-window match of every template."""

import math
import random

import pytest

from basketry.llm.license_templates import TEMPLATES, LicenseTemplate
from basketry.llm.licenses import MIN_SCORE, scan_licenses
from basketry.llm.queries import license_findings
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    alphanumeric_words,
    documents,
    generate_text,
    write_corpus,
)
from tests.support import get_executed_plan, collect_sorted

# Synthetic files that mention licenses.
FILES = [
    (1, "Released UNDER the\nMIT-License. Also cc by nc, CC_BY_NC."),
    (2, "Licensed under the Apache License, Version 2.0."),
    (
        3,
        "under the mit licensed, apache license version 20, cc by ncé, under a mit license",
    ),
    (
        4,
        "This work is licensed under the GNU General Public License, version 3. All rights reserved.",
    ),
    (5, "GNU General Public License, version 4"),
]


def brute_force_matches(texts: list[str | None]) -> list[list[tuple]]:
    tokenized_texts = [alphanumeric_words(text) for text in texts]
    vocabularies = list(map(set, tokenized_texts))
    matches_per_text = [[] for _ in texts]
    for template_idx, template in enumerate(TEMPLATES):
        postings = template.words()
        idf = [
            math.log(
                (len(texts) + 1) / (sum(word in vocab for vocab in vocabularies) + 0.5)
            )
            for word, _ in postings
        ]
        anchor_pos = next(pos for pos, (_, required) in enumerate(postings) if required)
        for words, matches in zip(tokenized_texts, matches_per_text):
            for start in (
                pos - anchor_pos
                for pos, word in enumerate(words)
                if word == postings[anchor_pos][0]
            ):
                hits = [
                    0 <= start + i < len(words) and words[start + i] == w
                    for i, (w, _) in enumerate(postings)
                ]
                score = sum(weight for weight, hit in zip(idf, hits) if hit) / sum(idf)
                if score >= MIN_SCORE and all(
                    hit or not required for hit, (_, required) in zip(hits, postings)
                ):
                    matches.append(
                        (start, template_idx, template.label, round(score, 9))
                    )
    return [sorted(matches) for matches in matches_per_text]


def test_license_findings_on_known_examples(spark, tmp_path):
    assert collect_sorted(
        license_findings(spark, write_corpus(tmp_path, documents=[*FILES, (6, None)]))
    ) == [
        (1, 12, 3, 1, 9, "cc-by-nc,mit", "cc-by-nc,mit", 1.0),
        (2, 8, 1, 3, 3, "apache-2", "apache-2", 1.0),
        (3, 15, 0, None, None, "", "", 0.0),
        (4, 15, 0, None, None, "", "all-rights-reserved,gpl-3", 1.0),
        (5, 6, 0, None, None, "", "", 0.0),
        (6, 0, 0, None, None, "", "", 0.0),
    ]


def test_corrupted_notices_and_edge_cases_match_brute_force(spark):
    rng = random.Random(0)

    def corrupt(template: LicenseTemplate) -> str:
        return " ".join(
            word if rng.random() < 0.9 else "other"
            for word, _ in template.words()[rng.randint(0, 2) :]
        )

    notices = [
        f"{corrupt(template)} {generate_text(n, 5)} {corrupt(template)}"
        for n, template in enumerate(TEMPLATES * 5)
    ]
    docs = documents(
        spark,
        [*enumerate(notices), *FILES, *EDGE_CASE_DOCUMENTS, (999, "cc by nc " * 3000)],
    )
    scanned_df = scan_licenses(docs)
    rows = scanned_df.collect()
    actual = [
        [(m.start, m.template, m.label, round(m.score, 9)) for m in row.matches]
        for row in rows
    ]
    assert actual == brute_force_matches([row.text for row in rows])
    assert [row.n_words for row in rows] == [
        len(alphanumeric_words(row.text)) for row in rows
    ]
    assert any(match[0] < 0 and match[3] < 1 for matches in actual for match in matches)
    assert scanned_df.columns == [*docs.columns, "n_words", "matches"]
    assert not any(
        node in get_executed_plan(scanned_df) for node in ("Exchange", "Python")
    )


def test_single_word_template_matches_with_ascii_only_case_folding(spark):
    docs = documents(spark, [(1, "KOPIMI"), (2, "\N{KELVIN SIGN}opimi")])
    scanned_df = scan_licenses(docs, [LicenseTemplate("kopimi", "[kopimi]")])
    assert collect_sorted(scanned_df.selectExpr("doc_id", "size(matches)")) == [
        (1, 1),
        (2, 0),
    ]


def test_empty_input_returns_no_findings(spark):
    assert scan_licenses(documents(spark, [])).isEmpty()


def test_rejects_template_without_key_phrase():
    with pytest.raises(ValueError):
        LicenseTemplate("vague", "some rights")

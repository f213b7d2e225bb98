"""Tests that benchmark n-gram matching finds every occurrence with no false positives."""

from importlib.resources import files

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from basketry.llm.decontamination import Decontaminator, WindowSet
from basketry.llm.queries import benchmark_overlap
from basketry.llm.words import ALPHANUMERIC_TABLE, TokenizedTexts
from basketry.operators import joins
from basketry.operators.frames import create_local_dataframe
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_text,
    run_reference_sql,
    write_corpus,
)
from tests.support import assert_table_equal, get_executed_plan, collect_sorted
from tests.work import measured

REFERENCE_SQL = (files("basketry.llm") / "sql/benchmark_overlap.sql").read_text()

SHORT_WORD_LISTS = st.lists(st.sampled_from([b"a", b"b", b"ab"]), max_size=8)
BENCHMARK_WORDS = generate_text(1, 30).split()
BENCHMARK_ITEMS = [
    (10, " ".join(BENCHMARK_WORDS)),
    (10, " ".join(BENCHMARK_WORDS)),
    (9, " ".join(BENCHMARK_WORDS[5:25])),
    (2, "Größe, drei Wörter"),
    (3, "word"),
    (4, "?!"),
    (5, None),
    (None, "nameless item"),
]
DOCUMENTS = [
    (
        1,
        f"{generate_text(2, 20)} {'-'.join(BENCHMARK_WORDS[3:20])} {generate_text(3, 20)}",
    ),
    (2, " ".join(BENCHMARK_WORDS[:12])),
    (3, " ".join(BENCHMARK_WORDS[12:])),
    (4, "😀 é: GRöße drei\nWörter! und größe drei wörter"),
    (5, f"word {generate_text(4, 19)}"),
    (6, f"word {generate_text(4, 20)}"),
    (7, "A nameless item word."),
    (8, "GRÖßE DREI WÖRTER words"),
]


@pytest.fixture
def benchmark(spark):
    return create_local_dataframe(spark, BENCHMARK_ITEMS, "item_id bigint, text string")


def test_injected_passages_and_edge_cases_match_reference_sql(spark, tmp_path):
    data_dir = write_corpus(
        tmp_path, documents=DOCUMENTS + EDGE_CASE_DOCUMENTS, benchmark=BENCHMARK_ITEMS
    )
    overlap_df = benchmark_overlap(spark, data_dir)
    assert_table_equal(overlap_df.toArrow(), run_reference_sql(data_dir, REFERENCE_SQL))
    assert collect_sorted(
        overlap_df.filter("n_hit > 0").select(
            "doc_id", "n_hit", "n_items", "contaminated"
        )
    ) == [
        (1, 17, 2, True),
        (3, 18, 2, True),
        (4, 6, 1, True),
        (5, 1, 1, True),
        (6, 1, 1, False),
        (7, 3, 1, True),
        (904, 1, 1, True),
    ]


def test_sample_dataset_matches_reference_sql(spark, small_dir):
    assert_table_equal(
        benchmark_overlap(spark, small_dir).toArrow(),
        run_reference_sql(small_dir, REFERENCE_SQL),
    )


def test_chunked_benchmark_matches_single_broadcast(spark, benchmark):
    docs = documents(spark, DOCUMENTS)
    chunked_decontaminator = Decontaminator(benchmark, broadcast_bytes=120)
    assert len(chunked_decontaminator.parts) > 2
    stale_df = docs.withColumn("n_words", lit("stale"))
    assert collect_sorted(chunked_decontaminator.mark(stale_df)) == collect_sorted(
        Decontaminator(benchmark).mark(docs)
    )


@pytest.mark.parametrize("broadcast_rows", [0, 100])
def test_chunked_benchmark_does_not_write_or_shuffle_clean_documents(
    spark, benchmark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    clean_rows = [(1000 + i, generate_text(1000 + i, 15)) for i in range(2000)]
    docs = documents(
        spark, [*DOCUMENTS, DOCUMENTS[0], *EDGE_CASE_DOCUMENTS, *clean_rows]
    )
    with measured(spark) as metrics:
        marked_rows = collect_sorted(
            Decontaminator(benchmark, broadcast_bytes=120).mark(docs)
        )
    assert marked_rows == collect_sorted(Decontaminator(benchmark).mark(docs))
    assert metrics.rows_written + metrics.rows_shuffled < len(clean_rows) / 10


def test_removes_spans_or_documents_in_single_pass(spark, benchmark):
    docs = documents(spark, [*DOCUMENTS, (9, None)])
    decontaminator = Decontaminator(benchmark)
    redacted_df = decontaminator.cut_spans(docs)
    filtered_df = decontaminator.drop_documents(docs)
    texts = {row.doc_id: row.text for row in redacted_df.collect()}
    assert [texts[doc_id] for doc_id in (2, 4, 7, 9)] == [
        DOCUMENTS[1][1],
        "😀 é: ! und ",
        "A .",
        None,
    ]
    assert collect_sorted(filtered_df) == [
        row for row in collect_sorted(docs) if row[0] in (2, 6, 8, 9)
    ]
    assert redacted_df.columns == filtered_df.columns == docs.columns
    plan = get_executed_plan(filtered_df)
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_removes_all_matching_spans_from_long_text(spark, benchmark):
    docs = documents(spark, [(1, "é word 😀 " * 100_000), (2, "word")])
    redacted_df = Decontaminator(benchmark).cut_spans(docs)
    assert collect_sorted(redacted_df.select("doc_id", "text")) == [
        (1, "é  😀 " * 100_000),
        (2, ""),
    ]


def test_marker_prevents_new_match_across_removed_span(spark, benchmark):
    docs = documents(spark, [(1, "Größe word drei Wörter")])
    decontaminator = Decontaminator(benchmark)
    without_marker, with_marker = (
        decontaminator.mark(decontaminator.cut_spans(docs, marker)).first()
        for marker in ("", "[cut]")
    )
    assert (without_marker.n_hit, with_marker.n_hit, with_marker.text) == (
        3,
        0,
        "Größe [cut] drei Wörter",
    )


def test_empty_inputs_produce_no_matches(spark, benchmark):
    assert Decontaminator(benchmark.limit(0)).drop_documents(
        documents(spark, DOCUMENTS)
    ).count() == len(DOCUMENTS)
    assert Decontaminator(benchmark).mark(documents(spark, [])).isEmpty()


def test_hash_collision_is_not_a_match():
    windows = WindowSet.build(["1"], [b"one"], 13)
    unrelated_texts = TokenizedTexts([b"two"], ALPHANUMERIC_TABLE)
    colliding_windows = windows._replace(
        hashes=unrelated_texts.hashes, sieve=np.ones_like(windows.sieve)
    )
    assert not list(colliding_windows.occurrences(unrelated_texts))


def test_shared_instruction_matches_once_and_maps_to_all_item_ids():
    instruction = generate_text(1, 20)
    item_ids = [str(i) for i in range(500)]
    texts = [f"{instruction} {generate_text(10 + i, 5)}".encode() for i in range(501)]
    windows = WindowSet.build([*item_ids, None], texts, 13)
    matches = list(
        windows.occurrences(
            TokenizedTexts([f"before {instruction} after".encode()], ALPHANUMERIC_TABLE)
        )
    )
    assert [start for _, start, _, _ in matches] == list(range(1, 9))
    (item_group,) = {item_group for *_, item_group in matches}
    assert windows.item_ids([item_group]) == set(item_ids)


def test_repeated_word_produces_one_match_per_position():
    windows = WindowSet.build(["1"], [b"la " * 2000], 13)
    assert (
        len(
            list(
                windows.occurrences(
                    TokenizedTexts([b"La, " * 5000], ALPHANUMERIC_TABLE)
                )
            )
        )
        == 5000 - 12
    )


@given(
    st.lists(SHORT_WORD_LISTS, max_size=6),
    st.lists(SHORT_WORD_LISTS, min_size=1, max_size=4),
)
def test_occurrences_match_brute_force_sliding_window(items, texts):
    expected = {
        (text_index, position, len(window), str(item_id))
        for item_id, item in enumerate(items)
        for window in (
            item[start : start + 3] for start in range(max(len(item) - 2, bool(item)))
        )
        for text_index, text in enumerate(texts)
        for position in range(len(text))
        if text[position : position + len(window)] == window
    }
    windows = WindowSet.build(
        [str(n) for n in range(len(items))], [b" ".join(item) for item in items], 3
    )
    matches = windows.occurrences(
        TokenizedTexts([b", ".join(text) for text in texts], ALPHANUMERIC_TABLE)
    )
    assert {
        (*span, item_id)
        for *span, item_group in matches
        for item_id in windows.item_ids([item_group])
    } == expected

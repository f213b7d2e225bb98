"""Test that packing places each token exactly once, in the best-fit bin with no source or cluster conflict."""

import os
from collections import defaultdict

import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, greatest, lit, when

import corpus_pipeline
from basketry.llm import tokens
from basketry.llm.packing import OpenBins, pack_documents, build_packed_sequences
from basketry.llm.queries import packing_plan, read_table
from basketry.llm.tokens import Tokenizer
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_text,
    read_stored_rows,
    write_corpus,
)
from tests.support import collect_sorted
from tests.work import measured


@pytest.fixture(scope="module")
def tokenizer(spark):
    return Tokenizer(spark)


@pytest.fixture(scope="module")
def encode():
    """Return a reference encoder that uses the same vocabulary through Hugging Face `tokenizers`."""
    reference = tokenizers.Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    reference.encode_special_tokens = True
    return lambda text: [
        *reference.encode(text or "", add_special_tokens=False).ids,
        reference.token_to_id("<|endoftext|>"),
    ]


def assert_valid_packing(plan: list, capacity: int) -> int:
    """Assert that every bin is contiguous, within capacity and free of conflicts, and return the bin count."""
    bins = defaultdict(list)
    for chunk in sorted(plan, key=lambda chunk: chunk.bin_offset):
        assert (
            chunk.bin_offset
            == sum(prev.n_tokens for prev in bins[chunk.bin_id])
            <= capacity - chunk.n_tokens
        )
        for column in ("source", "cluster"):
            assert chunk[column] is None or chunk[column] not in [
                prev[column] for prev in bins[chunk.bin_id]
            ]
        bins[chunk.bin_id].append(chunk)
    assert sorted(bins) == list(range(len(bins)))
    return len(bins)


@given(
    st.lists(
        st.tuples(st.integers(1, 10), st.integers(0, 3), st.integers(0, 5)), max_size=40
    )
)
def test_places_each_chunk_in_best_fit_compatible_bin(chunks):
    bins, expected_bins = OpenBins(10), []
    for size, source, cluster in chunks:
        candidates = [
            (free_space, bin_id)
            for bin_id, bin_chunks in enumerate(expected_bins)
            if (free_space := 10 - sum(chunk[0] for chunk in bin_chunks)) >= size
            and all(source != chunk[1] and cluster != chunk[2] for chunk in bin_chunks)
        ]
        free_space, bin_id = min(candidates, default=(10, len(expected_bins)))
        assert bins.place(size, 1 << source, 1 << cluster) == (bin_id, 10 - free_space)
        expected_bins += [[]] * (bin_id == len(expected_bins))
        expected_bins[bin_id].append((size, source, cluster))


def test_missing_vocabulary_raises_descriptive_error(spark, monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ValueError, match="rank file"):
        Tokenizer(spark)


def test_packing_plan_covers_all_tokens_with_high_utilization(
    spark, medium_dir, encode
):
    plan = packing_plan(spark, medium_dir).collect()
    token_counts = defaultdict(int)
    for chunk in sorted(plan):
        assert chunk.token_start == token_counts[chunk.doc_id]
        token_counts[chunk.doc_id] += chunk.n_tokens
    texts = read_stored_rows(medium_dir, "documents", "doc_id", "text")
    assert token_counts == {doc_id: len(encode(text)) for doc_id, text in texts}
    assert sum(token_counts.values()) / (2048 * assert_valid_packing(plan, 2048)) > 0.98


def test_reported_chunks_are_derived_from_packed_sequences(
    spark, tmp_path, tokenizer, monkeypatch
):
    data_dir = write_corpus(
        tmp_path, documents=[(1, "a a a a", "one"), (None, "a a a", "two")]
    )
    docs = read_table(spark, data_dir, "documents")
    assert collect_sorted(packing_plan(spark, data_dir)) == collect_sorted(
        pack_documents(docs, tokenizer)
    )
    # Inject a fault: the encoder returns two tokens for a text that was counted as five.
    monkeypatch.setattr(Tokenizer, "encode", lambda self, text: lit([7, 8]))
    docs = read_table(
        spark, write_corpus(tmp_path, documents=[(1, "a a a a", "one")]), "documents"
    )
    assert packing_plan(spark, data_dir).first().n_tokens == 2
    assert corpus_pipeline.pack(spark, docs, data_dir).first().n_tokens == 2


@pytest.mark.parametrize("crowded", ["source", "cluster"])
def test_conflicting_short_chunks_share_bins_with_longer_chunks(
    spark, tokenizer, crowded
):
    # Packing the twenty 5-token chunks first would fill ten bins, leaving each of the twenty 4-token chunks alone in a bin.
    docs = documents(spark, [(n, "a a a" if n < 20 else "a a a a") for n in range(40)])
    group_cols = {
        "source": col("doc_id"),
        "cluster": col("doc_id"),
        crowded: greatest("doc_id", lit(19)),
    }
    plan = pack_documents(
        docs.withColumn("source", group_cols["source"]),
        tokenizer,
        10,
        group_cols["cluster"],
    )
    assert assert_valid_packing(plan.collect(), 10) == 20


def test_packed_sequences_match_reference_tokens_on_edge_cases(
    spark, tokenizer, encode
):
    whitespace_cases = [
        (1, "it's  a \n\n b\N{NO-BREAK SPACE} \tc 's <|endoftext|> "),
        (2, "é \N{EM SPACE}\n é  "),
    ]
    rows = [row for row in EDGE_CASE_DOCUMENTS if row[0] != 906] + whitespace_cases
    docs = documents(spark, rows).withColumn("source", when(col("doc_id") > 905, "hot"))
    plan = pack_documents(docs, tokenizer, capacity=512)
    chunks = plan.collect()
    assert_valid_packing(chunks, 512)
    sequences = {
        row.bin_id: row.token_ids
        for row in build_packed_sequences(docs, plan, tokenizer).collect()
    }
    actual = [
        (
            str(c.doc_id),
            c.token_start,
            sequences[c.bin_id][c.bin_offset :][: c.n_tokens],
        )
        for c in chunks
    ]
    encoded = [(str(doc_id), encode(text)) for doc_id, text in rows]
    expected = [
        (doc_id, start, ids[start : start + 512])
        for doc_id, ids in encoded
        for start in range(0, len(ids), 512)
    ]
    assert sorted(actual) == sorted(expected)


def test_packs_very_long_words_and_whitespace_runs(spark, tokenizer):
    docs = documents(
        spark, [(1, "x" * 1_200_000), (2, " " * 1_200_000 + "x")]
    ).withColumn("source", lit("one"))
    assert assert_valid_packing(pack_documents(docs, tokenizer).collect(), 2048) > 1


def test_batched_plan_is_independent_of_partitioning(spark, tokenizer):
    docs = documents(spark, [(n, generate_text(n, n % 23)) for n in range(400)])
    docs = docs.withColumn("source", greatest(col("doc_id") % 9, lit(2)))
    cluster = col("doc_id") % 5
    plans = [
        pack_documents(docs.repartition(n), tokenizer, 128, cluster, lot_documents=50)
        for n in (1, 5)
    ]
    assert_valid_packing(plans[0].collect(), 128)
    assert collect_sorted(plans[0]) == collect_sorted(plans[1])


def test_duplicate_rows_never_share_a_bin(spark, tokenizer):
    docs = documents(spark, [(1, "same")] * 300).withColumn("source", lit(None))
    assert (
        assert_valid_packing(
            pack_documents(docs, tokenizer, lot_documents=20).collect(), 2048
        )
        == 300
    )
    assert pack_documents(docs.limit(0), tokenizer).isEmpty()


def test_duplicate_rows_do_not_skew_sequence_building(
    spark, tokenizer, encode, configure
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    docs = documents(spark, [(None, "the same")] * 2000).withColumn("source", lit(None))
    plan = pack_documents(docs, tokenizer)
    with measured(spark) as metrics:
        sequences = build_packed_sequences(
            docs, plan, tokenizer, pieces_per_task=50
        ).collect()
    assert [row.token_ids for row in sequences] == [encode("the same")] * 2000
    assert metrics.most_rows_received < 1000


# Synthetic test data. The last two fragments are deliberately invalid UTF-8.
FRAGMENTS = [
    b" ",
    b"\n",
    b"\t",
    b"the",
    b"'s",
    b"7",
    b".",
    *map(str.encode, "\u00e9\u00a0"),
    b"\xff",
    b"\xe2\x82",
]


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=30).map(b"".join), max_size=6
    )
)
def test_per_word_encoding_matches_full_text_encoding(tokenizer, encode, texts):
    ids = tokens.encode_texts(tokenizer.rank_lines.value, texts)
    expected = [encode(text.decode(errors="replace")) for text in texts]
    assert ids.counts.tolist() == list(
        map(len, expected)
    ) and ids.values.tolist() == sum(expected, [])


def test_repeated_words_are_encoded_once(tokenizer, monkeypatch):
    calls, original_token_ids = [], tokens._token_ids
    monkeypatch.setattr(
        tokens,
        "_token_ids",
        lambda encoding, data: calls.append(data) or original_token_ids(encoding, data),
    )
    tokens.encode_texts(
        tokenizer.rank_lines.value, [b"Fresh" + b" figs and pears" * 100] * 10
    )
    assert calls == [b" figs and pears", b"Fresh"]


@pytest.mark.parametrize(
    "texts", [[], [""], ["Figs <|endoftext|> and pears", "", "größer  \n ok"]]
)
def test_counts_and_ids_are_exact_without_per_token_python_objects(
    tokenizer, monkeypatch, texts
):
    rank_lines = tokenizer.rank_lines.value
    data = [text.encode() for text in texts]
    encoding, token_bytes = tokens.load_encoding(rank_lines)
    expected = [[*encoding.encode_ordinary(text), len(token_bytes)] for text in texts]
    monkeypatch.delattr(type(encoding), "encode_ordinary")
    assert tokens.encode_texts(rank_lines, data).values.tolist() == [
        token for ids in expected for token in ids
    ]
    assert tokens.count_tokens_per_text(rank_lines, data).tolist() == list(
        map(len, expected)
    )

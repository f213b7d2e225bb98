"""Tests that the window network returns normalized conditional probabilities and learns bidirectional context."""

import math
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from basketry.llm import language_model
from basketry.llm.language_model import (
    TrainingConfig,
    fit_language_model,
    load_language_model,
    save_language_model,
    score_documents,
    count_block_words,
)
from basketry.llm.queries import pseudo_likelihoods
from basketry.llm.window_network import Architecture, WindowNetwork
from basketry.llm.word_tree import Subtree, LeafBatch, serialize_weights
from basketry.llm.words import PerText
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    alphanumeric_words,
    documents,
    write_corpus,
)
from tests.work import measured

SMALL_ARCHITECTURE = Architecture(
    n_classes=3, embedding_size=3, hidden_size=4, batch_tokens=5
)
NETWORK = WindowNetwork(np.array([40, 9, 8, 3, 2, 1, 1]), SMALL_ARCHITECTURE)
WEIGHTS = np.random.default_rng(0).normal(0, 0.5, len(NETWORK.initial_weights(0)))


def score_texts(
    *texts: list[int], weights: np.ndarray = WEIGHTS, gradient: np.ndarray | None = None
) -> np.ndarray:
    tokens = PerText(np.concatenate(texts), np.cumsum([0, *map(len, texts)]))
    return np.concatenate(
        [
            NETWORK.log_probabilities(weights, batch, gradient)
            for batch in NETWORK.batches(tokens)
        ]
    )


def generate_paired_words(seed: int) -> list[str]:
    """Generate open/close word pairs, where each word can only be predicted from the other word in its pair."""
    rng = random.Random(seed)
    return [
        word
        for pair in rng.choices(range(20), k=100)
        for word in (f"open{pair}", f"close{pair}")
    ]


def test_masked_position_probabilities_sum_to_one():
    assert sum(
        math.exp(score_texts([1, 0, token, 5])[2]) for token in range(7)
    ) == pytest.approx(1)


def test_scores_are_independent_of_batching_and_other_texts():
    long_text = [0, 1, 2, 3, 4, 5, 6, 0, 0, 1, 2, 3]
    short_text = [6, 5, 0]
    assert score_texts(short_text, long_text, short_text) == pytest.approx(
        [*score_texts(short_text), *score_texts(long_text), *score_texts(short_text)]
    )


def test_gradient_matches_finite_differences():
    texts = ([0, 1, 2, 3, 0, 0, 4], [5, 6])
    gradient = np.zeros_like(WEIGHTS)
    log_likelihood = score_texts(*texts, gradient=gradient).sum()
    numerical_gradient = [
        (log_likelihood - score_texts(*texts, weights=WEIGHTS + step).sum()) / 1e-6
        for step in np.eye(len(WEIGHTS)) * 1e-6
    ]
    assert gradient == pytest.approx(numerical_gradient, abs=1e-4)


@pytest.mark.parametrize("bias", [-200, 200])
def test_scores_are_numerically_stable_with_extreme_logits(bias):
    weights = WEIGHTS.astype(np.float32)
    text = [0, 1, 2, 3, 4, 5, 6]
    for layer in NETWORK.layers(weights)[2:]:
        layer[:, -1] += bias
    assert score_texts(text, weights=weights) == pytest.approx(
        score_texts(text), abs=1e-3
    )


@pytest.mark.parametrize("n_leaves", [1, 2, 37, 64])
def test_batched_tree_update_matches_per_word_reference(n_leaves):
    rng = np.random.default_rng(0)
    node_ids = np.arange(1, 2 * n_leaves)
    node_params = rng.normal(size=(len(node_ids), 4)).astype(np.float32)
    nodes = pa.table(
        {
            "node": node_ids,
            "prior": node_params[:, 0],
            "weights": serialize_weights(node_params[:, 1:]),
        }
    )
    tree = Subtree(pa.table({"word": [7], "n": [3], "leaf": [n_leaves]}), nodes, 3, 3)
    leaves = LeafBatch(tree, rng.choice([0, *node_ids[-n_leaves:]], 900), 0.1)
    initial_weights = tree.weights.copy()
    positions = leaves.in_tree_order(np.arange(900))
    hidden = rng.normal(size=(900, 3)).astype(np.float32)

    scores = np.zeros(900)
    expected_d_hidden = np.zeros((900, 3))
    gradient = np.zeros(initial_weights.shape)
    visit_counts = np.zeros(len(initial_weights))
    for example, node in enumerate(leaves.rows[positions]):
        while node > 1:
            sign, node = 2 * (node % 2) - 1, node // 2
            probability = 1 / (
                1
                + math.exp(
                    -sign
                    * (initial_weights[node] @ hidden[example] + tree.priors[node])
                )
            )
            scores[example] += math.log(probability)
            expected_d_hidden[example] += (
                sign * (probability - 1) * initial_weights[node]
            )
            gradient[node] += sign * (probability - 1) * hidden[example]
            visit_counts[node] += 1

    d_hidden = np.zeros_like(hidden)
    adagrad_accumulator = 1 + (gradient**2).mean(axis=1, keepdims=True)
    assert leaves.log_probabilities(positions, hidden, d_hidden) == pytest.approx(
        scores, abs=1e-4
    )
    assert d_hidden == pytest.approx(expected_d_hidden, abs=1e-4)
    assert tree.weights == pytest.approx(
        initial_weights - 0.1 * gradient / np.sqrt(adagrad_accumulator), abs=1e-4
    )
    assert tree.uses[1:].tolist() == visit_counts[1:].tolist()


def test_predicts_held_out_text_from_bidirectional_context(spark):
    corpus = documents(
        spark, [(n, " ".join(generate_paired_words(n))) for n in range(400)]
    ).repartition(3)
    model = fit_language_model(
        corpus, Architecture(n_classes=6, batch_tokens=128), TrainingConfig(shares=2)
    )
    assert model.network.counts[:-1].sum() == 400 * 200
    held_out = generate_paired_words(1000)
    texts = [
        " ".join(words)
        for words in (
            held_out,
            random.Random(0).sample(held_out, len(held_out)),
            ["unknown"] * 200,
        )
    ]
    docs = documents(spark, list(enumerate(texts)))
    scored_df = score_documents(docs, model)
    ordered, shuffled, unknown = sorted(scored_df.collect())
    assert (
        ordered.pseudo_perplexity < 1.5
        and 40 < shuffled.pseudo_perplexity
        and 40 < unknown.pseudo_perplexity
    )
    word_scores = model.log_probabilities([texts[0].encode()]).values
    assert ordered.pseudo_log_likelihood == pytest.approx(word_scores.sum(), 1e-4)
    assert scored_df.columns[:-3] == docs.columns


def test_untrained_model_predicts_unigram_frequencies(spark):
    corpus = documents(spark, [(1, "a " * 9 + "b " * 4), (2, "c c c d d e f")])
    model = fit_language_model(
        corpus, Architecture(n_tokens=3), TrainingConfig(epochs=0)
    )
    assert sorted(row.n for row in model.words.filter("is_word").collect()) == [
        1,
        1,
        2,
        3,
        4,
        9,
    ]
    assert 20 * np.exp(
        model.log_probabilities([b"a b c d e f"]).values
    ) == pytest.approx([9, 4, 3, 2, 1, 1], 1e-5)


def test_preserves_rare_word_counts_in_large_corpus(spark):
    corpus = documents(
        spark, [*((n, "a " * 100_000) for n in range(41)), (41, "twice twice once")]
    )
    model = fit_language_model(
        corpus, Architecture(n_tokens=2), TrainingConfig(epochs=0)
    )
    twice_count, once_count, unseen_count = 4_100_003 * np.exp(
        model.log_probabilities([b"twice once never"]).values
    )
    assert [twice_count, once_count, unseen_count] == pytest.approx([2, 1, 0.5], 1e-4)


def test_learns_word_order_for_rare_words(spark):
    # Synthetic corpus: words from the large source fill the token vocabulary, and every word from the small one is rarer.
    large_source = [
        (n, " ".join(f"common{word}" for word in range(8200))) for n in range(45)
    ]
    pairs = [f"open{pair} close{pair}" for pair in range(20)]
    small_source = [
        (100 + n, " ".join(random.Random(n).sample(pairs, 20))) for n in range(40)
    ]
    model = fit_language_model(
        documents(spark, large_source + small_source),
        Architecture(batch_tokens=256),
        TrainingConfig(3, 1),
    )
    held_out = generate_paired_words(1000)
    texts = [
        " ".join(words)
        for words in (held_out, random.Random(0).sample(held_out, len(held_out)))
    ]
    ordered, shuffled = sorted(
        score_documents(documents(spark, list(enumerate(texts))), model).collect()
    )
    assert 2 * ordered.pseudo_perplexity < shuffled.pseudo_perplexity


def test_tree_probabilities_are_normalized_and_consistent_across_blocks(
    spark, monkeypatch
):
    monkeypatch.setattr(language_model, "BLOCK_BYTES", 4000)
    texts = [" ".join([*generate_paired_words(n), f"rare{n}ly"]) for n in range(12)]
    corpus = documents(spark, list(enumerate(texts)))
    model = fit_language_model(
        corpus, Architecture(n_tokens=4, batch_tokens=64), TrainingConfig(shares=2)
    )
    candidate_texts = [
        f"open1 {word} open2".encode() for word in set(" ".join(texts).split())
    ]
    assert np.exp(
        model.log_probabilities(candidate_texts).values[1::3]
    ).sum() == pytest.approx(1, 1e-5)
    expected = model.log_probabilities([text.encode() for text in texts]).reduce(np.add)
    scored_rows = sorted(score_documents(corpus, model).collect())
    assert [row.pseudo_log_likelihood for row in scored_rows] == pytest.approx(
        expected, 1e-5
    )


def test_shuffles_fewer_rows_than_block_word_pairs(spark, monkeypatch):
    n_blocks = 16
    text = " ".join(f"word{n}" for n in range(5000))
    monkeypatch.setattr(language_model, "BLOCK_BYTES", 2 * len(text))
    corpus = documents(spark, [(n, text) for n in range(2 * n_blocks)])
    with measured(spark) as metrics:
        model = fit_language_model(
            corpus, Architecture(n_tokens=4), TrainingConfig(shares=1)
        )
        assert {row.n_tokens for row in score_documents(corpus, model).collect()} == {
            5000
        }
    assert metrics.rows_shuffled < n_blocks * 5000


def test_scores_are_independent_of_precomputed_counts_and_sharding(spark, monkeypatch):
    corpus = documents(
        spark,
        [(n, " ".join([*generate_paired_words(n), f"rare{n}ly"])) for n in range(12)],
    )
    word_counts = count_block_words(corpus, shares=2)
    with pytest.raises(ValueError, match="equal shares"):
        fit_language_model(
            corpus, training=TrainingConfig(shares=3), tallies=word_counts
        )
    model = fit_language_model(
        corpus, Architecture(n_tokens=4), TrainingConfig(shares=1), word_counts
    )
    expected = [
        row.pseudo_log_likelihood
        for row in sorted(score_documents(corpus, model).collect())
    ]
    monkeypatch.setattr(language_model, "ROWS_PER_SHARD", 16)
    scored_rows = sorted(score_documents(corpus, model, word_counts).collect())
    assert [row.pseudo_log_likelihood for row in scored_rows] == pytest.approx(
        expected, 1e-6
    )


def test_subtree_round_trips_weights_without_extra_copy():
    rng = np.random.default_rng(0)
    node_ids = rng.permutation(500_000) + 1
    weights = rng.random((500_000, 16), np.float32)
    nodes = pa.table(
        {
            "node": node_ids,
            "prior": weights[:, 0],
            "weights": serialize_weights(weights),
        }
    )
    words = pa.table({"word": [7], "n": [3], "leaf": [500_000]})
    tracemalloc.start()
    subtree = Subtree(words, nodes, 16, 3)
    current_bytes, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes - current_bytes < weights.nbytes / 4
    subtree.uses[1:] = 1
    assert (
        pa.concat_tables(subtree.used()).drop_columns("n").equals(nodes.sort_by("node"))
    )


def test_scores_every_word_in_edge_case_documents(spark, tmp_path):
    scored_rows = pseudo_likelihoods(
        spark, write_corpus(tmp_path, documents=EDGE_CASE_DOCUMENTS)
    ).collect()
    assert [row[:2] for row in scored_rows] == [
        (doc_id, len(alphanumeric_words(text))) for doc_id, text in EDGE_CASE_DOCUMENTS
    ]
    for _, n_tokens, log_likelihood, perplexity in scored_rows:
        assert (
            (-math.inf < log_likelihood < 0 and perplexity > 1)
            if n_tokens
            else (log_likelihood, perplexity) == (0, None)
        )


def test_empty_corpus_fits_model_and_returns_no_scores(spark):
    model = fit_language_model(documents(spark, []))
    assert score_documents(documents(spark, []), model).isEmpty()
    assert model.log_probabilities([b"any words"]).values.tolist() == [0, 0]


def test_save_and_load_preserves_scores(spark, tmp_path):
    corpus = documents(spark, [(1, " ".join(generate_paired_words(1)))])
    model_dir = str(tmp_path / "model")
    model = fit_language_model(
        corpus, Architecture(n_tokens=9, n_classes=3, reach=1), TrainingConfig(shares=1)
    )
    save_language_model(spark, model, model_dir)
    texts = [" ".join([*generate_paired_words(2), "unknown"]).encode()]
    scores = load_language_model(spark, model_dir).log_probabilities(texts).values
    assert scores.tolist() == model.log_probabilities(texts).values.tolist()

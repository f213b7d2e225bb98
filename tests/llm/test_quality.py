"""Test that the boosted-tree classifier predicts quality from text alone, evaluated on held-out labels."""

import zlib

import numpy as np
import pytest

from basketry.llm.boosting import BoostingParams, fit_boosted_trees
from basketry.llm.quality import (
    drop_low_quality,
    fit_quality_classifier,
    load_classifier,
    save_classifier,
)
from basketry.llm.queries import quality_scores
from basketry.llm.statistics import text_statistics
from basketry.operators.frames import create_local_dataframe
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_text,
    read_stored_rows,
    write_corpus,
)
from tests.support import collect_sorted

# Synthetic prose. Every fourth document is deliberately corrupted.
CORPUS = [
    (
        n,
        (
            generate_text(n, 40 + n)
            if n % 4
            else generate_text(n, 40 + n).replace(" ", "$$$ ")
        ),
    )
    for n in range(120)
]
LABELS = [(doc_id, int(doc_id % 4 > 0)) for doc_id, _ in CORPUS]


def test_held_out_accuracy(spark, medium_dir):
    labels = dict(read_stored_rows(medium_dir, "labels", "doc_id", "quality"))
    scores = quality_scores(spark, medium_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        for row in scores
    )
    outcomes = [
        (labels[row.doc_id], row.predicted)
        for row in scores
        if row.held_out and row.doc_id in labels
    ]
    assert (
        sum(label == predicted for label, predicted in outcomes) / len(outcomes) > 0.93
    )
    assert outcomes.count((0, 0)) > outcomes.count((0, 1))


def test_held_out_and_invalid_labels_do_not_affect_scores(spark, tmp_path_factory):
    def compute_scores(labels: list[tuple]) -> list[tuple]:
        data_dir = write_corpus(
            tmp_path_factory.mktemp("corpus"),
            documents=CORPUS + EDGE_CASE_DOCUMENTS,
            labels=labels,
        )
        return collect_sorted(quality_scores(spark, data_dir))

    flipped_labels = [
        (doc_id, label ^ (zlib.crc32(str(doc_id).encode()) % 3 == 1))
        for doc_id, label in LABELS
    ]
    expected = compute_scores(LABELS)
    assert (
        compute_scores(flipped_labels * 2 + [(None, 1), (904, None), (5555, 0)])
        == expected
    )
    assert len(expected) == len(CORPUS + EDGE_CASE_DOCUMENTS)
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5)
        for _, _, score, predicted in expected
    )


def test_classifier_trained_on_capped_sample_drops_low_quality_documents(spark):
    docs = documents(spark, CORPUS)
    labels = create_local_dataframe(spark, LABELS, "doc_id bigint, quality int")
    model = fit_quality_classifier(docs, labels, max_training_rows=50)
    n_positive = (52 / (1 + np.exp(-model.prior))) - 1
    assert n_positive == pytest.approx(round(n_positive))
    assert collect_sorted(drop_low_quality(docs, model)) == [
        row for row in collect_sorted(docs) if row[0] % 4
    ]


def test_scores_default_to_one_half_without_labels(spark, tmp_path):
    scores = quality_scores(
        spark, write_corpus(tmp_path, documents=EDGE_CASE_DOCUMENTS)
    ).collect()
    assert [row.score for row in scores] == [0.5] * len(EDGE_CASE_DOCUMENTS)
    assert quality_scores(spark, write_corpus(tmp_path)).isEmpty()


def test_boosted_trees_learn_feature_interaction_and_match_recursive_traversal():
    points = np.random.default_rng(0).uniform(-1, 1, (3000, 3))
    labels = (np.hypot(points[:, 0], points[:, 1]) < 0.7).astype(float)
    model = fit_boosted_trees(points[:2000], labels[:2000], BoostingParams())
    assert np.mean((model.probabilities(points[2000:]) >= 0.5) == labels[2000:]) > 0.96

    def traverse(point: np.ndarray, tree: int, node: int = 0) -> float:
        if node >= model.features.shape[1]:
            return model.leaves[tree, node - model.features.shape[1]]
        goes_right = point[model.features[tree, node]] > model.thresholds[tree, node]
        return traverse(point, tree, 2 * node + (2 if goes_right else 1))

    margins = np.array(
        [
            sum(traverse(point, tree) for tree in range(len(model.leaves)))
            for point in points[:30]
        ]
    )
    assert model.probabilities(points[:30]) == pytest.approx(
        1 / (1 + np.exp(-model.prior - margins))
    )


def test_text_statistics_on_known_example():
    actual = text_statistics([b"Buy now!\nBuy now!\nonly $5", b""])
    expected = {
        "n_bytes": 25,
        "n_words": 6,
        "upper_case": 2 / 25,
        "symbols": 1 / 25,
        "distinct_words": 4 / 6,
    }
    expected |= {
        "repeated_2_grams": 1 / 5,
        "repeated_lines": 1 / 3,
        "finished_lines": 2 / 3,
        "short_words": 3 / 6,
    }
    assert {name: actual[name][0] for name in expected} == pytest.approx(expected)
    assert not any(values[1] for values in actual.values())


def test_saved_classifier_round_trips_and_is_not_overwritten(spark, tmp_path):
    features = np.random.default_rng(0).random((200, 3))
    model_dir = str(tmp_path / "classifier")
    model = fit_boosted_trees(
        features, (features[:, 1] > 0.3).astype(float), BoostingParams()
    )
    save_classifier(spark, model, model_dir)
    assert (
        load_classifier(spark, model_dir).probabilities(features).tolist()
        == model.probabilities(features).tolist()
    )
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        save_classifier(spark, model, model_dir)

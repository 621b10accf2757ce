"""Tests for the quality and toxicity classifiers. All abusive texts are synthetic."""

import random
import zlib
from collections import Counter
from itertools import pairwise, permutations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from awardlake.llm import quality_classifier, queries, toxicity
from awardlake.llm.batches import split_words
from awardlake.llm.corpus import sample_training_data
from awardlake.llm.learners import (
    BoostedTrees,
    Isotonic,
    Network,
    fit_temperature,
    sigmoid,
)
from awardlake.llm.quality_classifier import (
    DIMENSIONS,
    train_word_vectors,
    train_quality_model,
    with_quality_score,
)
from awardlake.llm.toxicity import (
    FeatureExtractor,
    train_toxicity_model,
    with_toxicity_score,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    to_sorted_tuples,
    generate_text,
    table,
    write_corpus,
)

LABELS_SCHEMA = "doc_id long, quality int, toxic int"


def make_labelled_corpus(num_docs: int = 600) -> tuple[list[tuple], list[tuple]]:
    rows, labels = [], []
    for doc_id in range(num_docs):
        rng, words = random.Random(doc_id), generate_text(doc_id, 60).split()
        is_toxic = rng.random() < 0.2
        is_low_quality = rng.random() < 0.25
        for _ in range(2 * is_toxic):
            words.insert(
                rng.randrange(60), rng.choice(["zorgle", "Zorgles!", "quux", "1d1ot"])
            )
        if is_low_quality:
            words = rng.choice(
                [
                    [f"{word}##" for word in words],
                    [word for word in words for _ in range(8)],
                ]
            )
        rows.append((doc_id, " ".join(words)))
        labels.append((doc_id, int(not is_low_quality), int(is_toxic)))
    edge_case_rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(1, 300_000)], num_docs),
        (None, "no id"),
        rows[0],
    ]
    return rows + edge_case_rows, [
        *labels,
        (None, 1, 1),
        (num_docs, None, None),
        labels[0],
    ]


@pytest.mark.parametrize(
    "query, column, folds, fold",
    [(queries.quality_scores, 1, 5, 0), (queries.toxicity_scores, 2, 4, 2)],
)
def test_held_out_rows_are_predicted_without_label_leakage(
    spark, tmp_path, query, column, folds, fold
):
    def is_held_out(doc_id: int | None) -> bool:
        return doc_id is not None and zlib.crc32(str(doc_id).encode()) % folds == fold

    def score_corpus(name: str, labels: list[tuple]) -> list:
        documents = table(spark, rows).withColumns(
            {"score": F.lit("mine"), "label": F.lit(1), "key": F.lit(1)}
        )
        corpus_dir = write_corpus(
            tmp_path / name,
            documents=documents,
            labels=table(spark, labels, LABELS_SCHEMA),
        )
        return query(spark, corpus_dir).collect()

    rows, labels = make_labelled_corpus()
    scored = score_corpus("true", labels)
    ground_truth = {label[0]: label[column] for label in labels}
    assert len(scored) == len(rows)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in scored
    )
    assert all(row.held_out == is_held_out(row.doc_id) for row in scored)
    holdout_correct = [
        row.predicted == ground_truth[row.doc_id]
        for row in scored
        if row.held_out and row.doc_id < 600
    ]
    assert np.mean(holdout_correct) >= 0.97

    corrupted_labels = [
        (label[0], 0, 1) if is_held_out(label[0]) else label for label in labels
    ]
    assert to_sorted_tuples(
        score_corpus("falsified", corrupted_labels)
    ) == to_sorted_tuples(scored)


def test_scores_are_constant_without_labels(spark):
    documents = table(spark, list(enumerate(EDGE_CASE_TEXTS)))
    labels = table(spark, [], LABELS_SCHEMA)
    scored_df = with_toxicity_score(
        with_quality_score(documents, train_quality_model(documents.limit(0), labels)),
        train_toxicity_model(documents, labels),
    )
    assert {(row.quality, row.toxicity) for row in scored_df.collect()} == {(0.5, 0.0)}


def test_training_sample_is_bounded_and_deduplicated(spark):
    documents = table(spark, [(doc_id, f"text {doc_id % 40}") for doc_id in range(100)])
    labels = table(spark, [(doc_id, 1, 0) for doc_id in range(1000)], LABELS_SCHEMA)
    assert sample_training_data(documents, labels, "quality", 1000).count() == 40
    assert 5 < sample_training_data(documents, labels, "quality", 10).count() <= 10


def test_words_with_same_context_get_same_vector(spark):
    texts = [
        f"{before} {word} {after}"
        for word in ("cat", "dog")
        for before, after in (("the", "sleeps"), ("my", "eats"))
    ]
    vectors = train_word_vectors(
        table(spark, list(enumerate([*texts, "we run home", "they run away"])))
    )
    cat, dog, run = vectors.pool(pa.array(["cat", "dog", "run"]))[:, :DIMENSIONS]
    assert cat @ dog == pytest.approx(1) and cat @ run < 0.6


@pytest.mark.parametrize(
    "rare_share", [quality_classifier.RARE_FREQUENCY_THRESHOLD, 1e-3]
)
def test_frequent_words_have_no_collisions_and_table_size_is_bounded(spark, rare_share):
    texts = [
        " ".join(f"w{word}" for word in range(40_000 // rank**2))
        for rank in range(1, 200)
    ]
    counts = Counter(word for text in texts for word in text.split())
    layout = quality_classifier.fit_layout(
        table(spark, list(enumerate(texts))), rare_share
    )
    row_indices = layout.rows(split_words(pa.array(list(counts))))[:, 0]
    is_frequent = np.array(list(counts.values())) >= rare_share * counts.total()
    assert len(layout.words.keys) == is_frequent.sum() > 0
    assert (np.bincount(row_indices)[row_indices[is_frequent]] == 1).all()
    assert len(layout.words) <= 1 / rare_share + 1


def test_lexicon_contains_all_terms_supported_by_labels(spark):
    toxic_terms = ["".join(letters) for letters in permutations("bcdfghjklmnpqrstv", 4)]
    rows = [(" ".join(toxic_terms), 1, fold) for fold in range(3)] + [("once", 1, 3)]
    rows += [(f"kind words {i}", 0, i % toxicity.NUM_FOLDS) for i in range(40)]
    lexicon = toxicity.fit_lexicon(
        table(spark, rows, "text string, label int, fold long")
    )
    assert len(toxic_terms) > 57_000
    assert {term for term in lexicon.terms.to_pylist() if term.isalpha()} == set(
        toxic_terms
    )


def test_features_capture_obfuscation_and_second_person_proximity():
    texts = [
        "you are an idiot",
        "you " + "x " * 20 + "idiot",
        "idiot",
        "you",
        "an 1D!0T",
        "an idiooot",
        "",
    ]
    feature_arrays = FeatureExtractor(toxicity.INSULTS).named(pa.array(texts))
    features = {name: values.tolist() for name, values in feature_arrays.items()}
    assert features["insults"] == [1, 1, 1, 0, 1, 1, 0]
    assert features["nearness_to_you"] == pytest.approx([1 / 3, 1 / 21, 0, 0, 0, 0, 0])
    assert features["disguised_hits"] == [0, 0, 0, 0, 1, 1, 0]


@pytest.mark.parametrize("learner", [BoostedTrees, Network])
def test_learners_fit_nonlinear_decision_boundary(learner):
    features = np.random.RandomState(0).normal(size=(3000, 4))
    labels = ((np.abs(features[:, 0]) < 1) & (features[:, 1] > -0.5)).astype(int)
    model = learner.fit(features[:2000], labels[:2000])
    assert np.mean((model.logits(features[2000:]) > 0) == labels[2000:]) > 0.95


def test_calibration_recovers_true_probabilities():
    rng = np.random.RandomState(0)
    logits = rng.normal(0, 2, 50_000)
    labels = (rng.rand(len(logits)) < sigmoid(logits)).astype(int)
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.05)
    logit_grid = np.linspace(-3, 3, 25)
    calibrated = Isotonic.fit(logits**3, labels)(logit_grid**3)
    assert calibrated == pytest.approx(sigmoid(logit_grid), abs=0.06)
    assert (np.diff(calibrated) >= 0).all()


def test_word_vectors_and_pooling_match_naive_implementation(spark):
    def get_row_indices(text: str) -> list[np.ndarray]:
        return list(vectors.layout.rows(split_words(pa.array([text]))))

    texts = ["", "One", "a B, c! a B,", generate_text(1, 5000), generate_text(2, 40)]
    vectors = train_word_vectors(table(spark, list(enumerate(texts))), rare_share=4e-4)
    index = quality_classifier.RandomIndex(vectors.layout)
    sums = np.zeros((index.places.shape[-1], DIMENSIONS))
    for left, right in (
        pair for text in texts for pair in pairwise(get_row_indices(text))
    ):
        for side, rows, neighbours in ((0, right, left), (1, left, right)):
            for row, neighbour in zip(rows, neighbours):
                for dim, sign in zip(
                    index.places[side, :, neighbour], index.signs[side, :, neighbour]
                ):
                    sums[row, dim] += sign
    signed_sqrt = np.sign(sums) * np.sqrt(np.abs(sums))
    expected = signed_sqrt / np.maximum(
        np.linalg.norm(signed_sqrt, axis=1, keepdims=True), 1
    )
    assert np.allclose(vectors.table, expected, atol=1e-6)

    for text, pooled in zip(texts[1:], vectors.pool(pa.array(texts[1:]))):
        embeddings = expected[get_row_indices(text)]
        adjacent_similarity = (embeddings[1:] * embeddings[:-1]).sum(axis=(0, 2)) / len(
            embeddings
        )
        moments = [
            *embeddings.mean(0).ravel(),
            *embeddings.var(0).ravel(),
            *adjacent_similarity,
            np.log1p(len(embeddings)),
        ]
        pooled[2 * DIMENSIONS : 4 * DIMENSIONS] **= 2
        assert np.allclose(pooled, moments, atol=1e-3)


def test_boosted_trees_match_exhaustive_split_search():
    rng = np.random.RandomState(3)
    features = rng.randint(12, size=(300, 3)).astype(float)
    labels = (features[:, 0] * features[:, 1] + 20 * rng.randn(300) > 40).astype(int)
    model = BoostedTrees.fit(features, labels, trees=4, depth=2)

    logits = np.full(len(features), model.base)
    for _ in range(4):
        gradient, hessian, leaf_ids = (
            labels - sigmoid(logits),
            sigmoid(logits) * sigmoid(-logits),
            np.zeros(len(features)),
        )

        def compute_leaf_values(assignments: np.ndarray) -> np.ndarray:
            same_leaf = assignments[:, None] == assignments
            return same_leaf @ gradient / (same_leaf @ hessian + 1)

        for _ in range(2):
            splits = [
                2 * leaf_ids + (column > threshold)
                for column in features.T
                for threshold in range(11)
            ]
            leaf_ids = max(
                splits,
                key=lambda assignments: gradient @ compute_leaf_values(assignments),
            )
        logits += 0.3 * compute_leaf_values(leaf_ids)
    assert np.allclose(model.logits(features), logits)


def test_isotonic_fit_matches_max_min_formula():
    labels = (np.random.RandomState(4).rand(40) < np.linspace(0, 1, 40)).astype(int)
    expected = [
        max(
            min(labels[first : last + 1].mean() for last in range(i, 40))
            for first in range(i + 1)
        )
        for i in range(40)
    ]
    assert np.allclose(Isotonic.fit(np.arange(40.0), labels)(np.arange(40.0)), expected)

"""Tests for the vectorised models against per-passage, per-node and per-word reference versions."""

from __future__ import annotations

import collections
import math

import numpy as np
import pytest
import regex

from tests.llm.corpus import documents, make_text
from tripwright.llm import language, quality_classifier
from tripwright.llm.boosting import fit_forest
from tripwright.llm.words import RATE_FEATURES


def logistic(x):
    return 1 / (1 + np.exp(-x))


def test_gated_attention_matches_per_passage_reference():
    rng = np.random.default_rng(0)
    initial_weights = quality_classifier.initialise_weights(rng)
    w = {name: rng.normal(size=value.shape) for name, value in initial_weights.items()}
    passages = rng.normal(size=(12, len(RATE_FEATURES)))
    bounds = np.array([0, 1, 5, 12])
    expected = []
    for bag in np.split(passages, bounds[1:-1]):
        embeddings = [
            np.tanh(passage @ w["encode"] + w["encode_bias"]) for passage in bag
        ]
        gated = [
            np.tanh(embedding @ w["signal"]) * logistic(embedding @ w["gate"])
            for embedding in embeddings
        ]
        pooled = np.average(
            embeddings, axis=0, weights=[math.exp(g @ w["attend"]) for g in gated]
        )
        expected.append(logistic(pooled @ w["output"] + w["output_bias"][0]))
    assert quality_classifier.forward(w, passages, bounds)["score"] == pytest.approx(
        expected
    )


def test_quality_threshold_is_inclusive(spark):
    weights = quality_classifier.initialise_weights(np.random.default_rng(0))
    model = quality_classifier.AttentionModel(
        np.zeros(len(RATE_FEATURES)), np.ones(len(RATE_FEATURES)), weights, 9
    )
    row = quality_classifier.score_quality(
        documents(spark, ["a b"]), model, 0.5
    ).first()
    assert (row.score, row.predicted) == (0.5, 1)


def test_flattened_forest_matches_recursive_tree_traversal():
    features = np.random.default_rng(1).integers(0, 6, (300, 3)).astype(np.float32)
    labels = (features[:, 0] * features[:, 2] > 2 * features[:, 1]).astype(int)
    forest = fit_forest(features, labels, np.array([1, -1, 0]), trees=8)

    def leaf_value(node: int, row: np.ndarray) -> float:
        left = forest.child[node]
        if left == node:
            return forest.value[node]
        goes_left = row[forest.feature[node]] <= forest.threshold[node]
        return leaf_value(left if goes_left else left + 1, row)

    margins = np.array(
        [sum(leaf_value(root, row) for root in forest.roots) for row in features]
    )
    assert forest.score(features) == pytest.approx(
        logistic(forest.base + margins), rel=1e-5
    )


def extract_words(text: str) -> list[str]:
    return regex.findall(r"\p{L}+", text.lower())


def extract_word_features(word: str, length: int) -> list[str]:
    """Return a word's character n-grams, or the word itself if ``length`` is 0."""
    padded = f" {word} " if length > 1 else word
    return (
        [padded[i : i + length] for i in range(len(padded) - length + 1)]
        if length
        else [word]
    )


def test_language_scores_match_per_word_backoff_with_duplicate_ids(spark):
    corpus = {"aa": make_text(1, 300, "aa"), "bb": make_text(2, 200, "bb")}
    lengths = (0, 4, 3, 2, 1)
    counts = {
        length: [
            collections.Counter(
                f
                for word in extract_words(text)
                for f in extract_word_features(word, length)
            )
            for text in corpus.values()
        ]
        for length in lengths
    }

    def log_frequencies(word: str) -> np.ndarray:
        for length, tables in counts.items():
            unseen_freq = 0.1 / max(table.total() for table in tables)
            if known := [
                f
                for f in extract_word_features(word, length)
                if any(t[f] for t in tables)
            ]:
                return np.log(
                    [[t[f] / t.total() or unseen_freq for t in tables] for f in known]
                ).mean(0)
        return np.zeros(len(corpus))

    model = language.fit_language_model(
        documents(spark, [*corpus.values()], lang=[*corpus])
    )
    texts = [
        f"{make_text(n, 2, 'aa')} Q{make_text(n, 2, 'bb')} qaq 漢"
        for n in range(10, 40)
    ]
    rows = language.identify_languages(
        documents(spark, texts, [7] * len(texts)), model
    ).collect()
    assert sorted(row.text for row in rows) == sorted(texts)
    for row in rows:
        words = extract_words(row.text)
        aa_score, bb_score = sum(map(log_frequencies, words)) / math.sqrt(len(words))
        assert row.lang_pred == ("aa" if aa_score >= bb_score else "bb")
        assert row.score == pytest.approx(logistic(abs(aa_score - bb_score)), rel=1e-5)

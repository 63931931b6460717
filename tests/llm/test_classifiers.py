"""Tests for language identification and both quality models: features, invariants and accuracy."""

from __future__ import annotations

import collections
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    WORD_PATTERN,
    collect_by_id,
    documents,
    make_junk_text,
    make_text,
)
from tripwright.llm import language, quality_classifier, quality_rules, queries
from tripwright.llm.boosting import fit_forest
from tripwright.llm.training import sample_labelled_documents
from tripwright.llm.words import RATE_FEATURES
from tripwright.scratch import create_small_dataframe

LABELS_SCHEMA = "doc_id long, quality int"


def plain_counts(text: str | None) -> dict[str, int]:
    words = WORD_PATTERN.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = collections.Counter(trigrams)
    repeated = {
        start + i
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for i in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated),
    }


@settings(deadline=None)
@given(
    st.lists(st.none() | st.text("ab#é😀 \n\r\t\x0b\x1c\xa0", max_size=30), min_size=1)
)
def test_text_features_match_reference_counts(texts):
    counts, _ = quality_rules._compute_text_features(pa.array(texts, pa.string()))
    actual = [
        {name: column[row] for name, column in counts.items()}
        for row in range(len(texts))
    ]
    assert actual == list(map(plain_counts, texts))


def test_forest_respects_monotonic_constraints():
    rng = np.random.default_rng(0)
    features = rng.uniform(-1, 1, (3000, 3)).astype(np.float32)
    signal = features[:, 0] - features[:, 1] + np.sin(9 * features).sum(axis=1)
    labels = (signal > 0).astype(float)

    def score_deltas(forest, feature: int) -> np.ndarray:
        grid = np.repeat(features[:100], 50, axis=0)
        grid[:, feature] = np.tile(np.linspace(-1, 1, 50), 100)
        return np.diff(forest.score(grid).reshape(100, 50))

    constrained = fit_forest(features, labels, np.array([1, -1, 0]))
    assert score_deltas(constrained, 0).min() >= 0 >= score_deltas(constrained, 1).max()
    assert score_deltas(constrained, 2).min() < 0 < score_deltas(constrained, 2).max()
    unconstrained = fit_forest(features, labels, np.zeros(3, int))
    assert score_deltas(unconstrained, 0).min() < 0
    assert ((unconstrained.score(features) > 0.5) == labels).mean() > 0.9


def test_attention_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    initial_weights = quality_classifier.initialise_weights(rng)
    weights = {
        name: rng.normal(0, 0.5, value.shape) for name, value in initial_weights.items()
    }
    passages = rng.normal(size=(7, len(RATE_FEATURES)))
    bounds = np.array([0, 1, 4, 7])
    labels = np.array([1.0, 0.0, 1.0])

    def loss(overrides: dict) -> float:
        score = quality_classifier.forward(weights | overrides, passages, bounds)[
            "score"
        ]
        return -np.log(np.where(labels, score, 1 - score)).mean()

    for name, gradient in quality_classifier.compute_gradients(
        weights, passages, bounds, labels
    ).items():
        step = 1e-6 * rng.normal(size=gradient.shape)
        loss_delta = loss({name: weights[name] + step}) - loss(
            {name: weights[name] - step}
        )
        assert loss_delta / 2 == pytest.approx((gradient * step).sum(), rel=1e-4)


def test_attention_locates_single_junk_passage_in_long_text(spark):
    def build_text(doc_id: int, n_passages: int) -> str:
        passages = [make_text(100 * doc_id + i, 64) for i in range(n_passages)]
        if doc_id % 2:
            passages[doc_id % n_passages] = make_junk_text(doc_id, 64)
        return " ".join(passages)

    texts = [build_text(doc_id, 5 + doc_id % 7) for doc_id in range(200)] + [
        build_text(201, 60),
        build_text(202, 60),
    ]
    docs = documents(spark, texts)
    labels = create_small_dataframe(
        spark, [(doc_id, 1 - doc_id % 2) for doc_id in range(150)], LABELS_SCHEMA
    )
    model = quality_classifier.fit_quality_classifier(
        sample_labelled_documents(docs, labels)
    )
    scored = collect_by_id(quality_classifier.score_quality(docs, model))
    assert [scored[doc_id]["predicted"] for doc_id in range(150, 202)] == [
        1,
        0,
    ] * 25 + [0, 1]
    assert np.argmax(scored[200]["attention"]) == 201 % 60


def test_training_sample_respects_limits_and_skips_ambiguous_labels(spark):
    docs = documents(spark, ["x" * 10] * 50, [*range(48), 3, None])
    rows = [(doc_id, 1) for doc_id in range(48)] + [
        (0, 0),
        (1, 1),
        (2, None),
        (None, 1),
    ]
    labels = create_small_dataframe(spark, rows, LABELS_SCHEMA)
    assert set(collect_by_id(sample_labelled_documents(docs, labels))) == set(
        range(48)
    ) - {0, 3}
    assert sample_labelled_documents(docs, labels, max_documents=7).count() == 7
    assert sample_labelled_documents(docs, labels, max_bytes=55).count() == 5


@pytest.mark.parametrize(
    "labelled", [[], [(0, 1), (3, 0), (8, 1)]], ids=["no labels", "labels"]
)
def test_quality_models_handle_edge_cases(spark, labelled):
    texts = [*EDGE_CASE_TEXTS, make_text(1, 200_000), *[make_text(2, 80)] * 2]
    docs = documents(
        spark, texts, score=["mine"] * len(texts), n_words=["mine"] * len(texts)
    )
    sample = sample_labelled_documents(
        docs, create_small_dataframe(spark, labelled, LABELS_SCHEMA)
    )
    model = quality_classifier.fit_quality_classifier(sample, steps=20)
    scored = collect_by_id(quality_classifier.score_quality(docs, model))
    assert all(
        0 <= row["score"] <= 1 and row["n_words"] == "mine" for row in scored.values()
    )
    assert (
        scored[0]["score"] == scored[1]["score"]
        and scored[9]["score"] == scored[10]["score"]
    )

    forest = quality_rules.fit_quality_rules(sample)
    rule_results = collect_by_id(quality_rules.apply_quality_rules(docs, forest))
    for doc_id, text in enumerate(texts):
        assert rule_results[doc_id].items() >= plain_counts(text).items()
        assert (
            rule_results[doc_id]["base_failed"]
            == (not rule_results[doc_id]["kept"])
            == (doc_id < 8)
        )
    assert quality_classifier.score_quality(docs.limit(0), model).count() == 0
    assert quality_rules.apply_quality_rules(docs.limit(0), forest).count() == 0


def test_known_words_take_precedence_and_unknown_words_back_off_to_ngrams(spark):
    # "abab" is a word in yy, although its n-grams are far more common in xx.
    train_texts = ["ababab " * 99 + "q", "abab cdcd cdcd", "x"]
    train_df = documents(spark, train_texts, lang=["xx", "yy", None])
    model = language.fit_language_model(train_df)
    texts = ["ABAB!", "abababab", "zcdz", "zqz"]
    predictions = model.identify(pa.array(texts))
    assert predictions["lang_pred"].to_pylist() == ["yy", "xx", "yy", "xx"]
    tied = model.identify(pa.array(["漢字"]))
    assert (tied["lang_pred"][0].as_py(), tied["score"][0]) == (
        "xx",
        pytest.approx(0.5),
    )


def test_small_language_model_handles_edge_cases(spark):
    langs = ["aa", "bb"] * 20
    train_df = documents(
        spark, [make_text(n, 100, lang) for n, lang in enumerate(langs)], lang=langs
    )
    model = language.fit_language_model(train_df, max_words=40, max_ngrams=400)
    assert 0 < len(model.tables[0].gain) <= 40
    texts = [
        *EDGE_CASE_TEXTS,
        make_text(100, 200_000, "bb"),
        make_text(101, 3, "aa"),
        "́",
    ]
    docs = documents(spark, texts, lang_pred=["mine"] * len(texts))
    predictions = collect_by_id(language.identify_languages(docs, model))
    undetermined = {
        doc_id for doc_id, row in predictions.items() if row["lang_pred"] == "und"
    }
    assert undetermined == {0, 1, 2, 4, 6, 10}
    assert (predictions[8]["lang_pred"], predictions[9]["lang_pred"]) == ("bb", "aa")
    assert all(0 <= row["score"] <= 1 for row in predictions.values())

    empty_model = language.fit_language_model(train_df.limit(0))
    assert set(
        collect_by_id(language.identify_languages(docs, empty_model), "lang_pred")
    ) == {"und"}
    assert language.identify_languages(docs.limit(0), model).count() == 0


@pytest.mark.parametrize("room", [0, 30])
def test_head_size_does_not_affect_scores(spark, room):
    # "kaka" is frequent in aa and rare in bb; "lomituralo" is a word in bb that looks like aa.
    train_texts = [
        make_text(1, 400) + " kaka" * 50,
        make_text(2, 300, "bb") + " kaka lomituralo",
    ]
    train_df = documents(spark, train_texts, lang=["aa", "bb"])
    texts = [
        *EDGE_CASE_TEXTS,
        "kaka",
        "lomituralo",
        "Kaka-lomituralo,zqü lomituralo",
        *train_texts,
    ]
    texts += [make_text(3, 40), make_text(4, 40, "bb"), make_text(3, 40)]
    docs = documents(spark, texts, digest=["mine"] * len(texts))
    expected = language.fit_language_model(train_df).identify(pa.array(texts))
    small_model = language.fit_language_model(train_df, max_words=room, max_ngrams=room)
    rows = language.identify_languages(docs, small_model).orderBy("doc_id").collect()
    assert [row.lang_pred for row in rows] == expected["lang_pred"].to_pylist()
    assert [row.score for row in rows] == pytest.approx(
        expected["score"].tolist(), abs=1e-9
    )
    assert rows[9].lang_pred == "bb" and {row.digest for row in rows} == {"mine"}


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    def collect_held_out(query, n_folds: int, fold: int) -> dict:
        rows = collect_by_id(query(spark, sample_dir))
        return {
            n: row
            for n, row in rows.items()
            if zlib.crc32(str(n).encode()) % n_folds == fold
        }

    docs = collect_by_id(spark.read.parquet(f"{sample_dir}/documents.parquet"))
    labels = spark.read.parquet(f"{sample_dir}/labels.parquet").collect()
    label_by_id = {row.doc_id: row.quality for row in labels}
    languages = collect_held_out(queries.document_languages, 4, 2)
    scores = collect_held_out(queries.passage_attention_quality, 5, 0)
    rule_results = collect_held_out(queries.boosted_quality_rules, 5, 0)
    assert all(row["held_out"] for row in (*languages.values(), *scores.values()))
    assert (
        np.mean([row["lang_pred"] == docs[n]["lang"] for n, row in languages.items()])
        >= 0.99
    )
    assert (
        np.mean(
            [
                row["predicted"] == label_by_id[n]
                for n, row in scores.items()
                if n in label_by_id
            ]
        )
        >= 0.97
    )
    eval_ids = [
        n
        for n, row in rule_results.items()
        if n in label_by_id and not row["base_failed"]
    ]
    assert (
        np.mean([rule_results[n]["kept"] == label_by_id[n] for n in eval_ids]) >= 0.97
    )

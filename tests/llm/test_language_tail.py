"""Tests for language models with a tail: shuffle volume and score parity with head-only models."""

from __future__ import annotations

import pyarrow as pa
import pytest

from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, make_text
from tests.shuffles import count_shuffled_rows, collect_shuffles
from tripwright.llm import language
from tripwright.session import default_settings

# All texts in these tests are synthetic and use invented languages.
TRAINING_LANGUAGES = ["aa", "bb"] * 15
WORDS_PER_TEXT = 20
TRAINING_TEXTS = [
    make_text(seed, WORDS_PER_TEXT, lang)
    for seed, lang in enumerate(TRAINING_LANGUAGES)
]


@pytest.fixture(scope="module")
def all_tail(spark) -> language.LanguageModel:
    train_df = documents(spark, TRAINING_TEXTS, lang=TRAINING_LANGUAGES)
    return language.fit_language_model(train_df, max_words=0, max_ngrams=0)


def test_training_shuffles_words_only_for_counting(spark):
    train_df = documents(spark, TRAINING_TEXTS, lang=TRAINING_LANGUAGES)
    shuffles = collect_shuffles(
        spark, lambda: language.fit_language_model(train_df, 20, 20).tail
    )
    assert sum("word" in shuffle.columns for shuffle in shuffles) == 1


@pytest.mark.parametrize(
    ("max_words", "in_head", "in_tail"),
    [(1, 0, "ka ka lo lo mi tu"), (3, 2, "lo lo mi tu"), (5, 4, "mi tu")],
)
def test_head_respects_size_limit_and_includes_all_languages_per_word(
    spark, max_words, in_head, in_tail
):
    train_df = documents(
        spark, ["ka ka ka ka lo mi", "ka lo lo lo tu"], lang=["aa", "bb"]
    )
    model = language.fit_language_model(train_df, max_words)
    assert len(model.tables[0].gain) == in_head
    assert sorted(row.word for row in model.tail.collect()) == in_tail.split()


def test_known_words_skip_ngram_lookup_and_shuffle_without_digest(spark, all_tail):
    docs = documents(spark, TRAINING_TEXTS)
    shuffles = collect_shuffles(
        spark, lambda: language.identify_languages(docs, all_tail)
    )
    assert count_shuffled_rows(shuffles, "word_id") == 0
    assert count_shuffled_rows(shuffles, "word", "digest") == 0
    n_word_entries = all_tail.tail.filter("level = 0").count()
    assert (
        count_shuffled_rows(shuffles, "word")
        == len(TRAINING_TEXTS) * WORDS_PER_TEXT + n_word_entries
    )


def test_frequent_unknown_word_is_scored_once(spark, all_tail, monkeypatch):
    docs = documents(spark, [f"{i}{' qkaloq' * 50}" for i in range(40)])
    scored_words = []
    map_in_arrow = type(docs).mapInArrow

    def spy_map_in_arrow(df, function, schema):
        if "features" in df.columns:
            scored_words.extend(row.word for row in df.collect())
        return map_in_arrow(df, function, schema)

    monkeypatch.setattr(type(docs), "mapInArrow", spy_map_in_arrow)
    rows = language.identify_languages(docs, all_tail).collect()
    assert [row.lang_pred for row in rows] == ["aa"] * 40
    assert scored_words == ["qkaloq"]


def test_unknown_words_with_all_ngrams_in_head_are_shuffled_once(spark):
    train_df = documents(
        spark, ["kalomi miberg", "lomiber berg berg"], lang=["aa", "bb"]
    )
    model = language.fit_language_model(train_df, max_words=0)
    covered_texts = ["kalomiberg kalomiber kalomiberg", "lomi miber"]
    docs = documents(spark, covered_texts)
    shuffles = collect_shuffles(spark, lambda: language.identify_languages(docs, model))
    assert (
        count_shuffled_rows(shuffles, "word")
        == len(" ".join(covered_texts).split()) + model.tail.count()
    )

    texts = [*covered_texts, "kalomiberg kalomix", "k", "lomi q", None]
    expected = language.fit_language_model(train_df).identify(pa.array(texts))
    assert_same_rows(
        language.identify_languages(documents(spark, texts), model).drop("doc_id"),
        list(zip(texts, expected["lang_pred"].to_pylist(), expected["score"].tolist())),
    )


def test_ngrams_of_few_long_words_are_not_broadcast(spark, all_tail):
    word = "kalomi" * 500
    docs = documents(spark, [word])
    with default_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10m"}):
        shuffles = collect_shuffles(
            spark, lambda: language.identify_languages(docs, all_tail)
        )
    assert count_shuffled_rows(shuffles, "word_id", "key") > len(word)


def test_only_duplicate_texts_shuffle_word_lists_and_are_scored_once(spark, all_tail):
    def collect_shuffles_with_duplicates(n_duplicates: int):
        docs = documents(spark, [*TRAINING_TEXTS, *TRAINING_TEXTS[:1] * n_duplicates])
        return collect_shuffles(
            spark, lambda: language.identify_languages(docs, all_tail)
        )

    baseline = collect_shuffles_with_duplicates(0)
    with_duplicates = collect_shuffles_with_duplicates(500)
    # Deduplication shuffles each task's partial ``first`` aggregate of every non-key column.
    assert count_shuffled_rows(baseline, "digest", "first") == 0
    assert 0 < count_shuffled_rows(with_duplicates, "digest", "first") < 10
    assert (
        count_shuffled_rows(with_duplicates, "gains")
        == count_shuffled_rows(baseline, "gains")
        > 0
    )


@pytest.mark.parametrize(
    ("max_words", "max_ngrams"), [(0, 0), (20, 10_000), (10_000, 20)]
)
def test_edge_cases_and_duplicate_ids_match_head_only_model(
    spark, max_words, max_ngrams
):
    long_word = "kalomi" * 2_000
    train_texts = [
        *TRAINING_TEXTS,
        *EDGE_CASE_TEXTS,
        f"zügig {long_word}",
        "zügig",
        "zügig",
        "ohne",
    ]
    langs = [
        *TRAINING_LANGUAGES,
        *["cc"] * len(EDGE_CASE_TEXTS),
        "aa",
        "bb",
        "bb",
        None,
    ]
    train_df = documents(spark, train_texts, [1] * len(train_texts), lang=langs)
    unseen_texts = [
        "zügig zügig qkaloq qkaloq",
        "qkaloq",
        f"{long_word}berg",
        "ббб",
        make_text(99, 9, "bb"),
    ]
    texts = [*train_texts, *EDGE_CASE_TEXTS, *unseen_texts, *unseen_texts]
    ids = [None, *(i % 3 for i in range(1, len(texts)))]

    expected = language.fit_language_model(train_df).identify(pa.array(texts))
    model = language.fit_language_model(train_df, max_words, max_ngrams)
    assert model.tail is not None
    assert_same_rows(
        language.identify_languages(documents(spark, texts, ids), model),
        list(
            zip(
                ids,
                texts,
                expected["lang_pred"].to_pylist(),
                expected["score"].tolist(),
            )
        ),
    )


@pytest.mark.parametrize(
    "texts", [[], [None, None, "", "12"]], ids=["no row", "no word"]
)
def test_handles_input_without_words(spark, all_tail, texts):
    assert_same_rows(
        language.identify_languages(documents(spark, texts), all_tail),
        [(doc_id, text, "und", 0.0) for doc_id, text in enumerate(texts)],
    )

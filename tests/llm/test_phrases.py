"""Tests for frequent phrases and collocations against brute-force counts on synthetic texts."""

from __future__ import annotations

import collections
import random
import re

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.compare import to_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents
from tripwright.llm import phrases, queries, queries_sql
from tripwright.scratch import create_small_dataframe


def reference_phrase_counts(texts, langs, max_words: int = 5) -> collections.Counter:
    counts = collections.Counter()
    for text, lang in zip(texts, langs):
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        for clause in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = tuple(re.findall(r"[^\x20\x09]+", clause))
            counts[lang, ()] += len(words)
            for size in range(1, max_words + 1):
                counts.update(
                    (lang, words[i : i + size]) for i in range(len(words) - size + 1)
                )
    return counts


def reference_collocations(
    counts, min_count: int, per_language: int, nested_percent: int = 100
) -> list[tuple]:
    candidates = {
        key: count
        for key, count in counts.items()
        if len(key[1]) > 1 and count >= min_count
    }
    nested = {
        (lang, words[start:stop])
        for (lang, words), count in candidates.items()
        for start in range(len(words))
        for stop in range(start + 2, len(words) + 1)
        if stop - start < len(words)
        and 100 * count >= nested_percent * counts[lang, words[start:stop]]
    }
    rows_by_lang = collections.defaultdict(list)
    for lang, words in candidates.keys() - nested:
        count, n_words = counts[lang, words], counts[lang, ()]
        splits = [
            (counts[lang, words[:k]], counts[lang, words[k:]])
            for k in range(1, len(words))
        ]
        scored = [
            (*split, n_words, 1_000 * count * n_words // (split[0] * split[1]))
            for split in splits
        ]
        rows_by_lang[lang].append(
            (" ".join(words), count, *min(scored, key=lambda split: split[-1]))
        )
    ranked = []
    for lang, rows in rows_by_lang.items():
        rows.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
        ranked += [
            (lang, rank, *row) for rank, row in enumerate(rows[:per_language], 1)
        ]
    return sorted(ranked)


def in_order(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()))


@pytest.fixture(scope="module")
def corpus() -> tuple[list, list]:
    rng = random.Random(3)
    words = [
        "a",
        "B",
        "b",
        "É",
        "é",
        "\uffee",
        "😀",
        "x\x00y",
        "New York",
        "as well as it goes on",
    ]
    separators = [" "] * 30 + ["\t", "  ", "\xa0", *".,;:!?\n\x0b\x0c\r"]

    def random_text(size: int) -> str:
        return "".join(rng.choice(words) + rng.choice(separators) for _ in range(size))

    texts = [
        *(random_text(rng.randrange(60)) for _ in range(200)),
        random_text(20_000),
        *EDGE_CASE_TEXTS,
    ]
    texts += ["la " * 500, *["one copied line of text here"] * 100]
    return texts, [rng.choice(["aa", "bb", "und", "", None]) for _ in texts]


@pytest.mark.parametrize(
    "shard_words", [1_000_000, 400], ids=["usual", "oversized families"]
)
def test_sharded_mining_finds_all_frequent_phrases(spark, corpus, shard_words):
    texts, langs = corpus
    docs = documents(spark, texts, [None, 7] * 155, lang=langs, count=texts, draw=texts)
    result_df = phrases.frequent_phrases(docs, min_count=21, shard_words=shard_words)
    assert in_order(result_df) == sorted(
        (lang, " ".join(words), count)
        for (lang, words), count in reference_phrase_counts(texts, langs).items()
        if count >= 21 or not words
    )


def test_phrases_at_min_count_are_found_regardless_of_partitioning(spark):
    texts = [f"w{n} x y" for n in range(60) for _ in range(7 + n % 2)]
    result_df = phrases.frequent_phrases(
        documents(spark, texts, lang=["aa"] * len(texts)), 8, 3
    )
    trigrams = [row.phrase for row in result_df.collect() if row.phrase.count(" ") == 2]
    assert sorted(trigrams) == sorted(f"w{n} x y" for n in range(1, 60, 2))


@pytest.mark.parametrize(("per_language", "percent"), [(2_000, 100), (7, 60)])
def test_collocation_scores_nesting_and_tie_breaks_match_reference(
    spark, corpus, per_language, percent
):
    texts, langs = corpus
    result_df = phrases.find_collocations(
        documents(spark, texts, lang=langs),
        5,
        per_language=per_language,
        nested_percent=percent,
    )
    assert in_order(result_df) == reference_collocations(
        reference_phrase_counts(texts, langs), 5, per_language, percent
    )


def test_scores_are_exact_when_products_exceed_64_bits(spark, monkeypatch):
    n_words = 9 * 10**15 + 1
    left_count = 3 * 10**14 + 7
    right_count = 10**14 + 3
    phrase_count = 10**13 + 9
    rows = [
        ("aa", "", n_words),
        ("aa", "x", left_count),
        ("aa", "y", right_count),
        ("aa", "x y", phrase_count),
    ]
    counts_df = create_small_dataframe(
        spark, rows, "lang string, phrase string, count long"
    )
    monkeypatch.setattr(phrases, "frequent_phrases", lambda *_: counts_df)
    score = 1_000 * phrase_count * n_words // (left_count * right_count)
    assert in_order(phrases.find_collocations(None)) == [
        ("aa", 1, "x y", phrase_count, left_count, right_count, n_words, score)
    ]


@pytest.mark.parametrize(
    "texts", [[], EDGE_CASE_TEXTS], ids=["empty", "without frequent phrases"]
)
def test_returns_no_rows_without_frequent_phrases(spark, texts):
    docs = documents(spark, texts, lang=pa.nulls(len(texts), pa.string()))
    assert phrases.find_collocations(docs).collect() == []


def test_spark_and_sql_queries_match_brute_force(spark, sample_dir):
    sample = pq.read_table(f"{sample_dir}/documents.parquet").to_pydict()
    result_df = queries.phrase_collocations(spark, sample_dir)
    assert result_df.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert {dtype for _, dtype in result_df.dtypes} == {"string", "bigint"}
    expected = reference_collocations(
        reference_phrase_counts(sample["text"], sample["lang"]), 100, 2_000
    )
    assert expected and in_order(result_df) == expected
    conn = duckdb.connect().register("documents", pa.table(sample))
    assert (
        sorted(to_rows(conn.sql(queries_sql.PHRASE_COLLOCATIONS).to_arrow_table()))
        == expected
    )

"""Tests for the pipeline stages on a synthetic corpus seeded with known cases."""

from __future__ import annotations

import pyarrow as pa
import pytest

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    apply_random_edits,
    make_junk_text,
    make_text,
)
from tripwright.scratch import materialize, create_small_dataframe

CLEAN = range(0, 60)
JUNK = range(60, 80)
COPIES = (80, 81)
QUOTING = (82, 83)
ODD = range(84, 92)
PASSAGE = make_text(1000, 90)


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory) -> str:
    languages = ["bb" if doc_id % 3 == 2 else "aa" for doc_id in range(92)]
    texts = [make_text(doc_id, 40 + 5 * doc_id, languages[doc_id]) for doc_id in CLEAN]
    texts += [make_junk_text(doc_id, 150) for doc_id in JUNK]
    texts += [texts[30], apply_random_edits(texts[31], 1, 1)]
    texts += [
        f"{make_text(2000, 200)}\n{PASSAGE}",
        f"{PASSAGE}\t{make_text(2001, 200)}",
        *EDGE_CASE_TEXTS,
    ]
    languages[JUNK[0] :] = ["aa"] * 24 + [None] * len(ODD)
    extra_columns = {
        name: ["mine"] * len(texts) for name in ("score", "key", "kept_bytes")
    }
    char_counts = pa.array([text and len(text) or 0 for text in texts], pa.int64())
    data_dir = tmp_path_factory.mktemp("corpus")
    docs = documents(spark, texts, lang=languages, n_chars=char_counts, **extra_columns)
    docs.write.parquet(f"{data_dir}/documents.parquet")
    labels = [
        (doc_id, int(doc_id in CLEAN)) for doc_id in (*CLEAN, *JUNK) if doc_id % 4
    ]
    create_small_dataframe(spark, labels, "doc_id long, quality int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


def test_each_stage_takes_effect_and_preserves_clean_documents(spark, corpus_dir):
    source_df = docs = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, corpus_dir))
        assert docs.schema.simpleString() == source_df.schema.simpleString()
        stage_outputs.append({row.doc_id: row for row in docs.collect()})
    after_language, after_quality, after_dedup, after_passages = stage_outputs
    original = {row.doc_id: row for row in source_df.collect()}
    assert set(after_language) >= {*CLEAN, *JUNK} and not set(after_language) & {
        84,
        85,
        86,
        88,
    }
    assert set(after_quality) - set(ODD) == {*CLEAN, *COPIES, *QUOTING}
    assert set(after_quality) - set(after_dedup) == set(COPIES)
    assert all(after_passages[doc_id] == original[doc_id] for doc_id in CLEAN)
    for doc_id in QUOTING:
        assert after_passages[doc_id].text == original[doc_id].text.replace(PASSAGE, "")
        assert after_passages[doc_id].n_chars == len(after_passages[doc_id].text)

    packed = corpus_pipeline.run(spark, corpus_dir).collect()
    assert {doc_id for row in packed for doc_id in row.doc_ids} == set(after_passages)


def test_repeated_passages_over_fifty_words_are_removed_regardless_of_byte_length(
    spark,
):
    shortest = " ".join("abcdefghijklmnopq" * 3)
    typical = make_text(1, 51)
    fifty_words = make_text(2, 50)
    few_long_words = " ".join(f"{i:020d}" for i in range(20))
    assert len(shortest) == 101 and max(
        len(typical), len(fifty_words)
    ) < 390 < 400 < len(few_long_words)
    passages = [shortest, typical, few_long_words, fifty_words]
    texts = [
        f"{n}é{marker}{separator}{passage}{separator}{marker}{n}"
        for n, passage in enumerate(passages)
        for marker, separator in (("x", " "), ("y", "\n"))
    ]
    actual = collect_by_id(
        corpus_pipeline.cut_repeated_passages(spark, documents(spark, texts), "")
    )
    expected = [
        text.replace(passages[n // 2], "") for n, text in enumerate(texts[:6])
    ] + texts[6:]
    assert [actual[doc_id]["text"] for doc_id in range(8)] == expected


def test_filters_unwanted_languages_and_fills_null_lang(spark, corpus_dir):
    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet").filter(
        f"doc_id < {JUNK[0]}"
    )
    docs = docs.selectExpr("doc_id", "text", "if(doc_id < 9, NULL, lang) AS lang")
    filtered_df = corpus_pipeline.keep_known_languages(spark, docs, corpus_dir, ["bb"])
    assert dict(filtered_df.select("doc_id", "lang").collect()) == dict.fromkeys(
        CLEAN[2::3], "bb"
    )


def test_passage_removal_drops_split_utf8_characters_and_keeps_intact_ones(spark):
    shared = "".join(f"{i:04d}" for i in range(100))
    texts = [
        f"\ufffda\ufffd{shared}é\ufffd",
        f"b{shared}è",
        f"½{shared}😀",
        f"c{shared}😁!",
    ]
    actual = collect_by_id(
        corpus_pipeline.cut_repeated_passages(spark, documents(spark, texts), "")
    )
    assert {n: row["text"] for n, row in actual.items()} == {
        0: "\ufffda\ufffd",
        1: "b",
        3: "c!",
    }


def test_passage_removal_drops_emptied_texts_and_keeps_already_blank_ones(spark):
    texts = [PASSAGE, f"\n{PASSAGE}\t", f"own {PASSAGE}", "", " ", None]
    actual = collect_by_id(
        corpus_pipeline.cut_repeated_passages(spark, documents(spark, texts), "")
    )
    assert {n: row["text"] for n, row in actual.items()} == {
        2: "own ",
        3: "",
        4: " ",
        5: None,
    }


def test_every_stage_handles_long_text_and_duplicate_row(spark, corpus_dir):
    source_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    long_text = make_text(5_000, 150_000)
    docs = source_df.union(source_df.filter("doc_id = 3")).unionByName(
        documents(spark, [long_text], [500], lang=["aa"]), allowMissingColumns=True
    )
    # Each stage receives both duplicates here, so the passage stage empties and drops both.
    expected_counts = {
        "language": 2,
        "quality": 2,
        "near_duplicates": 1,
        "repeated_passages": 0,
    }
    for name, stage in corpus_pipeline.STAGES[:-1]:
        rows = stage(spark, docs, corpus_dir).filter("doc_id IN (3, 500)").collect()
        assert sum(row.doc_id == 3 for row in rows) == expected_counts[name], name
        assert [row.text for row in rows if row.doc_id == 500] == [long_text], name


def test_every_stage_handles_empty_input(spark, corpus_dir):
    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, corpus_dir))
        assert docs.count() == 0

"""Compare repeated-passage removal with a brute-force count of every window."""

from __future__ import annotations

import collections
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    apply_random_edits,
    make_text,
    reference_remove_repeats,
)
from tripwright.llm import bwt, repeats

strings = st.lists(
    st.lists(st.integers(0, 2), min_size=1, max_size=9), min_size=1, max_size=4
)


@settings(deadline=None, max_examples=200)
@given(st.lists(strings, min_size=1, max_size=4), st.integers(1, 10))
def test_bwt_merge_returns_suffix_order_and_lcp_array(shards, depth):
    transforms = [
        bwt.transform(
            np.concatenate(shard).astype(np.uint64), np.array([len(s) for s in shard])
        )
        for shard in shards
    ]
    merged = bwt.merge(transforms, depth)
    texts = [text for shard in shards for text in shard]
    assert merged.symbols.tolist() == [symbol for text in texts for symbol in text]

    terminated_texts = [(*text, index - len(texts)) for index, text in enumerate(texts)]
    suffixes = [
        text[start:][:depth]
        for text in terminated_texts
        for start in range(len(text) - 1)
    ]
    suffix_by_row = dict(zip(merged.rows.tolist(), suffixes))
    ordered = [suffix_by_row[row] for row in merged.interleave[len(texts) :]]
    assert ordered == sorted(suffixes)
    for previous, suffix, lcp in zip(
        ordered, ordered[1:], merged.common[len(texts) + 1 :]
    ):
        assert lcp == next(
            (i for i, (a, b) in enumerate(zip(previous, suffix)) if a != b), depth
        )


def assert_matches_reference(spark, texts, min_bytes, **options):
    actual = collect_by_id(
        repeats.remove_repeats(documents(spark, texts), min_bytes, **options)
    )
    assert len(actual) == len(texts)
    for doc_id, (kept_bytes, spans) in enumerate(
        reference_remove_repeats(texts, min_bytes)
    ):
        assert [
            (s["start"], s["stop"]) for s in actual[doc_id]["removed_spans"]
        ] == spans
        assert actual[doc_id]["kept_bytes"] == kept_bytes


def test_removes_duplicates_shared_passages_and_periodic_text(spark):
    passage = make_text(1, 120, "bb")
    long_text = make_text(2, 50_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"{make_text(10 + n, n * 7)} {passage} {make_text(50 + n, 40)}"
            for n in range(12)
        ),
        *(apply_random_edits(make_text(3, 600), n, 4) for n in range(6)),
        *[make_text(4, 90)] * 3,
        *(
            marker + make_text(5, 200)[:size] + marker
            for marker, size in (("<", 399), (">", 399))
        ),
        *(
            marker + make_text(6, 200)[:size] + marker
            for marker, size in (("<", 400), (">", 400))
        ),
        "q" * 400,
        "z" * 401,
        "abc" * 3000,
        long_text,
        "#" + long_text[262_000:263_000],
    ]
    assert_matches_reference(spark, texts, 400, bucket_bytes=20_000)


@pytest.mark.parametrize("min_bytes", [7, 12, 80])
def test_splitting_skewed_routing_keys_preserves_result(spark, min_bytes):
    shared_text = make_text(7, 25)
    texts = [
        f"{make_text(100 + n, 6)}{shared_text[n % 9 :]}{make_text(300 + n, 6)}"
        for n in range(60)
    ]
    assert_matches_reference(spark, texts, min_bytes, route_pieces=2, bucket_bytes=4000)


def test_word_windows_match_brute_force(spark):
    words = make_text(8, 40, "bb").split()
    texts = [
        *EDGE_CASE_TEXTS,
        "la " * 13,
        "lu " * 12,
        "\n ".join(words[20:]),
        *[make_text(9, 12)] * 2,
    ]
    texts += [
        f"{make_text(n, n % 5)} {' '.join(words[n : n + 8 + n % 7])} é{n}"
        for n in range(24)
    ]
    # Two overlapping short repeats must not count as one long repeat.
    overlap_words = make_text(10, 16).split()
    texts += [
        " ".join(part)
        for part in (overlap_words, overlap_words[:11], overlap_words[5:])
    ]
    actual = collect_by_id(
        repeats.remove_repeats(documents(spark, texts), min_words=12, route_pieces=2)
    )

    matches = [list(re.finditer(rb"\S+", (text or "").encode())) for text in texts]
    windows = [
        [doc_matches[i : i + 12] for i in range(len(doc_matches) - 11)]
        for doc_matches in matches
    ]
    counts = collections.Counter(
        tuple(w[0] for w in window) for doc_windows in windows for window in doc_windows
    )
    for doc_id, doc_windows in enumerate(windows):
        repeated = [
            window for window in doc_windows if counts[tuple(w[0] for w in window)] > 1
        ]
        removed_offsets = {
            i for window in repeated for i in range(window[0].start(), window[-1].end())
        }
        spans = actual[doc_id]["removed_spans"]
        assert [
            i for span in spans for i in range(span["start"], span["stop"])
        ] == sorted(removed_offsets)


def test_handles_duplicate_rows_duplicate_ids_and_column_name_collisions(spark):
    texts = [
        make_text(1, 30),
        make_text(1, 30),
        make_text(2, 30),
        make_text(3, 30),
        None,
    ]
    extra_columns = {
        name: ["mine"] * 5 for name in ("key", "found", "start", "kept_bytes")
    }
    deduplicated_df = repeats.remove_repeats(
        documents(spark, texts, [1, 1, 1, None, None], **extra_columns), 40
    )
    rows = deduplicated_df.collect()
    assert sorted(bytes(row.kept_bytes) for row in rows) == sorted(
        kept_bytes for kept_bytes, _ in reference_remove_repeats(texts, 40)
    )
    assert {(row.key, row.found, row.start) for row in rows} == {("mine",) * 3}


def test_empty_input_returns_no_rows(spark):
    assert repeats.remove_repeats(documents(spark, [])).count() == 0


def test_remove_spans_drops_partial_utf8_characters(spark):
    texts = ["aé-shared-é漢", "bũ-shared-èz", "\ufffd stays", None]
    deduplicated_df = repeats.remove_repeats(documents(spark, texts), 8)
    actual = collect_by_id(
        deduplicated_df.withColumn("text", repeats.remove_spans(F.col("removed_spans")))
    )
    assert [actual[doc_id]["text"] for doc_id in range(4)] == [
        "a漢",
        "bz",
        "\ufffd stays",
        None,
    ]


def test_segments_with_unique_routing_key_are_filtered_before_sorting(
    spark, monkeypatch
):
    segments_df = spark.range(500).selectExpr(
        "binary(string(id)) AS key",
        "0L AS start",
        "3L AS stop",
        "0 AS lead",
        "greatest(id, 1) AS route",
        "binary(string(id)) AS bytes",
    )
    sorted_row_counts = []
    original_drop_duplicates = type(segments_df).dropDuplicates

    def spy_drop_duplicates(df, columns):
        sorted_row_counts.append(df.count())
        return original_drop_duplicates(df, columns)

    monkeypatch.setattr(type(segments_df), "dropDuplicates", spy_drop_duplicates)
    duplicates_df, distinct_df = repeats._find_duplicate_segments(segments_df)
    assert not duplicates_df.count()
    assert sorted(bytes(row["bytes"]) for row in distinct_df.collect()) == [b"0", b"1"]
    assert sum(sorted_row_counts) < 50

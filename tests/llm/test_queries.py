"""Compare the built-in corpus queries with reference implementations on synthetic texts."""

from __future__ import annotations

import collections
import hashlib
import sys

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tiktoken

from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    apply_random_edits,
    make_text,
)
from tripwright.llm import queries
from tripwright.llm.vocabulary import build_pretokenizer

SHORT_PASSAGE = " ".join("abcdefghijklmnopq" * 3)
TEXTS = [
    f"one {SHORT_PASSAGE} two",
    f"three {SHORT_PASSAGE}",
    *EDGE_CASE_TEXTS,
    *(
        make_text(1, 300),
        make_text(1, 300),
        apply_random_edits(make_text(1, 300), 0, 1),
    ),
    *(
        f"{make_text(seed, 100)} {make_text(9, 80)} {make_text(seed + 2, 100)}"
        for seed in (2, 3)
    ),
    "\u0558's \U0001e6c0's",
]


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory) -> str:
    directory = tmp_path_factory.mktemp("corpus")
    documents(spark, TEXTS, strings=TEXTS, key=TEXTS).write.parquet(
        f"{directory}/documents.parquet"
    )
    return str(directory)


def sha256(content: bytes) -> str:
    return hashlib.sha256(content).hexdigest()


def collect_sorted_by_id(df, *columns: str) -> list[tuple]:
    return [
        tuple(row)[1:] for row in sorted(df.select(df.columns[0], *columns).collect())
    ]


def test_repeated_passages(spark, corpus_dir):
    result = queries.repeated_passages(spark, corpus_dir)
    sizes = [len((text or "").encode()) for text in TEXTS]
    assert collect_sorted_by_id(
        result, "n_bytes", "n_removed", "n_spans", "kept_sha256"
    ) == [
        (size, size - len(kept_bytes), len(spans), sha256(kept_bytes))
        for size, (kept_bytes, spans) in zip(
            sizes, corpus.reference_remove_repeats(TEXTS, 400)
        )
    ]
    rows = collect_sorted_by_id(
        result, "n_removed", "n_removed_with_passages", "clean_text"
    )
    assert rows[:4] == [
        (0, 101, "one  two"),
        (0, 101, "three "),
        (0, 0, None),
        (0, 0, ""),
    ]
    assert all(
        n_removed <= n_removed_with_passages
        for n_removed, n_removed_with_passages, _ in rows
    )


def test_near_duplicate_documents(spark, corpus_dir):
    shingle_sets = [corpus.shingles(text) for text in TEXTS]
    result = queries.near_duplicate_documents(spark, corpus_dir)
    expected = zip(
        map(len, shingle_sets),
        corpus.components(
            len(shingle_sets), corpus.brute_force_similar_pairs(shingle_sets)
        ),
    )
    assert collect_sorted_by_id(result, "n_shingles", "component_id") == list(expected)


def test_encoded_documents(spark, corpus_dir, encoder):
    result = queries.encoded_documents(spark, corpus_dir)
    assert collect_sorted_by_id(result, "n_tokens", "ids_sha256", "decoded_sha256") == [
        (
            len(ids),
            sha256(" ".join(map(str, ids)).encode()),
            sha256((text or "").encode()),
        )
        for text in TEXTS
        for ids in [encoder.encode_ordinary(text or "")]
    ]


def test_pretokenizer_matches_tiktoken_for_every_code_point(tokens, encoder):
    ranks = {token: rank for rank, token in enumerate(tokens)}
    no_split_encoder = tiktoken.Encoding(
        "", pat_str="(?s).+", mergeable_ranks=ranks, special_tokens={}
    )
    chars = [
        chr(code_point)
        for code_point in range(sys.maxunicode + 1)
        if not 0xD800 <= code_point < 0xE000
    ]
    for start in range(0, len(chars), 8_192):
        text = "".join(f"{char}'s" for char in chars[start : start + 8_192])
        words = build_pretokenizer([text])(text)
        ids = [
            token for word in words for token in no_split_encoder.encode_ordinary(word)
        ]
        assert ids == encoder.encode_ordinary(text)


def test_packed_sequences_handles_long_texts_without_spaces(
    spark, tmp_path, tokens, encoder
):
    texts = [
        make_text(1, 20_000).replace(" ", sep) for sep in ("\t", "/", "\u0558'")
    ] + ["ab" * 50_000]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    tokens_by_doc = collections.defaultdict(dict)
    for row in queries.packed_sequences(spark, str(tmp_path)).toArrow().to_pylist():
        ids = iter(row["token_ids"])
        for doc_id, start, length in zip(row["doc_ids"], row["starts"], row["lengths"]):
            tokens_by_doc[doc_id].update(zip(range(start, start + length), ids))
    for doc_id, text in enumerate(texts):
        assert tokens_by_doc[doc_id] == dict(
            enumerate([*encoder.encode_ordinary(text), len(tokens)])
        )


def test_archived_pages_handles_duplicates_and_very_long_url(spark, tmp_path):
    htmls = [make_text(1, 300), make_text(1, 300), "small", "small", None]
    urls = [
        "https://example.org/" + "漢" * 120_000,
        None,
        "",
        "a\r\n\r\nb",
        "x/WARC/1.1",
    ]
    pages = pa.table({"page_id": range(5), "url": urls, "html": htmls})
    pq.write_table(pages, tmp_path / "pages.parquet")
    result = collect_by_id(queries.archived_pages(spark, str(tmp_path)), "page_id")
    assert [tuple(result[page_id].values())[1:5] for page_id in range(5)] == [
        (len(payload), hashlib.sha1(payload).hexdigest(), *type_and_ref)
        for html, type_and_ref in zip(
            htmls, [("revisit", 1)] + [("response", None)] * 4
        )
        for payload in [(html or "").encode()]
    ]

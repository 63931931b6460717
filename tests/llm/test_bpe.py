"""Tests for byte-level BPE: parity with tiktoken and encode/decode round trips."""

from __future__ import annotations

import random
import string

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, documents, make_text
from tripwright.llm import bpe
from tripwright.scratch import create_small_dataframe


@pytest.mark.parametrize("known_words", [0, 50, bpe.MAX_CACHED_WORDS])
def test_token_ids_match_tiktoken_and_round_trip(spark, tokens, encoder, known_words):
    rng = random.Random(known_words)
    alphabet = "aaabe  \n\t'sdlt1.!éĀā漢😀\xa0\x85\x1c ²"
    texts = [
        *EDGE_CASE_TEXTS,
        "<|endoftext|> It's they'll I'M  \n\n  x",
        *[make_text(1, 300)] * 2,
        *("".join(rng.choices(alphabet, k=40)) for _ in range(200)),
        *(char * size for char in "a= " for size in (3, 64, 65, 20_001)),
        "".join(rng.choices(string.ascii_lowercase + "é漢", k=700)),
    ]
    docs_df = documents(
        spark, texts, token_ids=["mine"] * len(texts), word=["mine"] * len(texts)
    )
    encoded_df = bpe.encode_documents(docs_df, tokens, known_words=known_words)
    actual = collect_by_id(
        encoded_df.withColumn("decoded", bpe.decode_ids(F.col("token_ids"), tokens))
    )
    for doc_id, text in enumerate(texts):
        assert actual[doc_id]["token_ids"] == encoder.encode_ordinary(text or ""), text
        assert (actual[doc_id]["decoded"], actual[doc_id]["word"]) == (
            (text or "").encode(),
            "mine",
        )


def test_encodes_very_long_word(spark, tokens, encoder):
    word = "".join(random.Random(0).choices(string.ascii_lowercase, k=100_000))
    actual = bpe.encode_documents(documents(spark, [word]), tokens).first()["token_ids"]
    assert actual == encoder.encode_ordinary(word)


def test_encodes_rows_with_duplicate_or_null_ids_independently(spark, tokens, encoder):
    rows = [(1, "one text"), (1, "one text"), (1, "another"), (None, "a third")]
    docs_df = create_small_dataframe(spark, rows, "doc_id long, text string")
    actual = [tuple(row) for row in bpe.encode_documents(docs_df, tokens).collect()]
    assert actual == [(*row, encoder.encode_ordinary(row[1])) for row in rows]


def test_decode_handles_partial_utf8_and_unknown_ids(spark, tokens):
    lead_byte_id = tokens.index(b"\xc3")
    rows = [([lead_byte_id],), ([-1, None, lead_byte_id, len(tokens)],), (None,)]
    ids_df = create_small_dataframe(spark, rows, "ids array<int>")
    decoded = (
        ids_df.select(bpe.decode_ids(F.col("ids"), tokens)).toArrow()[0].to_pylist()
    )
    assert decoded == [b"\xc3", b"\xc3", None]


def test_empty_input_returns_no_rows(spark, tokens):
    assert bpe.encode_documents(documents(spark, []), tokens).collect() == []

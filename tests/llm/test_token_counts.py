"""Compare token counts with the reference `tokenizers` library. All texts are synthetic."""

from __future__ import annotations

import os
import random
import string
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, documents, make_text
from tripwright.llm import queries, token_counts

FRAGMENTS = [
    *"ab.,'Ss1 \t\n\x0b\x1c\x85\xa0\u2003\u0301\u0338éÉßİΣ漢😀<=",
    *("'ll", "the", "<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>", "</w>"),
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def agrees(request):
    path = str(Path(os.environ["TOKENIZER_DIR"], request.param))
    counter = token_counts.load_token_counter(path)
    tokenizer = Tokenizer.from_file(path)

    def assert_counts_match(texts: list[str]) -> None:
        assert counter.count(
            pa.array(texts, pa.string())
        ).tolist() == reference_token_counts(tokenizer, texts)

    return assert_counts_match


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], token_counts.DEFAULT_FILE))
    )


def reference_token_counts(tokenizer: Tokenizer, texts) -> list[int]:
    return [
        len(tokenizer.encode(text or "", add_special_tokens=False)) for text in texts
    ]


def make_small_tokenizer(pre_tokenizer, **options) -> Tokenizer:
    tokens = ["a", "b", "c", "bc", "ab", "abc"]
    merges = [("b", "c"), ("a", "b"), ("ab", "c")]
    tokenizer = Tokenizer(models.BPE(dict(zip(tokens, range(6))), merges, **options))
    tokenizer.pre_tokenizer = pre_tokenizer
    return tokenizer


@settings(deadline=None, max_examples=60)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), max_size=40)
)
def test_counts_match_for_arbitrary_text_and_special_tokens(agrees, texts):
    agrees(texts)


def test_counts_match_for_every_bmp_character_at_split_boundaries(agrees):
    chars = [
        chr(code_point)
        for code_point in range(0x10000)
        if not 0xD800 <= code_point < 0xE000
    ]
    agrees(
        ["".join(f"a{c} {c}b.{c}," for c in chars[offset::64]) for offset in range(64)]
    )


def test_counts_match_for_long_words(agrees):
    letters = "".join(random.Random(0).choices(string.ascii_lowercase, k=100_000))
    runs = [
        unit * count
        for unit in ("a", "ab", "!", "é")
        for count in (*range(1, 70), 5_001)
    ]
    agrees([letters, *(letters[:size] for size in range(60, 70)), *runs])


def test_fast_path_applies_only_to_verified_single_tokens(monkeypatch):
    tokenizer = make_small_tokenizer(pre_tokenizers.Whitespace())
    counter = token_counts.TokenCounter(tokenizer.to_str())
    merged_words = []
    # The (b, c) merge has priority, so the vocabulary token "abc" is unreachable.
    assert sorted(counter.whole_tokens.to_pylist()) == ["a", "ab", "b", "bc", "c"]
    original_count = counter.merges.count
    monkeypatch.setattr(
        counter.merges,
        "count",
        lambda words: merged_words.extend(words.to_pylist()) or original_count(words),
    )
    texts = ["ab abc bc abc axb x"]
    assert (
        counter.count(pa.array(texts)).tolist()
        == reference_token_counts(tokenizer, texts)
        == [7]
    )
    assert merged_words == ["abc", "axb", "x"]


def test_rejects_unsupported_tokenizers():
    with pytest.raises(ValueError, match="beyond the end of a word"):
        token_counts.TokenCounter(
            make_small_tokenizer(pre_tokenizers.Digits()).to_str()
        )
    with pytest.raises(ValueError, match="dropout"):
        token_counts.TokenCounter(
            make_small_tokenizer(pre_tokenizers.Digits(), dropout=0.5).to_str()
        )


def test_count_tokens_preserves_edge_case_rows(spark, library):
    texts = [*EDGE_CASE_TEXTS, make_text(1, 60_000), "same row", "same row"]
    ids = [*range(len(texts) - 2), None, None]
    docs_df = documents(spark, texts, ids, n_tokens=texts)
    counter = token_counts.load_token_counter()
    counts_df = token_counts.count_tokens(docs_df, counter)
    assert counts_df.columns == docs_df.columns
    assert sorted(map(tuple, counts_df.collect()), key=repr) == sorted(
        zip(ids, texts, reference_token_counts(library, texts)), key=repr
    )
    assert token_counts.count_tokens(documents(spark, []), counter).collect() == []
    invalid_utf8_df = spark.sql("SELECT CAST(X'61FF20' AS STRING) AS text")
    assert [
        token_counts.count_tokens(invalid_utf8_df, counter).first().n_tokens
    ] == reference_token_counts(library, ["a\ufffd "])


def test_document_token_counts_matches_reference(spark, tmp_path, sample_dir, library):
    sample_texts = pq.read_table(f"{sample_dir}/documents.parquet")["text"].to_pylist()
    texts = [*sample_texts, *EDGE_CASE_TEXTS, "a " * 2_048, "a " * 2_049]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    result = queries.document_token_counts(spark, str(tmp_path))
    assert result.columns == ["doc_id", "n_bytes", "n_tokens", "over_limit"]
    assert {
        doc_id: tuple(row.values())[1:] for doc_id, row in collect_by_id(result).items()
    } == {
        doc_id: (len((text or "").encode()), count, count > 2_048)
        for doc_id, (text, count) in enumerate(
            zip(texts, reference_token_counts(library, texts))
        )
    }

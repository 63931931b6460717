"""Exact token counting without materializing token IDs.

Most pre-tokens encode to a single token. Vocabulary membership alone does not guarantee this,
because lower-rank merges can segment a string differently. Each vocabulary entry is therefore run
through BPE once at load time. Pre-tokens verified to be a single token count as 1, and BPE merges
are applied only to the rest.
"""

from __future__ import annotations

import itertools
import json
import os
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer, normalizers

from tripwright.llm.batches import (
    to_binary_array,
    sizes_to_offsets,
    byte_lengths,
    flatten_bytes,
    slice_by_size,
    sum_segments,
    make_text_udf,
    sanitise_text,
)
from tripwright.llm.merges import MergeTable

DEFAULT_FILE = "word_bpe_49k.json"

_SLICE_BYTES = 16 * 1024 * 1024
_DISTINCT_BYTES = 256 * 1024

_LATIN_LETTERS = [
    c for c in map(chr, (*range(0x80), *range(0xC0, 0x100))) if c.isalpha()
]
_LATIN_WORD = re.compile(f" ?[{''.join(_LATIN_LETTERS)}]+")

_UNSUPPORTED = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)

# One character from each class that a normalizer or split pattern may handle differently.
_PROBE_CHARACTERS = " \t\nasZé\N{COMBINING ACUTE ACCENT}漢1.,'-"


class TokenCounter:
    """Token counter that matches the ``tokenizers`` library, excluding added BOS/EOS tokens.

    ``tokenizer_json`` must define a BPE tokenizer whose pre-tokens end at word boundaries, as with
    the byte-level and end-of-word-suffix vocabularies; any other tokenizer raises an error. The
    library is used only for normalisation and pre-tokenization. A special token that appears in a
    text counts as one token.
    """

    def __init__(self, tokenizer_json: str):
        settings = json.loads(tokenizer_json)
        tokenizer = Tokenizer.from_str(tokenizer_json)
        _validate_bpe_settings(settings)
        self._normalizer = tokenizer.normalizer or normalizers.Sequence([])
        self._splitter = tokenizer.pre_tokenizer
        special_tokens = sorted(
            (token["content"] for token in settings["added_tokens"]), key=len
        )
        self._special = re.compile(
            "|".join(map(re.escape, reversed(special_tokens))) or "(?!)"
        )

        model = settings["model"]
        suffix = model.get("end_of_word_suffix") or ""
        merge_pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self.merges = MergeTable(model["vocab"], merge_pairs, suffix)
        word_end_tokens = (token for token in model["vocab"] if token.endswith(suffix))
        words = pa.array(
            [token.removesuffix(suffix) for token in word_end_tokens], pa.string()
        )
        self.whole_tokens = words.filter(self.merges.count(words) == 1)
        self._spelling = {
            ord(c): "".join(self._pre_tokens(c)) for c in (" ", *_LATIN_LETTERS)
        }
        self._require_local_splits(special_tokens)

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text, tokenizing each distinct chunk only once."""
        chunks, offsets = _chunks(texts)
        encoded = chunks.dictionary_encode()
        distinct = encoded.dictionary
        counts = np.zeros(len(encoded.dictionary), np.int64)
        for rows in slice_by_size(byte_lengths(distinct), _DISTINCT_BYTES):
            counts[rows] = self._count_chunks(
                distinct[rows].to_numpy(zero_copy_only=False)
            )
        return sum_segments(counts[encoded.indices.to_numpy()], offsets)

    def _count_chunks(self, chunks: np.ndarray) -> np.ndarray:
        pre_tokens = list(map(self._split_chunk, chunks))
        words = pa.array(itertools.chain.from_iterable(pre_tokens), pa.string())
        is_single_token = pc.or_(words.is_null(), pc.is_in(words, self.whole_tokens))
        counts = np.ones(len(words), np.int64)
        merge_indices = np.flatnonzero(~is_single_token.to_numpy(zero_copy_only=False))
        counts[merge_indices] = self.merges.count(words.take(merge_indices))
        return sum_segments(
            counts, sizes_to_offsets(np.fromiter(map(len, pre_tokens), np.int64))
        )

    def _split_chunk(self, chunk: str) -> list[str | None]:
        """Pre-tokenize a chunk. A Latin word is a single pre-token, so it bypasses the library."""
        if _LATIN_WORD.fullmatch(chunk):
            return [chunk.translate(self._spelling)]
        return self._pre_tokens(chunk)

    def _pre_tokens(self, text: str) -> list[str | None]:
        """Return the pre-tokens of a text, with None for each special token."""
        pre_tokens: list[str | None] = []
        for part in self._special.split(text):
            for word, _ in self._splitter.pre_tokenize_str(
                self._normalizer.normalize_str(part)
            ):
                pre_tokens.append(word)
            pre_tokens.append(None)
        return pre_tokens[:-1]

    def _require_local_splits(self, special_tokens: list[str]) -> None:
        trigrams = map("".join, itertools.product(_PROBE_CHARACTERS, repeat=3))
        bigrams = map("".join, itertools.product([" ", *_LATIN_LETTERS], repeat=2))
        for text in ("".join(trigrams), "".join(bigrams), "a".join(special_tokens)):
            chunks = _chunks(pa.array([text]))[0].to_pylist()
            chunked_pre_tokens = [
                word for chunk in chunks for word in self._split_chunk(chunk)
            ]
            if chunked_pre_tokens != self._pre_tokens(text):
                raise ValueError(
                    "the tokenizer's pre-tokens reach beyond the end of a word"
                )


def load_token_counter(path: str | None = None) -> TokenCounter:
    """Load a counter from a tokenizer JSON file (default: ``DEFAULT_FILE`` in ``TOKENIZER_DIR``)."""
    file = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE))
    return TokenCounter(file.read_text(encoding="utf-8"))


def count_tokens(
    docs: DataFrame, counter: TokenCounter, output_column: str = "n_tokens"
) -> DataFrame:
    """Add ``output_column`` with the token count of ``text``, without a shuffle.

    All rows are preserved, including duplicates, and an existing column of the same name is
    replaced. Null or empty text has 0 tokens, long text is never truncated, and invalid UTF-8 is
    counted as the replacement character. Empty input returns no rows.
    """
    count_udf = make_text_udf(
        lambda texts: {"n": counter.count(texts)}, "n long", _SLICE_BYTES
    )
    return docs.withColumn(output_column, count_udf(sanitise_text("text"))["n"])


def _chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts at guaranteed pre-token boundaries; return the chunks and per-text offsets.

    Splits occur before a space that follows a visible ASCII or Latin-1 character, and before a
    period or comma that follows a lowercase letter.
    """
    data, text_offsets = flatten_bytes(texts)
    prev_bytes, next_bytes = data[:-1], data[1:]
    is_visible = (prev_bytes > 0x20) & (prev_bytes < 0x7F)
    is_visible[1:] |= data[:-2] == 0xC3
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_visible & (next_bytes == ord(" "))
    punct_idx = np.flatnonzero((next_bytes == ord(".")) | (next_bytes == ord(",")))
    is_boundary[punct_idx + 1] = (prev_bytes[punct_idx] >= ord("a")) & (
        prev_bytes[punct_idx] <= ord("z")
    )
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_binary_array(data, boundaries).view(pa.string()), np.searchsorted(
        boundaries, text_offsets
    )


def _validate_bpe_settings(settings: dict) -> None:
    model = settings["model"]
    unsupported = {option for option in _UNSUPPORTED if model.get(option)}
    for token in settings["added_tokens"]:
        unsupported |= {
            option for option in ("single_word", "lstrip", "rstrip") if token[option]
        }
        if token["normalized"] and settings["normalizer"]:
            unsupported.add("normalized")
    if model["type"] != "BPE" or not settings["pre_tokenizer"]:
        raise ValueError("a BPE tokenizer with a pre-tokenizer is needed")
    if unsupported:
        raise ValueError(
            f"these tokenizer options are not supported: {sorted(unsupported)}"
        )

"""Whitespace tokenization and segment-level statistics for batches of texts."""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tripwright.llm.batches import (
    sizes_to_offsets,
    byte_lengths,
    flatten_bytes,
    sum_segments,
)

# Byte values per character class. A non-ASCII character is counted once, by its UTF-8 lead byte.
_CHARACTER_CLASSES = {
    "lower_chars": string.ascii_lowercase.encode(),
    "upper_chars": string.ascii_uppercase.encode(),
    "digit_chars": string.digits.encode(),
    "symbol_chars": b"#*$%&|<>",
    "pause_chars": b".,;:",
    "exclaiming_chars": b"!?",
    "wide_chars": bytes(range(0xC0, 0x100)),
}
_UTF8_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))

CHARACTER_COUNTS = (*_CHARACTER_CLASSES, "other_chars")
WORD_COUNTS = (
    "letterless_words",
    "shouted_words",
    "short_words",
    "long_words",
    "stuttered_words",
    "reused_words",
    "words_in_repeated_pairs",
    "words_in_repeated_triples",
)
RATE_FEATURES = ("log_words", "mean_word_chars", *CHARACTER_COUNTS, *WORD_COUNTS)


class TokenizedTexts:
    """Texts split on ASCII whitespace and dictionary-encoded as ``codes`` into a ``vocabulary``.

    The tokens of text ``i`` are ``codes[bounds[i]:bounds[i + 1]]``. Features that depend only on
    the token are computed once per vocabulary entry and then looked up.
    """

    def __init__(self, texts: pa.Array):
        token_lists = pc.ascii_split_whitespace(texts.fill_null(""))
        encoded = token_lists.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy()
        is_word = (byte_lengths(encoded.dictionary) > 0)[codes]
        self.vocabulary: pa.Array = encoded.dictionary
        self.codes = codes[is_word]
        self.bounds = sizes_to_offsets(is_word)[token_lists.offsets.to_numpy()]
        self.sizes = np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the source text for each token."""
        return np.repeat(np.arange(len(self.sizes)), self.sizes)


def count_segment_features(
    tokens: TokenizedTexts, offsets: np.ndarray
) -> dict[str, np.ndarray]:
    """Count character and word features in contiguous segments that cover all tokens.

    Repetition is detected across the whole text, not just within the segment.
    """
    text_indices = tokens.owners()
    repeats_previous = np.zeros(len(text_indices), bool)
    repeats_previous[1:] = (tokens.codes[1:] == tokens.codes[:-1]) & (
        text_indices[1:] == text_indices[:-1]
    )
    token_features = [
        column[tokens.codes] for column in _vocabulary_features(tokens.vocabulary)
    ]
    token_features += [
        repeats_previous,
        *_flag_repeated_ngrams(tokens, text_indices, longest=3),
    ]
    names = (*CHARACTER_COUNTS, *WORD_COUNTS)
    counts = {
        name: sum_segments(column, offsets)
        for name, column in zip(names, token_features, strict=True)
    }
    char_counts = sum(counts[name] for name in CHARACTER_COUNTS)
    return {"words": np.diff(offsets), "chars": char_counts, **counts}


def compute_rate_features(counts: dict[str, np.ndarray]) -> np.ndarray:
    """Return one row of ``RATE_FEATURES`` per segment. Empty segments yield zeros."""
    word_counts = np.maximum(counts["words"], 1)
    char_counts = np.maximum(counts["chars"], 1)
    columns = [np.log1p(counts["words"]), counts["chars"] / word_counts]
    columns += [counts[name] / char_counts for name in CHARACTER_COUNTS]
    columns += [counts[name] / word_counts for name in WORD_COUNTS]
    return np.column_stack(columns).astype(np.float32)


def count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Count each text's non-blank lines, and how many of them duplicate an earlier line."""
    line_lists = pc.split_pattern(texts.fill_null(""), "\n")
    lines = line_lists.flatten()
    has_word = byte_lengths(pc.ascii_trim_whitespace(lines)) > 0
    text_indices = pc.list_parent_indices(line_lists).to_numpy()[has_word]
    codes = lines.dictionary_encode().indices.to_numpy()[has_word]
    deduped_text_indices = np.unique(text_indices * len(lines) + codes) // len(lines)
    line_counts = np.bincount(text_indices, minlength=len(texts))
    return line_counts, line_counts - np.bincount(
        deduped_text_indices, minlength=len(texts)
    )


def _vocabulary_features(vocabulary: pa.Array) -> list[np.ndarray]:
    """Return each word's ``CHARACTER_COUNTS``, and the first four ``WORD_COUNTS`` as flags."""
    num_classes = len(CHARACTER_COUNTS) + 1
    byte_to_class = np.full(256, num_classes - 2)
    for class_index, class_bytes in enumerate(_CHARACTER_CLASSES.values()):
        byte_to_class[list(class_bytes)] = class_index
    byte_to_class[list(_UTF8_CONTINUATION_BYTES)] = num_classes - 1
    data, offsets = flatten_bytes(vocabulary)
    flat_indices = byte_to_class[data] * len(vocabulary) + np.repeat(
        np.arange(len(vocabulary)), np.diff(offsets)
    )
    count_matrix = np.bincount(
        flat_indices, minlength=num_classes * len(vocabulary)
    ).reshape(num_classes, -1)[:-1]
    class_counts = dict(zip(CHARACTER_COUNTS, count_matrix))
    word_lengths = count_matrix.sum(axis=0)
    lower = class_counts["lower_chars"]
    upper = class_counts["upper_chars"]
    has_no_letters = lower + upper + class_counts["wide_chars"] == 0
    return [
        *count_matrix,
        has_no_letters,
        (upper > 1) & (lower == 0),
        word_lengths <= 3,
        word_lengths >= 15,
    ]


def _flag_repeated_ngrams(
    tokens: TokenizedTexts, text_indices: np.ndarray, longest: int
) -> Iterator[np.ndarray]:
    """For each n up to ``longest``, yield a mask of the tokens in n-grams repeated within a text.

    A repeated n-gram must have a repeated prefix, so each pass prunes the candidate positions.
    """
    starts = np.arange(len(text_indices))
    ngram_ids = text_indices
    for n in range(1, longest + 1):
        in_bounds = starts + n <= tokens.bounds[text_indices[starts] + 1]
        starts = starts[in_bounds]
        ngram_keys = (
            ngram_ids[in_bounds] * len(tokens.vocabulary) + tokens.codes[starts + n - 1]
        )
        _, ngram_ids, ngram_counts = np.unique(
            ngram_keys, return_inverse=True, return_counts=True
        )
        is_repeated = ngram_counts[ngram_ids] > 1
        starts = starts[is_repeated]
        ngram_ids = ngram_ids[is_repeated]
        mask = np.zeros(len(text_indices), bool)
        for offset in range(n):
            mask[starts + offset] = True
        yield mask

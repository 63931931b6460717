"""Sliding word windows for counting phrases as window prefixes.

A window starts at a word and spans the next few, up to the end of its clause. Every occurrence of
a phrase is therefore the prefix of exactly one window. Each word in a window ends with a space.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard

from tripwright.llm.batches import (
    to_binary_array,
    sizes_to_offsets,
    expand_ranges,
    flatten_bytes,
    splitmix64,
)

# The bytes that end a clause, and those that only end a word.
CLAUSE_DELIMITERS = b".,;:!?\n\x0b\x0c\r"
WORD_DELIMITERS = b" \t"

_SPACE = ord(" ")


class TokenisedClauses:
    """The ASCII-lowercased words of some texts, dictionary-encoded as ``codes`` and ``vocabulary``.

    For each word, ``owners`` holds the index of its text, and ``left`` the number of words
    remaining in its clause, including itself.
    """

    def __init__(self, texts: pa.Array):
        data, offsets = flatten_bytes(
            pc.binary_join_element_wise(pc.ascii_lower(texts), "", ".")
        )
        byte_classes = np.zeros(256, np.uint8)
        byte_classes[list(WORD_DELIMITERS)], byte_classes[list(CLAUSE_DELIMITERS)] = (
            1,
            2,
        )
        delimiter_positions = np.flatnonzero(byte_classes[data])
        ends_clause = byte_classes[data[delimiter_positions]] == 2
        ends_word = np.diff(delimiter_positions, prepend=-1) > 1
        normalised = data.copy()
        normalised[delimiter_positions] = _SPACE
        words = (
            to_binary_array(normalised, np.append(0, delimiter_positions + 1))
            .filter(ends_word)
            .dictionary_encode()
        )
        self.vocabulary: pa.Array = words.dictionary
        self.codes = words.indices.to_numpy()
        word_offsets = np.searchsorted(delimiter_positions[ends_word], offsets)
        self.owners = np.repeat(np.arange(len(texts)), np.diff(word_offsets))
        clause_ids = sizes_to_offsets(ends_clause)[:-1][ends_word]
        self.left = np.cumsum(np.bincount(clause_ids))[clause_ids] - np.arange(
            len(clause_ids)
        )

    def word_counts(self) -> tuple[pa.Array, np.ndarray]:
        return strip_trailing_space(self.vocabulary), np.bincount(self.codes)

    def families(self, num_families: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start of each bigram and its family, one of ``num_families`` hash buckets."""
        starts = np.flatnonzero(self.left > 1)
        words = self.vocabulary.to_numpy(zero_copy_only=False)
        word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64)
        bigram_hashes = (
            splitmix64(word_hashes)[self.codes[starts]]
            ^ word_hashes[self.codes[starts + 1]]
        )
        return starts, (bigram_hashes % np.uint64(num_families)).astype(np.int64)

    def windows(self, starts: np.ndarray, max_words: int) -> pa.Array:
        """Return the window at each start, with its trailing space replaced by a newline."""
        sizes = np.minimum(self.left[starts], max_words)
        data, offsets = flatten_bytes(
            self.vocabulary.take(self.codes[expand_ranges(starts, sizes)])
        )
        data = data.copy()
        offsets = offsets[sizes_to_offsets(sizes)]
        data[offsets[1:] - 1] = ord("\n")
        return to_binary_array(data, offsets)


def serialise_windows(
    windows: pa.Array, shards: np.ndarray
) -> Iterator[tuple[int, bytes, bytes]]:
    """Yield each shard's id with its distinct windows and their counts, compressed for shuffling."""
    encoded = windows.dictionary_encode()
    compress = zstandard.ZstdCompressor(1).compress
    shard_ids, shard_indices = np.unique(shards, return_inverse=True)
    keys, weights = np.unique(
        shard_indices << 32 | encoded.indices.to_numpy(), return_counts=True
    )
    data, offsets = flatten_bytes(encoded.dictionary.take(keys & 0xFFFFFFFF))
    shard_offsets = np.searchsorted(keys >> 32, np.arange(len(shard_ids) + 1))
    for shard_id, start, stop in zip(
        shard_ids.tolist(), shard_offsets, shard_offsets[1:]
    ):
        text = data[offsets[start] : offsets[stop]]
        counts = weights[start:stop].astype(np.uint32)
        yield shard_id, compress(text), compress(counts)


class WindowShard:
    """A shard's windows and their counts, deserialised from ``serialise_windows`` output."""

    def __init__(self, texts: Sequence[bytes], weights: Sequence[bytes]):
        decompress = zstandard.ZstdDecompressor().decompress
        self._data = np.frombuffer(bytearray().join(map(decompress, texts)), np.uint8)
        self._weights = np.frombuffer(b"".join(map(decompress, weights)), np.uint32)
        delimiter_positions = np.flatnonzero(
            (self._data == _SPACE) | (self._data == ord("\n"))
        )
        self._first_words = np.append(
            0, np.flatnonzero(self._data[delimiter_positions] != _SPACE) + 1
        )
        self._word_starts = np.append(0, delimiter_positions + 1)
        self._sizes = np.diff(self._first_words)

    def mine(self, min_support: int) -> Iterator[tuple[pa.Array, np.ndarray]]:
        """Yield, for each length, the phrases that meet ``min_support`` and their counts.

        A phrase is no more frequent than its prefix, so each pass prunes the windows to scan.
        """
        active, length = np.arange(len(self._sizes)), 2
        while len(active):
            phrases = self._prefixes(active, length).dictionary_encode()
            codes = phrases.indices.to_numpy()
            counts = self._tally(codes, active, len(phrases.dictionary))
            is_frequent = counts >= min_support
            yield phrases.dictionary.filter(is_frequent), counts[is_frequent]
            active = active[is_frequent[codes] & (self._sizes[active] > length)]
            length = length + 1

    def count(self, phrases: pa.Array) -> np.ndarray:
        """Count each of the distinct ``phrases``, which must include all their multi-word prefixes."""
        counts = np.zeros(len(phrases), np.int64)
        active, length = np.arange(len(self._sizes)), 2
        while len(active):
            codes = (
                pc.index_in(self._prefixes(active, length), phrases)
                .fill_null(-1)
                .to_numpy()
            )
            active = active[codes >= 0]
            counts += self._tally(codes[codes >= 0], active, len(phrases))
            active = active[self._sizes[active] > length]
            length = length + 1
        return counts

    def _prefixes(self, window_indices: np.ndarray, length: int) -> pa.Array:
        first_words = self._first_words[window_indices]
        byte_ranges = (
            self._word_starts[first_words],
            self._word_starts[first_words + length] - 1,
        )
        prefixes_and_gaps = to_binary_array(
            self._data, np.column_stack(byte_ranges).ravel()
        )
        return prefixes_and_gaps.take(np.arange(0, len(prefixes_and_gaps), 2)).view(
            pa.string()
        )

    def _tally(
        self, codes: np.ndarray, window_indices: np.ndarray, num_phrases: int
    ) -> np.ndarray:
        return np.bincount(codes, self._weights[window_indices], num_phrases).astype(
            np.int64
        )


def strip_trailing_space(values: pa.Array) -> pa.Array:
    """Remove the trailing space from each value."""
    return pc.binary_slice(values, 0, -1).view(pa.string())

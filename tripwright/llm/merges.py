"""Vectorised byte-pair encoding (BPE) token counting for batches of words."""

from __future__ import annotations

import heapq
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tripwright.llm.batches import sizes_to_offsets, flatten_bytes

_NO_MERGE = np.iinfo(np.int32).max

# Vectorised merging is quadratic in word length, so longer words fall back to a heap.
_MAX_VECTORISED_LENGTH = 64


class MergeTable:
    """The merge rules of a BPE vocabulary, applied lowest rank first and leftmost on ties.

    ``suffix`` is the end-of-word marker. Out-of-vocabulary characters are skipped.
    """

    def __init__(
        self, ids: Mapping[str, int], pairs: Sequence[Sequence[str]], suffix: str = ""
    ):
        self._width = max(ids.values()) + 1
        self._ranks = {
            ids[a] * self._width + ids[b]: rank for rank, (a, b) in enumerate(pairs)
        }
        self._merged = np.array([ids[a + b] for a, b in pairs], np.int64)
        self._pairs = pa.array(self._ranks.keys(), pa.int64())
        self._pair_ranks = np.array([*self._ranks.values(), _NO_MERGE])
        characters = {token[0] for token in ids if token[1:] in ("", suffix)}
        # The last column is a sentinel for code points above the highest known character.
        self._symbols = np.full((2, max(map(ord, characters)) + 2), -1)
        for character in characters:
            symbol_ids = ids.get(character, -1), ids.get(character + suffix, -1)
            self._symbols[:, ord(character)] = symbol_ids

    def count(self, words: pa.Array) -> np.ndarray:
        """Return the token count of each word."""
        symbols, word_indices = self._spell(words)
        counts = np.bincount(word_indices, minlength=len(words))
        is_long = counts > _MAX_VECTORISED_LENGTH
        offsets = sizes_to_offsets(counts)
        for i in np.flatnonzero(is_long):
            counts[i] = self._count_by_heap(
                symbols[offsets[i] : offsets[i + 1]].tolist()
            )
        in_short_word = ~is_long[word_indices]
        self._merge_in_step(symbols[in_short_word], word_indices[in_short_word], counts)
        return counts

    def _spell(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the initial, unmerged symbol IDs of all words, and each symbol's word index."""
        code_points = np.frombuffer(
            flatten_bytes(words)[0].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        word_indices = np.repeat(
            np.arange(len(words)), pc.utf8_length(words).to_numpy()
        )
        is_last = np.diff(word_indices, append=len(words)) > 0
        symbols = self._symbols[
            is_last.astype(int), code_points.clip(max=self._symbols.shape[1] - 1)
        ]
        return symbols[symbols >= 0], word_indices[symbols >= 0]

    def _rank_at(
        self, symbols: np.ndarray, word_indices: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Return the merge rank of the symbol pair starting at each position."""
        next_positions = np.minimum(positions + 1, len(symbols) - 1)
        in_word = (next_positions > positions) & (
            word_indices[next_positions] == word_indices[positions]
        )
        keys = np.where(
            in_word, symbols[positions] * self._width + symbols[next_positions], -1
        )
        return self._pair_ranks[pc.index_in(keys, self._pairs).fill_null(-1).to_numpy()]

    def _merge_in_step(
        self, symbols: np.ndarray, word_indices: np.ndarray, counts: np.ndarray
    ) -> None:
        """Apply one merge per word per iteration until none remain, updating ``counts`` in place."""
        ranks = self._rank_at(symbols, word_indices, np.arange(len(symbols)))
        active_words = word_indices[np.diff(word_indices, prepend=-1) > 0]
        while len(active_words):
            sizes = counts[active_words]
            best_pairs = np.minimum.reduceat(
                ranks << 32 | np.arange(len(ranks)), sizes_to_offsets(sizes)[:-1]
            )
            has_merge = best_pairs >> 32 != _NO_MERGE
            positions = best_pairs[has_merge] & 0xFFFFFFFF
            active_words = active_words[has_merge]
            symbols[positions] = self._merged[ranks[positions]]
            counts[active_words] -= 1
            keep_mask = np.repeat(has_merge, sizes)
            keep_mask[positions + 1] = False
            keep_indices = np.flatnonzero(keep_mask)
            symbols = symbols[keep_indices]
            word_indices = word_indices[keep_indices]
            ranks = ranks[keep_indices]
            positions += (
                sizes_to_offsets(counts[active_words])[:-1]
                - sizes_to_offsets(sizes)[:-1][has_merge]
            )
            stale_positions = np.concatenate([np.maximum(positions - 1, 0), positions])
            ranks[stale_positions] = self._rank_at(
                symbols, word_indices, stale_positions
            )

    def _count_by_heap(self, symbols: list[int]) -> int:
        count = end = len(symbols)
        prev_pos = list(range(-1, end))
        next_pos = list(range(1, end + 1))

        def get_pair_rank(pos: int) -> int | None:
            if pos < 0 or next_pos[pos] == end:
                return None
            return self._ranks.get(symbols[pos] * self._width + symbols[next_pos[pos]])

        heap = sorted(
            rank * end + pos
            for pos in range(end)
            if (rank := get_pair_rank(pos)) is not None
        )
        while heap:
            rank, pos = divmod(heapq.heappop(heap), end)
            if get_pair_rank(pos) != rank:
                continue
            removed_pos, symbols[pos], count = (
                next_pos[pos],
                int(self._merged[rank]),
                count - 1,
            )
            next_pos[pos], next_pos[removed_pos] = next_pos[removed_pos], end
            prev_pos[next_pos[pos]] = pos
            for pair_start in (prev_pos[pos], pos):
                if (rank := get_pair_rank(pair_start)) is not None:
                    heapq.heappush(heap, rank * end + pair_start)
        return count

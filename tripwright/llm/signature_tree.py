"""Set-similarity self-join using dual-tree traversal over token bitmaps."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from tripwright.llm.batches import sizes_to_offsets, sum_segments

_BITS_PER_TOKEN = 16
_PAIRS_AT_ONCE = 1024
_WORDS_AT_ONCE = 1 << 20


@dataclass(frozen=True)
class TreeLevel:
    """One level of the tree. Node ``i`` is the parent of nodes ``2i`` and ``2i + 1`` below it.

    Each node stores the bitwise OR of its sets' ``bitmaps``, their minimum and maximum sizes, and
    ``hidden``, the maximum number of tokens that any one of its sets loses to bit collisions.
    """

    bitmaps: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray
    hidden: np.ndarray

    def above(self) -> TreeLevel:
        pair_starts = np.arange(0, len(self.hidden), 2)
        return TreeLevel(
            np.bitwise_or.reduceat(self.bitmaps, pair_starts),
            np.minimum.reduceat(self.smallest, pair_starts),
            np.maximum.reduceat(self.largest, pair_starts),
            np.maximum.reduceat(self.hidden, pair_starts),
        )

    def may_link(
        self, a: np.ndarray, b: np.ndarray, threshold_percent: int
    ) -> np.ndarray:
        """Return whether each node pair's Jaccard similarity upper bound meets the threshold."""
        overlap = np.bitwise_count(self.bitmaps[a] & self.bitmaps[b]).sum(
            axis=1, dtype=np.int64
        )
        overlap += np.minimum(self.hidden[a], self.hidden[b])
        overlap = np.minimum(overlap, np.minimum(self.largest[a], self.largest[b]))
        total_size = np.maximum(self.smallest[a], overlap) + np.maximum(
            self.smallest[b], overlap
        )
        return 100 * overlap >= threshold_percent * (total_size - overlap)


class SignatureTree:
    """A binary tree over non-empty sets, given as concatenated ``tokens`` and per-set ``sizes``.

    Sets with the same ``groups`` value are known to be connected and are placed in adjacent leaves.
    Sets are otherwise ordered by smallest shared token and then size, which keeps bitmaps sparse.
    """

    def __init__(self, tokens: np.ndarray, sizes: np.ndarray, groups: np.ndarray):
        _, codes, token_counts = np.unique(
            tokens, return_inverse=True, return_counts=True
        )
        # A token that occurs in only one set cannot contribute to an overlap, so it gets no bit.
        is_shared = token_counts[codes] > 1
        self._codes = (np.cumsum(token_counts > 1) - 1)[codes[is_shared]]
        shared_counts = sum_segments(is_shared, sizes_to_offsets(sizes))
        self._bounds = sizes_to_offsets(shared_counts)
        self._sizes = sizes
        self._marks = np.zeros(len(token_counts), bool)

        n_bits = min(
            int((token_counts > 1).sum()),
            _BITS_PER_TOKEN * len(self._codes) // len(sizes),
        )
        n_words = n_bits // 64 + 1
        bitmaps = np.zeros((len(sizes), n_words), np.uint64)
        bit_positions = self._codes % (64 * n_words)
        bitmap_idx = (
            np.repeat(np.arange(len(sizes)), shared_counts),
            bit_positions // 64,
        )
        np.bitwise_or.at(
            bitmaps, bitmap_idx, np.uint64(1) << (bit_positions % 64).astype(np.uint64)
        )
        collisions = shared_counts - np.bitwise_count(bitmaps).sum(
            axis=1, dtype=np.int64
        )

        _, roots, group_idx, group_sizes = np.unique(groups, True, True, True)
        self._parents = roots[group_idx]
        min_codes = np.append(self._codes, 0)[self._bounds[:-1]]
        self._leaves = np.lexsort(
            (sizes, min_codes, np.where(group_sizes[group_idx] > 1, group_idx, -1))
        )
        leaf_columns = (
            column[self._leaves] for column in (bitmaps, sizes, sizes, collisions)
        )
        self._levels = [TreeLevel(*leaf_columns)]
        while len(self._levels[-1].hidden) > 2:
            self._levels.append(self._levels[-1].above())
        self._chunk = max(min(_PAIRS_AT_ONCE, _WORDS_AT_ONCE // n_words), 1)

    def links(
        self, threshold_percent: int, every: bool
    ) -> Iterator[tuple[int, int, int]]:
        """Yield ``(a, b, overlap)`` for set pairs whose Jaccard similarity meets the threshold.

        If ``every`` is false, only edges that merge two groups are yielded, and node pairs within
        a single group are also pruned. The resulting groups are the same, but a large cluster of
        near-duplicates costs about one comparison per set instead of one per pair.
        """
        # Any two leaves descend from exactly one sibling pair. Process the lowest levels first.
        stack = []
        for height, level in reversed(list(enumerate(self._levels))):
            left = np.arange(0, len(level.hidden) - 1, 2)
            stack.append((height, left, left + 1))
        labels = self._node_groups()
        while stack:
            height, a, b = stack.pop()
            if len(a) > self._chunk:
                stack.append((height, a[self._chunk :], b[self._chunk :]))
                a, b = a[: self._chunk], b[: self._chunk]
            if not every:
                is_cross_group = (labels[height][a] < 0) | (
                    labels[height][a] != labels[height][b]
                )
                a, b = a[is_cross_group], b[is_cross_group]
            is_candidate = self._levels[height].may_link(a, b, threshold_percent)
            a, b = a[is_candidate], b[is_candidate]
            if height and len(a):
                a = (2 * a[:, None] + [0, 0, 1, 1]).ravel()
                b = (2 * b[:, None] + [0, 1, 0, 1]).ravel()
                in_bounds = b < len(self._levels[height - 1].hidden)
                stack.append((height - 1, a[in_bounds], b[in_bounds]))
            elif edges := list(
                self._verify(self._leaves[a], self._leaves[b], threshold_percent, every)
            ):
                yield from edges
                labels = labels if every else self._node_groups()

    def leaders(self) -> np.ndarray:
        """Return each set's union-find root: the lowest index in its group, given edges so far."""
        while not np.array_equal(
            grandparents := self._parents[self._parents], self._parents
        ):
            self._parents = grandparents
        return self._parents

    def _node_groups(self) -> list[np.ndarray]:
        """Return each node's group label by level, or -1 if its sets span multiple groups."""
        labels = [self.leaders()[self._leaves]]
        for _ in self._levels[1:]:
            pair_starts = np.arange(0, len(labels[-1]), 2)
            min_labels = np.minimum.reduceat(labels[-1], pair_starts)
            labels.append(
                np.where(
                    min_labels == np.maximum.reduceat(labels[-1], pair_starts),
                    min_labels,
                    -1,
                )
            )
        return labels

    def _verify(
        self, left, right, threshold_percent: int, every: bool
    ) -> Iterator[tuple[int, int, int]]:
        for a, b in zip(left.tolist(), right.tolist()):
            min_root, max_root = sorted((self._leader(a), self._leader(b)))
            if every or min_root != max_root:
                codes_a, codes_b = (
                    self._codes[self._bounds[i] : self._bounds[i + 1]] for i in (a, b)
                )
                self._marks[codes_a] = True
                overlap = np.count_nonzero(self._marks[codes_b])
                self._marks[codes_a] = False
                if 100 * overlap >= threshold_percent * (
                    self._sizes[a] + self._sizes[b] - overlap
                ):
                    self._parents[max_root] = min_root
                    yield a, b, int(overlap)

    def _leader(self, member: int) -> int:
        while (parent := self._parents[member]) != member:
            self._parents[member] = self._parents[parent]
            member = parent
        return member

"""Per-shard Burrows-Wheeler transforms (BWT) of strings, merged by interleave refinement.

Each string is a sequence of 64-bit symbols with a unique terminator. The merge follows Holt and
McMillan, "Merging of Multi-String BWTs with Applications" (2014). Longest common prefix (LCP)
computation and the skipping of resolved rows follow Egidi and Manzini, "Lightweight BWT and LCP
Merging via the Gap Algorithm" (2017).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from tripwright.llm.batches import sizes_to_offsets


@dataclass(frozen=True)
class ShardBWT:
    """The BWT of one shard: one row per suffix, in sorted order, terminators first.

    ``opens`` flags the rows whose suffix is a whole string. ``symbols`` holds the symbol preceding
    the suffix for all other rows. ``sizes`` holds the string lengths.
    """

    symbols: np.ndarray
    opens: np.ndarray
    sizes: np.ndarray


@dataclass(frozen=True)
class MergedBWT:
    """The merged suffix order of several shards, exact up to a given prefix depth.

    ``interleave`` lists the shards' rows in merged order, and ``common`` is the LCP array, capped
    at the depth. ``symbols`` is the concatenation of all strings, recovered by inverting the
    transforms, and ``rows`` maps each position in it to the row of the suffix starting there.
    """

    interleave: np.ndarray
    common: np.ndarray
    symbols: np.ndarray
    rows: np.ndarray

    def repeated_intervals(self, depth: int) -> np.ndarray:
        """Assign one id to suffixes that share their first ``depth`` symbols, or -1 if unique."""
        intervals = np.cumsum(self.common < depth)
        intervals[np.bincount(intervals)[intervals] == 1] = -1
        by_row = np.empty_like(intervals)
        by_row[self.interleave] = intervals
        return by_row[self.rows]


def transform(symbols: np.ndarray, sizes: np.ndarray) -> ShardBWT:
    """Compute the BWT of one shard, sorting its suffixes by prefix doubling."""
    terminators = np.cumsum(sizes + 1) - 1
    num_rows = len(symbols) + len(sizes)
    is_symbol = np.ones(num_rows, bool)
    is_symbol[terminators] = False
    ranks = np.empty(num_rows, np.int64)
    ranks[terminators] = np.arange(len(sizes))
    ranks[is_symbol] = len(sizes) + np.unique(symbols, return_inverse=True)[1]
    prefix_len = 1
    while ranks.max() < num_rows - 1:
        ranks = np.unique(
            ranks * num_rows + np.roll(ranks, -prefix_len), return_inverse=True
        )[1]
        prefix_len *= 2
    prev_positions = np.empty(num_rows, np.int64)
    prev_positions[ranks] = np.arange(num_rows) - 1
    is_string_start = ~is_symbol[prev_positions]
    symbol_indices = np.cumsum(is_symbol) - 1
    return ShardBWT(
        symbols[symbol_indices[prev_positions[~is_string_start]]],
        is_string_start,
        sizes,
    )


def merge(shards: Sequence[ShardBWT], depth: int) -> MergedBWT:
    """Interleave the shards' rows until they are sorted by their first ``depth`` symbols.

    After pass h, rows that share h symbols form a block. The next pass sorts each block by the
    blocks of the successor suffixes. Each shard's rows are already in that order, so a pass only
    merges one sorted run per shard; suffixes are never compared or re-sorted. A boundary that first
    appears in pass h + 1 marks an LCP of exactly h, and a row in a singleton block is resolved.
    """
    alphabet, first_symbols, successors, terminators = _build_suffix_links(shards)
    num_rows = len(first_symbols)
    interleave = np.arange(num_rows)
    blocks = np.zeros(num_rows, np.int64)
    lcp = np.full(num_rows, depth)
    unresolved = np.arange(num_rows)
    slots = np.arange(num_rows)
    is_resolved = np.zeros(num_rows, bool)
    for prefix_len in range(depth):
        keys = (
            blocks[unresolved] * num_rows + blocks[successors[unresolved]]
            if prefix_len
            else first_symbols
        )
        order = np.argsort(keys, kind="stable")
        rows, keys = unresolved[order], keys[order]
        is_boundary = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        block_starts = slots[is_boundary[:-1]]
        interleave[slots] = rows
        blocks[rows] = np.repeat(block_starts, np.diff(np.flatnonzero(is_boundary)))
        lcp[block_starts] = np.minimum(lcp[block_starts], prefix_len)
        is_singleton = is_boundary[:-1] & is_boundary[1:]
        is_resolved[rows[is_singleton]] = True
        unresolved = unresolved[~is_resolved[unresolved]]
        slots = slots[~is_singleton]
        if not len(slots):
            break
    rows = _locate_suffix_rows(
        successors, terminators, np.concatenate([shard.sizes for shard in shards])
    )
    return MergedBWT(
        interleave, lcp, alphabet[first_symbols[rows] - len(terminators)], rows
    )


def _build_suffix_links(shards: Sequence[ShardBWT]) -> tuple[np.ndarray, ...]:
    """Derive each row's first symbol and the row of its successor suffix (inverse LF mapping).

    The successor of the k-th row that starts with a symbol is the k-th row preceded by that symbol.
    Returns the combined alphabet, first symbols, successor rows and terminator rows.
    """
    alphabet, codes = np.unique(
        np.concatenate([s.symbols for s in shards]), return_inverse=True
    )
    string_offsets = sizes_to_offsets([len(shard.sizes) for shard in shards])
    code_offsets = sizes_to_offsets([len(shard.symbols) for shard in shards])
    first_symbols = []
    successors = []
    terminators = []
    for i, shard in enumerate(shards):
        shard_codes = codes[code_offsets[i] : code_offsets[i + 1]]
        order = np.argsort(shard_codes, kind="stable")
        row_offset = string_offsets[i] + code_offsets[i]
        string_ids = np.arange(len(shard.sizes))
        terminators.append(row_offset + string_ids)
        first_symbols += [
            string_offsets[i] + string_ids,
            string_offsets[-1] + shard_codes[order],
        ]
        successors += [
            row_offset + string_ids,
            row_offset + np.flatnonzero(~shard.opens)[order],
        ]
    return alphabet, *map(np.concatenate, (first_symbols, successors, terminators))


def _locate_suffix_rows(
    successors: np.ndarray, terminators: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Return the row of the suffix at each position by traversing all strings backwards at once."""
    non_terminators = np.flatnonzero(successors != np.arange(len(successors)))
    predecessors = np.empty_like(successors)
    predecessors[successors[non_terminators]] = non_terminators
    offsets = sizes_to_offsets(sizes)
    rows = np.empty(offsets[-1], np.int64)
    cursors = terminators
    positions = offsets[1:]
    starts = offsets[:-1]
    while (active := positions > starts).any():
        cursors = predecessors[cursors[active]]
        positions = positions[active] - 1
        starts = starts[active]
        rows[positions] = cursors
    return rows

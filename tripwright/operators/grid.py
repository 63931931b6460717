"""Grid-based neighbour search within a partition, allowing large tiles and little replication."""

from __future__ import annotations

import itertools
import sys
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_RANK_BITS = 28
_COMPARISON_BATCH_SIZE = 200_000


def find_candidate_pairs(
    batches: Iterator[pa.RecordBatch],
    angles: Mapping[str, float],
    before: int,
    after: int,
) -> Iterator[pa.RecordBatch]:
    """Pair each query row (``asks``) with the target rows in its ``block`` that have a higher id.

    Every pair within the time window and the ``angles`` of the point columns is emitted once, with
    possibly a few false positives. The output has both rows' columns except ``asks`` and ``block``.
    """
    if not (batches := [batch for batch in batches if batch.num_rows]):
        return
    (rows,) = pa.Table.from_batches(batches).combine_chunks().to_batches()
    is_query, block, ids, times = (
        rows[name].to_numpy(zero_copy_only=False)
        for name in ("asks", "block", "id", "at")
    )
    planes = [
        _project_to_tangent_plane(rows[column]) / angle
        for column, angle in angles.items()
    ]
    rows = rows.drop_columns(["asks", "block"])
    names = [*rows.schema.names, *(f"other_{name}" for name in rows.schema.names)]
    for left, right in _adjacent_cell_pairs(
        np.concatenate(planes), is_query, block, times, before, after
    ):
        is_candidate = (ids[left] < ids[right]) & (block[left] == block[right])
        left = left[is_candidate]
        right = right[is_candidate]
        for x, y in planes:
            in_radius = (x[left] - x[right]) ** 2 + (y[left] - y[right]) ** 2 <= 1
            left, right = left[in_radius], right[in_radius]
        if len(left):
            yield pa.record_batch(
                [*rows.take(left).columns, *rows.take(right).columns], names
            )


def _project_to_tangent_plane(points: pa.StructArray) -> np.ndarray:
    """Project points onto the tangent plane at the first point. Distances never increase."""
    lat, lon = (np.radians(points.field(axis).to_numpy()) for axis in ("lat", "lon"))
    east = np.cos(lat) * np.sin(lon - lon[0])
    outward = np.cos(lat) * np.cos(lon - lon[0])
    return np.stack([east, np.sin(lat) * np.cos(lat[0]) - outward * np.sin(lat[0])])


def _adjacent_cell_pairs(
    axes: np.ndarray,
    is_query: np.ndarray,
    block: np.ndarray,
    times: np.ndarray,
    before: int,
    after: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row indices of pairs in the time window, including all at most 1 apart on each axis.

    Cells are 2 wide, so a query overlaps two per axis. A key packs the cell into its high bits and
    the time rank into its low bits. Keys of distant cells may collide; adjacent cells never do.
    """
    bits_per_axis = (64 - _RANK_BITS) // len(axes)
    strides = 1 << (_RANK_BITS + bits_per_axis * np.arange(len(axes)))

    def encode_cells(rows: np.ndarray, offset: int) -> np.ndarray:
        cell_coords = np.floor((axes[:, rows] + offset) / 2).astype(np.int64)
        return (block[rows] << _RANK_BITS) + strides @ cell_coords

    queries = np.flatnonzero(is_query)
    targets = np.flatnonzero(~is_query)
    targets = targets[np.argsort(times[targets])]
    lows = encode_cells(queries, -1) + np.searchsorted(
        times[targets], times[queries] - before, "left"
    )
    highs = encode_cells(queries, -1) + np.searchsorted(
        times[targets], times[queries] + after, "right"
    )
    keys = encode_cells(targets, 0) + np.arange(len(targets))
    target_order = np.argsort(keys)
    query_order = np.argsort(lows)
    keys, targets = keys[target_order], targets[target_order]
    lows, highs, queries = lows[query_order], highs[query_order], queries[query_order]
    for corner in itertools.product((0, 1), repeat=len(axes)):
        starts, stops = (
            np.searchsorted(keys, bound + strides @ corner) for bound in (lows, highs)
        )
        cum_counts = np.cumsum(stops - starts)
        for start in range(0, cum_counts.max(initial=0), _COMPARISON_BATCH_SIZE):
            pair_idx = np.arange(
                start, min(start + _COMPARISON_BATCH_SIZE, cum_counts[-1])
            )
            query_idx = np.searchsorted(cum_counts, pair_idx, "right")
            yield queries[query_idx], targets[
                stops[query_idx] - cum_counts[query_idx] + pair_idx
            ]

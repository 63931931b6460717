"""Sequential steps of the matching operators, run on Arrow data inside Spark tasks.

Each choice in a greedy matching depends on the previous ones, which no SQL operator can express.
Spark partitions the input and resolves conflicts between tasks.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _iter_rows(batch: pa.RecordBatch, *names: str) -> Iterator[tuple]:
    return zip(*(batch[name].to_numpy(zero_copy_only=False).tolist() for name in names))


def _to_int64_batch(rows: list[tuple], *names: str) -> pa.RecordBatch:
    columns = np.array(rows, dtype=np.int64).reshape(-1, len(names)).T
    return pa.record_batch(dict(zip(names, columns)))


def _unit_vectors(table: pa.Table) -> np.ndarray:
    lat = np.radians(table["lat"].to_numpy())
    lon = np.radians(table["lon"].to_numpy())
    return np.column_stack(
        [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)]
    )


def match_nearest_offers(
    requests: pa.Table, offers: pa.Table, max_angle: float, before: int, after: int
) -> pa.Table:
    """Match each request, in time order, to the nearest unmatched offer with enough capacity."""
    sort_keys = [("at", "ascending"), ("id", "ascending")]
    requests = requests.sort_by(sort_keys)
    offers = offers.sort_by(sort_keys)
    request_times = requests["at"].to_numpy()
    offer_times = offers["at"].to_numpy()
    starts = np.searchsorted(offer_times, request_times - before, side="left")
    stops = np.searchsorted(offer_times, request_times + after, side="right")
    request_sizes = requests["size"].to_numpy()
    capacities = offers["size"].to_numpy()
    max_squared_chord = (2 * np.sin(max_angle / 2)) ** 2

    # One dot product gives |offer|^2 - 2 offer.request. A nearby origin preserves precision.
    request_xyz = _unit_vectors(requests)
    offer_xyz = _unit_vectors(offers)
    origin = request_xyz[0].copy() if requests.num_rows else 0.0
    request_xyz = request_xyz - origin
    offer_xyz = offer_xyz - origin
    offer_terms = np.column_stack([offer_xyz, (offer_xyz**2).sum(axis=1)])
    weights = np.column_stack([-2 * request_xyz, np.ones(requests.num_rows)])
    request_squared_norms = (request_xyz**2).sum(axis=1)

    matched_requests = []
    matched_offers = []
    squared_chords = []
    eligible = np.flatnonzero(starts < stops)
    for request_idx, start, stop in zip(
        eligible.tolist(), starts[eligible].tolist(), stops[eligible].tolist()
    ):
        scores = offer_terms[start:stop].dot(weights[request_idx])
        if request_sizes[request_idx] > 1:
            scores[capacities[start:stop] < request_sizes[request_idx]] = np.inf
        nearest = scores.argmin()
        squared_chord = scores[nearest] + request_squared_norms[request_idx]
        if squared_chord <= max_squared_chord:
            offer_terms[start + nearest, 3] = np.inf
            matched_requests.append(request_idx)
            matched_offers.append(start + nearest)
            squared_chords.append(squared_chord)
    return pa.table(
        {
            "tile": requests["tile"].to_numpy()[matched_requests],
            "id": requests["id"].to_numpy()[matched_requests],
            "other_id": offers["id"].to_numpy()[matched_offers],
            "apart": np.array(squared_chords, dtype=np.float64),
        }
    )


def vote_for_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Scan pairs in rank order and emit one vote per endpoint that is certain to select the pair.

    A task sees every pair of the endpoints it owns. If an endpoint's best pair crosses to another
    task, it is undecided for the rest of the scan, as is any endpoint that would select it.
    """
    matched, undecided = set(), set()
    for batch in batches:
        votes = []
        for low, high, owns_low, owns_high in _iter_rows(
            batch, "low", "high", "owns_low", "owns_high"
        ):
            if low in matched or high in matched:
                continue
            owned_ids = (
                (low, high)
                if owns_low and owns_high
                else (low,) if owns_low else (high,)
            )
            can_vote = undecided.isdisjoint(owned_ids)
            if can_vote:
                votes.append((low, high, len(owned_ids)))
            (matched if can_vote and len(owned_ids) == 2 else undecided).update(
                owned_ids
            )
        yield _to_int64_batch(votes, "low", "high", "votes")


def pair_in_id_order(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Scan each run in id order, pairing each row with the lowest pending id within ``window``.

    A row with no match becomes pending. Pending rows are more than ``window`` apart, so each time
    bucket holds at most one.
    """
    current_run, pending = None, {}
    for batch in batches:
        pairs = []
        for run, row_id, timestamp in _iter_rows(batch, "run", "id", "at"):
            if run != current_run:
                current_run, pending = run, {}
            bucket = timestamp // (window + 1)
            candidates = [
                (pending[nearby_bucket][0], nearby_bucket)
                for nearby_bucket in (bucket - 1, bucket, bucket + 1)
                if nearby_bucket in pending
                and abs(pending[nearby_bucket][1] - timestamp) <= window
            ]
            if candidates:
                matched_id, nearby_bucket = min(candidates)
                del pending[nearby_bucket]
                pairs.append((matched_id, row_id))
            else:
                pending[bucket] = (row_id, timestamp)
        yield _to_int64_batch(pairs, "low", "high")

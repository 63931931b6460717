"""Codebooks and cell traversal for an inverted multi-index.

Each half of a vector is quantised independently, and the resulting pair of centroids identifies
its cell (Babenko and Lempitsky, "The Inverted Multi-Index", 2012).
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_K_MEANS_ITERATIONS = 12
_ROWS_PER_CELL = 16
_FEWEST_CENTROIDS, _MOST_CENTROIDS = 64, 1024
_BLOCK_ROWS = 1024


@dataclass(frozen=True)
class Codebooks:
    """The centroids for the ``first`` and ``second`` halves of the vectors."""

    first: np.ndarray
    second: np.ndarray

    @property
    def dimensions(self) -> int:
        return self.first.shape[1] + self.second.shape[1]

    def distances(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the squared distances from each half of each vector to that half's centroids."""
        left, right = np.hsplit(vectors, [self.first.shape[1]])
        return squared_distances(left, self.first), squared_distances(
            right, self.second
        )

    def cells(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        left, right = np.hsplit(vectors, [self.first.shape[1]])
        return _assign_to_centroids(left, self.first), _assign_to_centroids(
            right, self.second
        )


def squared_distances(vectors: np.ndarray, others: np.ndarray) -> np.ndarray:
    return (vectors**2).sum(1)[:, None] - 2 * vectors @ others.T + (others**2).sum(1)


def choose_centroid_count(n_rows: int) -> int:
    """Return the centroids per codebook, targeting a few rows per cell, up to about 1M cells."""
    return min(
        max(math.isqrt(n_rows // _ROWS_PER_CELL), _FEWEST_CENTROIDS), _MOST_CENTROIDS
    )


def fit_codebooks(sample: np.ndarray, n_centroids: int, seed: int = 0) -> Codebooks:
    rng = np.random.default_rng(seed)
    halves = np.hsplit(sample, [sample.shape[1] // 2])
    return Codebooks(
        *(_k_means(half, min(n_centroids, len(sample)), rng) for half in halves)
    )


def iter_nearest_cells(
    first_distances: np.ndarray, second_distances: np.ndarray
) -> Iterator[tuple[int, int]]:
    """Yield all centroid pairs in ascending order of total distance (multi-sequence algorithm).

    With both halves sorted, cell (i, j) always follows (i, j - 1). The heap therefore holds at most
    one cell per row, and the traversal cost depends only on the cells that a query visits.
    """
    row_order, col_order = (
        np.argsort(half, kind="stable").tolist()
        for half in (first_distances, second_distances)
    )
    row_distances = first_distances[row_order].tolist()
    col_distances = second_distances[col_order].tolist()
    heap = [(row_distances[0] + col_distances[0], 0, 0)]
    while heap:
        _, i, j = heapq.heappop(heap)
        yield row_order[i], col_order[j]
        if j + 1 < len(col_distances):
            heapq.heappush(heap, (row_distances[i] + col_distances[j + 1], i, j + 1))
        if j == 0 and i + 1 < len(row_distances):
            heapq.heappush(heap, (row_distances[i + 1] + col_distances[0], i + 1, 0))


def count_rows_before_cells(
    first_distances: np.ndarray,
    second_distances: np.ndarray,
    cell_sizes: np.ndarray,
    cells: tuple[np.ndarray, ...],
) -> list[int]:
    """Count the rows that a nearest-first traversal scans before reaching each of ``cells``."""
    cell_distances = np.add.outer(first_distances, second_distances)
    return [
        int(cell_sizes.sum(where=cell_distances < distance))
        for distance in cell_distances[cells]
    ]


def _assign_to_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    blocks = np.array_split(points, len(points) // _BLOCK_ROWS + 1)
    return np.concatenate(
        [squared_distances(block, centroids).argmin(axis=1) for block in blocks]
    )


def _k_means(
    points: np.ndarray, n_centroids: int, rng: np.random.Generator
) -> np.ndarray:
    centroids = points[rng.choice(len(points), n_centroids, replace=False)]
    for _ in range(_K_MEANS_ITERATIONS):
        assignments = _assign_to_centroids(points, centroids)
        sums = np.zeros_like(centroids)
        sizes = np.bincount(assignments, minlength=n_centroids)[:, None]
        np.add.at(sums, assignments, points)
        centroids = np.where(sizes > 0, sums / np.maximum(sizes, 1), centroids)
    return centroids

"""Symmetric eigendecomposition, computed in single precision and refined in double precision.

The refinement needs only matrix products and converges quadratically (Ogita and Aishima,
"Iterative refinement for symmetric eigenvalue decomposition", parts I and II, 2018/19).
"""

from __future__ import annotations

import numpy as np

_EPSILON = np.finfo(np.float64).eps
_MAX_ITERATIONS = 30


def refined_eigenpairs(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the eigenvalues in descending order and their unit eigenvectors as columns.

    Each vector's largest-magnitude entry is positive. Repeated eigenvalues get an arbitrary basis
    of their eigenspace.
    """
    scale = np.abs(matrix).max() or 1.0
    scaled = matrix / scale
    vectors = _solve_eigenvectors(
        scaled, rounding_error(len(matrix)) * np.linalg.norm(scaled)
    )
    values = scale * np.einsum("ij,ij->j", vectors, scaled @ vectors)
    order = np.argsort(-values, kind="stable")
    signs = np.sign(vectors[np.abs(vectors).argmax(axis=0), np.arange(len(matrix))])
    return values[order], (vectors * signs)[:, order]


def rounding_error(dimensions: int) -> float:
    """Estimate the relative rounding error of a double-precision matrix product of this size."""
    return 4 * np.sqrt(dimensions) * _EPSILON


def _solve_eigenvectors(matrix: np.ndarray, tolerance: float) -> np.ndarray:
    """Return orthonormal columns that diagonalize ``matrix`` to within ``tolerance``."""
    matrix_f32 = (matrix / (np.abs(matrix).max() or 1.0)).astype(np.float32)
    vectors = np.linalg.eigh(matrix_f32).eigenvectors.astype(np.float64)
    for _ in range(_MAX_ITERATIONS):
        ortho_error = np.eye(len(matrix)) - vectors.T @ vectors
        projected = _project_onto_basis(matrix, vectors)
        if _max_off_diagonal(projected) <= tolerance and np.abs(
            ortho_error
        ).max() <= rounding_error(len(matrix)):
            return vectors
        values = np.diag(projected) / (1 - np.diag(ortho_error))
        clusters = _cluster_eigenvalues(values, projected, ortho_error)
        # The correction divides by the gap between two eigenvalues, which is unstable within a
        # cluster. Those vectors are only orthogonalized here, then separated in a subproblem.
        is_separated = clusters[:, None] != clusters
        gaps = values - values[:, None]
        correction = np.divide(
            projected + ortho_error * values,
            gaps,
            out=ortho_error / 2,
            where=is_separated,
        )
        vectors = vectors + vectors @ correction
        for cluster in np.flatnonzero(np.bincount(clusters) > 1):
            mask = clusters == cluster
            vectors[:, mask] = _refine_cluster(
                matrix, vectors[:, mask], values[mask].mean(), tolerance
            )
    raise ArithmeticError("the eigenvectors did not converge")


def _cluster_eigenvalues(
    values: np.ndarray, projected: np.ndarray, ortho_error: np.ndarray
) -> np.ndarray:
    """Assign cluster ids, grouping adjacent eigenvalues too close to resolve at the current error."""
    norm = np.abs(values).max()
    error = 2 * (
        np.linalg.norm(projected - np.diag(values)) + norm * np.linalg.norm(ortho_error)
    )
    order = np.argsort(values)
    is_cluster_start = np.diff(values[order], prepend=values[order[0]]) > max(
        error, np.sqrt(_EPSILON) * norm
    )
    return np.cumsum(is_cluster_start)[np.argsort(order)]


def _refine_cluster(
    matrix: np.ndarray, basis: np.ndarray, shift: float, tolerance: float
) -> np.ndarray:
    """Solve one cluster's subproblem, shifted to zero so single precision can resolve its gaps."""
    block = _project_onto_basis(matrix - shift * np.eye(len(matrix)), basis)
    return (
        basis
        if _max_off_diagonal(block) <= tolerance / 2
        else basis @ _solve_eigenvectors(block, tolerance / 2)
    )


def _project_onto_basis(matrix: np.ndarray, basis: np.ndarray) -> np.ndarray:
    product = basis.T @ matrix @ basis
    return (product + product.T) / 2


def _max_off_diagonal(matrix: np.ndarray) -> float:
    return np.abs(np.triu(matrix, 1)).max()

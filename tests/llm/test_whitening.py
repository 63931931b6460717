"""Compare eigenvector refinement and whitening with double-precision NumPy results."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import collect_by_id
from tripwright.llm import eigen, queries, whitening

SPECTRA = {
    "separate": np.linspace(1, 9, 40),
    "closer than single precision": 1 + 1e-10 * np.arange(40),
    "clusters in clusters": [
        1 + a * 1e-6 + b * 1e-12 for a in range(5) for b in range(8)
    ],
    "repeated": [3.0] * 20 + [1.0] * 20,
    "graded": 10.0 ** -np.linspace(0, 14, 40),
    "singular": [5.0, 2.0] + [0.0] * 38,
    "beyond the range of single precision": 1e200 * np.linspace(1, 2, 40),
    "zero": [0.0] * 3,
    "one dimension": [7.0],
}


def make_matrix_with_spectrum(
    eigenvalues, seed: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    basis = np.linalg.qr(
        np.random.default_rng(seed).normal(size=(len(eigenvalues),) * 2)
    ).Q
    matrix = basis * np.sort(eigenvalues)[::-1] @ basis.T
    return (matrix + matrix.T) / 2, basis


def assert_valid_eigendecomposition(matrix: np.ndarray) -> np.ndarray:
    eigenvalues, eigenvectors = eigen.refined_eigenpairs(matrix)
    tolerance = 1e-13 * np.abs(eigenvalues).max()
    assert np.abs(eigenvectors.T @ eigenvectors - np.eye(len(matrix))).max() < 1e-13
    assert np.abs(matrix @ eigenvectors - eigenvectors * eigenvalues).max() <= tolerance
    assert np.abs(eigenvalues - np.linalg.eigvalsh(matrix)[::-1]).max() <= tolerance
    return eigenvectors


def embeddings(vectors, **columns) -> pa.Table:
    ids = pa.array(range(len(vectors)), pa.int64())
    return pa.table(
        {
            "vec_id": ids,
            "embedding": pa.array(vectors, pa.list_(pa.float32())),
            **columns,
        }
    )


@pytest.mark.parametrize("name", SPECTRA)
def test_refinement_reaches_double_precision(name):
    assert_valid_eigendecomposition(make_matrix_with_spectrum(SPECTRA[name])[0])


@settings(deadline=None, max_examples=300)
@given(st.lists(st.integers(0, 17), min_size=2, max_size=24), st.integers(0, 99))
def test_refinement_handles_eigenvalue_gaps_of_any_magnitude(exponents, seed):
    assert_valid_eigendecomposition(
        make_matrix_with_spectrum(np.cumsum(10.0 ** -np.array(exponents)), seed)[0]
    )


def test_refinement_resolves_clustered_eigenvectors_beyond_single_precision():
    matrix, basis = make_matrix_with_spectrum([5, 1 + 2e-9, 1 + 1e-9, 1, 0.2])
    float32_eigenvectors = np.linalg.eigh(matrix.astype(np.float32)).eigenvectors[
        :, ::-1
    ]
    assert np.abs(np.diag(float32_eigenvectors.T @ basis)).min() < 0.99
    assert (
        np.abs(np.diag(assert_valid_eigendecomposition(matrix).T @ basis)).min()
        > 1 - 1e-10
    )


def test_whitened_embeddings_matches_numpy_reference(spark, tmp_path):
    rng = np.random.default_rng(1)
    rows = (rng.normal(size=(300, 20)) @ rng.normal(size=(20, 20))).astype(np.float32)
    rows = np.concatenate([rows, np.repeat(rows[:1], 150, axis=0)])
    invalid_rows = [
        None,
        [],
        *([value] + [0.5] * 19 for value in (None, math.nan, math.inf, 1e30)),
    ]
    table = embeddings(
        [*rows.tolist(), *invalid_rows], n=["clash"] * (len(rows) + len(invalid_rows))
    )
    pq.write_table(table, tmp_path / "embeddings.parquet")
    result = queries.whitened_embeddings(spark, str(tmp_path))
    assert [f"{name} {dtype}" for name, dtype in result.dtypes] == [
        *("vec_id bigint", "component int", "n bigint", "deviation bigint"),
        *("whitened double", "explained double", "identity_error double"),
    ]
    actual = result.orderBy("vec_id", "component").toArrow()
    actual = {
        name: actual[name].to_numpy().reshape(len(rows), 16)
        for name in actual.column_names
    }

    quantized = np.floor(64 * rows.astype(float)).astype(int) + 1_000_000
    unique_rows = np.unique(quantized, axis=0)
    eigenvalues, eigenvectors = np.linalg.eigh(
        np.cov(unique_rows, rowvar=False, bias=True)
    )
    expected = (
        (quantized - unique_rows.mean(axis=0)) @ eigenvectors / np.sqrt(eigenvalues)
    )[:, ::-1][:, :16]
    assert (actual["component"] == np.arange(1, 17)).all() and (
        actual["n"] == 300
    ).all()
    assert (
        actual["deviation"].T
        == ((300 * quantized - unique_rows.sum(axis=0)) ** 2).sum(axis=1)
    ).all()
    signs = np.sign(expected[0] * actual["whitened"][0])
    assert np.allclose(actual["whitened"], expected * signs, 0, 1e-9)
    assert np.allclose(
        actual["explained"], eigenvalues[::-1][:16] / eigenvalues.sum(), 1e-11, 0
    )
    assert 0 < actual["identity_error"].min() == actual["identity_error"].max() < 1e-11


def test_fits_one_model_per_vector_length_and_nulls_zero_variance_components(spark):
    collinear_points = [[step, 2.0 * step, 7.0] for step in (-1.0, 1.0)]
    corner_points = [[0.0, 0.0], [0.0, 2.0], [4.0, 0.0], [4.0, 2.0]]
    table = embeddings(
        [*collinear_points, *corner_points, [0.1], [0.1], None, [1.0, None]],
        whitened=["old"] * 10,
    )
    vectors_df = spark.createDataFrame(table).repartition(3)
    models = whitening.fit_whitening(vectors_df)
    actual = dict(
        whitening.whiten(vectors_df, models).select("vec_id", "whitened").collect()
    )
    assert actual[0] == [pytest.approx(-1), None, None]
    assert [actual[vec_id] for vec_id in range(2, 6)] == [
        [-1, -1],
        [-1, 1],
        [1, -1],
        [1, 1],
    ]
    assert [actual[vec_id] for vec_id in range(6, 10)] == [[None], [None], None, None]
    assert whitening.covariance_identity_errors(vectors_df, models) == pytest.approx(
        {1: 0, 2: 0, 3: 0}
    )
    assert (
        whitening.covariance_identity_errors(
            vectors_df.filter("vec_id IN (2, 3)"), models
        )[2]
        == 1
    )


def test_deviation_is_null_on_long_overflow(spark):
    vectors_df = spark.sql(
        "SELECT id AS vec_id, array(id * 9000000000) AS embedding FROM range(3)"
    )
    report = collect_by_id(
        whitening.component_report(vectors_df, vectors_df, 1), "vec_id"
    )
    assert [report[vec_id]["deviation"] for vec_id in range(3)] == [None, 0, None]
    assert report[2]["whitened"] == pytest.approx(math.sqrt(1.5))


@pytest.mark.parametrize("vectors", [[], [None, [math.nan]]], ids=["empty", "unusable"])
def test_returns_no_rows_without_valid_vectors(spark, tmp_path, vectors):
    pq.write_table(embeddings(vectors), tmp_path / "embeddings.parquet")
    assert queries.whitened_embeddings(spark, str(tmp_path)).collect() == []

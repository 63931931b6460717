"""Tests for the inverted multi-index against brute-force nearest-neighbour search."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest

from tripwright.llm import neighbours, queries
from tripwright.llm.multi_index import iter_nearest_cells, count_rows_before_cells
from tripwright.scratch import create_small_dataframe

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_knn(
    vectors: dict[int, list[float]], query_ids, k: int = 10
) -> list[tuple]:
    def find_nearest(query_id: int) -> list[tuple[float, int]]:
        candidate_ids = (n for n in vectors if n != query_id)
        return sorted(
            (math.dist(vectors[query_id], vectors[n]), n) for n in candidate_ids
        )[:k]

    return [
        (query_id, rank, vec_id, pytest.approx(score))
        for query_id in sorted(query_ids)
        for rank, (score, vec_id) in enumerate(find_nearest(query_id), 1)
    ]


def pairs(result_df) -> set[tuple[int, int]]:
    return {(row.query_id, row.vec_id) for row in result_df.collect()}


def test_each_cell_is_yielded_once_in_summed_distance_order():
    first_dists, second_dists = (
        np.random.default_rng(0).integers(0, 9, (2, 7)).astype(float)
    )
    cells = list(iter_nearest_cells(first_dists, second_dists))
    assert len(set(cells)) == len(cells) == 49
    assert [first_dists[i] + second_dists[j] for i, j in cells] == sorted(
        np.add.outer(first_dists, second_dists).ravel()
    )


def test_row_counts_before_cells_match_traversal_order():
    rng = np.random.default_rng(3)
    first_dists = rng.random(5)
    second_dists = rng.random(6)
    sizes = rng.integers(0, 9, (5, 6))
    cells = tuple(np.array(list(iter_nearest_cells(first_dists, second_dists))).T)
    assert count_rows_before_cells(first_dists, second_dists, sizes, cells) == list(
        sizes[cells].cumsum() - sizes[cells]
    )


def test_exhaustive_search_is_exact_with_skewed_cell_split_across_tasks(spark):
    points = np.random.default_rng(1).integers(1, 5, (300, 5)).astype(float)
    points[::3] = points[0]
    vectors = dict(enumerate(points.tolist()))
    vectors_df = create_small_dataframe(spark, list(vectors.items()), VECTORS_SCHEMA)
    index = neighbours.build_index(vectors_df, centroids=4)
    assert index[5].cell_sizes.sum() == 300
    result_df = neighbours.search(
        index, vectors_df.filter("vec_id % 5 = 0"), share=1, task_rows=25
    )
    assert sorted(map(tuple, result_df.collect())) == brute_force_knn(
        vectors, range(0, 300, 5)
    )


def test_invalid_vectors_are_ignored(spark):
    valid = {1: [1.0, 0.0], 2: [0.0, 1.0], 3: [2.0, 2.0]}
    edge_cases = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
        [1.0, 1.0, 1.0],
    ]
    rows = [
        *valid.items(),
        (3, valid[3]),
        (None, [1.0, 1.0]),
        *enumerate(edge_cases, 10),
    ]
    vectors_df = create_small_dataframe(spark, rows, VECTORS_SCHEMA).selectExpr(
        "*", "'mine' AS first", "0 AS score"
    )
    result_df = neighbours.search(neighbours.build_index(vectors_df), vectors_df)
    assert sorted(map(tuple, result_df.collect())) == brute_force_knn(valid, valid)
    assert (
        neighbours.search(
            neighbours.build_index(vectors_df), vectors_df.limit(0)
        ).count()
        == 0
    )
    assert (
        neighbours.search(
            neighbours.build_index(vectors_df.limit(0)), vectors_df
        ).count()
        == 0
    )


def test_search_only_compares_vectors_of_same_dimension(spark):
    vectors_2d = {n: [1.0, n * n / 3] for n in range(5)}
    vectors_3d = {n: [1.0, 2.0, n * n / 3] for n in range(5, 8)}
    vectors_df = create_small_dataframe(
        spark, [*vectors_2d.items(), *vectors_3d.items()], VECTORS_SCHEMA
    )
    result_df = neighbours.search(neighbours.build_index(vectors_df), vectors_df)
    expected = brute_force_knn(vectors_2d, vectors_2d) + brute_force_knn(
        vectors_3d, vectors_3d
    )
    assert sorted(map(tuple, result_df.collect())) == expected


def test_clustered_vectors_reach_target_recall_with_few_cells(spark):
    rng = np.random.default_rng(2)
    points = rng.normal(size=(40, 16)).repeat(50, axis=0) + rng.normal(
        0, 0.1, (2000, 16)
    )
    vectors = dict(enumerate(points.tolist()))
    vectors_df = create_small_dataframe(spark, list(vectors.items()), VECTORS_SCHEMA)
    index = neighbours.build_index(vectors_df, sample_rows=1000)
    actual = pairs(neighbours.search(index, vectors_df.filter("vec_id % 20 = 0")))
    expected = {
        (query_id, vec_id)
        for query_id, _, vec_id, _ in brute_force_knn(vectors, range(0, 2000, 20))
    }
    assert index[16].share < 0.1 and len(actual & expected) >= 0.9 * len(expected)


def test_ties_between_duplicate_vectors_in_one_task_break_by_smallest_id(spark):
    vectors = {n: [1.0, 2.0] if n % 4 else [1.0, n + 3.0] for n in range(80)}
    vectors_df = create_small_dataframe(
        spark, list(vectors.items())[::-1], VECTORS_SCHEMA
    )
    result_df = neighbours.search(
        neighbours.build_index(vectors_df), vectors_df, share=1
    )
    assert sorted(map(tuple, result_df.collect())) == brute_force_knn(vectors, vectors)


def test_larger_table_gets_more_cells_and_scans_smaller_fraction(spark):
    scan_fractions, cell_counts = [], []
    for n_rows in (3_000, 120_000):
        points = np.random.default_rng(4).normal(size=(n_rows, 12))
        vectors = pa.FixedSizeListArray.from_arrays(points.ravel(), 12).cast(
            pa.list_(pa.float64())
        )
        vectors_df = spark.createDataFrame(
            pa.table({"vec_id": np.arange(n_rows), "embedding": vectors})
        )
        index = neighbours.build_index(vectors_df, sample_rows=3_000)
        actual = pairs(neighbours.search(index, vectors_df.filter("vec_id < 100")))
        expected = {
            (query_id, vec_id)
            for query_id in range(100)
            for vec_id in np.argsort(((points - points[query_id]) ** 2).sum(axis=1))[
                1:11
            ]
        }
        assert len(actual & expected) >= 0.9 * len(expected)
        scan_fractions.append(index[12].share)
        cell_counts.append(index[12].cell_sizes.size)
    assert cell_counts[1] > cell_counts[0] and scan_fractions[1] < scan_fractions[0] / 3


def test_recall_on_sample_data(spark, sample_dir):
    rows = spark.read.parquet(f"{sample_dir}/embeddings.parquet").collect()
    vectors = {row.vec_id: row.embedding for row in rows}
    expected = brute_force_knn(
        vectors, [vec_id for vec_id in vectors if vec_id % 100 == 0]
    )
    actual = pairs(queries.nearest_embeddings(spark, sample_dir))
    assert len(actual) == len(expected)
    assert sum(
        (query_id, vec_id) in actual for query_id, _, vec_id, _ in expected
    ) >= 0.9 * len(expected)

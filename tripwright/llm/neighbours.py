"""Approximate nearest neighbours by Euclidean distance, using an inverted multi-index.

Entries are stored in inverted lists, one per first-half centroid, and large lists are split.
A query scans cells in order of distance until they contain enough rows, and is routed to those
lists with a search radius for each. The candidates are then reranked on their original vectors.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripwright.llm.batches import to_binary_array, expand_ranges, slice_by_size
from tripwright.llm.multi_index import (
    Codebooks,
    choose_centroid_count,
    fit_codebooks,
    iter_nearest_cells,
    count_rows_before_cells,
    squared_distances,
)
from tripwright.operators.hints import task_count
from tripwright.scratch import (
    materialize,
    materialize_with_count,
    create_small_dataframe,
)

_MAX_SCORES_PER_BATCH = 2_000_000
_QUERIES_PER_BATCH = 32
_CALIBRATION_QUERIES = 256
# Relative to the squared norms; exceeds the rounding error of a distance computed by dot product.
_ROUNDING_TOLERANCE = 1e-12
_RESULT_SCHEMA = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class MultiIndex:
    """Indexed ``entries`` with their cells, row counts per cell, and the fraction a query scans."""

    codebooks: Codebooks
    entries: DataFrame
    cell_sizes: np.ndarray
    share: float


def filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return ``vec_id`` and ``embedding``, cast to doubles, for the valid rows.

    Rows are dropped if the id is null, or the vector is null, zero or has a null or non-finite
    component. Rows are deduplicated by id, keeping the lexicographically smallest vector.
    """
    vector = F.col("embedding").cast("array<double>")
    is_finite = F.forall(
        vector, lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    valid_df = vectors.filter(
        F.isnotnull("vec_id") & is_finite & F.exists(vector, lambda x: x != 0)
    )
    return valid_df.groupBy(F.col("vec_id").cast("long")).agg(
        F.min(vector).alias("embedding")
    )


def build_index(
    vectors: DataFrame,
    centroids: int | None = None,
    sample_rows: int = 20_000,
    k: int = 10,
    recall: float = 0.97,
) -> dict[int, MultiIndex]:
    """Build one index per vector dimension from the rows that pass ``filter_valid_vectors``.

    The ``centroids`` of each half, whose default count grows with the row count, are fitted on
    about ``sample_rows`` rows, sampled by id hash. A brute-force search for a few of these then
    calibrates the scan depth needed for the target ``recall`` at ``k``. Empty input gives no index.
    """
    valid_df = materialize(filter_valid_vectors(vectors))
    dim_col = F.size("embedding")
    options = centroids, sample_rows, k, recall
    return {
        dim: _build_multi_index(
            valid_df.filter(dim_col == dim), dim, row_count, *options
        )
        for dim, row_count in valid_df.groupBy(dim_col).count().collect()
    }


def _build_multi_index(
    valid_df: DataFrame,
    dim: int,
    row_count: int,
    centroids: int | None,
    sample_rows: int,
    k: int,
    recall: float,
) -> MultiIndex:
    hash_bucket = F.pmod(F.xxhash64("vec_id"), F.lit(row_count))
    sample_df = valid_df.filter(hash_bucket < sample_rows).withColumn(
        "order", F.xxhash64("vec_id")
    )
    sample = sample_df.toArrow().sort_by("order")
    points = _to_matrix(sample["embedding"], dim)
    codebooks = fit_codebooks(points, centroids or choose_centroid_count(row_count))

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = codebooks.cells(_to_matrix(batch["embedding"], dim))
            names = [*batch.column_names, "first", "second"]
            yield pa.record_batch([*batch.columns, *cells], names)

    schema = "vec_id long, embedding array<double>, first long, second long"
    entries = materialize(valid_df.mapInArrow(assign_cells, schema))
    cell_sizes = np.zeros((len(codebooks.first), len(codebooks.second)), np.int64)
    first, second, counts = entries.groupBy("first", "second").count().toArrow().columns
    cell_sizes[first.to_numpy(), second.to_numpy()] = counts.to_numpy()
    calibration = (
        sample["vec_id"].to_numpy()[:_CALIBRATION_QUERIES],
        points[:_CALIBRATION_QUERIES],
    )
    scan_depths = _measure_scan_depths(entries, codebooks, cell_sizes, *calibration, k)
    share = (
        float(np.quantile(scan_depths, recall)) / row_count
        if row_count > k + 1
        else 1.0
    )
    return MultiIndex(codebooks, entries, cell_sizes, share)


def _measure_scan_depths(
    entries: DataFrame,
    codebooks: Codebooks,
    cell_sizes: np.ndarray,
    query_ids: np.ndarray,
    query_vectors: np.ndarray,
    k: int,
) -> list[int]:
    """Count the rows scanned before reaching each of a query's true ``k`` nearest neighbours."""

    def find_exact_neighbours(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slice_by_size(
                np.full(batch.num_rows, len(query_vectors)), _MAX_SCORES_PER_BATCH
            ):
                block = batch[rows]
                scores = squared_distances(
                    query_vectors,
                    _to_matrix(block["embedding"], query_vectors.shape[1]),
                )
                scores[query_ids[:, None] == block["vec_id"].to_numpy()] = np.inf
                top_k = np.argpartition(scores, min(k, block.num_rows) - 1, axis=1)[
                    :, :k
                ]
                query_indices = np.arange(len(query_vectors)).repeat(top_k.shape[1])
                cells = block.select(["first", "second"]).take(top_k.ravel())
                columns = [
                    query_indices,
                    scores[query_indices, top_k.ravel()],
                    *cells.columns,
                ]
                yield pa.record_batch(columns, ["query", "score", "first", "second"])

    rank = F.row_number().over(
        Window.partitionBy("query").orderBy("score", "first", "second")
    )
    ground_truth = (
        entries.mapInArrow(
            find_exact_neighbours, "query long, score double, first long, second long"
        )
        .withColumn("rank", rank)
        .filter(F.col("rank") <= k)
        .toArrow()
    )
    query_indices, first, second = (
        ground_truth[name].to_numpy() for name in ("query", "first", "second")
    )
    scan_depths = []
    for query_idx, half_distances in enumerate(
        zip(*codebooks.distances(query_vectors))
    ):
        mask = query_indices == query_idx
        scan_depths += count_rows_before_cells(
            *half_distances, cell_sizes, (first[mask], second[mask])
        )
    return scan_depths


def search(
    indexes: Mapping[int, MultiIndex],
    queries: DataFrame,
    k: int = 10,
    share: float | None = None,
    task_rows: int = 50_000,
) -> DataFrame:
    """Return the approximate ``k`` nearest neighbours of each query, excluding its own id.

    ``queries`` are validated like the indexed rows. The result has ``query_id``, a 1-based
    ``rank``, ``vec_id`` and the exact distance as ``score``; ties go to the smaller id. A ``share``
    of 1 scans every cell and is exact. Each task gets about ``task_rows`` entries and as many
    queries, regardless of cell skew. A query only matches entries of the same dimension.
    """
    results = [
        _search_inverted_lists(index, queries, k, share, task_rows)
        for index in indexes.values()
    ]
    result_dfs = results or [
        create_small_dataframe(queries.sparkSession, [], _RESULT_SCHEMA)
    ]
    return _rank_top_k(functools.reduce(DataFrame.union, result_dfs), k)


def _search_inverted_lists(
    index: MultiIndex, queries: DataFrame, k: int, share: float | None, task_rows: int
) -> DataFrame:
    spark = queries.sparkSession
    codebooks = index.codebooks
    cell_sizes = index.cell_sizes
    valid_queries, query_count = materialize_with_count(
        filter_valid_vectors(queries).filter(
            F.size("embedding") == codebooks.dimensions
        )
    )
    min_candidates = (
        max((index.share if share is None else share) * cell_sizes.sum(), k) + 1
    )
    num_blocks = query_count // task_rows + 1
    zero = F.lit(0).cast("long")
    num_splits = F.lit((cell_sizes.sum(axis=1) // task_rows + 1).tolist())[
        F.col("first").cast("int")
    ]
    probes = (
        valid_queries.repartition(task_count(spark), "vec_id")
        .mapInArrow(
            lambda batches: _generate_probes(
                batches, codebooks, cell_sizes, min_candidates
            ),
            "vec_id long, embedding array<double>, first long, reach double",
        )
        .withColumn("split", F.explode(F.sequence(zero, num_splits - 1)))
        .withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(num_blocks)))
    )
    inverted_lists = index.entries.withColumn(
        "split", F.pmod(F.xxhash64("vec_id"), num_splits)
    ).withColumn("block", F.explode(F.sequence(zero, F.lit(num_blocks - 1))))
    group_keys = ("first", "split", "block")
    return (
        probes.groupBy(*group_keys)
        .cogroup(inverted_lists.groupBy(*group_keys))
        .applyInArrow(
            lambda probe_group, entries: _rerank(probe_group, entries, codebooks, k),
            _RESULT_SCHEMA,
        )
    )


def _rank_top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    return np.asarray(pc.list_flatten(vectors), float).reshape(-1, dim)


def _generate_probes(
    batches: Iterator[pa.RecordBatch],
    codebooks: Codebooks,
    cell_sizes: np.ndarray,
    min_candidates: float,
) -> Iterator[pa.RecordBatch]:
    """Emit each query once per inverted list that it probes.

    Cells within a list are scanned in order of second-half distance, so the largest such distance,
    stored as ``reach``, identifies all the cells to probe in that list.
    """
    sizes = cell_sizes.tolist()
    for batch in batches:
        for start in range(0, batch.num_rows, _QUERIES_PER_BATCH):
            queries = batch.slice(start, _QUERIES_PER_BATCH)
            distances = codebooks.distances(
                _to_matrix(queries["embedding"], codebooks.dimensions)
            )
            farthest_cells = {}
            for query_idx, half_distances in enumerate(zip(*distances)):
                num_candidates = 0
                for first, second in iter_nearest_cells(*half_distances):
                    if sizes[first][second]:
                        farthest_cells[query_idx, first] = second
                        num_candidates += sizes[first][second]
                        if num_candidates >= min_candidates:
                            break
            query_indices, list_ids = np.array(list(farthest_cells)).T
            probes = queries.take(query_indices).append_column(
                "first", pa.array(list_ids)
            )
            radii = distances[1][query_indices, list(farthest_cells.values())]
            yield probes.append_column("reach", pa.array(radii))


def _limit_duplicate_vectors(entries: pa.Table, dim: int, max_copies: int) -> pa.Table:
    """Keep the ``max_copies`` smallest ids per vector; other duplicates always lose ties to them."""
    entries = entries.sort_by("vec_id")
    values = _to_matrix(entries["embedding"], dim).ravel()
    vectors = to_binary_array(values, np.arange(entries.num_rows + 1) * dim)
    codes = vectors.dictionary_encode().indices.to_numpy()
    order = np.argsort(codes, kind="stable")
    duplicate_rank = np.arange(len(order)) - np.searchsorted(codes[order], codes[order])
    return entries.take(order[duplicate_rank < max_copies])


def _rerank(
    queries: pa.Table, entries: pa.Table, codebooks: Codebooks, k: int
) -> pa.Table:
    """Return each query's ``k`` nearest neighbours among the entries in its probed cells."""
    entries = _limit_duplicate_vectors(entries, codebooks.dimensions, k + 1).sort_by(
        "second"
    )
    query_ids = queries["vec_id"].to_numpy()
    entry_ids = entries["vec_id"].to_numpy()
    query_vectors = _to_matrix(queries["embedding"], codebooks.dimensions)
    entry_vectors = _to_matrix(entries["embedding"], codebooks.dimensions)
    cells, starts, sizes = np.unique(
        entries["second"].to_numpy(), return_index=True, return_counts=True
    )
    centroids = codebooks.second[cells]
    squared_norms = (entry_vectors**2).sum(axis=1)
    max_squared_norm = max(
        squared_norms.max(initial=0), (centroids**2).sum(axis=1).max(initial=0)
    )
    tolerances = _ROUNDING_TOLERANCE * (
        max_squared_norm + (query_vectors**2).sum(axis=1)
    )
    radii = queries["reach"].to_numpy() + tolerances
    results = [(query_ids[:0], entry_ids[:0], np.zeros(0))]
    for block in slice_by_size(
        np.full(len(query_vectors), len(cells)), _MAX_SCORES_PER_BATCH
    ):
        second_halves = query_vectors[block, codebooks.first.shape[1] :]
        is_probed = squared_distances(second_halves, centroids) <= radii[block, None]
        for i, cell_mask in enumerate(is_probed, block.start):
            rows = expand_ranges(starts[cell_mask], sizes[cell_mask])
            rows = rows[entry_ids[rows] != query_ids[i]]
            if len(rows) > k:
                # Rank approximately by dot product, then compute exact distances for the top k and
                # any rows within rounding error of the k-th.
                approx_scores = squared_norms[rows] - 2 * (
                    entry_vectors[rows] @ query_vectors[i]
                )
                rows = rows[
                    approx_scores
                    <= np.partition(approx_scores, k - 1)[k - 1] + tolerances[i]
                ]
            scores = np.sqrt(
                ((entry_vectors[rows] - query_vectors[i]) ** 2).sum(axis=1)
            )
            top_k = np.lexsort((entry_ids[rows], scores))[:k]
            results.append(
                (
                    np.full(len(top_k), query_ids[i]),
                    entry_ids[rows[top_k]],
                    scores[top_k],
                )
            )
    return pa.table(
        list(map(np.concatenate, zip(*results))), ["query_id", "vec_id", "score"]
    )

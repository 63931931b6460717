"""PCA whitening: transform embeddings to uncorrelated, unit-variance coordinates.

Spark aggregates the vector sums, then the outer products of the centred vectors. Only one value per
pair of dimensions is collected to the driver, where ``eigen`` computes the principal components.
Applying the transform requires no shuffle.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tripwright.llm.batches import sizes_to_offsets, expand_ranges
from tripwright.llm.eigen import refined_eigenpairs, rounding_error


@dataclass(frozen=True)
class WhiteningModel:
    """Whitening parameters fitted on ``count`` vectors of the same dimension.

    ``sums`` holds the per-dimension sums, which are exact for integer input. ``variances`` are in
    descending order and correspond to the columns of ``components``. Variances within rounding
    error of zero are set to zero.
    """

    count: int
    sums: list[int] | list[float]
    variances: np.ndarray
    components: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component, or 0 if the total variance is zero."""
        return self.variances / (self.total_variance or 1.0)

    def project(self, rows: np.ndarray) -> np.ndarray:
        """Whiten the rows of a matrix. Zero-variance components produce NaN."""
        stddev = np.sqrt(np.where(self.variances > 0, self.variances, np.nan))
        return (rows - _mean_vector(self.count, self.sums)) @ (self.components / stddev)


def is_finite_vector(vector: Column) -> Column:
    """Return whether a vector is non-null and contains only finite values."""
    all_finite = F.forall(vector, lambda x: F.abs(x.cast("double")) < math.inf)
    return F.coalesce(all_finite, F.lit(False))


def fit_whitening(
    vectors: DataFrame, column: str = "embedding", num_components: int | None = None
) -> dict[int, WhiteningModel]:
    """Fit on all valid vectors, keeping the top ``num_components``. Scans ``vectors`` twice.

    Vectors of different dimensions come from different encoders, so each dimension gets its own
    model. Duplicate rows are all counted, and the population covariance (divisor n) is used. Empty
    input returns no models.
    """
    models = {}
    for dim, (count, sums, covariance) in compute_moments(vectors, column).items():
        eigenvalues, eigenvectors = refined_eigenpairs(covariance)
        mean = _mean_vector(count, sums)
        tolerance = rounding_error(dim) * (
            np.trace(covariance) + rounding_error(1) * mean @ mean
        )
        variances = np.where(eigenvalues > tolerance, eigenvalues, 0.0)
        models[dim] = WhiteningModel(
            count,
            sums,
            variances[:num_components],
            eigenvectors[:, :num_components],
            variances.sum(),
        )
    return models


def whiten(
    vectors: DataFrame,
    models: Mapping[int, WhiteningModel],
    column: str = "embedding",
    output_column: str = "whitened",
) -> DataFrame:
    """Add or replace ``output_column``, an array with one whitened coordinate per component.

    All rows are preserved. The array is null if the vector is null, empty, contains non-finite
    values or has no model for its dimension. Coordinates of zero-variance components are null.
    """

    def project(batch: pa.Array) -> pa.Array:
        sizes = np.zeros(len(batch), np.int64)
        groups = [
            (idx, models[n].project(rows))
            for n, idx, rows in _group_by_dimension(batch)
            if n in models
        ]
        for idx, coordinates in groups:
            sizes[idx] = coordinates.shape[1]
        offsets = sizes_to_offsets(sizes)
        values = np.empty(sizes.sum())
        for idx, coordinates in groups:
            values[expand_ranges(offsets[idx], sizes[idx])] = coordinates.ravel()
        return pa.ListArray.from_arrays(
            offsets, pa.array(values, mask=np.isnan(values)), mask=pa.array(sizes == 0)
        )

    # Mark the UDF nondeterministic so Spark does not duplicate it into every filter on its result.
    project_udf = F.arrow_udf(project, "array<double>").asNondeterministic()
    return vectors.withColumn(
        output_column, project_udf(F.col(column).cast("array<double>"))
    )


def covariance_identity_errors(
    vectors: DataFrame, models: Mapping[int, WhiteningModel], column: str = "embedding"
) -> dict[int, float]:
    """Return, for each model, how far the whitened covariance deviates from the identity matrix.

    The error is the maximum absolute element-wise difference over components with nonzero variance.
    On vectors that were not used for fitting, it measures data drift.
    """
    errors = {}
    for dim, model in models.items():
        rank = int(np.count_nonzero(model.variances))
        whitened = whiten(
            vectors.filter(F.size(column) == dim), {dim: model}, column, column
        )
        moments = compute_moments(
            whitened.select(F.slice(column, 1, rank).alias(column)), column
        ).values()
        deviations = (
            np.abs(covariance - np.eye(rank)).max() for *_, covariance in moments
        )
        errors[dim] = float(max(deviations, default=0))
    return errors


def compute_moments(
    vectors: DataFrame, column: str
) -> dict[int, tuple[int, list, np.ndarray]]:
    """Return the count, sums and covariance of the valid vectors, keyed by vector dimension."""
    is_integral = isinstance(vectors.schema[column].dataType.elementType, IntegralType)
    elements = vectors.filter(is_finite_vector(F.col(column))).select(
        F.size(column).alias("length"), F.posexplode(column)
    )
    sum_expr = F.sum(F.col("col").cast("decimal(28, 0)" if is_integral else "double"))
    totals = elements.groupBy("length", "pos").agg(F.count("*"), sum_expr).collect()
    stats_by_dim = {}
    for dim, rows in itertools.groupby(sorted(totals), key=lambda row: row.length):
        _, _, counts, values = zip(*rows)
        stats_by_dim[dim] = counts[0], [
            int(value) if is_integral else value for value in values
        ]
    means = {dim: _mean_vector(*stats) for dim, stats in stats_by_dim.items()}
    products = (
        vectors.select(F.col(column).cast("array<double>"))
        .mapInArrow(
            lambda batches: _partial_scatter_matrices(batches, means),
            "length int, cell long, product double",
        )
        .groupBy("length", "cell")
        .agg(F.sum("product").alias("product"))
        .toArrow()
        .sort_by("cell")
    )

    def build_covariance(dim: int) -> np.ndarray:
        upper = np.zeros((dim, dim))
        upper[np.triu_indices(dim)] = products.filter(pc.field("length") == dim)[
            "product"
        ]
        return (upper + np.triu(upper, 1).T) / stats_by_dim[dim][0]

    return {dim: (*stats, build_covariance(dim)) for dim, stats in stats_by_dim.items()}


def quantize_vector(vector: Column, scale: int, zero_point: int) -> Column:
    """Quantize each element to ``floor(scale * element) + zero_point``, or null on long overflow."""

    def quantize_element(element: Column) -> Column:
        scaled = element.cast("double") * scale
        return F.when(
            F.abs(scaled) < 2.0**63, F.try_add(F.floor(scaled), F.lit(zero_point))
        )

    return F.transform(vector, quantize_element)


def scaled_squared_deviation(vector: Column, count: Column, sums: Column) -> Column:
    """Return an integer vector's squared distance from the mean, scaled by ``count`` squared.

    The result is exact, or null if it overflows a long.
    """
    deviations = F.zip_with(
        vector, sums, lambda x, s: F.try_subtract(F.try_multiply(count, x), s)
    )
    return F.aggregate(
        deviations,
        F.lit(0).cast("long"),
        lambda acc, x: F.try_add(acc, F.try_multiply(x, x)),
    )


def component_report(
    vectors: DataFrame,
    training_vectors: DataFrame,
    num_components: int,
    column: str = "embedding",
) -> DataFrame:
    """Whiten integer vectors and return one row per ``vec_id`` and 1-based ``component``.

    Each row has the ``whitened`` coordinate, the training sample size ``n``, the vector's
    ``deviation`` (see ``scaled_squared_deviation``), the component's ``explained`` variance ratio
    and the model's ``identity_error``. Vectors for which ``whiten`` returns null are omitted.
    """
    models = fit_whitening(training_vectors, column, num_components)
    errors = covariance_identity_errors(training_vectors, models, column)
    fit_stats = F.lit(None).cast(
        "struct<n long, sums array<long>, shares array<double>, error double>"
    )
    for dim, model in models.items():
        sums = F.split(F.lit(" ".join(map(str, model.sums))), " ").try_cast(
            "array<long>"
        )
        model_stats = F.struct(
            F.lit(model.count).cast("long").alias("n"),
            sums.alias("sums"),
            F.lit(model.explained.tolist()).alias("shares"),
            F.lit(errors[dim]).alias("error"),
        )
        fit_stats = F.when(F.size(column) == dim, model_stats).otherwise(fit_stats)
    whitened = whiten(vectors.select("vec_id", column), models, column).withColumn(
        "fit", fit_stats
    )
    deviation = scaled_squared_deviation(
        F.col(column), F.col("fit.n"), F.col("fit.sums")
    )
    return (
        whitened.withColumn("deviation", deviation)
        .select(
            "vec_id",
            "fit.n",
            "fit.shares",
            "fit.error",
            "deviation",
            F.posexplode("whitened"),
        )
        .select(
            "vec_id",
            (F.col("pos") + 1).alias("component"),
            "n",
            "deviation",
            F.col("col").alias("whitened"),
            F.get("shares", "pos").alias("explained"),
            F.col("error").alias("identity_error"),
        )
    )


def _mean_vector(count: int, sums: list) -> np.ndarray:
    return np.array([total / count for total in sums])


def _group_by_dimension(
    batch: pa.Array,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Group a batch's valid vectors by dimension, yielding ``(dimension, row indices, matrix)``."""
    dims = pc.list_value_length(batch).fill_null(0).to_numpy()
    for dim in np.unique(dims[dims > 0]).tolist():
        indices = np.flatnonzero(dims == dim)
        rows = (
            batch.take(indices)
            .flatten()
            .to_numpy(zero_copy_only=False)
            .reshape(-1, dim)
        )
        is_finite = np.isfinite(rows).all(axis=1)
        if is_finite.any():
            yield dim, indices[is_finite], rows[is_finite]


def _partial_scatter_matrices(
    batches: Iterator[pa.RecordBatch], means: Mapping[int, np.ndarray]
) -> Iterator[pa.RecordBatch]:
    """Sum the outer products of a partition's centred vectors and yield the upper triangles."""
    scatter_by_dim: dict[int, np.ndarray] = {}
    for batch in batches:
        for dim, _, rows in _group_by_dimension(batch[0]):
            centred = rows - means[dim]
            scatter_by_dim[dim] = scatter_by_dim.get(dim, 0) + centred.T @ centred
    for dim, scatter in scatter_by_dim.items():
        upper = scatter[np.triu_indices(dim)]
        columns = np.full(len(upper), dim, np.int32), np.arange(len(upper)), upper
        yield pa.record_batch(list(columns), ["length", "cell", "product"])

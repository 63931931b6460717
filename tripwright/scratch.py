"""Materialization of intermediate results in shared storage that survives executor loss."""

from __future__ import annotations

import functools
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tripwright.session import default_settings, is_local_mode

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Small row groups let even a single file be read back by many tasks.
_ROW_GROUP_BYTES = 4 * 1024 * 1024

# A materialized result is never recomputed, so its shuffle files can be removed before GC.
_FREE_SHUFFLES = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}

_scoped_scratch_dirs: ContextVar[list[str] | None] = ContextVar(
    "made_in_block", default=None
)


def get_shared_dir(spark: SparkSession) -> str:
    """Return this application's subdirectory of ``spark.checkpoint.dir``.

    If that is unset, use the SparkContext checkpoint directory. If neither is set, fall back to
    a temporary directory in local mode and raise ``RuntimeError`` otherwise.
    """
    sc = spark.sparkContext
    if configured_dir := spark.conf.get(SHARED_FOLDER_SETTING, None):
        return f"{configured_dir.rstrip('/')}/{sc.applicationId}"
    if not sc.getCheckpointDir():
        if not is_local_mode(spark):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tripwright-"))
    return sc.getCheckpointDir()


def new_scratch_dir(spark: SparkSession, label: str) -> str:
    """Return a unique scratch directory path in shared storage."""
    path = f"{get_shared_dir(spark)}/{label}-{uuid.uuid4().hex}"
    if (scratch_dirs := _scoped_scratch_dirs.get()) is not None:
        scratch_dirs.append(path)
    return path


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch directories created within this context.

    DataFrames materialized inside the context cannot be read after it exits.
    """
    scratch_dirs: list[str] = []
    token = _scoped_scratch_dirs.set(scratch_dirs)
    try:
        yield
    finally:
        _scoped_scratch_dirs.reset(token)
        for folder in scratch_dirs:
            remove_owned_dir(spark, folder)


def remove_owned_dir(spark: SparkSession, folder: str) -> None:
    """Recursively delete a directory. The caller must have created it during this run."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet in shared storage and read it back.

    Like ``checkpoint()``, this truncates the lineage. It also gives Spark the actual size for join
    planning, whereas a checkpoint retains a size estimate that is squared by every self-join.
    """
    return _store(df, new_scratch_dir(df.sparkSession, "step"))


def _store(df: DataFrame, path: str) -> DataFrame:
    with default_settings(df.sparkSession, _FREE_SHUFFLES):
        df.write.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(
            path, compression="zstd"
        )
    return df.sparkSession.read.schema(df.schema).parquet(path)


def keeps_only_result(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a DataFrame job to materialize its result and delete its intermediate data."""

    @functools.wraps(job)
    def wrapper(df: DataFrame, *args, **kwargs) -> DataFrame:
        path = new_scratch_dir(df.sparkSession, "result")
        with temporary_scratch(df.sparkSession):
            return _store(job(df, *args, **kwargs), path)

    return wrapper


def materialize_with_metrics(
    df: DataFrame, keep: Column | None = None, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Materialize ``df``, optionally filtered by ``keep``, and collect metrics in the same pass.

    The metrics are aggregated over all rows, before filtering.
    """
    observation = Observation()
    observed_df = df.observe(
        observation, *(aggregate.alias(name) for name, aggregate in aggregates.items())
    )
    return (
        materialize(observed_df if keep is None else observed_df.where(keep)),
        observation.get,
    )


def materialize_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``df`` and count its rows in the same pass."""
    materialized_df, metrics = materialize_with_metrics(df, rows=F.count("*"))
    return materialized_df, metrics["rows"]


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[Sequence], columns: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid starting Python workers."""
    schema = StructType.fromDDL(columns)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )

"""SparkSession creation and scoped configuration."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# The JVM does not JIT-compile methods over 8,000 bytes, and interpreting them is ten times slower.
# This limit makes Spark split wide stages, such as casting all 18 trip columns, into smaller methods.
CODEGEN_SETTINGS = {"spark.sql.codegen.hugeMethodLimit": "8000"}

_MIN_PARTITION_NUM_KEY = "spark.sql.files.minPartitionNum"


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a SparkSession tuned for the jobs. Callers may also use their own session."""
    builder = (
        SparkSession.builder.appName("tripwright")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.forceOptimizeSkewedJoin", "true")
        # Streaming jobs run several plans per micro-batch; keep all their generated code cached.
        .config("spark.sql.codegen.cache.maxEntries", "1000")
        # Recording the Python call site of every column expression triples the time to build one.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
    )
    if master:
        builder = builder.master(master)
    return builder.config(map={**CODEGEN_SETTINGS, **(settings or {})}).getOrCreate()


def pin_file_splits(spark: SparkSession) -> None:
    """Keep file splits consistent across scans, even when the number of executors changes."""
    if spark.conf.get(_MIN_PARTITION_NUM_KEY, None) is None:
        spark.conf.set(_MIN_PARTITION_NUM_KEY, spark.sparkContext.defaultParallelism)


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the settings that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)

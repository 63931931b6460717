"""Helpers for reducing executor memory overhead outside the JVM heap."""

from __future__ import annotations

import ctypes
import sys
import weakref

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import SparkSession

BATCH_BYTES = 4 * 1024 * 1024
BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the session's Arrow batch size at ``BATCH_BYTES``, unless it is already configured.

    The JVM and the Python worker each hold several copies of a batch, all of them off-heap.
    """
    if spark.conf.get(BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONF_KEY, BATCH_BYTES)


def release_freed() -> None:
    """Return unused memory held by the Arrow and libc allocators to the operating system."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def release_memory_after_task() -> None:
    """Release unused memory when the current task ends, since its worker then idles until reused."""
    if task_context := TaskContext.get():
        weakref.finalize(task_context, release_freed)

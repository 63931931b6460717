"""Path utilities for any file system Spark supports: local, HDFS or an object store."""

from __future__ import annotations

import bisect
import itertools
import re
import time
import uuid
from collections.abc import Callable
from contextlib import closing

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader

_BYTES_PER_CORE_PER_BATCH = 512 * 1024 * 1024


class Folder:
    """A Hadoop path and its file system. No method deletes or overwrites data."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._handle = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._files = self._handle.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    @property
    def address(self) -> str:
        """The fully qualified path, including the file system scheme."""
        return self._files.makeQualified(self._handle).toString()

    def exists(self) -> bool:
        return self._files.exists(self._handle)

    def is_file(self) -> bool:
        return self._files.isFile(self._handle)

    def create(self) -> Folder:
        self._files.mkdirs(self._handle)
        return self

    def rename(self, name: str) -> None:
        """Rename this entry within its parent directory. The target must not exist."""
        target = Folder(self.spark, f"{self.path.rpartition('/')[0]}/{name}")
        if target.exists() or not self._files.rename(self._handle, target._handle):
            raise OSError(f"cannot rename {self.path} to {name}")

    def names(self, prefix: str) -> list[str]:
        """Return the sorted entry names that start with ``prefix``."""
        if not self._files.isDirectory(self._handle):
            return []
        glob_filter = getattr(self.spark._jvm, "org.apache.hadoop.fs.GlobFilter")(
            f"{prefix}*"
        )
        return sorted(
            status.getPath().getName()
            for status in self._files.listStatus(self._handle, glob_filter)
        )

    def date_in_order(self, prefix: str) -> None:
        """Set increasing modification times so streams read files with ``prefix`` in name order."""
        names, now = self.names(prefix), int(time.time())
        for mtime_seconds, name in enumerate(names, now - len(names)):
            self._files.setTimes((self / name)._handle, mtime_seconds * 1_000, -1)

    def read_text(self) -> str:
        """Return the content of the small file at this path."""
        with closing(self._files.open(self._handle)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, text: str) -> None:
        """Write a small file at this path, which must not already exist."""
        with closing(self._files.create(self._handle, False)) as stream:
            stream.write(bytearray(text.encode()))

    def claim_number(self) -> int:
        """Allocate a sequence number unique to this directory by creating a marker file."""

        # Markers are numbered contiguously from 0, so binary search finds the first unused number.
        def is_available(number: int) -> bool:
            return not (self / str(number)).exists()

        upper_bound = next(
            2**exponent for exponent in itertools.count() if is_available(2**exponent)
        )
        number = bisect.bisect_left(range(upper_bound), True, key=is_available)
        while not self._files.createNewFile((self.create() / str(number))._handle):
            number += 1
        return number

    def add_once(self, name: str, write_fn: Callable[[str], None]) -> bool:
        """Atomically create the entry ``name`` if absent, and return whether it was created.

        ``write_fn`` writes to a hidden staging path, which is then renamed to ``name``. Readers
        therefore never see partial output, and retrying after a failure is idempotent.
        """
        target = self / name
        if target.exists():
            return False
        staging = self.create() / f"_draft-{uuid.uuid4().hex}"
        write_fn(staging.path)
        if target.exists() or not self._files.rename(staging._handle, target._handle):
            raise OSError(f"another writer created {target.path}")
        return True


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Return a file stream reader that limits micro-batch size and does not skip old files."""
    reader = spark.readStream.option("maxFileAge", "36500d")
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch)
    max_batch_bytes = _BYTES_PER_CORE_PER_BATCH * spark.sparkContext.defaultParallelism
    return reader.option("maxBytesPerTrigger", max_batch_bytes)


def to_stream_path(spark: SparkSession, path: str) -> str:
    """Return a path that a file stream accepts, converting a single-file path to a glob pattern."""
    if not Folder(spark, path).is_file():
        return path
    return re.sub(r"(.)\Z", r"[\1]", path)

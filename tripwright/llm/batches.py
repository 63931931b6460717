"""Helpers for running NumPy code on Arrow batches of text, in slices of bounded byte size."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tripwright.llm.memory import release_memory_after_task, release_freed

SLICE_BYTES = 1024 * 1024


def sanitise_text(name: str) -> Column:
    """Cast a column to string, filling nulls with empty strings and replacing invalid UTF-8."""
    return F.make_valid_utf8(F.coalesce(F.col(name).cast("string"), F.lit("")))


def byte_lengths(values: pa.Array) -> np.ndarray:
    return pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings, and the offsets that delimit each string."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the raw bytes of each ``values[offsets[i]:offsets[i + 1]]``."""
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def expand_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the concatenation of ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the rows of each segment. Segments must cover ``values``; empty ones sum to 0."""
    sums = np.zeros(
        (len(offsets) - 1, *values.shape[1:]), np.result_type(values, np.int64)
    )
    non_empty = offsets[1:] > offsets[:-1]
    if non_empty.any():
        sums[non_empty] = np.add.reduceat(
            values, offsets[:-1][non_empty], dtype=sums.dtype
        )
    return sums


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the SplitMix64 finaliser, a bijective bit mixer."""
    mixed = values.astype(np.uint64)
    mixed ^= mixed >> 30
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    return mixed ^ (mixed >> 31)


def slice_by_size(sizes: np.ndarray, max_size: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield row slices totalling at most ``max_size``. An oversized row gets its own slice."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1, np.searchsorted(offsets, offsets[start] + max_size, "right") - 1
        )
        yield slice(start, int(stop))
        start = int(stop)


def split_batches(
    batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds up to about ``max_bytes`` of ``column``."""
    release_memory_after_task()
    for batch in batches:
        for rows in slice_by_size(byte_lengths(batch[column]), max_bytes):
            yield batch[rows]
        release_freed()


def make_text_udf(
    func: Callable[[pa.Array], Mapping[str, object]],
    schema_ddl: str,
    max_bytes: int = SLICE_BYTES,
) -> Callable[[Column], Column]:
    """Wrap a function that maps strings to named arrays as an Arrow UDF returning a struct."""
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    def apply(texts: pa.Array) -> pa.Array:
        results = [
            func(texts[rows]) for rows in slice_by_size(byte_lengths(texts), max_bytes)
        ]
        batches = [
            pa.RecordBatch.from_pydict(dict(result), arrow_schema) for result in results
        ]
        release_freed()
        release_memory_after_task()
        structs = [batch.to_struct_array() for batch in batches]
        return pa.chunked_array(structs, pa.struct(arrow_schema)).combine_chunks()

    return F.arrow_udf(apply, schema)

"""Tests for the size limit on Arrow batches that Spark sends to Python workers."""

from __future__ import annotations

import pyarrow as pa

from tripwright.llm.memory import (
    BATCH_BYTES,
    BATCH_BYTES_CONF_KEY,
    limit_arrow_batch_size,
)


def test_batches_respect_byte_limit_and_preserve_row_count(spark):
    def measure_batches(batches):
        return (
            pa.record_batch({"rows": [len(b)], "bytes": [b.nbytes]}) for b in batches
        )

    session = spark.newSession()
    limit_arrow_batch_size(session)
    texts_df = session.range(0, 200, 1, 1).selectExpr(
        "rpad(string(id), 100000, 'x') AS text"
    )
    row_counts, byte_sizes = zip(
        *texts_df.mapInArrow(measure_batches, "rows long, bytes long").collect()
    )
    assert sum(row_counts) == 200 and max(byte_sizes) < 1.1 * BATCH_BYTES


def test_configured_batch_size_is_not_overridden(spark):
    session = spark.newSession()
    session.conf.set(BATCH_BYTES_CONF_KEY, "1000")
    limit_arrow_batch_size(session)
    assert session.conf.get(BATCH_BYTES_CONF_KEY) == "1000"

"""Write web pages to WARC archives, and read archives with recovery from corruption."""

from __future__ import annotations

import functools
import gzip
import itertools
import logging
import urllib.parse
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tripwright.llm.batches import SLICE_BYTES, split_batches, slice_by_size
from tripwright.llm.byte_source import can_open, open_source
from tripwright.llm.warc_format import (
    RecoveredExtent,
    CorruptRange,
    Record,
    format_record,
    recover_records,
    recover_records_in_range,
    format_sha1_digest,
)
from tripwright.operators.hints import broadcast_if_small
from tripwright.scratch import materialize, materialize_with_count, temporary_scratch
from tripwright.sources.folders import Folder

MIN_REVISIT_BYTES = 1000
RANGE_BYTES = 64 * 1024 * 1024
FILE_BYTES = 128 * 1024 * 1024
PAGE_ID_HEADER = "X-Page-ID"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_URL_CHARACTERS = "".join(map(chr, range(0x21, 0x7F)))
_EMPTY_GZIP_MEMBER = gzip.compress(b"", mtime=0)

_COLUMN_TO_HEADER = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "url": "warc-target-uri",
    "refers_to": "warc-refers-to",
}
_ENTRY_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "start": pa.int64(),
        "stop": pa.int64(),
        "reason": pa.string(),
        **dict.fromkeys(_COLUMN_TO_HEADER, pa.string()),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
    }
)

# Join key for one read attempt of a byte range. A range is identified by its file and end offset.
_RANGE_READ_KEY = ["file", "end", "attempt"]
_RANGE_ENTRY_SCHEMA = pa.schema(
    [
        *_ENTRY_SCHEMA,
        ("end", pa.int64()),
        ("attempt", pa.int32()),
        ("is_extent", pa.bool_()),
    ]
)

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class WarcReadResult:
    """The valid ``records`` and the quarantined corrupt byte ranges (``gaps``) between them.

    Both have ``file``, ``start`` and ``stop`` columns; ``gaps`` also has a ``reason`` column.
    """

    records: DataFrame
    gaps: DataFrame


def write_warc(
    pages: DataFrame,
    path: str,
    date: str = "1970-01-01T00:00:00Z",
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    file_bytes: int = FILE_BYTES,
) -> None:
    """Write ``page_id``, ``url`` and ``html`` rows to ``.warc.gz`` files in a new directory.

    Each record is a separate gzip member with the capture ``date``. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the page with the largest ID is written as a response
    and the others as revisit records. Rows tied for that ID are all responses, and null IDs sort
    lowest.

    A null ``html`` is written as empty, a null ``url`` as ``about:blank``, and duplicate rows are
    written with the same record ID. Other columns are ignored, and empty input produces no records.
    URL length is unlimited; a record over 1 GiB raises an error. A file rolls over no later than
    after the large record, or megabyte of small records, that takes it past ``file_bytes``.
    """
    spark = pages.sparkSession
    rows = pages.select(
        "page_id",
        "url",
        F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload"),
    ).withColumn("content", F.unhex(F.sha2("payload", 256)))
    record_key = F.to_json(F.struct("page_id", "url", "content"))
    rows = rows.withColumn("record_id", F.md5(record_key))
    with temporary_scratch(spark):
        # Group only the digests, so payloads are not shuffled as long as few have duplicates.
        originals, count = materialize_with_count(
            rows.where(F.length("payload") >= min_revisit_bytes)
            .groupBy("content")
            .agg(
                F.max(F.struct("page_id", "record_id")).alias("original"),
                F.count("*").alias("n"),
            )
            .where("n > 1")
        )
        is_revisit = ~F.col("page_id").eqNullSafe(F.col("original.page_id"))
        records = rows.join(
            broadcast_if_small(originals, count), "content", "left"
        ).select(
            "page_id",
            "url",
            "payload",
            "record_id",
            F.unhex(F.sha1("payload")).alias("digest"),
            F.when(is_revisit, F.col("original.record_id")).alias("refers_to"),
        )
        members = records.mapInArrow(
            lambda batches: _compress_records(batches, date), "member binary"
        )
        # The text writer passes bytes through and commits each task once, even with retries.
        # It requires a line separator, so the separator supplies each row's final byte.
        writer = members.select(F.col("member").cast("string")).write
        rows_per_file = max(file_bytes // SLICE_BYTES, 1)
        writer.option("maxRecordsPerFile", rows_per_file).text(
            path, "none", lineSep="\0"
        )
    folder = Folder(spark, path)
    for name in folder.names("part-"):
        (folder / name).rename(name.removesuffix(".txt") + ".warc.gz")


def read_warc(
    spark: SparkSession, path: str, range_bytes: int = RANGE_BYTES
) -> WarcReadResult:
    """Read all ``.warc`` and ``.warc.gz`` files at ``path``, recovering the valid records.

    Records are validated by gzip CRC, header syntax, declared length and block digest. On
    corruption, only the bytes up to the next valid record are skipped; they are reported in
    ``gaps`` and their total size is logged.

    Files larger than ``range_bytes`` are split into byte ranges of that size, with one task per
    range. Each task holds a few megabytes plus one gzip member or record in memory. The result does
    not depend on ``range_bytes``. Range reads require a filesystem that Arrow can open; otherwise
    a task loads the whole file, which fails above 2 GB.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(path)
    )
    is_large = F.col("length") > range_bytes
    large_files = files.where(is_large).select(F.col("path").alias("file"), "length")
    sample_path = large_files.agg(F.min("file")).first()[0]
    if sample_path and can_open(sample_path):
        entries = _read_whole_files(files.where(~is_large)).union(
            _read_ranges(large_files, range_bytes)
        )
    else:
        entries = _read_whole_files(files)
    is_gap = F.col("reason").isNotNull()
    gaps = entries.where(is_gap).select("file", "start", "stop", "reason")
    gap_bytes, gap_count = gaps.agg(
        F.sum(F.col("stop") - F.col("start")), F.count("*")
    ).first()
    if gap_count:
        _log.warning(
            "quarantined %d bytes in %d gaps of %s", gap_bytes, gap_count, path
        )
    return WarcReadResult(entries.where(~is_gap).drop("reason"), gaps)


def describe_pages(records: DataFrame) -> DataFrame:
    """Return the page, record type, and full payload size and SHA-1 of each response and revisit.

    A revisit takes its size and digest from the response it references, and ``refers_to`` holds
    that response's page ID. All three are null if the response is missing.
    """
    pages = records.where(F.col("record_type").isin("response", "revisit")).withColumn(
        "page_id", F.col("headers")[PAGE_ID_HEADER.lower()].try_cast("long")
    )
    responses = pages.where("record_type = 'response'").select(
        "page_id",
        "url",
        "record_type",
        "record_id",
        F.length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"),
    )
    originals = responses.dropDuplicates(["record_id"]).selectExpr(
        "record_id AS original",
        "page_id AS refers_to",
        "payload_bytes",
        "payload_digest",
    )
    revisits = (
        pages.where("record_type = 'revisit'")
        .selectExpr("page_id", "url", "record_type", "refers_to AS original")
        .join(materialize(originals), "original", "left")
    )
    return responses.unionByName(revisits, allowMissingColumns=True).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def _compress_records(
    batches: Iterator[pa.RecordBatch], date: str
) -> Iterator[pa.RecordBatch]:
    """Gzip each page's record, dropping each row's trailing zero byte, which the writer restores.

    The writer rolls files by row count, so each row accounts for at most a megabyte: small records
    share a row, and a large record is followed by one empty gzip member per additional megabyte.
    """
    for batch in split_batches(batches, "payload"):
        members = [
            gzip.compress(_record(page, date), 4, mtime=0) for page in batch.to_pylist()
        ]
        rows = []
        for member_slice in slice_by_size(
            np.array([len(member) for member in members])
        ):
            joined = b"".join(members[member_slice])
            # A gzip member ends with its uncompressed size, so its last byte is 0 unless it is large.
            rows.append(joined + _EMPTY_GZIP_MEMBER if joined[-1] else joined)
            rows += [_EMPTY_GZIP_MEMBER] * (len(joined) // SLICE_BYTES)
        yield pa.record_batch(
            {"member": pa.array([row[:-1] for row in rows], pa.binary())}
        )


def _record(page: dict, date: str) -> bytes:
    headers = {
        "WARC-Type": "revisit" if page["refers_to"] else "response",
        "WARC-Record-ID": f"<{uuid.UUID(page['record_id'], version=3).urn}>",
        "WARC-Date": date,
        "WARC-Target-URI": urllib.parse.quote(
            page["url"] or "about:blank", _URL_CHARACTERS
        ),
        "WARC-Payload-Digest": format_sha1_digest(page["digest"]),
        "Content-Type": "application/http; msgtype=response",
    }
    if page["page_id"] is not None:
        headers[PAGE_ID_HEADER] = page["page_id"]
    block = _HTTP_HEADER_TEMPLATE.format(len(page["payload"])).encode()
    if not page["refers_to"]:
        return format_record(headers, block + page["payload"])
    headers["WARC-Profile"] = _REVISIT_PROFILE
    headers["WARC-Refers-To"] = f"<{uuid.UUID(page['refers_to'], version=3).urn}>"
    return format_record(headers, block)


def _read_whole_files(files: DataFrame) -> DataFrame:
    def parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                yield from (
                    _to_entry_row(item) | {"file": path}
                    for item in recover_records(content.as_py())
                )

    entries = files.select("path", "content").mapInArrow(
        lambda batches: _to_record_batches(parse_files(batches), _ENTRY_SCHEMA),
        from_arrow_schema(_ENTRY_SCHEMA),
    )
    return materialize(entries)


def _read_ranges(files: DataFrame, range_bytes: int) -> DataFrame:
    """Read byte ranges in parallel, with the same result as a sequential read of each file.

    A range that starts mid-record can wrongly sync to a record or gzip member embedded in it. This
    is detected when the preceding ranges extend past its first match, and the range is then retried
    from where they end. Each attempt fixes at least the first misaligned range in each file, and
    usually all of them.
    """
    range_starts = F.sequence(F.lit(0), F.col("length") - 1, F.lit(range_bytes))
    pending, num_ranges = materialize_with_count(
        files.select("file", F.explode(range_starts).alias("begin")).withColumns(
            {"end": F.col("begin") + range_bytes, "attempt": F.lit(0)}
        )
    )
    preceding_window = (
        Window.partitionBy("file")
        .orderBy("end")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_begin = F.greatest(
        F.col("end") - range_bytes, F.max("stop").over(preceding_window)
    )
    is_aligned = F.col("due").between(F.col("begin"), F.coalesce("start", "due"))
    attempts = []
    range_reads = None
    num_pending = num_ranges
    while num_pending:
        recovered = materialize(
            pending.repartition(num_pending).mapInArrow(
                lambda batches: _to_record_batches(
                    _read_range_entries(batches), _RANGE_ENTRY_SCHEMA
                ),
                from_arrow_schema(_RANGE_ENTRY_SCHEMA),
            )
        )
        attempts.append(recovered.where("NOT is_extent"))
        extents = recovered.where("is_extent").select(*_RANGE_READ_KEY, "start", "stop")
        latest_reads = pending.join(extents, _RANGE_READ_KEY, "left")
        if range_reads is not None:
            latest_reads = latest_reads.unionByName(
                range_reads.where(is_aligned).drop("due")
            )
        range_reads = materialize(latest_reads.withColumn("due", expected_begin))
        misaligned = range_reads.where(~is_aligned).selectExpr(
            "file", "due AS begin", "end"
        )
        pending, num_pending = materialize_with_count(
            misaligned.withColumn("attempt", F.lit(len(attempts)))
        )
    entries = functools.reduce(DataFrame.union, attempts)
    if len(attempts) > 1:
        final_read_keys = broadcast_if_small(
            range_reads.select(_RANGE_READ_KEY), num_ranges
        )
        entries = entries.join(final_read_keys, _RANGE_READ_KEY, "semi")
    return entries.select(_ENTRY_SCHEMA.names)


def _read_range_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for byte_range in itertools.chain.from_iterable(
        batch.to_pylist() for batch in batches
    ):
        with open_source(byte_range["file"]) as source:
            for item in recover_records_in_range(
                source, byte_range["begin"], byte_range["end"]
            ):
                yield _to_entry_row(item) | byte_range | {
                    "is_extent": isinstance(item, RecoveredExtent)
                }


def _to_entry_row(item: Record | CorruptRange | RecoveredExtent) -> dict:
    row = {"start": item.start, "stop": item.stop}
    if isinstance(item, CorruptRange):
        row["reason"] = item.reason
    elif isinstance(item, Record):
        row |= {
            column: item.headers.get(header)
            for column, header in _COLUMN_TO_HEADER.items()
        }
        row |= {"headers": item.headers, "payload": item.payload()}
    return row


def _to_record_batches(
    entries: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for row in entries:
        rows.append(row)
        buffered_bytes += len(row.get("payload", b"")) + 512
        if buffered_bytes > SLICE_BYTES:
            yield pa.RecordBatch.from_pylist(rows, schema)
            rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)

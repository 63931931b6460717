"""Test WARC round trips and record recovery. Pages are synthetic and corruption is deliberate."""

from __future__ import annotations

import gzip
import hashlib
import random
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, make_text
from tripwright.llm import warc
from tripwright.llm.byte_source import ByteSource, can_open
from tripwright.llm.warc_format import (
    RecoveredExtent,
    CorruptRange,
    Record,
    format_record,
    recover_records,
    recover_records_in_range,
)
from tripwright.scratch import create_small_dataframe

PAGES_SCHEMA = "page_id long, url string, html string"
BLOCKS = [make_text(seed, 30).encode() for seed in range(6)]


def make_record(block: bytes) -> bytes:
    return format_record(
        {"WARC-Type": "resource", "WARC-Record-ID": "<urn:test>"}, block
    )


def salvage_blocks(data: bytes) -> list[bytes]:
    return [item.block for item in recover_records(data) if isinstance(item, Record)]


@settings(deadline=None, max_examples=300)
@given(
    st.booleans(),
    st.integers(0, 5),
    st.floats(0, 0.99),
    st.integers(1, 60),
    st.binary(max_size=9),
)
def test_corruption_loses_only_the_affected_record(
    compressed, index, offset_fraction, n_deleted, noise
):
    members = [
        gzip.compress(make_record(b), mtime=0) if compressed else make_record(b)
        for b in BLOCKS
    ]
    offset = int(offset_fraction * len(members[index]))
    members[index] = (
        members[index][:offset] + noise + members[index][offset + n_deleted :]
    )
    data = b"".join(members)
    items = list(recover_records(data))
    assert salvage_blocks(data) in (BLOCKS, BLOCKS[:index] + BLOCKS[index + 1 :])
    assert [0, *(item.stop for item in items)] == [
        *(item.start for item in items),
        len(data),
    ]


@pytest.mark.parametrize(
    ("broken", "reason"),
    [
        (make_record(b"abc").replace(b"abc", b"abd"), "wrong block digest"),
        (make_record(b"abc").replace(b"Length: 3", b"Length: 9"), "wrong length"),
        (make_record(b"abc").replace(b"Length: 3", b"Length: x"), "bad length"),
        (make_record(b"abc").replace(b"WARC-Type", b"WARC-Kind"), "missing header"),
        (make_record(b"abc")[:45], "malformed header"),
        (b"stray WARC/1.0\r\n text \x1f\x8b\x08", "no version line"),
        (gzip.compress(make_record(b"abc"))[:-8] + bytes(8), "corrupt gzip member"),
    ],
)
def test_corrupt_range_reports_offsets_and_reason(broken, reason):
    first = make_record(BLOCKS[0])
    last = make_record(BLOCKS[1])
    items = list(recover_records(first + broken + last))
    assert items[1] == CorruptRange(len(first), len(first) + len(broken), reason)
    assert [items[0].block, items[2].block] == BLOCKS[:2]


def test_handles_multi_record_gzip_members_and_embedded_records():
    outer_record = make_record(b"before" + make_record(b"inner") + b"after")
    data = gzip.compress(make_record(BLOCKS[0]) + b"noise" + outer_record)
    assert salvage_blocks(data) == [
        BLOCKS[0],
        b"before" + make_record(b"inner") + b"after",
    ]
    assert list(recover_records(data))[1] == CorruptRange(
        0, len(data), "inside member: no version line"
    )
    assert (
        list(recover_records(data, max_member_bytes=10))[0].reason
        == "oversized gzip member"
    )


def test_round_trip_resolves_revisit_records(spark, tmp_path):
    large_html, small_html = "é" * 500, "x" * 999
    htmls = [
        *EDGE_CASE_TEXTS,
        large_html,
        small_html,
        large_html,
        small_html,
        large_html,
        "<p>" * 6_000_000,
    ]
    rows = [(n, f"http://a.example/\r\n{n} é", html) for n, html in enumerate(htmls)]
    pages_df = create_small_dataframe(
        spark, [*rows, rows[8], rows[12], (None, None, large_html)], PAGES_SCHEMA
    )
    warc.write_warc(
        pages_df.selectExpr("*", "'mine' AS payload").repartition(3),
        str(tmp_path / "w"),
    )
    archive = warc.read_warc(spark, str(tmp_path / "w"))
    summary_df = warc.describe_pages(archive.records)
    assert (summary_df.count(), archive.gaps.count()) == (len(rows) + 3, 0)
    actual = collect_by_id(summary_df, "page_id")
    for page_id, html in [*enumerate(htmls), (None, large_html)]:
        payload = (html or "").encode()
        assert actual[page_id]["payload_bytes"] == len(payload)
        assert actual[page_id]["payload_digest"] == hashlib.sha1(payload).hexdigest()
        expected = ("revisit", 12) if page_id in (8, 10, None) else ("response", None)
        assert (
            actual[page_id]["record_type"],
            actual[page_id]["refers_to"],
        ) == expected
    assert actual[3]["url"] == "http://a.example/%0D%0A3%20%C3%A9"
    decompressed = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.glob("w/*.warc.gz")
    )
    assert len(salvage_blocks(decompressed)) == len(rows) + 3


def test_corrupt_files_are_recovered_and_logged(spark, tmp_path, caplog):
    pages_df = create_small_dataframe(
        spark, [(n, None, make_text(n, 200)) for n in range(40)], PAGES_SCHEMA
    ).coalesce(1)
    warc.write_warc(pages_df, str(tmp_path / "w"))
    data = bytearray(next(tmp_path.glob("w/*.warc.gz")).read_bytes())
    members = list(recover_records(bytes(data)))
    data[members[7].start + 40 : members[7].start + 60] = random.Random(0).randbytes(20)
    Path(tmp_path, "damaged.warc.gz").write_bytes(data[:-5])
    archive = warc.read_warc(spark, str(tmp_path / "damaged.warc.gz"))
    assert set(collect_by_id(warc.describe_pages(archive.records), "page_id")) == set(
        range(39)
    ) - {7}
    assert sorted((gap.start, gap.stop) for gap in archive.gaps.collect()) == [
        (members[7].start, members[7].stop),
        (members[39].start, len(data) - 5),
    ]
    assert "in 2 gaps" in caplog.text


def make_adversarial_records() -> list[bytes]:
    """Return valid and corrupt records, including some that mislead a reader starting mid-record."""
    records = [make_record(block) for block in BLOCKS]
    members = [gzip.compress(data, mtime=0) for data in records]
    # Build an embedded record header whose Content-Length spans the next two records.
    spanned_bytes = b"\r\n\r\n" + records[0] + records[1][:-4]
    header_template = (
        b"WARC/1.1\r\nWARC-Type: a\r\nWARC-Record-ID: b\r\nContent-Length: %d\r\n\r\n"
    )
    return [
        *records[:2],
        *members[:2],
        records[2][:150],
        members[2][:-9],
        gzip.compress(b"", mtime=0),
        bytes(5000),
        gzip.compress(records[3] + b"noise" + records[4], 0, mtime=0),
        make_record(b"x" * 700 + records[5] + members[5] + b"y" * 700 + records[4]),
        make_record(b"z" * 700 + header_template % len(spanned_bytes))
        + records[0]
        + records[1],
    ]


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.sampled_from(make_adversarial_records()), max_size=12),
    st.integers(1, 3000),
)
def test_range_reads_match_sequential_read(parts, range_bytes):
    data = b"".join(parts)
    items = []
    resume_offset = 0
    for start in range(0, len(data), range_bytes):
        for item in recover_records_in_range(
            ByteSource.of(data, 64), max(start, resume_offset), start + range_bytes
        ):
            if isinstance(item, RecoveredExtent):
                resume_offset = item.stop
            else:
                items.append(item)
    assert items == list(recover_records(data))


def test_range_read_limits_read_ahead_and_fetch_size():
    data = b"".join(
        gzip.compress(make_record(make_text(seed, 200).encode())) for seed in range(900)
    )
    fetched_ranges = []

    def fetch(length: int, start: int) -> bytes:
        fetched_ranges.append(range(start, start + length))
        return data[start : start + length]

    *items, _ = recover_records_in_range(
        ByteSource(len(data), fetch, 32_768), 200_000, 400_000
    )
    assert items == [
        item for item in recover_records(data) if 200_000 <= item.start < 400_000
    ]
    assert all(
        200_000 <= span.start and span.stop < 440_000 < len(data)
        for span in fetched_ranges
    )
    assert max(map(len, fetched_ranges)) == 32_768


@pytest.mark.parametrize("range_bytes", [600, 4001])
def test_parallel_read_of_corrupt_file_matches_single_task_read(
    spark, tmp_path, range_bytes
):
    files = {
        "large é%20#.warc.gz": b"noise" + b"".join(make_adversarial_records())[:-3]
    }
    files |= {"small.warc": make_record(b"abc"), "empty.warc": b""}
    for name, data in files.items():
        Path(tmp_path, name).write_bytes(data)
    assert all(can_open(f"file:{tmp_path}/{name}") for name in files)
    unsplit, split = (
        warc.read_warc(spark, str(tmp_path), size) for size in (10**6, range_bytes)
    )
    for expected_df, actual_df in (
        (unsplit.records, split.records),
        (unsplit.gaps, split.gaps),
    ):
        sort_columns = [name for name in expected_df.columns if name != "headers"]
        assert (
            actual_df.sort(sort_columns).collect()
            == expected_df.sort(sort_columns).collect()
            != []
        )


def test_unsupported_uri_scheme_disables_range_reads():
    assert not can_open("unknown://host/pages.warc.gz")


def test_empty_input_round_trips(spark, tmp_path):
    warc.write_warc(
        create_small_dataframe(spark, [], PAGES_SCHEMA), str(tmp_path / "w")
    )
    assert (
        warc.describe_pages(warc.read_warc(spark, str(tmp_path / "w")).records).count()
        == 0
    )


@pytest.mark.parametrize("count, size", [(600, 20_000), (4, 3_000_000)])
def test_files_roll_over_at_byte_limit_regardless_of_page_size(
    spark, tmp_path, count, size
):
    bodies = [random.Random(seed).randbytes(size) for seed in range(count)]
    rows = [(page_id, None, body) for page_id, body in enumerate(bodies)]
    pages_df = create_small_dataframe(
        spark, rows, "page_id long, url string, html binary"
    ).coalesce(1)
    path = tmp_path / "archive"
    byte_limit = 2 * 1024 * 1024
    warc.write_warc(pages_df, str(path), file_bytes=byte_limit)
    file_sizes = [file.stat().st_size for file in path.glob("*.warc.gz")]
    assert len(file_sizes) >= 4 and max(file_sizes) <= byte_limit + size
    archive = warc.read_warc(spark, str(path))
    payloads = archive.records.select("payload").toArrow()[0].to_pylist()
    assert sorted(payloads) == sorted(bodies) and archive.gaps.count() == 0

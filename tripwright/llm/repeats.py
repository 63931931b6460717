"""Exact substring deduplication across a corpus, using merged Burrows-Wheeler transforms (BWTs).

A window is ``min_bytes`` consecutive bytes of one text. A single suffix array over the corpus would
be too large, so the work is partitioned in a way that preserves every match:

1. A window's *anchor* is its minimizer: the quarter-length substring with the smallest hash. Equal
   windows have the same anchor at the same offset. Consecutive windows that share an anchor form a
   *segment*, and the anchor's hash is the segment's partition key (``route``). The *probe* is the
   anchor extended towards the far end of the window. Segments whose probes are unique are dropped,
   and texts with no remaining segments are not shuffled.
2. Identical segments are counted and deduplicated. A hot key with too many distinct segments is
   split into narrower keys that share more bytes, until none is too large for a task.
3. Partition keys are hashed into buckets and their segments into shards. One stage builds each
   shard's BWT over eight-byte words aligned at the anchor.
4. The next stage merges each bucket's BWTs (``bwt.merge``). Longest common prefixes give the suffix
   intervals that share a window's full words; the partial words at both ends confirm the match.

Word-level deduplication uses the same pipeline. Each word is first replaced by an eight-byte hash,
so a window holds a fixed number of words regardless of their length.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripwright.llm import bwt
from tripwright.llm.batches import (
    SLICE_BYTES,
    to_binary_array,
    sizes_to_offsets,
    byte_lengths,
    expand_ranges,
    flatten_bytes,
    splitmix64,
    split_batches,
)
from tripwright.llm.expressions import join_bytes, let, row_key, unique_column_name
from tripwright.operators import sieve
from tripwright.operators.hints import with_columns_no_pushdown
from tripwright.scratch import (
    keeps_only_result,
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

MIN_BYTES = 400
PASSAGE_WORDS = 51

_SHARDS_PER_BUCKET = 4
_NARROWER_WINDOWS = (64, 8, 1)
_SCAN_BITS = 16
_SECTION_BYTES = 256 * 1024
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_WORD_HASH_BYTES = 8
_LONG_WORD_BYTES = 64

# Matches leading UTF-8 continuation bytes or a truncated multi-byte sequence at the end.
_PARTIAL_UTF8_PATTERN = (
    r"^[\x80-\xBF]+|([\xC0-\xDF]|[\xE0-\xEF][\x80-\xBF]?|[\xF0-\xF7][\x80-\xBF]{0,2})\z"
)

_RUNS_SCHEMA = (
    "key binary, start long, windows int, lead int, route long, back long, ahead long"
)
_PIECES_SCHEMA = "key binary, start long, stop long, lead int, route long, bytes binary"
_SHARDS_SCHEMA = (
    "bucket int, symbols binary, opens binary, "
    "pieces array<struct<key binary, start long, pad long, length long>>"
)
_SPANS_SCHEMA = "key binary, start long, stop long"


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    spans_column: str = "removed_spans",
    kept_column: str = "kept_bytes",
    min_words: int | None = None,
    **limits: int,
) -> DataFrame:
    """Add two columns: the duplicate spans removed from each ``text``, and the remaining bytes.

    A byte is removed if any window covering it also occurs elsewhere, in the same text or another.
    Every occurrence is removed, including the first. Spans are maximal, sorted, and given as
    ``start`` and ``stop`` UTF-8 byte offsets. A span can split a multi-byte character;
    ``remove_spans`` drops such partial characters. If ``min_words`` is set, every duplicated
    sequence of that many words is also removed, regardless of its byte length.

    All rows are retained, and existing columns with the output names are overwritten. Null text is
    treated as empty. Duplicate rows count as repeats, and ``doc_id`` may be null or non-unique.
    ``limits`` are forwarded to ``repeated_spans``. Empty input produces no rows.
    """
    spans_df = repeated_spans(docs, min_bytes, **limits)
    if min_words is not None:
        spans_df = union_runs(spans_df, repeated_word_spans(docs, min_words, **limits))
    annotated_df = with_spans(docs, {spans_column: spans_df})
    return annotated_df.withColumn(kept_column, kept_bytes(F.col(spans_column)))


def with_spans(docs: DataFrame, span_dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Join each DataFrame of spans to its source rows as a sorted array column of that name."""
    key_column, struct_column = (
        unique_column_name([*docs.columns, *span_dfs], name)
        for name in ("key", "found")
    )
    tagged_dfs = (df.withColumn("name", F.lit(name)) for name, df in span_dfs.items())

    def collect_spans(name: str) -> Column:
        span = F.when(F.col("name") == name, F.struct("start", "stop"))
        return F.sort_array(F.collect_list(span)).alias(name)

    grouped = functools.reduce(DataFrame.unionByName, tagged_dfs).groupBy(
        F.col("key").alias(key_column)
    )
    spans_df, count = materialize_with_count(
        grouped.agg(F.struct(*map(collect_spans, span_dfs)).alias(struct_column))
    )
    empty_spans = F.array().cast("array<struct<start long, stop long>>")
    span_columns = {
        name: F.coalesce(F.col(struct_column)[name], empty_spans) for name in span_dfs
    }
    candidates_df, unmatched_df = sieve.split(
        docs.withColumn(key_column, row_key()), spans_df, key_column, count
    )
    joined_df = (
        candidates_df.join(spans_df, key_column, "left")
        .withColumns(span_columns)
        .drop(key_column, struct_column)
    )
    return joined_df.union(
        unmatched_df.withColumns(dict.fromkeys(span_dfs, empty_spans)).drop(key_column)
    )


def union_runs(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Union two DataFrames of spans, merging spans that overlap or are adjacent."""
    return _merge_overlapping_spans(left_df.unionByName(right_df))


def kept_bytes(spans: Column) -> Column:
    """Return the bytes of ``text`` with the spans removed."""
    return join_bytes(_slice_outside_spans(spans))


def remove_spans(spans: Column) -> Column:
    """Return ``text`` with the spans removed, dropping partial UTF-8 characters at their edges."""

    def trim_partial_chars(fragment: Column) -> Column:
        trimmed = F.regexp_replace(
            F.decode(fragment, "ISO-8859-1"), _PARTIAL_UTF8_PATTERN, ""
        )
        is_valid = F.is_valid_utf8(fragment.cast("string"))
        return F.when(is_valid, fragment).otherwise(F.encode(trimmed, "ISO-8859-1"))

    clean_text = join_bytes(
        F.transform(_slice_outside_spans(spans), trim_partial_chars)
    ).cast("string")
    return F.when(F.size(spans) > 0, clean_text).otherwise(F.col("text"))


@keeps_only_result
def repeated_spans(
    docs: DataFrame, min_bytes: int = MIN_BYTES, **limits: int
) -> DataFrame:
    """Return the maximal repeated spans as ``start`` and ``stop`` offsets, keyed by ``row_key``.

    ``limits`` accepts ``bucket_bytes``, the approximate size of the segments in one merge, and
    ``route_pieces``, the number of distinct segments above which a partition key is split. Neither
    affects the result.
    """
    if min_bytes < 2:
        raise ValueError("min_bytes must be at least 2")
    return _find_repeated_runs(_to_keyed_bytes(docs), min_bytes, **limits)


@keeps_only_result
def repeated_word_spans(docs: DataFrame, min_words: int, **limits: int) -> DataFrame:
    """Return repeated spans like ``repeated_spans``, using windows of ``min_words`` words.

    Words are delimited by ASCII whitespace of any kind or length and compared by 64-bit hash.
    Spans start and end on word boundaries.
    """
    if min_words < 1:
        raise ValueError("min_words must be at least 1")
    texts = _to_keyed_bytes(docs)
    runs_df = _find_repeated_runs(
        texts, min_words * _WORD_HASH_BYTES, _WORD_HASH_BYTES, _to_word_hashes, **limits
    )
    # A run can extend into adjacent hashes that share a byte by chance, so count only full hashes.
    first_word = F.ceil(F.col("start") / _WORD_HASH_BYTES)
    end_word = F.floor(F.col("stop") / _WORD_HASH_BYTES)
    word_ranges = F.collect_list(
        F.struct(first_word.alias("first"), end_word.alias("end"))
    ).alias("words")
    valid_runs_df = runs_df.filter(end_word - first_word >= min_words)
    ranges_df, count = materialize_with_count(
        valid_runs_df.groupBy("key").agg(word_ranges)
    )
    candidates_df = sieve.apply_bloom_filter(texts, ranges_df, "key", count)
    return candidates_df.join(ranges_df, "key").mapInArrow(
        _word_ranges_to_byte_spans, _SPANS_SCHEMA
    )


def _find_repeated_runs(
    texts: DataFrame,
    min_bytes: int,
    unit: int = 1,
    encode: Callable[[DataFrame], DataFrame] = lambda texts: texts,
    bucket_bytes: int = 4 * 1024 * 1024,
    route_pieces: int = 2048,
) -> DataFrame:
    """Find every repeated window of the encoded texts that starts at a multiple of ``unit``."""
    segments_df = _candidate_segments(texts, min_bytes, unit, encode)
    duplicate_dfs = []
    comparable_dfs = []
    total_bytes = 0
    for band_width in (*(size for size in _NARROWER_WINDOWS if size < min_bytes), None):
        duplicates_df, distinct_df = _find_duplicate_segments(segments_df)
        is_hot_key = F.col("variants") > (route_pieces if band_width else math.inf)
        distinct_df, metrics = materialize_with_metrics(
            distinct_df,
            hot=F.count_if(is_hot_key),
            bytes=F.sum(F.when(~is_hot_key, F.length("bytes"))),
        )
        duplicate_dfs.append(duplicates_df)
        comparable_dfs.append(distinct_df.filter(~is_hot_key))
        total_bytes += metrics["bytes"] or 0
        if not metrics["hot"]:
            break
        segments_df = _split_into_bands(
            distinct_df.filter(is_hot_key), band_width, min_bytes
        ).mapInArrow(_deduplicate_segments, _PIECES_SCHEMA)
    n_buckets = total_bytes // bucket_bytes + 1
    bwt_spans_df = (
        functools.reduce(DataFrame.union, comparable_dfs)
        .withColumn("bucket", F.pmod(F.hash("route"), F.lit(n_buckets)))
        .withColumn("shard", F.pmod(F.hash("digest"), F.lit(_SHARDS_PER_BUCKET)))
        .select("bucket", "shard", "key", "start", "lead", "bytes")
        .groupBy("bucket", "shard")
        .applyInArrow(lambda shard: _transform_shard(shard, min_bytes), _SHARDS_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(lambda shards: _merge_bucket(shards, min_bytes), _SPANS_SCHEMA)
    )
    return _merge_overlapping_spans(
        functools.reduce(DataFrame.unionByName, duplicate_dfs, bwt_spans_df)
    )


def _text_as_bytes() -> Column:
    return F.coalesce(F.col("text").cast("binary"), F.lit(b""))


def _to_keyed_bytes(docs: DataFrame) -> DataFrame:
    keyed_df = docs.select(row_key().alias("key"), _text_as_bytes().alias("bytes"))
    return with_columns_no_pushdown(keyed_df, {"key": F.col("key")})


def _to_word_hashes(texts: DataFrame) -> DataFrame:
    return texts.mapInArrow(_hash_word_batches, "key binary, bytes binary")


def _find_word_boundaries(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and stop offsets of each word in a buffer of concatenated texts."""
    candidates = np.flatnonzero(data <= 0x20)
    whitespace = candidates[
        np.isin(data[candidates], list(b" \t\n\x0b\x0c\r"), kind="table")
    ]
    insert_at = np.searchsorted(whitespace, offsets)
    starts = np.insert(whitespace + 1, insert_at, offsets)[:-1]
    stops = np.insert(whitespace, insert_at, offsets)[1:]
    is_word = stops > starts
    return starts[is_word], stops[is_word]


def _hash_words(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Hash each word's length and bytes to 64 bits, vectorized over eight-byte chunks."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    chunks = np.ndarray(len(data), "<u8", padded, strides=1)
    masks = np.array([256**size - 1 for size in range(9)], np.uint64)
    sizes = stops - starts
    hashes = splitmix64(
        splitmix64(sizes) ^ chunks[starts] & masks[np.minimum(sizes, 8)]
    )
    pending = np.flatnonzero(sizes > 8)
    for offset in range(8, _LONG_WORD_BYTES, 8):
        remaining = sizes[pending] - offset
        next_chunks = chunks[starts[pending] + offset] & masks[np.minimum(remaining, 8)]
        hashes[pending] = splitmix64(hashes[pending] ^ next_chunks)
        pending = pending[remaining > 8]
    for word_idx in pending:
        hashes[word_idx] = xxhash.xxh3_64_intdigest(
            data[starts[word_idx] : stops[word_idx]]
        )
    return hashes


def _hash_word_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each text with the concatenated hashes of its words."""
    for batch in split_batches(batches, "bytes", SLICE_BYTES // 4):
        data, offsets = flatten_bytes(batch["bytes"])
        starts, stops = _find_word_boundaries(data, offsets)
        word_hashes = to_binary_array(
            _hash_words(data, starts, stops), np.searchsorted(starts, offsets)
        )
        yield pa.RecordBatch.from_pydict({"key": batch["key"], "bytes": word_hashes})


def _word_ranges_to_byte_spans(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Convert each text's word index ranges (``words``) to byte spans."""
    for batch in split_batches(batches, "bytes"):
        data, offsets = flatten_bytes(batch["bytes"])
        starts, stops = _find_word_boundaries(data, offsets)
        ranges = batch["words"].flatten()
        row_idx = pc.list_parent_indices(batch["words"]).to_numpy()
        text_offsets = offsets[row_idx]
        word_offsets = np.searchsorted(starts, text_offsets)
        spans = {
            "key": batch["key"].take(row_idx),
            "start": starts[word_offsets + ranges.field("first").to_numpy()]
            - text_offsets,
            "stop": stops[word_offsets + ranges.field("end").to_numpy() - 1]
            - text_offsets,
        }
        yield pa.RecordBatch.from_pydict(spans)


def _slice_outside_spans(spans: Column) -> Column:
    """Return the byte slices of ``text`` before, between and after the spans."""

    def slice_gaps(data: Column) -> Column:
        starts = F.array_prepend(spans["stop"], 0).cast("array<int>")
        stops = F.array_append(spans["start"], F.length(data)).cast("array<int>")
        return F.zip_with(
            starts,
            stops,
            lambda start, stop: F.substring(data, start + 1, stop - start),
        )

    return let(_text_as_bytes(), slice_gaps)


def _candidate_segments(
    texts: DataFrame,
    min_bytes: int,
    unit: int,
    encode: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return the segments with a probe that occurs more than once."""
    runs_df = _candidate_runs(encode(texts), min_bytes, unit)
    candidates_df = encode(
        sieve.apply_bloom_filter(texts, runs_df, "key", runs_df.count())
    )
    first_byte = (F.col("section") + 1).cast("int")
    section_bytes = F.substring("bytes", first_byte, _SECTION_BYTES + 2 * min_bytes)
    sections_df = candidates_df.join(runs_df, "key").withColumn("bytes", section_bytes)
    return sections_df.mapInArrow(
        lambda batches: _extract_segments(batches, min_bytes), _PIECES_SCHEMA
    )


@keeps_only_result
def _candidate_runs(texts: DataFrame, min_bytes: int, unit: int) -> DataFrame:
    """Collect the ``runs`` whose probe may be duplicated, grouped by text and ``section``.

    A run has one entry per such probe, identified by ``mark``. ``lone`` lists the marks whose probe
    is actually unique (Bloom filter false positives). For other runs, only the probes are shuffled.
    """
    runs_df = materialize(
        texts.mapInArrow(
            lambda batches: _find_anchor_runs(batches, min_bytes, unit), _RUNS_SCHEMA
        )
    )
    probes_df = (
        runs_df.select(
            "*", F.posexplode(F.array("back", "ahead")).alias("side", "probe")
        )
        .filter("probe IS NOT NULL")
        .withColumn("mark", 2 * F.col("start") + F.col("side"))
    )
    duplicate_probes_df, count = materialize_with_count(
        probes_df.groupBy("probe").count().filter("count > 1")
    )
    probes_df = materialize(
        sieve.apply_bloom_filter(
            probes_df.drop("back", "ahead", "side"), duplicate_probes_df, "probe", count
        )
    )
    # A unique probe identifies its only run, so aggregate to avoid a skewed join on hot probes.
    location_aggs = (F.max(name).alias(name) for name in ("key", "start", "mark"))
    unique_probes_df = (
        probes_df.groupBy("probe")
        .agg(*location_aggs, F.count("*").alias("n"))
        .filter("n = 1")
    )
    run = F.struct("start", "windows", "lead", "route", "mark")
    is_run = F.isnotnull("route")
    # Grouping by section bounds each row's run list and bytes, regardless of text length.
    return (
        probes_df.unionByName(
            unique_probes_df.select("key", "start", "mark"), allowMissingColumns=True
        )
        .groupBy(
            "key", (F.col("start") - F.col("start") % _SECTION_BYTES).alias("section")
        )
        .agg(
            F.collect_set(F.when(is_run, run)).alias("runs"),
            F.collect_set(F.when(~is_run, F.col("mark"))).alias("lone"),
        )
        .filter("size(runs) > size(lone)")
    )


def _find_anchor_runs(
    batches: Iterator[pa.RecordBatch], min_bytes: int, unit: int
) -> Iterator[pa.RecordBatch]:
    """Emit one row per run of consecutive windows that share an anchor.

    ``lead`` is the anchor's offset in the run's first window. Windows with the anchor in their
    second half use the ``back`` probe, and the rest use ``ahead``. The scan operates on symbols of
    ``unit`` bytes but reports offsets in bytes.
    """
    window_size = min_bytes // unit
    block_size = 1 << _SCAN_BITS
    anchor_size = max(window_size // 4, 1)
    margin = (window_size - anchor_size + 1) // 2
    powers, inverse_powers = (
        np.cumprod(np.full(block_size + window_size, factor, np.uint64))
        for factor in (_HASH_MULTIPLIER, pow(_HASH_MULTIPLIER, -1, 1 << 64))
    )
    for batch in split_batches(batches, "bytes"):
        data, offsets = flatten_bytes(batch["bytes"])
        data = data.view(f"<u{unit}")
        offsets = offsets // unit
        text_edges = np.sort(np.concatenate([offsets, offsets - window_size + 1]))
        for block_start in range(0, len(data) - window_size + 1, block_size):
            block = data[block_start : block_start + block_size + window_size - 1]
            prefix_sums = np.zeros(len(block) + 1, np.uint64)
            np.cumsum(block * powers[: len(block)], out=prefix_sums[1:])
            hashes = prefix_sums[anchor_size:] - prefix_sums[:-anchor_size]
            hashes *= inverse_powers[: len(hashes)]
            anchors = _sliding_window_argmin(hashes, window_size - anchor_size + 1)
            block_edges = (
                text_edges[
                    slice(
                        *np.searchsorted(
                            text_edges, [block_start, block_start + len(anchors)]
                        )
                    )
                ]
                - block_start
            )
            anchor_changes = np.flatnonzero(anchors[1:] != anchors[:-1]) + 1
            run_bounds = np.unique(
                np.concatenate([[0, len(anchors)], anchor_changes, block_edges])
            )
            row_idx = (
                np.searchsorted(offsets, block_start + run_bounds[:-1], "right") - 1
            )
            in_text = (
                block_start + run_bounds[:-1] + window_size <= offsets[row_idx + 1]
            )
            starts = run_bounds[:-1][in_text]
            row_idx = row_idx[in_text]
            anchor_pos = anchors[starts]
            last_starts = run_bounds[1:][in_text] - 1
            runs = {
                "key": batch["key"].take(row_idx),
                "start": (block_start + starts - offsets[row_idx]) * unit,
                "windows": ((last_starts - starts) * unit + 1).astype(np.int32),
                "lead": ((anchor_pos - starts) * unit).astype(np.int32),
                "route": hashes[anchor_pos].view(np.int64),
            }
            sides = ("back", anchor_pos - margin, anchor_pos - starts >= margin), (
                "ahead",
                anchor_pos,
                anchor_pos - last_starts < margin,
            )
            for side, probe_starts, is_used in sides:
                probe_starts = np.where(is_used, probe_starts, 0)
                probes = (
                    prefix_sums[probe_starts + anchor_size + margin]
                    - prefix_sums[probe_starts]
                ) * inverse_powers[probe_starts]
                runs[side] = pa.array(probes.view(np.int64), mask=~is_used)
            yield pa.RecordBatch.from_pydict(runs)


def _sliding_window_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the minimum hash in each sliding window, comparing the high 32 bits."""
    packed = (hashes >> 32 << 32) | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < width:
        shift = min(covered, width - covered)
        packed = np.minimum(packed[:-shift], packed[shift:])
        covered += shift
    return packed.astype(np.uint32).astype(np.int64)


def _extract_segments(
    batches: Iterator[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    chunk_size = max(SLICE_BYTES // (2 * min_bytes), 1)
    for batch in split_batches(batches, "bytes"):
        data, offsets = flatten_bytes(batch["bytes"])
        text_offsets = offsets[:-1] - batch["section"].to_numpy()
        all_runs = batch["runs"].flatten()
        parent_idx = pc.list_parent_indices(batch["runs"]).to_numpy()
        unique_probe_offsets = text_offsets[pc.list_parent_indices(batch["lone"])]
        unique_probe_ids = 2 * unique_probe_offsets + batch["lone"].flatten().to_numpy()
        probe_ids = 2 * text_offsets[parent_idx] + all_runs.field("mark").to_numpy()
        candidate_idx = np.flatnonzero(~np.isin(probe_ids, unique_probe_ids))
        candidate_idx = candidate_idx[
            np.unique(probe_ids[candidate_idx] // 2, return_index=True)[1]
        ]
        all_runs = all_runs.take(candidate_idx)
        parent_idx = parent_idx[candidate_idx]
        for chunk_start in range(0, len(all_runs), chunk_size):
            runs, row_idx = (
                all_runs.slice(chunk_start, chunk_size),
                parent_idx[chunk_start : chunk_start + chunk_size],
            )
            sizes = runs.field("windows").to_numpy() + min_bytes - 1
            byte_idx = expand_ranges(
                text_offsets[row_idx] + runs.field("start").to_numpy(), sizes
            )
            segments = {
                "key": batch["key"].take(row_idx),
                **{name: runs.field(name) for name in ("start", "lead", "route")},
                "bytes": to_binary_array(data[byte_idx], sizes_to_offsets(sizes)),
            }
            yield from _deduplicate_segments([pa.RecordBatch.from_pydict(segments)])


def _deduplicate_segments(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Emit each batch's distinct segments, then the duplicates' spans as rows with null ``bytes``.

    This map-side deduplication collapses widely shared passages and self-repeating texts before
    the shuffle.
    """
    for batch in batches:
        content_ids, key_ids = (
            batch[c].dictionary_encode().indices.to_numpy() for c in ("bytes", "key")
        )
        stops = batch["start"].to_numpy() + byte_lengths(batch["bytes"])
        batch = batch.add_column(2, "stop", pa.array(stops))
        _, first_idx, counts = np.unique(
            content_ids, return_index=True, return_counts=True
        )
        yield batch.take(first_idx)

        # Give each text a disjoint offset range so a single sweep can merge overlapping spans.
        text_offsets = key_ids.astype(np.int64) << 32
        starts = text_offsets + batch["start"].to_numpy()
        stops = text_offsets + stops
        duplicate_idx = np.flatnonzero(counts[content_ids] > 1)
        if len(duplicate_idx):
            duplicate_idx = duplicate_idx[np.argsort(starts[duplicate_idx])]
            is_span_start = np.append(
                True,
                starts[duplicate_idx[1:]]
                > np.maximum.accumulate(stops[duplicate_idx[:-1]]),
            )
            span_stops = (
                np.maximum.reduceat(stops[duplicate_idx], np.flatnonzero(is_span_start))
                - text_offsets[duplicate_idx[is_span_start]]
            )
            spans = batch.take(duplicate_idx[is_span_start]).set_column(
                2, "stop", pa.array(span_stops)
            )
            yield spans.set_column(
                5, "bytes", pa.nulls(len(span_stops), batch["bytes"].type)
            )


def _find_duplicate_segments(segments_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the spans of exact duplicate segments, and the distinct segments left to compare.

    A segment needs comparing only if a different segment shares its partition key; ``variants`` is
    the number of distinct segments per key. Windows within one segment have different anchor
    offsets, so they never match each other.
    """
    dedup_keys = ["route", "digest"]
    hashed_df = materialize(segments_df.withColumn("digest", F.unhex(F.md5("bytes"))))
    segments_df = hashed_df.filter("digest IS NOT NULL")
    collapsed_df = hashed_df.filter("digest IS NULL")
    counts_df = materialize(segments_df.groupBy(*dedup_keys).count())
    duplicates_df = segments_df.join(
        counts_df.filter("count > 1"), dedup_keys, "semi"
    ).unionByName(collapsed_df)
    shared_keys_df = (
        counts_df.groupBy("route")
        .agg(F.count("*").alias("variants"))
        .filter("variants > 1")
    )
    shared_keys_df, count = materialize_with_count(shared_keys_df)
    # Prefilter keys with only one distinct segment to avoid sorting and shuffling their bytes.
    candidates_df = sieve.apply_bloom_filter(
        segments_df, shared_keys_df, "route", count
    )
    distinct_df = candidates_df.dropDuplicates(dedup_keys).join(shared_keys_df, "route")
    return duplicates_df.select("key", "start", "stop"), distinct_df


def _split_into_bands(
    segments_df: DataFrame, band_width: int, min_bytes: int
) -> DataFrame:
    """Split segments into bands of ``band_width`` consecutive anchor offsets.

    The new partition key hashes the band and the bytes common to all of its windows.
    """
    bands_df = segments_df.selectExpr(
        "*", f"lead - length(bytes) + {min_bytes} AS last_lead"
    ).selectExpr(
        "*",
        f"explode(sequence(last_lead - last_lead % {band_width}, lead, {band_width})) AS band",
    )
    return bands_df.selectExpr(
        "*", f"least(lead, band + {band_width - 1}) AS new_lead"
    ).selectExpr(
        "key",
        "start + lead - new_lead AS start",
        "new_lead AS lead",
        f"xxhash64(band, substring(bytes, lead - band + 1, {min_bytes - band_width + 1})) AS route",
        f"substring(bytes, lead - new_lead + 1, new_lead - greatest(last_lead, band) + {min_bytes})"
        " AS bytes",
    )


def _word_size_bytes(min_bytes: int) -> int:
    """Return the largest word size that divides a window evenly into at least two words."""
    return next(
        size for size in (8, 4, 2, 1) if min_bytes % size == 0 and min_bytes > size
    )


def _transform_shard(shard: pa.Table, min_bytes: int) -> pa.Table:
    """Pad the segments so every anchor is word-aligned, then compute the BWT over the words."""
    word_size = _word_size_bytes(min_bytes)
    data, offsets = flatten_bytes(shard["bytes"].combine_chunks())
    lengths = np.diff(offsets)
    pads = -shard["lead"].to_numpy().astype(np.int64) % word_size
    word_counts = -(-(pads + lengths) // word_size)
    padded = np.zeros(word_counts.sum() * word_size, np.uint8)
    padded[
        expand_ranges(sizes_to_offsets(word_counts)[:-1] * word_size + pads, lengths)
    ] = data
    shard_bwt = bwt.transform(
        padded.view(f">u{word_size}").astype(np.uint64), word_counts
    )
    fields = [
        shard["key"].combine_chunks(),
        shard["start"].combine_chunks(),
        pads,
        lengths,
    ]
    segments = pa.StructArray.from_arrays(fields, ["key", "start", "pad", "length"])
    row = {
        "bucket": shard["bucket"][:1],
        "symbols": [shard_bwt.symbols.tobytes()],
        "opens": [np.packbits(shard_bwt.opens).tobytes()],
        "pieces": pa.ListArray.from_arrays([0, len(segments)], segments),
    }
    return pa.table(row)


def _merge_bucket(shards: pa.Table, min_bytes: int) -> pa.Table:
    """Merge a bucket's BWTs and return the spans of windows that occur more than once."""
    word_size = _word_size_bytes(min_bytes)
    depth = min_bytes // word_size - 1
    segment_lists = shards["pieces"].combine_chunks()
    segments = segment_lists.flatten()
    starts, pads, lengths = (
        segments.field(name).to_numpy() for name in ("start", "pad", "length")
    )
    word_counts = -(-(pads + lengths) // word_size)
    shard_bwts = []
    for shard_idx, shard_word_counts in enumerate(
        np.split(word_counts, np.cumsum(segment_lists.value_lengths())[:-1])
    ):
        symbols = np.frombuffer(shards["symbols"][shard_idx].as_py(), np.uint64)
        packed = np.frombuffer(shards["opens"][shard_idx].as_py(), np.uint8)
        start_flags = np.unpackbits(
            packed, count=len(symbols) + len(shard_word_counts)
        ).astype(bool)
        shard_bwts.append(bwt.ShardBWT(symbols, start_flags, shard_word_counts))
    merged = bwt.merge(shard_bwts, depth)

    intervals = merged.repeated_intervals(depth)
    segment_offsets = sizes_to_offsets(word_counts)[:-1] * word_size + pads
    is_window_start = np.zeros(len(intervals) * word_size + word_size, bool)
    is_window_start[expand_ranges(segment_offsets, lengths - min_bytes + 1)] = True
    is_repeated = np.zeros_like(is_window_start)
    candidate_idx = np.flatnonzero(intervals >= 0)
    for prefix_len in range(word_size):
        # A window starting prefix_len bytes before the shared words ends within the next word.
        word_idx = candidate_idx[
            is_window_start[candidate_idx * word_size - prefix_len]
        ]
        edge_bytes = merged.symbols[word_idx + depth] >> 8 * prefix_len
        if prefix_len:
            edge_bytes |= (
                merged.symbols[word_idx - 1] & (256**prefix_len - 1)
            ) << 8 * (word_size - prefix_len)
        order = np.lexsort((edge_bytes, intervals[word_idx]))
        word_idx = word_idx[order]
        edge_bytes = edge_bytes[order]
        is_match = (edge_bytes[1:] == edge_bytes[:-1]) & (
            intervals[word_idx[1:]] == intervals[word_idx[:-1]]
        )
        is_repeated[
            np.concatenate([word_idx[1:][is_match], word_idx[:-1][is_match]])
            * word_size
            - prefix_len
        ] = True

    run_starts, run_stops = (
        np.flatnonzero(np.diff(is_repeated, prepend=False)).reshape(-1, 2).T
    )
    segment_idx = np.searchsorted(segment_offsets, run_starts, "right") - 1
    shift = starts[segment_idx] - segment_offsets[segment_idx]
    keys = segments.field("key").take(segment_idx)
    return pa.table(
        {
            "key": keys,
            "start": run_starts + shift,
            "stop": run_stops + shift + min_bytes - 1,
        }
    )


def _merge_overlapping_spans(spans_df: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans within each text."""
    window_spec = Window.partitionBy("key").orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans_df.distinct()
        .withColumn("apart", F.col("start") > prev_max_stop)
        .withColumn("run", F.count_if("apart").over(window_spec))
        .groupBy("key", "run")
        .agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
        .drop("run")
    )

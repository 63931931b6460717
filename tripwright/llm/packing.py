"""Pack tokenised documents into training sequences of several allowed lengths."""

from __future__ import annotations

import bisect
import collections
import functools
import itertools
from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwright.llm.batches import (
    to_binary_array,
    sizes_to_offsets,
    expand_ranges,
    flatten_bytes,
    split_batches,
    sanitise_text,
)
from tripwright.llm.vocabulary import SPLIT_PATTERN, TextChunks, build_pretokenizer

# Training cost per sequence, in tokens: fixed overhead, a linear term and quadratic attention.
SEQUENCE_COSTS = {
    length: 128 + length + length**2 / 32768 for length in (512, 1024, 2048, 4096)
}

_SECTION_CHARS = 32 * 1024
_WORD_END_PATTERN = regex.compile(r"(?<=\S)\s")
_SLICE_BYTES = 4 * 1024 * 1024

_CHUNKS_SCHEMA = "doc_id long, start long, copy int, tokens binary"
_SEQUENCES_SCHEMA = (
    "shard long, number int, capacity int, n_tokens int, "
    "doc_ids array<long>, starts array<long>, lengths array<int>, token_ids array<int>"
)


def pack_documents(
    docs: DataFrame,
    vocab: Sequence[bytes],
    costs: Mapping[int, float] = SEQUENCE_COSTS,
    shard_bytes: int = 16 * 1024 * 1024,
) -> DataFrame:
    """Pack documents into sequences, one per row, placing every token of ``text`` exactly once.

    ``vocab`` is a vocabulary from ``read_ranks``, and ``costs`` maps each allowed length to its
    cost. Each document ends with a separator token, the first unused id, so a null or empty text
    yields only the separator. Only documents over the maximum length are split, into chunks of
    that length plus a remainder. Duplicate rows are each packed, and null ids are preserved.
    Empty input returns no sequences.

    The columns are ``shard`` and ``number``, which identify a sequence; its ``capacity``,
    ``n_tokens`` and ``padding``; the ``doc_ids``, ``starts`` (offsets within each document) and
    ``lengths`` of its chunks; and the unpadded ``token_ids``. Chunks are hash-partitioned in one
    shuffle into shards of about ``shard_bytes`` of text, each packed by ``pack_best_fit``.
    """
    if not costs or min(costs) < 1:
        raise ValueError("permitted lengths must be positive")
    texts = docs.select(
        F.col("doc_id").cast("long"), sanitise_text("text").alias("text")
    )
    # The per-row overhead bounds the shard size even when the texts are empty.
    num_shards = (
        texts.agg(F.sum(F.octet_length("text") + 64)).first()[0] or 0
    ) // shard_bytes + 1
    token_dtype = np.min_scalar_type(len(vocab))
    packed_df = (
        texts.mapInArrow(
            lambda batches: _tokenise_and_chunk(
                batches, vocab, max(costs), token_dtype
            ),
            _CHUNKS_SCHEMA,
        )
        .withColumn(
            "shard",
            F.pmod(F.xxhash64("doc_id", "start", "copy", "tokens"), F.lit(num_shards)),
        )
        .groupBy("shard")
        .applyInArrow(
            lambda chunks: _pack_shard(chunks, costs, token_dtype), _SEQUENCES_SCHEMA
        )
    )
    return packed_df.withColumn("padding", F.col("capacity") - F.col("n_tokens"))


def pack_best_fit(
    lengths: Sequence[int], costs: Mapping[int, float]
) -> list[tuple[int, list[int]]]:
    """Pack chunks by best-fit decreasing; return each bin's capacity and chunk indices.

    ``lengths`` must be sorted in descending order. Each chunk goes into the open bin, of any size,
    with the tightest fit. If none fits, a bin is opened with the lowest cost per token that can
    still be packed into it. Finally, each bin shrinks to the cheapest size that holds its contents.
    Ties on cost go to the smaller size.
    """
    bins: list[list[int]] = []
    bins_by_free_space: dict[int, list[int]] = collections.defaultdict(list)
    free_spaces: list[int] = []
    remaining_tokens = sum(lengths)
    for chunk_idx, length in enumerate(lengths):
        pos = bisect.bisect_left(free_spaces, length)
        if pos < len(free_spaces):
            free_space = free_spaces[pos]
            bin_idx = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                del free_spaces[pos]
        else:
            eligible_sizes = (size for size in costs if size >= length)
            free_space = min(
                eligible_sizes,
                key=lambda size: (costs[size] / min(size, remaining_tokens), size),
            )
            bin_idx = len(bins)
            bins.append([])
        bins[bin_idx].append(chunk_idx)
        remaining_tokens -= length
        if free_space := free_space - length:
            if not bins_by_free_space[free_space]:
                bisect.insort(free_spaces, free_space)
            bins_by_free_space[free_space].append(bin_idx)
    sizes_by_cost = sorted(costs, key=lambda size: (costs[size], size))
    loads = (
        sum(lengths[chunk_idx] for chunk_idx in chunk_indices) for chunk_indices in bins
    )
    capacities = (
        next(size for size in sizes_by_cost if size >= load) for load in loads
    )
    return list(zip(capacities, bins))


def _split_into_sections(text: str) -> Iterator[str]:
    """Split a long text at word ends, which no match of the split pattern can span."""
    start = 0
    while word_end := _WORD_END_PATTERN.search(text, start + _SECTION_CHARS):
        yield text[start : word_end.start()]
        start = word_end.start()
    yield text[start:]


def _make_encoder(vocab: Sequence[bytes]) -> Callable[[str], np.ndarray]:
    """Return a function that encodes a section of text as token ids.

    tiktoken's regex split overflows the stack on very long words, so long sections are
    pre-tokenised here and each word is encoded without further splitting.
    """
    ranks = {token: rank for rank, token in enumerate(vocab)}

    @functools.cache
    def get_encoder(pattern: str) -> Callable[[str], np.ndarray]:
        encoding = tiktoken.Encoding(
            "", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )
        return functools.partial(encoding.encode_to_numpy, disallowed_special=())

    def encode(section: str) -> np.ndarray:
        if len(section) <= 2 * _SECTION_CHARS:
            return get_encoder(SPLIT_PATTERN)(section)
        return np.concatenate(
            list(map(get_encoder("(?s).+"), build_pretokenizer([section])(section)))
        )

    return encode


def _tokenise_and_chunk(
    batches: Iterator[pa.RecordBatch],
    vocab: Sequence[bytes],
    max_length: int,
    token_dtype: np.dtype,
) -> Iterator[pa.RecordBatch]:
    """Tokenise texts and split them into chunks. ``copy`` salts duplicate rows across shards."""
    encode = _make_encoder(vocab)
    token_bytes = np.array([len(token) for token in vocab])
    for batch in split_batches(batches, "text", _SLICE_BYTES):
        text_chunks = TextChunks(batch["text"])
        encoded = [
            encode(section)
            for text in text_chunks.distinct()
            for section in _split_into_sections(text)
        ]
        distinct_chunk_ids = np.concatenate([np.zeros(0, np.uint32), *encoded]).astype(
            token_dtype
        )
        token_ids, offsets = text_chunks.spread(
            distinct_chunk_ids, token_bytes[distinct_chunk_ids]
        )
        token_ids, doc_lengths = (
            np.insert(token_ids, offsets[1:], len(vocab)),
            np.diff(offsets) + 1,
        )

        chunk_counts = -(-doc_lengths // max_length)
        doc_indices = np.repeat(np.arange(len(chunk_counts)), chunk_counts)
        starts = expand_ranges(np.zeros_like(chunk_counts), chunk_counts) * max_length
        counters = collections.defaultdict(itertools.count)
        salts = [
            next(counters[key])
            for key in zip(batch["doc_id"].to_pylist(), doc_lengths.tolist())
        ]
        columns = {
            "doc_id": batch["doc_id"].take(doc_indices),
            "start": starts,
            "copy": np.array(salts, np.int32)[doc_indices],
            "tokens": to_binary_array(
                token_ids,
                sizes_to_offsets(
                    np.minimum(doc_lengths[doc_indices] - starts, max_length)
                ),
            ),
        }
        yield pa.RecordBatch.from_pydict(columns)


def _pack_shard(
    chunks: pa.Table, costs: Mapping[int, float], token_dtype: np.dtype
) -> pa.Table:
    lengths = (
        np.diff(flatten_bytes(chunks["tokens"].combine_chunks())[1])
        // token_dtype.itemsize
    )
    chunks = chunks.append_column("length", pa.array(lengths.astype(np.int32)))
    tie_breakers = [(name, "ascending") for name in ("doc_id", "start", "tokens")]
    chunks = chunks.sort_by([("length", "descending"), *tie_breakers])
    capacities, bins = zip(*pack_best_fit(chunks["length"].to_pylist(), costs))
    packed_chunks = chunks.take(
        [chunk_idx for chunk_indices in bins for chunk_idx in chunk_indices]
    )
    chunk_offsets = sizes_to_offsets([len(chunk_indices) for chunk_indices in bins])
    data, byte_offsets = flatten_bytes(packed_chunks["tokens"].combine_chunks())
    token_offsets = byte_offsets[chunk_offsets] // token_dtype.itemsize

    def collect_per_sequence(name: str) -> pa.Array:
        return pa.ListArray.from_arrays(
            chunk_offsets, packed_chunks[name].combine_chunks()
        )

    sequences = {
        "shard": chunks["shard"][: len(bins)],
        "number": np.arange(len(bins), dtype=np.int32),
        "capacity": np.array(capacities, np.int32),
        "n_tokens": np.diff(token_offsets).astype(np.int32),
        "doc_ids": collect_per_sequence("doc_id"),
        "starts": collect_per_sequence("start"),
        "lengths": collect_per_sequence("length"),
        "token_ids": pa.ListArray.from_arrays(
            token_offsets, data.view(token_dtype).astype(np.int32)
        ),
    }
    return pa.table(sequences)

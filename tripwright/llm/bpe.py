"""Byte-level BPE encoding and decoding, with merges applied by Spark's higher-order functions.

A word's bytes are represented as code points 0 to 255. Its pieces start as single bytes, and an
aggregate repeatedly merges the adjacent pair with the lowest rank in a literal map until no pair
is in the map. Python only pre-tokenizes texts and looks up the cached ids of frequent words.
"""

from __future__ import annotations

import base64
import itertools
import json
import zlib
from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripwright.llm.batches import (
    sizes_to_offsets,
    byte_lengths,
    expand_ranges,
    split_batches,
    make_text_udf,
    sanitise_text,
)
from tripwright.llm.expressions import let
from tripwright.llm.vocabulary import TextChunks, build_pretokenizer
from tripwright.scratch import materialize, temporary_scratch

MAX_CACHED_WORDS = 1_000_000

_SHORT_WORD_BYTES = 64
# Each piece of a short word is packed into an int: rank in the high bits, start in the low bits.
_START_BITS = 7
_NO_RANK = 2 ** (31 - _START_BITS) - 1
_ENTRIES_PER_BUCKET = 3
_SLICE_BYTES = 4 * 1024 * 1024
# Sentinel characters outside the byte range.
_OPEN, _CLOSE = "\u0100", "\u0101"

RankLookup = Callable[[Column], Column]


def encode_documents(
    docs: DataFrame, tokens: Sequence[bytes], known_words: int = MAX_CACHED_WORDS
) -> DataFrame:
    """Add ``token_ids``: each match of ``SPLIT_PATTERN`` in ``text``, encoded with ``tokens``.

    Word frequencies are counted first, and up to ``known_words`` of the most frequent repeated
    words are encoded once and cached. The cache ships with the query, so no text is shuffled.
    Uncached words are encoded inline. The cache size affects only performance, never the ids.

    Special tokens are not recognized. Null or empty text yields no ids. All rows are preserved, and
    an existing ``token_ids`` column is replaced. Empty input returns no rows.
    """
    ranks = _build_rank_map(tokens)
    word_cache = _encode_frequent_words(docs, ranks, known_words)
    parts = make_text_udf(
        lambda texts: _apply_word_cache(texts, word_cache),
        "parts array<struct<ids array<int>, word string>>",
        _SLICE_BYTES,
    )(sanitise_text("text"))["parts"]

    def encode_parts(rank_of: RankLookup) -> Column:
        return F.transform(
            F.col("token_ids"),
            lambda part: F.array(part["ids"], _encode_word(part["word"], rank_of)),
        )

    ids = F.flatten(F.flatten(_with_map_lookup(ranks, encode_parts)))
    return docs.withColumn("token_ids", parts).withColumn("token_ids", ids)


def decode_ids(ids: Column, tokens: Sequence[bytes]) -> Column:
    """Decode an array of token ids to bytes. Null input returns null; unknown ids are skipped."""
    pieces = _large_literal(
        [base64.b64encode(token).decode() for token in tokens], "array<binary>"
    )
    # array_join only accepts strings. The casts preserve every byte, even invalid UTF-8.
    pieces = pieces.cast("array<string>")
    return F.array_join(F.transform(ids, lambda id_: F.get(pieces, id_)), "").cast(
        "binary"
    )


def _build_rank_map(tokens: Sequence[bytes]) -> dict[str, int]:
    """Map each token to its rank, and add each byte bigram in a token, prefixed with ``_CLOSE``."""
    ranks = {token.decode("latin-1"): rank for rank, token in enumerate(tokens)}
    return ranks | {
        _CLOSE + a + b: 0 for token in ranks for a, b in itertools.pairwise(token)
    }


def _pretokenise(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return all words as a dictionary-encoded array, and each text's offsets into it."""
    chunks = TextChunks(texts)
    runs = chunks.distinct()
    matches_per_run = map(build_pretokenizer(runs), runs)
    matches = pa.array(
        list(itertools.chain.from_iterable(matches_per_run)), pa.string()
    )
    words = matches.dictionary_encode()
    codes, offsets = chunks.spread(words.indices.to_numpy(), byte_lengths(matches))
    return pa.DictionaryArray.from_arrays(codes, words.dictionary), offsets


def _encode_frequent_words(
    docs: DataFrame, ranks: Mapping[str, int], limit: int
) -> pa.RecordBatch:
    """Return short words and their ids, using a frequency cutoff that keeps at most ``limit``."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", _SLICE_BYTES):
            words = _pretokenise(batch["text"])[0]
            counts = np.bincount(
                words.indices.to_numpy(), minlength=len(words.dictionary)
            )
            yield pa.record_batch([words.dictionary, counts], ["word", "n"])

    spark = docs.sparkSession
    with temporary_scratch(spark):
        counts = materialize(
            docs.select(sanitise_text("text").alias("text"))
            .mapInArrow(count_words, "word string, n long")
            .filter(F.octet_length("word") <= _SHORT_WORD_BYTES)
            .groupBy("word")
            .agg(F.sum("n").alias("n"))
            .filter("n > 1")
        )
        # Safe to collect: a corpus of w words has at most sqrt(2w) distinct frequencies.
        for frequency, num_words in sorted(
            counts.groupBy("n").count().collect(), reverse=True
        ):
            limit -= num_words
            if limit < 0:
                counts = counts.filter(F.col("n") > frequency)
                break
        ids = _with_map_lookup(
            ranks, lambda rank_of: _encode_word(F.col("word"), rank_of)
        )
        repartitioned = counts.select("word").repartition(
            spark.sparkContext.defaultParallelism
        )
        table = repartitioned.select("word", ids.alias("ids")).toArrow()
    return pa.record_batch(
        [column.combine_chunks() for column in table.columns], ["word", "ids"]
    )


def _apply_word_cache(texts: pa.Array, cache: pa.RecordBatch) -> dict[str, pa.Array]:
    """Split each text into parts: the ids of a run of cached words, and the next uncached word.

    The last part of each text has an empty string as its word.
    """
    words, text_offsets = _pretokenise(texts)
    codes = words.indices.to_numpy()
    offsets = cache["ids"].offsets.to_numpy()
    matches = pc.index_in(cache["word"], words.dictionary).fill_null(-1).to_numpy()
    hits = np.flatnonzero(matches >= 0)
    starts, sizes = np.zeros((2, len(words.dictionary)), np.int64)
    starts[matches[hits]], sizes[matches[hits]] = (
        offsets[hits],
        offsets[hits + 1] - offsets[hits],
    )
    sizes = sizes[codes]
    ids = cache["ids"].values.take(expand_ranges(starts[codes], sizes))
    misses = np.flatnonzero(sizes == 0)
    text_ends = np.searchsorted(misses, text_offsets[1:])
    part_ends = np.insert(misses, text_ends, text_offsets[1:])
    cached_runs = pa.ListArray.from_arrays(
        np.append(0, sizes_to_offsets(sizes)[part_ends]), ids
    )
    padded_words = pa.concat_arrays([words.dictionary, pa.array([""])])
    uncached_words = padded_words.take(
        np.insert(codes[misses], text_ends, len(words.dictionary))
    )
    parts = pa.StructArray.from_arrays([cached_runs, uncached_words], ["ids", "word"])
    part_offsets = np.append(0, text_ends + np.arange(1, len(texts) + 1))
    return {"parts": pa.ListArray.from_arrays(part_offsets, parts)}


def _large_literal(value: object, data_type: str) -> Column:
    """Pass a large constant to Spark as a single JSON string, which the optimizer parses once."""
    return F.from_json(F.lit(json.dumps(value, separators=(",", ":"))), data_type)


def _with_map_lookup(
    entries: Mapping[str, int], body: Callable[[RankLookup], Column]
) -> Column:
    """Call ``body`` with a function that looks up a key in ``entries``, returning null if absent.

    Spark map lookups are linear scans, so the entries are hash-bucketed into an array of small maps.
    """
    buckets = [{} for _ in range(len(entries) // _ENTRIES_PER_BUCKET + 1)]
    for key, value in entries.items():
        buckets[zlib.crc32(key.encode()) % len(buckets)][key] = value

    def bind_lookup(table: Column) -> Column:
        return body(
            lambda key: table[(F.crc32(key.cast("binary")) % len(buckets)).cast("int")][
                key
            ]
        )

    return let(_large_literal(buckets, "array<map<string, int>>"), bind_lookup)


def _encode_word(word: Column, rank_of: RankLookup) -> Column:
    def encode_bytes(data: Column) -> Column:
        padded = F.concat(F.lit(_OPEN), data, F.lit(_CLOSE))
        short_word_ids = let(padded, lambda text: _merge_pairwise(text, rank_of))
        merged = F.transform(
            _split_at_merge_boundaries(data, rank_of),
            lambda s: _merge_by_rank(s, rank_of),
        )
        long_word_ids = F.transform(F.flatten(merged), lambda piece: rank_of(piece))
        return (
            F.when(data == "", F.array())
            .when(rank_of(data).isNotNull(), F.array(rank_of(data)))
            .when(F.length(data) <= _SHORT_WORD_BYTES, short_word_ids)
            .otherwise(long_word_ids)
        )

    return let(F.decode(word.cast("binary"), "ISO-8859-1"), encode_bytes)


def _merge_pairwise(text: Column, rank_of: RankLookup) -> Column:
    """Encode a word to ids, one merge per step. ``text`` is padded with two unmergeable sentinels.

    Each piece stores the rank of the pair it forms with the next piece. The array minimum is
    therefore the next merge (leftmost on ties), and each merge needs only two new lookups.
    """

    def unpack_start(packed: Column) -> Column:
        return packed.bitwiseAND(2**_START_BITS - 1)

    def pack_piece(start: Column, pair_length: Column | int) -> Column:
        rank = F.coalesce(
            rank_of(F.substring(text, start, pair_length)), F.lit(_NO_RANK)
        )
        return F.shiftleft(rank, _START_BITS).bitwiseOR(start)

    def merge_step(pieces: Column, _: Column) -> Column:
        def merge_at(i: Column) -> Column:
            prev_start, start, end, next_end = (
                unpack_start(pieces[i + offset]) for offset in (-2, -1, 1, 2)
            )
            merged = F.array(
                pack_piece(prev_start, end - prev_start),
                pack_piece(start, next_end - start),
            )
            tail = F.slice(pieces, i + 2, F.size(pieces))
            return F.concat(F.slice(pieces, 1, i - 2), merged, tail)

        best = F.array_min(pieces)
        merged_pieces = let(F.array_position(pieces, best).cast("int"), merge_at)
        return F.when(best < _NO_RANK << _START_BITS, merged_pieces).otherwise(pieces)

    def to_ids(pieces: Column) -> Column:
        def lookup_id(packed: Column, i: Column) -> Column:
            start = unpack_start(packed)
            return rank_of(
                F.substring(text, start, unpack_start(pieces[i + 2]) - start)
            )

        return F.transform(F.slice(pieces, 2, F.size(pieces) - 3), lookup_id)

    starts = F.sequence(F.lit(1), F.length(text) + 1)
    initial_pieces = F.transform(starts, lambda start: pack_piece(start, 2))
    return F.aggregate(
        F.sequence(F.lit(4), F.length(text)), initial_pieces, merge_step, to_ids
    )


def _split_at_merge_boundaries(data: Column, rank_of: RankLookup) -> Column:
    """Split a long word at byte bigrams that occur in no token, since no merge can span them."""

    def mark_boundaries(chars: Column) -> Column:
        def mark_char(char: Column, i: Column) -> Column:
            prev = F.get(chars, i - 1)
            is_boundary = (
                prev.isNotNull() & rank_of(F.concat(F.lit(_CLOSE), prev, char)).isNull()
            )
            return F.when(is_boundary, F.concat(F.lit(_CLOSE), char)).otherwise(char)

        return F.array_join(F.transform(chars, mark_char), "")

    return F.split(let(F.split(data, ""), mark_boundaries), _CLOSE)


def _merge_by_rank(data: Column, rank_of: RankLookup) -> Column:
    """Merge all occurrences of the best pair per step, so long repetitive words need few steps.

    The result matches pairwise merging, because in a trained vocabulary a merge never creates a
    pair of lower rank.
    """

    def split_pieces(marked: Column) -> Column:
        return F.split(F.btrim(marked, F.lit(_OPEN + _CLOSE)), _CLOSE + _OPEN)

    def mark(*pieces: Column) -> Column:
        return F.concat(F.lit(_OPEN), *pieces, F.lit(_CLOSE))

    def merge_step(state: Column, _: Column) -> Column:
        def find_best_pair(pieces: Column) -> Column:
            def rank_pair(left: Column, i: Column) -> Column:
                right = F.get(pieces, i + 1)
                rank = F.coalesce(rank_of(F.concat(left, right)), F.lit(_NO_RANK))
                return F.struct(
                    rank.alias("rank"), left.alias("left"), right.alias("right")
                )

            return F.array_min(F.transform(pieces, rank_pair))

        def merge_pair(pair: Column) -> Column:
            left = pair["left"]
            right = pair["right"]
            done = pair["rank"] == _NO_RANK
            unmerged_pair = F.concat(mark(left), mark(right))
            merged = F.replace(state["marked"], unmerged_pair, mark(left, right))
            marked = F.when(done, state["marked"]).otherwise(merged)
            return F.struct(marked.alias("marked"), done.alias("done"))

        best_pair = let(split_pieces(state["marked"]), find_best_pair)
        return F.when(state["done"], state).otherwise(let(best_pair, merge_pair))

    marked = mark(F.array_join(F.split(data, ""), _CLOSE + _OPEN))
    return F.aggregate(
        F.sequence(F.lit(2), F.length(data)),
        F.struct(marked.alias("marked"), F.lit(False).alias("done")),
        merge_step,
        lambda state: split_pieces(state["marked"]),
    )

"""Tests for sequence packing, using round trips and a reference best-fit implementation."""

from __future__ import annotations

import collections

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, make_text
from tripwright.llm.packing import SEQUENCE_COSTS, pack_best_fit, pack_documents

SMALL_COSTS = {8: 12, 16: 19, 32: 40}


def reference_best_fit(lengths, costs):
    """Return sorted (capacity, load) pairs, scanning every open bin for each chunk."""
    bins = []
    for i, length in enumerate(lengths):
        if candidates := [b for b in reversed(bins) if b["room"] >= length]:
            best_bin = min(candidates, key=lambda b: b["room"])
            bins = [b for b in bins if b is not best_bin]
        else:
            unit_costs = [
                (cost / min(size, sum(lengths[i:])), size)
                for size, cost in costs.items()
            ]
            best_bin = {
                "room": min(option for option in unit_costs if option[1] >= length)[1],
                "load": 0,
            }
        bins.append(
            {"room": best_bin["room"] - length, "load": best_bin["load"] + length}
        )
    return sorted((min(s for s in costs if s >= b["load"]), b["load"]) for b in bins)


@given(st.lists(st.integers(1, 32), max_size=40))
def test_best_fit_matches_reference(lengths):
    lengths.sort(reverse=True)
    bins = pack_best_fit(lengths, SMALL_COSTS)
    assert sorted(chunk for _, chunks in bins for chunk in chunks) == list(
        range(len(lengths))
    )
    loads = sorted(
        (size, sum(lengths[chunk] for chunk in chunks)) for size, chunks in bins
    )
    assert loads == reference_best_fit(lengths, SMALL_COSTS)


def test_opens_cheapest_bin_size_and_shrinks_bins_to_fit():
    assert pack_best_fit([20, 9, 9, 9, 7], SMALL_COSTS) == [
        (32, [0, 1]),
        (16, [2]),
        (16, [3, 4]),
    ]
    assert [size for size, _ in pack_best_fit([6, 6, 6, 6, 6], SMALL_COSTS)] == [
        16,
        16,
        8,
    ]


def test_every_token_is_packed_once_and_in_order(spark, tokens, encoder):
    texts = [
        *EDGE_CASE_TEXTS,
        make_text(1, 30_000),
        *(make_text(seed, seed * 3) for seed in range(300)),
    ]
    docs = documents(spark, texts, tokens=["mine"] * len(texts))
    rows = pack_documents(docs, tokens, shard_bytes=200_000).toArrow().to_pylist()
    chunks_by_doc = collections.defaultdict(list)
    for row in rows:
        assert row["capacity"] == min(
            size for size in SEQUENCE_COSTS if size >= row["n_tokens"]
        )
        assert (
            row["n_tokens"] == len(row["token_ids"]) == row["capacity"] - row["padding"]
        )
        offset = 0
        for doc_id, start, length in zip(row["doc_ids"], row["starts"], row["lengths"]):
            chunks_by_doc[doc_id].append(
                (start, row["token_ids"][offset : offset + length])
            )
            offset += length
    for doc_id, text in enumerate(texts):
        expected = [*encoder.encode_ordinary(text or ""), len(tokens)]
        assert [
            token for _, ids in sorted(chunks_by_doc[doc_id]) for token in ids
        ] == expected
        assert len(chunks_by_doc[doc_id]) == -(-len(expected) // max(SEQUENCE_COSTS))
    assert len({(row["shard"], row["number"]) for row in rows}) == len(rows)
    assert len({row["shard"] for row in rows}) > 3


def test_padding_ratio_is_low_on_sample_data(spark, tokens, sample_dir):
    packed_df = pack_documents(
        spark.read.parquet(f"{sample_dir}/documents.parquet"), tokens
    )
    padding, capacity = packed_df.groupBy().sum("padding", "capacity").first()
    assert padding < 0.02 * capacity


def test_duplicate_rows_are_all_packed_and_spread_across_shards(spark, tokens):
    docs = documents(
        spark, ["same text"] * 300 + [" " * 200_000], [7] * 299 + [None, 8]
    )
    rows = pack_documents(docs, tokens, shard_bytes=20_000).collect()
    counts = collections.Counter(doc_id for row in rows for doc_id in row.doc_ids)
    assert (counts[7], counts[None]) == (299, 1)
    assert len({row.shard for row in rows if 7 in row.doc_ids}) > 3


def test_handles_empty_input_and_rejects_invalid_sequence_lengths(spark, tokens):
    assert pack_documents(documents(spark, []), tokens).count() == 0
    with pytest.raises(ValueError):
        pack_documents(documents(spark, []), tokens, {0: 1})

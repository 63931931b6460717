"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    brute_force_similar_pairs,
    collect_by_id,
    components,
    documents,
    apply_random_edits,
    make_text,
    shingles,
)
from tripwright.llm import signature_tree
from tripwright.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
    similar_pairs,
)
from tripwright.llm.signature_tree import SignatureTree


def build_signature_tree(sets) -> SignatureTree:
    tokens = np.concatenate([sorted(token_set) for token_set in sets])
    return SignatureTree(
        tokens, np.array([len(token_set) for token_set in sets]), np.arange(len(sets))
    )


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.sets(st.integers(0, 9), min_size=1), min_size=1, max_size=20),
    st.sampled_from([30, 50, 80, 100]),
)
def test_tree_finds_all_similar_pairs_and_connected_components(sets, percent):
    expected = brute_force_similar_pairs(sets, percent)
    links = build_signature_tree(sets).links(percent, True)
    assert sorted(tuple(sorted(link[:2])) for link in links) == expected
    tree = build_signature_tree(sets)
    assert len(list(tree.links(percent, False))) == len(sets) - len(set(tree.leaders()))
    assert tree.leaders().tolist() == components(len(sets), expected)


def test_signature_bit_collisions_do_not_drop_pairs(monkeypatch):
    monkeypatch.setattr(signature_tree, "_BITS_PER_TOKEN", 0)
    sets = [set(range(start, start + 300)) for start in range(0, 400, 11)]
    actual = sorted(
        tuple(sorted(link[:2])) for link in build_signature_tree(sets).links(80, True)
    )
    assert actual == brute_force_similar_pairs(sets)


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(monkeypatch):
    comparison_counts = []
    may_link = signature_tree.TreeLevel.may_link
    monkeypatch.setattr(
        signature_tree.TreeLevel,
        "may_link",
        lambda level, a, b, percent: comparison_counts.append(len(a))
        or may_link(level, a, b, percent),
    )
    tree = build_signature_tree([{*range(50), 100 + i} for i in range(4000)])
    assert len(list(tree.links(80, False))) == 3999
    assert sum(comparison_counts) < 4000 * 4000 / 2 / 20


def make_overlapping_texts() -> list[str | None]:
    edit_chain = [make_text(1, 120)]
    for step in range(12):
        edit_chain.append(apply_random_edits(edit_chain[-1], step, 2))
    numbered_words = [f"w{i}" for i in range(14)]
    return [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *edit_chain,
        *(
            apply_random_edits(make_text(2, 150), seed, 1 + seed % 5)
            for seed in range(40)
        ),
        *(f"{make_text(3, 80)} {make_text(100 + size, size)}" for size in range(1, 25)),
        *(make_text(seed, 60) for seed in range(200, 220)),
        *(" ".join(numbered_words[:size]) for size in (14, 12, 10, 5, 4)),
        make_text(4, 50).upper(),
        make_text(4, 50).replace(" ", "\n\t"),
        "É",
        "é",
        make_text(5, 30_000),
        apply_random_edits(make_text(5, 30_000), 1, 300),
    ]


@pytest.mark.parametrize(
    "rule",
    [SimilarityConfig(), SimilarityConfig(tile_shingles=900), SimilarityConfig(2, 50)],
)
def test_groups_match_brute_force(spark, rule):
    texts = make_overlapping_texts()
    sets = [shingles(text, rule.shingle_words) for text in texts]
    actual = collect_by_id(near_duplicate_groups(documents(spark, texts), rule))
    assert [actual[doc_id]["n_shingles"] for doc_id in range(len(texts))] == list(
        map(len, sets)
    )
    expected = components(len(sets), brute_force_similar_pairs(sets, rule.percent))
    assert [actual[doc_id]["component_id"] for doc_id in range(len(texts))] == expected


def test_similar_pairs_match_brute_force_over_distinct_shingle_sets(spark):
    texts = make_overlapping_texts()
    sets = [shingles(text) for text in texts]
    expected = {
        (sets.index(sets[a]), sets.index(sets[b])): len(sets[a] & sets[b])
        / len(sets[a] | sets[b])
        for a, b in brute_force_similar_pairs(sets)
        if sets[a] != sets[b]
    }
    actual = similar_pairs(
        documents(spark, texts), SimilarityConfig(tile_shingles=2000)
    ).collect()
    assert len(actual) == len(expected)
    assert {(row.left_id, row.right_id): row.jaccard for row in actual} == expected


def test_handles_duplicate_rows_duplicate_ids_and_column_name_collisions(spark):
    first = make_text(1, 100)
    second = make_text(2, 100)
    texts = [
        first,
        first,
        apply_random_edits(first, 1, 1),
        second,
        second,
        make_text(3, 100),
        None,
    ]
    extra_columns = {name: ["mine"] * 7 for name in ("key", "node", "n_shingles")}
    deduped_df = drop_near_duplicates(
        documents(spark, texts, [5, 5, 6, 5, None, None, 9], **extra_columns)
    )
    assert deduped_df.columns == ["doc_id", "text", *extra_columns]
    assert sorted(
        ((row.doc_id, row.text) for row in deduped_df.collect()), key=str
    ) == sorted([(5, first), (5, second), (None, texts[5]), (9, None)], key=str)


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).count() == 0

"""An exact Jaccard similarity self-join of documents on word shingles, using signature trees.

1. Documents with identical shingle sets are collapsed into one node.
2. A node is pruned if too many of its shingles are unique to it to reach the similarity threshold.
3. Prefix filtering: matching sets share one of their rarest shingles (Xiao et al., "Efficient
   Similarity Joins for Near Duplicate Detection", 2008). Each prefix shingle assigns its node to a
   block keyed by the smallest node ID containing that shingle, so most nodes are shuffled once
   rather than once per shingle.
4. A ``SignatureTree`` finds the matches within each block. Blocks too large for one task are split
   into tiles, which are joined pairwise.

Shingles are compared by 64-bit hashes and whole sets by 128-bit digests.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripwright.llm.batches import (
    sizes_to_offsets,
    expand_ranges,
    splitmix64,
    make_text_udf,
    sanitise_text,
)
from tripwright.llm.expressions import row_key, unique_column_name
from tripwright.llm.signature_tree import SignatureTree
from tripwright.llm.words import TokenizedTexts
from tripwright.operators.graphs import connected_components
from tripwright.operators.hints import broadcast_if_small
from tripwright.scratch import (
    keeps_only_result,
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

# Fixed cost per set, measured in shingles, so that tiles of very small sets are also bounded.
_SET_OVERHEAD = 32


@dataclass(frozen=True)
class SimilarityConfig:
    """Sets of ``shingle_words``-word shingles match at a Jaccard similarity of ``percent`` or more.

    Each task joins two tiles of about ``tile_shingles`` shingles; this never affects the result.
    """

    shingle_words: int = 5
    percent: int = 80
    tile_shingles: int = 500_000

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingle_words must be positive, and percent from 1 to 100"
            )

    def may_miss(self, size: Column) -> Column:
        """Return the maximum number of a set's shingles that can be absent from a matching set."""
        return F.floor(size * (100 - self.percent) / 100)

    def larger_may_miss(self, size: Column) -> Column:
        """Return the tighter ``may_miss`` bound for a matching set of equal or greater size."""
        return F.floor(size * (100 - self.percent) / (100 + self.percent))


@keeps_only_result
def near_duplicate_groups(
    docs: DataFrame, rule: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one row per row of ``docs``, with its connected component of near duplicates.

    The columns are ``doc_id``, its ``row_key`` as ``key``, ``n_shingles``, the group's smallest ID
    as ``component_id``, and ``is_first``, which flags the row with that ID (smallest key on ties).

    Texts are split on ASCII whitespace, and only A to Z are lowercased. A text shorter than one
    shingle forms a single shingle. Null or blank texts have no shingles and match nothing. Repeated
    rows are treated as exact duplicates. IDs may be null or non-unique and are never used for
    matching. Empty input produces empty output.
    """
    sketches = _sketch_documents(docs, rule)
    nodes, shingle_sets = _find_candidate_sets(docs, sketches, rule)
    members, has_oversized_blocks = _build_blocks(shingle_sets, rule)
    # First join each tile of a large block to one other, which is enough to connect dense clusters.
    tile = F.pmod(F.hash("node"), F.col("tiles"))
    task_ids = F.array_distinct(F.array(tile, 2 * tile + 1, 2 * tile + 2))
    first_pass = members.withColumn("task", F.explode(task_ids)).filter("task < tiles")
    components = connected_components(
        _compute_star_edges(
            first_pass.withColumn("label", F.col("node")), shingle_sets, rule
        )
    )
    if has_oversized_blocks:
        labelled = (
            members.filter("tiles > 1")
            .join(components, "node", "left")
            .select(
                "block", "node", "weight", F.coalesce("least", "node").alias("label")
            )
        )
        extra_edges = _compute_star_edges(
            _assign_tile_pair_tasks(materialize(labelled), rule), shingle_sets, rule
        )
        components = connected_components(components.toDF("a", "b").union(extra_edges))

    roots = components.join(
        nodes.select(F.col("node").alias("least"), "digest"), "least"
    )
    digest_to_root = nodes.join(
        roots.select("node", F.col("digest").alias("leader")), "node"
    )
    group_key = F.when(
        F.col("n_shingles") > 0, F.coalesce("leader", "digest")
    ).otherwise(F.col("key"))
    grouped = (
        sketches.drop("sample")
        .join(digest_to_root.select("digest", "leader"), "digest", "left")
        .withColumn("group", group_key)
    )
    # Materializing gives the aggregate its own shuffle, which Spark needs to split skewed join keys.
    grouped = materialize(grouped)
    canonical_rows = materialize(
        grouped.groupBy("group").agg(_canonical_row().alias("first"))
    )
    return grouped.join(canonical_rows, "group").select(
        "doc_id",
        "key",
        "n_shingles",
        F.col("first.doc_id").alias("component_id"),
        (F.col("key") == F.col("first.key")).alias("is_first"),
    )


def drop_near_duplicates(
    docs: DataFrame, rule: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per group from ``near_duplicate_groups``, preserving all columns."""
    key_col = unique_column_name(docs.columns, "key")
    canonical_keys = (
        near_duplicate_groups(docs, rule)
        .filter("is_first")
        .select(F.col("key").alias(key_col))
    )
    return (
        docs.withColumn(key_col, row_key())
        .dropDuplicates([key_col])
        .join(canonical_keys, key_col, "semi")
        .drop(key_col)
    )


@keeps_only_result
def similar_pairs(
    docs: DataFrame, rule: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return all matching pairs of distinct sets as ``left_id``, ``right_id`` and ``jaccard``.

    Each shingle set is identified by its smallest ``doc_id``; exact duplicates are not paired. A
    cluster of n near duplicates produces O(n^2) pairs, so prefer ``near_duplicate_groups``, which
    also documents how edge cases are handled.
    """
    nodes, shingle_sets = _find_candidate_sets(
        docs, _sketch_documents(docs, rule), rule
    )
    members = _build_blocks(shingle_sets, rule)[0].withColumn("label", F.col("node"))
    untiled = members.filter("tiles = 1").withColumn("task", F.lit(0))
    tiled = _assign_tile_pair_tasks(members.filter("tiles > 1").drop("tiles"), rule)

    def find_pairs(table: pa.Table) -> pa.Table:
        tree, sizes = _build_signature_tree(table)
        a, b, overlap = (
            np.array(list(tree.links(rule.percent, every=True)), int).reshape(-1, 3).T
        )
        endpoints = np.sort(table["node"].to_numpy()[np.array([a, b])], axis=0)
        return pa.table(
            [*endpoints, overlap / (sizes[a] + sizes[b] - overlap)],
            ["a", "b", "jaccard"],
        )

    tasks = _group_sets_by_task(
        untiled.unionByName(tiled, allowMissingColumns=True), shingle_sets
    )
    pairs = tasks.applyInArrow(find_pairs, "a long, b long, jaccard double").distinct()
    for side in "ab":
        pairs = pairs.join(
            nodes.selectExpr(f"node AS {side}", f"doc_id AS id_{side}"), side
        )
    return pairs.selectExpr(
        "least(id_a, id_b) left_id", "greatest(id_a, id_b) right_id", "jaccard"
    )


def compute_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return the sorted, distinct hashes of each text's shingles."""
    words = TokenizedTexts(pc.ascii_lower(texts))
    vocabulary = words.vocabulary.cast(pa.large_binary()).to_pylist()
    word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)[
        words.codes
    ]
    shingle_counts = np.where(
        words.sizes > 0, np.maximum(words.sizes - shingle_words + 1, 1), 0
    )
    starts = expand_ranges(words.bounds[:-1], shingle_counts)
    last_indices = np.repeat(words.bounds[1:] - 1, shingle_counts)
    shingles = np.zeros(len(starts), np.uint64)
    for step in range(shingle_words):
        word_hash = np.where(
            starts + step <= last_indices,
            word_hashes[np.minimum(starts + step, last_indices)],
            0,
        )
        shingles = shingles * 0x9E3779B97F4A7C15 + word_hash
    hashes_per_text = np.split(
        splitmix64(shingles).view(np.int64), sizes_to_offsets(shingle_counts)[1:-1]
    )
    return [_distinct(np.sort(hashes)) for hashes in hashes_per_text]


def _distinct(sorted_values: np.ndarray) -> np.ndarray:
    return np.delete(
        sorted_values, np.flatnonzero(sorted_values[1:] == sorted_values[:-1])
    )


def _canonical_row() -> Column:
    return F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "key"))


def _sketch_documents(docs: DataFrame, rule: SimilarityConfig) -> DataFrame:
    """Materialize each row's shingle count, set digest and a ``sample`` of its lowest hashes."""
    sample_fraction = min(1.5 * (100 - rule.percent) / 100, 1)
    max_hash = min(int((sample_fraction - 0.5) * 2**64), 2**63 - 1)

    def compute_sketches(texts: pa.Array) -> dict[str, list]:
        shingle_sets = compute_shingle_sets(texts, rule.shingle_words)
        return {
            "n_shingles": [len(hashes) for hashes in shingle_sets],
            "digest": [xxhash.xxh3_128_digest(hashes) for hashes in shingle_sets],
            "sample": [hashes[hashes <= max_hash] for hashes in shingle_sets],
        }

    sketch_udf = make_text_udf(
        compute_sketches, "n_shingles long, digest binary, sample array<long>"
    )
    sketches = docs.select(
        "doc_id", row_key().alias("key"), sketch_udf(sanitise_text("text")).alias("set")
    )
    return materialize(sketches.select("doc_id", "key", "set.*"))


def _find_candidate_sets(
    docs: DataFrame, sketches: DataFrame, rule: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Assign IDs to the distinct sets that may match; return the nodes and their full ``shingles``.

    All sets sample the same hash range, so a shingle found in only one sample is unique to that
    set. Too many unique shingles rule out a match; undercounting only keeps an extra candidate.
    """
    sketches = sketches.filter("n_shingles > 0").withColumn("tag", F.xxhash64("digest"))
    unique_counts = (
        sketches.select("tag", F.explode("sample").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("tag").alias("tag"), F.max("tag").alias("other"))
        .filter("tag = other")
        .groupBy("tag")
        .agg(F.count("*").alias("own"))
    )
    is_candidate = F.coalesce("own", F.lit(0)) <= rule.may_miss(F.col("n_shingles"))
    nodes, node_count = materialize_with_count(
        sketches.groupBy("tag", "digest", "n_shingles")
        .agg(_canonical_row().alias("first"))
        .join(unique_counts, "tag", "left")
        .withColumn("tag_is_shared", F.count("*").over(Window.partitionBy("tag")) > 1)
        .filter(is_candidate | F.col("tag_is_shared"))
        .selectExpr(
            "monotonically_increasing_id() AS node",
            "digest",
            "first.doc_id",
            "first.key",
        )
    )
    shingle_udf = make_text_udf(
        lambda texts: {"all": compute_shingle_sets(texts, rule.shingle_words)},
        "all array<long>",
    )
    shingle_sets = (
        docs.select(row_key().alias("key"), sanitise_text("text").alias("text"))
        .join(broadcast_if_small(nodes.select("key", "node"), node_count), "key")
        .select("node", "text")
        .dropDuplicates(["node"])
        .select("node", shingle_udf("text")["all"].alias("shingles"))
    )
    return nodes, materialize(shingle_sets.withColumn("size", F.size("shingles")))


def _build_blocks(
    shingle_sets: DataFrame, rule: SimilarityConfig
) -> tuple[DataFrame, bool]:
    """Return each ``block``'s members and number of ``tiles``, and whether any has multiple tiles.

    With shingles sorted by ascending frequency, the first one shared by two matching sets has an
    index of at most ``may_miss`` in both sets, and at most ``larger_may_miss`` in the smaller one.
    """
    postings = shingle_sets.select(
        "node", "size", F.explode("shingles").alias("shingle")
    )
    shared_shingles = materialize(
        postings.groupBy("shingle")
        .agg(F.count("*").alias("holders"), F.min("node").alias("block"))
        .filter("holders > 1")
    )
    size = F.col("size")
    unique_count = F.col("size") - F.size("shared")
    prefix = F.slice(
        "shared", 1, F.greatest(rule.may_miss(size) + 1 - unique_count, F.lit(0))
    )
    members = materialize(
        postings.join(shared_shingles, "shingle")
        .groupBy("node", "size")
        .agg(
            F.sort_array(F.collect_list(F.struct("holders", "shingle", "block"))).alias(
                "shared"
            )
        )
        .withColumn("own", unique_count)
        .select(
            "node", "size", "own", F.posexplode(prefix["block"]).alias("at", "block")
        )
        .groupBy("node", "size", "block")
        .agg(
            F.bool_or(F.col("own") + F.col("at") <= rule.larger_may_miss(size)).alias(
                "early"
            )
        )
        .select("block", "node", "early", (size + _SET_OVERHEAD).alias("weight"))
    )
    candidate_blocks, metrics = materialize_with_metrics(
        members.groupBy("block")
        .agg(
            _count_tiles(F.sum("weight"), rule).alias("tiles"),
            F.expr("count(*) > 1 AND any(early) ok"),
        )
        .filter("ok"),
        oversized=F.count_if(F.col("tiles") > 1),
    )
    return (
        members.join(candidate_blocks, "block").drop("early", "ok"),
        metrics["oversized"] > 0,
    )


def _count_tiles(weight: Column, rule: SimilarityConfig) -> Column:
    return F.ceil(weight / rule.tile_shingles)


def _assign_tile_pair_tasks(members: DataFrame, rule: SimilarityConfig) -> DataFrame:
    """Assign members to one ``task`` per pair of tiles that could still contain a new match.

    Members sharing a block's highest-weight ``label`` are already connected. They are placed in the
    last tiles, which are joined to the other tiles but not to each other.
    """
    blocks = (
        members.groupBy("block", "label")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("block")
        .agg(
            F.max(F.struct("weight", "label")).alias("main"),
            F.sum("weight").alias("total"),
        )
        .select(
            "block",
            F.col("main.label").alias("main"),
            _count_tiles(F.col("main.weight"), rule).alias("inner"),
            _count_tiles(F.col("total") - F.col("main.weight"), rule).alias("outer"),
        )
        .filter("outer > 0")
    )
    tile_expr = (
        "if(label = main, outer + pmod(hash(node), inner), pmod(hash(node), outer))"
    )
    return (
        members.join(materialize(blocks), "block")
        .withColumn("tile", F.expr(tile_expr))
        .withColumn(
            "other",
            F.expr("explode(sequence(0, outer + if(label = main, 0, inner) - 1))"),
        )
        .filter("tile != other")
        .withColumn(
            "task",
            F.expr("least(tile, other) * (outer + inner) + greatest(tile, other)"),
        )
    )


def _group_sets_by_task(tasks: DataFrame, shingle_sets: DataFrame):
    members = tasks.select("block", "task", "node", "label")
    return members.join(shingle_sets.select("node", "shingles"), "node").groupBy(
        "block", "task"
    )


def _build_signature_tree(table: pa.Table) -> tuple[SignatureTree, np.ndarray]:
    shingles = table["shingles"].combine_chunks()
    sizes = shingles.value_lengths().to_numpy().astype(np.int64)
    return (
        SignatureTree(shingles.flatten().to_numpy(), sizes, table["label"].to_numpy()),
        sizes,
    )


def _compute_star_edges(
    tasks: DataFrame, shingle_sets: DataFrame, rule: SimilarityConfig
) -> DataFrame:
    """Find components within each task, and emit an edge from each label to its component's minimum."""

    def find_edges(table: pa.Table) -> pa.Table:
        table = table.sort_by("label")
        tree = _build_signature_tree(table)[0]
        labels = table["label"].to_numpy()
        for _ in tree.links(rule.percent, every=False):
            pass
        roots = labels[tree.leaders()]
        return pa.table({"a": labels[labels != roots], "b": roots[labels != roots]})

    return _group_sets_by_task(tasks, shingle_sets).applyInArrow(
        find_edges, "a long, b long"
    )

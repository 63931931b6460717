"""Partitioned frequent phrase mining and collocation extraction.

Mining uses the SON algorithm (Savasere, Omiecinski and Navathe, 1995). A phrase that occurs ``m``
times across ``s`` shards occurs at least ``m / s`` times in one of them. Each shard is therefore
mined at that local support, and the union of the candidates is then counted exactly in all shards.

If the data were partitioned only by document, ``s`` would grow with the corpus until every phrase
became a candidate. Instead, phrases are first hashed into *families* by their first two words, and
documents are hashed into a few shards within each family. A larger corpus gets more families, so
the local support stays constant. Only a skewed family gets more shards and a lower support.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwright.llm.batches import split_batches, sanitise_text
from tripwright.llm.phrase_windows import (
    TokenisedClauses,
    WindowShard,
    serialise_windows,
)
from tripwright.operators.hints import task_count
from tripwright.operators.ordered import top_per_group
from tripwright.scratch import keeps_only_result, materialize

_SLICE_BYTES = 4 * 1024 * 1024
_WORD_BYTES = 6
_USUAL_SHARDS = 4

# Candidates are replicated to every shard of their family. A family with more shards than this
# is mined at support 1 instead, which makes a recount unnecessary.
_MOST_RECOUNTED_SHARDS = 16

_SHARD_BITS = 32
_PARCELS = "shard long, lang string, windows binary, weights binary"
_COUNTS = "family long, lang string, phrase string, count long"
_NO_COUNTS = pa.schema(
    {
        "family": pa.int64(),
        "lang": pa.string(),
        "phrase": pa.string(),
        "count": pa.int64(),
    }
).empty_table()


@dataclass(frozen=True)
class _PartitionPlan:
    """The number of ``shards`` per family. The array has one entry per roughly 25 MB of text."""

    shards: np.ndarray
    min_count: int
    max_words: int

    def support(self, family: int) -> int:
        num_shards = int(self.shards[family])
        return (
            -(-self.min_count // num_shards)
            if num_shards <= _MOST_RECOUNTED_SHARDS
            else 1
        )


def find_collocations(
    docs: DataFrame,
    min_count: int = 100,
    max_words: int = 5,
    per_language: int = 2_000,
    nested_percent: int = 100,
    **mining_options: int,
) -> DataFrame:
    """Rank the ``frequent_phrases`` of each ``lang`` by how far their parts co-occur above chance.

    A phrase occurs ``a`` times among ``n`` words. Split in two, its parts occur ``l`` and ``r``
    times, giving the exact ``score`` floor(1000 a n / (l r)). The lowest-scoring split is used,
    with ties going to the first. A phrase is dropped if a longer frequent phrase accounts for at
    least ``nested_percent`` of its occurrences. ``rank`` orders by descending score, descending
    ``a`` and then the phrase's bytes.

    Nulls and duplicates are handled as in ``frequent_phrases``, which receives ``mining_options``.
    """
    counts = frequent_phrases(docs, min_count, max_words, **mining_options)
    words, num_words = F.col("words"), F.size("words")
    candidates = counts.select(
        "lang",
        "phrase",
        F.col("count").alias("a"),
        F.split("phrase", " ").alias("words"),
    ).filter(num_words > 1)

    def select_counts(phrase_alias: str, count_alias: str) -> DataFrame:
        return counts.select(
            "lang",
            F.col("phrase").alias(phrase_alias),
            F.col("count").alias(count_alias),
        )

    # The most frequent phrase containing a given one is only one word longer, so check just those.
    subphrases = F.array(
        *(F.array_join(F.slice(words, start, num_words - 1), " ") for start in (1, 2))
    )
    superphrase_counts = (
        candidates.filter(num_words > 2)
        .select("lang", F.explode(subphrases).alias("phrase"), "a")
        .groupBy("lang", "phrase")
        .agg(F.max("a").alias("longer"))
    )
    totals = counts.filter(F.col("phrase") == "").select(
        "lang", F.col("count").alias("n")
    )
    a, n, left, right = (F.col(name).cast("decimal(19, 0)") for name in "anlr")
    score = F.call_function("div", a * n * 1_000, left * right).alias("score")
    scored_df = (
        candidates.join(superphrase_counts, ["lang", "phrase"], "left")
        .filter(
            F.isnull("longer") | (100 * F.col("longer") < nested_percent * F.col("a"))
        )
        .withColumn("k", F.explode(F.sequence(F.lit(1), num_words - 1)))
        .withColumn("head", F.array_join(F.slice(words, 1, F.col("k")), " "))
        .withColumn(
            "rest", F.array_join(F.slice(words, F.col("k") + 1, num_words), " ")
        )
        .join(select_counts("head", "l"), ["lang", "head"])
        .join(select_counts("rest", "r"), ["lang", "rest"])
        .join(totals, "lang")
        .groupBy("lang", "phrase", "a", "n")
        .agg(F.min(F.struct(score, "k", "l", "r")).alias("cut"))
        .select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    )
    sort_order = [F.desc("score"), F.desc("a"), "phrase"]
    ranked_df = top_per_group(scored_df, ["lang"], sort_order, per_language, "rank")
    return ranked_df.select("lang", F.col("rank").cast("long"), *scored_df.columns[1:])


@keeps_only_result
def frequent_phrases(
    docs: DataFrame,
    min_count: int = 100,
    max_words: int = 5,
    shard_words: int = 1_000_000,
) -> DataFrame:
    """Return ``lang``, ``phrase`` and ``count`` for phrases occurring at least ``min_count`` times.

    A phrase is up to ``max_words`` words from one clause, ASCII-lowercased and joined by spaces.
    Overlapping occurrences are counted. The empty phrase holds each language's total word count.
    Each task processes about ``shard_words`` windows; this does not affect the result.

    A null ``lang`` becomes ``und``, a null ``text`` is treated as empty, and texts are never
    truncated. Duplicates are each counted, other columns are ignored, and empty input gives no rows.
    """
    if min_count < 1 or max_words < 2:
        raise ValueError(
            "phrases must be allowed two words, and must occur at least once"
        )
    texts = docs.select(
        F.make_valid_utf8(F.coalesce("lang", F.lit("und"))).alias("lang"),
        sanitise_text("text").alias("text"),
        F.xxhash64("doc_id", "text").alias("draw"),
    )
    estimated_words = (
        docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ) // _WORD_BYTES
    num_tasks = max(estimated_words // shard_words + 1, task_count(docs.sparkSession))
    num_families = -(-num_tasks // _USUAL_SHARDS)
    counts_df = materialize(
        texts.mapInArrow(
            functools.partial(_count_words_and_windows, num_families), _COUNTS
        )
        .groupBy("family", "lang", "phrase")
        .agg(F.sum("count").alias("count"))
        .filter((F.col("count") >= min_count) | (F.col("phrase") == ""))
    )
    skewed_df = counts_df.filter(
        F.isnotnull("family") & (F.col("count") > _USUAL_SHARDS * shard_words)
    )
    family_ids, window_counts = skewed_df.select("family", "count").toArrow().columns
    shard_counts = np.full(num_families, _USUAL_SHARDS, np.int32)
    shard_counts[family_ids.to_numpy()] = -(-window_counts.to_numpy() // shard_words)
    phrases = _mine_and_count(texts, _PartitionPlan(shard_counts, min_count, max_words))
    return counts_df.filter(F.isnull("family")).drop("family").unionByName(phrases)


def _mine_and_count(texts: DataFrame, plan: _PartitionPlan) -> DataFrame:
    """Run both SON passes in a single query, so that they reuse one shuffle of the text."""
    num_partitions = _USUAL_SHARDS * len(plan.shards)
    windows_df = texts.mapInArrow(functools.partial(_partition_windows, plan), _PARCELS)
    shards = windows_df.repartition(num_partitions, "shard").groupBy("shard")
    local_candidates = shards.applyInArrow(
        lambda own: _generate_candidates(plan, own),
        "first long, last long, lang string, phrase string",
    )
    target_shard = F.explode(F.sequence("first", "last")).alias("shard")
    candidates = local_candidates.distinct().select(target_shard, "lang", "phrase")
    return (
        shards.cogroup(candidates.repartition(num_partitions, "shard").groupBy("shard"))
        .applyInArrow(
            lambda own, shard_candidates: _count_candidates(
                plan, own, shard_candidates
            ),
            _COUNTS,
        )
        .groupBy("lang", "phrase")
        .agg(F.sum("count").alias("count"))
        .filter(F.col("count") >= plan.min_count)
    )


def _count_words_and_windows(
    families: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit per-word and total word counts for each language, and window counts for each family."""
    for lang, batch in _iter_language_slices(batches):
        clauses = TokenisedClauses(batch["text"])
        family_ids, window_counts = np.unique(
            clauses.families(families)[1], return_counts=True
        )
        yield from _build_counts_table(None, lang, *clauses.word_counts()).to_batches()
        yield from _build_counts_table(
            None, lang, [""], [len(clauses.codes)]
        ).to_batches()
        yield from _build_counts_table(
            family_ids, None, [""] * len(family_ids), window_counts
        ).to_batches()


def _partition_windows(
    plan: _PartitionPlan, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Partition windows by family, then by document hash into one of that family's shards."""
    for lang, batch in _iter_language_slices(batches):
        clauses = TokenisedClauses(batch["text"])
        starts, family_ids = clauses.families(len(plan.shards))
        if len(starts):
            salts = (
                batch["draw"].to_numpy()[clauses.owners[starts]]
                % plan.shards[family_ids]
            )
            windows = clauses.windows(starts, plan.max_words)
            shard_ids, texts, weights = zip(
                *serialise_windows(windows, family_ids << _SHARD_BITS | salts)
            )
            columns = shard_ids, [lang] * len(shard_ids), texts, weights
            yield pa.record_batch(
                list(columns), ["shard", "lang", "windows", "weights"]
            )


def _generate_candidates(plan: _PartitionPlan, own: pa.Table) -> pa.Table:
    """Return a shard's locally frequent phrases, with the range of shards that must count them."""
    family = own["shard"][0].as_py() >> _SHARD_BITS
    candidates = (
        _mine_frequent_phrases(plan, own) if plan.support(family) > 1 else _NO_COUNTS
    )
    first_shard = np.full(len(candidates), family << _SHARD_BITS)
    shard_range = {"first": first_shard, "last": first_shard + plan.shards[family] - 1}
    return pa.table(
        {**shard_range, "lang": candidates["lang"], "phrase": candidates["phrase"]}
    )


def _count_candidates(
    plan: _PartitionPlan, own: pa.Table, candidates: pa.Table
) -> pa.Table:
    """Count the candidates in one shard. At support 1, every phrase in the shard is a candidate."""
    if not len(own):
        return _NO_COUNTS
    if plan.support(own["shard"][0].as_py() >> _SHARD_BITS) == 1:
        return _mine_frequent_phrases(plan, own)
    phrases_by_lang = {
        lang: rows["phrase"].combine_chunks()
        for lang, rows in _group_by_language(candidates)
    }
    count_tables = (
        _build_counts_table(
            None,
            lang,
            phrases_by_lang[lang],
            _deserialise_shard(rows).count(phrases_by_lang[lang]),
        )
        for lang, rows in _group_by_language(own)
        if lang in phrases_by_lang
    )
    return pa.concat_tables([_NO_COUNTS, *count_tables])


def _mine_frequent_phrases(plan: _PartitionPlan, own: pa.Table) -> pa.Table:
    min_support = plan.support(own["shard"][0].as_py() >> _SHARD_BITS)
    count_tables = (
        _build_counts_table(None, lang, *phrases_and_counts)
        for lang, rows in _group_by_language(own)
        for phrases_and_counts in _deserialise_shard(rows).mine(min_support)
    )
    return pa.concat_tables([_NO_COUNTS, *count_tables])


def _deserialise_shard(rows: pa.Table) -> WindowShard:
    return WindowShard(rows["windows"].to_pylist(), rows["weights"].to_pylist())


def _build_counts_table(
    family: np.ndarray | None, lang: str | None, phrases, counts
) -> pa.Table:
    family = pa.nulls(len(phrases), pa.int64()) if family is None else family
    langs = pa.repeat(pa.scalar(lang, pa.string()), len(phrases))
    return pa.table([family, langs, phrases, counts], schema=_NO_COUNTS.schema)


def _group_by_language(
    rows: pa.Table | pa.RecordBatch,
) -> Iterator[tuple[str, pa.Table]]:
    for lang in pc.unique(rows["lang"]):
        yield lang.as_py(), rows.filter(pc.equal(rows["lang"], lang))


def _iter_language_slices(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, pa.RecordBatch]]:
    for batch in batches:
        for lang, rows in _group_by_language(batch):
            for batch_slice in split_batches([rows], "text", _SLICE_BYTES):
                yield lang, batch_slice

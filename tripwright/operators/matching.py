"""One-to-one matching: match greedily within each task, then resolve conflicts across tasks."""

from __future__ import annotations

import itertools
import math
from collections.abc import Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from tripwright.functions import geo
from tripwright.operators import greedy
from tripwright.operators.hints import broadcast_if_small, task_count
from tripwright.operators.ordered import top_per_group
from tripwright.operators.sieve import apply_bloom_filter
from tripwright.operators.tiles import (
    ProximityBounds,
    TiledInputs,
    Tiling,
    select_tiling,
)
from tripwright.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

# The replication factor of requests is at most 1.5 on wide tiles, and eight on the narrowest.
_WIDE_SCALES = (32, 8)
_SCALES = (*_WIDE_SCALES, 2, 1)
_HOME_SCALES = (4, 2, 1)
_OFFERS_PER_TILE = 4_096
_BLOCK_SIDE = 16_384
_COPIES_PER_PASS = 1_000
_HALF_MILLIMETRE_M = 0.0005
_SAME_SPOT_M = 1.0
_SHRINK = 8

PAIRS_PER_TASK = 1_000_000


def match_nearby(
    requests: DataFrame,
    offers: DataFrame,
    bounds: ProximityBounds,
    block_side: int = _BLOCK_SIDE,
    any_will_do: bool = False,
) -> DataFrame:
    """Compute a maximal one-to-one matching of requests to offers within ``bounds``.

    Both inputs use the schema in :mod:`tripwright.operators.tiles`, with one point column and a
    positive ``size``; an offer must be at least as large as its request. Returns ``id`` and the
    offer's ``other_id``. Candidate pairs are never materialized.

    Every tile proposes a matching. A request near a tile boundary may get several proposals, and
    the nearest is accepted. Only tiles with a rejected proposal are retried.

    A tile too large for one task is first matched recursively at smaller radii, and the remaining
    requests are still compared with every offer. It is split into disjoint blocks only if
    ``any_will_do`` is set or all rows share a location. If ``any_will_do`` is set and rows are too
    dense for wide tiles, requests are matched within their home tile first, and only unmatched
    ones are replicated to other tiles.
    """

    def build_tiles(scales: Sequence[int] = _SCALES) -> TiledInputs:
        return select_tiling(
            requests, offers, bounds, scales, _OFFERS_PER_TILE, block_side
        )

    tiles = build_tiles(_WIDE_SCALES if any_will_do else _SCALES)
    matches = []
    if any_will_do and tiles.crowding > _OFFERS_PER_TILE:
        matches.append(_match_within_tile(requests, offers, bounds, block_side))
        requests = materialize(_exclude_matched(requests, matches[0], "id"))
        offers = materialize(_exclude_matched(offers, matches[0], "other_id"))
        tiles = build_tiles((*_WIDE_SCALES, *_HOME_SCALES))
    radius = max(bounds.metres.values())
    can_split = any_will_do or radius <= _SAME_SPOT_M
    if tiles.oversized_tiles and not can_split:
        skewed = requests.join(
            tiles.queries.join(tiles.oversized, "tile", "semi"), "id", "semi"
        )
        tighter_bounds = bounds.within(radius / _SHRINK)
        matches.append(
            match_nearby(materialize(skewed), offers, tighter_bounds, block_side)
        )
        requests = materialize(_exclude_matched(requests, matches[0], "id"))
        offers = materialize(_exclude_matched(offers, matches[0], "other_id"))
        tiles = build_tiles()
    for attempt in itertools.count():
        # Oversized tiles alternate strategies. Splitting into disjoint blocks matches most rows
        # cheaply. Comparing all distinct rows finds the rest and detects when no matches remain.
        has_skew = bool(tiles.oversized_tiles)
        should_split = has_skew and can_split and attempt % 2 == 0
        if should_split:
            blocks = tiles.dealt(attempt)
        elif has_skew:
            capped_inputs = map(_limit_duplicates, (tiles.queries, tiles.targets))
            blocks = TiledInputs.count(*capped_inputs, block_side).covered()
        else:
            blocks = tiles.covered()

        needs_retry = F.lit(True) if has_skew else ~F.col("won")
        proposals, metrics = materialize_with_metrics(
            _propose_matches(*blocks, bounds), open=F.count_if(needs_retry)
        )
        matches.append(proposals.filter("won").select("id", "other_id"))
        if not should_split and not metrics["open"]:
            return reduce(DataFrame.unionByName, matches)

        retry_tiles = proposals.filter(needs_retry).select("tile")
        if should_split:
            retry_tiles = retry_tiles.unionByName(tiles.oversized.select("tile"))
        retry_tiles = broadcast_if_small(
            *materialize_with_count(retry_tiles.distinct())
        )
        requests = _exclude_matched(
            tiles.queries.join(retry_tiles, "tile"), matches[-1], "id"
        )
        # Tiles only shrink, so they need recounting only while some are oversized.
        if has_skew:
            offers = _exclude_matched(
                tiles.targets.join(retry_tiles, "tile"), matches[-1], "other_id"
            )
            tiles = TiledInputs.count(
                materialize(requests), materialize(offers), block_side
            )
        else:
            # Offers that were never proposed cannot match any remaining request.
            rejected = proposals.filter(needs_retry).select(
                F.col("other_id").alias("id")
            )
            offers = apply_bloom_filter(
                tiles.targets, rejected, "id", metrics["open"]
            ).join(rejected.distinct(), "id")
            matched = apply_bloom_filter(
                matches[-1], rejected.toDF("other_id"), "other_id", metrics["open"]
            )
            offers = _exclude_matched(materialize(offers), matched, "other_id")
            tiles = replace(
                tiles, queries=materialize(requests), targets=materialize(offers)
            )


def _match_within_tile(
    requests: DataFrame, offers: DataFrame, bounds: ProximityBounds, block_side: int
) -> DataFrame:
    """Match requests to offers in their home tile, without replicating rows."""
    for scale in _HOME_SCALES:
        tiles = TiledInputs.count(
            *map(Tiling(bounds, scale).with_home_tile, (requests, offers)), block_side
        )
        if tiles.crowding <= _OFFERS_PER_TILE:
            break
    proposals = _propose_matches(*tiles.dealt(0), bounds)
    return materialize(proposals.filter("won").select("id", "other_id"))


def match_in_stages(
    requests: DataFrame, offers: DataFrame, stages: Sequence[ProximityBounds]
) -> DataFrame:
    """Run :func:`match_nearby` with each stage's bounds in turn, on the rows still unmatched."""
    matches = []
    for bounds in stages:
        if matches:
            requests, unmatched_count = materialize_with_count(
                _exclude_matched(requests, matches[-1], "id")
            )
            if not unmatched_count:
                break
            offers = materialize(offers)
        matches.append(match_nearby(requests, offers, bounds))
        offers = _exclude_matched(offers, matches[-1], "other_id")
    return reduce(DataFrame.unionByName, matches)


def _exclude_matched(rows: DataFrame, matches: DataFrame, side: str) -> DataFrame:
    return rows.join(matches.select(F.col(side).alias("id")), "id", "anti")


def _limit_duplicates(rows: DataFrame) -> DataFrame:
    """Cap the number of rows that differ only by id, deferring the rest to later iterations."""
    keys = [name for name in rows.columns if name != "id"]
    return materialize(
        top_per_group(rows, keys, ["id"], _COPIES_PER_PASS, "copy").drop("copy")
    )


def _propose_matches(
    requests: DataFrame, offers: DataFrame, bounds: ProximityBounds
) -> DataFrame:
    """Match within each block, and flag as ``won`` the proposals ranked first for both sides."""
    ((point_col, metres),) = bounds.metres.items()
    limits = (
        (metres + _HALF_MILLIMETRE_M) / geo.EARTH_RADIUS_M,
        bounds.before,
        bounds.after,
    )

    def group_by_block(rows: DataFrame) -> GroupedData:
        flat = rows.select(
            "block", "tile", "id", "at", "size", f"{point_col}.lat", f"{point_col}.lon"
        )
        return flat.repartition(task_count(rows.sparkSession), "block").groupBy("block")

    order = ["apart", F.xxhash64("id", "other_id")]
    request_rank = F.row_number().over(Window.partitionBy("id").orderBy(*order))
    offer_rank = F.row_number().over(
        Window.partitionBy("other_id").orderBy(F.desc("won"), *order)
    )
    return (
        group_by_block(requests)
        .cogroup(group_by_block(offers))
        .applyInArrow(
            lambda left, right: greedy.match_nearest_offers(left, right, *limits),
            "tile long, id long, other_id long, apart double",
        )
        .withColumn("won", request_rank == 1)
        .withColumn("won", F.col("won") & (offer_rank == 1))
        .drop("apart")
    )


def match_best_first(
    pairs: DataFrame, pairs_per_task: int = PAIRS_PER_TASK
) -> DataFrame:
    """Greedily select pairs in rank order, skipping any with an already matched endpoint.

    ``pairs`` has the ids ``low`` and ``high`` and a ``cost``, and is ranked by cost, low and high.
    ``low_area`` and ``high_area`` are hints for co-locating endpoints; they affect only the number
    of iterations. Returns the same ``low`` and ``high`` pairs as a single sequential scan.
    """
    pairs, pair_count = materialize_with_count(pairs)
    matches = [pairs.select("low", "high").limit(0)]
    while pair_count:
        num_tasks = math.ceil(pair_count / pairs_per_task)
        votes = (
            _partition_by_endpoint(pairs, num_tasks, pairs_per_task)
            .repartitionById(num_tasks, F.col("task").cast("int"))
            .sortWithinPartitions("cost", "low", "high")
            .mapInArrow(greedy.vote_for_pairs, "low long, high long, votes long")
        )
        accepted = (
            votes.groupBy("low", "high")
            .agg(F.sum("votes").alias("votes"))
            .filter("votes = 2")
        )
        matches.append(materialize(accepted.drop("votes")))
        if num_tasks == 1:
            break
        matched_ids = matches[-1].select(F.explode(F.array("low", "high")).alias("id"))
        for side in ("low", "high"):
            pairs = pairs.join(matched_ids.withColumnRenamed("id", side), side, "anti")
        pairs, pair_count = materialize_with_count(pairs)
    return reduce(DataFrame.unionByName, matches)


def _partition_by_endpoint(
    pairs: DataFrame, num_tasks: int, pairs_per_task: int
) -> DataFrame:
    """Assign each pair to the one or two tasks that own its endpoints. Salt large areas by id."""
    if num_tasks == 1:
        pairs = pairs.withColumns({"low_task": F.lit(0), "high_task": F.lit(0)})
    else:
        num_salts = F.ceil(F.count("*") / pairs_per_task).alias("parts")
        areas = pairs.groupBy(F.col("low_area").alias("area")).agg(num_salts)
        skewed = broadcast_if_small(*materialize_with_count(areas.filter("parts > 1")))
        for side in ("low", "high"):
            salt = F.pmod(F.xxhash64(side), F.coalesce("parts", F.lit(1)))
            pairs = (
                pairs.join(
                    skewed.withColumnRenamed("area", f"{side}_area"),
                    f"{side}_area",
                    "left",
                )
                .withColumn(
                    f"{side}_task",
                    F.pmod(F.xxhash64(f"{side}_area", salt), F.lit(num_tasks)),
                )
                .drop("parts")
            )
    task = F.col("task")
    owner_tasks = F.array_distinct(F.array("low_task", "high_task"))
    return pairs.withColumn("task", F.explode(owner_tasks)).select(
        "task",
        "cost",
        "low",
        "high",
        (task == F.col("low_task")).alias("owns_low"),
        (task == F.col("high_task")).alias("owns_high"),
    )

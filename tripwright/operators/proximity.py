"""Joins between rows that are close in space and time: pairs, counts and nearest neighbours.

Inputs follow the schema in :mod:`tripwright.operators.tiles` and are read several times, so callers
should materialize them first. All results are exact.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripwright.functions import geo
from tripwright.operators import grid, sieve
from tripwright.operators.hints import (
    MAX_BROADCAST_ROWS,
    task_count,
    with_columns_no_pushdown,
)
from tripwright.operators.ordered import top_per_group
from tripwright.operators.piles import ColocatedGroups
from tripwright.operators.tiles import (
    ProximityBounds,
    TiledInputs,
    Tiling,
    select_tiling,
)
from tripwright.scratch import materialize, materialize_with_count

_SCALES = (4, 2, 1)
_TARGETS_PER_TILE = 64
_BLOCK_SIDE = 2_048
_PAIRS_PER_TASK = 50_000_000

# Above these counts, targets at one location form a colocated group, and targets in one small grid
# cell form a cluster. Below them, comparing targets individually is cheaper than a group lookup.
_PILE_ROWS = 16
_CROWD_ROWS = 512
_PATCHES_PER_RADIUS = 4
# No member is further from its cluster's centre than half the diagonal of a cell.
_SLACK = 0.75

_HIT = ("id", "at", "distance_m", "other_id", "other_at")

# When candidates have to be ranked, dense tiles are searched with a smaller radius first.
_RANKED_PER_TILE = 16
_RADIUS_STEP = 4
_MIN_RADIUS_M = 0.1

# Self-joins use wide tiles to limit row replication.
_WIDE_SCALES = (32, 16, 8, 4)
_ROWS_PER_WIDE_TILE = 50_000
_ROWS_PER_TASK = 200_000
_ROUNDING_SLACK_M = 0.01
# Above this many candidates per row, pairing the closest first is cheaper than listing all pairs.
_RIVALS_PER_ROW = 4
_PAIRING_STEP = 3


def proximity_join(
    queries: DataFrame,
    targets: DataFrame,
    reach: ProximityBounds,
    scales: Sequence[int] = _SCALES,
) -> DataFrame:
    """Join each query to the targets within the distance and time bounds of ``reach``.

    Target columns get the prefix ``other_``. ``distance_m`` is summed over the point columns.
    """
    tiles = select_tiling(
        queries, targets, reach, scales, _TARGETS_PER_TILE, _BLOCK_SIDE
    )
    return _pairs_in(tiles, reach)


def pair_closest_first(
    rows: DataFrame,
    reach: ProximityBounds,
    select_pairs: Callable[[DataFrame], DataFrame],
    max_distance_m: float,
) -> DataFrame:
    """Match rows into ``low``/``high`` pairs whose ``distance_m`` is at most ``max_distance_m``.

    ``select_pairs`` picks disjoint pairs from the candidates, closest first. Dense inputs are first
    matched recursively with a smaller distance limit. The remaining rows are far apart, so each
    has few candidates regardless of the original density.
    """
    closer_pairs = []
    if max_distance_m > _MIN_RADIUS_M and _has_dense_tiles(
        rows, reach.within(max_distance_m / 2)
    ):
        closer_pairs.append(
            pair_closest_first(
                rows, reach, select_pairs, max_distance_m / _PAIRING_STEP
            )
        )
        rows = materialize(exclude_paired(rows, closer_pairs[0]))
    return reduce(
        DataFrame.unionByName,
        closer_pairs,
        select_pairs(_proximity_self_join(rows, reach, max_distance_m)),
    )


def _has_dense_tiles(rows: DataFrame, reach: ProximityBounds) -> bool:
    """Return whether ``reach``-sized tiles have too many pairs, on average or in any one tile."""
    tile_counts = Tiling(reach).with_home_tile(rows).groupBy("tile").count()
    row_count = F.col("count").cast("double")
    is_dense = F.sum(row_count * (row_count - 1)) > _RIVALS_PER_ROW * F.sum(row_count)
    return bool(tile_counts.agg(is_dense | (F.max(row_count) > _BLOCK_SIDE)).first()[0])


def _proximity_self_join(
    rows: DataFrame, reach: ProximityBounds, max_distance_m: float
) -> DataFrame:
    """Return each pair within ``reach`` and ``max_distance_m`` once, with the lower id first.

    On tiles narrow enough to join on, a row with two points would be replicated up to 32 times.
    Instead, rows are shuffled by wide tiles and each task finds candidate pairs locally.
    """
    coordinates = (
        coordinate for point in reach.metres for coordinate in geo.lat_lon(point)
    )
    rows = rows.filter(
        reduce(Column.__and__, map(F.isnotnull, ("id", "at", *coordinates)))
    )
    for scale in _WIDE_SCALES:
        tiling = Tiling(reach, scale)
        tiles = tiling.lay(rows, rows, _ROWS_PER_TASK)
        if tiles.crowding <= _ROWS_PER_WIDE_TILE:
            break
    partitioned = _partition_by_block(tiles, tiling)

    reach = reach.within(max_distance_m)
    angular_radii = {
        point: (m + _ROUNDING_SLACK_M) / geo.EARTH_RADIUS_M
        for point, m in reach.metres.items()
    }
    time_bounds = reach.before, reach.after
    pair_template = rows.select(
        "*", *(F.col(name).alias(f"other_{name}") for name in rows.columns)
    )
    candidates = partitioned.mapInArrow(
        lambda batches: grid.find_candidate_pairs(batches, angular_radii, *time_bounds),
        pair_template.schema,
    )
    return _filter_max_distance(_filter_within_reach(candidates, reach), max_distance_m)


def _partition_by_block(tiles: TiledInputs, tiling: Tiling) -> DataFrame:
    """Repartition self-join rows by ``block``; ``asks`` is true for queries, false for targets.

    Unless tiles are split, a row is shuffled to its home tile once and exploded into both roles.
    """
    num_partitions = (tiles.query_rows + tiles.target_rows) // _ROWS_PER_TASK + 1
    queries, targets = (side.drop("tile") for side in tiles.covered())
    if tiles.oversized_tiles:
        combined = queries.withColumn("asks", F.lit(True)).union(
            targets.selectExpr("*", "false")
        )
        return combined.repartition(num_partitions, "block")
    partitioned = tiling.with_home_tile(queries.repartition(num_partitions, "block"))
    roles = F.when(F.col("tile") == F.col("block"), F.lit([True, False])).otherwise(
        F.lit([True])
    )
    return partitioned.select(*queries.columns, F.explode(roles).alias("asks"))


def exclude_paired(rows: DataFrame, pairs: DataFrame) -> DataFrame:
    """Drop the rows whose id is the ``low`` or the ``high`` of a pair.

    Only rows that may be paired are shuffled.
    """
    paired_ids = pairs.select(F.explode(F.array("low", "high")).alias("id"))
    possibly_paired, unpaired = sieve.split(rows, paired_ids, "id", 2 * pairs.count())
    return possibly_paired.join(paired_ids, "id", "anti").unionByName(unpaired)


def _pairs_in(tiles: TiledInputs, reach: ProximityBounds) -> DataFrame:
    queries, targets = (side.drop("tile") for side in tiles.covered())
    targets = targets.toDF(
        *(name if name == "block" else f"other_{name}" for name in targets.columns)
    )

    has_few_pairs = tiles.pairs <= max(
        _BLOCK_SIDE**2, _TARGETS_PER_TILE * tiles.target_rows
    )
    if (
        has_few_pairs
        and not tiles.oversized_tiles
        and tiles.query_rows <= MAX_BROADCAST_ROWS
    ):
        candidates = targets.join(F.broadcast(queries), "block")
    else:
        # Small inputs can produce many pairs, so base the partition count on pairs, not bytes.
        num_partitions = max(
            task_count(queries.sparkSession), int(tiles.pairs / _PAIRS_PER_TASK)
        )
        partitioned_targets = targets.repartition(num_partitions, "block").hint("merge")
        candidates = queries.repartition(num_partitions, "block").join(
            partitioned_targets, "block"
        )
    return _filter_within_reach(candidates.drop("block"), reach)


def _filter_within_reach(candidates: DataFrame, reach: ProximityBounds) -> DataFrame:
    # Evaluate the cheap predicates first.
    in_range = (F.col("other_at") - F.col("at")).between(-reach.before, reach.after)
    distances = {}
    for point, metres in reach.metres.items():
        (lat, lon), (other_lat, other_lon) = geo.lat_lon(point), geo.lat_lon(
            f"other_{point}"
        )
        in_range &= F.abs(other_lat - lat) <= (metres + 1) / geo.METRES_PER_DEGREE
        distances[point] = geo.distance_m(lat, lon, other_lat, other_lon)
    for point, metres in reach.metres.items():
        in_range &= geo.to_millimetres(distances[point]) <= round(metres * 1_000)
    return candidates.filter(in_range).withColumn("distance_m", sum(distances.values()))


def _filter_max_distance(pairs: DataFrame, max_distance_m: float) -> DataFrame:
    with_distance = with_columns_no_pushdown(pairs, {"distance_m": F.col("distance_m")})
    return with_distance.filter(
        geo.to_millimetres("distance_m") <= round(max_distance_m * 1_000)
    )


def _with_unit_count(pairs: DataFrame) -> DataFrame:
    return pairs.select(*_HIT, F.lit(1).alias("neighbours"))


def _count_clustered_targets(
    queries: DataFrame, targets: DataFrame, reach: ProximityBounds
) -> DataFrame | None:
    """Count the targets in range of each query, or return ``None`` if there are no dense clusters.

    A cluster is treated as a colocated group at the centre of its grid cell. Clusters entirely in
    range are counted without per-member distance checks. Those on a query's boundary are split
    into quadrants and counted the same way, level by level, so only members close to the boundary
    are checked individually, however dense the area is.
    """
    cell_sizes = {
        point: metres / _PATCHES_PER_RADIUS for point, metres in reach.metres.items()
    }
    snapped = targets.withColumns(
        {f"exact_{point}": F.col(point) for point in cell_sizes}
    ).withColumns(
        {
            point: geo.snap_to_grid(point, metres / geo.METRES_PER_DEGREE)
            for point, metres in cell_sizes.items()
        }
    )
    clusters, remaining = ColocatedGroups.split(snapped, reach, _CROWD_ROWS)
    if not clusters:
        return None

    exact_columns = ["id", "at", *(f"exact_{point} AS {point}" for point in cell_sizes)]
    partial_counts = [
        _with_unit_count(
            proximity_join(queries, remaining.selectExpr(*exact_columns), reach)
        )
    ]
    padded = replace(
        reach,
        metres={
            point: reach.metres[point] + _SLACK * cell_sizes[point]
            for point in cell_sizes
        },
    )
    candidates = proximity_join(
        queries, clusters.heads, clusters.reach_to_heads(padded)
    )
    while True:
        candidates = materialize(candidates)
        is_contained = _is_centre_within_reach(reach, cell_sizes, -_SLACK)
        partial_counts.append(
            clusters.open(candidates.filter(is_contained), lowest=1).select(
                "id", "at", "neighbours"
            )
        )
        boundary_queries = candidates.filter(~is_contained).selectExpr(
            *queries.columns, "other_id AS tile"
        )

        cell_sizes = {point: side / 2 for point, side in cell_sizes.items()}
        quadrant_centres = {
            point: _quadrant_centre(point, side) for point, side in cell_sizes.items()
        }
        remaining = clusters.members.selectExpr(
            *snapped.columns, "head AS tile"
        ).withColumns(quadrant_centres)
        clusters = None
        if max(cell_sizes.values()) > _MIN_RADIUS_M:
            clusters, remaining = ColocatedGroups.split(remaining, reach, _CROWD_ROWS)
        boundary_tiles = TiledInputs.count(
            boundary_queries, remaining.selectExpr(*exact_columns, "tile"), _BLOCK_SIDE
        )
        partial_counts.append(_with_unit_count(_pairs_in(boundary_tiles, reach)))
        if not clusters:
            return reduce(
                lambda a, b: a.unionByName(b, allowMissingColumns=True), partial_counts
            )
        centre_columns = (f"{point} AS other_{point}" for point in cell_sizes)
        representatives = clusters.members.selectExpr(
            "tile", "head other_id", "since other_at", *centre_columns
        )
        candidates = (
            boundary_queries.join(materialize(representatives.distinct()), "tile")
            .filter(_is_centre_within_reach(reach, cell_sizes, _SLACK))
            .withColumn("distance_m", F.lit(None).cast("double"))
        )


def _is_centre_within_reach(
    reach: ProximityBounds, cell_sizes: Mapping[str, float], margin_cells: float
) -> Column:
    """Check whether a cluster's centre is within ``reach`` plus ``margin_cells`` cell widths."""
    in_range = F.lit(True)
    for point, metres in reach.metres.items():
        centre_distance = geo.distance_m(
            *geo.lat_lon(point), *geo.lat_lon(f"other_{point}")
        )
        in_range &= centre_distance <= metres + margin_cells * cell_sizes[point]
    return in_range


def _quadrant_centre(end: str, side: float) -> Column:
    """Return the centre of the cell quadrant that contains the exact point."""
    offset = side / 2 / geo.METRES_PER_DEGREE
    coordinates = zip(geo.lat_lon(end), geo.lat_lon(f"exact_{end}"))
    return geo.point(
        *(
            centre + F.when(exact < centre, -offset).otherwise(offset)
            for centre, exact in coordinates
        )
    )


class NeighbourIndex:
    """An index of targets for counting and ranking neighbours, with colocated groups split out."""

    def __init__(self, targets: DataFrame, reach: ProximityBounds):
        self._reach = reach
        self._piles, self._loose = ColocatedGroups.split(targets, reach, _PILE_ROWS)

    def around(self, queries: DataFrame, lowest: int) -> DataFrame:
        """Return ``id``, ``at``, ``distance_m``, ``other_id``, ``other_at`` and ``neighbours``.

        A query's ``neighbours`` values sum to the number of targets in range. Only its ``lowest``
        nearest targets are guaranteed to be listed; count-only rows have null target columns.
        """
        tiles = select_tiling(
            queries, self._loose, self._reach, _SCALES, _TARGETS_PER_TILE, _BLOCK_SIDE
        )
        matches = None
        if tiles.crowding > _CROWD_ROWS:
            matches = _count_clustered_targets(queries, self._loose, self._reach)
        if matches is None:
            matches = _with_unit_count(_pairs_in(tiles, self._reach))
        else:
            nearest = self.nearest(queries, lowest).select(
                *_HIT, F.lit(0).alias("neighbours")
            )
            matches = matches.unionByName(nearest)
        if not self._piles:
            return matches
        group_pairs = proximity_join(
            queries, self._piles.heads, self._piles.reach_to_heads(self._reach)
        )
        return matches.unionByName(self._piles.open(group_pairs, lowest))

    def nearest(self, queries: DataFrame, size: int) -> DataFrame:
        """Return each query's ``size`` nearest targets, with ``hit_rank``; ties go to lower ids.

        Where targets are dense, the search starts with a small radius and expands only for
        queries that do not have enough hits yet.
        """
        return self._nearest_within(self._reach.widest, queries, size, piled=None)

    def _nearest_within(
        self, radius: float, queries: DataFrame, size: int, piled: DataFrame | None
    ) -> DataFrame:
        """Return each query's ``size`` nearest targets within ``radius``.

        ``piled`` holds the candidates from colocated groups, if a wider search has computed them.
        """
        reach, completed = self._reach.within(radius), []
        if self._piles and piled is None:
            piled = self._from_piles(queries, reach, size, crowding=_RANKED_PER_TILE)
        groups_too_dense = self._piles and piled is None
        tiles = Tiling(reach).lay(queries, self._loose, _BLOCK_SIDE)

        if (
            groups_too_dense or tiles.crowding > _RANKED_PER_TILE
        ) and radius > _MIN_RADIUS_M:
            closer_hits = self._nearest_within(
                radius / _RADIUS_STEP, queries, size, piled
            )
            closer_hits = closer_hits.withColumn(
                "hits", F.count("*").over(Window.partitionBy("id"))
            )
            completed.append(
                materialize(closer_hits.filter(F.col("hits") == size).drop("hits"))
            )
            queries, remaining_count = materialize_with_count(
                queries.join(completed[0].filter("hit_rank = 1"), "id", "anti")
            )
            if not remaining_count:
                return completed[0]
            tiles = Tiling(reach).lay(queries, self._loose, _BLOCK_SIDE)

        candidates = _pairs_in(tiles, reach).select(*_HIT)
        if groups_too_dense:
            piled = self._from_piles(queries, reach, size, crowding=math.inf)
        if piled is not None:
            candidates = candidates.unionByName(
                piled.join(queries, "id", "semi") if completed else piled
            )
        order_by = [geo.to_millimetres("distance_m"), "other_id"]
        hits = top_per_group(
            _filter_max_distance(candidates, radius), ["id"], order_by, size, "hit_rank"
        )
        return reduce(DataFrame.unionByName, completed, hits)

    def _from_piles(
        self, queries: DataFrame, reach: ProximityBounds, size: int, crowding: float
    ) -> DataFrame | None:
        """Return colocated group candidates, or ``None`` if group density exceeds ``crowding``."""
        reach = self._piles.reach_to_heads(reach)
        tiles = Tiling(reach).lay(queries, self._piles.heads, _BLOCK_SIDE)
        if tiles.crowding > crowding:
            return None
        return materialize(
            self._piles.open(_pairs_in(tiles, reach), size).select(*_HIT)
        )

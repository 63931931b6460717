"""Community detection that divides the city into operating zones by maximising trip modularity.

Routes between grid cells stay in Spark, where each pass scores them against the current zones.
Only one row per cell is collected, bounded by the service area: about 10,000 rows by default.
"""

from __future__ import annotations

import itertools
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripwright.functions import clock
from tripwright.operators.cleaning import ROUTE, route_cells
from tripwright.operators.hints import broadcast_if_small
from tripwright.scratch import materialize, create_small_dataframe, temporary_scratch

SQUARE_SIDES = range(1, 11)

_ENDPOINT_PREFIXES = ("from", "to")
_ZONE_SCHEMA = "cell_lat int, cell_lon int, trip_ends long, zone_lat int, zone_lon int, modularity double"

Cell = tuple[int, int]


def service_zones(trips: DataFrame, tolerance: float = 0.0005) -> DataFrame:
    """Assign each cell with a clean pickup or dropoff to a zone, identified by its minimum cell.

    Zones are scored by modularity: the fraction of intra-zone trips minus the fraction expected if
    endpoints were paired at random. Starting from the best square grid, the search greedily moves
    cells and merges zones until neither improves modularity by more than ``tolerance``.
    """
    spark = trips.sparkSession
    with temporary_scratch(spark):
        graph = _RouteGraph.of(trips)
        if not graph.ends:
            return create_small_dataframe(spark, [], _ZONE_SCHEMA)
        zones, cell_ids = graph.best_squares(), {
            cell: n for n, cell in enumerate(graph.ends)
        }
        while True:
            new_zones, gain = graph.improved(zones, parts=cell_ids)
            if gain <= tolerance:
                new_zones, gain = graph.improved(zones, parts=zones)
            if gain <= tolerance:
                break
            zones = new_zones
        modularity = graph.modularity(zones)
    min_cells = {zone: cell for cell, zone in reversed(zones.items())}
    rows = [
        (*cell, degree, *min_cells[zones[cell]], modularity)
        for cell, degree in graph.ends.items()
    ]
    return create_small_dataframe(spark, rows, _ZONE_SCHEMA)


@dataclass(frozen=True)
class _RouteGraph:
    """An undirected graph of grid cells, weighted by trip count.

    ``routes`` stores each edge in both directions. ``ends`` holds each cell's weighted degree,
    which is its number of trip endpoints.
    """

    routes: DataFrame
    ends: dict[Cell, int]

    @classmethod
    def of(cls, trips: DataFrame) -> _RouteGraph:
        reversed_route = (
            F.col(old).alias(new) for old, new in zip((*ROUTE[2:], *ROUTE[:2]), ROUTE)
        )
        both_directions = F.array(F.struct(*ROUTE), F.struct(*reversed_route))
        routes = materialize(
            trips.select(*route_cells())
            .select(F.inline(both_directions))
            .groupBy(*ROUTE)
            .agg(F.count("*").alias("trips"))
        )
        cell_degrees = sorted(routes.groupBy(*ROUTE[:2]).sum("trips").collect())
        return cls(routes, {(lat, lon): degree for lat, lon, degree in cell_degrees})

    def best_squares(self) -> dict[Cell, int]:
        """Return the grid of square zones with the highest modularity."""

        def sum_internal_trips(side: int) -> Column:
            grid_coords = [clock.floor_div(name, side) for name in ROUTE]
            same_zone = (grid_coords[0] == grid_coords[2]) & (
                grid_coords[1] == grid_coords[3]
            )
            return F.sum(F.when(same_zone, F.col("trips")).otherwise(0))

        def build_grid(side: int) -> dict[Cell, int]:
            zone_ids: dict[Cell, int] = {}
            squares = {(lat, lon): (lat // side, lon // side) for lat, lon in self.ends}
            return {
                cell: zone_ids.setdefault(key, len(zone_ids))
                for cell, key in squares.items()
            }

        grids = zip(
            map(build_grid, SQUARE_SIDES),
            self.routes.agg(*map(sum_internal_trips, SQUARE_SIDES)).first(),
        )
        return max(grids, key=lambda candidate: self._score(*candidate))[0]

    def modularity(self, zones: Mapping[Cell, int]) -> float:
        internal_routes = self._labelled(zones, zones).filter("from_zone = to_zone")
        return self._score(zones, internal_routes.agg(F.sum("trips")).first()[0] or 0)

    def improved(
        self, zones: Mapping[Cell, int], parts: Mapping[Cell, int]
    ) -> tuple[dict[Cell, int], float]:
        """Reassign ``parts`` (cells or zones); return the new zones and a lower bound on the gain.

        Within a pass, a zone can lose or receive parts, but not both. Trips between two moved parts
        can then only increase the gain, so independently evaluated moves never cancel out.
        """
        total = sum(self.ends.values())
        zone_sizes = self._sizes(zones)
        part_sizes = self._sizes(parts)
        zone_by_part = {parts[cell]: zone for cell, zone in zones.items()}

        def compute_gain(part: int, zone: int, trip_delta: int) -> float:
            size = part_sizes[part]
            expected_delta = (
                size
                * (zone_sizes[zone] - zone_sizes[zone_by_part[part]] + size)
                / total
            )
            return 2 * (trip_delta - expected_delta) / total

        candidates = []
        empty_zones = (zone for zone in itertools.count() if zone not in zone_sizes)
        part_stats = {
            row.from_part: row for row in self._pulls(zones, parts, total).collect()
        }
        for part in zone_by_part:
            _, internal_trips, best = part_stats.get(part, (part, 0, None))
            candidates.append((part, next(empty_zones), -internal_trips))
            if best:
                candidates.append((part, best.to_zone, best.trips - internal_trips))

        moves = {}
        source_zones = set()
        target_zones = set()
        total_gain = 0.0
        for part, zone, trip_delta in sorted(
            candidates, key=lambda move: -compute_gain(*move)
        ):
            can_move = (
                part not in moves
                and zone_by_part[part] not in target_zones
                and zone not in source_zones
            )
            if can_move and (gain := compute_gain(part, zone, trip_delta)) > 0:
                moves[part], total_gain = zone, total_gain + gain
                source_zones.add(zone_by_part[part])
                target_zones.add(zone)
                zone_sizes[zone_by_part[part]] -= part_sizes[part]
                zone_sizes[zone] += part_sizes[part]
        return {
            cell: moves.get(parts[cell], zone) for cell, zone in zones.items()
        }, total_gain

    def _pulls(
        self, zones: Mapping[Cell, int], parts: Mapping[Cell, int], total: int
    ) -> DataFrame:
        """Return each part's trip count with the rest of its zone and its best alternative zone."""
        same_zone = F.col("from_zone") == F.col("to_zone")
        internal_trips = F.when(same_zone, F.col("trips")).otherwise(0)
        expected = F.col("from_part_size") * F.col("to_zone_size") / F.lit(total)
        candidate = F.struct(
            (F.col("trips") - expected).alias("excess"), "to_zone", "trips"
        )
        return (
            self._labelled(zones, parts)
            .filter("from_part != to_part")
            .groupBy(
                "from_part", "from_zone", "from_part_size", "to_zone", "to_zone_size"
            )
            .agg(F.sum("trips").alias("trips"))
            .groupBy("from_part")
            .agg(F.sum(internal_trips), F.max(F.when(~same_zone, candidate)))
        )

    def _labelled(
        self, zones: Mapping[Cell, int], parts: Mapping[Cell, int]
    ) -> DataFrame:
        """Join each endpoint's zone and part onto the routes, with sizes in trip endpoints."""
        zone_sizes = self._sizes(zones)
        part_sizes = self._sizes(parts)
        labels = create_small_dataframe(
            self.routes.sparkSession,
            [
                (*c, zone, parts[c], zone_sizes[zone], part_sizes[parts[c]])
                for c, zone in zones.items()
            ],
            "lat int, lon int, zone long, part long, zone_size double, part_size double",
        )
        routes = self.routes
        for prefix in _ENDPOINT_PREFIXES:
            lookup_df = labels.toDF(*(f"{prefix}_{name}" for name in labels.columns))
            routes = routes.join(
                broadcast_if_small(lookup_df, len(zones)), lookup_df.columns[:2]
            )
        return routes

    def _sizes(self, groups: Mapping[Cell, int]) -> Counter[int]:
        sizes: Counter[int] = Counter()
        for cell, degree in self.ends.items():
            sizes[groups[cell]] += degree
        return sizes

    def _score(self, zones: Mapping[Cell, int], internal_degree: int) -> float:
        total = sum(self.ends.values())
        return internal_degree / total - sum(
            (n / total) ** 2 for n in self._sizes(zones).values()
        )

"""Spatiotemporal tiling that turns a proximity join into an equi-join.

Input rows have a unique ``id``, a timestamp ``at`` in microseconds and one or more point columns.
Each target belongs to one tile. Each query is replicated to every tile that its bounds overlap, so
a nearby pair joins exactly once. The grid covers the globe, including the poles and antimeridian.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripwright.functions import clock, geo
from tripwright.operators.hints import broadcast_if_small
from tripwright.scratch import materialize_with_metrics

_MIN_CELL_M = 0.1
_MAX_BLOCK_ROWS = 500_000


@dataclass(frozen=True)
class ProximityBounds:
    """Maximum query-to-target distance: ``metres`` per point column, microseconds in time."""

    metres: Mapping[str, float]
    before: int = 0
    after: int = 0

    @classmethod
    def of(
        cls, seconds_before: int, seconds_after: int, **metres: float
    ) -> ProximityBounds:
        micros = clock.MICROS_PER_SECOND
        return cls(metres, seconds_before * micros, seconds_after * micros)

    def within(self, limit: float) -> ProximityBounds:
        """Return a copy with each distance capped at ``limit`` metres."""
        return replace(
            self, metres={field: min(m, limit) for field, m in self.metres.items()}
        )

    @property
    def widest(self) -> float:
        """An upper bound on a matching pair's total distance across all point columns."""
        return sum(self.metres.values()) + 1

    @property
    def span(self) -> int:
        """The length of a query's time window in microseconds, including both endpoints."""
        return self.before + self.after + 1


@dataclass(frozen=True)
class Tiling:
    """A grid whose tiles are ``scale`` times the size of a query's bounds in every dimension."""

    reach: ProximityBounds
    scale: int = 1

    def _band_height(self, field: str) -> float:
        return (
            2
            * self.scale
            * max(self.reach.metres[field], _MIN_CELL_M)
            / geo.METRES_PER_DEGREE
        )

    def _columns_in(self, band: Column, field: str) -> Column:
        """Return the number of grid columns that divides a latitude band into near-square cells."""
        height = self._band_height(field)
        poleward_lat = F.least(F.greatest(band + 1, -band) * height, F.lit(90.0))
        return F.greatest(
            F.floor(F.cos(F.radians(poleward_lat)) * (360 / height)), F.lit(1)
        )

    def _slot(self, ts: Column) -> Column:
        return clock.floor_div(ts, self.reach.span * self.scale)

    def with_home_tile(self, targets: DataFrame) -> DataFrame:
        """Add the ``tile`` that contains each row."""
        key_cols = [self._slot(F.col("at"))]
        for field in self.reach.metres:
            lat, lon = geo.lat_lon(field)
            band = F.floor(lat / self._band_height(field))
            num_columns = self._columns_in(band, field)
            key_cols += [band, F.pmod(F.floor(lon / 360 * num_columns), num_columns)]
        return targets.withColumn("tile", F.xxhash64(*key_cols))

    def with_reached_tiles(self, queries: DataFrame) -> DataFrame:
        """Explode each query into one row per ``tile`` that its bounds overlap."""
        df, key_cols = queries, ["slot"]
        for field, metres in self.reach.metres.items():
            lat, lon = geo.lat_lon(field)
            lat_delta, lon_delta = geo.circle_extent(lat, F.lit(float(metres)))
            height = self._band_height(field)
            band = f"{field}_band"
            column = f"{field}_column"
            bands = F.sequence(
                F.floor((lat - lat_delta) / height), F.floor((lat + lat_delta) / height)
            )
            num_columns = F.col("columns")
            first = F.floor((lon - F.col("east")) / 360 * num_columns)
            last = F.least(
                F.floor((lon + F.col("east")) / 360 * num_columns),
                first + num_columns - 1,
            )
            df = (
                df.withColumn("east", lon_delta)
                .withColumn(band, F.explode(bands))
                .withColumn("columns", self._columns_in(F.col(band), field))
                .withColumn(column, F.explode(F.sequence(first, last)))
                .withColumn(column, F.pmod(column, num_columns))
            )
            key_cols += [band, column]
        ts = F.col("at")
        slots = F.sequence(
            self._slot(ts - self.reach.before), self._slot(ts + self.reach.after)
        )
        df = df.withColumn("slot", F.explode(slots))
        return df.select(*queries.columns, F.xxhash64(*key_cols).alias("tile"))

    def lay(
        self, queries: DataFrame, targets: DataFrame, block_side: int
    ) -> TiledInputs:
        """Assign queries and targets to tiles and count the rows per tile."""
        return TiledInputs.count(
            self.with_reached_tiles(queries), self.with_home_tile(targets), block_side
        )


@dataclass(frozen=True)
class TiledInputs:
    """Queries and targets keyed by ``tile``, with row and candidate pair counts.

    ``oversized`` lists the skewed tiles that are too large for one task, with the number of salt
    buckets needed on each side of the join.
    """

    queries: DataFrame
    targets: DataFrame
    oversized: DataFrame
    oversized_tiles: int
    query_rows: int
    target_rows: int
    pairs: float

    @classmethod
    def count(
        cls, queries: DataFrame, targets: DataFrame, block_side: int
    ) -> TiledInputs:
        """Count both sides per tile. Tiles with over ``block_side`` squared pairs are oversized."""

        def bucket_count_sql(count_col: str, other_count_col: str) -> str:
            max_rows = f"greatest({block_side**2} / greatest({other_count_col}, 1), {block_side})"
            return (
                f"greatest(ceil({count_col} / least({max_rows}, {_MAX_BLOCK_ROWS})), 1)"
            )

        combined_df = queries.selectExpr("tile", "true AS asks").union(
            targets.selectExpr("tile", "false")
        )
        is_oversized = F.expr("query_parts > 1 OR target_parts > 1")
        oversized, metrics = materialize_with_metrics(
            combined_df.groupBy("tile")
            .agg(
                F.expr("count_if(asks) AS asking"),
                F.expr("count_if(NOT asks) AS offered"),
            )
            .selectExpr(
                "*",
                f"{bucket_count_sql('asking', 'offered')} AS query_parts",
                f"{bucket_count_sql('offered', 'asking')} AS target_parts",
            ),
            keep=is_oversized,
            oversized_tiles=F.count_if(is_oversized),
            query_rows=F.expr("coalesce(sum(asking), 0)"),
            target_rows=F.expr("coalesce(sum(offered), 0)"),
            pairs=F.expr("coalesce(sum(double(asking) * offered), 0)"),
        )
        return cls(queries, targets, oversized.drop("asking", "offered"), **metrics)

    @property
    def crowding(self) -> float:
        """The average number of candidate targets per tiled query row."""
        return self.pairs / max(self.query_rows, 1)

    def covered(self) -> tuple[DataFrame, DataFrame]:
        """Add a salted ``block`` key that bounds block size and preserves every pair in a tile."""

        def with_block(df: DataFrame, salt_col: str, other_salt_col: str) -> DataFrame:
            if not self.oversized_tiles:
                return df.withColumn("block", F.col("tile"))
            return (
                self._with_parts(df)
                .withColumn(salt_col, F.pmod(F.xxhash64("id"), F.col(f"{salt_col}s")))
                .withColumn(
                    other_salt_col,
                    F.explode(F.sequence(F.lit(0), F.col(f"{other_salt_col}s") - 1)),
                )
                .select(
                    *df.columns,
                    F.xxhash64("tile", "query_part", "target_part").alias("block"),
                )
            )

        return (
            with_block(self.queries, "query_part", "target_part"),
            with_block(self.targets, "target_part", "query_part"),
        )

    def dealt(self, seed: int) -> tuple[DataFrame, DataFrame]:
        """Assign a random bounded-size ``block`` without replicating rows. Pairs may be missed."""
        salt = F.pmod(
            F.xxhash64("id", F.lit(seed)), F.greatest("query_parts", "target_parts")
        )
        block = F.xxhash64("tile", salt).alias("block")
        return tuple(
            self._with_parts(df).select(*df.columns, block)
            for df in (self.queries, self.targets)
        )

    def _with_parts(self, df: DataFrame) -> DataFrame:
        bucket_counts = broadcast_if_small(self.oversized, self.oversized_tiles)
        return df.join(bucket_counts, "tile", "left").fillna(
            1, subset=["query_parts", "target_parts"]
        )


def select_tiling(
    queries: DataFrame,
    targets: DataFrame,
    bounds: ProximityBounds,
    scales: Sequence[int],
    max_avg_candidates: int,
    block_side: int,
) -> TiledInputs:
    """Tile at the first scale that satisfies ``max_avg_candidates``, falling back to the last.

    Larger tiles reduce query replication; smaller tiles produce fewer candidates.
    """
    for scale in scales:
        tiled_inputs = Tiling(bounds, scale).lay(queries, targets, block_side)
        if tiled_inputs.crowding <= max_avg_candidates:
            break
    return tiled_inputs

"""Point-in-region lookup using an equi-join on grid cells.

Each region is indexed by the few cells it overlaps, at the grid level that matches its size.
Each point probes its own cell at every level in use, so it is joined only to nearby regions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripwright.operators.hints import broadcast_if_small
from tripwright.scratch import materialize_with_metrics

# Grid level n has 8**n columns around the globe, and a region overlaps at most 9 by 9 of its cells.
_BRANCHING_FACTOR = 8
_MAX_GRID_LEVEL = 6
_FULL_CIRCLE_DEGREES = 360.0


def _strip(degrees: Column, grid_size: Column) -> Column:
    clamped = F.greatest(
        F.least(degrees, F.lit(_FULL_CIRCLE_DEGREES)), F.lit(-_FULL_CIRCLE_DEGREES)
    )
    return F.floor(clamped / _FULL_CIRCLE_DEGREES * grid_size)


def _cell_key(grid_size: Column, row_index: Column, column_index: Column) -> Column:
    return F.xxhash64(grid_size, row_index, F.pmod(column_index, grid_size))


@dataclass(frozen=True)
class RegionCellIndex:
    """Regions indexed by cell, and the column counts of the grids that they use."""

    cells: DataFrame
    grids: Sequence[int]

    def candidates(self, points: DataFrame, on: Sequence[str] = ()) -> DataFrame:
        """Join each point (``lat``, ``lon``) to the regions that may contain it, once per region.

        ``on`` lists additional join keys. The caller must apply the exact containment test.
        """
        grid_size = F.col("grid")
        cell_key = _cell_key(
            grid_size, _strip(F.col("lat"), grid_size), _strip(F.col("lon"), grid_size)
        )
        grids = F.explode(F.lit(list(self.grids)).cast("array<long>"))
        probes = points.withColumn("grid", grids).withColumn("cell", cell_key)
        return probes.join(self.cells, ["cell", *on]).drop("grid", "cell")


def index_regions_by_cell(
    regions: DataFrame, south: Column, north: Column, west: Column, east: Column
) -> RegionCellIndex:
    """Index regions by the cells of their bounding boxes, which may cross the antimeridian."""
    extent = F.greatest(north - south, east - west, F.lit(1e-9))
    level = F.floor(
        F.log(
            float(_BRANCHING_FACTOR), _BRANCHING_FACTOR * _FULL_CIRCLE_DEGREES / extent
        )
    )
    level = F.least(F.greatest(level, F.lit(0)), F.lit(_MAX_GRID_LEVEL))
    grid_size = F.col("grid")
    first_column = _strip(west, grid_size)
    last_column = F.least(_strip(east, grid_size), first_column + grid_size - 1)
    region_cells = (
        regions.withColumn("grid", F.pow(F.lit(_BRANCHING_FACTOR), level).cast("long"))
        .withColumn(
            "row",
            F.explode(F.sequence(_strip(south, grid_size), _strip(north, grid_size))),
        )
        .withColumn("column", F.explode(F.sequence(first_column, last_column)))
        .select(
            *regions.columns,
            "grid",
            _cell_key(grid_size, F.col("row"), F.col("column")).alias("cell"),
        )
    )
    cells, metrics = materialize_with_metrics(
        region_cells, rows=F.count("*"), grids=F.bit_or("grid")
    )
    grids = [
        _BRANCHING_FACTOR**n
        for n in range(_MAX_GRID_LEVEL + 1)
        if (metrics["grids"] or 0) & _BRANCHING_FACTOR**n
    ]
    return RegionCellIndex(
        broadcast_if_small(cells.drop("grid"), metrics["rows"]), grids
    )

"""Spatial clustering of documents, so that searches of a small area can skip most of the data.

Sorting by latitude alone lets a search skip rows to the north and south, but none to the east or
west. Instead, each day is split into latitude strips and each strip into longitude blocks, all of
equal size (sort-tile-recursive packing; Leutenegger, Lopez and Edgington, 1997). A line across the
map then intersects at most ``SPLITS_PER_AXIS`` blocks, whatever the spatial distribution. Within a
block, rows are sorted in Z-order, so its row groups and pages are compact on both axes too.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripwright.functions import geo
from tripwright.operators.hints import broadcast_if_small, task_count
from tripwright.scratch import materialize_with_count

BLOCK_COLUMN = "block_no"
SPLITS_PER_AXIS = 8

# About 0.1 mm of jitter spreads rows with identical coordinates across blocks to avoid skew.
_JITTER_DEGREES = 1e-9


def cluster_by_location(
    df: DataFrame, point: str, day: str, keys: Sequence[str], is_eligible: Column
) -> DataFrame:
    """Add ``block_no``, and sort the rows by ``day``, block and Z-order in one shuffle.

    Rows that have a valid ``point`` and satisfy ``is_eligible`` get a block from 1 to 64; the
    others get 0. Computing the block boundaries takes two more scans of the point, day and keys.
    """
    lat, lon = geo.lat_lon(point)
    is_eligible = F.coalesce(is_eligible & geo.is_valid_point(lat, lon), F.lit(False))

    def add_jitter(coordinate: Column, seed: int) -> Column:
        return F.when(
            is_eligible,
            coordinate + F.xxhash64(F.lit(seed), *keys) / 2.0**64 * _JITTER_DEGREES,
        )

    strips = _with_quantile_bucket(df, "_strip", add_jitter(lat, 0), [day])
    tiles = _with_quantile_bucket(strips, "_tile", add_jitter(lon, 1), [day, "_strip"])
    block = F.when(
        is_eligible, F.col("_strip") * SPLITS_PER_AXIS + F.col("_tile") + 1
    ).otherwise(0)
    sort_columns = (day, BLOCK_COLUMN, "_curve", *keys)
    return (
        tiles.withColumns(
            {BLOCK_COLUMN: block, "_curve": F.when(is_eligible, geo.z_order(lat, lon))}
        )
        .drop("_strip", "_tile")
        .repartitionByRange(task_count(df.sparkSession), *sort_columns)
        .sortWithinPartitions(*sort_columns)
        .drop("_curve")
    )


def _with_quantile_bucket(
    df: DataFrame, output_column: str, value: Column, keys: Sequence[str]
) -> DataFrame:
    """Add the zero-based quantile bucket of ``value``, out of ``SPLITS_PER_AXIS`` per group."""
    quantiles = [i / SPLITS_PER_AXIS for i in range(1, SPLITS_PER_AXIS)]
    keyed = df.withColumn("_group", F.concat_ws("/", *keys))
    boundaries = keyed.groupBy("_group").agg(
        F.approx_percentile(value, quantiles).alias("_cuts")
    )
    return (
        keyed.join(broadcast_if_small(*materialize_with_count(boundaries)), "_group")
        .withColumn(
            output_column, F.size(F.filter("_cuts", lambda boundary: boundary < value))
        )
        .drop("_group", "_cuts")
    )

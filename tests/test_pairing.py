"""Tests that self-join pairing avoids shuffling unnecessary rows."""

from __future__ import annotations

from tests.compare import assert_same_rows
from tripwright.functions import geo
from tripwright.operators import proximity
from tripwright.operators.tiles import ProximityBounds
from tripwright.scratch import create_small_dataframe


def test_self_join_does_not_shuffle_rows_once_per_side(spark):
    points = [(n, 0, 40.7 + n * 0.0008, -73.9) for n in range(200)]
    df = create_small_dataframe(
        spark, points, "id long, at long, lat double, lon double"
    )
    df = df.select("id", "at", geo.point("lat", "lon").alias("place"))
    pairs = proximity._proximity_self_join(
        df, ProximityBounds.of(1, 1, place=100), 101
    ).select("id", "other_id")
    assert_same_rows(pairs, [(n, n + 1) for n in range(199)])
    assert "Union" not in pairs._jdf.queryExecution().optimizedPlan().toString()


def test_exclude_paired_keeps_unpaired_rows_with_null_or_duplicate_ids(spark):
    df = create_small_dataframe(
        spark, [(1,), (1,), (2,), (3,), (3,), (None,)], "id long"
    )
    unpaired = proximity.exclude_paired(
        df, create_small_dataframe(spark, [(1, 2)], "low long, high long")
    )
    assert [row["id"] for row in unpaired.orderBy("id").collect()] == [None, 3, 3]

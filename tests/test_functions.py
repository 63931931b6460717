"""Tests for parsing, wall-clock arithmetic, distance and geohash functions."""

from __future__ import annotations

import math
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.compare import to_rows
from tripwright.functions import clock, geo, geohash, parsing
from tripwright.scratch import create_small_dataframe


def apply(spark, column_fn, values, data_type="string"):
    df = create_small_dataframe(
        spark, [(value,) for value in values], f"value {data_type}"
    )
    return [row[0] for row in to_rows(df.select(column_fn("value")))]


def test_number_parsing_accepts_only_finite_decimals(spark):
    valid_cases = {
        "1": 1.0,
        " -2.50 ": -2.5,
        "+.5": 0.5,
        "5.": 5.0,
        "1E3": 1000.0,
        "40.646912999999998": 40.646913,
    }
    invalid_inputs = [
        None,
        "",
        "None",
        "NaN",
        "Infinity",
        "inf",
        "1e999",
        "1f",
        "1d",
        "0x1p3",
        "1 2",
        ".",
        "1e",
        "١",
    ]
    assert apply(spark, parsing.number, [*valid_cases, *invalid_inputs]) == [
        *valid_cases.values(),
        *[None] * len(invalid_inputs),
    ]


def test_integer_parsing_accepts_only_32_bit_integers(spark):
    inputs = [" +7 ", "-2147483648", "007", "2147483648", "2.0", "1e1", "two", None]
    assert apply(spark, parsing.whole_number, inputs) == [7, -(2**31), 7, *[None] * 5]


def test_timestamp_parsing_requires_exact_format_and_valid_datetime(spark):
    invalid_trip_times = [
        "2023-02-29 00:00:00",
        "2023-03-01",
        "2023-03-01 24:00:00",
        "0000-01-01 00:00:00",
        "2023-03-01 00:00:00\n",
    ]
    assert apply(
        spark, parsing.trip_time, ["2023-03-12 02:30:00", *invalid_trip_times]
    ) == [
        datetime(2023, 3, 12, 2, 30),
        *[None] * 5,
    ]
    event_times = [
        "2024-02-29 23:59:59.999",
        "2024-02-29 23:59:59",
        "2024-02-29 23:59:59.9990",
    ]
    assert apply(spark, parsing.event_time, event_times) == [
        datetime(2024, 2, 29, 23, 59, 59, 999_000),
        None,
        None,
    ]


def test_time_buckets_ignore_dst_and_floor_pre_epoch_timestamps(spark):
    timestamps = [
        datetime(2023, 3, 12, 2, 34, 59, 999_999),
        datetime(1969, 12, 31, 23, 59, 59, 500_000),
    ]
    bucket_starts = apply(
        spark, lambda ts: clock.time_bucket_start(ts, 300), timestamps, "timestamp_ntz"
    )
    assert bucket_starts == [
        datetime(2023, 3, 12, 2, 30),
        datetime(1969, 12, 31, 23, 55),
    ]


def test_epoch_micros_round_trip(spark):
    timestamps = [
        datetime(1, 1, 1),
        datetime(2023, 11, 5, 1, 30, 0, 1),
        datetime(9999, 12, 31, 23, 59, 59, 999_999),
    ]
    assert (
        apply(
            spark,
            lambda ts: clock.from_epoch_micros(clock.to_epoch_micros(ts)),
            timestamps,
            "timestamp_ntz",
        )
        == timestamps
    )


def test_timestamp_formatting_truncates_to_milliseconds(spark):
    timestamps = [
        datetime(2023, 3, 12, 2, 30, 0, micros) for micros in (999_999, 500_000, 0)
    ]
    formatted = apply(spark, clock.millisecond_text, timestamps, "timestamp_ntz")
    assert formatted == [
        f"2023-03-12 02:30:00.{millis}" for millis in ("999", "500", "000")
    ]


def test_great_circle_distances(spark):
    coordinate_pairs = [
        (0.0, 0.0, 0.0, 1.0),
        (0.0, 179.5, 0.0, -179.5),
        (12.3, 45.6, -12.3, -134.4),
        (None, 0.0, 0.0, 0.0),
    ]
    df = create_small_dataframe(
        spark, coordinate_pairs, "a double, b double, c double, d double"
    )
    *distances_m, null_distance = (
        row[0] for row in to_rows(df.select(geo.distance_m(*"abcd")))
    )
    assert distances_m == pytest.approx(
        [geo.METRES_PER_DEGREE] * 2 + [math.pi * geo.EARTH_RADIUS_M]
    )
    assert null_distance is None


def test_to_metres_rejects_unknown_units():
    assert geo.to_metres(10, "miles") == pytest.approx(16_093.44)
    with pytest.raises(ValueError, match="unit"):
        geo.to_metres(1, "Miles")


def test_geohash_encoding(spark):
    coordinates = [
        (57.64911, 10.40744),
        (0.0, 0.0),
        (-5e-324, -5e-324),
        (90.0, 180.0),
        (-90.0, -180.0),
    ]
    tile_y, tile_x = geohash.tile_position(F.col("lat"), F.col("lon"), 7)
    tiles_df = create_small_dataframe(
        spark, coordinates, "lat double, lon double"
    ).select(tile_y.alias("y"), tile_x.alias("x"))
    geohashes = [
        value
        for (value,) in to_rows(tiles_df.select(geohash.encode_geohash("y", "x", 7)))
    ]
    assert geohashes == ["u4pruyd", "s000000", "7zzzzzz", "zzzzzzz", "0000000"]

"""Tests that duplicate trip detection is exact and avoids shuffling full rows of unique trips."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.shuffles import count_shuffled_rows, collect_shuffles
from tripwright.operators.audits import find_duplicate_trips
from tripwright.schemas import TRIP_COLUMNS
from tripwright.scratch import create_small_dataframe
from tripwright.sources.trip_files import read_history


def history(spark, rows):
    """Build synthetic trips from an ID and leading column values, padding the rest with nulls."""
    padded_rows = [(*row, *[None] * (1 + len(TRIP_COLUMNS) - len(row))) for row in rows]
    columns_ddl = ", ".join(f"{name} string" for name in TRIP_COLUMNS)
    return create_small_dataframe(spark, padded_rows, f"trip_id long, {columns_ddl}")


def test_avoids_full_row_shuffle_for_unique_and_heavily_duplicated_trips(spark):
    value = F.when(F.col("id") % 5 == 0, "crowd").otherwise(F.col("id").cast("string"))
    trips = spark.range(5_000, numPartitions=4).select(
        F.col("id").alias("trip_id"), *(value.alias(name) for name in TRIP_COLUMNS)
    )
    assert (
        0
        < count_shuffled_rows(
            collect_shuffles(spark, lambda: find_duplicate_trips(trips)), "vendor_id"
        )
        < 50
    )
    assert_same_rows(find_duplicate_trips(trips), [(0, 4_995, 1_000, "crowd", "crowd")])


def test_duplicates_match_on_all_columns_regardless_of_hash_collisions_and_ids(spark):
    # Spark's hash skips nulls, so the first five rows have the same hash.
    rows = [(1, "a"), (2, "a"), (3, None, "a"), (4, None, "a"), (5, None, None, "a")]
    rows += [(6,), (7,), (8,), (9, ""), (10, ""), (11, "A"), (12, "a ")]
    rows += [(13, "b", "t", "1"), (14, "b", "t", "1.0")]
    rows += [
        (15, "c"),
        (15, "c"),
        (15, "d"),
        (None, "e"),
        (None, "e"),
        (None, "f"),
        (16, "f"),
    ]
    assert_same_rows(
        find_duplicate_trips(history(spark, rows).repartition(3)),
        [
            (1, 2, 2, "a", None),
            (3, 4, 2, None, "a"),
            (6, 8, 3, None, None),
            (9, 10, 2, "", None),
            (15, 15, 2, "c", None),
            (None, None, 2, "e", None),
            (16, 16, 2, "f", None),
        ],
    )


@pytest.mark.parametrize(
    "rows", [[], [(1,), (2, "a"), (3, "b")]], ids=["no trip", "no copy"]
)
def test_returns_empty_result_without_duplicates(spark, rows):
    assert_same_rows(find_duplicate_trips(history(spark, rows)), [])


def test_signed_zeros_and_nans_are_duplicates_in_double_columns(spark):
    trips = history(
        spark, [(1, "a", "0.0"), (2, "a", "-0.0"), (3, "a", "NaN"), (4, "a", "NaN")]
    )
    typed_trips = trips.withColumns(
        {
            "tip_amount": F.col("pickup_datetime").cast("double"),
            "pickup_datetime": F.lit("t"),
        }
    )
    assert_same_rows(
        find_duplicate_trips(typed_trips), [(1, 2, 2, "a", "t"), (3, 4, 2, "a", "t")]
    )


def test_csv_records_use_row_position_as_trip_id(spark, tmp_path):
    records = [TRIP_COLUMNS, *([value] * len(TRIP_COLUMNS) for value in "abcdceca")]
    (tmp_path / "trips.csv").write_text("\n".join(map(",".join, records)))
    assert_same_rows(
        find_duplicate_trips(read_history(spark, str(tmp_path))),
        [(0, 7, 2, "a", "a"), (2, 6, 3, "c", "c")],
    )

"""Tests that row IDs and the validation split are independent of file layout."""

from __future__ import annotations

import pyarrow.csv as csv
import pyarrow.parquet as pq
import pytest

from tests.compare import to_rows, assert_same_rows
from tripwright.models.trip_time import validate_model
from tripwright.operators.identity import with_row_id
from tripwright.sources.trip_files import read_history


def test_duplicates_of_hot_key_are_numbered_consecutively(spark):
    df = spark.range(9_000, numPartitions=5).selectExpr(
        "id", "if(id % 3 = 0, 0, id % 4000) AS x"
    )
    expected = [
        (x, copy_no)
        for x, n in to_rows(df.groupBy("x").count())
        for copy_no in range(n)
    ]
    assert sorted(
        to_rows(with_row_id(df, ["x"], ["id"]).select("x", "copy_no"))
    ) == sorted(expected)


def test_split_is_independent_of_csv_file_layout(spark, tmp_path, sample_dir):
    trips = pq.read_table(f"{sample_dir}/trip_history.parquet").drop(["trip_id"])
    indices = [*range(900), *[3, 4, 5] * 150]
    layouts = {"one": [indices], "three": [indices[::-1][part::3] for part in range(3)]}
    results = []
    for name, files in layouts.items():
        (tmp_path / name).mkdir()
        for file_index, row_indices in enumerate(files):
            csv.write_csv(
                trips.take(row_indices), tmp_path / name / f"{file_index}.csv"
            )
        validation = validate_model(read_history(spark, str(tmp_path / name)))
        results.append(to_rows(validation.predictions.drop("trip_id", "prediction")))
    assert_same_rows(*results)
    most_frequent_row = max(results[0], key=results[0].count)[:-1]
    splits = [row[-1] for row in results[0] if row[:-1] == most_frequent_row]
    assert splits.count("train") / len(splits) == pytest.approx(0.6, abs=0.16)

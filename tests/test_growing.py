"""Tests for retraining on a summary that is updated incrementally as trips arrive."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tripwright.models import binning, growing, trip_time
from tripwright.models.registry import ModelRegistry
from tripwright.models.trip_time import FEATURES, LABEL_COLUMN
from tripwright.operators import cleaning, lines
from tripwright.scratch import materialize
from tripwright.sources.dataset import Dataset
from tripwright.streaming import runner, scoring


@pytest.fixture(scope="module")
def trips(spark, sample_dir):
    return materialize(Dataset(spark, sample_dir).clean_trips())


def test_incremental_update_does_not_rescan_earlier_trips(spark, trips):
    is_late = F.col("trip_id") % 4 == 0
    tree = growing.IncrementalTree(spark)
    tree.add(trips.filter(~is_late), trips.filter(~is_late))
    tree.add(trips.filter(is_late), trips.filter(F.raise_error("read again").isNull()))

    count, mean = trips.agg(F.count("*"), F.avg(LABEL_COLUMN)).first()
    assert (tree.trips, tree.mean_minutes()) == (count, pytest.approx(mean))
    incremental_model = tree.fit()
    bins = incremental_model.stages[0]
    summary = materialize(
        binning.aggregate_by_bins(bins, trips, ["pick_up_hour"], LABEL_COLUMN)
    )
    batch_model = trip_time.regression_tree().fit_summary(bins, summary)
    incremental_rmse, batch_rmse = (
        trip_time.regression_metrics(trip_time.score_trips(model, trips)).first()[
            "rmse"
        ]
        for model in (incremental_model, batch_model)
    )
    assert incremental_rmse == pytest.approx(batch_rmse, rel=0.01)


def test_bins_are_refit_when_trip_count_doubles(spark, trips):
    tree = growing.IncrementalTree(spark)
    tree.add(trips.limit(0), trips.limit(0))
    assert (
        tree.mean_minutes() is None
        and trip_time.score_trips(tree.fit(), trips).isEmpty()
    )
    is_first = F.col("trip_id") == trips.agg(F.min("trip_id")).first()[0]
    tree.add(trips.filter(is_first), trips.filter(is_first))
    tree.add(trips.filter(~is_first), trips)
    assert tree.trips == trips.count()
    assert all(
        len(bounds) > 20
        for bounds in binning.bin_upper_bounds(tree.fit().stages[0]).values()
    )


def test_each_refresh_trial_uses_cumulative_trips(spark, tmp_path, sample_dir, trips):
    raw_lines = spark.read.parquet(f"{sample_dir}/trip_lines.parquet")
    input_dir = str(tmp_path / "trip_lines.parquet")
    is_even = F.col("line_no") % 2 == 0
    raw_lines.filter(is_even).coalesce(1).write.parquet(input_dir)
    source = Dataset(spark, str(tmp_path)).trip_lines()
    registry = ModelRegistry(spark, str(tmp_path / "models"))
    paths = str(tmp_path / "trials"), str(tmp_path / "checkpoint")
    history = trips.select(*FEATURES, LABEL_COLUMN)
    query = scoring.run_model_refresh(
        history, source, registry, *paths, every="1 second"
    )
    try:
        query.processAllAvailable()
        raw_lines.filter(~is_even).coalesce(1).write.parquet(input_dir, mode="append")
        query.processAllAvailable()
    finally:
        query.stop()

    def count_clean_trips(lines_df) -> int:
        return cleaning.clean_trips(lines.parse_line_records(lines_df)).count()

    all_lines = source.read()
    trials = runner.read_result(spark, paths[0]).collect()
    assert sorted(
        t.training_trips + t.holdout_trips - trips.count() for t in trials
    ) == [
        count_clean_trips(all_lines.filter(is_even)),
        count_clean_trips(all_lines),
    ]

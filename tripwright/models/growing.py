"""Incrementally retrain the trip-time tree as trips arrive, without rescanning earlier ones."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwright import schemas
from tripwright.models.binning import merge_summaries, aggregate_by_bins
from tripwright.models.trip_time import LABEL_COLUMN, empty_model, regression_tree
from tripwright.scratch import remove_owned_dir, new_scratch_dir


class IncrementalTree:
    """An incrementally updated binned summary of cleaned trips, persisted in shared storage.

    New trips are aggregated into the existing bins. Whenever the trip count doubles, the bins are
    refitted on all trips, so they track the distribution at a constant amortized cost per trip.
    """

    def __init__(self, spark: SparkSession):
        self.trips = 0
        self._spark = spark
        self._regressor = regression_tree()
        self._folder = new_scratch_dir(spark, "summary")
        self._binning: Bucketizer | None = None
        self._binned_on = 0
        self._summary: DataFrame | None = None

    def add(self, new_trips: DataFrame, all_trips: DataFrame) -> None:
        """Add ``new_trips`` to the summary. ``all_trips`` includes them and is read only to re-bin."""
        trip_count = self.trips + new_trips.count()
        if trip_count == self.trips:
            return
        if trip_count >= 2 * self._binned_on:
            bucketizer = self._regressor.place_bins(all_trips, schemas.COORDINATES)
            count_at_rebin = trip_count
            summary = _aggregate_trips(bucketizer, all_trips)
        else:
            bucketizer = self._binning
            count_at_rebin = self._binned_on
            summary = merge_summaries(
                self._summary, _aggregate_trips(bucketizer, new_trips)
            )
        path = f"{self._folder}/{trip_count}"
        summary.write.parquet(path)
        if self.trips:
            remove_owned_dir(self._spark, f"{self._folder}/{self.trips}")
        self._summary = self._spark.read.schema(summary.schema).parquet(path)
        self._binning, self._binned_on, self.trips = (
            bucketizer,
            count_at_rebin,
            trip_count,
        )

    def fit(self) -> PipelineModel:
        """Train the tree on all trips so far. With no trips, return a model that outputs no rows."""
        if not self.trips:
            return empty_model()
        return self._regressor.fit_summary(self._binning, self._summary)

    def mean_minutes(self) -> float | None:
        if not self.trips:
            return None
        return (
            self._summary.agg(F.sum(F.col("label") * F.col("trips"))).first()[0]
            / self.trips
        )


def _aggregate_trips(bucketizer: Bucketizer, trips: DataFrame) -> DataFrame:
    return aggregate_by_bins(bucketizer, trips, ["pick_up_hour"], LABEL_COLUMN)

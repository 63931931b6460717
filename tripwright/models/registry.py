"""Versioned model registry. Streaming jobs score with the latest model and reload it on restart."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwright.models.trip_time import FEATURES, LABEL_COLUMN, fit_trip_time
from tripwright.scratch import materialize, create_small_dataframe
from tripwright.sources.folders import Folder

_VERSION_PREFIX = "version-"
_TRAINING_STATS_SCHEMA = "trips long, mean double"


class ModelVersion(NamedTuple):
    """A saved model, with the row count and mean label of its training set."""

    version: int
    model: PipelineModel
    training_trips: int
    mean_minutes: float | None


class ModelRegistry:
    """A model store backed by a directory, with one subdirectory per version."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._folder = Folder(spark, path)
        self._loaded: ModelVersion | None = None

    def versions(self) -> list[int]:
        return [
            int(name.removeprefix(_VERSION_PREFIX))
            for name in self._folder.names(_VERSION_PREFIX)
        ]

    def next_version(self) -> int:
        return max(self.versions(), default=-1) + 1

    def release(
        self, version: int, model: PipelineModel, training_df: DataFrame
    ) -> None:
        """Save a model as a new version, with the row count and mean label of ``training_df``."""
        self.save(
            ModelVersion(
                version,
                model,
                *training_df.agg(F.count("*"), F.avg(LABEL_COLUMN)).first(),
            )
        )

    def save(self, model_version: ModelVersion) -> None:
        """Save a model version. It becomes visible to readers only once fully written."""

        def write(path: str) -> None:
            model_version.model.write().save(f"{path}/model")
            stats = model_version.training_trips, model_version.mean_minutes
            create_small_dataframe(
                self.spark, [stats], _TRAINING_STATS_SCHEMA
            ).write.json(f"{path}/training")

        self._folder.add_once(f"{_VERSION_PREFIX}{model_version.version:08d}", write)

    def ensure(self, trips: DataFrame) -> ModelRegistry:
        """Train and release version 0 from cleaned trips if the registry is empty."""
        if not self.versions():
            training_df = materialize(trips.select(*FEATURES, LABEL_COLUMN))
            self.release(0, fit_trip_time(training_df), training_df)
        return self

    def latest(self) -> ModelVersion:
        """Return the latest model version, loading it from storage only if it is not cached."""
        versions = self.versions()
        if not versions:
            raise FileNotFoundError(
                f"no model has been released in {self._folder.path}"
            )
        return self.load(versions[-1])

    def load(self, version: int) -> ModelVersion:
        if self._loaded is None or self._loaded.version != version:
            path = f"{self._folder.path}/{_VERSION_PREFIX}{version:08d}"
            stats_df = self.spark.read.schema(_TRAINING_STATS_SCHEMA).json(
                f"{path}/training"
            )
            self._loaded = ModelVersion(
                version, PipelineModel.load(f"{path}/model"), *stats_df.first()
            )
        return self._loaded

    def pinned(self, path: str) -> ModelVersion:
        """Return the version pinned in the directory ``path``, pinning the latest on first use."""
        pin_dir = Folder(self.spark, path)
        if not pin_dir.names(_VERSION_PREFIX):
            (pin_dir / f"{_VERSION_PREFIX}{self.latest().version:08d}").create()
        return self.load(
            int(pin_dir.names(_VERSION_PREFIX)[0].removeprefix(_VERSION_PREFIX))
        )

    def arrivals(self) -> Folder:
        """Return the directory of trips ingested for retraining, accumulated across all jobs."""
        return self._folder / "arrived"

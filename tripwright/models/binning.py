"""Train tree models on a binned summary whose size does not grow with the number of trips.

A tree splits only at bin boundaries, and with squared error it needs only the count and mean label
for each combination of bins. The trips are therefore scanned twice, to fit the bins and to
aggregate, whereas plain Spark ML would cache all of them and scan them once per tree level.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.feature import Bucketizer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwright.scratch import materialize

_QUANTILES_PER_BIN = 8
_RANK_ERROR = 0.001


def _choose_splits(quantiles: Sequence[float], num_bins: int) -> list[float]:
    """Space splits evenly over the distinct quantiles, so a frequent value takes only one bin."""
    distinct = sorted(set(quantiles))
    upper_bounds = sorted(
        {distinct[i * len(distinct) // num_bins] for i in range(1, num_bins)}
    )
    # Spark's bins are left-inclusive. Split just above each upper bound to keep it in its bin.
    return [
        -math.inf,
        *(math.nextafter(bound, math.inf) for bound in upper_bounds),
        math.inf,
    ]


def bin_upper_bounds(bucketizer: Bucketizer) -> dict[str, list[float]]:
    """Return, for each binned column, the inclusive upper bound of every bin but the last."""
    return {
        name: [math.nextafter(split, -math.inf) for split in splits[1:-1]]
        for name, splits in zip(bucketizer.getInputCols(), bucketizer.getSplitsArray())
    }


def aggregate_by_bins(
    bucketizer: Bucketizer, df: DataFrame, discrete_cols: Sequence[str], label_col: str
) -> DataFrame:
    """Return the mean ``label`` and the number of ``trips`` for each combination of bins."""
    return (
        bucketizer.transform(df)
        .groupBy(*discrete_cols, *bucketizer.getOutputCols())
        .agg(F.avg(label_col).alias("label"), F.count("*").alias("trips"))
    )


def merge_summaries(left: DataFrame, right: DataFrame) -> DataFrame:
    """Merge two summaries that were aggregated with the same bins."""
    weighted_mean = F.sum(F.col("label") * F.col("trips")) / F.sum("trips")
    return (
        left.unionByName(right)
        .groupBy(*_feature_columns(left))
        .agg(weighted_mean.alias("label"), F.sum("trips").alias("trips"))
    )


def _feature_columns(summary: DataFrame) -> list[str]:
    return summary.drop("label", "trips").columns


@dataclass(frozen=True)
class OnBins:
    """Wrapper that trains a Spark ML tree, forest or boosting regressor on the binned summary."""

    regressor: Estimator

    def fit(
        self,
        df: DataFrame,
        discrete_cols: Sequence[str],
        continuous_cols: Sequence[str],
        label_col: str,
    ) -> PipelineModel:
        """Fit a pipeline that bins, assembles and predicts. ``discrete_cols`` are not binned."""
        bucketizer = self.place_bins(df, continuous_cols)
        return self.fit_summary(
            bucketizer,
            materialize(aggregate_by_bins(bucketizer, df, discrete_cols, label_col)),
        )

    def place_bins(self, df: DataFrame, continuous_cols: Sequence[str]) -> Bucketizer:
        """Compute quantile bins for each of ``continuous_cols``. ``df`` must not be empty."""
        num_bins = self.regressor.getMaxBins()
        num_quantiles = num_bins * _QUANTILES_PER_BIN
        probabilities = [i / num_quantiles for i in range(num_quantiles)]
        quantiles = df.approxQuantile(list(continuous_cols), probabilities, _RANK_ERROR)
        return Bucketizer(
            inputCols=list(continuous_cols),
            outputCols=[f"{name}_bin" for name in continuous_cols],
            splitsArray=[_choose_splits(values, num_bins) for values in quantiles],
        )

    def fit_summary(self, bucketizer: Bucketizer, summary: DataFrame) -> PipelineModel:
        """Train on a materialized summary that was aggregated with ``bucketizer``."""
        assembler = VectorAssembler(
            inputCols=_feature_columns(summary), outputCol="features"
        )
        # Clear the metadata: Spark marks bins as categorical, so a tree would ignore their order.
        train_df = assembler.transform(summary).withMetadata("features", {})
        weighted_regressor = self.regressor.copy().setWeightCol("trips")
        return PipelineModel([bucketizer, assembler, weighted_regressor.fit(train_df)])

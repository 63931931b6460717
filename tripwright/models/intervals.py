"""Jackknife prediction intervals for trip duration.

Delays are roughly proportional to trip length, so a linear model predicts log minutes. Each trip's
leave-one-out residual is derived from its leverage, without refitting, and the quantiles of those
residuals give the interval bounds.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwright.functions import geo
from tripwright.models.trip_time import FEATURES, LABEL_COLUMN
from tripwright.operators.cleaning import DROPOFF, PICKUP
from tripwright.operators.search import CITY_CENTRE
from tripwright.scratch import materialize
from tripwright.session import CODEGEN_SETTINGS, default_settings

_DAILY_HARMONICS = 4
_RIDGE = 0.1


def _with_regression_terms(df: DataFrame) -> tuple[DataFrame, list[str]]:
    centre = [F.lit(degrees) for degrees in CITY_CENTRE]
    distance_km = geo.distance_m(*PICKUP, *DROPOFF) / 1_000
    terms = {
        "one": F.lit(1.0),
        "km": distance_km,
        "log_km": F.log(distance_km + 0.2),
        "start_from_centre": F.log1p(geo.distance_m(*PICKUP, *centre) / 1_000),
        "goal_from_centre": F.log1p(geo.distance_m(*DROPOFF, *centre) / 1_000),
    }
    for harmonic in range(1, _DAILY_HARMONICS + 1):
        angle = F.radians(F.col("pick_up_hour") * (15 * harmonic))
        terms |= {f"sin_{harmonic}": F.sin(angle), f"cos_{harmonic}": F.cos(angle)}
    return df.withColumns(terms), list(terms)


def _weighted_sum_sql(weights: Iterable[float], terms: Iterable[str]) -> str:
    return " + ".join(
        f"{float(weight)!r}D * {term}" for weight, term in zip(weights, terms)
    )


@dataclass(frozen=True)
class IntervalModel:
    """Linear model weights for log minutes, and the residual quantiles that bound the interval."""

    weights: np.ndarray | None
    low: float = 0.0
    high: float = 0.0

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``low_minutes`` and ``high_minutes``. A model fitted on no data returns no rows."""
        features_df, terms = _with_regression_terms(df)
        if self.weights is None:
            features_df = features_df.limit(0)
            prediction = F.lit(0.0)
        else:
            prediction = F.expr(_weighted_sum_sql(self.weights, terms))
        return features_df.select(
            *df.columns,
            F.exp(prediction + self.low).alias("low_minutes"),
            F.exp(prediction + self.high).alias("high_minutes"),
        )


def fit_intervals(trips: DataFrame, coverage: float = 0.8) -> IntervalModel:
    """Fit prediction intervals with the given coverage probability. Trips are not deduplicated."""
    train_df, terms = _with_regression_terms(
        materialize(trips.select(*FEATURES, F.log(LABEL_COLUMN).alias("label")))
    )
    columns = [*terms, "label"]
    upper_indices = np.triu_indices(len(columns))
    with default_settings(trips.sparkSession, CODEGEN_SETTINGS):
        sums = train_df.selectExpr(
            *(f"sum({columns[i]} * {columns[j]})" for i, j in zip(*upper_indices))
        ).first()
        if sums[0] is None:
            return IntervalModel(None)
        cross_products = np.zeros((len(columns), len(columns)))
        cross_products[upper_indices] = cross_products.T[upper_indices] = sums
        gram = cross_products[:-1, :-1] + _RIDGE * np.eye(len(terms))
        weights = np.linalg.solve(gram, cross_products[:-1, -1])
        whitening = np.linalg.inv(np.linalg.cholesky(gram))
        leverage_sql = " + ".join(
            f"pow({_weighted_sum_sql(row, terms)}, 2)" for row in whitening
        )
        loo_residual = F.expr(
            f"(label - ({_weighted_sum_sql(weights, terms)})) / (1 - ({leverage_sql}))"
        )
        tail_prob = (1 - coverage) / 2
        quantiles_df = train_df.select(loo_residual.alias("error")).agg(
            F.percentile_approx("error", [tail_prob, 1 - tail_prob])
        )
        return IntervalModel(weights, *quantiles_df.first()[0])

"""Forecast one week of hourly pickups per grid cell.

The model is multiplicative: the cell's volume, the citywide weekly seasonality, and cell-specific
adjustment factors. Factors with little data are shrunk towards 1, so low-volume cells follow the
citywide profile and high-volume cells follow their own history.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripwright.operators.demand import hourly_pickups, with_hour_start
from tripwright.operators.explore import CELL
from tripwright.scratch import materialize, materialize_with_metrics

_DAYS_PER_WEEK = 7
_SATURDAY = 5

# A slot is one hour of the forecast week. ``weekday`` is the offset from the week's first day.
_SLOT_COLUMNS = ["weekday", "hour"]

# Slot groupings that each get a per-cell adjustment factor, from coarse to fine.
_ADJUSTMENT_GROUPS = (["hour"], ["is_weekend"], ["hour", "is_weekend"])

# Pseudo-count added to both observed and expected pickups to shrink each factor towards 1.
_PRIOR_PICKUPS = 30.0

# Counts above this multiple of the cell's mean on other days, plus a noise margin, are outliers.
_SPIKE_FACTOR = 3.0
_SPIKE_SIGMAS = 5.0


def forecast_week(trips: DataFrame, start: date, lookback_weeks: int = 4) -> DataFrame:
    """Forecast the 168 hours from ``start`` for every cell that had a pickup before it.

    All earlier trips are used. Those in the last ``lookback_weeks`` have full weight and determine
    the citywide total, while older trips' weights decay with each week. ``hour_mean``, the simple
    mean for that hour over the lookback period, and ``actual_pickups`` are included for comparison.
    """
    start_epoch_day = (start - date(1970, 1, 1)).days
    lookback_days = lookback_weeks * _DAYS_PER_WEEK
    day_offset = F.col("offset")
    counts = materialize(hourly_pickups(trips)).withColumn(
        "offset", F.col("day") - start_epoch_day
    )
    history, totals = materialize_with_metrics(
        _aggregate_by_slot(counts.filter(day_offset < 0), lookback_days),
        pickups=F.sum("pickups"),
        usual=F.sum("usual"),
    )

    # The broadcast table has 168 rows, and every window below is bounded by one cell's 168 rows.
    slot_shares = _citywide_slot_shares(history, start, totals["usual"] or 1.0)
    cell_slots = (
        _expand_to_slots(counts.filter(day_offset < 0).select(*CELL).distinct())
        .join(F.broadcast(slot_shares), _SLOT_COLUMNS)
        .join(history, [*CELL, *_SLOT_COLUMNS], "left")
        .fillna(0, subset=["pickups", "usual"])
        .repartition(*CELL)
        .withColumn("hour_mean", _sum_over("pickups", *CELL, "hour") / lookback_days)
        .withColumn("expected", _sum_over("usual", *CELL) * F.col("share"))
    )
    for group_cols in _ADJUSTMENT_GROUPS:
        cell_slots = cell_slots.withColumn(
            "expected", _adjust_to_group("expected", *CELL, *group_cols)
        )

    # Redistribute the volume clipped from outliers across all cells to preserve the weekly total.
    weekly_scale = (
        totals["pickups"] / totals["usual"] / lookback_weeks if totals["usual"] else 0.0
    )
    actuals = counts.withColumnRenamed("pickups", "actual_pickups").filter(
        day_offset >= 0
    )
    return (
        cell_slots.withColumn("day", F.col("weekday") + start_epoch_day)
        .join(actuals, [*CELL, "day", "hour"], "left")
        .fillna(0, subset=["actual_pickups"])
        .transform(with_hour_start)
        .withColumn("forecast_pickups", F.col("expected") * weekly_scale)
        .select(*CELL, "hour_start", "actual_pickups", "hour_mean", "forecast_pickups")
    )


def _sum_over(value_col: str, *partition_cols: str) -> Column:
    return F.sum(value_col).over(Window.partitionBy(*partition_cols))


def _adjust_to_group(expected_col: str, *group_cols: str) -> Column:
    """Scale ``expected_col`` by its group's smoothed ratio of observed to expected pickups."""
    observed = _sum_over("usual", *group_cols) + _PRIOR_PICKUPS
    return (
        F.col(expected_col)
        * observed
        / (_sum_over(expected_col, *group_cols) + _PRIOR_PICKUPS)
    )


def _expand_to_slots(df: DataFrame) -> DataFrame:
    daily_df = df.selectExpr(
        "*", f"explode(sequence(0, {_DAYS_PER_WEEK - 1})) AS weekday"
    )
    return daily_df.selectExpr("*", "explode(sequence(0, 23)) AS hour")


def _aggregate_by_slot(counts: DataFrame, lookback_days: int) -> DataFrame:
    """Sum pickups per cell and slot.

    ``pickups`` covers the lookback period. ``usual`` covers all history, weighted by recency and
    with outliers clipped.
    """
    weeks_before_lookback = F.ceil((-F.col("offset") - lookback_days) / _DAYS_PER_WEEK)
    weight = F.when(
        weeks_before_lookback > 0, 1 / (1 + weeks_before_lookback) ** 2
    ).otherwise(1.0)
    other_days_mean = (_sum_over("weighted", *CELL, "hour") - F.col("weighted")) / (
        lookback_days - 1
    )
    outlier_cap = _SPIKE_FACTOR * other_days_mean + _SPIKE_SIGMAS * F.sqrt(
        other_days_mean + 0.25
    )
    recent_pickups = F.when(weeks_before_lookback > 0, 0).otherwise(F.col("pickups"))
    return (
        counts.withColumn("weighted", weight * F.col("pickups"))
        .withColumn("usual", weight * F.least("pickups", outlier_cap))
        .groupBy(
            *CELL, F.pmod("offset", F.lit(_DAYS_PER_WEEK)).alias("weekday"), "hour"
        )
        .agg(F.sum(recent_pickups).alias("pickups"), F.sum("usual").alias("usual"))
    )


def _citywide_slot_shares(history: DataFrame, start: date, total: float) -> DataFrame:
    """Return each slot's ``share`` of citywide pickups."""
    slot_totals = history.groupBy(*_SLOT_COLUMNS).agg(F.sum("usual").alias("usual"))
    return (
        _expand_to_slots(history.sparkSession.range(1, numPartitions=1))
        .join(slot_totals, _SLOT_COLUMNS, "left")
        .fillna(0.0, subset=["usual"])
        .withColumn(
            "is_weekend",
            (F.col("weekday") + start.weekday()) % _DAYS_PER_WEEK >= _SATURDAY,
        )
        .withColumn("expected", _sum_over("usual", "hour") / _DAYS_PER_WEEK)
        .withColumn("expected", _adjust_to_group("expected", "hour", "is_weekend"))
        .withColumn("expected", _adjust_to_group("expected", *_SLOT_COLUMNS))
        .select(
            *_SLOT_COLUMNS, "is_weekend", (F.col("expected") / total).alias("share")
        )
    )

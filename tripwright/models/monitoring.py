"""Model monitoring for retraining decisions: feature drift, prediction bias and error by segment."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripwright.functions import geo, parsing
from tripwright.models import trip_time
from tripwright.models.evaluation import prepare_examples, is_pickup_before
from tripwright.models.trip_time import FEATURES, LABEL_COLUMN
from tripwright.operators.cleaning import DROPOFF, PICKUP, ROUTE, km_band, route_cells

ZONE_DEGREES = 0.05

# Added to each bin's count to keep the PSI finite when a bin is empty in one of the datasets.
_SMOOTHING_COUNT = 0.5


def feature_drift(history: DataFrame, live: DataFrame) -> DataFrame:
    """Measure per-feature drift between the training data and live inputs.

    Both inputs must contain the model's features. ``psi`` is the population stability index, where
    0.1 is a moderate shift and 0.25 a large one. ``moved_share`` is the total variation distance:
    the fraction of live trips that would have to change bins for the distributions to match.
    """
    bin_exprs = {
        "hour": F.col("pick_up_hour").cast("string"),
        "km": km_band().cast("string"),
        "pickup_zone": F.concat_ws(",", *geo.cell(*PICKUP, cell_degrees=ZONE_DEGREES)),
        "dropoff_zone": F.concat_ws(
            ",", *geo.cell(*DROPOFF, cell_degrees=ZONE_DEGREES)
        ),
    }
    bin_structs = (
        F.struct(F.lit(name).alias("feature"), expr.alias("bin"))
        for name, expr in bin_exprs.items()
    )
    combined_df = history.select(*FEATURES, F.lit(False).alias("is_live")).unionByName(
        live.select(*FEATURES, F.lit(True).alias("is_live"))
    )

    def smoothed_share(count_col: str) -> Column:
        smoothed_count = F.col(count_col) + _SMOOTHING_COUNT
        return smoothed_count / F.sum(smoothed_count).over(
            Window.partitionBy("feature")
        )

    share_diff = F.col("live_share") - F.col("past_share")
    return (
        combined_df.select("is_live", F.inline(F.array(*bin_structs)))
        .groupBy("feature", "bin")
        .agg(
            F.count_if(~F.col("is_live")).alias("past"),
            F.count_if("is_live").alias("live"),
        )
        .withColumns(
            {"past_share": smoothed_share("past"), "live_share": smoothed_share("live")}
        )
        .groupBy("feature")
        .agg(
            F.count("*").alias("bins"),
            F.sum("past").alias("past_trips"),
            F.sum("live").alias("live_events"),
            F.sum(share_diff * F.log(F.col("live_share") / F.col("past_share"))).alias(
                "psi"
            ),
            (F.sum(F.abs(share_diff)) / 2).alias("moved_share"),
        )
    )


def stored_prediction_bias(predictions: DataFrame, trips: DataFrame) -> DataFrame:
    """Compute the hourly bias of stored predictions against trips with the same route and hour.

    ``bias_minutes`` is the mean of predicted minus observed minutes over the ``checked``
    predictions, which are those with a matching trip. Both sides are aggregated by route and hour
    before the join.
    """
    pickup = geo.lat_lon("pick_location")
    dropoff = geo.lat_lon("drop_location")
    predicted_minutes = parsing.finite_or_null("predicted_timedelta")
    predicted_df = (
        predictions.filter(geo.is_valid_point(*pickup) & geo.is_valid_point(*dropoff))
        .filter(F.col("at_hour").between(0, 23) & predicted_minutes.isNotNull())
        .groupBy("at_hour", *geo.cell(*pickup, "from"), *geo.cell(*dropoff, "to"))
        .agg(F.count("*").alias("n"), F.sum(predicted_minutes).alias("predicted"))
    )
    observed_df = trips.groupBy(
        F.col("pick_up_hour").alias("at_hour"), *route_cells()
    ).agg(F.avg(LABEL_COLUMN).alias("observed"))
    matched_count = F.sum(F.when(F.isnotnull("observed"), F.col("n")))
    total_error = F.sum(F.col("predicted") - F.col("observed") * F.col("n"))
    return (
        predicted_df.join(observed_df, ["at_hour", *ROUTE], "left")
        .groupBy("at_hour")
        .agg(
            F.sum("n").alias("predictions"),
            F.coalesce(matched_count, F.lit(0)).alias("checked"),
            (total_error / matched_count).alias("bias_minutes"),
        )
    )


def error_breakdown(trips: DataFrame, cutoff: date) -> DataFrame:
    """Report the tree's error on trips from ``cutoff`` on: by hour, by distance band and overall."""
    examples = prepare_examples(trips, is_pickup_before(cutoff).alias("is_train"))
    model = trip_time.fit_trip_time(examples.filter("is_train"))
    scored_df = trip_time.score_trips(model, examples.filter(~F.col("is_train")))
    hour = F.col("pick_up_hour")
    distance_band = F.col("km_band")
    return (
        scored_df.withColumn("km_band", km_band())
        .groupingSets([[hour], [distance_band], []], hour, distance_band)
        .agg(
            F.count("*").alias("trips"),
            F.avg(LABEL_COLUMN).alias("mean_minutes"),
            trip_time.mae(LABEL_COLUMN, "prediction").alias("mae"),
            F.avg(F.col("prediction") - F.col(LABEL_COLUMN)).alias("bias"),
        )
    )

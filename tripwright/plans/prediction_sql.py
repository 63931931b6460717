"""DuckDB reference SQL for the trip-time prediction checks that need no trained model."""

from tripwright.plans.sql_fragments import (
    COORDINATES,
    DROPOFF,
    EVENTS_CTE,
    FLATTENED_POINT_COLUMNS,
    PICKUP,
    ROUTE_COLUMNS,
    TRIPS_CTE,
    cell,
    in_service_area,
    metres,
    is_valid_point,
)

ROUTE_BASELINE_R_SQUARED = f"""
WITH {TRIPS_CTE},
routed AS (
  SELECT {ROUTE_COLUMNS}, pick_up_hour, minutes,
         CASE WHEN pickup_datetime < DATE '2023-03-27' THEN 'train' ELSE 'test' END AS split,
         CASE WHEN split = 'train' THEN minutes END AS known
  FROM trips
),
scored AS (
  SELECT *, minutes - coalesce(
              avg(known) OVER (PARTITION BY from_lat, from_lon, to_lat, to_lon, pick_up_hour),
              avg(known) OVER (PARTITION BY from_lat, from_lon, to_lat, to_lon),
              avg(known) OVER ()) AS error
  FROM routed
)
SELECT split, count(*) AS trips, 1 - avg(error * error) / nullif(var_pop(minutes), 0) AS r2,
       sqrt(avg(error * error)) AS rmse, avg(abs(error)) AS mae
FROM scored WHERE error IS NOT NULL
GROUP BY ALL
"""

LIVE_FEATURE_DRIFT = f"""
WITH {TRIPS_CTE}, {EVENTS_CTE},
asked AS (
  SELECT false AS is_live, pick_up_hour, {COORDINATES} FROM trips
  UNION ALL
  SELECT true, hour(event_time), {COORDINATES} FROM timed WHERE {in_service_area(*DROPOFF)}
),
counts AS (
  SELECT feature, bin, count(*) FILTER (NOT is_live) AS past, count(*) FILTER (is_live) AS live
  FROM (SELECT *, {cell(*PICKUP, "from", 0.05)}, {cell(*DROPOFF, "to", 0.05)} FROM asked),
       (VALUES ('hour', [pick_up_hour]), ('km', [floor({metres(*PICKUP, *DROPOFF)} / 1000)]),
               ('pickup_zone', [from_lat, from_lon]), ('dropoff_zone', [to_lat, to_lon])
       ) v(feature, bin)
  GROUP BY ALL
),
shares AS (
  SELECT *, (past + 0.5) / sum(past + 0.5) OVER (PARTITION BY feature) AS p,
            (live + 0.5) / sum(live + 0.5) OVER (PARTITION BY feature) AS q
  FROM counts
)
SELECT feature, count(*) AS bins, sum(past)::BIGINT AS past_trips, sum(live)::BIGINT AS live_events,
       sum((q - p) * ln(q / p)) AS psi, sum(abs(q - p)) / 2 AS moved_share
FROM shares GROUP BY ALL
"""

STORED_PREDICTION_BIAS = f"""
WITH {TRIPS_CTE},
observed AS (
  SELECT pick_up_hour AS at_hour, {ROUTE_COLUMNS}, avg(minutes) AS usual FROM trips GROUP BY ALL
),
predicted AS (
  SELECT *, {cell("pick_lat", "pick_lon", "from")}, {cell("drop_lat", "drop_lon", "to")}
  FROM (SELECT *, {FLATTENED_POINT_COLUMNS} FROM prediction_docs)
  WHERE {is_valid_point("pick_lat", "pick_lon")} AND {is_valid_point("drop_lat", "drop_lon")}
    AND at_hour BETWEEN 0 AND 23 AND isfinite(predicted_timedelta)
)
SELECT at_hour, count(*) AS predictions, count(usual) AS checked,
       avg(predicted_timedelta - usual) AS bias_minutes
FROM predicted LEFT JOIN observed USING (at_hour, from_lat, from_lon, to_lat, to_lon)
GROUP BY ALL
"""

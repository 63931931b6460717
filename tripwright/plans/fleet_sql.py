"""DuckDB SQL for fleet utilisation, vehicle movements and carpooling."""

from tripwright.plans.sql_fragments import (
    DROPOFF,
    PICKUP,
    ROUTE_COLUMNS,
    TRIPS_CTE,
    cell,
    metres,
)

TRIPS_IN_PROGRESS = f"""
WITH {TRIPS_CTE},
minutes AS (
  SELECT passengers, pickup_datetime,
         unnest(range(date_trunc('minute', pickup_datetime), dropoff_datetime, INTERVAL 1 MINUTE))
           AS minute_start
  FROM trips
)
SELECT minute_start, count(*) AS trips, sum(passengers)::BIGINT AS passengers
FROM minutes WHERE minute_start >= pickup_datetime
GROUP BY ALL
"""

FLEET_IMBALANCE = f"""
WITH {TRIPS_CTE},
ends AS (
  SELECT {cell(*PICKUP)}, date_trunc('hour', pickup_datetime) AS hour_start, -1 AS change FROM trips
  UNION ALL
  SELECT {cell(*DROPOFF)}, date_trunc('hour', dropoff_datetime), 1 FROM trips
),
hours AS (
  SELECT cell_lat, cell_lon, hour_start, count(*) FILTER (change < 0) AS pickups,
         count(*) FILTER (change > 0) AS dropoffs, sum(change)::BIGINT AS net_arrivals
  FROM ends GROUP BY ALL
)
SELECT *, (sum(net_arrivals) OVER (PARTITION BY cell_lat, cell_lon, hour_start::DATE
                                   ORDER BY hour_start))::BIGINT AS day_balance
FROM hours
"""

NEXT_PICKUP_WAIT = f"""
WITH {TRIPS_CTE},
pickups AS (SELECT {cell(*PICKUP)}, pickup_datetime, min(trip_id) AS next_trip_id
  FROM trips GROUP BY ALL),
dropoffs AS (SELECT trip_id, {cell(*DROPOFF)}, dropoff_datetime FROM trips)
SELECT trip_id, d.cell_lat, d.cell_lon, next_trip_id,
       date_diff('second', dropoff_datetime, pickup_datetime) AS wait_seconds
FROM dropoffs d ASOF LEFT JOIN pickups p
  ON p.cell_lat = d.cell_lat AND p.cell_lon = d.cell_lon AND d.dropoff_datetime <= p.pickup_datetime
"""

TRAVEL_TIME_REACH = f"""
WITH RECURSIVE {TRIPS_CTE},
links AS MATERIALIZED (
  SELECT * FROM (SELECT {ROUTE_COLUMNS}, avg(minutes) AS minutes FROM trips GROUP BY ALL)
  WHERE (from_lat, from_lon) <> (to_lat, to_lon)
),
origin AS (SELECT {cell("40.74861::DOUBLE", "-73.98441::DOUBLE")}),
steps AS MATERIALIZED (
  SELECT * FROM links
  UNION SELECT to_lat, to_lon, to_lat, to_lon, 0 FROM links
  UNION SELECT cell_lat, cell_lon, cell_lat, cell_lon, 0 FROM origin
),
passes AS (
  SELECT cell_lat, cell_lon, 0::DOUBLE AS total FROM origin
  UNION ALL
  SELECT to_lat, to_lon, best
  FROM (SELECT to_lat, to_lon, min(total + minutes) AS best, min(total) FILTER (minutes = 0) AS was
        FROM passes JOIN steps ON from_lat = cell_lat AND from_lon = cell_lon
        GROUP BY to_lat, to_lon)
  QUALIFY bool_or(was IS NULL OR best < was) OVER ()
),
direct AS (
  SELECT to_lat AS cell_lat, to_lon AS cell_lon, minutes
  FROM links JOIN origin ON from_lat = origin.cell_lat AND from_lon = origin.cell_lon
)
SELECT cell_lat, cell_lon, min(total) AS best_minutes, min(minutes) AS direct_minutes
FROM passes LEFT JOIN direct USING (cell_lat, cell_lon)
GROUP BY ALL
"""

COMPATIBLE_TRIPS = f"""{TRIPS_CTE},
rides AS MATERIALIZED (SELECT * FROM trips),
compatible AS (
  SELECT a.trip_id, b.trip_id AS other_id,
         {metres(*(f"{side}.{name}" for side in "ab" for name in PICKUP))} AS pickup_m,
         {metres(*(f"{side}.{name}" for side in "ab" for name in DROPOFF))} AS dropoff_m,
         pickup_m + dropoff_m AS gap_m
  FROM rides a JOIN rides b
    ON b.pickup_datetime BETWEEN a.pickup_datetime - INTERVAL 300 SECONDS
                             AND a.pickup_datetime + INTERVAL 300 SECONDS
  WHERE a.trip_id <> b.trip_id AND round(pickup_m, 3) <= 300 AND round(dropoff_m, 3) <= 500
)"""

CARPOOL_PARTNERS = f"""
WITH {COMPATIBLE_TRIPS}
SELECT trip_id, count(*) OVER (PARTITION BY trip_id) AS partners, other_id AS best_trip_id, gap_m
FROM compatible
QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY round(gap_m, 3), other_id) = 1
"""

CARPOOL_SAVINGS = f"""
WITH {TRIPS_CTE},
pools AS (
  SELECT {ROUTE_COLUMNS}, time_bucket(INTERVAL 10 MINUTES, pickup_datetime) AS slot, count(*) AS size,
         sum(CASE WHEN passengers > 0 THEN passengers ELSE 1 END) AS riders
  FROM trips GROUP BY ALL
)
SELECT *, 1 - vehicles / trips AS saved_share
FROM (
  SELECT slot::DATE AS pickup_date, sum(size)::BIGINT AS trips,
         coalesce(sum(size) FILTER (size >= 2), 0)::BIGINT AS pooled_trips,
         sum(least(ceil(riders / 4), size))::BIGINT AS vehicles
  FROM pools GROUP BY ALL
)
"""

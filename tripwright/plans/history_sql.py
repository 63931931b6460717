"""DuckDB SQL for the historical trip reports."""

from tripwright.plans.sql_fragments import (
    COORDINATES,
    DROPOFF,
    PICKUP,
    ROUTE_COLUMNS,
    TOTAL_DISTANCE,
    TRIPS_CTE,
    VENDOR,
    cell,
    metres,
)

PREPARE_TRAINING_SET = f"""
WITH {TRIPS_CTE}
SELECT trip_id, pick_up_hour, passengers AS passenger_count, {COORDINATES}, minutes AS time_delta
FROM trips
"""

HISTORY_HOURLY_PROFILE = f"""
WITH {TRIPS_CTE}
SELECT isodow(pickup_datetime)::INTEGER AS weekday, pick_up_hour, measure, count(value) AS n,
       avg(value) AS mean_value, min(value) AS min_value, max(value) AS max_value
FROM trips,
     (VALUES ('minutes', minutes), ('distance', trip_distance),
       ('passengers', passengers)) m(measure, value)
GROUP BY ALL
"""

VENDOR_DAILY_SUMMARY = f"""
WITH {TRIPS_CTE}
SELECT ['vendor_day', 'vendor', 'day', 'all'][grouping(vendor, pickup_date) + 1] AS grain,
       vendor, pickup_date, count(*) AS trips, sum(passengers)::BIGINT AS passengers,
       {TOTAL_DISTANCE} AS total_miles, avg(minutes) AS mean_minutes
FROM (SELECT *, {VENDOR} AS vendor, pickup_datetime::DATE AS pickup_date FROM trips)
GROUP BY CUBE (vendor, pickup_date)
HAVING count(*) > 0
"""

ROUTE_FLOWS = f"""
WITH {TRIPS_CTE}
SELECT {ROUTE_COLUMNS}, count(*) AS trips, sum(passengers)::BIGINT AS passengers,
       avg(minutes) AS mean_minutes, median(minutes) AS median_minutes
FROM trips GROUP BY ALL
"""

TOP_ROUTES_PER_HOUR = f"""
WITH {TRIPS_CTE},
counts AS (SELECT pick_up_hour, {ROUTE_COLUMNS}, count(*) AS trips FROM trips GROUP BY ALL),
shares AS (SELECT *, trips / sum(trips) OVER (PARTITION BY pick_up_hour) AS share FROM counts)
SELECT pick_up_hour,
       row_number() OVER (PARTITION BY pick_up_hour
                          ORDER BY trips DESC, from_lat, from_lon, to_lat,
                            to_lon)::INTEGER AS route_rank,
       from_lat, from_lon, to_lat, to_lon, trips, share
FROM shares WHERE (from_lat, from_lon) <> (to_lat, to_lon)
QUALIFY route_rank <= 5
"""

TRAFFIC_SPEED_MAP = f"""
WITH {TRIPS_CTE},
speeds AS (
  SELECT {cell(*PICKUP)}, pick_up_hour, trip_distance / (trip_seconds / 3600) AS mph
  FROM trips WHERE trip_distance > 0
),
usual AS (SELECT cell_lat, cell_lon, median(mph) AS usual_mph FROM speeds GROUP BY ALL)
SELECT cell_lat, cell_lon, pick_up_hour, count(*) AS trips, median(mph) AS median_mph,
       any_value(usual_mph) / median(mph) AS slowdown
FROM speeds JOIN usual USING (cell_lat, cell_lon)
GROUP BY cell_lat, cell_lon, pick_up_hour
"""

TRIP_TIME_OUTLIERS = f"""
WITH {TRIPS_CTE},
banded AS (
  SELECT trip_id, floor({metres(*PICKUP, *DROPOFF)} / 1000)::INTEGER AS km_band, trip_seconds
  FROM trips
),
quartiles AS (
  SELECT km_band,
         list_sort(list(trip_seconds))[ceil(count(*) / 4)::BIGINT] AS q1_seconds,
         list_sort(list(trip_seconds))[ceil(3 * count(*) / 4)::BIGINT] AS q3_seconds
  FROM banded GROUP BY km_band HAVING count(*) >= 8
)
SELECT trip_id, km_band, trip_seconds, q1_seconds, q3_seconds,
       CASE WHEN trip_seconds > q3_seconds + 1.5 * (q3_seconds - q1_seconds) THEN 'slow'
            WHEN trip_seconds < q1_seconds - 1.5 * (q3_seconds - q1_seconds)
              THEN 'fast' END AS verdict
FROM banded JOIN quartiles USING (km_band)
WHERE verdict IS NOT NULL
"""

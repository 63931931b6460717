"""DuckDB SQL for the expected streaming results once all input has been processed."""

from tripwright import schemas
from tripwright.plans.sql_fragments import (
    DROPOFF,
    EVENTS_CTE,
    LINES_CTE,
    PICKUP,
    SEARCHES_CTE,
    TOTAL_DISTANCE,
    USER_KEY,
    cell,
    clean_trips,
    decoded,
    event_time,
    in_geofence,
    metres,
    number,
    is_valid_point,
)

_FIVE_MINUTE_BUCKET = "time_bucket(INTERVAL 5 MINUTES, event_time)"

STREAM_EVENT_HISTOGRAM = f"""
WITH {EVENTS_CTE}
SELECT topic, {_FIVE_MINUTE_BUCKET} AS window_start, count(*) AS events,
       {TOTAL_DISTANCE} AS total_distance
FROM timed GROUP BY ALL
"""

STREAM_BUSIEST_CELLS = f"""
WITH {EVENTS_CTE},
counts AS (
  SELECT {_FIVE_MINUTE_BUCKET} - to_minutes(back) AS window_start, {cell(*PICKUP)}, count(*) AS events
  FROM timed, (VALUES (0), (5), (10)) v(back) GROUP BY ALL
)
SELECT window_start,
       row_number() OVER (PARTITION BY window_start ORDER BY events DESC, cell_lat,
         cell_lon)::INTEGER
         AS cell_rank,
       cell_lat, cell_lon, events
FROM counts QUALIFY cell_rank <= 3
"""

STREAM_SEARCH_ALERTS = f"""
WITH {decoded("clean_messages", schemas.EVENT_FIELDS)}, {SEARCHES_CTE},
timed AS (SELECT DISTINCT *, {event_time("timestamp")} AS event_time FROM decoded),
points AS MATERIALIZED (
  SELECT topic AS index_name, event_time, geo_field, lat, lon
  FROM timed, (VALUES ('pick_location', {number(PICKUP[0])}, {number(PICKUP[1])}),
                      ('drop_location', {number(DROPOFF[0])}, {number(DROPOFF[1])})) v(geo_field,
                        lat, lon)
  WHERE event_time IS NOT NULL AND {is_valid_point("lat", "lon")}
)
SELECT search_id, date_trunc('hour', event_time) AS hour_start, count(*) AS matches,
       min(distance_m) AS nearest_m, min(event_time) AS first_match
FROM (SELECT *, {metres("lat", "lon", "centre_lat", "centre_lon")} AS distance_m
      FROM searches JOIN points USING (index_name, geo_field))
WHERE round(distance_m, 3) <= round(radius_m, 3)
GROUP BY ALL
"""

STREAM_GEOFENCE_COUNTS = f"""
WITH {EVENTS_CTE}
SELECT fence_id, date_trunc('hour', event_time) AS hour_start,
       count(*) FILTER (topic = 'cars') AS cars, count(*) FILTER (topic = 'users') AS requests
FROM timed JOIN geofences ON {in_geofence(*PICKUP)}
WHERE topic IN ('cars', 'users')
GROUP BY ALL
"""

STREAM_DAILY_TRIP_SUMMARY = f"""
WITH {LINES_CTE}, {clean_trips("records")}
SELECT pickup_datetime::DATE AS pickup_date, count(*) AS trips, sum(minutes) AS total_minutes,
       max(minutes) AS max_minutes, count(DISTINCT file_name) AS files, max(read_at) AS last_read_at
FROM trips GROUP BY ALL
"""

_REQUESTS_CTE = f"""
requests AS (
  SELECT *, {USER_KEY} AS user_key FROM user_docs
  WHERE user_key IS NOT NULL AND event_time IS NOT NULL
)"""

STREAM_LATEST_USER_POSITION = f"""
WITH {_REQUESTS_CTE}
SELECT user_key, doc_id, event_time, pick_location.lat AS pick_lat, pick_location.lon AS pick_lon,
       count(*) OVER (PARTITION BY user_key) AS reports,
       min(event_time) OVER (PARTITION BY user_key) AS first_seen
FROM requests WHERE {is_valid_point("pick_location.lat", "pick_location.lon")}
QUALIFY row_number() OVER (PARTITION BY user_key ORDER BY event_time DESC, doc_id DESC) = 1
"""

STREAM_USER_SESSIONS = f"""
WITH {_REQUESTS_CTE},
marked AS (
  SELECT *, coalesce(event_time - INTERVAL 1800 SECONDS > lag(event_time) OVER (
              PARTITION BY user_key ORDER BY event_time), true) AS opens
  FROM requests
),
numbered AS (
  SELECT *, sum(opens::INTEGER) OVER (PARTITION BY user_key ORDER BY event_time) AS session_no
  FROM marked
)
SELECT user_key, min(event_time) AS session_start, max(event_time) AS session_end,
       count(*) AS requests, {TOTAL_DISTANCE} AS total_distance
FROM numbered GROUP BY user_key, session_no
"""

STREAM_CARS_NEAR_USERS = f"""
WITH {EVENTS_CTE},
users AS MATERIALIZED (SELECT * FROM timed WHERE topic = 'users'),
cars AS MATERIALIZED (SELECT * FROM timed WHERE topic = 'cars'),
near AS (
  SELECT u.msg_partition, u.msg_offset,
         {metres(*(f"{side}.{name}" for side in "uc" for name in PICKUP))} AS distance_m
  FROM users u JOIN cars c
    ON c.event_time BETWEEN u.event_time - INTERVAL 120 SECONDS
      AND u.event_time + INTERVAL 120 SECONDS
  WHERE round(distance_m, 3) <= 500
)
SELECT msg_partition, msg_offset, event_time, count(distance_m) AS cars_near,
       min(distance_m) AS nearest_m
FROM users LEFT JOIN near USING (msg_partition, msg_offset)
GROUP BY ALL
"""

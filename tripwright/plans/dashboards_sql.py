"""DuckDB reference SQL for the dashboard queries."""

from tripwright.functions.geohash import ALPHABET
from tripwright.plans.sql_fragments import (
    DOCUMENTS_CTE,
    TOTAL_DISTANCE,
    cell,
    finite_or_null,
    is_valid_point,
)

EVENT_TIME_HISTOGRAM = f"""
WITH {DOCUMENTS_CTE},
buckets AS (
  SELECT * FROM (VALUES ('stream_cars'), ('stream_users')) a(index_name),
       range(TIMESTAMP '2023-04-03 06:00', TIMESTAMP '2023-04-05 18:00',
         INTERVAL 15 MINUTES) b(bucket_start)
)
SELECT b.index_name, bucket_start, count(doc_id) AS events, {TOTAL_DISTANCE} AS total_distance
FROM buckets b LEFT JOIN docs d
  ON d.index_name = b.index_name AND time_bucket(INTERVAL 15 MINUTES, event_time) = bucket_start
GROUP BY ALL
"""

LOCATION_DENSITY = f"""
WITH {DOCUMENTS_CTE}
SELECT *, docs / sum(docs) OVER (PARTITION BY index_name, geo_field) AS share
FROM (SELECT index_name, geo_field, {cell("lat", "lon")}, count(*) AS docs FROM points GROUP BY ALL)
"""

# Bisect the coordinate ranges once per bit, longitude first, following the geohash definition.
GEOHASH_TILE_MAP = f"""
WITH RECURSIVE {DOCUMENTS_CTE},
halving AS (
  SELECT lat, lon, 0 AS bits, 0::BIGINT AS code, 0::DOUBLE AS mid_lat, 0::DOUBLE AS mid_lon
  FROM points WHERE index_name = 'stream_cars' AND geo_field = 'pick_location'
  UNION ALL
  SELECT lat, lon, bits + 1, code * 2 + upper_half::INTEGER,
         mid_lat + (bits % 2) * step * 45, mid_lon + (1 - bits % 2) * step * 90
  FROM (SELECT *, CASE WHEN bits % 2 = 0 THEN lon >= mid_lon ELSE lat >= mid_lat END AS upper_half,
               CASE WHEN upper_half THEN 1 ELSE -1 END / pow(2, bits // 2) AS step
        FROM halving WHERE bits < 35)
)
SELECT (bits // 5)::INTEGER AS zoom,
       array_to_string(
         ['{ALPHABET}'[((code >> (bits - 5 * n)) & 31) + 1] FOR n IN range(1, bits // 5 + 1)], ''
       ) AS tile,
       count(*) AS docs, avg(lat) AS centroid_lat, avg(lon) AS centroid_lon
FROM halving WHERE bits IN (20, 25, 30, 35)
GROUP BY ALL
"""

PREDICTED_MINUTES_BY_HOUR = f"""
SELECT at_hour, count(*) AS docs, count(minutes) AS predictions,
       avg(minutes) AS mean_minutes, min(minutes) AS min_minutes, max(minutes) AS max_minutes
FROM (SELECT at_hour, {finite_or_null("predicted_timedelta")} AS minutes FROM prediction_docs)
WHERE at_hour BETWEEN 0 AND 23
GROUP BY ALL
"""

STORED_PREDICTION_LOOKUP = f"""
WITH {DOCUMENTS_CTE},
routed AS MATERIALIZED (
  SELECT *, {cell("pick_lat", "pick_lon", "from")}, {cell("drop_lat", "drop_lon", "to")}
  FROM docs WHERE {is_valid_point("pick_lat", "pick_lon")} AND {is_valid_point("drop_lat", "drop_lon")}
),
matched AS (
  SELECT u.doc_id, p.predicted_timedelta,
         coalesce(p.at_hour = hour(u.event_time), false) AS same_hour
  FROM routed u JOIN routed p USING (from_lat, from_lon, to_lat, to_lon)
  WHERE u.index_name = 'stream_users' AND p.index_name = 'predictions'
    AND isfinite(p.predicted_timedelta)
  QUALIFY same_hour = max(same_hour) OVER (PARTITION BY u.doc_id)
)
SELECT doc_id,
       CASE max(same_hour) WHEN true THEN 'route_hour' WHEN false THEN 'route'
         ELSE 'none' END AS matched_on,
       count(predicted_timedelta) AS predictions, avg(predicted_timedelta) AS estimated_minutes
FROM user_docs LEFT JOIN matched USING (doc_id)
GROUP BY doc_id
"""

"""DuckDB reference SQL for the geospatial search queries."""

from tripwright.plans.sql_fragments import (
    CURRENT_CARS_CTE,
    DOCUMENTS_CTE,
    DROPOFF,
    PICKUP,
    POINT_COLUMNS,
    SEARCHES_CTE,
    TRIPS_CTE,
    distance_from_centre,
    in_geofence,
    metres,
    seconds,
    is_valid_point,
)

_DISTANCE_FROM_CENTRE = distance_from_centre("pick_lat", "pick_lon")
_WITHIN_TEN_MILES = "round(distance_m, 3) <= 16093.44"
_DISTANCE_RANK = "row_number() OVER (ORDER BY round(distance_m, 3), doc_id)::INTEGER"

NEARBY_VEHICLES = f"""
WITH {DOCUMENTS_CTE}
SELECT {_DISTANCE_RANK} AS hit_rank, doc_id, {POINT_COLUMNS}, trip_distance, event_time, distance_m,
       count(*) OVER () AS total_matches
FROM (SELECT *, {_DISTANCE_FROM_CENTRE} AS distance_m FROM docs WHERE index_name = 'stream_cars')
WHERE {_WITHIN_TEN_MILES}
QUALIFY hit_rank <= 3
"""

DOCUMENTS_WITHIN_RADIUS = f"""
WITH {DOCUMENTS_CTE}
SELECT index_name, doc_id, pick_lat, pick_lon, event_time, {_DISTANCE_FROM_CENTRE} AS distance_m
FROM docs WHERE index_name <> 'predictions' AND {_WITHIN_TEN_MILES}
"""

RADIUS_RING_COUNTS = f"""
WITH {DOCUMENTS_CTE},
measured AS (SELECT *, round({distance_from_centre("lat", "lon")} * 1000) AS mm FROM points),
rings AS (
  SELECT * FROM (VALUES ('stream_cars'), ('stream_users'), ('predictions')) a(index_name),
                (VALUES ('pick_location'), ('drop_location')) b(geo_field), range(1, 11) c(ring)
)
SELECT index_name, geo_field, ring::INTEGER AS ring,
       count(*) FILTER (mm <= ring * 1609344 AND (ring = 1 OR mm > (ring - 1) * 1609344))
         AS in_ring,
       count(*) FILTER (mm <= ring * 1609344) AS within_ring
FROM rings LEFT JOIN measured USING (index_name, geo_field)
GROUP BY ALL
"""

SAVED_SEARCH_HITS = f"""
WITH {DOCUMENTS_CTE}, {SEARCHES_CTE},
matches AS (
  SELECT search_id, doc_id, coalesce(max_hits, 3) AS wanted,
         {metres("lat", "lon", "centre_lat", "centre_lon")} AS distance_m,
         row_number() OVER (PARTITION BY search_id ORDER BY round(distance_m, 3),
           doc_id) AS hit_rank
  FROM searches JOIN points USING (index_name, geo_field)
  WHERE round(distance_m, 3) <= round(radius_m, 3)
)
SELECT s.search_id, coalesce(hit_rank, 0)::INTEGER AS hit_rank, doc_id, distance_m,
       (SELECT count(*) FROM matches m WHERE m.search_id = s.search_id) AS total_matches
FROM searches s LEFT JOIN (SELECT * FROM matches WHERE hit_rank <= wanted) USING (search_id)
WHERE index_name IN ('stream_cars', 'stream_users', 'predictions')
"""

SEARCH_AFTER_UPSERTS = f"""
WITH {CURRENT_CARS_CTE}
SELECT {_DISTANCE_RANK} AS hit_rank, doc_id, write_seq, pick_lat, pick_lon, distance_m,
       count(*) OVER () AS total_matches
FROM (SELECT *, {_DISTANCE_FROM_CENTRE} AS distance_m FROM current_cars)
WHERE {_WITHIN_TEN_MILES}
QUALIFY hit_rank <= 3
"""

NEAREST_CARS_PER_USER = f"""
WITH {DOCUMENTS_CTE},
located AS MATERIALIZED (SELECT * FROM docs WHERE {is_valid_point("pick_lat", "pick_lon")}),
candidates AS (
  SELECT u.doc_id AS user_doc_id, c.doc_id AS car_doc_id,
         {metres("u.pick_lat", "u.pick_lon", "c.pick_lat", "c.pick_lon")} AS distance_m,
         {seconds("c.event_time", "u.event_time")} AS age_seconds
  FROM located u JOIN located c
    ON c.event_time BETWEEN u.event_time - INTERVAL 300 SECONDS AND u.event_time
  WHERE u.index_name = 'stream_users' AND c.index_name = 'stream_cars'
)
SELECT user_doc_id,
       row_number() OVER (PARTITION BY user_doc_id ORDER BY round(distance_m, 3),
         car_doc_id)::INTEGER
         AS hit_rank,
       car_doc_id, distance_m, age_seconds
FROM candidates WHERE {_WITHIN_TEN_MILES}
QUALIFY hit_rank <= 3
"""

GEOFENCE_TRIP_COUNTS = f"""
WITH {TRIPS_CTE}
SELECT fence_id, fence_name,
       count(*) FILTER ({in_geofence(*PICKUP)}) AS pickups,
       count(*) FILTER ({in_geofence(*DROPOFF)}) AS dropoffs,
       count(*) FILTER ({in_geofence(*PICKUP)} AND {in_geofence(*DROPOFF)}) AS both_ends
FROM geofences LEFT JOIN typed_trips ON true
GROUP BY ALL
"""

GEOFENCE_FLOWS = f"""
WITH {TRIPS_CTE},
starts AS (SELECT trip_id, minutes, fence_id FROM trips JOIN geofences ON {in_geofence(*PICKUP)}),
ends AS (SELECT trip_id, fence_id FROM trips JOIN geofences ON {in_geofence(*DROPOFF)})
SELECT starts.fence_id AS from_fence_id, ends.fence_id AS to_fence_id,
       count(*) AS trips, avg(minutes) AS mean_minutes
FROM starts JOIN ends USING (trip_id)
GROUP BY ALL
"""

"""DuckDB SQL for ride demand by location and time."""

from tripwright.plans.sql_fragments import (
    DOCUMENTS_CTE,
    PICKUP,
    TRIPS_CTE,
    cell,
    in_service_area,
    is_valid_point,
)

DEMAND_SPIKES = f"""
WITH {TRIPS_CTE},
counts AS (
  SELECT {cell(*PICKUP)}, date_trunc('hour', pickup_datetime) AS hour_start, count(*) AS pickups
  FROM trips GROUP BY ALL
),
compared AS (
  SELECT c.*, day, day + to_hours(hour(c.hour_start)) AS earlier_hour
  FROM counts c JOIN (SELECT DISTINCT hour_start::DATE AS day FROM counts)
    ON day BETWEEN c.hour_start::DATE - 7 AND c.hour_start::DATE - 1
)
SELECT c.cell_lat, c.cell_lon, c.hour_start, c.pickups, avg(coalesce(e.pickups, 0)) AS usual_pickups
FROM compared c LEFT JOIN counts e
  ON e.cell_lat = c.cell_lat AND e.cell_lon = c.cell_lon AND e.hour_start = c.earlier_hour
GROUP BY ALL
HAVING c.pickups >= 3 AND c.pickups * count(*) > 3 * sum(coalesce(e.pickups, 0))
"""

LIVE_VS_HISTORY_DEMAND = f"""
WITH {TRIPS_CTE},
live AS (
  SELECT {cell("pick_location.lat", "pick_location.lon")}, count(*) AS requests
  FROM user_docs WHERE {in_service_area("pick_location.lat", "pick_location.lon")} GROUP BY ALL
),
past AS (SELECT {cell(*PICKUP)}, count(*) AS pickups FROM trips GROUP BY ALL)
SELECT cell_lat, cell_lon, coalesce(requests, 0) AS live_requests,
       coalesce(pickups, 0) AS past_trips,
       live_requests / sum(requests) OVER () AS live_share,
       past_trips / sum(pickups) OVER () AS past_share,
       live_share / nullif(past_share, 0) AS lift
FROM live FULL JOIN past USING (cell_lat, cell_lon)
"""

SUPPLY_AND_DEMAND = f"""
WITH {DOCUMENTS_CTE}
SELECT *, greatest(requests - cars, 0) AS shortfall, requests / nullif(cars, 0) AS requests_per_car
FROM (
  SELECT {cell("pick_lat", "pick_lon")}, date_trunc('hour', event_time) AS hour_start,
         count(*) FILTER (index_name = 'stream_cars') AS cars,
         count(*) FILTER (index_name = 'stream_users') AS requests,
         coalesce(sum(seat_available) FILTER (seat_available > 0), 0)::BIGINT AS free_seats
  FROM docs WHERE event_time IS NOT NULL AND {is_valid_point("pick_lat", "pick_lon")}
  GROUP BY ALL
)
"""

PICKUP_HOTSPOTS = f"""
WITH RECURSIVE {TRIPS_CTE},
dense AS MATERIALIZED (
  SELECT {cell(*PICKUP, degrees=0.002)}, count(*) AS pickups FROM trips GROUP BY ALL
  HAVING pickups >= 2 AND pickups * 2000 >= (SELECT count(*) FROM trips)
),
links AS MATERIALIZED (
  SELECT a.cell_lat, a.cell_lon, b.cell_lat AS next_lat, b.cell_lon AS next_lon
  FROM dense a JOIN dense b ON abs(a.cell_lat - b.cell_lat) <= 1
    AND abs(a.cell_lon - b.cell_lon) <= 1
),
reached AS (
  SELECT cell_lat AS start_lat, cell_lon AS start_lon, cell_lat, cell_lon FROM dense
  UNION
  SELECT start_lat, start_lon, next_lat, next_lon FROM reached JOIN links USING (cell_lat, cell_lon)
),
named AS (SELECT cell_lat, cell_lon, min([start_lat, start_lon]) AS least_cell
  FROM reached GROUP BY ALL)
SELECT cell_lat, cell_lon, pickups, least_cell[1] AS hotspot_lat, least_cell[2] AS hotspot_lon,
       count(*) OVER hotspot AS hotspot_cells,
       (sum(pickups) OVER hotspot)::BIGINT AS hotspot_pickups
FROM dense JOIN named USING (cell_lat, cell_lon)
WINDOW hotspot AS (PARTITION BY least_cell)
"""

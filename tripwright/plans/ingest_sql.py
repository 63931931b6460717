"""DuckDB SQL for the expected output of the file and event ingestion jobs."""

from tripwright import schemas
from tripwright.plans.sql_fragments import (
    COORDINATES,
    EVENTS_CTE,
    LINES_CTE,
    PICKUP,
    decoded,
    build_select_list,
    event_time,
    distance_from_centre,
    in_service_area,
    typed,
)

_LIVE_TOPIC_FILTER = "topic IN ('cars', 'users')"

LOAD_TRIP_FILES = f"""
WITH {LINES_CTE}
SELECT *, pickup_datetime::DATE AS pickup_date
FROM (SELECT file_name, line_no, {build_select_list(typed, schemas.TRIP_COLUMNS)} FROM records)
"""

CLEAN_EVENT_STREAM = f"""
WITH {EVENTS_CTE}
SELECT topic AS source_topic, msg_partition, msg_offset, 'stream_cars' AS topic,
       timestamp AS event_timestamp, trip_distance, {COORDINATES}
FROM events WHERE events.{_LIVE_TOPIC_FILTER}
"""

QUARANTINE_BAD_MESSAGES = f"""
WITH {EVENTS_CTE}
SELECT DISTINCT topic, msg_partition, msg_offset, message_ts,
       CASE WHEN payload IS NULL OR trim(payload, ' ') = '' THEN 'empty'
            WHEN NOT is_object THEN 'malformed'
            WHEN timestamp IS NULL THEN 'no_timestamp'
            WHEN pickup_latitude IS NULL OR pickup_longitude IS NULL THEN 'no_pickup'
            WHEN NOT {in_service_area(*PICKUP)} THEN 'outside_area' END AS reason,
       payload
FROM typed_events WHERE {_LIVE_TOPIC_FILTER} AND reason IS NOT NULL
"""

STREAM_DROP_RETRIES = """
SELECT topic, msg_partition, msg_offset, message_ts, payload
FROM (SELECT DISTINCT * FROM raw_messages WHERE payload IS NOT NULL)
QUALIFY coalesce(message_ts - INTERVAL 600 SECONDS > lag(message_ts) OVER (
          PARTITION BY topic, payload ORDER BY message_ts, msg_partition, msg_offset), true)
"""


def _parse_archived_column(name: str) -> str:
    return (
        f"nullif({name}, '')"
        if name in schemas.STRING_COLUMNS + schemas.TIME_COLUMNS
        else typed(name)
    )


ARCHIVE_EVENTS_CSV = f"""
WITH {decoded("raw_messages", schemas.TRIP_COLUMNS)}
SELECT {build_select_list(_parse_archived_column, schemas.TRIP_COLUMNS)}
FROM (SELECT DISTINCT * FROM decoded WHERE is_object AND {_LIVE_TOPIC_FILTER})
"""

LIVE_EVENTS_TO_SEARCH = f"""
WITH {EVENTS_CTE},
measured AS (SELECT DISTINCT *, {distance_from_centre(*PICKUP)} AS distance_m FROM events
  WHERE {_LIVE_TOPIC_FILTER})
SELECT 'stream_' || topic AS index_name,
       row_number() OVER (PARTITION BY topic
                          ORDER BY round(distance_m, 3), msg_partition,
                            msg_offset)::INTEGER AS hit_rank,
       msg_partition, msg_offset, pickup_latitude AS pick_lat, pickup_longitude AS pick_lon,
       {event_time("timestamp")} AS event_time, distance_m,
       count(*) OVER (PARTITION BY topic) AS total_matches
FROM measured WHERE round(distance_m, 3) <= 16093.44
QUALIFY hit_rank <= 3
"""

# The exact payload serialisation is unspecified, so these two queries omit the ``payload`` column.
INGESTED_LINES = f"""
WITH {LINES_CTE}
SELECT file_name, line_no, 'cars' AS topic,
       strftime(read_at, '%Y-%m-%d %H:%M:%S.%f')[:23] AS event_timestamp, vendor_id,
       pickup_datetime,
       {build_select_list(typed, ["trip_distance", *schemas.COORDINATES])}
FROM records
"""

ROUTED_EVENTS = f"""
WITH {EVENTS_CTE}
SELECT events.topic AS source_topic, msg_partition, msg_offset, 'stream_' || events.topic AS topic,
       timestamp AS event_timestamp, pickup_longitude, pickup_latitude
FROM events WHERE events.{_LIVE_TOPIC_FILTER}
"""

"""DuckDB SQL for the expected contents of the document tables."""

from tripwright import schemas
from tripwright.plans.sql_fragments import (
    CURRENT_CARS_CTE,
    DOCUMENTS_CTE,
    FLATTENED_POINT_COLUMNS,
    POINT_COLUMNS,
    TOTAL_DISTANCE,
    cell,
    decoded,
    event_time,
    finite_or_null,
    number,
    is_valid_point,
    parse_integer,
)

_DOCUMENT_COLUMNS = f"""
       concat_ws('-', topic, msg_partition, msg_offset) AS doc_id, topic AS index_name,
       topic[:-2] AS doc_type,
       {number("pickup_latitude")} AS pick_lat, {number("pickup_longitude")} AS pick_lon,
       {number("dropoff_latitude")} AS drop_lat, {number("dropoff_longitude")} AS drop_lon"""

INDEX_EVENT_STREAM = f"""
WITH {decoded("clean_messages", schemas.EVENT_FIELDS)}
SELECT DISTINCT {_DOCUMENT_COLUMNS}, {number("trip_distance")} AS trip_distance,
       {event_time("timestamp")} AS event_time,
       NULL::INTEGER AS seat_available, NULL::VARCHAR AS user_name
FROM decoded WHERE is_object AND topic IN ('stream_cars', 'stream_users')
"""

INDEX_PREDICTION_STREAM = f"""
WITH {decoded("prediction_messages", schemas.PREDICTION_FIELDS)}
SELECT DISTINCT {_DOCUMENT_COLUMNS}, {number("prediction_mins")} AS predicted_timedelta,
       {parse_integer("pick_up_hour")} AS at_hour
FROM decoded WHERE is_object AND topic = 'predictions'
"""

UPSERT_CAR_DOCUMENTS = f"""
WITH {CURRENT_CARS_CTE}
SELECT doc_id, {POINT_COLUMNS}, trip_distance, event_time, seat_available, write_seq,
       (SELECT count(DISTINCT write_seq) FROM car_doc_writes w WHERE w.doc_id = c.doc_id) AS writes,
       CASE WHEN write_seq IS NULL THEN 'kept'
            WHEN doc_id IN (SELECT doc_id FROM car_docs) THEN 'replaced'
            ELSE 'inserted' END AS outcome
FROM current_cars c
"""

STREAM_UPSERT_DOCUMENTS = f"""
WITH {CURRENT_CARS_CTE}
SELECT doc_id, write_seq, {POINT_COLUMNS}, trip_distance, event_time, seat_available
FROM current_cars WHERE write_seq IS NOT NULL
"""


def _is_null_or_valid_point(lat: str, lon: str) -> str:
    return f"(({lat} IS NULL AND {lon} IS NULL) OR coalesce({is_valid_point(lat, lon)}, false))"


REINDEX_PREDICTION_DOCUMENTS = f"""
SELECT doc_id, {_is_null_or_valid_point("pick_lat", "pick_lon")} AND {_is_null_or_valid_point("drop_lat", "drop_lon")} AS accepted,
       {POINT_COLUMNS}, {finite_or_null("TRY_CAST(predicted_timedelta AS FLOAT)")} AS prediction_mins,
       at_hour AS pick_up_hour
FROM (SELECT *, {FLATTENED_POINT_COLUMNS} FROM prediction_docs)
"""

SCAN_ALL_DOCUMENTS = f"""
WITH {DOCUMENTS_CTE}
SELECT index_name, doc_id, index_name[:-2] AS doc_type, {POINT_COLUMNS}, trip_distance, event_time,
       seat_available, user_name, predicted_timedelta, at_hour
FROM docs
"""

EXPIRE_OLD_DOCUMENTS = f"""
WITH {DOCUMENTS_CTE}
SELECT index_name, if(event_time < TIMESTAMP '2023-04-05', NULL, doc_id) AS doc_id,
       date_trunc('hour', event_time) AS hour_start, {cell("lat", "lon")},
       count(*) AS docs, {TOTAL_DISTANCE} AS total_distance
FROM docs LEFT JOIN (FROM points WHERE geo_field = 'pick_location') USING (index_name, doc_id)
WHERE index_name <> 'predictions'
GROUP BY 1, 2, 3, 4, 5
"""

INDEX_EVOLVING_FIELDS = f"""
WITH objects AS (
  SELECT *, count(*) OVER (PARTITION BY topic) AS total FROM (SELECT DISTINCT * FROM raw_messages)
  WHERE topic IN ('cars', 'users')
    AND CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' END
), entries AS (
  SELECT topic, total, message_ts, entry.key, entry.type, entry.value ->> '$' AS text
  FROM objects, json_each(payload) AS entry
  QUALIFY entry.id = max(entry.id) OVER (PARTITION BY topic, msg_partition, msg_offset, entry.key)
), filled AS (SELECT *, {number("text")} AS number FROM entries WHERE type <> 'NULL')
SELECT topic, key AS field_name, count(*) AS docs, max(total) - count(*) AS missing_docs,
       min(message_ts) AS first_seen, count(number) AS numbers,
       min(number) AS min_number, max(number) AS max_number,
       sum(if(type = 'VARCHAR' AND number IS NULL, length(text), 0))::BIGINT AS text_chars
FROM filled GROUP BY topic, key
"""

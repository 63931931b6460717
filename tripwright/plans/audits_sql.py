"""DuckDB reference SQL for the data quality checks on trip files, trip history and topics."""

from tripwright import schemas
from tripwright.plans.sql_fragments import (
    DROPOFF,
    LINES_CTE,
    PICKUP,
    TRIPS_CTE,
    VENDOR,
    decoded,
    event_time,
    in_service_area,
    seconds,
    parse_trip_timestamp,
    typed,
)

TRIP_FILE_AUDIT = f"""
WITH {LINES_CTE}
SELECT file_name, count(*) AS total_lines,
       count(*) FILTER (kind = 'header') AS header_lines,
       count(*) FILTER (kind = 'empty') AS empty_lines,
       count(*) FILTER (kind = 'long') AS long_lines,
       count(*) FILTER (kind = 'short') AS short_lines,
       count(*) FILTER (kind = 'full') AS full_lines,
       count(*) FILTER (is_record AND pickup IS NULL) AS bad_pickup_times,
       min(pickup) FILTER (is_record) AS first_pickup, max(pickup) FILTER (is_record) AS last_pickup
FROM (SELECT *, kind IN ('short', 'full') AS is_record, {parse_trip_timestamp("fields[2]")} AS pickup
  FROM split_lines)
GROUP BY ALL
"""

CLEANING_FUNNEL = f"""
WITH {TRIPS_CTE},
counts AS (
  SELECT {VENDOR} AS vendor,
         CASE WHEN pickup_datetime IS NULL OR dropoff_datetime IS NULL THEN 'missing_time'
              WHEN {" OR ".join(f"{name} IS NULL" for name in schemas.COORDINATES)}
                THEN 'missing_point'
              WHEN NOT {in_service_area(*PICKUP)} THEN 'pickup_outside'
              WHEN NOT {in_service_area(*DROPOFF)} THEN 'dropoff_outside'
              WHEN {seconds(*schemas.TIME_COLUMNS)} <= 60 THEN 'too_short'
              ELSE 'kept' END AS outcome,
         count(*) AS trips
  FROM typed_trips GROUP BY ALL
)
SELECT *, trips / sum(trips) OVER (PARTITION BY vendor) AS share FROM counts
"""


def _column_profile_sql(name: str) -> str:
    value = typed(name)
    as_time = value if name in schemas.TIME_COLUMNS else "NULL"
    as_number = (
        "NULL" if name in schemas.TIME_COLUMNS + schemas.STRING_COLUMNS else value
    )
    return f"""
SELECT '{name}' AS column_name, count(*) - count({name}) AS null_values,
       count({name}) - count({value}) AS bad_values, count(DISTINCT {name}) AS distinct_values,
       max(length({name}))::INTEGER AS max_length,
       min({as_number})::DOUBLE AS min_number, max({as_number})::DOUBLE AS max_number,
       min({as_time})::TIMESTAMP AS min_time, max({as_time})::TIMESTAMP AS max_time
FROM trip_history
"""


HISTORY_COLUMN_PROFILE = "UNION ALL".join(
    map(_column_profile_sql, schemas.TRIP_COLUMNS)
)

REPEATED_TRIPS = f"""
SELECT min(trip_id) AS first_trip_id, max(trip_id) AS last_trip_id, count(*) AS copies,
       vendor_id, pickup_datetime
FROM trip_history GROUP BY {", ".join(schemas.TRIP_COLUMNS)} HAVING copies >= 2
"""

TOPIC_OFFSET_AUDIT = """
WITH offsets AS (
  SELECT source_table, topic, msg_partition, msg_offset, count(*) AS n
  FROM (SELECT 'raw_messages' AS source_table, * FROM raw_messages
        UNION ALL SELECT 'clean_messages', * FROM clean_messages
        UNION ALL SELECT 'prediction_messages', * FROM prediction_messages)
  GROUP BY ALL
),
steps AS (
  SELECT *, coalesce(msg_offset - 1 - lag(msg_offset) OVER (
              PARTITION BY source_table, topic, msg_partition ORDER BY msg_offset), 0) AS gap
  FROM offsets
)
SELECT source_table, topic, msg_partition, sum(n)::BIGINT AS deliveries, count(*) AS messages,
       sum(n - 1)::BIGINT AS redeliveries, min(msg_offset) AS first_offset,
       max(msg_offset) AS last_offset,
       count(*) FILTER (gap > 0) AS gaps, sum(gap)::BIGINT AS missing_offsets,
       max(gap) AS longest_gap
FROM steps GROUP BY ALL
"""

EVENT_DELAY_REPORT = f"""
WITH {decoded("raw_messages", ["timestamp"])},
sent AS (SELECT DISTINCT *, {event_time("timestamp")} AS sent_at FROM decoded
  WHERE sent_at IS NOT NULL),
delays AS (
  SELECT *, {seconds("sent_at", "message_ts")} AS delay,
         max(sent_at) OVER (PARTITION BY topic, msg_partition ORDER BY msg_offset) AS latest
  FROM sent
)
SELECT topic, date_trunc('hour', message_ts) AS arrival_hour, count(*) AS events,
       count(*) FILTER (delay < 0) AS early_events, count(*) FILTER (delay > 600) AS late_events,
       count(*) FILTER (sent_at < latest) AS out_of_order,
       median(delay) AS median_delay, max(delay) AS max_delay
FROM delays GROUP BY ALL
"""

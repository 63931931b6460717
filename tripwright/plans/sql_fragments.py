"""Shared fragments for the DuckDB reference SQL that defines each query's expected result.

The SQL favours readability over scalability, using cross joins and sorting entire groups.
That makes it an independent check on the Spark jobs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from tripwright import schemas


def build_select_list(build_expr: Callable[[str], str], columns: Iterable[str]) -> str:
    """Build a SELECT list with ``build_expr(name) AS name`` for each column."""
    return ", ".join(f"{build_expr(name)} AS {name}" for name in columns)


def finite_or_null(expr: str) -> str:
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


def _cast_if_matches(text: str, pattern: str, data_type: str) -> str:
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN TRY_CAST({text} AS {data_type}) END"


def number(text: str) -> str:
    return finite_or_null(
        _cast_if_matches(text, r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*", "DOUBLE")
    )


def parse_integer(text: str) -> str:
    return _cast_if_matches(text, r"\s*[+-]?\d+\s*", "INTEGER")


def parse_trip_timestamp(text: str) -> str:
    return _cast_if_matches(
        text, r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d", "TIMESTAMP"
    )


def event_time(text: str) -> str:
    return _cast_if_matches(
        text, r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d\.\d{3}", "TIMESTAMP"
    )


def typed(name: str) -> str:
    """Return an expression that casts a trip column to its schema type."""
    if name in schemas.TIME_COLUMNS:
        return parse_trip_timestamp(name)
    if name in schemas.INTEGER_COLUMNS:
        return parse_integer(name)
    return number(name) if name in schemas.DOUBLE_COLUMNS else name


def in_service_area(lat: str, lon: str) -> str:
    return f"({lat} > 40 AND {lat} < 41 AND {lon} > -74 AND {lon} < -73)"


def in_geofence(lat: str, lon: str) -> str:
    return (
        f"(min_lat < {lat} AND {lat} < max_lat AND min_lon < {lon} AND {lon} < max_lon"
        " AND NOT isnan(max_lat) AND NOT isnan(max_lon))"
    )


def is_valid_point(lat: str, lon: str) -> str:
    return f"(abs({lat}) <= 90 AND abs({lon}) <= 180)"


def metres(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    haversine = (
        f"pow(sin(radians({lat2} - {lat1}) / 2), 2)"
        f" + cos(radians({lat1})) * cos(radians({lat2})) * pow(sin(radians({lon2} - {lon1}) / 2),"
        " 2)"
    )
    return f"(2 * 6371008.7714 * asin(sqrt(least(greatest({haversine}, 0), 1))))"


def distance_from_centre(lat: str, lon: str) -> str:
    """Return SQL for the distance to the city centre in metres, or null for an invalid point."""
    distance = metres(lat, lon, "40.74861::DOUBLE", "-73.98441::DOUBLE")
    return f"CASE WHEN {is_valid_point(lat, lon)} THEN {distance} END"


def cell(lat: str, lon: str, name: str = "cell", degrees: float = 0.01) -> str:
    cell_size = f"{degrees}::DOUBLE"
    return (
        f"floor({lat} / {cell_size})::INTEGER AS {name}_lat,"
        f" floor({lon} / {cell_size})::INTEGER AS {name}_lon"
    )


def seconds(start: str, end: str) -> str:
    return f"((epoch_us({end}) - epoch_us({start})) / 1e6)"


PICKUP = ("pickup_latitude", "pickup_longitude")
DROPOFF = ("dropoff_latitude", "dropoff_longitude")
COORDINATES = ", ".join(schemas.COORDINATES)
ROUTE_COLUMNS = f"{cell(*PICKUP, 'from')}, {cell(*DROPOFF, 'to')}"
VENDOR = "coalesce(nullif(upper(trim(vendor_id, ' ')), ''), 'UNKNOWN')"
USER_KEY = "nullif(lower(trim(user_name, ' ')), '')"
POINT_COLUMNS = "pick_lat, pick_lon, drop_lat, drop_lon"
FLATTENED_POINT_COLUMNS = (
    "pick_location.lat AS pick_lat, pick_location.lon AS pick_lon, "
    "drop_location.lat AS drop_lat, drop_location.lon AS drop_lon"
)
TOTAL_DISTANCE = f"coalesce(sum({finite_or_null('trip_distance')}), 0)"


def clean_trips(source_table: str = "trip_history") -> str:
    """Build the ``typed_trips`` CTE and the ``trips`` CTE, which filters it to clean trips."""
    return f"""
    typed_trips AS (SELECT * REPLACE ({build_select_list(typed, schemas.TRIP_COLUMNS)}) FROM {source_table}),
    trips AS (
      SELECT *, coalesce(passenger_count, 1) AS passengers,
             hour(pickup_datetime)::INTEGER AS pick_up_hour,
             date_diff('second', pickup_datetime, dropoff_datetime) AS trip_seconds,
             trip_seconds / 60 AS minutes
      FROM typed_trips
      WHERE trip_seconds > 60 AND {in_service_area(*PICKUP)} AND {in_service_area(*DROPOFF)}
    )"""


TRIPS_CTE = clean_trips()

_LINE_FIELDS = ", ".join(
    f"nullif(fields[{position}], '') AS {name}"
    for position, name in enumerate(schemas.TRIP_COLUMNS, 1)
)

LINES_CTE = rf"""
    split_lines AS (
      SELECT *, regexp_replace(line_text, '\r$', '') AS content,
             string_split(content, ',') AS fields,
             CASE WHEN line_no = 1 OR starts_with(content, 'vendor_id,') THEN 'header'
                  WHEN content IS NULL OR content = '' THEN 'empty'
                  WHEN len(fields) > 18 THEN 'long'
                  WHEN len(fields) < 18 THEN 'short'
                  ELSE 'full' END AS kind
      FROM trip_lines
    ),
    records AS (
      SELECT file_name, line_no, read_at, {_LINE_FIELDS}
      FROM split_lines WHERE kind IN ('short', 'full')
    )"""


def decoded(table: str, fields: Iterable[str]) -> str:
    """Build the ``decoded`` CTE: messages with ``is_object`` and payload fields as strings."""
    return f"""
    decoded AS (
      SELECT *, {build_select_list(lambda name: f"CASE WHEN is_object THEN payload ->> '$.{name}' END", fields)}
      FROM (
        SELECT *, coalesce(CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' END,
               false)
                  AND NOT regexp_matches(payload, ',\\s*\\}}\\s*$') AS is_object
        FROM {table}
      )
    )"""


# ``events`` holds the cleaned messages; ``timed`` deduplicates those with a valid timestamp.
EVENTS_CTE = f"""{decoded("raw_messages", schemas.EVENT_FIELDS)},
    typed_events AS (SELECT * REPLACE ({build_select_list(number, schemas.EVENT_FIELDS[1:])}) FROM decoded),
    events AS (SELECT * FROM typed_events WHERE timestamp IS NOT NULL AND {in_service_area(*PICKUP)}),
    timed AS (
      SELECT DISTINCT *, {event_time("timestamp")} AS event_time FROM events
      WHERE event_time IS NOT NULL
    )"""

DOCUMENTS_CTE = f"""
    docs AS (
      SELECT *, {FLATTENED_POINT_COLUMNS} FROM (
        SELECT 'stream_cars' AS index_name, * FROM car_docs
        UNION ALL BY NAME SELECT 'stream_users' AS index_name, * FROM user_docs
        UNION ALL BY NAME SELECT 'predictions' AS index_name, * FROM prediction_docs
      )
    ),
    points AS (
      SELECT * FROM (
        SELECT index_name, doc_id, 'pick_location' AS geo_field, pick_lat AS lat, pick_lon AS lon
        FROM docs
        UNION ALL
        SELECT index_name, doc_id, 'drop_location', drop_lat, drop_lon FROM docs
      ) WHERE {is_valid_point("lat", "lon")}
    )"""

SEARCHES_CTE = f"""
    searches AS (
      SELECT *, center.lat AS centre_lat, center.lon AS centre_lon,
             radius * CASE radius_unit WHEN 'miles' THEN 1609.344 WHEN 'km' THEN 1000 WHEN 'm'
               THEN 1 END
               AS radius_m
      FROM saved_searches
      WHERE geo_field IN ('pick_location', 'drop_location') AND radius_unit IN ('miles', 'km', 'm')
        AND {is_valid_point("center.lat", "center.lon")} AND isfinite(radius) AND radius >= 0
    )"""

# The latest version of each car document. Any upsert takes precedence over the stored version.
CURRENT_CARS_CTE = f"""
    current_cars AS (
      SELECT *, {FLATTENED_POINT_COLUMNS}
      FROM (SELECT * FROM car_docs UNION ALL BY NAME SELECT * FROM car_doc_writes)
      QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY write_seq DESC NULLS LAST) = 1
    )"""

"""Schemas, column names and topic names shared by the jobs."""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# The columns of a trip file, in file order.
TRIP_COLUMNS = (
    "vendor_id",
    "pickup_datetime",
    "dropoff_datetime",
    "passenger_count",
    "trip_distance",
    "pickup_longitude",
    "pickup_latitude",
    "rate_code",
    "store_and_fwd_flag",
    "dropoff_longitude",
    "dropoff_latitude",
    "payment_type",
    "fare_amount",
    "surcharge",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "total_amount",
)
TIME_COLUMNS = ("pickup_datetime", "dropoff_datetime")
STRING_COLUMNS = ("vendor_id", "rate_code", "store_and_fwd_flag", "payment_type")
INTEGER_COLUMNS = ("passenger_count",)
DOUBLE_COLUMNS = tuple(
    name
    for name in TRIP_COLUMNS
    if name not in TIME_COLUMNS + STRING_COLUMNS + INTEGER_COLUMNS
)
COORDINATES = (
    "pickup_longitude",
    "pickup_latitude",
    "dropoff_longitude",
    "dropoff_latitude",
)

# Payload fields of cleaned events and published predictions.
EVENT_FIELDS = ("timestamp", "trip_distance", *COORDINATES)
PREDICTION_FIELDS = ("prediction_mins", "pick_up_hour", *COORDINATES)

# Topic names. Each of the last three feeds the document table of the same name.
CARS_TOPIC = "cars"
USERS_TOPIC = "users"
CAR_INDEX = "stream_cars"
USER_INDEX = "stream_users"
PREDICTION_INDEX = "predictions"

RAW_TOPICS = (CARS_TOPIC, USERS_TOPIC)
EVENT_INDEXES = (CAR_INDEX, USER_INDEX)
GEO_FIELDS = ("pick_location", "drop_location")


def _record(*fields) -> StructType:
    return StructType([StructField(name, data_type) for name, data_type in fields])


POINT_SCHEMA = _record(("lat", DoubleType()), ("lon", DoubleType()))

RAW_TRIP_SCHEMA = _record(*((name, StringType()) for name in TRIP_COLUMNS))

TRIP_LINE_SCHEMA = _record(
    ("file_name", StringType()),
    ("line_no", LongType()),
    ("read_at", TimestampNTZType()),
    ("line_text", StringType()),
)

# ``origin`` identifies a message's source record. It is null for external messages.
MESSAGE_SCHEMA = _record(
    ("topic", StringType()),
    ("msg_partition", IntegerType()),
    ("msg_offset", LongType()),
    ("message_ts", TimestampNTZType()),
    ("payload", StringType()),
    ("origin", StringType()),
)

_POINT_FIELDS = tuple((field, POINT_SCHEMA) for field in GEO_FIELDS)
_EVENT_DOCUMENT_FIELDS = (
    *_POINT_FIELDS,
    ("trip_distance", DoubleType()),
    ("event_time", TimestampNTZType()),
)

# The declared schema of each document table.
DECLARED_FIELDS = {
    CAR_INDEX: _record(*_EVENT_DOCUMENT_FIELDS, ("seat_available", IntegerType())),
    USER_INDEX: _record(*_EVENT_DOCUMENT_FIELDS, ("user_name", StringType())),
    PREDICTION_INDEX: _record(
        *_POINT_FIELDS,
        ("prediction_mins", FloatType()),
        ("pick_up_hour", IntegerType()),
    ),
}

# Fields written by the loaders that are not in the table's declared schema.
UNDECLARED_FIELDS = {
    PREDICTION_INDEX: _record(
        ("predicted_timedelta", DoubleType()), ("@hour", IntegerType())
    ),
}

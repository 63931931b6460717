"""Test edge cases in the cleaning rules and message format. All records are synthetic."""

from __future__ import annotations

import json
from datetime import datetime

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import to_rows
from tripwright import schemas
from tripwright.functions.geo import Box
from tripwright.operators import cleaning, documents, lines, messages
from tripwright.scratch import create_small_dataframe
from tripwright.sources.topics import from_kafka_records, to_kafka_records

SAMPLE_TRIP = dict.fromkeys(schemas.TRIP_COLUMNS) | {
    "pickup_datetime": "2023-03-01 10:00:00",
    "dropoff_datetime": "2023-03-01 10:10:00",
    "passenger_count": "2",
    "pickup_longitude": "-73.9",
    "pickup_latitude": "40.7",
    "dropoff_longitude": "-73.8",
    "dropoff_latitude": "40.8",
}
SAMPLE_EVENT = {name: SAMPLE_TRIP[name] for name in schemas.COORDINATES} | {
    "timestamp": "t",
    "trip_distance": 1.5,
}


def history(spark, overrides_by_id):
    rows = [
        (trip_id, *(SAMPLE_TRIP | overrides).values())
        for trip_id, overrides in overrides_by_id.items()
    ]
    return create_small_dataframe(
        spark, rows, f"trip_id string, {schemas.RAW_TRIP_SCHEMA.toDDL()}"
    )


def topic(spark, payloads, topic_name="cars"):
    rows = [
        (topic_name, 0, offset, datetime(2023, 4, 3), payload, None)
        for offset, payload in enumerate(payloads)
    ]
    return create_small_dataframe(spark, rows, schemas.MESSAGE_SCHEMA.toDDL())


def test_prepare_training_set_applies_cleaning_rules(spark):
    raw_df = history(
        spark,
        {
            "plain": {},
            "copy": {},
            "61 seconds": {"dropoff_datetime": "2023-03-01 10:01:01"},
            "midnight": {
                "pickup_datetime": "2023-03-01 23:55:00",
                "dropoff_datetime": "2023-03-02 00:05:00",
            },
            "clock change": {
                "pickup_datetime": "2023-03-12 01:55:00",
                "dropoff_datetime": "2023-03-12 03:05:00",
            },
            "no passengers": {"passenger_count": None},
            "zero passengers": {"passenger_count": "0"},
            "60 seconds": {"dropoff_datetime": "2023-03-01 10:01:00"},
            "backwards": {"dropoff_datetime": "2023-03-01 09:59:30"},
            "on the fence": {"pickup_longitude": "-74"},
            "ends outside": {"dropoff_latitude": "41.2"},
            "word": {"pickup_latitude": "None"},
            "blank": dict.fromkeys(SAMPLE_TRIP),
        },
    )
    valid_df = cleaning.prepare_training_set(raw_df).select(
        "trip_id", "pick_up_hour", "passenger_count", "time_delta"
    )
    assert to_rows(valid_df) == [
        ("plain", 10, 2, 10.0),
        ("copy", 10, 2, 10.0),
        ("61 seconds", 10, 2, 61 / 60),
        ("midnight", 23, 2, 10.0),
        ("clock change", 1, 2, 70.0),
        ("no passengers", 10, 1, 10.0),
        ("zero passengers", 10, 0, 10.0),
    ]


def test_columns_resolve_by_position_and_bounding_box_is_configurable(spark):
    raw_df = history(spark, {"west": {"pickup_longitude": "-74.1"}})
    renamed_df = raw_df.toDF("trip_id", *(f"col {n}.x" for n in range(18)))
    assert cleaning.prepare_training_set(renamed_df).count() == 0
    assert cleaning.prepare_training_set(renamed_df, Box(40, 41, -75, -73)).count() == 1


def test_every_message_is_either_cleaned_or_rejected(spark):
    expected_reasons = {
        json.dumps(SAMPLE_EVENT): None,
        json.dumps(
            SAMPLE_EVENT
            | {
                "dropoff_latitude": 0,
                "dropoff_longitude": None,
                "trip_distance": "None",
            }
        ): None,
        json.dumps(SAMPLE_EVENT | {"timestamp": None}): "no_timestamp",
        json.dumps(SAMPLE_EVENT | {"pickup_latitude": "NaN"}): "no_pickup",
        json.dumps(SAMPLE_EVENT | {"pickup_latitude": 41}): "outside_area",
        json.dumps(SAMPLE_EVENT)[:-1]: "malformed",
        json.dumps([SAMPLE_EVENT]): "malformed",
        "  ": "empty",
        None: "empty",
    }
    raw_df = topic(spark, expected_reasons)
    assert to_rows(
        cleaning.clean_events(raw_df).select("msg_offset", "trip_distance")
    ) == [
        (0, 1.5),
        (1, None),
    ]
    rejected = dict(
        to_rows(cleaning.rejected_events(raw_df).select("payload", "reason"))
    )
    assert rejected == {
        payload: reason for payload, reason in expected_reasons.items() if reason
    }


_JSON_FRAGMENTS = [
    '{"a":',
    "{",
    "}",
    "[",
    "]",
    ",",
    '"a"',
    '"b":',
    "1",
    "null",
    " ",
    '"x\\"y"',
    "{}",
    "'a'",
    '"',
]


@settings(max_examples=3, deadline=None, database=None, derandomize=True)
@given(st.randoms(use_true_random=True))
def test_only_valid_json_objects_are_decoded(spark, rng):
    def is_json_object(payload: str) -> bool:
        try:
            return isinstance(json.loads(payload), dict)
        except ValueError:
            return False

    payloads = {
        "".join(rng.choices(_JSON_FRAGMENTS, k=rng.randint(1, 6))) for _ in range(5_000)
    }
    decoded_df = messages.decode_messages(topic(spark, payloads), ["a"]).select(
        "payload", "malformed"
    )
    assert [
        payload
        for payload, malformed in to_rows(decoded_df)
        if malformed == is_json_object(payload)
    ] == []


def test_payload_cannot_escape_decoder_json_wrapper(spark):
    # Deliberately malformed payloads that start with a valid JSON object.
    suffixes = [',{}],"x":[1', '],"pair":[{"a":"2"}', ",{}]}", "]}", ',{"b":[1']
    decoded_df = messages.decode_messages(
        topic(spark, ['{"a":"1"}' + suffix for suffix in suffixes]), ["a"]
    )
    assert to_rows(decoded_df.select("malformed", "a")) == [(True, None)] * len(
        suffixes
    )


def test_verbatim_fields_preserve_number_formatting(spark):
    raw_df = topic(spark, ['{"a": 1.50, "b": 1.50, "c": "\\"a\\": 2"}', '{"a": 01}'])
    decoded_df = messages.decode_messages(raw_df, "abc", verbatim=["a"]).select(
        "malformed", *"abc"
    )
    assert to_rows(decoded_df) == [
        (False, "1.50", "1.5", '"a": 2'),
        (True, None, None, None),
    ]


def test_nulls_are_encoded_only_with_keep_nulls(spark):
    df = create_small_dataframe(spark, [(1, None)], "a int, b string")
    assert messages.encode_messages(df, "ab").first().payload == '{"a":1}'
    assert (
        messages.encode_messages(df, "ab", keep_nulls=True).first().payload
        == '{"a":1,"b":null}'
    )


def test_ingest_time_defaults_to_current_timestamp(spark):
    timestamped_df = cleaning.with_event_time(
        messages.stamp_ingest_time(spark.range(1))
    )
    assert timestamped_df.count() == 1


def test_merge_and_route_topics(spark):
    raw_df = topic(spark, ["x"], "users").union(topic(spark, ["y"], "Users"))
    assert to_rows(messages.merge_topics(raw_df, "all").select("topic")) == [
        ("all",),
        ("all",),
    ]
    assert to_rows(messages.route_topics(raw_df).select("topic", "payload")) == [
        ("stream_users", "x")
    ]


def test_document_id_parses_to_topic_partition_and_offset(spark):
    docs_df = documents.assign_document_ids(topic(spark, ["x"], "a-1-b"))
    assert to_rows(
        docs_df.select("doc_id", *messages.parse_message_position("doc_id"))
    ) == [("a-1-b-0-0", "a-1-b", 0, 0)]


def test_line_id_parses_to_file_name_and_line_number(spark):
    rows = [
        (folder, "12:30.csv:4", 56)
        for folder in ("", "file:/", "hdfs://host:8020/a/b/")
    ]
    lines_df = create_small_dataframe(
        spark, rows, "folder string, file_name string, line_no long"
    )
    assert (
        to_rows(lines_df.select(*lines.parse_line_id(lines.format_line_id())))
        == [("12:30.csv:4", 56)] * 3
    )


def test_kafka_round_trip_preserves_origin(spark):
    outgoing_df = create_small_dataframe(
        spark, [("cars", "é", "a.csv:2")], "topic string, payload string, origin string"
    )
    records_df = to_kafka_records(outgoing_df)
    assert "key" not in records_df.columns
    consumed_df = records_df.selectExpr(
        "topic",
        "binary(value) AS value",
        "headers",
        "3 AS partition",
        "9L AS offset",
        "timestamp_seconds(60) AS timestamp",
    )
    assert to_rows(from_kafka_records(consumed_df)) == [
        ("cars", 3, 9, datetime(1970, 1, 1, 0, 1), "é", "a.csv:2")
    ]


def test_conform_documents_casts_to_declared_types(spark):
    untyped_df = create_small_dataframe(
        spark,
        [("2.5", "2023-04-03 06:00:00.000", "kept")],
        "trip_distance string, event_time string, extra string",
    )
    row = documents.conform_documents(
        untyped_df, schemas.DECLARED_FIELDS[schemas.CAR_INDEX]
    ).first()
    assert (row.trip_distance, row.event_time, row.extra) == (
        2.5,
        datetime(2023, 4, 3, 6),
        "kept",
    )
    assert row.seat_available is None and row.pick_location is None

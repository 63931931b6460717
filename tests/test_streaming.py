"""Tests for streaming jobs under restarts, micro-batch replays and out-of-order input."""

from __future__ import annotations

import json
import statistics
import time
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests import laws
from tests.compare import (
    to_rows,
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    write_csv_files,
)
from tripwright import schemas, workflows
from tripwright.models.registry import ModelRegistry
from tripwright.models.trip_time import fit_trip_time
from tripwright.operators import cleaning as rules
from tripwright.operators import documents, lines, messages
from tripwright.plans import indexing_sql, ingest_sql, live_sql
from tripwright.plans import sql_fragments as sql
from tripwright.scratch import materialize
from tripwright.sources import indexes, trip_files
from tripwright.sources.dataset import Dataset, read_table_stream
from tripwright.sources.topics import FileTopics
from tripwright.streaming import (
    cleaning,
    dashboards,
    deliveries,
    indexing,
    ingest,
    nearby,
    progress,
    riders,
    runner,
    scoring,
)


def delete_last_commit(checkpoint: Path) -> None:
    """Delete the last commit to simulate a crash between writing a batch and committing it."""
    last_batch_id = max(
        int(path.name) for path in (checkpoint / "commits").glob("[0-9]*")
    )
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (checkpoint / "commits" / name).unlink(missing_ok=True)


class Feed:
    """Write a shuffled table in parts, restart the job after each, then replay the last batch."""

    def __init__(self, spark, folder: Path, tables):
        self.spark = spark
        self.folder = folder
        self.tables = tables
        self.input, self.output, self.checkpoint = (
            str(folder / name) for name in ("in", "out", "checkpoint")
        )
        self.topics = FileTopics(spark, self.input).create()

    def run(self, table_name: str, start_query, num_parts: int = 2) -> None:
        table = self.tables[table_name]
        part_size = -(-table.num_rows // num_parts)
        for part in range(num_parts):
            pq.write_table(
                table.slice(part * part_size, part_size),
                f"{self.input}/part-{part}.parquet",
            )
            start_query().awaitTermination()
        delete_last_commit(Path(self.checkpoint))
        start_query().awaitTermination()

    def result(self):
        return runner.read_result(self.spark, self.output)


@pytest.fixture
def feed(spark, tmp_path, awkward_tables) -> Feed:
    return Feed(spark, tmp_path, awkward_tables)


@pytest.fixture
def sample_feed(spark, tmp_path, sample_dir) -> Feed:
    """Return a feed of realistic messages for jobs whose results depend on model fit."""
    return Feed(
        spark,
        tmp_path,
        {"raw_messages": pq.read_table(f"{sample_dir}/raw_messages.parquet")},
    )


def assert_columns_match_sql(result_df, statement: str, data_dir: str) -> None:
    columns = connect_duckdb(data_dir).sql(statement).columns
    assert_matches_sql(result_df.select(*columns), statement, data_dir)


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (dashboards.run_event_histogram, live_sql.STREAM_EVENT_HISTOGRAM),
        (dashboards.run_busiest_cells, live_sql.STREAM_BUSIEST_CELLS),
        (nearby.run_cars_near_users, live_sql.STREAM_CARS_NEAR_USERS),
        (cleaning.run_retry_filter, ingest_sql.STREAM_DROP_RETRIES),
    ],
    ids=["histogram", "busiest cells", "cars near users", "retries"],
)
def test_raw_message_jobs_match_reference_sql(feed, awkward_dir, job, statement):
    feed.run(
        "raw_messages",
        lambda: job(feed.topics, feed.output, feed.checkpoint, catch_up=True),
    )
    assert_columns_match_sql(feed.result(), statement, awkward_dir)


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (riders.run_latest_positions, live_sql.STREAM_LATEST_USER_POSITION),
        (riders.run_user_sessions, live_sql.STREAM_USER_SESSIONS),
    ],
    ids=["positions", "sessions"],
)
def test_rider_jobs_match_reference_sql(spark, feed, awkward_dir, job, statement):
    feed.run(
        "user_docs",
        lambda: job(
            read_table_stream(spark, feed.input),
            feed.output,
            feed.checkpoint,
            catch_up=True,
        ),
        3,
    )
    assert_columns_match_sql(feed.result(), statement, awkward_dir)


def test_deduplicates_redeliveries_across_restarts_and_compactions(
    spark, feed, monkeypatch
):
    monkeypatch.setattr(runner, "COMPACT_EVERY", 2)
    ids_by_batch = {}

    def record_batch(batch_df, batch_id: int) -> None:
        ids_by_batch[batch_id] = to_rows(
            batch_df.selectExpr("coalesce(origin, string(msg_offset))")
        )

    def run_query(handler=record_batch) -> None:
        stream_df = feed.topics.read(streaming=True)
        deliveries.for_each_deduplicated_batch(
            stream_df, handler, feed.checkpoint, True
        ).awaitTermination()

    def write_messages(
        part: int, offsets: list[int], origins: list[str], topic: str = "cars"
    ) -> None:
        rows = [{"topic": "cars", "msg_offset": offset} for offset in offsets]
        rows += [
            {"topic": topic, "msg_offset": -1, "origin": origin} for origin in origins
        ]
        schema = pa.schema(
            {"topic": pa.string(), "msg_offset": pa.int64(), "origin": pa.string()}
        )
        pq.write_table(
            pa.Table.from_pylist(rows, schema), f"{feed.input}/part-{part}.parquet"
        )

    origin_ids = ["a.csv:7", "a.csv:07", "b.csv:7", "no number", "9" * 30]
    write_messages(0, [*range(0, 40_000, 2), *[6] * 20_000, 2**62 + 1], origin_ids)
    run_query()
    write_messages(1, [*range(40_000), *range(10), 2**62 + 1, 2**62, -7], origin_ids)
    with pytest.raises(StreamingQueryException):
        run_query(lambda *_: 1 / 0)
    run_query()
    write_messages(2, [0, 32_767, 32_768, 40_000], origin_ids[:1], "users")
    run_query()
    expected = (*range(40_001), 2**62, 2**62 + 1, -7, *origin_ids, origin_ids[0])
    assert sorted(sum(ids_by_batch.values(), [])) == sorted(
        (str(message_id),) for message_id in expected
    )
    assert (
        runner.read_result(spark, f"{feed.checkpoint}/{deliveries.LEDGER_DIR}").count()
        == 10
    )


def test_invalid_utf8_payload_is_quarantined_without_failing_jobs(
    spark, feed, awkward_dir
):
    # Synthetic payload bytes that are not valid UTF-8.
    malformed_df = spark.sql(
        "SELECT 'cars' AS topic, 99 AS msg_partition, 0L AS msg_offset,"
        " TIMESTAMP_NTZ '2023-04-03' AS message_ts, string(X'FFFE7B80') AS payload FROM range(2)"
    )
    malformed_df.write.mode("append").parquet(feed.input)
    pq.write_table(feed.tables["raw_messages"], f"{feed.input}/sound.parquet")
    for job in (
        ingest.archive_csv,
        cleaning.run_quarantine,
        dashboards.run_event_histogram,
    ):
        paths = (
            f"{folder}/{job.__name__}" for folder in (feed.output, feed.checkpoint)
        )
        job(feed.topics, *paths, catch_up=True).awaitTermination()
    quarantined_df = cleaning.read_quarantine(spark, f"{feed.output}/run_quarantine")
    assert to_rows(
        quarantined_df.filter("msg_partition = 99").selectExpr("reason", "hex(payload)")
    ) == [("malformed", "FFFE7B80")]
    histogram_df = runner.read_result(spark, f"{feed.output}/run_event_histogram")
    assert_columns_match_sql(histogram_df, live_sql.STREAM_EVENT_HISTOGRAM, awkward_dir)
    archived_df = trip_files.read_trips_csv(spark, f"{feed.output}/archive_csv")
    assert archived_df.count() == len(
        connect_duckdb(awkward_dir).sql(ingest_sql.ARCHIVE_EVENTS_CSV)
    )


def test_cleaning_median_batch_is_under_two_seconds_at_100_messages_per_second(
    spark, sample_feed
):
    feed, duration_seconds = sample_feed, 14
    sink = FileTopics(spark, feed.output)
    log_path = str(feed.folder / "log")
    with progress.logging_progress(spark, log_path):
        query = cleaning.run_stream_cleaning(feed.topics, sink, feed.checkpoint)
        try:
            for second in range(duration_seconds):
                chunk = (
                    feed.tables["raw_messages"]
                    .slice(100 * second, 100)
                    .drop(["message_ts"])
                )
                timestamps = [datetime.now(UTC).replace(tzinfo=None)] * 100
                pq.write_table(
                    chunk.append_column("message_ts", [timestamps]),
                    feed.folder / "next",
                )
                (feed.folder / "next").rename(f"{feed.input}/{second}.parquet")
                time.sleep(1)
            query.processAllAvailable()
        finally:
            query.stop()
    batches = (
        progress.build_throughput_report(feed.topics.read(), log_path)
        .orderBy("batch_id")
        .collect()
    )
    assert (
        sum(batch.messages for batch in batches) == 100 * duration_seconds
        and len(batches) >= 5
    )
    assert statistics.median(batch.duration_ms for batch in batches) < 2_000
    assert statistics.median(batch.backlog for batch in batches) <= 200
    assert batches[-1].backlog == 0


def test_late_event_adds_only_affected_hours_to_scan(spark):
    hours_df = spark.range(-50, 5_000)
    affected_filter = runner.around([4_000, 3, 4_001, 4_004], 1, F.col("id").between)
    assert [row.id for row in hours_df.filter(affected_filter).collect()] == [
        2,
        3,
        4,
        *range(3_999, 4_006),
    ]
    sparse_filter = runner.around(range(0, 5_000, 10), 0, F.col("id").between)
    assert hours_df.filter(sparse_filter & (F.col("id") % 10 == 0)).count() == 500
    assert hours_df.filter(runner.around([], 1, F.col("id").between)).count() == 0


def test_same_file_name_in_different_folders_indexes_each_file_once(
    spark, tmp_path, awkward_tables
):
    topics = FileTopics(spark, str(tmp_path / "topics"))
    root = str(tmp_path / "indexes")
    counts = []
    for run_id, month in enumerate(("01", "02", "01")):
        if not (tmp_path / month).exists():
            write_csv_files(awkward_tables["trip_lines"], tmp_path / month)
        source = trip_files.CsvFolder(spark, str(tmp_path / month))
        ingest_query = ingest.ingest_trip_files(
            source, topics, f"{tmp_path}/{run_id}", catch_up=True
        )
        ingest_query.awaitTermination()
        workflows.run_live_pipeline(topics, root, str(tmp_path / "work"), catch_up=True)
        counts.append(indexes.scan_documents(spark, root, [schemas.CAR_INDEX]).count())
    assert counts[0] > 0 and counts == [counts[0], 2 * counts[0], 2 * counts[0]]


def test_result_table_rejects_different_checkpoint(spark, feed, awkward_dir):
    requests_df = Dataset(spark, awkward_dir).stream("user_docs")
    riders.run_latest_positions(
        requests_df, feed.output, feed.checkpoint, True
    ).awaitTermination()
    with pytest.raises(ValueError, match="another checkpoint"):
        riders.run_latest_positions(
            requests_df, feed.output, f"{feed.checkpoint}-new", True
        )


def test_search_alerts(spark, feed, awkward_dir):
    searches_df = Dataset(spark, awkward_dir).table("saved_searches")
    feed.run(
        "clean_messages",
        lambda: dashboards.run_search_alerts(
            feed.topics, searches_df, feed.output, feed.checkpoint, True
        ),
    )
    assert_columns_match_sql(feed.result(), live_sql.STREAM_SEARCH_ALERTS, awkward_dir)


def test_daily_summary_with_files_split_across_batches(spark, feed, awkward_dir):
    source = trip_files.LineTable(spark, feed.input)
    feed.run(
        "trip_lines",
        lambda: dashboards.run_daily_summary(
            source, feed.output, feed.checkpoint, catch_up=True
        ),
    )
    assert_columns_match_sql(
        feed.result(), live_sql.STREAM_DAILY_TRIP_SUMMARY, awkward_dir
    )


def test_upserts(spark, feed, awkward_dir):
    feed.run(
        "car_doc_writes",
        lambda: indexing.run_document_upserts(
            read_table_stream(spark, feed.input),
            feed.output,
            feed.checkpoint,
            catch_up=True,
        ),
    )
    cars_df = indexes.read_documents(spark, feed.output).select(
        "*", *documents.flatten_points()
    )
    assert_columns_match_sql(cars_df, indexing_sql.STREAM_UPSERT_DOCUMENTS, awkward_dir)


def test_indexing(spark, feed, awkward_dir):
    feed.run(
        "clean_messages",
        lambda: indexing.run_stream_indexing(
            feed.topics, feed.output, feed.checkpoint, catch_up=True
        ),
    )
    docs_df = indexes.scan_documents(spark, feed.output, schemas.EVENT_INDEXES).select(
        "*", *documents.flatten_points()
    )
    assert_columns_match_sql(docs_df, indexing_sql.INDEX_EVENT_STREAM, awkward_dir)


def test_each_message_is_either_cleaned_or_quarantined(spark, feed, awkward_dir):
    sink = FileTopics(spark, feed.output)
    quarantine_dir = feed.folder / "rejects"

    def start_queries():
        cleaning.run_stream_cleaning(
            feed.topics, sink, f"{quarantine_dir}-cleaning", catch_up=True
        ).awaitTermination()
        return cleaning.run_quarantine(
            feed.topics, str(quarantine_dir), feed.checkpoint, catch_up=True
        )

    feed.run("raw_messages", start_queries)
    delete_last_commit(Path(f"{quarantine_dir}-cleaning"))
    start_queries().awaitTermination()
    quarantined_df = cleaning.read_quarantine(spark, str(quarantine_dir))
    assert_columns_match_sql(
        quarantined_df, ingest_sql.QUARANTINE_BAD_MESSAGES, awkward_dir
    )
    cleaned_df = sink.read().select(*messages.parse_message_position("origin"))
    assert_same_rows(
        cleaned_df,
        [
            row[:3]
            for row in connect_duckdb(awkward_dir)
            .sql(ingest_sql.CLEAN_EVENT_STREAM)
            .fetchall()
        ],
    )
    received_df = (
        feed.topics.read(schemas.RAW_TOPICS)
        .select(*messages.POSITION_COLUMNS)
        .distinct()
    )
    assert_same_rows(
        cleaned_df.distinct().union(quarantined_df.select(*messages.POSITION_COLUMNS)),
        to_rows(received_df),
    )


def test_archive(spark, feed, awkward_dir):
    feed.run(
        "raw_messages",
        lambda: ingest.archive_csv(feed.topics, feed.output, feed.checkpoint, True),
    )
    records_df = trip_files.read_trips_csv(spark, feed.output)
    typed_df = lines.cast_records(
        records_df, schemas.DOUBLE_COLUMNS + schemas.INTEGER_COLUMNS
    )
    assert_columns_match_sql(typed_df, ingest_sql.ARCHIVE_EVENTS_CSV, awkward_dir)


def test_trip_files_round_trip_through_topic_and_archive(
    spark, tmp_path, awkward_tables, awkward_dir
):
    landing_dir = tmp_path / "delivered"
    topics = FileTopics(spark, str(tmp_path / "topics"))
    all_lines = awkward_tables["trip_lines"]
    is_first_file = pc.field("file_name") == "a.csv"
    for part in (
        all_lines.filter(is_first_file),
        all_lines.filter(~is_first_file),
        None,
    ):
        if part:
            write_csv_files(part, landing_dir)
        else:
            delete_last_commit(tmp_path / "ingest")
        source = trip_files.CsvFolder(spark, str(landing_dir))
        ingest.ingest_trip_files(
            source, topics, str(tmp_path / "ingest"), catch_up=True
        ).awaitTermination()
    assert topics.read().count() == len(
        connect_duckdb(awkward_dir).sql(ingest_sql.INGESTED_LINES).fetchall()
    )

    ingest.archive_csv(
        topics, str(tmp_path / "archive"), str(tmp_path / "archiving"), True
    ).awaitTermination()
    trips_df = rules.prepare_training_set(
        trip_files.read_history(spark, str(tmp_path / "archive"))
    )
    expected = connect_duckdb(awkward_dir).sql(
        f"WITH {sql.LINES_CTE}, {sql.clean_trips('records')} SELECT pick_up_hour, passengers,"
        f" {sql.COORDINATES}, minutes FROM trips"
    )
    assert_same_rows(trips_df.drop("trip_id"), expected.fetchall())


def test_live_pipeline_stays_active_and_processes_new_messages(spark, feed):
    queries = workflows.run_live_pipeline(feed.topics, feed.output, feed.checkpoint)
    try:
        pq.write_table(
            feed.tables["raw_messages"].slice(0, 50), feed.folder / "next.parquet"
        )
        (feed.folder / "next.parquet").rename(f"{feed.input}/part-0.parquet")
        deadline = time.monotonic() + 120
        while indexes.scan_documents(spark, feed.output, [schemas.CAR_INDEX]).isEmpty():
            assert time.monotonic() < deadline and all(
                query.isActive for query in queries
            )
            time.sleep(0.5)
    finally:
        for query in queries:
            query.processAllAvailable()
            query.stop()


def test_live_scoring_resumes_and_switches_to_improved_model(
    spark, sample_feed, sample_dir
):
    feed = sample_feed
    dataset = Dataset(spark, sample_dir)
    sink = FileTopics(spark, feed.output)
    # Train a deliberately inaccurate initial model so that retraining on new trips improves on it.
    mislabeled_df = (
        dataset.clean_trips().limit(30).withColumn("time_delta", F.lit(500.0))
    )
    registry = ModelRegistry(spark, str(feed.folder / "models")).ensure(mislabeled_df)

    def start_queries():
        query = scoring.run_live_predictions(
            feed.topics, sink, registry, feed.checkpoint, catch_up=True
        )
        query.awaitTermination()
        paths = str(feed.folder / "trials"), str(feed.folder / "refresh")
        return scoring.run_model_refresh(
            mislabeled_df, dataset.trip_lines(), registry, *paths, catch_up=True
        )

    feed.run("raw_messages", start_queries)
    assert registry.versions() == [0, 1]
    trial = runner.read_result(spark, str(feed.folder / "trials")).first()
    assert trial.released and trial.holdout_mae < trial.incumbent_mae

    published = [
        (origin, json.loads(payload))
        for origin, payload in to_rows(
            sink.read(["predictions"]).select("origin", "payload")
        )
    ]
    expected = connect_duckdb(sample_dir).sql(
        f"WITH {sql.EVENTS_CTE} SELECT concat_ws('-', topic, msg_partition, msg_offset) FROM timed"
        f" WHERE {sql.in_service_area(*sql.DROPOFF)}"
    )
    assert_same_rows([(origin,) for origin, _ in published], expected.fetchall())
    assert {
        (message["model_version"], message["prediction_mins"] == 500)
        for _, message in published
    } >= {(0, True), (1, False)}


def test_new_checkpoint_with_existing_registry_uses_all_trips_and_releases_model(
    spark, tmp_path, sample_dir
):
    dataset = Dataset(spark, sample_dir)
    mislabeled_df = materialize(
        dataset.clean_trips().limit(30).withColumn("time_delta", F.lit(500.0))
    )
    registry = ModelRegistry(spark, str(tmp_path / "models")).ensure(mislabeled_df)
    registry.release(1, registry.latest().model, mislabeled_df)
    for checkpoint_name in ("first", "second"):
        paths = str(tmp_path / "trials"), str(tmp_path / checkpoint_name)
        query = scoring.run_model_refresh(
            mislabeled_df, dataset.trip_lines(), registry, *paths, catch_up=True
        )
        query.awaitTermination()
    assert registry.versions()[:3] == [0, 1, 2]
    new_trip_count = rules.clean_trips(
        lines.parse_line_records(dataset.trip_lines().read())
    ).count()
    trials = runner.read_result(spark, str(tmp_path / "trials")).collect()
    assert [trial.training_trips + trial.holdout_trips for trial in trials] == [
        30 + new_trip_count
    ] * 2


def test_error_monitor_keeps_pinned_model_after_new_release(
    spark, sample_feed, sample_dir
):
    feed = sample_feed
    trips_df = Dataset(spark, sample_dir).clean_trips()

    def start_query():
        registry = ModelRegistry(spark, str(feed.folder / "models")).ensure(trips_df)
        query = scoring.run_error_monitor(
            feed.topics, registry, feed.output, feed.checkpoint, catch_up=True
        )
        if registry.versions() == [0]:
            mislabeled_df = trips_df.limit(30).withColumn("time_delta", F.lit(500.0))
            registry.release(1, fit_trip_time(mislabeled_df), mislabeled_df)
        return query

    feed.run("raw_messages", start_query)
    laws.stream_prediction_error(feed.result().toArrow(), sample_dir)

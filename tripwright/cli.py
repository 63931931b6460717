"""Command-line interface: ``python -m tripwright <command>``, or the same via ``spark-submit``.

Each command is a function. Its parameters after ``spark`` become its options, and those without a
default are required.
"""

from __future__ import annotations

import argparse
import contextlib
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tripwright import schemas, workflows
from tripwright.functions.geo import METRES_PER_UNIT, SERVICE_AREA, Box
from tripwright.models import trip_time
from tripwright.models.registry import ModelRegistry
from tripwright.operators import cleaning, fields, search
from tripwright.plans.catalog import get_all_queries
from tripwright.scratch import temporary_scratch
from tripwright.session import build_session
from tripwright.sources import indexes, retention, trip_files
from tripwright.sources.dataset import read_table_stream
from tripwright.sources.tables import KeyedTable
from tripwright.sources.topics import open_topics, read_topics
from tripwright.sources.trip_files import CsvFolder
from tripwright.streaming import cleaning as live_cleaning
from tripwright.streaming import (
    dashboards,
    indexing,
    ingest,
    nearby,
    progress,
    riders,
    runner,
    scoring,
)

PREVIEW_ROWS = 20


def _box(text: str) -> Box:
    return Box(*map(float, text.split(",")))


_OPTIONS = {
    "archive": {"help": "the folder of the archived CSV files, live and historical"},
    "catch_up": {
        "action": "store_true",
        "help": "stop once the present input is used up",
    },
    "checkpoint": {"help": "the folder that the job resumes from"},
    "compact_every": {
        "type": int,
        "help": "the batches between compactions; 0 for none",
    },
    "cutoff": {"help": "a date, with an optional time of day: older documents expire"},
    "data": {"help": "a dataset folder"},
    "end": {
        "help": "a date, with an optional time of day: only earlier documents are read"
    },
    "fence": {"type": _box, "help": "min_lat,max_lat,min_lon,max_lon"},
    "field": {"choices": schemas.GEO_FIELDS},
    "file_format": {"choices": ["csv", "parquet"], "help": "the format of the history"},
    "folder": {"help": "the folder that trip CSV files are delivered to"},
    "history": {"help": "the raw historical trips"},
    "lat": {"type": float},
    "lon": {"type": float},
    "model": {"help": "the folder of a saved model"},
    "name": {
        "choices": sorted(get_all_queries()),
        "metavar": "NAME",
        "help": "see the command 'queries'",
    },
    "output": {
        "help": "a new Parquet folder for the result; without it, a preview is printed"
    },
    "progress_log": {"help": "the folder that holds a report of each batch"},
    "radius": {"type": float},
    "registry": {"help": "the folder of the released models"},
    "root": {"help": "the folder that holds one table per index"},
    "route": {
        "action": "store_true",
        "help": "publish cars and users to separate topics",
    },
    "sink": {"help": "where to publish: a folder, or kafka://host:port"},
    "size": {"type": int},
    "source": {
        "help": "the input folder; topics may also be at kafka://host:port/topic,topic"
    },
    "start": {
        "help": "a date, with an optional time of day: earlier documents are not read"
    },
    "start_from": {"help": "the documents to merge into, if not those of the table"},
    "summary": {"help": "the folder of the hourly counts of expired documents"},
    "topics": {"nargs": "+"},
    "unit": {"choices": list(METRES_PER_UNIT)},
    "validate": {
        "action": "store_true",
        "help": "report R-squared on a 60/40 split instead",
    },
    "work": {"help": "a folder for the checkpoints and the topics between the stages"},
}

COMMANDS: dict[str, Callable] = {}


def _command(function: Callable) -> Callable:
    COMMANDS[function.__name__.replace("_", "-")] = function
    return function


@_command
def queries(spark):
    """List the built-in queries."""
    for name, query_fn in get_all_queries().items():
        print(f"{name}: {inspect.getdoc(query_fn).splitlines()[0]}")


@_command
def query(spark, name, data, output=None):
    """Run a built-in query on a dataset."""
    return get_all_queries()[name](spark, data)


@_command
def prepare(spark, history, file_format="csv", fence=SERVICE_AREA, output=None):
    """Clean historical trips and build the training set."""
    return cleaning.prepare_training_set(
        trip_files.read_history(spark, history, file_format), fence
    )


@_command
def predict(
    spark,
    history,
    sink=None,
    validate=False,
    file_format="csv",
    fence=SERVICE_AREA,
    model=None,
    output=None,
):
    """Train the trip-time decision tree on history, then publish predictions or validate it."""
    raw_df = trip_files.read_history(spark, history, file_format)
    return workflows.run_batch_job(
        raw_df, sink and open_topics(spark, sink), validate, fence, model_path=model
    )


@_command
def predict_requests(spark, model, table, fence=SERVICE_AREA, output=None):
    """Predict trip duration in minutes for the requests in a document table with a saved model."""
    requests_df = trip_time.request_features(indexes.read_documents(spark, table))
    return trip_time.predict_requests(
        trip_time.load_model(spark, model), requests_df, fence
    )


@_command
def history_path(spark, folder, root, work, fence=SERVICE_AREA):
    """Run the history pipeline on a folder of trip files: clean, train, score, publish, index."""
    workflows.run_history_pipeline(CsvFolder(spark, folder), root, work, fence)


@_command
def feedback_path(
    spark,
    source,
    history,
    archive,
    sink,
    work,
    file_format="csv",
    fence=SERVICE_AREA,
    output=None,
):
    """Archive live events alongside the history, train on both and publish the predictions."""
    raw_df = trip_files.read_history(spark, history, file_format)
    return workflows.run_feedback_pipeline(
        open_topics(spark, source),
        raw_df,
        archive,
        open_topics(spark, sink),
        work,
        fence,
    )


@_command
def live_path(spark, source, root, work, fence=SERVICE_AREA, catch_up=False):
    """Clean and publish live events, and index them for search."""
    return workflows.run_live_pipeline(
        open_topics(spark, source), root, work, fence, catch_up=catch_up
    )


@_command
def find(
    spark,
    table,
    field="pick_location",
    lat=search.CITY_CENTRE[0],
    lon=search.CITY_CENTRE[1],
    radius=search.DEFAULT_RADIUS,
    unit=search.DEFAULT_UNIT,
    size=search.DEFAULT_HITS,
    start=None,
    end=None,
    output=None,
):
    """Find the nearest documents in a table within a radius; size 0 returns only the count."""
    docs_df = indexes.read_documents(spark, table, start, end)
    if not size:
        return search.count_matches(
            search.filter_within_radius(docs_df, field, lat, lon, radius, unit)
        )
    return search.nearby_vehicles(docs_df, lat, lon, radius, unit, size, field)


@_command
def read_files(spark, folder, output=None):
    """Read possibly malformed trip files as string columns, with source file and line number."""
    return trip_files.read_csv_tolerant(spark, folder)


@_command
def load(spark, folder, table, set_aside):
    """Load trip files into a typed history table. Reloading a file adds no rows."""
    trip_files.load_trip_files(CsvFolder(spark, folder), table, set_aside)


@_command
def publish_files(
    spark, folder, sink, checkpoint, topic=schemas.CARS_TOPIC, catch_up=False
):
    """Watch a folder of trip files, and publish their trips as raw events."""
    return ingest.ingest_trip_files(
        CsvFolder(spark, folder), open_topics(spark, sink), checkpoint, topic, catch_up
    )


@_command
def clean(
    spark, source, sink, checkpoint, fence=SERVICE_AREA, route=False, catch_up=False
):
    """Clean the live car and user events, and publish them."""
    job = (
        live_cleaning.run_stream_routing if route else live_cleaning.run_stream_cleaning
    )
    return job(
        open_topics(spark, source),
        open_topics(spark, sink),
        checkpoint,
        fence,
        catch_up=catch_up,
    )


@_command
def pace(spark, progress_log, source, topics=schemas.RAW_TOPICS, output=None):
    """Report each logged batch's message count, backlog and duration, and whether it kept up."""
    return progress.build_throughput_report(
        read_topics(spark, source, topics), progress_log
    )


@_command
def index_events(
    spark,
    source,
    root,
    checkpoint,
    topics=schemas.EVENT_INDEXES,
    catch_up=False,
    compact_every=indexing.COMPACT_EVERY,
):
    """Load cleaned events into one document table per topic."""
    return indexing.run_stream_indexing(
        open_topics(spark, source), root, checkpoint, topics, catch_up, compact_every
    )


@_command
def index_whole_events(
    spark,
    source,
    root,
    checkpoint,
    topics=schemas.RAW_TOPICS,
    catch_up=False,
    compact_every=indexing.COMPACT_EVERY,
):
    """Load events with all their fields into one table per topic, with schema evolution."""
    return indexing.run_dynamic_schema_indexing(
        open_topics(spark, source), root, checkpoint, topics, catch_up, compact_every
    )


@_command
def list_fields(spark, table, start=None, end=None, output=None):
    """Describe each field of a dynamic-schema event table."""
    return fields.list_fields(indexes.read_documents(spark, table, start, end))


@_command
def index_predictions(
    spark,
    source,
    root,
    checkpoint,
    catch_up=False,
    compact_every=indexing.COMPACT_EVERY,
):
    """Load published predictions into the predictions table."""
    return indexing.run_prediction_indexing(
        open_topics(spark, source), root, checkpoint, catch_up, compact_every
    )


@_command
def reset_index(spark, root, index):
    """Truncate or create an index, using its declared schema."""
    indexes.ensure_table(spark, root, index, reset=True)


@_command
def merge_writes(spark, table, writes, start_from=None):
    """Merge a Parquet table of full-document writes into a keyed table, by id."""
    existing_df = indexes.read_documents(spark, start_from or table)
    target = indexes.open_document_table(spark, table, "write_seq")
    indexes.merge_into(target, existing_df, spark.read.parquet(writes))


@_command
def reindex(spark, table, target, set_aside):
    """Reindex stored predictions into a target table, using their declared field names."""
    output_tables = (
        indexes.open_document_table(spark, path) for path in (target, set_aside)
    )
    indexes.reindex_predictions(indexes.read_documents(spark, table), *output_tables)


@_command
def expire(spark, root, summary, cutoff, topics=schemas.EVENT_INDEXES, output=None):
    """Roll up expired documents into hourly map counts, and print the now unused folders."""
    print(*retention.expire_documents(spark, root, summary, cutoff, topics), sep="\n")
    return retention.read_summaries(spark, summary)


@_command
def compact(spark, table):
    """Compact a table's changed day partitions for fast search, and print superseded folders."""
    keyed_table = KeyedTable(spark, table)
    keyed_table.compact()
    print(*keyed_table.remove_superseded(), sep="\n")


@_command
def show(spark, table, output=None):
    """Read the current rows of a keyed table."""
    return runner.read_result(spark, table)


@_command
def show_topics(spark, source, topics=None, output=None):
    """Read the messages currently in the topics."""
    return read_topics(spark, source, topics)


@_command
def search_alerts(spark, source, searches, table, checkpoint, catch_up=False):
    """Count the cleaned events that match each saved search, per hour."""
    searches_df = spark.read.parquet(searches)
    return dashboards.run_search_alerts(
        open_topics(spark, source), searches_df, table, checkpoint, catch_up
    )


@_command
def geofence_counts(spark, source, fences, table, checkpoint, catch_up=False):
    """Count the live cars and ride requests in each geofence, per hour."""
    inputs = open_topics(spark, source), spark.read.parquet(fences)
    return dashboards.run_geofence_counts(*inputs, table, checkpoint, catch_up=catch_up)


@_command
def predict_live(
    spark, source, sink, registry, checkpoint, fence=SERVICE_AREA, catch_up=False
):
    """Publish a prediction for every live event, using the latest released model."""
    topics = open_topics(spark, source), open_topics(spark, sink)
    return scoring.run_live_predictions(
        *topics, ModelRegistry(spark, registry), checkpoint, fence, catch_up
    )


@_command
def watch_error(
    spark, source, registry, table, checkpoint, fence=SERVICE_AREA, catch_up=False
):
    """Monitor the released model's hourly prediction error on live events."""
    model_registry = ModelRegistry(spark, registry)
    return scoring.run_error_monitor(
        open_topics(spark, source), model_registry, table, checkpoint, fence, catch_up
    )


@_command
def refresh_model(
    spark,
    history,
    folder,
    registry,
    table,
    checkpoint,
    file_format="csv",
    fence=SERVICE_AREA,
    catch_up=False,
):
    """Release a model trained on history, and a new version whenever new files improve on it."""
    trips_df = cleaning.clean_trips(
        trip_files.read_history(spark, history, file_format), fence
    )
    inputs = trips_df, CsvFolder(spark, folder), ModelRegistry(spark, registry)
    return scoring.run_model_refresh(
        *inputs, table, checkpoint, fence, catch_up=catch_up
    )


def _register_table_command(name: str, job: Callable, open_source: Callable) -> None:
    """Register a command for a streaming job that reads one source and writes one table."""

    def start_job(spark, source, table, checkpoint, catch_up=False):
        return job(open_source(spark, source), table, checkpoint, catch_up=catch_up)

    start_job.__doc__ = job.__doc__
    COMMANDS[name] = start_job


_register_table_command("archive", ingest.archive_csv, open_topics)
_register_table_command("quarantine", live_cleaning.run_quarantine, open_topics)
_register_table_command("drop-retries", live_cleaning.run_retry_filter, open_topics)
_register_table_command("event-histogram", dashboards.run_event_histogram, open_topics)
_register_table_command("busiest-cells", dashboards.run_busiest_cells, open_topics)
_register_table_command("cars-near-users", nearby.run_cars_near_users, open_topics)
_register_table_command("daily-summary", dashboards.run_daily_summary, CsvFolder)
_register_table_command(
    "latest-positions", riders.run_latest_positions, read_table_stream
)
_register_table_command("user-sessions", riders.run_user_sessions, read_table_stream)
_register_table_command(
    "apply-writes", indexing.run_document_upserts, read_table_stream
)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tripwright", description="Trip analytics on Apache Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, handler in COMMANDS.items():
        summary = inspect.getdoc(handler).splitlines()[0]
        subparser = subparsers.add_parser(
            name, help=summary, description=inspect.getdoc(handler)
        )
        for parameter in list(inspect.signature(handler).parameters.values())[1:]:
            required = parameter.default is parameter.empty
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                **({"required": True} if required else {"default": parameter.default}),
                **_OPTIONS.get(parameter.name, {}),
            )
            if parameter.name == "catch_up":
                subparser.add_argument(
                    "--progress-log",
                    dest="log_to",
                    metavar="FOLDER",
                    **_OPTIONS["progress_log"],
                )
    return parser


def run(spark: SparkSession | None, argv: Sequence[str] | None = None) -> None:
    """Run one command and block until it finishes. Create a SparkSession if none is given."""
    options = vars(build_parser().parse_args(argv))
    spark = spark or build_session()
    log_dir = options.pop("log_to", None)
    log_context = (
        progress.logging_progress(spark, log_dir)
        if log_dir
        else contextlib.nullcontext()
    )
    with temporary_scratch(spark), log_context:
        result = COMMANDS[options.pop("command")](spark, **options)
        if isinstance(result, DataFrame) and options["output"]:
            result.write.parquet(options["output"])
        elif isinstance(result, DataFrame):
            result.show(options.get("size") or PREVIEW_ROWS, truncate=False)
        elif result is not None:
            runner.await_all([result] if isinstance(result, StreamingQuery) else result)


def main() -> None:
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tripwright").setLevel(logging.INFO)
    run(None)

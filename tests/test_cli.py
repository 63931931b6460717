"""End-to-end CLI tests, from file ingestion to search."""

from __future__ import annotations

import json

import pytest

from tests.compare import to_rows, assert_same_rows, connect_duckdb, write_csv_files
from tripwright import cli, schemas
from tripwright.plans import sql_fragments as sql
from tripwright.sources import indexes
from tripwright.sources.topics import read_topics


@pytest.fixture
def run(spark, tmp_path, awkward_tables):
    write_csv_files(awkward_tables["trip_lines"], tmp_path / "files")
    return lambda command: cli.run(spark, command.replace("@", f"{tmp_path}/").split())


def test_every_command_has_help(capsys):
    parser = cli.build_parser()
    for command in cli.COMMANDS:
        with pytest.raises(SystemExit):
            parser.parse_args([command, "--help"])
        assert f"tripwright {command}" in capsys.readouterr().out


def test_builtin_query_runs_by_name(run, sample_dir, capsys):
    run("queries")
    assert "nearby_vehicles: The three cars" in capsys.readouterr().out
    run(f"query --name nearby_vehicles --data {sample_dir}")
    assert "total_matches" in capsys.readouterr().out


def test_ingested_files_are_searchable(spark, run, tmp_path, awkward_dir):
    run("publish-files --folder @files --sink @raw --checkpoint @publishing --catch-up")
    run("live-path --source @raw --root @indexes --work @work --catch-up")
    run(
        "find --table @indexes/stream_cars --lat 40.75 --lon -73.97 --radius 900 --unit m --size 2"
        " --output @hits"
    )
    distance_sql = sql.metres(*sql.PICKUP, "40.75", "-73.97")
    expected = connect_duckdb(awkward_dir).sql(
        f"WITH {sql.LINES_CTE}, {sql.clean_trips('records')} SELECT {distance_sql} AS m, count(*) OVER ()"
        " FROM typed_trips"
        f" WHERE {sql.in_service_area(*sql.PICKUP)} AND m <= 900 ORDER BY m LIMIT 2"
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/hits").select("distance_m", "total_matches"),
        expected.fetchall(),
    )


def test_predict_publishes_unless_validate_is_set(spark, run, tmp_path):
    run("predict --history @files --sink @topics --validate --output @validated")
    assert not (tmp_path / "topics").exists()
    run("predict --history @files --sink @topics --model @model")
    published_df = read_topics(spark, f"{tmp_path}/topics", ["predictions"])
    assert published_df.count() == spark.read.parquet(f"{tmp_path}/validated").count()
    assert tuple(json.loads(published_df.first().payload)) == schemas.PREDICTION_FIELDS
    assert (tmp_path / "model" / "metadata").exists()


def test_merge_writes_is_idempotent(spark, run, tmp_path, awkward_dir):
    merge_command = (
        f"merge-writes --table @cars --writes {awkward_dir}/car_doc_writes.parquet"
    )
    snapshots = []
    for command in (
        f"{merge_command} --start-from {awkward_dir}/car_docs.parquet",
        merge_command,
    ):
        run(command)
        cars_df = indexes.read_documents(spark, f"{tmp_path}/cars")
        snapshots.append(
            to_rows(
                cars_df.select("doc_id", "write_seq", "event_time", "seat_available")
            )
        )
    assert_same_rows(*snapshots)


def test_rerunning_history_path_does_not_duplicate_documents(spark, run, tmp_path):
    counts = []
    for _ in range(2):
        run("history-path --folder @files --root @indexes --work @work")
        docs_df = indexes.scan_documents(spark, f"{tmp_path}/indexes", ["predictions"])
        counts.append(
            docs_df.filter("prediction_mins IS NULL AND `@hour` IS NOT NULL").count()
        )
    assert counts[0] == counts[1] > 0


def test_index_whole_events_logs_progress_and_compaction_preserves_fields(
    spark, run, tmp_path, awkward_dir
):
    source_args = f"--source {awkward_dir}/raw_messages.parquet --topics cars"
    run(
        f"index-whole-events {source_args} --root @all --checkpoint @at --catch-up --progress-log @log"
    )
    run(f"pace {source_args} --progress-log @log --output @pace")
    assert [
        batch.batch_id for batch in spark.read.parquet(f"{tmp_path}/pace").collect()
    ] == [0]
    run("list-fields --table @all/cars --output @before")
    run("compact --table @all/cars")
    run("list-fields --table @all/cars --start 2000-01-01 --output @after")
    before, after = (
        to_rows(spark.read.parquet(f"{tmp_path}/{name}"))
        for name in ("before", "after")
    )
    assert before
    assert_same_rows(after, before)

"""Property checks for queries that have no single expected result table.

Each check takes a query's result and its dataset, and validates it against a brute-force reference.
"""

from __future__ import annotations

import itertools
import json
import math

import numpy as np
import pyarrow as pa
import pytest

from tests.compare import assert_matches_sql, assert_same_rows, connect_duckdb
from tripwright import schemas
from tripwright.plans import ingest_sql
from tripwright.plans import sql_fragments as sql
from tripwright.plans.fleet_sql import COMPATIBLE_TRIPS

FEATURE_COLUMNS_SQL = f"pick_up_hour, {sql.COORDINATES}"
TRIP_LENGTH_SQL = sql.metres(*sql.PICKUP, *sql.DROPOFF)
CUTOFF_SQL = "TIMESTAMP '2023-03-27'"

PROPERTY_CHECKS = {}


def law(check):
    PROPERTY_CHECKS[check.__name__] = check
    return check


class ResultChecker:
    """DuckDB assertions on a dataset, with the output as ``result`` and clean trips as ``trips``."""

    def __init__(self, result: pa.Table, data_dir: str, trips: str = sql.TRIPS_CTE):
        self.db = connect_duckdb(data_dir, result=result)
        self.db.execute(f"CREATE TABLE trips AS WITH {trips} SELECT * FROM trips")

    def rows(self, query: str) -> list[tuple]:
        return self.db.sql(query).fetchall()

    def value(self, query: str):
        return self.rows(query)[0][0]

    def none(self, query: str) -> None:
        assert self.rows(query)[:3] == []

    def same(self, actual_sql: str, expected_sql: str) -> None:
        assert_same_rows(self.rows(actual_sql), self.rows(expected_sql))

    def is_a_tree(
        self, scored: str, prediction_col: str, features: str = FEATURE_COLUMNS_SQL
    ) -> None:
        self.none(
            f"SELECT {features} FROM {scored} GROUP BY ALL HAVING count(DISTINCT {prediction_col}) > 1"
        )
        assert (
            self.value(f"SELECT count(DISTINCT {prediction_col}) FROM {scored}")
            <= 2**12
        )

    def leaves_are_means(
        self, scored: str, prediction_col: str, tolerance: float
    ) -> None:
        self.none(
            f"SELECT {prediction_col} FROM {scored} GROUP BY ALL"
            f" HAVING abs(avg(minutes) / {prediction_col} - 1) > {tolerance}"
        )

    def error_ratio(
        self, scored: str, prediction_col: str, training: str = "trips"
    ) -> float:
        """Return the model's MAE divided by the MAE of always predicting the training mean."""
        mean_sql = f"(SELECT avg(minutes) FROM {training})"
        return self.value(
            f"SELECT avg(abs(minutes - {prediction_col})) / avg(abs(minutes - {mean_sql})) FROM {scored}"
        )

    def follows_trip_length(self) -> None:
        self.is_a_tree("result", "predicted_minutes")
        assert (
            self.value(f"SELECT corr(predicted_minutes, {TRIP_LENGTH_SQL}) FROM result")
            >= 0.5
        )
        self.none(
            "SELECT * FROM result WHERE predicted_minutes NOT BETWEEN"
            " (SELECT min(minutes) - 1e-9 FROM trips) AND (SELECT max(minutes) + 1e-9 FROM trips)"
        )


@law
def ingest_trip_files(result, data_dir):
    assert_matches_sql(
        result.drop_columns("payload"), ingest_sql.INGESTED_LINES, data_dir
    )
    string_columns = (
        "vendor_id",
        *schemas.TIME_COLUMNS,
        "store_and_fwd_flag",
        "payment_type",
    )
    select_list = ", ".join(
        name if name in string_columns else sql.number(name)
        for name in schemas.TRIP_COLUMNS
    )
    joined = connect_duckdb(data_dir, result=result).sql(
        f"WITH {sql.LINES_CTE} SELECT payload, {select_list}, event_timestamp"
        " FROM records JOIN (SELECT file_name, line_no, payload, event_timestamp"
        " FROM result) USING (file_name, line_no)"
    )
    for payload, *expected in joined.fetchall():
        assert json.loads(payload) == dict(
            zip([*schemas.TRIP_COLUMNS, "timestamp"], expected)
        )


@law
def route_event_stream(result, data_dir):
    assert_matches_sql(
        result.drop_columns("payload"), ingest_sql.ROUTED_EVENTS, data_dir
    )
    joined = connect_duckdb(data_dir, result=result).sql(
        f"WITH {sql.EVENTS_CTE} SELECT DISTINCT r.payload,"
        f" {', '.join(f'e.{name}' for name in schemas.EVENT_FIELDS)}"
        " FROM result r JOIN events e"
        " ON (e.topic, e.msg_partition, e.msg_offset) = (r.source_topic, r.msg_partition,"
        " r.msg_offset)"
    )
    for payload, *expected in joined.fetchall():
        assert json.loads(payload) == {
            k: v for k, v in zip(schemas.EVENT_FIELDS, expected) if v is not None
        }


@law
def compact_car_table(result, data_dir):
    checker = ResultChecker(result, data_dir)
    checker.same(
        "SELECT * EXCLUDE (block_no) FROM result",
        """SELECT doc_id, write_seq, event_time::DATE, pick_location.lat, pick_location.lon
           FROM (FROM car_docs UNION ALL BY NAME FROM car_doc_writes)
           QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY write_seq DESC) = 1""",
    )
    has_date_and_location = f"coalesce(event_date IS NOT NULL AND {sql.is_valid_point('pick_lat', 'pick_lon')}, false)"
    checker.none(
        f"FROM result WHERE NOT if({has_date_and_location}, block_no BETWEEN 1 AND 64, block_no = 0)"
    )
    checker.db.execute("CREATE TABLE placed AS FROM result WHERE block_no > 0")
    checker.none(
        """SELECT event_date, block_no FROM placed GROUP BY event_date, block_no
           QUALIFY count(*) > 2 * ceil(sum(count(*)) OVER (PARTITION BY event_date) / 64)"""
    )
    for axis in ("pick_lat", "pick_lon"):
        checker.none(
            f"""WITH blocks AS (SELECT event_date, block_no, min({axis}) AS low, max({axis}) AS high
                                FROM placed GROUP BY ALL)
                SELECT doc_id FROM placed JOIN blocks USING (event_date)
                WHERE low < {axis} AND {axis} < high GROUP BY ALL HAVING count(*) > 8"""
        )


@law
def stream_progress_log(result, data_dir):
    db = connect_duckdb(data_dir)
    log = result.sort_by("batch_id").to_pydict()
    received_count = len(
        db.sql(f"FROM raw_messages WHERE topic IN {schemas.RAW_TOPICS}")
    )
    assert log["batch_id"] == list(range(result.num_rows)) and result.num_rows > 1
    assert sum(log["messages"]) == received_count
    assert log["backlog"] == (received_count - np.cumsum(log["messages"])).tolist()
    assert sum(log["published"]) == len(db.sql(ingest_sql.CLEAN_EVENT_STREAM))
    assert (
        log["started_at"] == sorted(log["started_at"]) and min(log["duration_ms"]) > 0
    )
    for duration_ms, messages, kept_pace in zip(
        log["duration_ms"], log["messages"], log["kept_pace"]
    ):
        assert kept_pace == (duration_ms <= max(2_000, 10 * messages))


@law
def map_point_sample(result, data_dir):
    checker = ResultChecker(result, data_dir)
    checker.db.execute(
        f"CREATE TABLE cars AS WITH {sql.DOCUMENTS_CTE} SELECT *, count(*) OVER cell AS n,"
        " rank() OVER (cell ORDER BY doc_id) AS place"
        f" FROM (SELECT doc_id, {sql.cell('lat', 'lon')}, lat, lon FROM points"
        " WHERE index_name = 'stream_cars' AND geo_field = 'pick_location')"
        " WINDOW cell AS (PARTITION BY cell_lat, cell_lon)"
    )
    checker.same(
        "SELECT * FROM result",
        "SELECT doc_id, cell_lat, cell_lon, lat, lon, n / least(n, 20)"
        " FROM cars SEMI JOIN result USING (doc_id)",
    )
    checker.same(
        "SELECT cell_lat, cell_lon, count(*) FROM result GROUP BY ALL",
        "SELECT DISTINCT cell_lat, cell_lon, least(n, 20) FROM cars",
    )
    ((sample_size, mean_relative_rank),) = checker.rows(
        "SELECT count(*), avg((place - 0.5) / n) FROM cars SEMI JOIN result USING (doc_id)"
        " WHERE n > 20"
    )
    assert not sample_size or abs(mean_relative_rank - 0.5) <= 1.5 / math.sqrt(
        sample_size
    )


@law
def approx_active_users(result, data_dir):
    exact_counts = (
        connect_duckdb(data_dir)
        .sql(
            f"""SELECT ['hour', 'day', 'hour', 'all'][grouping(day, hour) + 1], coalesce(hour, day),
                   count(*), count(DISTINCT user_key)
            FROM (SELECT {sql.USER_KEY} AS user_key, date_trunc('hour', event_time) AS hour,
                         date_trunc('day', event_time)::TIMESTAMP AS day FROM user_docs)
            WHERE user_key IS NOT NULL AND hour IS NOT NULL GROUP BY ROLLUP (day, hour)"""
        )
        .fetchall()
    )
    actual = {(row["grain"], row["period_start"]): row for row in result.to_pylist()}
    assert result.num_rows == len(exact_counts)
    for grain, start, requests, users in exact_counts:
        assert actual[grain, start]["requests"] == requests
        assert abs(actual[grain, start]["approx_users"] - users) <= max(3, 0.05 * users)


@law
def approx_trip_minute_percentiles(result, data_dir):
    minutes_by_hour = dict(
        ResultChecker(result, data_dir).rows(
            "SELECT pick_up_hour, list(minutes ORDER BY minutes) FROM trips GROUP BY ALL"
        )
    )
    assert sorted(result["pick_up_hour"].to_pylist()) == sorted(minutes_by_hour)
    for row in result.to_pylist():
        minutes = minutes_by_hour[row["pick_up_hour"]]
        n = len(minutes)
        assert row["trips"] == n
        for name, q in (
            ("p50_minutes", 0.5),
            ("p90_minutes", 0.9),
            ("p99_minutes", 0.99),
        ):
            low = max(math.floor((q - 0.005) * n), 1)
            high = min(math.ceil((q + 0.005) * n) + 1, n)
            assert minutes[low - 1] <= row[name] <= minutes[high - 1]


@law
def approx_busy_routes(result, data_dir):
    checker = ResultChecker(result, data_dir)
    n = checker.value("SELECT count(*) FROM trips")
    checker.none(
        f"""SELECT * FROM (SELECT {sql.ROUTE_COLUMNS}, count(*) AS trips FROM trips GROUP BY ALL)
            FULL JOIN result USING (from_lat, from_lon, to_lat, to_lon)
            WHERE CASE WHEN approx_trips IS NULL THEN trips > 0.002 * {n}
                       ELSE trips IS NULL OR trips < 0.001 * {n} OR all_trips <> {n}
                            OR abs(approx_trips - trips) > 0.001 * {n} END"""
    )


@law
def forecast_cell_demand(result, data_dir, learnable=True):
    checker = ResultChecker(result, data_dir)
    checker.same(
        "SELECT * EXCLUDE (forecast_pickups) FROM result",
        f"""WITH pickups AS (SELECT {sql.cell(*sql.PICKUP)},
              date_trunc('hour', pickup_datetime) AS at_hour FROM trips),
                 grid AS (SELECT DISTINCT cell_lat, cell_lon, hour_start FROM pickups,
                            range({CUTOFF_SQL}, {CUTOFF_SQL} + INTERVAL 7 DAYS,
                              INTERVAL 1 HOUR) h(hour_start)
                          WHERE at_hour < {CUTOFF_SQL})
            SELECT g.*, count(*) FILTER (at_hour = hour_start),
                   count(*) FILTER (at_hour < {CUTOFF_SQL}
                     AND at_hour >= {CUTOFF_SQL} - INTERVAL 28 DAYS) / 28
            FROM grid g LEFT JOIN pickups p
              ON (g.cell_lat, g.cell_lon, hour(hour_start)) = (p.cell_lat, p.cell_lon,
                hour(at_hour))
            GROUP BY ALL""",
    )
    checker.none(
        "SELECT * FROM result WHERE NOT coalesce(isfinite(forecast_pickups)"
        " AND forecast_pickups >= 0, false)"
    )
    if not learnable:
        return
    assert checker.value(
        "SELECT sum(forecast_pickups) / sum(hour_mean) FROM result"
    ) == pytest.approx(1, abs=0.2)
    mse_ratio_sql = "sum(pow(forecast_pickups - actual_pickups, 2)) / sum(pow(hour_mean - actual_pickups, 2))"
    assert checker.value(f"SELECT {mse_ratio_sql} FROM result") < 1
    city_totals_sql = (
        f"SELECT {sql.build_select_list('sum({})'.format, ['forecast_pickups', 'actual_pickups', 'hour_mean'])}"
        " FROM result GROUP BY hour_start"
    )
    assert checker.value(f"SELECT {mse_ratio_sql} FROM ({city_totals_sql})") <= 1.25


@law
def fleet_trip_chains(result, data_dir):
    checker = ResultChecker(result, data_dir)
    checker.same(
        "SELECT trip_id, pickup_time, dropoff_time FROM result",
        "SELECT trip_id, pickup_datetime, dropoff_datetime FROM trips",
    )
    distance_sql = sql.metres(
        *(f"a.{name}" for name in sql.DROPOFF), *(f"b.{name}" for name in sql.PICKUP)
    )
    chain_condition = (
        "b.pickup_datetime BETWEEN a.dropoff_datetime AND a.dropoff_datetime + INTERVAL 900 SECONDS"
        f" AND round({distance_sql}, 3) <= 500"
    )
    checker.db.execute(
        "CREATE TABLE legs AS SELECT * FROM result JOIN trips USING (trip_id)"
    )
    checker.none(
        "SELECT previous_trip_id FROM legs WHERE previous_trip_id IS NOT NULL GROUP BY ALL"
        " HAVING count(*) > 1"
    )
    checker.none(
        f"""SELECT b.trip_id FROM legs b LEFT JOIN legs a ON a.trip_id = b.previous_trip_id
            WHERE NOT coalesce(CASE WHEN b.previous_trip_id IS NULL THEN b.leg = 1
              AND b.chain_id = b.trip_id
                                    ELSE {chain_condition} AND b.leg = a.leg + 1
                                      AND b.chain_id = a.chain_id END, false)"""
    )
    checker.none(f"""SELECT a.trip_id, b.trip_id
            FROM (SELECT * FROM legs ANTI JOIN (SELECT previous_trip_id AS trip_id
              FROM legs) USING (trip_id)) a
            JOIN (SELECT * FROM legs WHERE leg = 1) b ON {chain_condition}""")


@law
def fleet_steady_state(result, data_dir):
    routes = ResultChecker(result, data_dir).rows(
        f"SELECT {sql.ROUTE_COLUMNS}, count(*) FROM trips GROUP BY ALL"
    )
    cell_index = {
        cell: idx
        for idx, cell in enumerate(
            {route[n : n + 2] for route in routes for n in (0, 2)}
        )
    }
    counts = np.zeros((len(cell_index), len(cell_index)))
    for route in routes:
        counts[cell_index[route[:2]], cell_index[route[2:4]]] = route[4]
    departures = counts.sum(axis=1)
    transition_matrix = 0.85 * counts / np.maximum(departures, 1)[:, None]
    visits = np.linalg.solve(
        np.eye(len(cell_index)) - transition_matrix.T, np.ones(len(cell_index))
    )
    assert result.num_rows == len(cell_index)
    assert sum(result["fleet_share"].to_pylist()) == pytest.approx(1)
    for row in result.to_pylist():
        idx = cell_index[row["cell_lat"], row["cell_lon"]]
        assert row["departures"] == departures[idx]
        assert row["fleet_share"] == pytest.approx(
            visits[idx] / visits.sum(), rel=0.001
        )


@law
def staging_points(result, data_dir):
    pickups = np.array(
        ResultChecker(result, data_dir).rows(
            f"SELECT {', '.join(sql.PICKUP)} FROM trips"
        )
    ) * (111.2, 84.3)
    rows = sorted(result.to_pylist(), key=lambda row: (row["lat"], row["lon"]))
    assert [row["point_no"] for row in rows] == list(range(1, 21))
    centroids = np.array([(row["lat"], row["lon"]) for row in rows]) * (111.2, 84.3)
    squared_distances = ((pickups[:, None] - centroids[None]) ** 2).sum(axis=2)
    for idx, row in enumerate(rows):
        in_cluster = squared_distances.argmin(axis=1) == idx
        assert row["pickups"] == in_cluster.sum() > 0
        assert row["squared_km"] == pytest.approx(
            squared_distances[in_cluster, idx].sum(), abs=1e-6
        )
        assert np.linalg.norm(pickups[in_cluster].mean(axis=0) - centroids[idx]) <= 0.1
    assert (
        squared_distances.min(axis=1).sum()
        <= 0.12 * ((pickups - pickups.mean(axis=0)) ** 2).sum()
    )


@law
def carpool_pairing(result, data_dir):
    ranked_pairs = connect_duckdb(data_dir).sql(
        f"WITH {COMPATIBLE_TRIPS} SELECT trip_id, other_id, gap_m FROM compatible"
        " WHERE trip_id < other_id ORDER BY round(gap_m, 3), trip_id, other_id"
    )
    matched_ids, expected_pairs = set(), []
    for trip_id, other_id, gap_m in ranked_pairs.fetchall():
        if trip_id not in matched_ids and other_id not in matched_ids:
            matched_ids |= {trip_id, other_id}
            expected_pairs.append((trip_id, other_id, gap_m))
    assert_same_rows(result, expected_pairs)


@law
def assign_cars_to_requests(result, data_dir):
    checker = ResultChecker(result, data_dir)
    distance_sql = sql.metres("u.pick_lat", "u.pick_lon", "c.pick_lat", "c.pick_lon")
    checker.db.execute(
        f"""CREATE TABLE located AS WITH {sql.DOCUMENTS_CTE} SELECT * FROM docs
            WHERE event_time IS NOT NULL AND {sql.is_valid_point("pick_lat", "pick_lon")};
            CREATE TABLE possible AS
            SELECT u.doc_id AS user_doc_id, c.doc_id AS car_doc_id, {distance_sql} AS distance_m,
                   {sql.seconds("c.event_time", "u.event_time")} AS age_seconds
            FROM located u JOIN located c
              ON c.event_time BETWEEN u.event_time - INTERVAL 300 SECONDS AND u.event_time
            WHERE u.index_name = 'stream_users' AND c.index_name = 'stream_cars'
              AND coalesce(c.seat_available, 1) > 0 AND round(distance_m, 3) <= 16093.44;
            CREATE TABLE sent AS SELECT * FROM result WHERE car_doc_id IS NOT NULL"""
    )
    checker.same(
        "SELECT user_doc_id FROM result",
        "SELECT doc_id FROM located WHERE index_name = 'stream_users'",
    )
    checker.same(
        "FROM sent", "FROM possible SEMI JOIN sent USING (user_doc_id, car_doc_id)"
    )
    checker.none("SELECT car_doc_id FROM sent GROUP BY ALL HAVING count(*) > 1")
    checker.none(
        "FROM possible ANTI JOIN sent USING (user_doc_id) ANTI JOIN sent s USING (car_doc_id)"
    )


@law
def shared_ride_routes(result, data_dir):
    checker = ResultChecker(result, data_dir)
    checker.same("SELECT doc_id FROM result", "SELECT doc_id FROM user_docs")
    checker.db.execute(
        "CREATE TABLE served AS SELECT r.*, u.event_time AS asked_at, c.event_time AS reported_at,"
        " coalesce(seat_available, 3) AS seats, c.pick_location AS reported_place,"
        " u.drop_location FROM result r JOIN user_docs u USING (doc_id)"
        " LEFT JOIN car_docs c ON c.doc_id = car_doc_id WHERE status = 'served';"
        " CREATE TABLE rides AS SELECT ride_id, min(car_doc_id) AS car_doc_id,"
        " max(asked_at) AS ready_at, min(reported_at) AS reported_at, max(dropoff_eta) AS ends_at,"
        " arg_max(drop_location, dropoff_stop) AS last_stop FROM served GROUP BY ALL"
    )
    checker.none(
        "SELECT * FROM result WHERE (status = 'served') <> (car_doc_id IS NOT NULL)"
    )
    checker.none(
        """SELECT * FROM served WHERE NOT coalesce(
             riders <= seats AND pickup_stop < dropoff_stop
             AND pickup_eta BETWEEN asked_at AND asked_at + INTERVAL 52 MINUTES
             AND dropoff_eta >= pickup_eta AND ride_minutes <= 1.5 * direct_minutes + 5, false)"""
    )
    checker.none(
        """SELECT ride_id FROM served GROUP BY ALL
           HAVING count(DISTINCT car_doc_id) > 1 OR count(*) <> max(riders)
               OR list_sort(list(pickup_stop) || list(dropoff_stop)) <> range(1, 2 * count(*) + 1)
               OR list(pickup_eta ORDER BY pickup_stop) <> list(pickup_eta ORDER BY pickup_eta)"""
    )
    # A car is dispatched only after it has reported its position and finished its previous ride.
    checker.none(
        """FROM rides QUALIFY ready_at < coalesce(
             lag(ends_at) OVER (PARTITION BY car_doc_id ORDER BY ready_at, ends_at), reported_at)"""
    )
    # No request is left unserved while an idle car with a seat is within the final search radius.
    distance_sql = sql.metres(
        "u.pick_location.lat", "u.pick_location.lon", "place.lat", "place.lon"
    )
    checker.none(
        f"""WITH free AS (
              SELECT coalesce(max(ends_at), min(event_time)) AS free_at,
                     coalesce(arg_max(last_stop, ends_at), any_value(pick_location)) AS place
              FROM car_docs c LEFT JOIN rides ON c.doc_id = car_doc_id
              WHERE coalesce(seat_available, 3) > 0 GROUP BY c.doc_id)
            SELECT u.doc_id FROM (SELECT *
                   FROM user_docs SEMI JOIN (FROM result WHERE status = 'no_car') USING (doc_id)) u
            JOIN free ON free_at BETWEEN u.event_time - INTERVAL 4 HOURS AND u.event_time
            WHERE {sql.is_valid_point("place.lat", "place.lon")} AND {distance_sql} <= 10000"""
    )
    assert checker.value("SELECT count(*) FROM served") >= 0.8 * checker.value(
        "SELECT count(*) FROM result WHERE status <> 'unplannable'"
    )
    assert checker.value("SELECT avg((riders > 1)::INT) FROM served") >= 0.1


@law
def predict_trip_history(result, data_dir, learnable=True):
    checker = ResultChecker(result, data_dir)
    checker.same(
        "SELECT * EXCLUDE (prediction_mins) FROM result",
        f"SELECT trip_id, {FEATURE_COLUMNS_SQL}, minutes FROM trips",
    )
    scored = "(SELECT *, time_delta AS minutes FROM result)"
    checker.is_a_tree(scored, "prediction_mins")
    checker.leaves_are_means(scored, "prediction_mins", 1e-5)
    if not learnable:
        return
    assert checker.error_ratio(scored, "prediction_mins") <= 0.55


@law
def validate_trip_time_model(result, data_dir, learnable=True):
    checker = ResultChecker(result, data_dir)
    checker.same(
        "SELECT trip_id, label FROM result", "SELECT trip_id, minutes FROM trips"
    )
    scored = "(SELECT * FROM result JOIN trips USING (trip_id))"
    train, test = (
        f"(SELECT * FROM {scored} WHERE split = '{split}')"
        for split in ("train", "test")
    )
    n = result.num_rows
    assert abs(
        checker.value(f"SELECT count(*) FROM {train}") - 0.6 * n
    ) <= 4 * math.sqrt(0.24 * n)
    checker.is_a_tree(scored, "prediction")
    checker.leaves_are_means(train, "prediction", 1e-6)
    checker.same(
        "SELECT DISTINCT split, split_r2 FROM result",
        "SELECT split, 1 - avg(pow(label - prediction, 2)) / var_pop(label)"
        " FROM result GROUP BY ALL",
    )
    if not learnable:
        return
    assert checker.error_ratio(test, "prediction", train) <= 0.85


@law
def history_files_to_prediction_index(result, data_dir):
    checker = ResultChecker(
        result, data_dir, f"{sql.LINES_CTE}, {sql.clean_trips('records')}"
    )
    checker.same(
        "SELECT * EXCLUDE (predicted_timedelta) FROM result",
        f"SELECT file_name, line_no, {', '.join(sql.PICKUP + sql.DROPOFF)}, pick_up_hour"
        " FROM trips",
    )
    scored = "(SELECT * FROM result JOIN trips USING (file_name, line_no))"
    checker.is_a_tree(scored, "predicted_timedelta")
    checker.leaves_are_means(scored, "predicted_timedelta", 1e-5)
    assert checker.error_ratio(scored, "predicted_timedelta") <= 0.55


@law
def predict_ride_requests(result, data_dir, learnable=True):
    checker = ResultChecker(result, data_dir)
    checker.same(
        "SELECT * EXCLUDE (predicted_minutes) FROM result",
        f"""SELECT doc_id, hour(event_time), pick_lon, pick_lat, drop_lon, drop_lat
            FROM (SELECT *, {sql.FLATTENED_POINT_COLUMNS} FROM user_docs) WHERE event_time IS NOT NULL
             AND {sql.in_service_area("pick_lat", "pick_lon")} AND {sql.in_service_area("drop_lat", "drop_lon")}""",
    )
    if not learnable:
        return
    checker.follows_trip_length()


@law
def stream_trip_time_predictions(result, data_dir, learnable=True):
    checker = ResultChecker(result, data_dir)
    checker.same(
        f"SELECT topic, msg_partition, msg_offset, {FEATURE_COLUMNS_SQL} FROM result",
        f"WITH {sql.EVENTS_CTE} SELECT topic, msg_partition, msg_offset, hour(event_time),"
        f" {sql.COORDINATES}"
        f" FROM timed WHERE {sql.in_service_area(*sql.DROPOFF)}",
    )
    if not learnable:
        return
    checker.follows_trip_length()


@law
def stream_model_refresh(result, data_dir, learnable=True):
    stream_trip_time_predictions(result, data_dir, learnable)
    connection = connect_duckdb(data_dir, result=result)
    ((version, released, challenger_mae, incumbent_mae),) = connection.sql(
        "SELECT DISTINCT model_version, challenger_released, challenger_mae, incumbent_mae"
        " FROM result"
    ).fetchall()
    assert released == (challenger_mae < incumbent_mae) == (version > 0)


@law
def stream_prediction_error(result, data_dir):
    checker = ResultChecker(result, data_dir)
    mean = checker.value("SELECT avg(minutes) FROM trips")
    checker.same(
        "SELECT hour_start, trips, mean_minutes, baseline_mae FROM result",
        f"""WITH {sql.decoded("(SELECT DISTINCT * FROM raw_messages)", schemas.TRIP_COLUMNS)},
              {sql.clean_trips("decoded")}
            SELECT date_trunc('hour', pickup_datetime), count(*), avg(minutes),
                   avg(abs(minutes - {mean}::DOUBLE))
            FROM trips GROUP BY ALL""",
    )
    checker.none("SELECT * FROM result WHERE abs(model_bias) > model_mae + 1e-9")
    assert (
        checker.value(
            "SELECT sum(trips * model_mae) / sum(trips * baseline_mae) FROM result"
        )
        <= 0.85
    )


@law
def trip_time_tree_rules(result, data_dir):
    checker = ResultChecker(result, data_dir)
    features = dict(
        zip(
            ("hour", "pick_lon", "pick_lat", "drop_lon", "drop_lat"),
            FEATURE_COLUMNS_SQL.split(", "),
        )
    )
    join_condition = " AND ".join(
        f"{column} > coalesce({name}_low, '-inf') AND {column} <= coalesce({name}_high, 'inf')"
        for name, column in features.items()
    )
    checker.db.execute(
        f"CREATE TABLE scored AS SELECT * FROM trips JOIN result ON {join_condition}"
    )
    checker.same("SELECT trip_id FROM scored", "SELECT trip_id FROM trips")
    checker.same(
        "SELECT leaf_no, trips, predicted_minutes FROM result",
        "SELECT leaf_no, count(*), avg(minutes) FROM scored GROUP BY ALL",
    )
    # Leaf volumes, measured in bins between split thresholds, must sum to the whole feature space.
    volumes = np.ones(result.num_rows)
    total_volume = 1
    for name in features:
        lows, highs = (result[f"{name}_{side}"].to_pylist() for side in ("low", "high"))
        bound_ranks = {
            bound: rank
            for rank, bound in enumerate(sorted({*lows, *highs} - {None}), start=1)
        }
        assert len(bound_ranks) <= 24
        volumes *= [
            bound_ranks.get(high, len(bound_ranks) + 1) - bound_ranks.get(low, 0)
            for low, high in zip(lows, highs)
        ]
        total_volume *= len(bound_ranks) + 1
    assert volumes.sum() == total_volume and result.num_rows <= 2**12
    assert checker.error_ratio("scored", "predicted_minutes") <= 0.55


@law
def tune_tree_depth(result, data_dir):
    checker = ResultChecker(result, data_dir)
    checker.same(
        "SELECT DISTINCT trips, baseline_mae FROM result",
        "SELECT count(*), avg(abs(minutes - (SELECT avg(minutes) FROM trips))) FROM trips",
    )
    checker.same(
        "SELECT max_depth, max_bins FROM result",
        "SELECT * FROM range(4, 17, 4) d, range(25, 51, 25) b",
    )
    checker.same(
        "SELECT max_depth, max_bins FROM result WHERE is_best",
        "SELECT max_depth, max_bins FROM result ORDER BY test_r2 DESC, max_depth, max_bins LIMIT 1",
    )
    checker.none(
        "SELECT * FROM result QUALIFY train_r2 < lag(train_r2) OVER (PARTITION BY max_bins"
        " ORDER BY max_depth)"
    )
    assert checker.value("SELECT min(test_mae / baseline_mae) FROM result") <= 0.85


@law
def compare_trip_time_models(result, data_dir):
    checker = ResultChecker(result, data_dir)
    train_sql = f"(SELECT * FROM trips WHERE pickup_datetime < {CUTOFF_SQL})"
    checker.same(
        "SELECT trip_id, minutes FROM result",
        f"SELECT trip_id, minutes FROM trips WHERE pickup_datetime >= {CUTOFF_SQL}",
    )
    scored = "(SELECT * FROM result JOIN trips USING (trip_id, minutes))"
    checker.is_a_tree(scored, "tree_minutes")
    for name in ("tree", "forest", "boosted"):
        assert checker.error_ratio(scored, f"{name}_minutes", train_sql) <= 0.9, name
    training = np.array(
        checker.rows(f"SELECT {FEATURE_COLUMNS_SQL}, minutes FROM {train_sql}")
    )
    held_out = np.array(
        checker.rows(f"SELECT {FEATURE_COLUMNS_SQL}, linear_minutes FROM {scored}")
    )
    mean = training.mean(axis=0)
    coefficients = np.linalg.lstsq((training - mean)[:, :-1], (training - mean)[:, -1])[
        0
    ]
    np.testing.assert_allclose(
        held_out[:, -1], (held_out - mean)[:, :-1] @ coefficients + mean[-1], atol=1e-6
    )


@law
def trip_time_backtest(result, data_dir, learnable=True):
    checker = ResultChecker(result, data_dir)
    checker.db.execute("""CREATE TABLE weeks AS
           SELECT week::DATE AS week_start, count(*) AS n, avg(minutes) AS mean,
                  min(minutes) AS low, max(minutes) AS high
           FROM range(TIMESTAMP '2023-03-06', TIMESTAMP '2023-03-28', INTERVAL 7 DAYS) w(week)
           JOIN trips ON dropoff_datetime < week GROUP BY ALL""")
    checker.same(
        "SELECT * EXCLUDE (predicted_minutes) FROM result",
        "SELECT trip_id, week_start, n, minutes FROM trips JOIN weeks"
        " ON pickup_datetime >= week_start AND pickup_datetime < week_start + 7",
    )
    for (week,) in checker.rows("SELECT week_start FROM weeks"):
        checker.is_a_tree(
            f"(SELECT * FROM result JOIN trips USING (trip_id) WHERE week_start = '{week}')",
            "predicted_minutes",
        )
    scored = "result JOIN weeks USING (week_start)"
    checker.none(
        f"SELECT * FROM {scored} WHERE predicted_minutes NOT BETWEEN low - 1e-9 AND high + 1e-9"
    )
    if not learnable:
        return
    assert (
        checker.value(
            f"SELECT avg(abs(minutes - predicted_minutes)) / avg(abs(minutes - mean)) FROM {scored}"
        )
        <= 0.85
    )


@law
def trip_time_error_breakdown(result, data_dir):
    checker = ResultChecker(result, data_dir)
    checker.same(
        "SELECT pick_up_hour, km_band, trips, mean_minutes FROM result",
        f"""SELECT pick_up_hour, km_band, count(*), avg(minutes)
            FROM (SELECT *, floor({TRIP_LENGTH_SQL} / 1000)::INTEGER AS km_band FROM trips)
            WHERE pickup_datetime >= {CUTOFF_SQL}
            GROUP BY GROUPING SETS ((pick_up_hour), (km_band), ())""",
    )
    checker.none("SELECT * FROM result WHERE abs(bias) > mae + 1e-9")
    grouping_set_maes = checker.rows(
        "SELECT sum(trips * mae) / sum(trips) FROM result"
        " GROUP BY pick_up_hour IS NULL, km_band IS NULL"
    )
    assert grouping_set_maes == [pytest.approx(grouping_set_maes[0])] * 3
    baseline_mae_sql = "avg(abs(minutes - (SELECT avg(minutes) FROM trips)))"
    assert grouping_set_maes[0][0] <= 0.85 * checker.value(
        f"SELECT {baseline_mae_sql} FROM trips"
    )


@law
def trip_time_intervals(result, data_dir, learnable=True):
    checker = ResultChecker(result, data_dir)
    checker.same(
        "SELECT trip_id, minutes FROM result",
        f"SELECT trip_id, minutes FROM trips WHERE pickup_datetime >= {CUTOFF_SQL}",
    )
    checker.none(
        "SELECT * FROM result WHERE NOT coalesce(0 <= low_minutes AND low_minutes <= high_minutes,"
        " false)"
    )
    checker.none(
        f"SELECT {FEATURE_COLUMNS_SQL} FROM result JOIN trips USING (trip_id) GROUP BY ALL"
        " HAVING count(DISTINCT (low_minutes, high_minutes)) > 1"
    )
    if not learnable:
        return
    coverage = checker.value(
        "SELECT avg((minutes BETWEEN low_minutes AND high_minutes)::INTEGER) FROM result"
    )
    assert abs(coverage - 0.8) <= 0.05 + 1.5 / math.sqrt(result.num_rows)
    baseline_width_sql = (
        "SELECT quantile_cont(minutes, 0.9) - quantile_cont(minutes, 0.1) FROM trips"
        f" WHERE pickup_datetime < {CUTOFF_SQL}"
    )
    assert checker.value(
        "SELECT avg(high_minutes - low_minutes) FROM result"
    ) < checker.value(baseline_width_sql)


@law
def archived_events_to_model(result, data_dir):
    events_cte = sql.decoded(
        "(SELECT DISTINCT * FROM raw_messages)", schemas.TRIP_COLUMNS
    )
    columns = ", ".join(schemas.TRIP_COLUMNS)
    union_sql = f"""(SELECT 'live' AS source, {columns} FROM decoded
                WHERE is_object AND topic IN ('cars', 'users')
                UNION ALL SELECT 'history', {columns} FROM trip_history)"""
    checker = ResultChecker(
        result, data_dir, f"{events_cte}, {sql.clean_trips(union_sql)}"
    )
    checker.same(
        f"SELECT source, {FEATURE_COLUMNS_SQL}, time_delta FROM result",
        f"SELECT source, {FEATURE_COLUMNS_SQL}, minutes FROM trips",
    )
    scored = "(SELECT *, time_delta AS minutes FROM result)"
    checker.is_a_tree(scored, "prediction_mins")
    checker.leaves_are_means(scored, "prediction_mins", 1e-5)
    assert checker.error_ratio(scored, "prediction_mins") <= 0.55


def min_assignment_distance(sources: np.ndarray, targets: np.ndarray) -> float:
    """Return the minimum total distance of a one-to-one assignment of vehicles to targets.

    Uses the Hungarian algorithm, with positions given as complex numbers.
    """
    n = len(sources)
    potential = np.zeros(n)
    assignment = np.full(n, -1)
    edge_cost = np.zeros(n)
    for vehicle in range(n):
        cost = np.abs(targets - sources[vehicle]) - potential
        predecessor = np.full(n, -1)
        visited = np.zeros(n, bool)
        while assignment[j := np.where(visited, np.inf, cost).argmin()] >= 0:
            visited[j] = True
            new_cost = (
                cost[j]
                + np.abs(targets - sources[assignment[j]])
                - potential
                - edge_cost[j]
                + potential[j]
            )
            improved = ~visited & (new_cost < cost)
            cost[improved], predecessor[improved] = new_cost[improved], j
        potential[visited] += cost[visited] - cost[j]
        while j >= 0:
            assignment[j] = (
                assignment[predecessor[j]] if predecessor[j] >= 0 else vehicle
            )
            edge_cost[j], j = abs(targets[j] - sources[assignment[j]]), predecessor[j]
    return edge_cost.sum()


@law
def fleet_rebalancing_plan(result, data_dir):
    checker = ResultChecker(result, data_dir)
    balances_sql = f"""
        SELECT day, cell_lat, cell_lon, sum(change)::BIGINT AS balance FROM (
          SELECT pickup_datetime::DATE AS day, {sql.cell(*sql.PICKUP)}, -1 AS change FROM trips
          UNION ALL SELECT pickup_datetime::DATE, {sql.cell(*sql.DROPOFF)}, 1 FROM trips
        ) GROUP BY ALL HAVING balance <> 0 ORDER BY day"""
    checker.same(
        "SELECT pickup_date, from_lat, from_lon, sum(vehicles) FROM result GROUP BY ALL"
        " UNION ALL SELECT pickup_date, to_lat, to_lon, -sum(vehicles) FROM result GROUP BY ALL",
        balances_sql,
    )
    checker.none(
        "SELECT * FROM result WHERE vehicles < 1 OR abs(distance_km - sqrt("
        "pow((to_lat - from_lat) * 1.112, 2) + pow((to_lon - from_lon) * 0.843, 2))) > 1e-9"
    )
    checker.none(
        "SELECT * EXCLUDE (vehicles), count(*) AS n FROM result GROUP BY ALL HAVING n > 1"
    )
    km_by_day = dict(
        checker.rows(
            "SELECT pickup_date, sum(vehicles * distance_km) FROM result GROUP BY ALL"
        )
    )
    for day, cells in itertools.groupby(checker.rows(balances_sql), lambda row: row[0]):
        lat, lon, balance = np.array([cell[1:] for cell in cells]).T
        positions = lat * 1.112j + lon * 0.843
        optimal_km = min_assignment_distance(
            *(positions.repeat(np.maximum(sign * balance, 0)) for sign in (1, -1))
        )
        assert optimal_km - 1e-6 <= km_by_day[day] <= optimal_km / 0.98 + 1e-6


@law
def service_zones(result, data_dir):
    checker = ResultChecker(result, data_dir)
    rows = checker.rows("SELECT * FROM result ORDER BY cell_lat, cell_lon")
    cell_index = {row[:2]: idx for idx, row in enumerate(rows)}
    adjacency = np.zeros((len(rows), len(rows)))
    for *route, trips in checker.rows(
        f"SELECT {sql.ROUTE_COLUMNS}, count(*) FROM trips GROUP BY ALL"
    ):
        adjacency[cell_index[tuple(route[:2])], cell_index[tuple(route[2:])]] = trips
    adjacency += adjacency.T
    degrees = adjacency.sum(axis=1)
    assert degrees.all() and degrees.tolist() == [row[2] for row in rows]
    modularity_matrix = (
        adjacency / degrees.sum() - np.outer(degrees, degrees) / degrees.sum() ** 2
    )

    def one_hot_encode(zones) -> np.ndarray:
        labels = np.unique(np.array(zones), axis=0, return_inverse=True)[1].ravel()
        return np.eye(labels.max() + 1)[labels]

    def compute_modularity(zones: np.ndarray) -> float:
        return np.trace(zones.T @ modularity_matrix @ zones)

    zones = one_hot_encode([row[3:5] for row in rows])
    assert [row[3:5] for row in rows] == [
        rows[zones[:, z].argmax()][:2] for z in zones.argmax(1)
    ]
    assert [row[5] for row in rows] == pytest.approx(
        [compute_modularity(zones)] * len(rows), abs=1e-9
    )
    for tile_size in range(1, 11):
        assert (
            compute_modularity(zones)
            >= compute_modularity(
                one_hot_encode(np.array(list(cell_index)) // tile_size)
            )
            - 1e-9
        )
    gains = (modularity_matrix - np.diag(np.diag(modularity_matrix))) @ zones
    assert (
        2 * (np.maximum(gains.max(axis=1), 0) - (gains * zones).sum(axis=1)).max()
        <= 0.001
    )
    assert 2 * np.triu(zones.T @ modularity_matrix @ zones, 1).max() <= 0.001

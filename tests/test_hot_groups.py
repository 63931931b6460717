"""Compare skew-handling operators with brute force, using thresholds low enough to trigger splits."""

from __future__ import annotations

import math
import random
import statistics

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests import awkward, laws
from tests.compare import to_rows, assert_matches_sql, assert_same_rows
from tripwright import scratch
from tripwright.functions.geo import EARTH_RADIUS_M
from tripwright.operators import graphs, matching, ordered, proximity
from tripwright.operators.tiles import ProximityBounds, Tiling
from tripwright.plans import fleet, fleet_sql
from tripwright.scratch import materialize, create_small_dataframe

MICROS_PER_SECOND = 1_000_000
HOTSPOTS = [
    (40.7, -73.9),
    (89.9995, 0.0),
    (-89.9999, 100.0),
    (0.0, 179.9999),
    (60.0, -179.9995),
]


def metres(a, b) -> float:
    (lat1, lon1), (lat2, lon2) = (map(math.radians, point) for point in (a, b))
    h = (
        math.sin((lat2 - lat1) / 2) ** 2
        + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    )
    return 2 * EARTH_RADIUS_M * math.asin(math.sqrt(h))


def make_skewed_points(seed: int, count: int) -> list[tuple]:
    """Return ``(id, at, place, size)`` rows near the poles and antimeridian, a third at one location."""
    rng = random.Random(seed)

    def random_location():
        if rng.random() < 0.33:
            return HOTSPOTS[0]
        lat, lon = rng.choice(HOTSPOTS)
        lon += rng.uniform(-180, 180) if abs(lat) > 89 else rng.gauss(0, 0.003)
        return max(min(lat + rng.gauss(0, 0.002), 90.0), -90.0), (lon + 180) % 360 - 180

    ids = rng.sample(range(-count, 10 * count), count)
    return [
        (
            n,
            rng.choice([0, rng.randrange(-20, 20) * 5 * MICROS_PER_SECOND]),
            random_location(),
            rng.randint(1, 3),
        )
        for n in ids
    ]


def make_points_df(spark, rows):
    nested_rows = [
        (n, timestamp, {"lat": lat, "lon": lon}, size)
        for n, timestamp, (lat, lon), size in rows
    ]
    return materialize(
        create_small_dataframe(
            spark,
            nested_rows,
            "id long, at long, place struct<lat: double, lon: double>, size int",
        )
    )


def brute_force_range_search(query, targets, bounds):
    in_window = (
        t for t in targets if -bounds.before <= t[1] - query[1] <= bounds.after
    )
    candidates = ((round(metres(query[2], t[2]) * 1_000), t[0]) for t in in_window)
    return sorted(hit for hit in candidates if hit[0] <= bounds.metres["place"] * 1_000)


@pytest.mark.parametrize("size", [3, 1_200])
def test_top_per_group(spark, size):
    df = spark.range(4_000).select((F.col("id") % 3 == 0).alias("group"), "id")
    top = ordered.top_per_group(df, ["group"], [F.desc("id")], size, "rank")
    groups = {
        flag: [n for n in range(3_999, -1, -1) if (n % 3 == 0) == flag][:size]
        for flag in (True, False)
    }
    assert_same_rows(
        top,
        [
            (flag, n, rank)
            for flag, ids in groups.items()
            for rank, n in enumerate(ids, 1)
        ],
    )


def test_running_aggregate_spans_block_boundaries(spark):
    rng = random.Random(1)
    rows = [
        (rng.choice("aab"), n, rng.choice([None, rng.randrange(99)]))
        for n in rng.sample(range(-200, 200), 150)
    ]
    df = create_small_dataframe(spark, rows, "key string, at long, value long")
    running_max = ordered.with_running_aggregate(
        df,
        "best",
        F.max,
        F.col("value"),
        keys=["key"],
        position=F.col("at"),
        block_width=7,
    )
    preceding_values = [
        [v for k, n, v in rows if k == key and n < position and v is not None]
        for key, position, _ in rows
    ]
    assert_same_rows(
        running_max,
        [
            (*row, max(values, default=None))
            for row, values in zip(rows, preceding_values)
        ],
    )


def test_row_index_with_sparse_ids(spark):
    ids = [-(2**62), -5, 0, 1, 70_000, 2**62]
    df = create_small_dataframe(
        spark, [("a", n) for n in ids] + [("b", 2)], "key string, id long"
    )
    expected = [("a", n, index) for index, n in enumerate(ids)] + [("b", 2, 0)]
    assert_same_rows(ordered.with_row_index(df, "place", ["key"], "id"), expected)


def test_exact_median(spark):
    rng = random.Random(2)
    groups = {
        size: [rng.choice([0.0, 7.0, 7.0001, rng.gauss(0, 1e3)]) for _ in range(size)]
        for size in range(1, 40)
    }
    df = create_small_dataframe(
        spark,
        [(key, v) for key, values in groups.items() for v in values],
        "key int, value double",
    )
    expected = [(key, key, statistics.median(values)) for key, values in groups.items()]
    assert_same_rows(ordered.exact_median(df, ["key"], "value"), expected)


def test_splitting_oversized_tiles_preserves_all_pairs(spark):
    points = make_points_df(spark, make_skewed_points(3, 300))
    tiles = Tiling(ProximityBounds.of(10, 10, place=200)).lay(
        points, points, block_side=16
    )
    queries, targets = tiles.covered()
    assert tiles.oversized_tiles > 0
    pairs_per_block = queries.join(targets, "block").groupBy("block").count()
    total, largest = pairs_per_block.agg(F.sum("count"), F.max("count")).first()
    assert total == tiles.pairs and largest <= 4 * 16**2


def test_neighbour_counts_and_ranks_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(proximity, "_BLOCK_SIDE", 32)
    monkeypatch.setattr(proximity, "_RANKED_PER_TILE", 4)
    bounds = ProximityBounds.of(30, 10, place=300)
    queries = make_skewed_points(4, 400)
    targets = make_skewed_points(5, 700)
    index = proximity.NeighbourIndex(make_points_df(spark, targets), bounds)
    queries_df = make_points_df(spark, queries).drop("size")
    hits = {
        query[0]: brute_force_range_search(query, targets, bounds) for query in queries
    }

    counts = index.around(queries_df, lowest=1).groupBy("id").agg(F.sum("neighbours"))
    assert_same_rows(
        counts, [(n, len(query_hits)) for n, query_hits in hits.items() if query_hits]
    )
    nearest = index.nearest(queries_df, 3).select("id", "hit_rank", "other_id")
    assert_same_rows(
        nearest,
        [(n, rank, hit[1]) for n in hits for rank, hit in enumerate(hits[n][:3], 1)],
    )


def test_dense_clusters_of_distinct_points_are_counted_exactly(spark, monkeypatch):
    monkeypatch.setattr(proximity, "_CROWD_ROWS", 5)
    bounds = ProximityBounds.of(30, 10, place=600)
    queries = make_skewed_points(12, 300)
    targets = make_skewed_points(13, 3_000)
    queries_df = make_points_df(spark, queries).drop("size")
    result = materialize(
        proximity.NeighbourIndex(make_points_df(spark, targets), bounds).around(
            queries_df, lowest=1
        )
    )
    assert result.filter("other_id IS NULL AND neighbours > 5").count() > 0
    totals = result.groupBy("id").agg(
        F.sum("neighbours"), F.rint(F.min("distance_m") * 1_000)
    )
    hits = {
        query[0]: brute_force_range_search(query, targets, bounds) for query in queries
    }
    assert_same_rows(
        totals,
        [
            (n, len(query_hits), query_hits[0][0])
            for n, query_hits in hits.items()
            if query_hits
        ],
    )


def test_nearest_neighbours_with_many_colocated_targets(spark, monkeypatch):
    monkeypatch.setattr(proximity, "_RANKED_PER_TILE", 2)
    rng = random.Random(11)
    bounds = ProximityBounds.of(30, 0, place=800)
    locations = [
        (40.7 + rng.gauss(0, 0.003), -73.9 + rng.gauss(0, 0.003)) for _ in range(20)
    ]
    targets = [
        (n, rng.randrange(25) * MICROS_PER_SECOND, rng.choice(locations), 1)
        for n in range(700)
    ]
    queries = [
        (n, rng.randrange(60) * MICROS_PER_SECOND, (lat + n * 3e-5, lon), 1)
        for n, (lat, lon) in enumerate(locations * 5)
    ]
    nearest = proximity.NeighbourIndex(make_points_df(spark, targets), bounds).nearest(
        make_points_df(spark, queries), 3
    )
    expected = [
        (query[0], rank, hit[1])
        for query in queries
        for rank, hit in enumerate(
            brute_force_range_search(query, targets, bounds)[:3], 1
        )
    ]
    assert_same_rows(nearest.select("id", "hit_rank", "other_id"), expected)


def test_matching_is_maximal_in_oversized_tiles(spark, monkeypatch):
    monkeypatch.setattr(matching, "_COPIES_PER_PASS", 10)
    bounds = ProximityBounds.of(30, 0, place=150)
    requests = make_skewed_points(6, 400)
    offers = make_skewed_points(7, 400)
    pairs = to_rows(
        matching.match_nearby(
            make_points_df(spark, requests),
            make_points_df(spark, offers),
            bounds,
            block_side=64,
        )
    )
    matched = dict(pairs)
    assert len(pairs) == len(matched) == len(set(matched.values()))
    for request in requests:
        eligible_ids = {
            n
            for _, n in brute_force_range_search(
                request, [offer for offer in offers if offer[3] >= request[3]], bounds
            )
        }
        assert (
            matched[request[0]] in eligible_ids
            if request[0] in matched
            else eligible_ids <= set(matched.values())
        )


def test_distributed_best_first_matching_equals_sequential_greedy(spark):
    rng = random.Random(8)
    edges = {tuple(sorted(rng.sample(range(150), 2))) for _ in range(400)}
    pairs = sorted(
        (float(rng.randrange(30)), low, high, low % 3, high % 3) for low, high in edges
    )
    matched_ids, expected = set(), []
    for _, low, high, *_ in pairs:
        if not {low, high} & matched_ids:
            matched_ids |= {low, high}
            expected.append((low, high))
    df = create_small_dataframe(
        spark, pairs, "cost double, low long, high long, low_area long, high_area long"
    )
    assert_same_rows(matching.match_best_first(df, pairs_per_task=60), expected)


def test_connected_components_of_long_chains_with_random_ids(spark):
    nodes = random.Random(9).sample(range(1_000), 400)
    chains = [nodes[:300], nodes[300:398], nodes[398:]]
    edges = create_small_dataframe(
        spark,
        [edge for chain in chains for edge in zip(chain, chain[1:])],
        "a int, b int",
    )
    expected = [
        (node, min(chain)) for chain in chains for node in chain if node != min(chain)
    ]
    assert_same_rows(graphs.connected_components(edges), expected)


def test_shortest_paths_minimize_cost_rather_than_hop_count(spark):
    edges = [(n, n + 1, 1.0) for n in range(4)] + [
        (0, 4, 9.0),
        (4, 0, 1.0),
        (7, 0, 1.0),
    ]
    df = create_small_dataframe(spark, edges, "source int, target int, cost double")
    costs = graphs.shortest_paths(df, F.lit(0))
    assert_same_rows(costs, [(n, float(n)) for n in range(5)])


@pytest.mark.parametrize("mixed_passes", [40, 2])
def test_stationary_distribution_with_self_loop_and_dangling_node(
    spark, monkeypatch, mixed_passes
):
    monkeypatch.setattr(graphs, "_MIXED_PASSES", mixed_passes)
    edges = [(0, 0, 50), (0, 1, 1), (1, 0, 1), (1, 2, 3), (3, 2, 1)]
    transition_matrix = np.zeros((4, 4))
    for source, target, weight in edges:
        transition_matrix[target, source] = (
            0.85 * weight / sum(w for s, _, w in edges if s == source)
        )
    visits = np.linalg.solve(np.eye(4) - transition_matrix, np.ones(4))
    df = create_small_dataframe(spark, edges, "source int, target int, weight long")
    probabilities = dict(
        to_rows(graphs.stationary_shares(df, follow=0.85, tolerance=0.001))
    )
    assert probabilities == pytest.approx(
        dict(enumerate(visits / visits.sum())), rel=0.001
    )


def test_carpooling_with_dense_cluster_of_distinct_routes(
    spark, tmp_path, awkward_tables, monkeypatch
):
    """Hundreds of trips share a pickup location and time, with dropoffs a few metres apart."""
    monkeypatch.setattr(proximity, "_CROWD_ROWS", 8)
    rng = random.Random(10)
    clustered_trips = [
        {
            "trip_id": trip_id,
            "pickup_datetime": "2023-03-14 08:00:00",
            "dropoff_datetime": "2023-03-14 08:30:00",
            "pickup_latitude": "40.6",
            "pickup_longitude": "-73.8",
            "dropoff_latitude": f"{rng.gauss(40.75, 0.001):.5f}",
            "dropoff_longitude": f"{rng.gauss(-73.98, 0.001):.5f}",
        }
        for trip_id in rng.sample(range(10_000), 500)
    ]
    history = pa.Table.from_pylist(
        clustered_trips, awkward_tables["trip_history"].schema
    )
    data_dir = awkward.write(tmp_path, {"trip_history": history})
    laws.carpool_pairing(fleet.carpool_pairing(spark, data_dir).toArrow(), data_dir)
    partners = fleet.carpool_partners(spark, data_dir)
    assert_matches_sql(partners, fleet_sql.CARPOOL_PARTNERS, data_dir)


@pytest.mark.parametrize("block_side", [16, 10_000])
def test_matching_prefers_nearest_cars_regardless_of_block_size(spark, block_side):
    # Riders are on a dense grid with 11 m spacing, each with a car about 1.1 m away.
    locations = [(40.7 + n // 9 * 1e-4, -73.9 + n % 9 * 1.3e-4) for n in range(81)]
    requests = [(n, 0, location, 1) for n, location in enumerate(locations)]
    offers = [(n, 0, (lat + 1e-5, lon), 1) for n, (lat, lon) in enumerate(locations)]
    bounds = ProximityBounds.of(seconds_before=60, seconds_after=0, place=250)
    matches = matching.match_nearby(
        make_points_df(spark, requests),
        make_points_df(spark, offers),
        bounds,
        block_side,
    )
    assert_same_rows(matches, [(n, n) for n in range(len(locations))])


def test_candidate_pairs_scale_with_perimeter_rather_than_area(spark, monkeypatch):
    pair_counts = []
    original_pairs_in = proximity._pairs_in

    def spy_pairs_in(tiles, bounds):
        pair_counts.append(tiles.pairs)
        return original_pairs_in(tiles, bounds)

    monkeypatch.setattr(proximity, "_CROWD_ROWS", 4)
    monkeypatch.setattr(proximity, "_pairs_in", spy_pairs_in)
    rng = random.Random(3)
    bounds = ProximityBounds.of(seconds_before=0, seconds_after=0, place=100)
    queries = [(n, 0, (0.001 + n * 1e-5, 0.001), 1) for n in range(20)]
    totals = []
    for count in (4_000, 16_000):
        targets = [
            (n, 0, (rng.uniform(0, 0.002), rng.uniform(0, 0.002)), 1)
            for n in range(count)
        ]
        result = proximity._count_clustered_targets(
            make_points_df(spark, queries), make_points_df(spark, targets), bounds
        )
        expected = [
            (query[0], len(brute_force_range_search(query, targets, bounds)))
            for query in queries
        ]
        assert_same_rows(result.groupBy("id").sum("neighbours"), expected)
        totals.append(sum(pair_counts) - sum(totals))
    # With 4x the targets and the same queries, an all-pairs comparison would do 4x the work.
    assert totals[1] < 2.5 * totals[0]


def make_chain_edges(spark, node_count: int, chain_length: int):
    non_root_nodes = spark.range(node_count).filter(f"id % {chain_length} > 0")
    return non_root_nodes.selectExpr("id AS node", "id - 1 AS previous")


def test_long_chain_traversal_bounds_materialized_rows_per_node(spark, monkeypatch):
    row_counts, original_store = [], scratch._store

    def spy_store(df, path):
        result = original_store(df, path)
        row_counts.append(result.count())
        return result

    monkeypatch.setattr(scratch, "_store", spy_store)
    chain_positions = graphs.follow_to_start(make_chain_edges(spark, 4_002, 2_000))
    expected = [(n, n - n % 2_000, n % 2_000) for n in range(4_002) if n % 2_000]
    assert_same_rows(chain_positions, expected)
    assert sum(row_counts) < 8 * len(expected)

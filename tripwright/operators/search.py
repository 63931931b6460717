"""Radius search over documents, for a single query or a table of saved searches."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripwright import schemas
from tripwright.functions import geo, parsing
from tripwright.operators import documents
from tripwright.operators.hints import ROW_BITS
from tripwright.operators.ordered import top_per_group
from tripwright.operators.regions import RegionCellIndex, index_regions_by_cell
from tripwright.scratch import materialize_with_metrics

# Default search parameters.
CITY_CENTRE = (40.74861, -73.98441)
DEFAULT_RADIUS = 10.0
DEFAULT_UNIT = "miles"
DEFAULT_HITS = 3

_BANDS_PER_LOG_UNIT = 8
_TASK_GROUPS = 512


def with_distance(df: DataFrame, field: str, lat: float, lon: float) -> DataFrame:
    """Add ``distance_m``, the distance from the point in ``field`` to a fixed point."""
    return df.withColumn(
        "distance_m", geo.distance_m(*geo.lat_lon(field), F.lit(lat), F.lit(lon))
    )


def filter_within_radius(
    df: DataFrame,
    field: str = "pick_location",
    lat: float = CITY_CENTRE[0],
    lon: float = CITY_CENTRE[1],
    radius: float = DEFAULT_RADIUS,
    unit: str = DEFAULT_UNIT,
) -> DataFrame:
    """Filter to documents within ``radius`` of a point (inclusive) and add ``distance_m``.

    A bounding-box filter is applied first so that Parquet can skip row groups.
    """
    if not (abs(lat) <= 90 and abs(lon) <= 180):
        raise ValueError(f"({lat}, {lon}) is not a point on the globe")
    radius_m = F.lit(geo.to_metres(radius, unit))
    lat_delta, lon_delta = geo.circle_extent(F.lit(lat), radius_m)
    doc_lat, doc_lon = geo.lat_lon(field)
    past_antimeridian = (doc_lon >= lon - lon_delta + 360) | (
        doc_lon <= lon + lon_delta - 360
    )
    bbox_df = documents.filter_valid_location(df, field).filter(
        doc_lat.between(lat - lat_delta, lat + lat_delta)
        & (doc_lon.between(lon - lon_delta, lon + lon_delta) | past_antimeridian)
    )
    within_radius = geo.to_millimetres("distance_m") <= geo.to_millimetres(radius_m)
    return with_distance(bbox_df, field, lat, lon).filter(within_radius)


def count_matches(df: DataFrame) -> DataFrame:
    """Return one row with ``total_matches``."""
    return df.agg(F.count("*").alias("total_matches"))


def get_top_hits(
    df: DataFrame, size: int, order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first ``size`` rows in ascending order, with ``hit_rank`` and ``total_matches``.

    Both are computed in one scan. Each task counts all its rows but emits only its local top hits.
    These are merged in groups, so the final aggregation stays small for any number of tasks.
    """
    sort_keys = [f"_key{i}" for i in range(len(order_by))]
    keyed_df = df.withColumns(dict(zip(sort_keys, map(parsing.as_column, order_by))))
    row_index = F.monotonically_increasing_id().bitwiseAND(2**ROW_BITS - 1)
    hit = F.struct(
        F.struct(*sort_keys).alias("key"), F.struct(*df.columns).alias("row")
    )

    def take_top(hits: Column) -> Column:
        return F.slice(F.array_sort(hits, _compare_by_key), 1, size).alias("hits")

    return (
        keyed_df.sortWithinPartitions(*sort_keys)
        .withColumns(
            {"_place": row_index, "_group": F.spark_partition_id() % _TASK_GROUPS}
        )
        .groupBy("_group")
        .agg(
            take_top(F.collect_list(F.when(F.col("_place") < size, hit))),
            F.count("*").alias("n"),
        )
        .agg(
            take_top(F.flatten(F.collect_list("hits"))),
            F.sum("n").alias("total_matches"),
        )
        .select(F.posexplode("hits"), "total_matches")
        .select((F.col("pos") + 1).alias("hit_rank"), "col.row.*", "total_matches")
    )


def _compare_by_key(one: Column, other: Column) -> Column:
    return (
        F.when(one["key"] < other["key"], -1)
        .when(one["key"] > other["key"], 1)
        .otherwise(0)
    )


def nearby_vehicles(
    df: DataFrame,
    lat: float = CITY_CENTRE[0],
    lon: float = CITY_CENTRE[1],
    radius: float = DEFAULT_RADIUS,
    unit: str = DEFAULT_UNIT,
    size: int = DEFAULT_HITS,
    field: str = "pick_location",
    ties: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the nearest documents within a radius, each with the total match count."""
    matches = filter_within_radius(df, field, lat, lon, radius, unit)
    return get_top_hits(matches, size, [geo.to_millimetres("distance_m"), *ties])


def count_by_distance_ring(
    indexes: Mapping[str, DataFrame],
    lat: float = CITY_CENTRE[0],
    lon: float = CITY_CENTRE[1],
    num_rings: int = 10,
    ring_width: float = 1.0,
    unit: str = DEFAULT_UNIT,
) -> DataFrame:
    """Count each index's pickups and dropoffs in rings around a point, including empty rings."""
    docs = documents.union_indexes(indexes)
    width_mm = round(geo.to_metres(ring_width, unit) * 1_000)
    distance = geo.distance_m("lat", "lon", F.lit(lat), F.lit(lon))
    ring = F.greatest(F.ceil(geo.to_millimetres(distance) / width_mm), F.lit(1)).cast(
        "int"
    )
    points = documents.explode_valid_points(docs, ["index_name"]).select(
        "index_name", "geo_field", ring.alias("ring"), F.lit(1).alias("docs")
    )
    zero_counts = (
        docs.sparkSession.range(1, num_rings + 1, numPartitions=1)
        .select(F.col("id").cast("int").alias("ring"), F.lit(0).alias("docs"))
        .withColumn("index_name", F.explode(F.lit(list(indexes))))
        .withColumn("geo_field", F.explode(F.lit(list(schemas.GEO_FIELDS))))
    )
    cumulative_window = Window.partitionBy("index_name", "geo_field").orderBy("ring")
    return (
        points.unionByName(zero_counts)
        .groupBy("index_name", "geo_field", "ring")
        .agg(F.sum("docs").alias("in_ring"))
        .filter(F.col("ring") <= num_rings)
        .withColumn("within_ring", F.sum("in_ring").over(cumulative_window))
    )


def filter_valid_searches(searches: DataFrame) -> DataFrame:
    """Filter to saved searches with a valid field, unit, centre and radius; add ``radius_m``."""
    units = F.create_map(
        *(F.lit(item) for unit in geo.METRES_PER_UNIT.items() for item in unit)
    )
    valid_df = searches.filter(
        F.col("geo_field").isin(*schemas.GEO_FIELDS)
        & F.col("radius_unit").isin(*geo.METRES_PER_UNIT)
        & geo.is_valid_point(*geo.lat_lon("center"))
        & (parsing.finite_or_null("radius") >= 0)
    )
    return valid_df.withColumn(
        "radius_m", F.col("radius") * F.try_element_at(units, "radius_unit")
    )


def index_searches_by_cell(valid_searches: DataFrame) -> RegionCellIndex:
    """Index valid searches by the grid cells that their circles overlap."""
    lat, lon = geo.lat_lon("center")
    lat_delta, lon_delta = geo.circle_extent(lat, F.col("radius_m"))
    circles = valid_searches.select(
        "search_id", "index_name", "geo_field", "center", "radius_m"
    )
    return index_regions_by_cell(
        circles, lat - lat_delta, lat + lat_delta, lon - lon_delta, lon + lon_delta
    )


def find_search_matches(
    docs: DataFrame, cell_index: RegionCellIndex, keep_cols: Sequence[str]
) -> DataFrame:
    """Return ``search_id``, ``keep_cols`` and ``distance_m`` for each search-document match."""
    points = documents.explode_valid_points(docs, ["index_name", *keep_cols])
    return (
        cell_index.candidates(points, on=["index_name", "geo_field"])
        .withColumn("distance_m", geo.distance_m("lat", "lon", *geo.lat_lon("center")))
        .filter(geo.to_millimetres("distance_m") <= geo.to_millimetres("radius_m"))
        .select("search_id", *keep_cols, "distance_m")
    )


def run_saved_searches(
    searches: DataFrame, indexes: Mapping[str, DataFrame]
) -> DataFrame:
    """Run all saved searches in one batch, returning each one's nearest hits and match count.

    The first pass counts matches per search and distance band. This gives the totals and a much
    smaller radius that contains the top hits, so the second pass has few documents to rank. A
    search with no hits returns one row with rank 0, so that its total is still reported.
    """
    docs = documents.union_indexes(indexes)
    valid_searches = filter_valid_searches(searches).filter(
        F.col("index_name").isin(*indexes)
    )
    band = F.floor(F.log1p(geo.to_millimetres("distance_m")) * _BANDS_PER_LOG_UNIT)
    cumulative_window = Window.partitionBy("search_id").orderBy("band")
    band_counts = (
        find_search_matches(docs, index_searches_by_cell(valid_searches), [])
        .groupBy("search_id", band.alias("band"))
        .agg(F.count("*").alias("matches"), F.max("distance_m").alias("farthest"))
        .withColumn(
            "nearer", F.sum("matches").over(cumulative_window) - F.col("matches")
        )
    )
    search_cols = ["search_id", "index_name", "geo_field", "center"]
    narrowed_df, metrics = materialize_with_metrics(
        valid_searches.join(band_counts, "search_id", "left")
        .withColumn("wanted", F.coalesce("max_hits", F.lit(DEFAULT_HITS)))
        .groupBy(*search_cols, "wanted")
        .agg(
            F.coalesce(F.sum("matches"), F.lit(0)).alias("total_matches"),
            F.max(F.when(F.col("nearer") < F.col("wanted"), F.col("farthest"))).alias(
                "radius_m"
            ),
        ),
        most_wanted=F.greatest(F.max("wanted"), F.lit(1)),
    )

    candidates = find_search_matches(
        docs,
        index_searches_by_cell(narrowed_df.dropna(subset=["radius_m"])),
        ["doc_id"],
    )
    order_by = [geo.to_millimetres("distance_m"), "doc_id"]
    ranked_df = top_per_group(
        candidates, ["search_id"], order_by, metrics["most_wanted"], "hit_rank"
    ).alias("hit")
    join_condition = (F.col("hit.search_id") == F.col("search.search_id")) & (
        F.col("hit_rank") <= F.col("wanted")
    )
    return (
        narrowed_df.alias("search")
        .join(ranked_df, join_condition, "left")
        .select("search.search_id", "hit_rank", "doc_id", "distance_m", "total_matches")
        .fillna(0, subset=["hit_rank"])
    )

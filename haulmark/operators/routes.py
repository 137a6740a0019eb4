"""Road paths for loads: precomputed lane polylines and raw routing responses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulmark.functions.invoice_json import parse_document


def _endpoint(path: Column, first: bool) -> tuple[Column, Column]:
    """[lon, lat] of the first or last point; NULL for an empty or NULL path."""
    idx = F.lit(0) if first else F.size(path) - F.lit(1)
    point = F.when(F.size(path) > 0, F.get(path, idx))
    return F.get(point, 0), F.get(point, 1)


ROUTE_COLUMNS = (
    "route_key", "point_count", "start_lon", "start_lat", "end_lon", "end_lat", "distance_km",
)


def path_points(polylines: DataFrame) -> Column:
    """The points of ``coordinates``, which is an array of points or its JSON text."""
    path = F.col("coordinates")
    if polylines.schema["coordinates"].dataType.typeName() == "string":
        path = F.from_json(path, "array<array<double>>")
    return path


def lane_routes(polylines: DataFrame) -> DataFrame:
    """One polyline per (origin 'City, ST', destination city name): smallest route_key.

    Keeps point count and endpoints of each path, not its points.
    """
    path = path_points(polylines)
    (start_lon, start_lat), (end_lon, end_lat) = _endpoint(path, True), _endpoint(path, False)
    short = polylines.select(
        "origin_city",
        "dest_city",
        "route_key",
        "distance_km",
        F.when(path.isNotNull(), F.size(path)).cast("int").alias("point_count"),
        start_lon.alias("start_lon"),
        start_lat.alias("start_lat"),
        end_lon.alias("end_lon"),
        end_lat.alias("end_lat"),
    )
    keyed = short.withColumn(
        "_dest_name", F.split_part(F.col("dest_city"), F.lit(","), F.lit(1))
    )
    return keyed.groupBy("origin_city", "_dest_name").agg(
        F.min_by(F.struct(*ROUTE_COLUMNS), F.col("route_key")).alias("_r")
    ).select(F.col("origin_city").alias("_origin_key"), "_dest_name", "_r.*")


def route_paths(loads: DataFrame, polylines: DataFrame) -> DataFrame:
    """Road path of every load whose lane has a polyline (others are absent).

    Lanes are joined as one short row each, which Spark broadcasts when they
    are small enough.
    """
    routes = lane_routes(polylines)
    keyed = loads.select(
        "load_id",
        F.concat(F.col("origin_city"), F.lit(", "), F.col("origin_state_code")).alias("_origin_key"),
        F.col("destination_city").alias("_dest_name"),
    )
    joined = keyed.join(routes, ["_origin_key", "_dest_name"], "inner")
    return joined.select("load_id", *ROUTE_COLUMNS)


def route_geojson(responses: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Path and distance from routing responses; failed responses give NULLs.

    ``keep`` names further columns of ``responses`` to return.

    A response is usable when the whole text is one JSON object, has no top-level ``error``
    key, and carries ``features[0].geometry.coordinates`` (pairs of numbers)
    and ``features[0].properties.segments[0].distance`` in metres.
    """
    doc = parse_document(F.col("response"))
    coords = F.try_variant_get(doc, "$.features[0].geometry.coordinates", "array<array<double>>")
    metres = F.try_variant_get(doc, "$.features[0].properties.segments[0].distance", "double")
    has_error = F.schema_of_variant(F.try_variant_get(doc, "$.error", "variant")).isNotNull()
    ok = F.coalesce(doc.isNotNull() & ~has_error & coords.isNotNull() & metres.isNotNull(), F.lit(False))
    return responses.select(
        "request_id",
        ok.alias("ok"),
        F.when(ok, F.size(coords)).cast("int").alias("point_count"),
        F.when(ok, F.round(metres / F.lit(1000.0), 1)).alias("distance_km"),
        F.when(ok, coords).alias("coordinates"),
        *keep,
    )

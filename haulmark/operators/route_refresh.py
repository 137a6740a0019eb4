"""Stored road paths brought up to date from truck-routing responses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulmark.functions.sphere import distance_km
from haulmark.operators.routes import path_points, route_geojson


def nearest_city(lat: Column, lon: Column, cities: Column) -> Column:
    """``City, ST`` of the city nearest to a point; ties go to the smallest name, then state.

    ``cities`` is an array of structs with the columns of the geocode table.
    """
    found = F.array_min(F.transform(cities, lambda c: F.struct(
        distance_km(lat, lon, c["latitude"], c["longitude"]).alias("km"),
        c["city_name"].alias("city"),
        c["state_code"].alias("state"),
    )))
    return F.concat(found["city"], F.lit(", "), found["state"])


def refreshed_polylines(polylines: DataFrame, responses: DataFrame, geocodes: DataFrame) -> DataFrame:
    """The polyline table after the latest usable response of each lane replaced its rows.

    A response with a path belongs to the lane between the cities nearest to
    its ends. Rows of lanes without such a response stay as they are. The
    geocode table has a row per city, so it travels as one array.
    """
    cities = geocodes.agg(F.collect_set(F.struct("latitude", "longitude", "city_name", "state_code"))).scalar()
    ends = ("origin_latitude", "origin_longitude", "dest_latitude", "dest_longitude", "requested_at")
    usable = route_geojson(responses, keep=ends).where("ok and point_count > 0").withColumn("cities", cities)
    lanes = usable.select(
        nearest_city(F.col("origin_latitude"), F.col("origin_longitude"), F.col("cities")).alias("origin_city"),
        nearest_city(F.col("dest_latitude"), F.col("dest_longitude"), F.col("cities")).alias("dest_city"),
        F.struct("coordinates", "distance_km").alias("path"),
        F.struct("requested_at", "request_id").alias("age"),
    )
    latest = lanes.groupBy("origin_city", "dest_city").agg(F.max_by("path", "age").alias("path")).select(
        F.concat("origin_city", F.lit(" -> "), "dest_city").alias("route_key"), "origin_city", "dest_city", "path.*"
    )
    stored = polylines.withColumn("coordinates", path_points(polylines)).select(*latest.columns)
    return stored.join(latest, ["origin_city", "dest_city"], "left_anti").select(*latest.columns).unionAll(latest)

"""Weather along the road of a load on its pickup day."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulmark.functions.sphere import cube, distance_km, with_neighbours
from haulmark.operators.routes import path_points, route_paths

#: Weather risk levels, worst first.
LEVELS = ("SEVERE", "HIGH", "MEDIUM", "LOW")


def _city_key(city: str) -> Column:
    return F.translate(F.trim(F.col(city)), ascii_uppercase, ascii_lowercase)


def cities_on_routes(polylines: DataFrame, geocodes: DataFrame, radius_km: float, state: str = "TX") -> DataFrame:
    """``route_key, city_name`` for every city of ``state`` within ``radius_km`` of a point of the route.

    Points and cities meet by grid cube, so only near ones are compared.
    """
    side = max(radius_km, 1.0) * 1.001
    points = polylines.select("route_key", F.explode(path_points(polylines)).alias("point")).select(
        "route_key", F.get("point", F.lit(1)).alias("lat"), F.get("point", F.lit(0)).alias("lon")
    )
    cities = geocodes.where(F.col("state_code") == state).select("city_name", "latitude", "longitude").distinct()
    around = cities.withColumn("cube", F.explode(with_neighbours(cube(F.col("latitude"), F.col("longitude"), side))))
    return (
        points.withColumn("cube", cube(F.col("lat"), F.col("lon"), side))
        .join(around, "cube")
        .where(distance_km(F.col("latitude"), F.col("longitude"), F.col("lat"), F.col("lon")) <= radius_km)
        .select("route_key", "city_name")
        .distinct()
    )


def route_weather_risk(
    loads: DataFrame, polylines: DataFrame, geocodes: DataFrame, weather: DataFrame, radius_km: float = 50.0
) -> DataFrame:
    """Worst weather on the pickup day (UTC) in the Texas cities that a load's road passes.

    Loads without a road path are absent. Observations without a known risk
    level don't count; a load whose cities have no observation keeps NULLs.
    Weather is looked up once per road and day, not per load.
    """
    day = F.date_from_unix_date(F.floor(F.unix_seconds("pickup_date") / 86400).cast("int"))
    paths = route_paths(loads, polylines).where("point_count > 0").select("load_id", "route_key")
    trips = loads.select("load_id", day.alias("day")).join(paths, "load_id")

    severity = F.array_position(F.array(*map(F.lit, LEVELS)), F.col("weather_risk_level"))
    observed = (
        weather.select(_city_key("city_name").alias("city"), F.col("date_valid_std").alias("day"), severity.alias("severity"))
        .where("severity > 0")
        .groupBy("city", "day")
        .agg(F.min("severity").alias("severity"))
    )
    passed = cities_on_routes(polylines, geocodes, radius_km).withColumn("city", _city_key("city_name"))
    risks = (
        trips.select("route_key", "day").distinct()
        .join(passed, "route_key")
        .join(observed, ["city", "day"])
        .groupBy("route_key", "day")
        .agg(F.count("*").alias("cities"), F.min(F.struct("severity", "city_name")).alias("worst"))
    )
    return trips.join(risks, ["route_key", "day"], "left").select(
        "load_id",
        F.coalesce("cities", F.lit(0)).cast("long").alias("cities_observed"),
        F.get(F.array(*map(F.lit, LEVELS)), F.col("worst.severity") - 1).alias("worst_weather_risk"),
        F.col("worst.city_name").alias("worst_city"),
    )

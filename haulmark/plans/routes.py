"""Route jobs: lane polylines per load and parsed routing responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from haulmark.operators import route_weather, routes
from haulmark.operators.route_refresh import refreshed_polylines
from haulmark.session import table_folder
from haulmark.sources.snapshot import current_table, replace_table
from haulmark.sources.tables import Tables, table_path


def _polylines(spark: SparkSession, root: str) -> DataFrame:
    """The polyline table as stored: paths may be arrays or JSON text."""
    return spark.read.parquet(table_path(root, "route_polylines"))


def route_paths(spark: SparkSession, root: str, stored: str | None = None) -> DataFrame:
    """Road path per load from lane polylines, or from the refreshed table at ``stored``."""
    polylines = current_table(spark, stored) if stored else _polylines(spark, root)
    return routes.route_paths(Tables(spark, root).loads, polylines)


def route_polyline_refresh(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the polyline table with the latest routing response of every lane."""
    t = Tables(spark, root)
    fresh = refreshed_polylines(_polylines(spark, root), t.route_responses, t.geocodes)
    return replace_table(fresh, out or table_folder(spark, root, "route_polylines"))


def route_weather_risk(spark: SparkSession, root: str, radius_km: float = 50.0) -> DataFrame:
    """Worst weather on the pickup day in the Texas cities that each load's road passes."""
    t = Tables(spark, root)
    return route_weather.route_weather_risk(t.loads, _polylines(spark, root), t.geocodes, t.weather, radius_km)


def route_geojson(spark: SparkSession, root: str) -> DataFrame:
    """Path and distance parsed from routing responses."""
    return routes.route_geojson(Tables(spark, root).route_responses)


ROUTE_PATHS_SQL = """
WITH lanes AS (
  SELECT origin_city AS okey, split_part(dest_city, ',', 1) AS dname,
         arg_min(route_key, route_key) AS route_key
  FROM route_polylines GROUP BY 1, 2),
picked AS (
  SELECT l.okey, l.dname, p.route_key, p.coordinates, p.distance_km
  FROM lanes l JOIN route_polylines p ON p.route_key = l.route_key)
SELECT lp.load_id, r.route_key,
       len(r.coordinates)::INTEGER AS point_count,
       CASE WHEN len(r.coordinates) > 0 THEN r.coordinates[1][1] END AS start_lon,
       CASE WHEN len(r.coordinates) > 0 THEN r.coordinates[1][2] END AS start_lat,
       CASE WHEN len(r.coordinates) > 0 THEN r.coordinates[len(r.coordinates)][1] END AS end_lon,
       CASE WHEN len(r.coordinates) > 0 THEN r.coordinates[len(r.coordinates)][2] END AS end_lat,
       r.distance_km
FROM load_postings lp
JOIN picked r ON r.okey = lp.origin_city || ', ' || lp.origin_state_code
             AND r.dname = lp.destination_city
"""

ROUTE_WEATHER_RISK_SQL = f"""
WITH trips AS (
  SELECT load_id, route_key, pickup_date::DATE AS day
  FROM ({ROUTE_PATHS_SQL}) JOIN load_postings USING (load_id) WHERE point_count > 0),
points AS (SELECT route_key, unnest(coordinates) AS point FROM route_polylines),
passed AS (
  SELECT DISTINCT route_key, city_name
  FROM points JOIN (SELECT DISTINCT * FROM city_geocodes WHERE state_code = 'TX') ON
    2 * 6371.0088 * asin(sqrt(least(1.0, pow(sin(radians(latitude - point[2]) / 2), 2)
      + cos(radians(latitude)) * cos(radians(point[2])) * pow(sin(radians(longitude - point[1]) / 2), 2)))) <= 50),
seen AS (
  SELECT route_key, p.city_name, date_valid_std AS day,
         min(list_position(['SEVERE', 'HIGH', 'MEDIUM', 'LOW'], weather_risk_level)) AS severity
  FROM passed p JOIN texas_weather w ON lower(trim(w.city_name)) = lower(trim(p.city_name))
  WHERE weather_risk_level IN ('SEVERE', 'HIGH', 'MEDIUM', 'LOW')
  GROUP BY ALL)
SELECT load_id, count(city_name) AS cities_observed,
       ['SEVERE', 'HIGH', 'MEDIUM', 'LOW'][min(severity)] AS worst_weather_risk,
       arg_min(city_name, (severity, city_name)) AS worst_city
FROM trips LEFT JOIN seen USING (route_key, day)
GROUP BY load_id
"""

"""Weather jobs: city/risk roll-up and the alert list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from haulmark.operators import weather
from haulmark.sources.tables import Tables


def weather_by_city_risk(spark: SparkSession, root: str) -> DataFrame:
    """Weather roll-up per city and risk level."""
    return weather.weather_by_city_risk(Tables(spark, root).weather)


def weather_alerts(spark: SparkSession, root: str) -> DataFrame:
    """First four HIGH cities."""
    return weather.weather_alerts(weather.weather_by_city_risk(Tables(spark, root).weather))


WEATHER_BY_CITY_RISK_SQL = """
SELECT city_name, weather_risk_level,
       (sign(sum(avg_temp_f::DECIMAL(20,1)))
         * ((2 * abs(sum(avg_temp_f::DECIMAL(20,1)) * 10)::HUGEINT + count(avg_temp_f))
            // (2 * count(avg_temp_f))) / 10.0)::DOUBLE AS avg_temp_f,
       max(max_wind_mph::DECIMAL(20,1))::DOUBLE AS max_wind_mph,
       sum(precipitation_in::DECIMAL(20,2))::DOUBLE AS precipitation_in
FROM texas_weather GROUP BY city_name, weather_risk_level
"""

WEATHER_ALERTS_SQL = f"""
WITH r AS ({WEATHER_BY_CITY_RISK_SQL})
SELECT row_number() OVER (ORDER BY city_name)::INTEGER AS rank, city_name, avg_temp_f,
       max_wind_mph, precipitation_in
FROM r WHERE weather_risk_level = 'HIGH' ORDER BY city_name LIMIT 4
"""

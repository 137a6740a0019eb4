"""Weather per city: latest observation, risk roll-up and alert list."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from haulmark.functions.numeric import ratio_half_away
from haulmark.operators.ranking import top_k

LATEST_COLUMNS = (
    "city_name",
    "date_valid_std",
    "postal_code",
    "weather_risk_level",
    "avg_temp_f",
    "max_wind_mph",
    "precipitation_in",
)


def latest_weather(weather: DataFrame) -> DataFrame:
    """One row per city: its latest observation (ties: smallest postal code).

    ``row_number() == 1`` is planned with a per-task group limit before the
    shuffle, so a city with many stations and days ships one row per task.
    """
    w = Window.partitionBy("city_name").orderBy(
        F.col("date_valid_std").desc(), F.col("postal_code").asc()
    )
    return (
        weather.withColumn("_rn", F.row_number().over(w))
        .filter(F.col("_rn") == 1)
        .select(*LATEST_COLUMNS)
    )


def weather_by_city_risk(weather: DataFrame) -> DataFrame:
    """Mean temperature, top wind and total precipitation per (city, risk level).

    Values are taken as the decimals they were written with (1, 1 and 2
    places) and aggregated exactly.
    """
    agg = weather.groupBy("city_name", "weather_risk_level").agg(
        F.sum(F.col("avg_temp_f").cast("decimal(20,1)")).alias("_temp_sum"),
        F.count("avg_temp_f").alias("_temp_n"),
        F.max(F.col("max_wind_mph").cast("decimal(20,1)")).alias("_wind"),
        F.sum(F.col("precipitation_in").cast("decimal(20,2)")).alias("_precip"),
    )
    return agg.select(
        "city_name",
        "weather_risk_level",
        ratio_half_away(F.col("_temp_sum"), F.col("_temp_n"), decimals=1).alias(
            "avg_temp_f"
        ),
        F.round(F.col("_wind"), 1).cast("double").alias("max_wind_mph"),
        F.round(F.col("_precip"), 2).cast("double").alias("precipitation_in"),
    )


def weather_alerts(rollup: DataFrame, level: str = "HIGH", count: int = 4) -> DataFrame:
    """First cities (by name) with a roll-up row at ``level``."""
    high = rollup.filter(F.col("weather_risk_level") == F.lit(level))
    return top_k(high, [F.col("city_name").asc()], count).select(
        "rank", "city_name", "avg_temp_f", "max_wind_mph", "precipitation_in"
    )

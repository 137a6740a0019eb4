"""Arrivals in the invoice landing table minute by minute."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from haulmark.operators.landing import classify

DAY = 24 * 60


def minute_counts(landing: DataFrame) -> DataFrame:
    """``minute`` (since 1970, UTC), rows ``arrived`` and those ``rejected``; works on a stream too."""
    minute = F.floor(F.unix_micros("ingested_at") / F.lit(60_000_000)).alias("minute")
    return classify(landing).groupBy(minute).agg(
        F.count(F.lit(1)).alias("arrived"), F.count("reason").alias("rejected")
    )


def minute_growth(counts: DataFrame) -> DataFrame:
    """Every minute from the first to the last arrival, with the total up to its end.

    Totals run within each day, on top of those of the days before, so no task
    sees more than one day's minutes or one row a day.
    """
    span = counts.agg(F.min("minute").alias("first"), F.max("minute").alias("last"))
    days = span.select("*", F.explode(F.expr(f"sequence(floor(first / {DAY}), floor(last / {DAY}))")).alias("day"))
    minutes = days.select(
        "day", F.explode(F.expr(f"sequence(greatest(first, day * {DAY}), least(last, day * {DAY} + {DAY - 1}))")).alias("minute")
    )
    filled = minutes.join(counts, "minute", "left").fillna(0, ["arrived", "rejected"])
    earlier = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    before = filled.groupBy("day").agg(F.sum("arrived").alias("n")).select(
        "day", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")
    )
    upto = F.sum("arrived").over(Window.partitionBy("day").orderBy("minute"))
    return filled.withColumn("upto", upto).join(before, "day").select(
        F.timestamp_seconds(F.col("minute") * 60).alias("minute_start"),
        "arrived",
        "rejected",
        (F.col("before") + F.col("upto")).alias("total_json_records"),
    )

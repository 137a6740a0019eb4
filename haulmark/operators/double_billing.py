"""Hauls that several carriers billed: evidence that a load was brokered twice."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haulmark.operators.ranking import top_k_per_group

HAUL = ["broker_id", "origin", "destination", "miles", "equipment_type"]


def _city_key(city: str) -> Column:
    """City text without spaces and in small letters, since spellings differ."""
    return F.translate(F.col(city), ascii_uppercase + " ", ascii_lowercase)


def double_billed_hauls(invoices: DataFrame, max_days: int = 3) -> DataFrame:
    """Invoices that bill the same haul as an invoice of another carrier.

    The same haul means equal broker, cities, miles and equipment, none of them
    missing, and invoice dates at most ``max_days`` apart. Repeated rows of an
    invoice count once; credit notes are left out.

    Invoices are never paired. Each carrier's invoices of a haul are counted for
    every day that they are near to, and a carrier's own count is taken off the
    day's total. So a haul billed very often costs a row per carrier and day.

    All invoices move once, by haul. Hauls that one carrier billed end there; the
    others are stored in the checkpoint folder and counted from it.
    """
    each = Window.partitionBy(*HAUL)
    billed = (
        invoices.where("invoice_amount > 0")
        .select(
            "invoice_id", "broker_id", "carrier_id", F.col("invoice_date").alias("day"), "invoice_amount",
            _city_key("origin_city").alias("origin"), _city_key("destination_city").alias("destination"), "miles", "equipment_type",
        )
        .dropna(subset=[*HAUL, "carrier_id", "day"])
        .withColumn("contested", F.min("carrier_id").over(each) < F.max("carrier_id").over(each))
        .where("contested")
        .drop("contested")
        .dropDuplicates(["invoice_id"])
        .checkpoint()
    )
    daily = billed.groupBy(*HAUL, "carrier_id", "day").agg(F.count("*").alias("n"), F.min("invoice_id").alias("invoice_id"))

    near_days = F.sequence(F.date_sub("day", max_days), F.date_add("day", max_days))
    near = (
        daily.select(*HAUL, "carrier_id", "n", F.struct("day", "invoice_id").alias("first"), F.explode(near_days).alias("day"))
        .groupBy(*HAUL, "day", "carrier_id")
        .agg(F.sum("n").alias("n"), F.min("first").alias("first"))
    )
    totals = near.groupBy(*HAUL, "day").agg(F.sum("n").alias("total"), F.count("*").alias("carriers")).where("carriers > 1")

    # The first invoice of another carrier is the day's first, or the next carrier's if that is one's own.
    leading = top_k_per_group(near, [*HAUL, "day"], [F.col("first")], 2)
    leading = leading.groupBy(*HAUL, "day").agg(
        F.min_by("carrier_id", "rank").alias("leader"),
        F.min("first").alias("leaders_first"),
        F.max("first").alias("next_first"),
    )
    other = F.when(F.col("carrier_id") == F.col("leader"), F.col("next_first")).otherwise(F.col("leaders_first"))
    matches = near.join(totals, [*HAUL, "day"]).join(leading, [*HAUL, "day"]).select(
        *HAUL,
        "day",
        "carrier_id",
        (F.col("total") - F.col("n")).alias("matching_invoices"),
        (F.col("carriers") - 1).alias("matching_carriers"),
        other["invoice_id"].alias("first_match_id"),
    )
    return billed.join(matches, [*HAUL, "day", "carrier_id"]).select(
        "invoice_id", "broker_id", "carrier_id", F.col("day").alias("invoice_date"), "invoice_amount",
        "matching_invoices", "matching_carriers", "first_match_id",
    )

"""Money expected from open invoices, per broker and week."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Brokers are grouped by their mean payment time in steps of so many days.
PACE_DAYS = 5
#: Payments at the overall mean that a broker's own are averaged with, against chance.
PRIOR_PAYMENTS = 5
#: Invoices of the overall rate that a pace group's daily payment rate is averaged with.
PRIOR_INVOICES = 20
#: Younger invoices don't tell a broker's pace: only their quick payments are known.
SETTLING_DAYS = 90


def _paces(past: DataFrame, cutoff: datetime.date) -> DataFrame:
    """``broker_id, pace`` of every broker: its mean payment time in steps, drawn towards that of all."""
    lag = F.when(F.col("invoice_date") < F.date_sub(F.lit(cutoff), SETTLING_DAYS), F.when(F.col("paid"), F.col("age")))
    sums = past.groupBy("broker_id").agg(F.sum(lag).alias("days"), F.count(lag).alias("payments"))
    overall = F.coalesce(sums.agg(F.sum("days") / F.sum("payments")).scalar(), F.lit(0.0))
    mean = (F.coalesce("days", F.lit(0)) + overall * PRIOR_PAYMENTS) / (F.col("payments") + PRIOR_PAYMENTS)
    return sums.select(F.col("broker_id").alias("of"), F.floor(mean / PACE_DAYS).alias("pace"))


def _weekly_shares(past: DataFrame, weeks: int) -> DataFrame:
    """``pace, age, shares``: chance that an invoice unpaid at ``age`` days is paid in each coming week.

    The share of invoices paid at each age, among those still unpaid and young
    enough to be watched, gives the share still unpaid at any age. Invoices that
    are open at the cutoff thus count for the days they have been watched.
    The tables have a row per pace and day.
    """
    ends = past.groupBy("pace", "age").agg(F.count_if("paid").alias("paid"), F.count("*").alias("ended"))
    oldest = ends.agg(F.max("age")).scalar()
    grid = ends.select("pace").distinct().select("pace", F.explode(F.sequence(F.lit(0), oldest + 7 * weeks + 1)).alias("age"))
    later = Window.partitionBy("pace").orderBy(F.col("age").desc())
    watched = grid.join(ends, ["pace", "age"], "left").fillna(0, ["paid", "ended"]).withColumn("watched", F.sum("ended").over(later))

    same_age = Window.partitionBy("age")
    overall = F.coalesce(F.try_divide(F.sum("paid").over(same_age), F.sum("watched").over(same_age)), F.lit(0.0))
    rate = (F.col("paid") + overall * PRIOR_INVOICES) / (F.col("watched") + PRIOR_INVOICES)
    by_age = Window.partitionBy("pace").orderBy("age")
    earlier = by_age.rowsBetween(Window.unboundedPreceding, -1)
    unpaid = watched.withColumn("rate", rate).withColumn(
        "unpaid", F.exp(F.coalesce(F.sum(F.log1p(-F.least("rate", F.lit(0.999999)))).over(earlier), F.lit(0.0)))
    )
    left = [F.lead("unpaid", 7 * week).over(by_age) for week in range(weeks + 1)]
    shares = [(sooner - after) / F.col("unpaid") for sooner, after in zip(left, left[1:])]
    return unpaid.select("pace", "age", F.array(*shares).alias("shares"))


def cash_forecast(invoices: DataFrame, cutoff: datetime.date, weeks: int = 13) -> DataFrame:
    """Expected and actual payments of the invoices open at ``cutoff``, per broker and week from then on.

    An open invoice is dated before ``cutoff`` and not paid before it. What is
    expected follows from invoices dated and payments received before
    ``cutoff`` only: how many invoices of brokers of similar pace were paid at
    each age. A missing broker is a broker of its own, and repeated rows of an
    invoice count once.
    """
    day = F.lit(cutoff)
    paid = F.coalesce(F.col("payment_received_date") < day, F.lit(False))
    seen_until = F.when(paid, F.col("payment_received_date")).otherwise(F.date_sub(day, 1))
    past = (
        invoices.where(F.col("invoice_date") < day)
        .select("invoice_id", "broker_id", "invoice_amount", "invoice_date", "payment_received_date", paid.alias("paid"),
                F.greatest(F.datediff(seen_until, "invoice_date"), F.lit(0)).alias("age"))
        .dropDuplicates(["invoice_id"])
    )
    past = past.join(_paces(past, cutoff), F.expr("broker_id <=> of")).drop("of")

    open_now = past.where("not paid")
    amounts = open_now.groupBy("broker_id", "pace", (F.col("age") + 1).alias("age")).agg(F.sum("invoice_amount").alias("amount"))
    expected = amounts.join(_weekly_shares(past, weeks), ["pace", "age"]).select(
        "broker_id", F.posexplode("shares").alias("week", "share"), "amount"
    ).groupBy("broker_id", "week").agg(F.sum(F.col("amount").cast("double") * F.col("share")).alias("expected_amount"))

    week = F.floor(F.datediff("payment_received_date", day) / 7).cast("int")
    actual = open_now.groupBy(F.col("broker_id").alias("payer"), week.alias("paid_week")).agg(F.sum("invoice_amount").alias("actual"))
    return expected.join(actual, F.expr("broker_id <=> payer and week = paid_week"), "left").select(
        "broker_id",
        F.date_add(day, F.col("week") * 7).alias("week_start"),
        "expected_amount",
        F.coalesce("actual", F.lit(0)).cast("decimal(28,2)").alias("actual_amount"),
    )

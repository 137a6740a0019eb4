"""Chance that a new invoice is paid late, from how its broker paid before."""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulmark.config import DEFAULT
from haulmark.operators.invoices import payment_lag

#: Weight of the wider group's rate, in payments, against a broker's or band's own.
PRIOR_PAYMENTS = 5
CREDIT_BAND = 50

#: Invoices this young at the cutoff teach nothing: only their quick payments are known.
SETTLING_DAYS = 90


def _rate(prior: Column) -> Column:
    paid, late = F.coalesce("paid", F.lit(0)), F.coalesce("late", F.lit(0))
    return (late + prior * PRIOR_PAYMENTS) / (paid + PRIOR_PAYMENTS)


def late_payment_risk(invoices: DataFrame, brokers: DataFrame, cutoff: datetime.date,
                      late_after_days: int = DEFAULT.risk.late_after_days) -> DataFrame:
    """Rate every invoice dated on or after ``cutoff`` by its chance of late payment.

    A broker's share of late payments is drawn towards that of brokers with
    similar credit scores, and theirs towards the share of all, the more so the
    fewer payments are known. Only payments received before ``cutoff`` count.
    An unknown broker gets the share of all. Repeated rows of an invoice count
    once. ``was_late`` tells what happened: 1, 0, or NULL while unpaid.
    """
    late = (payment_lag() > F.lit(late_after_days)).cast("int")
    each = invoices.select(
        "invoice_id", "broker_id", "invoice_amount", "invoice_date", "payment_received_date", late.alias("was_late")
    ).dropDuplicates(["invoice_id"])

    day = F.lit(cutoff)
    known = each.where((F.col("invoice_date") < F.date_sub(day, SETTLING_DAYS)) & (F.col("payment_received_date") < day))
    sums = F.count("was_late").alias("paid"), F.sum("was_late").alias("late")
    history = known.groupBy("broker_id").agg(*sums)
    overall = F.coalesce(history.agg(F.sum("late") / F.sum("paid")).scalar(), F.lit(0.5))

    profiles = brokers.select("broker_id", F.floor(F.col("credit_score") / CREDIT_BAND).alias("band"))
    graded = profiles.join(history, "broker_id", "left")
    bands = graded.groupBy(F.col("band").alias("of")).agg(F.sum("paid").alias("paid"), F.sum("late").alias("late"))
    bands = bands.select("of", _rate(overall).alias("band_rate"))
    chances = graded.join(bands, F.expr("band <=> of")).select("broker_id", _rate(F.col("band_rate")).alias("chance"))
    return each.where(F.col("invoice_date") >= day).join(chances, "broker_id", "left").select(
        "invoice_id", "broker_id", "invoice_amount", F.coalesce("chance", overall).alias("late_probability"), "was_late"
    )

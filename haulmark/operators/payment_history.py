"""A broker's payment record as it was known on the day an invoice was bought."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from haulmark.config import DEFAULT
from haulmark.operators.invoices import payment_lag

_SUMS = ("invoices", "amount", "paid", "days", "late", "paid_amount")


def payment_record_at_funding(invoices: DataFrame, late_after_days: int = DEFAULT.risk.late_after_days) -> DataFrame:
    """Every invoice with what its broker owed and how it had paid before that day.

    An invoice is bought on its ``factored_date``, or on its ``invoice_date`` if
    that is missing. It counts from the next day on, and its payment from the day
    after both purchase and payment. Repeated rows of an invoice count once; an
    invoice without a broker has no record.

    The record depends on broker and day only. So invoices and payments are
    summed by day first, and the running sums cover a row per broker and day,
    however many invoices a broker has.
    """
    bought = F.coalesce("factored_date", "invoice_date")
    each = invoices.select(
        "invoice_id", "broker_id", "invoice_amount", "payment_received_date", bought.alias("funding_day"), payment_lag().alias("lag")
    )
    # Copies are rare, so looking for them before invoices meet by id would only hold every invoice in memory.
    # Whole rows in one column are sorted, which takes less memory than hashing each column.
    row = F.struct(*each.columns)
    each = each.repartition("invoice_id").groupBy("invoice_id").agg(F.any_value(row).alias("row")).select("row.*")

    nothing = F.lit(0).cast("long")
    purchase = F.struct(
        F.col("funding_day").alias("day"), F.lit(1).cast("long").alias("invoices"), F.col("invoice_amount").alias("amount"),
        nothing.alias("paid"), nothing.alias("days"), nothing.alias("late"), F.lit(0).cast("decimal(18,2)").alias("paid_amount"),
    )
    payment = F.struct(
        F.greatest("funding_day", "payment_received_date").alias("day"), nothing.alias("invoices"),
        F.lit(0).cast("decimal(18,2)").alias("amount"), F.lit(1).cast("long").alias("paid"), F.col("lag").cast("long").alias("days"),
        (F.col("lag") > late_after_days).cast("long").alias("late"), F.col("invoice_amount").alias("paid_amount"),
    )
    events = F.when(F.col("payment_received_date").isNull(), F.array(purchase)).otherwise(F.array(purchase, payment))
    daily = (
        each.where("broker_id is not null and funding_day is not null")
        .select("broker_id", F.inline(events))
        .groupBy("broker_id", "day")
        .agg(*(F.sum(c).alias(c) for c in _SUMS))
    )
    before = Window.partitionBy("broker_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    record = daily.select("broker_id", F.col("day").alias("funding_day"), *(F.sum(c).over(before).alias(c) for c in _SUMS))

    money = "decimal(28,2)"
    return each.join(record, ["broker_id", "funding_day"], "left").select(
        "invoice_id",
        "broker_id",
        "funding_day",
        F.coalesce("invoices", nothing).alias("earlier_invoices"),
        F.coalesce("amount", F.lit(0)).cast(money).alias("earlier_amount"),
        F.try_divide("days", "paid").alias("avg_days_to_pay"),
        F.coalesce("late", nothing).alias("late_payment_count"),
        F.coalesce(F.col("amount") - F.col("paid_amount"), F.lit(0)).cast(money).alias("outstanding_amount"),
    )

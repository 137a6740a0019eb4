"""Jobs of the credit team that start from landed invoices or look ahead."""

from __future__ import annotations

import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulmark.operators import cash_forecast as cash
from haulmark.operators import double_billing, landing, late_payment, payment_history, reports
from haulmark.operators.golden import golden_record
from haulmark.plans.broker import golden
from haulmark.plans.golden_sql import GOLDEN_RECORD_SQL
from haulmark.plans.landing import INVOICE_UPSERT_SQL
from haulmark.session import table_folder
from haulmark.sources.snapshot import replace_table
from haulmark.sources.tables import Tables

REPORTS = (
    reports.riskiest_brokers,
    reports.top_risk_exposure,
    reports.texas_high_risk,
    reports.texas_severe_weather,
    reports.double_broker_exposure,
    reports.critical_brokers,
    reports.top_factored_brokers,
    reports.slow_payers,
)


def daily_credit_reports(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Merge landed invoices, store a new golden record and fill every credit report from it.

    Tables are written under ``out``: ``invoice_transactions``,
    ``broker_golden_record`` and one per report. Each run adds a complete new
    version of every table. Returns each report's brokers with their figures.
    """
    t = Tables(spark, root)
    home = out or table_folder(spark, root, "daily_credit_reports")
    merged = replace_table(landing.invoice_upsert(t.invoices, t.landing), f"{home}/invoice_transactions")
    record = replace_table(golden_record(t.brokers, merged, t.loads, t.weather), f"{home}/broker_golden_record")
    listed = [
        replace_table(report(record), f"{home}/{report.__name__}").select(F.lit(report.__name__).alias("report"), "broker_id")
        for report in REPORTS
    ]
    return reduce(DataFrame.unionAll, listed).join(record, "broker_id").select(
        "report", "broker_id", "broker_name", "fraud_risk_level", "composite_risk_score", "avg_days_to_pay", "total_factored_amount"
    )


def broker_risk_changes(spark: SparkSession, root: str) -> DataFrame:
    """Brokers whose fraud class or composite risk changes once landed invoices are counted."""
    t = Tables(spark, root)
    merged = landing.invoice_upsert(t.invoices, t.landing)
    values = {"fraud_risk_level": "fraud_risk_level", "composite_risk_score": "composite_risk_score", "avg_days_to_pay": "avg_days"}

    def named(record: DataFrame, when: str) -> DataFrame:
        return record.select(
            "broker_id",
            F.col("broker_name").alias(f"{when}_name"),
            *(F.col(c).alias(f"{when}_{name}") for c, name in values.items()),
            F.col("total_factored_amount").alias(f"{when}_exposure"),
        )

    both = named(golden(spark, root), "old").join(named(golden_record(t.brokers, merged, t.loads, t.weather), "new"), "broker_id")
    changed = "not (old_fraud_risk_level <=> new_fraud_risk_level and old_composite_risk_score <=> new_composite_risk_score)"
    return both.where(changed).select(
        "broker_id",
        F.col("old_name").alias("broker_name"),
        *(f"{when}_{name}" for name in values.values() for when in ("old", "new")),
        (F.col("new_exposure") - F.col("old_exposure")).cast("decimal(28,2)").alias("exposure_change"),
    )


def late_payment_risk(spark: SparkSession, root: str, cutoff: datetime.date = datetime.date(2025, 10, 1)) -> DataFrame:
    """Chance of late payment of every invoice dated on or after ``cutoff``, from earlier payments."""
    t = Tables(spark, root)
    return late_payment.late_payment_risk(t.invoices, t.brokers, cutoff)


def cash_forecast(spark: SparkSession, root: str, cutoff: datetime.date = datetime.date(2025, 10, 1)) -> DataFrame:
    """Money expected and received from the invoices open at ``cutoff``, per broker and week."""
    return cash.cash_forecast(Tables(spark, root).invoices, cutoff)


def payment_record_at_funding(spark: SparkSession, root: str) -> DataFrame:
    """Every invoice with its broker's payment record as known on the day it was bought."""
    return payment_history.payment_record_at_funding(Tables(spark, root).invoices)


def double_billed_hauls(spark: SparkSession, root: str, max_days: int = 3) -> DataFrame:
    """Invoices that bill the same haul as an invoice of another carrier."""
    return double_billing.double_billed_hauls(Tables(spark, root).invoices, max_days)


_MERGED_GOLDEN = f"WITH invoice_transactions AS ({INVOICE_UPSERT_SQL}) SELECT * FROM ({GOLDEN_RECORD_SQL})"

DAILY_CREDIT_REPORTS_SQL = f"""
WITH golden AS ({_MERGED_GOLDEN}),
by_risk AS (SELECT *, row_number() OVER (ORDER BY composite_risk_score DESC, broker_id) AS place FROM golden),
by_amount AS (SELECT *, row_number() OVER (ORDER BY total_factored_amount DESC, broker_id) AS place FROM golden),
listed AS (
  SELECT 'riskiest_brokers' AS report, broker_id FROM by_risk WHERE place <= 10
  UNION ALL SELECT 'top_risk_exposure', broker_id FROM by_risk WHERE place <= 15
  UNION ALL SELECT 'texas_high_risk', broker_id FROM golden
    WHERE hq_state = 'TX' AND (fraud_risk_level IN ('HIGH', 'CRITICAL') OR current_weather_risk = 'HIGH')
  UNION ALL SELECT 'texas_severe_weather', broker_id FROM golden
    WHERE hq_state = 'TX' AND current_weather_risk IN ('HIGH', 'SEVERE')
  UNION ALL SELECT 'double_broker_exposure', broker_id FROM golden WHERE double_broker_flag
  UNION ALL SELECT 'critical_brokers', broker_id FROM golden WHERE fraud_risk_level = 'CRITICAL'
  UNION ALL SELECT 'top_factored_brokers', broker_id FROM by_amount WHERE place <= 5
  UNION ALL SELECT 'slow_payers', broker_id FROM golden WHERE avg_days_to_pay > 45)
SELECT report, broker_id, broker_name, fraud_risk_level, composite_risk_score, avg_days_to_pay, total_factored_amount
FROM listed JOIN golden USING (broker_id)
"""

BROKER_RISK_CHANGES_SQL = f"""
WITH o AS ({GOLDEN_RECORD_SQL}), n AS ({_MERGED_GOLDEN})
SELECT broker_id, o.broker_name, o.fraud_risk_level AS old_fraud_risk_level, n.fraud_risk_level AS new_fraud_risk_level,
       o.composite_risk_score AS old_composite_risk_score, n.composite_risk_score AS new_composite_risk_score,
       o.avg_days_to_pay AS old_avg_days, n.avg_days_to_pay AS new_avg_days,
       (n.total_factored_amount - o.total_factored_amount)::DECIMAL(28,2) AS exposure_change
FROM o JOIN n USING (broker_id)
WHERE o.fraud_risk_level IS DISTINCT FROM n.fraud_risk_level
   OR o.composite_risk_score IS DISTINCT FROM n.composite_risk_score
"""

PAYMENT_RECORD_AT_FUNDING_SQL = """
WITH bought AS (
  SELECT DISTINCT ON (invoice_id) *, coalesce(factored_date, invoice_date) AS funding_day FROM invoice_transactions),
days AS (SELECT DISTINCT broker_id, funding_day FROM bought),
record AS (
  SELECT d.broker_id, d.funding_day, count(*) AS earlier_invoices, sum(e.invoice_amount) AS earlier_amount,
         avg(e.payment_received_date - e.invoice_date) FILTER (e.payment_received_date < d.funding_day) AS avg_days_to_pay,
         count(*) FILTER (e.payment_received_date < d.funding_day AND e.payment_received_date - e.invoice_date > 45) AS late,
         sum(e.invoice_amount) FILTER (coalesce(e.payment_received_date >= d.funding_day, true)) AS outstanding
  FROM days d JOIN bought e ON e.broker_id = d.broker_id AND e.funding_day < d.funding_day
  GROUP BY ALL)
SELECT b.invoice_id, b.broker_id, b.funding_day, coalesce(earlier_invoices, 0) AS earlier_invoices,
       coalesce(earlier_amount, 0)::DECIMAL(28,2) AS earlier_amount, avg_days_to_pay, coalesce(late, 0) AS late_payment_count,
       coalesce(outstanding, 0)::DECIMAL(28,2) AS outstanding_amount
FROM bought b LEFT JOIN record r ON r.broker_id = b.broker_id AND r.funding_day = b.funding_day
"""

DOUBLE_BILLED_HAULS_SQL = """
WITH billed AS (
  SELECT DISTINCT ON (invoice_id) *, lower(replace(origin_city, ' ', '')) AS origin,
         lower(replace(destination_city, ' ', '')) AS destination
  FROM invoice_transactions WHERE invoice_amount > 0)
SELECT a.invoice_id, a.broker_id, a.carrier_id, a.invoice_date, a.invoice_amount, count(*) AS matching_invoices,
       count(DISTINCT b.carrier_id) AS matching_carriers,
       arg_min(b.invoice_id, (b.invoice_date, b.invoice_id)) AS first_match_id
FROM billed a JOIN billed b USING (broker_id, origin, destination, miles, equipment_type)
WHERE a.carrier_id <> b.carrier_id AND abs(a.invoice_date - b.invoice_date) <= 3
GROUP BY ALL
"""

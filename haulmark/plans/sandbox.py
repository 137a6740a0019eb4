"""Sandbox jobs: snapshot the raw tables, then run heavy analysis on the copy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from haulmark.operators.invoices import sandbox_aggregation as aggregate_invoices
from haulmark.session import run_folder
from haulmark.sources.snapshot import read_snapshot, snapshot_tables
from haulmark.sources.tables import Tables


def sandbox_snapshot(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    """Copy the five raw tables to a sandbox folder; report rows read and written."""
    target = dest or run_folder(spark, "sandbox")
    return snapshot_tables(Tables(spark, root), target)


def sandbox_aggregation(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    """Snapshot the invoices, then aggregate per broker from the snapshot only."""
    t = Tables(spark, root)
    target = dest or run_folder(spark, "sandbox")
    # the snapshot is written eagerly; its row-count report is not needed here
    snapshot_tables(t, target, ("invoice_transactions",))
    return aggregate_invoices(read_snapshot(t, target, "invoice_transactions"))


SANDBOX_AGGREGATION_SQL = """
SELECT row_number() OVER (ORDER BY total_factored DESC, broker_id NULLS LAST)::INTEGER AS rank, *
FROM (
  SELECT broker_id, count(*) AS invoice_count,
         sum(invoice_amount)::DECIMAL(28,2) AS total_factored,
         avg(payment_received_date - invoice_date)::DOUBLE AS avg_payment_days,
         stddev_samp(invoice_amount::DOUBLE) AS amount_stddev
  FROM invoice_transactions GROUP BY broker_id)
ORDER BY total_factored DESC, broker_id NULLS LAST LIMIT 10
"""

SANDBOX_SNAPSHOT_SQL = """
SELECT 'broker_profiles' AS table_name, count(*) AS source_rows, count(*) AS snapshot_rows
FROM broker_profiles
UNION ALL SELECT 'carrier_profiles', count(*), count(*) FROM carrier_profiles
UNION ALL SELECT 'invoice_transactions', count(*), count(*) FROM invoice_transactions
UNION ALL SELECT 'load_postings', count(*), count(*) FROM load_postings
UNION ALL SELECT 'texas_weather', count(*), count(*) FROM texas_weather
"""

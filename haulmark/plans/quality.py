"""Data-quality job over raw tables, golden record and recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from haulmark.operators.quality import quality_report as build_report
from haulmark.plans.broker import golden
from haulmark.plans.dispatch import recommendation_rows
from haulmark.session import run_folder
from haulmark.sources.snapshot import replace_table
from haulmark.sources.tables import Tables, stored_columns


def quality_report(spark: SparkSession, root: str, stored: str | None = None) -> DataFrame:
    """One row per data-quality check with actual value, rule and result.

    Checks the golden record at ``stored``. Without one, a record is built and
    written first, so that all checks share one scan of the invoices.
    """
    if not stored:
        stored = run_folder(spark, "quality_report")
        replace_table(golden(spark, root), stored)
    t = Tables(spark, root)
    tables = {
        "broker_profiles": t.brokers,
        "carrier_profiles": t.carriers,
        "invoice_transactions": t.invoices,
        "load_postings": t.loads,
    }
    return build_report(spark, tables, golden(spark, root, stored), recommendation_rows(spark, root, stored),
                        stored_columns(spark, root, "carrier_profiles"))

"""Broker jobs: metrics, golden record and the risk reports built on it.

Every job takes ``(spark, root)`` where ``root`` is the folder holding the
raw tables, and returns a DataFrame. Jobs whose purpose is to materialise a
table write it under the shared folder (``spark.checkpoint.dir``) and return
the written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from haulmark.operators import geo, invoices, reports, weather
from haulmark.operators.golden import golden_record
from haulmark.operators.invoice_table import stored_invoices
from haulmark.plans.golden_sql import GOLDEN_RECORD_SQL
from haulmark.session import table_folder
from haulmark.sources.snapshot import current_table, replace_table
from haulmark.sources.tables import Tables


def _invoices(spark: SparkSession, root: str, merged: str | None) -> DataFrame:
    """The invoice table with landed invoices at ``merged``, or the raw one of ``root``."""
    return stored_invoices(spark, merged) if merged else Tables(spark, root).invoices


def golden(spark: SparkSession, root: str, stored: str | None = None, merged: str | None = None) -> DataFrame:
    """The golden record over the raw tables of ``root`` (lazy plan).

    With ``stored``, the folder of a golden-record table that
    :func:`broker_golden_record` wrote, its current version is read instead and
    no invoice is touched. With ``merged``, the folder of an invoice table that
    ``landing.invoice_upsert`` wrote, landed invoices count too.
    """
    if stored:
        return current_table(spark, stored)
    t = Tables(spark, root)
    return golden_record(t.brokers, _invoices(spark, root, merged), t.loads, t.weather)


def payment_metrics(spark: SparkSession, root: str, merged: str | None = None) -> DataFrame:
    """Per broker: invoices, factored amount, exact mean amount, mean payment lag,
    late (>45 d), disputed and outstanding totals."""
    return invoices.payment_metrics(_invoices(spark, root, merged))


def lane_analysis(spark: SparkSession, root: str, merged: str | None = None) -> DataFrame:
    """Per broker: distinct lanes, most frequent origin/destination (ties: smallest),
    mean haul miles."""
    return invoices.lane_analysis(_invoices(spark, root, merged))


def broker_payment_trend(spark: SparkSession, root: str, merged: str | None = None) -> DataFrame:
    """Per broker and invoice month: invoices, amount, paid count, mean payment days."""
    return invoices.payment_trend(_invoices(spark, root, merged))


def geo_lane_density(spark: SparkSession, root: str) -> DataFrame:
    """Per broker: distinct hexagon origin cells and (cell, destination state) pairs."""
    return geo.geo_lane_density(Tables(spark, root).loads)


def latest_weather(spark: SparkSession, root: str) -> DataFrame:
    """Per city: latest observation (ties: smallest station code)."""
    return weather.latest_weather(Tables(spark, root).weather)


def broker_golden_record(spark: SparkSession, root: str, out: str | None = None, merged: str | None = None) -> DataFrame:
    """Build the golden record and replace the golden-record table with it.

    The table is at ``out``, by default the stable folder of ``root``'s tables.
    """
    return replace_table(golden(spark, root, merged=merged), out or table_folder(spark, root, "broker_golden_record"))


def riskiest_brokers(spark: SparkSession, root: str, stored: str | None = None) -> DataFrame:
    """The 10 brokers with the highest composite risk."""
    return reports.riskiest_brokers(golden(spark, root, stored))


def top_risk_exposure(spark: SparkSession, root: str, stored: str | None = None) -> DataFrame:
    """The 15 highest composite risks with their credit, fraud class and exposure."""
    return reports.top_risk_exposure(golden(spark, root, stored))


def risk_distribution(spark: SparkSession, root: str, stored: str | None = None) -> DataFrame:
    """Per fraud class: brokers, mean credit, mean payment days, exposure, class order."""
    return reports.risk_distribution(golden(spark, root, stored))


def texas_high_risk(spark: SparkSession, root: str, stored: str | None = None) -> DataFrame:
    """Texas brokers with high fraud class or HIGH weather."""
    return reports.texas_high_risk(golden(spark, root, stored))


def texas_severe_weather(spark: SparkSession, root: str, stored: str | None = None) -> DataFrame:
    """Texas brokers with HIGH or SEVERE weather, with the exposure of the group."""
    return reports.texas_severe_weather(golden(spark, root, stored))


def double_broker_exposure(spark: SparkSession, root: str, stored: str | None = None) -> DataFrame:
    """Double-brokering suspects with total exposure."""
    return reports.double_broker_exposure(golden(spark, root, stored))


def critical_brokers(spark: SparkSession, root: str, stored: str | None = None) -> DataFrame:
    """All brokers of the CRITICAL fraud class."""
    return reports.critical_brokers(golden(spark, root, stored))


def top_factored_brokers(spark: SparkSession, root: str, stored: str | None = None) -> DataFrame:
    """5 largest factored amounts."""
    return reports.top_factored_brokers(golden(spark, root, stored))


def slow_payers(spark: SparkSession, root: str, limit: float = 45.0, stored: str | None = None) -> DataFrame:
    """Brokers paying in more than 45 days."""
    return reports.slow_payers(golden(spark, root, stored), limit)


def portfolio_kpis(spark: SparkSession, root: str, stored: str | None = None) -> DataFrame:
    """Mean risk, count above 70, mean days and exposure of the 15 riskiest."""
    return reports.portfolio_kpis(golden(spark, root, stored))


def risk_bands(spark: SparkSession, root: str, stored: str | None = None) -> DataFrame:
    """Gauge colour and row marker per broker."""
    return reports.risk_bands(golden(spark, root, stored))


def risk_brief(spark: SparkSession, root: str, stored: str | None = None) -> DataFrame:
    """Assessment prompt text per CRITICAL broker."""
    return reports.risk_brief(golden(spark, root, stored))


def avg_days_by_factoring_type(spark: SparkSession, root: str, stored: str | None = None) -> DataFrame:
    """Mean payment days per factoring type."""
    return reports.avg_days_by_factoring_type(golden(spark, root, stored))


def broker_search(spark: SparkSession, root: str, term: str = "freight", stored: str | None = None) -> DataFrame:
    """Brokers whose name contains a term (case-insensitive)."""
    return reports.broker_search(golden(spark, root, stored), term)


def broker_lookup(spark: SparkSession, root: str, name: str | None = None, stored: str | None = None) -> DataFrame:
    """Profile of an exact name."""
    return reports.broker_lookup(golden(spark, root, stored), name)


def approx_unique_lanes(spark: SparkSession, root: str) -> DataFrame:
    """HyperLogLog++ estimates of lanes."""
    return invoices.approx_unique_lanes(Tables(spark, root).invoices)


def approx_lane_density(spark: SparkSession, root: str) -> DataFrame:
    """Cells and cell-state pairs per broker."""
    return geo.approx_lane_density(Tables(spark, root).loads)


def table_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of the four main tables."""
    t = Tables(spark, root)
    return reports.table_counts(
        {
            "carrier_profiles": t.carriers,
            "broker_profiles": t.brokers,
            "invoice_transactions": t.invoices,
            "load_postings": t.loads,
        }
    )


# --- reference SQL (DuckDB) for the reports above -------------------------

_G = f"WITH golden AS ({GOLDEN_RECORD_SQL})"

RISKIEST_BROKERS_SQL = f"""{_G}
SELECT row_number() OVER (ORDER BY composite_risk_score DESC, broker_id)::INTEGER AS rank,
       broker_id, broker_name, mc_number, credit_score, avg_days_to_pay, fraud_risk_level,
       composite_risk_score, current_weather_risk, total_factored_amount
FROM golden ORDER BY composite_risk_score DESC, broker_id LIMIT 10
"""

TOP_RISK_EXPOSURE_SQL = f"""{_G}
SELECT row_number() OVER (ORDER BY composite_risk_score DESC, broker_id)::INTEGER AS rank,
       broker_id, broker_name, composite_risk_score, credit_score, fraud_risk_level,
       total_factored_amount, avg_days_to_pay
FROM golden ORDER BY composite_risk_score DESC, broker_id LIMIT 15
"""

RISK_DISTRIBUTION_SQL = f"""{_G}
SELECT fraud_risk_level,
       CASE fraud_risk_level WHEN 'CRITICAL' THEN 1 WHEN 'HIGH' THEN 2 WHEN 'MEDIUM' THEN 3
            WHEN 'LOW' THEN 4 END::INTEGER AS class_order,
       count(*) AS broker_count,
       CASE WHEN count(credit_score) > 0 THEN
         (sign(sum(credit_score)) * ((2 * abs(sum(credit_score)) + count(credit_score))
           // (2 * count(credit_score))))::DOUBLE END AS avg_credit_score,
       (sign(sum(round(avg_days_to_pay * 10)::BIGINT))
         * ((2 * abs(sum(round(avg_days_to_pay * 10)::BIGINT)) + count(*)) // (2 * count(*)))
         / 10.0)::DOUBLE AS avg_payment_days,
       sum(total_factored_amount)::DECIMAL(38,2) AS total_exposure
FROM golden GROUP BY fraud_risk_level
"""

TEXAS_HIGH_RISK_SQL = f"""{_G}
SELECT broker_id, broker_name, hq_state, credit_score, fraud_risk_level, current_weather_risk,
       composite_risk_score, double_broker_flag AS potential_fraud
FROM golden
WHERE hq_state = 'TX' AND (fraud_risk_level IN ('HIGH', 'CRITICAL') OR current_weather_risk = 'HIGH')
"""

TEXAS_SEVERE_WEATHER_SQL = f"""{_G}
SELECT broker_id, broker_name, hq_state, current_weather_risk, total_factored_amount,
       (sum(total_factored_amount) OVER ())::DECIMAL(38,2) AS group_exposure
FROM golden WHERE hq_state = 'TX' AND current_weather_risk IN ('HIGH', 'SEVERE')
"""

DOUBLE_BROKER_EXPOSURE_SQL = f"""{_G}
SELECT broker_id, broker_name, double_broker_flag, total_factored_amount, fraud_risk_level,
       (sum(total_factored_amount) OVER ())::DECIMAL(38,2) AS flagged_exposure
FROM golden WHERE double_broker_flag
"""

CRITICAL_BROKERS_SQL = f"""{_G}
SELECT broker_id, broker_name, credit_score, composite_risk_score, total_factored_amount
FROM golden WHERE fraud_risk_level = 'CRITICAL'
"""

TOP_FACTORED_BROKERS_SQL = f"""{_G}
SELECT row_number() OVER (ORDER BY total_factored_amount DESC, broker_id)::INTEGER AS rank,
       broker_id, broker_name, total_factored_amount
FROM golden ORDER BY total_factored_amount DESC, broker_id LIMIT 5
"""

SLOW_PAYERS_SQL = f"""{_G}
SELECT broker_id, broker_name, avg_days_to_pay, late_payment_count, total_factored_amount
FROM golden WHERE avg_days_to_pay > 45
"""

PORTFOLIO_KPIS_SQL = f"""{_G},
head AS (SELECT * FROM golden ORDER BY composite_risk_score DESC, broker_id LIMIT 15)
SELECT avg(composite_risk_score)::DOUBLE AS portfolio_avg_risk,
       count(*) FILTER (WHERE composite_risk_score > 70) AS high_risk_count,
       avg(avg_days_to_pay)::DOUBLE AS avg_days_to_pay,
       sum(total_factored_amount)::DECIMAL(38,2) AS total_exposure
FROM head
"""

RISK_BANDS_SQL = f"""{_G}
SELECT broker_id, composite_risk_score,
       CASE WHEN composite_risk_score < 30 THEN '#1db588'
            WHEN composite_risk_score < 60 THEN '#e8a317' ELSE '#ef405e' END AS gauge_color,
       CASE WHEN composite_risk_score > 70 THEN '!!'
            WHEN composite_risk_score > 40 THEN '--' ELSE '  ' END AS row_indicator
FROM golden
"""

RISK_BRIEF_SQL = f"""{_G}
SELECT broker_id, broker_name, composite_risk_score,
       'Based on this broker profile, provide a 3-sentence risk assessment for the credit team:'
       || chr(10) || 'Broker: ' || broker_name
       || chr(10) || 'Credit Score: ' || credit_score::VARCHAR
       || chr(10) || 'Avg Days to Pay: ' || printf('%.1f', avg_days_to_pay)
       || chr(10) || 'Double Brokering Flag: ' || lower(double_broker_flag::VARCHAR)
       || chr(10) || 'Disputed Invoices: ' || disputed_invoices::VARCHAR
       || chr(10) || 'Total Exposure: $' || total_factored_amount::VARCHAR AS brief
FROM golden WHERE fraud_risk_level = 'CRITICAL'
"""

AVG_DAYS_BY_FACTORING_TYPE_SQL = f"""{_G}
SELECT factoring_type, avg(avg_days_to_pay)::DOUBLE AS avg_days, count(*) AS broker_rows
FROM golden GROUP BY factoring_type
"""

BROKER_SEARCH_SQL = f"""{_G}
SELECT broker_id, broker_name, hq_state, fraud_risk_level, composite_risk_score
FROM golden WHERE contains(lower(broker_name), lower('freight'))
"""

BROKER_LOOKUP_SQL = f"""{_G}
SELECT broker_id, broker_name, credit_score, avg_days_to_pay, fraud_risk_level,
       composite_risk_score, total_factored_amount, current_weather_risk
FROM golden WHERE broker_name = (SELECT min(broker_name) FROM golden)
"""

TABLE_COUNTS_SQL = """
SELECT 'carrier_profiles' AS table_name, count(*) AS row_count FROM carrier_profiles
UNION ALL SELECT 'broker_profiles', count(*) FROM broker_profiles
UNION ALL SELECT 'invoice_transactions', count(*) FROM invoice_transactions
UNION ALL SELECT 'load_postings', count(*) FROM load_postings
"""

BROKER_PAYMENT_TREND_SQL = """
SELECT broker_id, date_trunc('month', invoice_date)::DATE AS invoice_month,
       count(*) AS invoice_count, sum(invoice_amount)::DECIMAL(28,2) AS factored_amount,
       count(payment_received_date - invoice_date) AS paid_count,
       CASE WHEN count(payment_received_date - invoice_date) > 0 THEN
         (sign(sum(payment_received_date - invoice_date))
          * ((20 * abs(sum(payment_received_date - invoice_date))
              + count(payment_received_date - invoice_date))
             // (2 * count(payment_received_date - invoice_date))) / 10.0)::DOUBLE END
         AS avg_days_to_pay
FROM invoice_transactions WHERE broker_id IS NOT NULL
GROUP BY broker_id, date_trunc('month', invoice_date)
"""

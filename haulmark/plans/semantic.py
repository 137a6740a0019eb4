"""Metric-model jobs: the six broker metrics by dimension, and free requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from haulmark.operators.semantic import METRIC_NAMES, MetricRequest, semantic_query as run_request
from haulmark.plans.broker import golden
from haulmark.plans.golden_sql import GOLDEN_RECORD_SQL


def _by(spark: SparkSession, root: str, *dims: str) -> DataFrame:
    return run_request(golden(spark, root), MetricRequest(METRIC_NAMES, dims))


def semantic_by_state(spark: SparkSession, root: str) -> DataFrame:
    """The six metric-model measures per dimension or overall."""
    return _by(spark, root, "hq_state")


def semantic_by_factoring_type(spark: SparkSession, root: str) -> DataFrame:
    """The six metric-model measures per dimension or overall."""
    return _by(spark, root, "factoring_type")


def semantic_by_fraud_level(spark: SparkSession, root: str) -> DataFrame:
    """The six metric-model measures per dimension or overall."""
    return _by(spark, root, "fraud_risk_level")


def semantic_totals(spark: SparkSession, root: str) -> DataFrame:
    """The six metric-model measures per dimension or overall."""
    return _by(spark, root)


def semantic_query(spark: SparkSession, root: str, request: MetricRequest | None = None, stored: str | None = None) -> DataFrame:
    """Answer a metric-model request; by default exposure and days per state for slow payers."""
    req = request or MetricRequest(
        metrics=("total_exposure", "avg_days", "broker_count"),
        dimensions=("state", "risk level"),
        filters=("SLOW PAYERS",),
    )
    return run_request(golden(spark, root, stored), req)


_METRICS = """
       sum(total_factored_amount)::DECIMAL(38,2) AS total_exposure,
       avg(credit_score)::DOUBLE AS avg_credit,
       sum(outstanding_amount)::DECIMAL(38,2) AS outstanding_total,
       avg(avg_days_to_pay)::DOUBLE AS avg_days,
       count(credit_score) AS broker_count,
       avg(lane_density)::DOUBLE AS avg_lane_density"""

SEMANTIC_BY_STATE_SQL = f"""WITH golden AS ({GOLDEN_RECORD_SQL})
SELECT hq_state,{_METRICS} FROM golden GROUP BY hq_state
"""

SEMANTIC_BY_FACTORING_TYPE_SQL = f"""WITH golden AS ({GOLDEN_RECORD_SQL})
SELECT factoring_type,{_METRICS} FROM golden GROUP BY factoring_type
"""

SEMANTIC_BY_FRAUD_LEVEL_SQL = f"""WITH golden AS ({GOLDEN_RECORD_SQL})
SELECT fraud_risk_level,{_METRICS} FROM golden GROUP BY fraud_risk_level
"""

SEMANTIC_TOTALS_SQL = f"""WITH golden AS ({GOLDEN_RECORD_SQL})
SELECT{_METRICS} FROM golden
"""

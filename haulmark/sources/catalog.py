"""SQL surface: raw tables, golden record and recommendation view as temp views,
plus the match score and tier as SQL scalar functions.

After :func:`register`, analysts can write plain Spark SQL, e.g.::

    SELECT broker_name, composite_risk_score FROM broker_360
    ORDER BY composite_risk_score DESC, broker_id LIMIT 10

    SELECT load_id, match_score(b.credit_score, b.composite_risk_score, l.rate_per_mile,
                                b.avg_days_to_pay, b.fraud_risk_level) AS score
    FROM load_postings l JOIN broker_360 b USING (broker_id)

The functions are SQL-bodied (``CREATE TEMPORARY FUNCTION ... RETURN``), so the
optimizer inlines them into generated code; they are not Python UDFs.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from haulmark.config import DEFAULT, ScoreRules
from haulmark.operators.golden import golden_record
from haulmark.operators.scoring import recommendation_view_for_list
from haulmark.sources.tables import SCHEMAS, Tables

GOLDEN_VIEW = "broker_360"
RECOMMENDATION_VIEW = "load_recommendations"


def score_function_sql(rules: ScoreRules = DEFAULT.score) -> str:
    """``match_score``: the load score from its broker's golden fields and the rate per mile.

    NULL when any input is NULL (unless the fraud class blocks the load), 0.0
    for blocked fraud classes, else the weighted sum capped at 1, rounded to 4.
    """
    blocked = ", ".join(f"'{level}'" for level in rules.blocked_fraud_levels)
    return f"""
CREATE OR REPLACE TEMPORARY FUNCTION match_score(
    credit_score INT, composite_risk_score INT, rate_per_mile DOUBLE,
    avg_days_to_pay DOUBLE, fraud_risk_level STRING)
RETURNS DOUBLE
RETURN CASE
  WHEN fraud_risk_level IN ({blocked}) THEN 0.0
  WHEN credit_score IS NULL OR composite_risk_score IS NULL OR rate_per_mile IS NULL
       OR avg_days_to_pay IS NULL THEN CAST(NULL AS DOUBLE)
  ELSE round(least(
      least(credit_score, {int(rules.credit_cap)}) / {rules.credit_cap} * {rules.credit_weight}
    + greatest(1.0 - composite_risk_score / 100.0, 0.0) * {rules.risk_weight}
    + least(rate_per_mile / {rules.rate_cap_per_mile}, 1.0) * {rules.rate_weight}
    + greatest(1.0 - avg_days_to_pay / {rules.days_horizon}, 0.0) * {rules.days_weight},
    1.0), 4)
END
"""


def tier_function_sql(rules: ScoreRules = DEFAULT.score) -> str:
    """``match_tier``: tier name of a score (NULL taken as 0)."""
    whens = " ".join(
        f"WHEN coalesce(score, 0.0) >= {lower} THEN '{name}'" for lower, name in rules.tiers
    )
    return f"""
CREATE OR REPLACE TEMPORARY FUNCTION match_tier(score DOUBLE)
RETURNS STRING
RETURN CASE {whens} WHEN coalesce(score, 0.0) > 0 THEN 'WEAK_MATCH' ELSE 'NO_MATCH' END
"""


def register(spark: SparkSession, root: str) -> list[str]:
    """Register the views and functions over the tables of ``root``; return the view names."""
    t = Tables(spark, root)
    names = []
    for name in SCHEMAS:
        t.table(name).createOrReplaceTempView(name)
        names.append(name)
    golden = golden_record(t.brokers, t.invoices, t.loads, t.weather)
    golden.createOrReplaceTempView(GOLDEN_VIEW)
    recommendation_view_for_list(golden, t.loads, t.brokers.select("broker_id")).createOrReplaceTempView(
        RECOMMENDATION_VIEW
    )
    names += [GOLDEN_VIEW, RECOMMENDATION_VIEW]
    spark.sql(score_function_sql())
    spark.sql(tier_function_sql())
    return names

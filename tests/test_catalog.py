"""The SQL surface gives the same answers as the DataFrame jobs."""

import os

from haulmark.plans import broker, dispatch
from haulmark.sources.catalog import register
from tests.conftest import data_dir


def test_sql_views_and_functions_match_jobs(spark):
    root = os.path.join(data_dir(), "sf0.01")
    register(spark, root)
    top = spark.sql(
        "SELECT broker_id FROM broker_360 ORDER BY composite_risk_score DESC, broker_id LIMIT 10"
    ).collect()
    assert [r.broker_id for r in top] == [r.broker_id for r in broker.riskiest_brokers(spark, root).collect()]
    by_sql = spark.sql("""
        SELECT l.load_id,
               CASE WHEN b.broker_id IS NULL THEN NULL
                    ELSE match_score(b.credit_score, b.composite_risk_score, l.rate_per_mile,
                                     b.avg_days_to_pay, b.fraud_risk_level) END AS score
        FROM load_postings l LEFT JOIN broker_360 b ON b.broker_id = l.broker_id
    """)
    expected = {r.load_id: r.score for r in dispatch.load_scores(spark, root).collect()}
    got = {r.load_id: r.score for r in by_sql.collect()}
    assert got == expected
    tiers = spark.sql(
        "SELECT match_tier(0.8) a, match_tier(0.45) b, match_tier(0.01) c, match_tier(NULL) d"
    ).first()
    assert tuple(tiers) == ("STRONG_MATCH", "MEDIUM_MATCH", "WEAK_MATCH", "NO_MATCH")
    assert spark.sql("SELECT count(*) FROM load_recommendations").first()[0] == \
        dispatch.recommendation_view(spark, root).count()

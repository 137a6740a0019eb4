"""Risk-classifier jobs: label, features, statistics, training, scoring, evaluation."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from haulmark.operators import risk_model
from haulmark.plans.broker import golden
from haulmark.plans.golden_sql import GOLDEN_RECORD_SQL
from haulmark.session import run_folder, shared_root
from haulmark.sources.snapshot import write_table
from haulmark.sources.tables import Tables


def risk_label(spark: SparkSession, root: str) -> DataFrame:
    """High-risk label."""
    return risk_model.risk_label(golden(spark, root))


def risk_features(spark: SparkSession, root: str) -> DataFrame:
    """Classifier features."""
    return risk_model.risk_features(golden(spark, root))


def feature_stats(spark: SparkSession, root: str) -> DataFrame:
    """Their mean and spread."""
    return risk_model.feature_stats(risk_features(spark, root))


def _written_features(spark: SparkSession, root: str) -> DataFrame:
    """Features written once: training and scoring pass over them several times."""
    return write_table(risk_features(spark, root), run_folder(spark, "risk_features"))


def models_folder(spark: SparkSession, root: str) -> str:
    """Stable model location for the tables of ``root`` under the shared folder."""
    digest = hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:16]
    return f"{shared_root(spark)}/haulmark/models/{digest}"


def risk_model_train(spark: SparkSession, root: str, models: str | None = None) -> DataFrame:
    """Train, save a new version, and report its training accuracy."""
    feats = _written_features(spark, root)
    trained = risk_model.train(feats, models or models_folder(spark, root))
    return risk_model.training_summary(trained, feats)


def risk_model_scores(spark: SparkSession, root: str, models: str | None = None) -> DataFrame:
    """Score every broker with the latest saved model (trained and saved first if none)."""
    folder = models or models_folder(spark, root)
    feats = _written_features(spark, root)
    path = risk_model.latest_version_path(spark, folder)
    if path is None:
        path = risk_model.train(feats, folder).path
    return risk_model.score(risk_model.load(path), feats)


def model_confusion(spark: SparkSession, root: str, models: str | None = None) -> DataFrame:
    """Confusion counts and accuracy."""
    return risk_model.confusion(risk_model_scores(spark, root, models))


def model_top_risk(spark: SparkSession, root: str, models: str | None = None) -> DataFrame:
    """The 10 most likely high-risk brokers."""
    return risk_model.top_risk(risk_model_scores(spark, root, models), Tables(spark, root).brokers)


_G = f"WITH golden AS ({GOLDEN_RECORD_SQL})"

RISK_LABEL_SQL = f"""{_G}
SELECT broker_id, fraud_risk_level,
       (CASE WHEN fraud_risk_level IN ('HIGH', 'CRITICAL') THEN 1 ELSE 0 END)::INTEGER AS label
FROM golden
"""

RISK_FEATURES_SQL = f"""{_G}
SELECT broker_id, credit_score::DOUBLE AS credit_score, avg_days_to_pay::DOUBLE AS avg_days_to_pay,
       total_invoices::DOUBLE AS total_invoices, avg_invoice_amount::DOUBLE AS avg_invoice_amount,
       disputed_invoices::DOUBLE AS disputed_invoices, unique_lanes::DOUBLE AS unique_lanes,
       composite_risk_score::DOUBLE AS composite_risk_score,
       (CASE WHEN fraud_risk_level IN ('HIGH', 'CRITICAL') THEN 1 ELSE 0 END)::INTEGER AS label
FROM golden
WHERE credit_score IS NOT NULL AND avg_days_to_pay IS NOT NULL AND total_invoices IS NOT NULL
  AND avg_invoice_amount IS NOT NULL AND disputed_invoices IS NOT NULL
  AND unique_lanes IS NOT NULL AND composite_risk_score IS NOT NULL
"""

FEATURE_STATS_SQL = f"""WITH f AS ({RISK_FEATURES_SQL})
SELECT 'credit_score' AS feature, avg(credit_score) AS mean, stddev_pop(credit_score) + 1e-8 AS std FROM f
UNION ALL SELECT 'avg_days_to_pay', avg(avg_days_to_pay), stddev_pop(avg_days_to_pay) + 1e-8 FROM f
UNION ALL SELECT 'total_invoices', avg(total_invoices), stddev_pop(total_invoices) + 1e-8 FROM f
UNION ALL SELECT 'avg_invoice_amount', avg(avg_invoice_amount), stddev_pop(avg_invoice_amount) + 1e-8 FROM f
UNION ALL SELECT 'disputed_invoices', avg(disputed_invoices), stddev_pop(disputed_invoices) + 1e-8 FROM f
UNION ALL SELECT 'unique_lanes', avg(unique_lanes), stddev_pop(unique_lanes) + 1e-8 FROM f
UNION ALL SELECT 'composite_risk_score', avg(composite_risk_score), stddev_pop(composite_risk_score) + 1e-8 FROM f
"""

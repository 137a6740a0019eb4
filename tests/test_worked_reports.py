"""Reports over three brokers and four loads, with values worked out by hand."""

import re
from decimal import Decimal

import pytest

from haulmark.plans import broker as brokers
from haulmark.plans import dispatch, quality, risk_model
from haulmark.sources.tables import (
    BROKER_PROFILES,
    CARRIER_PROFILES,
    CITY_GEOCODES,
    INVOICE_TRANSACTIONS,
    LOAD_POSTINGS,
    TEXAS_WEATHER,
)
from tests.conftest import data_dir
from tests.test_rules import broker, invoice


def _load(number, bid, per_mile, status="OPEN"):
    return (f"LOAD-{number:07d}", bid, "Dallas", "Texas", -96.8, 32.8, "Chicago", "Illinois", 500, per_mile,
            500 * per_mile, "Reefer", 1000, None, None, status, None, "TX")


def _carrier(cid):
    return (cid, "MC-000002", f"Carrier {cid}", "Reefer", 3, "TX", "Austin", -97.7, 30.3, None, "ACTIVE", None, None)


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("worked"))
    tables = {
        # a good payer, one with weak credit and no invoices, and a suspected double broker
        "broker_profiles": ([broker(1, 850), broker(2, 425), broker(3, 700, flag=True)], BROKER_PROFILES),
        "carrier_profiles": ([_carrier(2), _carrier(3)], CARRIER_PROFILES),
        "invoice_transactions": ([invoice(1, lag=9)], INVOICE_TRANSACTIONS),
        "load_postings": ([_load(1, 1, 4.0), _load(51, 2, 2.0), _load(73, 3, 4.0), _load(98, 1, 2.0, "ASSIGNED")], LOAD_POSTINGS),
        "texas_weather": ([], TEXAS_WEATHER),
        "city_geocodes": ([("Chicago", "IL", 41.9, -87.6)], CITY_GEOCODES),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


# 0.3 credit + 0.3 risk + 0.2 rate per mile + 0.2 payment days, each as a share of its best value:
# load 1:  0.3       + 0.3        + 0.2 + 0.2 * 81/90 = 0.98
# load 98: 0.3       + 0.3        + 0.1 + 0.2 * 81/90 = 0.88
# load 51: 0.3 * 1/2 + 0.3 * 3/4  + 0.1 + 0.2         = 0.675
# load 73: 0, its broker is critical


def test_risk_distribution(spark, root):
    rows = brokers.risk_distribution(spark, root).select(
        "fraud_risk_level", "broker_count", "avg_credit_score", "avg_payment_days", "total_exposure")
    assert {tuple(r) for r in rows.collect()} == {
        ("LOW", 1, 850, 9.0, Decimal(100)), ("MEDIUM", 1, 425, 0.0, Decimal(0)), ("CRITICAL", 1, 700, 0.0, Decimal(0))}


def test_match_feed(spark, root):
    rows = dispatch.match_feed(spark, root).select("rank", "load_id", "broker_name", "match_score")
    assert [tuple(r) for r in rows.orderBy("rank").collect()] == [
        (1, "LOAD-0000001", "Broker 1", 0.98), (2, "LOAD-0000051", "Broker 2", 0.675)]


def test_driver_top_loads(spark, root):
    rows = dispatch.driver_top_loads(spark, root).orderBy("driver_id", "rank").collect()
    best = [(1, 1, 0.98, "STRONG_MATCH"), (2, 98, 0.88, "STRONG_MATCH"), (3, 51, 0.675, "GOOD_MATCH")]
    assert [tuple(r) for r in rows] == [(driver, *load) for driver in (1, 2, 3) for load in best]


def test_tier_summary(spark, root):
    rows = dispatch.tier_summary(spark, root).orderBy("order_no").collect()
    assert [tuple(r) for r in rows] == [
        ("STRONG_MATCH", 1, 6, 0.93, 0.88, 0.98), ("GOOD_MATCH", 2, 3, 0.675, 0.675, 0.675), ("NO_MATCH", 3, 21, 0.0, 0.0, 0.0)]


def test_map_shows_the_first_driver_with_a_carrier(spark, root):
    rows = dispatch.command_map(spark, root).orderBy("load_id").collect()
    assert [(r.driver_id, r.load_id, r.carrier_name, r.dest_lat) for r in rows] == [
        (2, n, "Carrier 2", 41.9) for n in (1, 51, 98)]
    assert [r.load_id for r in dispatch.command_map(spark, root, 3, min_rate=1500.0).collect()] == [1]
    kpis = dispatch.map_kpis(spark, root).first()
    assert (kpis.matched_loads, kpis.strong_matches, kpis.low_fraud, kpis.min_rate, kpis.max_rate) == (3, 2, 2, 1000.0, 2000.0)


def test_quality_report(spark, root):
    rows = {r.check_name: (r.actual, r.passed) for r in quality.quality_report(spark, root).collect()}
    assert rows == {
        "rows_broker_profiles": (3, True), "rows_carrier_profiles": (2, True), "rows_invoice_transactions": (1, True),
        "rows_load_postings": (4, True), "golden_rows": (3, True), "golden_null_broker_id": (0, True),
        "golden_columns": (30, True), "recommendation_rows": (30, True), "recommendation_null_keys": (0, True),
        "scores_outside_unit": (0, True), "pii_columns_present": (2, True)}


@pytest.fixture()
def fixed_plans(spark):
    """Plans that show every operator once, subqueries and reuse included."""
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.enabled", "true")


@pytest.mark.parametrize("job, scans", [
    (brokers.texas_severe_weather, 1), (brokers.double_broker_exposure, 1), (dispatch.command_map, 1),
    (dispatch.map_kpis, 1), (quality.quality_report, 1), (risk_model.model_top_risk, 0)])
def test_reports_scan_invoices_at_most_once(spark, fixed_plans, capsys, job, scans):
    job(spark, f"{data_dir()}/sf0.01").explain("formatted")
    assert len(re.findall(r"Location: .*invoice_transactions\.parquet", capsys.readouterr().out)) == scans

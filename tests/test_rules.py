"""Boundary tests of the golden-record rules and the match score on hand-built rows."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from haulmark.functions.numeric import ratio_half_away, strict_least
from haulmark.operators.golden import golden_record
from haulmark.operators.scoring import match_tier, scored_loads
from haulmark.sources.tables import (
    BROKER_PROFILES,
    INVOICE_TRANSACTIONS,
    LOAD_POSTINGS,
    TEXAS_WEATHER,
)

D0 = dt.date(2025, 1, 1)


def broker(bid, credit=700, flag=False, disputes=0, state="TX", name=None):
    return (bid, "MC-000001", name or f"Broker {bid}", credit, 3, "RECOURSE", state,
            dt.date(2020, 1, 1), 1000, flag, disputes, "ACTIVE")


def invoice(bid, lag=None, amount="100.00", status="PAID", origin="Dallas, TX",
            dest="Chicago, IL", miles=500, iid="INV-1"):
    paid = None if lag is None else D0 + dt.timedelta(days=lag)
    return (iid, bid, 1, Decimal(amount), 2, D0, D0, paid, origin, dest, miles, status,
            "Dry Van", "Standard")


def build(spark, brokers, invoices, loads=(), weather=()):
    return golden_record(
        spark.createDataFrame(brokers, BROKER_PROFILES),
        spark.createDataFrame(list(invoices), INVOICE_TRANSACTIONS),
        spark.createDataFrame(list(loads), LOAD_POSTINGS),
        spark.createDataFrame(list(weather), TEXAS_WEATHER),
    )


def one(df, bid):
    return df.filter(F.col("broker_id") == bid).collect()[0]


@pytest.mark.parametrize("credit,points", [(399, 40), (400, 25), (549, 25), (550, 10),
                                           (699, 10), (700, 0), (None, 0)])
def test_credit_points(spark, credit, points):
    g = build(spark, [broker(1, credit=credit)], [])
    assert one(g, 1).composite_risk_score == points


def test_days_rules_use_unrounded_mean(spark):
    # lags 45 and 46 -> mean 45.5 (> 45); lags 60,60,60,60,61 -> 60.2 (> 60, shown 60.2)
    # lags 45,45,45,...,46 (20 rows) -> 45.05 shown as 45.1 but still > 45
    invs = [invoice(1, 45), invoice(1, 46)]
    invs += [invoice(2, 60)] * 4 + [invoice(2, 61)]
    invs += [invoice(3, 45)] * 19 + [invoice(3, 46)]
    invs += [invoice(4, 45)] * 3
    g = build(spark, [broker(i, credit=800) for i in (1, 2, 3, 4)], invs)
    r1, r2, r3, r4 = (one(g, i) for i in (1, 2, 3, 4))
    assert (r1.avg_days_to_pay, r1.composite_risk_score) == (45.5, 15)
    assert (r2.avg_days_to_pay, r2.composite_risk_score, r2.fraud_risk_level) == (60.2, 25, "MEDIUM")
    assert (r3.avg_days_to_pay, r3.composite_risk_score) == (45.1, 15)
    assert (r4.avg_days_to_pay, r4.composite_risk_score) == (45.0, 0)


def test_fraud_ladder_first_match_and_nulls(spark):
    brokers = [
        broker(1, flag=True, disputes=9),          # CRITICAL beats HIGH
        broker(2, disputes=5),                      # HIGH
        broker(3, disputes=4),                      # 3 disputed invoices below -> HIGH
        broker(4, disputes=4),                      # 2 disputed -> LOW
        broker(5, credit=499),                      # MEDIUM
        broker(6, credit=None, disputes=None),      # NULLs never match -> LOW
    ]
    invs = [invoice(3, status="DISPUTED")] * 3 + [invoice(4, status="DISPUTED")] * 2
    g = build(spark, brokers, invs)
    got = {r.broker_id: r.fraud_risk_level for r in g.collect()}
    assert got == {1: "CRITICAL", 2: "HIGH", 3: "HIGH", 4: "LOW", 5: "MEDIUM", 6: "LOW"}


def test_missing_metrics_become_zero_and_no_payment_means_zero_days(spark):
    invs = [invoice(2, None, amount="10.00")]  # unpaid only
    g = build(spark, [broker(1), broker(2)], invs)
    r1, r2 = one(g, 1), one(g, 2)
    assert r1.total_invoices == 0 and r1.total_factored_amount == Decimal("0.00")
    assert r1.avg_days_to_pay == 0.0 and r1.primary_origin is None and r1.lane_density == 0
    assert r2.avg_days_to_pay == 0.0 and r2.outstanding_amount == Decimal("10.00")


def test_amount_mean_rounds_half_away_exactly(spark):
    invs = [invoice(1, 1, amount="0.01"), invoice(1, 1, amount="0.00")]       # 0.005 -> 0.01
    invs += [invoice(2, 1, amount="-0.01"), invoice(2, 1, amount="0.00")]     # -0.005 -> -0.01
    g = build(spark, [broker(1), broker(2)], invs)
    assert one(g, 1).avg_invoice_amount == 0.01
    assert one(g, 2).avg_invoice_amount == -0.01


def test_primary_origin_ties_go_to_smallest_and_text_is_exact(spark):
    invs = [invoice(1, 1, origin="Houston, TX"), invoice(1, 1, origin="Austin, TX"),
            invoice(1, 1, origin="houston, tx"), invoice(1, 1, origin=None)]
    g = build(spark, [broker(1)], invs)
    r = one(g, 1)
    assert r.primary_origin == "Austin, TX"
    assert r.unique_lanes == 3  # NULL origin gives no lane; case differences count


def test_weather_joins_on_city_before_comma_latest_then_smallest_postal(spark):
    w = [
        ("Dallas", "75002-0000", dt.date(2025, 3, 1), 50.0, 5.0, 0.0, 0.0, 10, "HIGH"),
        ("Dallas", "75001-0000", dt.date(2025, 3, 1), 60.0, 6.0, 0.0, 0.0, 10, "MEDIUM"),
        ("Dallas", "75000-0000", dt.date(2025, 2, 1), 70.0, 7.0, 0.0, 0.0, 10, "HIGH"),
    ]
    g = build(spark, [broker(1, credit=800)], [invoice(1, 1)], weather=w)
    r = one(g, 1)
    assert (r.current_weather_risk, r.origin_temp_f, r.composite_risk_score) == ("MEDIUM", 60.0, 5)


def _score_rows(spark, golden_rows, loads):
    golden = spark.createDataFrame(
        golden_rows,
        "broker_id long, fraud_risk_level string, credit_score int, "
        "composite_risk_score int, avg_days_to_pay double",
    )
    ld = spark.createDataFrame(loads, "load_id string, broker_id long, rate_per_mile double")
    return {r.load_id: (r.score, r.risk_level) for r in scored_loads(ld, golden).collect()}


def test_score_nulls_blocks_and_caps(spark):
    got = _score_rows(
        spark,
        [(1, "LOW", 850, 0, 0.0), (2, "HIGH", None, 50, 10.0), (3, "LOW", None, 10, 10.0),
         (4, "MEDIUM", 425, 100, 90.0)],
        [("a", 1, 10.0), ("b", 2, 1.0), ("c", 3, 1.0), ("d", 4, None), ("e", 9, 2.0),
         ("f", 4, 2.0)],
    )
    assert got["a"] == (1.0, "STRONG_MATCH")       # capped at 1
    assert got["b"] == (0.0, "NO_MATCH")           # blocked class wins over NULL credit
    assert got["c"] == (None, "NO_MATCH")          # NULL credit is not a perfect score
    assert got["d"] == (None, "NO_MATCH")          # NULL rate
    assert got["e"] == (None, "NO_MATCH")          # no golden row
    assert got["f"] == (0.25, "WEAK_MATCH")        # .5*.3 + 0 + .5*.2 + 0


@pytest.mark.parametrize("s,tier", [(0.95, "STRONG_MATCH"), (0.8, "STRONG_MATCH"),
                                    (0.7999, "GOOD_MATCH"), (0.6, "GOOD_MATCH"),
                                    (0.4, "MEDIUM_MATCH"), (0.3999, "WEAK_MATCH"),
                                    (0.0001, "WEAK_MATCH"), (0.0, "NO_MATCH"), (None, "NO_MATCH")])
def test_tiers(spark, s, tier):
    df = spark.createDataFrame([(s,)], "s double")
    assert df.select(match_tier(F.col("s"))).first()[0] == tier


def test_exact_ratio_rounding(spark):
    df = spark.createDataFrame(
        [(5, 2), (-5, 2), (1, 3), (2, 3), (7, 0), (None, 1)], "n long, d long"
    )
    got = [r[0] for r in df.select(ratio_half_away(F.col("n"), F.col("d"), 0)).collect()]
    assert got == [3.0, -3.0, 0.0, 1.0, None, None]


def test_strict_least_is_null_on_any_null(spark):
    df = spark.createDataFrame([(None, 850), (900, 850)], "a int, b int")
    assert [r[0] for r in df.select(strict_least(F.col("a"), F.col("b"))).collect()] == [None, 850]


def test_profile_from_merged_state_equals_one_pass_profile(spark):
    import os

    from haulmark.operators.invoices import (
        invoice_profile, invoice_state, merge_state, profile_from_state, without)
    from haulmark.sources.tables import Tables
    from tests.conftest import data_dir

    inv = Tables(spark, os.path.join(data_dir(), "odd")).invoices
    a, b = inv.randomSplit([0.5, 0.5], seed=7)
    merged = profile_from_state(merge_state(invoice_state(a), invoice_state(b)))
    direct = invoice_profile(inv)
    cols = direct.columns
    assert sorted(map(tuple, merged.select(*cols).collect())) == sorted(map(tuple, direct.collect()))
    rest = profile_from_state(without(invoice_state(inv), invoice_state(b))).select(*cols)
    assert sorted(map(tuple, rest.collect())) == sorted(map(tuple, invoice_profile(a).collect()))


def test_view_over_stored_recommendations_equals_single_join_view(spark):
    import os

    from haulmark.operators.scoring import (
        recommendation_view,
        recommendation_view_for_list,
        recommendations,
    )
    from haulmark.plans.broker import golden
    from haulmark.sources.tables import Tables
    from tests.conftest import data_dir

    root = os.path.join(data_dir(), "odd")
    t = Tables(spark, root)
    g = golden(spark, root)
    drivers = t.brokers.select("broker_id")
    general = recommendation_view(recommendations(g, t.loads, drivers=drivers), t.loads, g)
    single = recommendation_view_for_list(g, t.loads, drivers)
    assert general.columns == single.columns
    assert sorted(map(tuple, general.collect())) == sorted(map(tuple, single.collect()))

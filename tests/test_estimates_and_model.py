"""Distinct-count estimates against exact counts, and the risk classifier."""

import os

from pyspark.sql import functions as F

from haulmark.operators import geo, invoices
from haulmark.operators import risk_model as rm
from haulmark.plans.broker import golden
from haulmark.sources.tables import Tables
from tests.conftest import data_dir


def _within(exact, est, cols):
    j = exact.join(est, "broker_id", "full_outer").collect()
    assert all(r[c[0]] is not None and r[c[1]] is not None for r in j for c in cols)
    for c_exact, c_est in cols:
        errs = [abs(r[c_est] - r[c_exact]) / max(r[c_exact], 1) for r in j]
        assert sum(e <= 0.10 for e in errs) >= 0.95 * len(errs)
        zeros = [r for r in j if r[c_exact] == 0]
        assert all(r[c_est] == 0 for r in zeros)


def test_approx_counts_within_bounds(spark):
    t = Tables(spark, os.path.join(data_dir(), "sf0.01"))
    _within(invoices.lane_analysis(t.invoices), invoices.approx_unique_lanes(t.invoices),
            [("unique_lanes", "est_unique_lanes")])
    _within(geo.geo_lane_density(t.loads), geo.approx_lane_density(t.loads),
            [("origin_cells", "est_origin_cells"), ("lane_density", "est_lane_density")])


def test_each_broker_has_one_sketch(spark, capsys):
    t = Tables(spark, os.path.join(data_dir(), "sf0.01"))
    for estimates in (invoices.approx_unique_lanes(t.invoices), geo.approx_lane_density(t.loads)):
        estimates.explain()
        plan = capsys.readouterr().out
        # Read from the top, the brokers meet after the last sketch and before the first.
        assert "Exchange hashpartitioning(broker_id" in plan[plan.rindex("approx_count_distinct") :]
        assert "Exchange" not in plan[: plan.rindex("approx_count_distinct")]


def test_hex_cells_separate_integer_degree_points(spark):
    pts = spark.createDataFrame(
        [(1, float(lat), float(lon), "TX") for lat in range(26, 37) for lon in range(-106, -93)],
        "broker_id long, origin_latitude double, origin_longitude double, destination_state string",
    )
    r = geo.geo_lane_density(pts).first()
    assert r.origin_cells == 11 * 13 and r.lane_density == 11 * 13


def test_classifier_trains_saves_and_reloads(spark, scratch):
    feats = rm.risk_features(golden(spark, os.path.join(data_dir(), "sf0.01"))).persist()
    trained = rm.train(feats, scratch, max_iter=100)
    summary = rm.training_summary(trained, feats).first()
    majority = max(feats.agg(F.avg("label")).first()[0], 1 - feats.agg(F.avg("label")).first()[0])
    assert summary.train_accuracy >= 0.8 and summary.train_accuracy >= majority - 0.02
    assert summary.train_rows == feats.count() and summary.model_version.endswith("v1")
    a = rm.score(trained.model, feats).orderBy("broker_id").collect()
    b = rm.score(rm.load(trained.path), feats).orderBy("broker_id").collect()
    assert [(r.broker_id, r.probability) for r in a] == [(r.broker_id, r.probability) for r in b]
    conf = rm.confusion(rm.score(trained.model, feats)).collect()
    assert sum(r.pair_count for r in conf) == len(a)
    assert rm.train(feats, scratch, max_iter=5).version.endswith("v2")

"""Physical-plan properties: one invoice scan, pushdown, pruning, no Python or cartesian steps."""

import os

import pytest

from haulmark.plans import broker, dispatch
from tests.conftest import data_dir

FORBIDDEN = ("CartesianProduct", "BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def root():
    return os.path.join(data_dir(), "sf0.01")


def test_golden_record_scans_invoices_once(spark, root):
    p = plan(broker.golden(spark, root))
    scans = [ln for ln in p.splitlines() if "FileScan" in ln and "invoice_transactions.parquet" in ln]
    assert len(scans) == 1, scans
    assert not any(f in p for f in FORBIDDEN)


@pytest.mark.parametrize("job", [dispatch.recommendation_rows, dispatch.load_scores,
                                 dispatch.recommendation_view, dispatch.match_feed])
def test_scoring_plans_stay_in_the_jvm_without_pairs_operators(spark, root, job):
    p = plan(job(spark, root))
    assert not any(f in p for f in FORBIDDEN)


def test_point_lookup_pushes_the_load_filter(spark, root):
    p = plan(dispatch.single_pair_score(spark, root))
    assert "EqualTo(load_id,LOAD-0000001)" in p


def test_payment_metrics_reads_only_needed_columns(spark, root):
    p = plan(broker.payment_metrics(spark, root))
    read = [ln for ln in p.splitlines() if "ReadSchema" in ln][0]
    assert "origin_city" not in read and "invoice_amount" in read

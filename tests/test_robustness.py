"""Odd ids, documents and interrupted writes: results stay right and jobs carry on."""

import datetime
import os

import pytest
from pyspark.sql import functions as F

from haulmark.functions.invoice_json import parse_document
from haulmark.operators import landing, semantic
from haulmark.operators.lanes import lane_rate_benchmark
from haulmark.operators.scoring import load_key, load_number_of, single_pair_score
from haulmark.plans import broker, dispatch, governance, quality
from haulmark.sources.snapshot import current_table, replace_table
from haulmark.sources.tables import Tables
from haulmark.streaming.ingest import IngestStore, start_ingest
from haulmark.streaming.refresh import GoldenStore, start_refresh
from tests.conftest import data_dir

ROOT = os.path.join(data_dir(), "sf0.001")
NOW = datetime.datetime(2026, 1, 5)


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("golden"))
    broker.broker_golden_record(spark, ROOT, folder)
    return folder


def test_long_load_numbers_are_their_own_loads(spark, stored):
    golden = current_table(spark, stored).where("fraud_risk_level = 'LOW' and credit_score is not null")
    one = golden.select("broker_id").first()[0]
    loads = spark.createDataFrame(  # made up for the test
        [("LOAD-1234567", one, 1.0), ("LOAD-12345678", one, 4.0)], "load_id string, broker_id long, rate_per_mile double"
    )
    short, long, text = (single_pair_score(loads, golden, 1, n).first() for n in (1234567, 12345678, "LOAD-12345678"))
    assert short.score < long.score == text.score and text.load_number == 12345678
    assert [load_number_of(x) for x in ("LOAD-00-12", "LOAD-0000007", 5, "none")] == [12, 7, 5, 0]
    keys = spark.range(1).select(load_key(F.lit(7)), load_key(F.lit(12345678))).first()
    assert tuple(keys) == ("LOAD-0000007", "LOAD-12345678")


def test_every_priced_lane_has_a_benchmark(spark):
    loads = Tables(spark, ROOT).loads
    lanes = loads.where("rate_per_mile is not null").select("origin_city", "destination_state").distinct().count()
    assert lane_rate_benchmark(loads).count() == lanes


def test_only_one_whole_object_is_a_document(spark):
    texts = {  # made-up documents
        '{"a": 1}': True, ' {"a": [1]}\n\t': True, '{"a": 1} {"b": 2}': False, '{"a": 1}, {"b": 2}': False,
        '{"a": 1} oops}': False, '{"a": 1}] {"b": 2}': False, '{"a": 1}} {"b": 2}': False, '{"a": 1},': False, "[1]": False, "": False,
    }
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", parse_document(F.col("t")).isNotNull())
    assert dict(map(tuple, rows.collect())) == texts


def _document(number, miles):
    return (f'{{"invoice_id": "INV-T{number}", "broker_id": 1, "invoice_amount": 10, "miles": {miles}}}', NOW)


def test_a_number_too_large_stops_neither_merge_nor_stream(spark, scratch):
    docs = spark.createDataFrame([_document(1, 3_000_000_000), _document(2, 5)], "raw_data string, ingested_at timestamp")
    docs.write.parquet(f"{scratch}/landing")
    t = Tables(spark, ROOT)
    merged = landing.invoice_upsert(t.invoices, docs)
    assert [r.invoice_id for r in merged.where("invoice_id like 'INV-T%'").collect()] == ["INV-T2"]
    store = GoldenStore(f"{scratch}/store")
    start_refresh(spark, t, f"{scratch}/landing", store, available_now=True).awaitTermination()
    for rejects in (landing.refused(landing.classify(docs)), spark.read.parquet(store.ingest.rejects)):
        assert [(r.raw_data, r.reason) for r in rejects.collect()] == [(_document(1, 3_000_000_000)[0], "OUT_OF_RANGE")]
    before = t.invoices.where("broker_id = 1").count()
    assert store.read(spark).where("broker_id = 1").first().total_invoices == before + 1


def test_ingest_restarts_after_an_interrupted_first_write(spark, scratch):
    spark.createDataFrame([_document(1, 5)], "raw_data string, ingested_at timestamp").write.parquet(f"{scratch}/landing")
    store = IngestStore(f"{scratch}/ingest")
    os.makedirs(f"{store.accepted}/batch_id=0/_temporary/0")
    os.makedirs(store.superseded)
    start_ingest(spark, f"{scratch}/landing", store, available_now=True).awaitTermination()
    assert store.accepted_rows(spark).count() == 1


def test_reports_read_the_stored_record_and_no_invoices(spark, stored):
    for job in (broker.riskiest_brokers, dispatch.single_pair_score, broker.texas_severe_weather):
        report = job(spark, ROOT, stored=stored)
        assert not any("invoice_transactions" in f for f in report.inputFiles())
        assert sorted(map(str, report.collect())) == sorted(map(str, job(spark, ROOT).collect()))


def test_a_failed_build_leaves_the_table_readable(spark, scratch):
    replace_table(spark.range(3), f"{scratch}/t")
    with pytest.raises(Exception, match="broken"):
        replace_table(spark.range(3).select(F.raise_error(F.lit("broken")).alias("id")), f"{scratch}/t")
    assert current_table(spark, f"{scratch}/t").count() == 3
    replace_table(spark.range(5), f"{scratch}/t")
    assert current_table(spark, f"{scratch}/t").count() == 5


def test_column_checks_look_at_the_files(spark, scratch):
    for name in ("broker_profiles", "invoice_transactions", "load_postings", "texas_weather"):
        os.symlink(f"{ROOT}/{name}.parquet", f"{scratch}/{name}.parquet")
    spark.read.parquet(f"{ROOT}/carrier_profiles.parquet").drop("driver_ssn").write.parquet(f"{scratch}/carrier_profiles.parquet")
    check = quality.quality_report(spark, scratch).where("check_name = 'pii_columns_present'").first()
    assert (check.actual, check.passed) == (1, False)
    assert [r.column_name for r in governance.pii_tags(spark, scratch).collect()] == ["bank_account_number"]


def test_requested_facts_are_returned(spark, stored):
    golden = current_table(spark, stored)
    request = semantic.MetricRequest(dimensions=("broker",), facts=("credit_score",))
    found = semantic.semantic_query(golden, request)
    assert found.columns == ["broker_name", "credit_score"] and found.count() == golden.count()
    with pytest.raises(ValueError):
        semantic.semantic_query(golden, semantic.MetricRequest(metrics=("avg_days",), facts=("credit_score",)))
    by_hand = {}
    for r in golden.where("credit_score is not null").collect():
        by_hand.setdefault(r.hq_state, []).append(r.credit_score)
    rows = semantic.semantic_query(golden, semantic.MetricRequest(metrics=("avg_credit", "broker_count"), dimensions=("state",)))
    assert {r.hq_state: r.broker_count for r in rows.collect() if r.broker_count} == {k: len(v) for k, v in by_hand.items()}


def test_lookup_answers_from_the_stored_table(spark, scratch):
    table = dispatch.recommendations(spark, ROOT, f"{scratch}/recs")
    row = table.where("load_id > 1").orderBy("driver_id", "load_id").first()
    for load in (row.load_id, f"LOAD-{row.load_id:07d}"):
        assert dispatch.recommendation_lookup(spark, ROOT, row.driver_id, load, f"{scratch}/recs").collect() == [row]
    assert dispatch.recommendation_lookup(spark, ROOT, None, 1, f"{scratch}/recs").count() == 0

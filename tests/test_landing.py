"""JSON landing: validation of made-up documents, export round trip, merge semantics."""

import datetime as dt
import json
from decimal import Decimal

from pyspark.sql import functions as F

from haulmark.operators.invoice_table import merge_documents, open_invoices, stored_invoices
from haulmark.operators.landing import (
    classify,
    invoice_json_export,
    invoice_json_flatten,
    invoice_json_rejects,
    invoice_upsert,
    landed_invoices,
)
from haulmark.sources.tables import INVOICE_LANDING, INVOICE_TRANSACTIONS

T0 = dt.datetime(2026, 1, 5, 12, 0, 0)

# Made-up landing documents for the test, one per validation case.
GOOD = {"invoice_id": "INV-X1", "broker_id": 7, "carrier_id": 3, "invoice_amount": 2.5,
        "factoring_fee_pct": 2, "invoice_date": "2025-12-01", "factored_date": "2025-12-02",
        "origin_city": "Dallas, TX", "destination_city": "Miami, FL", "miles": 10,
        "status": "PENDING", "equipment_type": "Reefer", "funding_method": "Standard"}
CASES = [
    (json.dumps(GOOD), None),
    (json.dumps({**GOOD, "source_system": "ftp"}), None),
    (json.dumps({**GOOD, "payment_received_date": None}), None),
    ("ERR " + json.dumps(GOOD), "MALFORMED"),
    (json.dumps(GOOD)[:40], "MALFORMED"),
    (json.dumps(GOOD) + " trailing", "MALFORMED"),
    ("[1, 2]", "MALFORMED"),
    (json.dumps({k: v for k, v in GOOD.items() if k != "invoice_id"}), "MISSING_ID"),
    (json.dumps({**GOOD, "invoice_id": 17}), "MISSING_ID"),
    (json.dumps({**GOOD, "invoice_amount": "8,689.0"}), "BAD_VALUE"),
    (json.dumps({**GOOD, "broker_id": "B-17"}), "BAD_VALUE"),
    (json.dumps({**GOOD, "miles": "n/a"}), "BAD_VALUE"),
    (json.dumps({**GOOD, "invoice_date": "2025-02-30"}), "BAD_VALUE"),
    (json.dumps({**GOOD, "invoice_date": "2025-2-3"}), "BAD_VALUE"),
    (json.dumps({**GOOD, "status": 3}), "BAD_VALUE"),
]


def landing(spark, docs):
    return spark.createDataFrame(
        [(d, T0 + dt.timedelta(minutes=i)) for i, d in enumerate(docs)], INVOICE_LANDING
    )


def test_validation_reasons(spark):
    df = landing(spark, [d for d, _ in CASES])
    rejects = {r.raw_data: r.reason for r in invoice_json_rejects(df).collect()}
    for doc, reason in CASES:
        assert rejects.get(doc) == reason, doc
    assert invoice_json_flatten(df).count() == sum(1 for _, r in CASES if r is None)


def test_whole_numbers_round_half_away(spark):
    docs = [json.dumps({**GOOD, "invoice_amount": 2.5}), json.dumps({**GOOD, "invoice_amount": -2.5}),
            json.dumps({**GOOD, "invoice_amount": 1.49})]
    got = [r.invoice_amount for r in invoice_json_flatten(landing(spark, docs)).collect()]
    assert sorted(got) == [Decimal(-3), Decimal(1), Decimal(3)]


def test_export_round_trip_leaves_out_nulls(spark):
    row = ("INV-1", 5, 9, Decimal("12.50"), 3, dt.date(2025, 1, 2), None, None, "Áustin, TX",
           None, 40, "PAID", "Reefer", "Standard")
    df = spark.createDataFrame([row], INVOICE_TRANSACTIONS)
    doc = json.loads(invoice_json_export(df).first().raw_data)
    assert doc == {"invoice_id": "INV-1", "broker_id": 5, "carrier_id": 9, "invoice_amount": 12.5,
                   "factoring_fee_pct": 3, "invoice_date": "2025-01-02",
                   "origin_city": "Áustin, TX", "miles": 40, "status": "PAID",
                   "equipment_type": "Reefer", "funding_method": "Standard"}
    back = invoice_json_flatten(
        invoice_json_export(df).select("raw_data", F.lit(T0).alias("ingested_at"))
    ).first()
    assert back.invoice_id == "INV-1" and back.origin_city == "Áustin, TX"


def test_upsert_latest_arrival_wins_and_keeps_other_rows(spark):
    base = spark.createDataFrame(
        [("INV-X1", 1, 1, Decimal("1.00"), 1, dt.date(2025, 1, 1), None, None, None, None, 1,
          "PENDING", "Reefer", "Standard")] * 2
        + [("INV-OTHER", 2, 1, Decimal("5.00"), 1, dt.date(2025, 1, 1), None, None, None, None, 1,
            "PENDING", "Reefer", "Standard")] * 2,
        INVOICE_TRANSACTIONS,
    )
    newer = json.dumps({**GOOD, "status": "PAID", "payment_received_date": "2026-01-01"})
    df = landing(spark, [json.dumps(GOOD), newer])
    out = invoice_upsert(base, df).collect()
    x1 = [r for r in out if r.invoice_id == "INV-X1"]
    assert len(x1) == 1 and x1[0].status == "PAID" and x1[0].invoice_amount == Decimal("3.00")
    assert sum(1 for r in out if r.invoice_id == "INV-OTHER") == 2


def test_merge_hands_back_the_replaced_rows_without_joining_again(spark, scratch):
    rest = (1, Decimal("1.00"), 1, dt.date(2025, 1, 1), None, None, None, None, 1, "PENDING", "Reefer", "Standard")
    base = spark.createDataFrame([("INV-X1", 1, *rest)] * 2 + [("INV-OTHER", 2, *rest)] * 2, INVOICE_TRANSACTIONS)
    store, removed = open_invoices(spark, scratch, base), []
    for number, docs in enumerate([[json.dumps(GOOD)], [json.dumps(GOOD)]]):
        documents = landed_invoices(classify(landing(spark, docs)))
        store.update(spark, "test", number, lambda change, new=documents: removed.append(merge_documents(change, new)[1]))
    assert [[r.invoice_id for r in rows.collect()] for rows in removed] == [["INV-X1"] * 2, []]
    assert "Join" not in removed[0]._jdf.queryExecution().toString()
    stored = stored_invoices(spark, scratch).collect()
    assert sorted((r.invoice_id, r.broker_id) for r in stored) == [("INV-OTHER", 2)] * 2 + [("INV-X1", 7)]


def test_snapshot_is_unaffected_by_later_source_writes(spark, scratch):
    import os

    from pyspark.sql import functions as F

    from haulmark.sources.snapshot import read_snapshot, snapshot_tables
    from haulmark.sources.tables import Tables, read_table
    from tests.conftest import data_dir

    src_root = f"{scratch}/live"
    for name in ("broker_profiles", "carrier_profiles", "invoice_transactions", "load_postings",
                 "texas_weather"):
        read_table(spark, os.path.join(data_dir(), "sf0.001"), name).write.parquet(
            f"{src_root}/{name}.parquet")
    t = Tables(spark, src_root)
    report = {r.table_name: r for r in snapshot_tables(t, f"{scratch}/sandbox").collect()}
    assert all(r.source_rows == r.snapshot_rows for r in report.values())
    before = report["invoice_transactions"].snapshot_rows
    t.invoices.limit(3).write.mode("append").parquet(f"{src_root}/invoice_transactions.parquet")
    assert Tables(spark, src_root).invoices.count() == before + 3
    snap = read_snapshot(t, f"{scratch}/sandbox", "invoice_transactions")
    assert snap.count() == before
    assert snap.agg(F.count_if(F.col("invoice_id").isNull())).first()[0] == 0


def test_upsert_refuses_to_overwrite_its_source(spark):
    import os

    import pytest

    from haulmark.plans.landing import invoice_upsert as upsert_job
    from haulmark.sources.tables import table_path
    from tests.conftest import data_dir

    root = os.path.join(data_dir(), "sf0.001")
    with pytest.raises(ValueError):
        upsert_job(spark, root, out=table_path(root, "invoice_transactions"))

"""Streaming ingest and golden-record refresh: resume, replay and batch equality."""

import os

import pytest
from pyspark.sql import functions as F

from haulmark.plans.landing import GOLDEN_RECORD_REFRESH_SQL, INVOICE_STREAM_INGEST_SQL
from haulmark.sources.tables import Tables
from haulmark.streaming.ingest import IngestStore, accept_batch, start_ingest
from haulmark.streaming.refresh import GoldenStore, start_refresh
from tests.compare import assert_same, duck
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def source(spark):
    root = os.path.join(data_dir(), "sf0.001")
    return root, Tables(spark, root).landing.orderBy("ingested_at", "raw_data").collect()


def _land(spark, folder, rows, files):
    """Write landing rows as ``files`` Parquet files into ``folder`` (appending)."""
    df = spark.createDataFrame(rows, "raw_data string, ingested_at timestamp")
    df.repartition(files).write.mode("append").parquet(folder)


def _duck_over(root, landing_folder):
    con = duck(root)
    con.execute("DROP VIEW invoice_transactions_json")
    con.execute(
        f"CREATE VIEW invoice_transactions_json AS "
        f"SELECT * FROM read_parquet('{landing_folder}/*.parquet')"
    )
    return con


def test_ingest_resumes_without_loss_or_duplicates(spark, scratch, source):
    root, rows = source
    half = len(rows) // 2
    land = f"{scratch}/landing"
    # first half in three files; the second half plus late re-deliveries of early rows
    _land(spark, land, [tuple(r) for r in rows[:half]], 3)
    store = IngestStore(f"{scratch}/ingest")
    q = start_ingest(spark, land, store, available_now=True, max_files_per_trigger=1)
    q.awaitTermination()
    late = [(r.raw_data, r.ingested_at.replace(year=2027)) for r in rows[:20]]
    _land(spark, land, [tuple(r) for r in rows[half:]] + late, 2)
    q = start_ingest(spark, land, store, available_now=True, max_files_per_trigger=1)
    q.awaitTermination()
    assert_same(store.accepted_rows(spark), _duck_over(root, land), INVOICE_STREAM_INGEST_SQL)


def test_replayed_batch_writes_the_same_rows(spark, scratch, source):
    _, rows = source
    df = spark.createDataFrame([tuple(r) for r in rows], "raw_data string, ingested_at timestamp")
    store = IngestStore(f"{scratch}/ingest")
    first = sorted(map(tuple, accept_batch(df, 0, store).collect()))
    again = sorted(map(tuple, accept_batch(df, 0, store).collect()))
    assert first == again
    # the same documents in the next batch are all re-deliveries
    assert accept_batch(df, 1, store).count() == 0
    assert store.accepted_rows(spark).count() == len(first)


def test_refresh_after_draining_equals_rebuild(spark, scratch, source):
    root, rows = source
    half = len(rows) // 2
    land = f"{scratch}/landing"
    _land(spark, land, [tuple(r) for r in rows[:half]], 2)
    tables = Tables(spark, root)
    store = GoldenStore(f"{scratch}/refresh")
    start_refresh(spark, tables, land, store, available_now=True).awaitTermination()
    before = {r.broker_id: r for r in store.read(spark).collect()}
    _land(spark, land, [tuple(r) for r in rows[half:]], 2)
    start_refresh(spark, tables, land, store, available_now=True).awaitTermination()
    after = store.read(spark)
    assert_same(after, _duck_over(root, land), GOLDEN_RECORD_REFRESH_SQL)
    # brokers no accepted document of the second half names keep their rows unchanged
    touched = {r.broker_id for r in store.ingest.read_accepted(spark)
               .filter(F.col("batch_id") > 0).select("broker_id").distinct().collect()}
    for r in after.collect():
        if r.broker_id not in touched:
            assert r == before[r.broker_id]

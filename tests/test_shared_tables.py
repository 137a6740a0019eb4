"""Stored tables that several jobs change: shared commits, touched buckets, and the live record."""

import datetime
import os
import threading

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from haulmark.operators.invoice_table import open_invoices, stored_invoices
from haulmark.plans import broker, landing
from haulmark.plans.landing import INVOICE_UPSERT_SQL, LIVE_GOLDEN_RECORD_SQL
from haulmark.sources.buckets import BucketStore
from haulmark.sources.tables import Tables
from haulmark.streaming.ingest import IngestStore, start_ingest
from haulmark.streaming.refresh import FEEDS, GoldenStore, start_live
from tests.compare import assert_same, duck
from tests.conftest import data_dir

ROOT = os.path.join(data_dir(), "sf0.001")


def test_writers_at_the_same_time_lose_nothing(spark, scratch):
    store = BucketStore(scratch, 4)
    store.update(spark, "first", 0, lambda change: change.create("t", "id", spark.range(0)))

    def write(name, first):
        for batch in range(3):
            rows = spark.range(first + 5 * batch, first + 5 * batch + 5)

            def change(tables, rows=rows):
                buckets = tables.buckets_of("t", rows)
                tables.replace("t", buckets, tables.read("t", buckets).unionAll(rows))

            store.update(spark, name, batch, change)
            store.update(spark, name, batch, change)  # a batch that comes again changes nothing

    writers = [threading.Thread(target=write, args=(str(n), 100 * n)) for n in range(3)]
    for writer in writers:
        writer.start()
    for writer in writers:
        writer.join()
    assert sorted(r.id for r in store.read(spark, "t").collect()) == [100 * n + i for n in range(3) for i in range(15)]
    assert store.latest(spark).number == 10


def test_a_failed_change_leaves_the_tables_as_they_were(spark, scratch):
    store = BucketStore(scratch, 4)
    store.update(spark, "first", 0, lambda change: change.create("t", "id", spark.range(9)))
    with pytest.raises(Exception, match="broken"):
        broken = spark.range(3).select(F.raise_error(F.lit("broken")).cast("long").alias("id"))
        store.update(spark, "w", 0, lambda change: change.replace("t", [0, 1], broken))
    assert store.read(spark, "t").count() == 9 and store.latest(spark).number == 1


def test_ingest_and_upsert_share_one_invoice_table(spark, scratch):
    table = f"{scratch}/invoices"
    landing.invoice_stream_ingest(spark, ROOT, f"{scratch}/ingest", out=table)
    streamed = sorted(map(str, stored_invoices(spark, table).collect()))
    merged = landing.invoice_upsert(spark, ROOT, table)  # the same documents again
    assert sorted(map(str, merged.collect())) == streamed
    con = duck(ROOT)
    assert_same(merged, con, INVOICE_UPSERT_SQL)
    counted = broker.payment_metrics(spark, ROOT, merged=table).agg(F.sum("total_invoices")).first()[0]
    assert counted == con.execute(f"SELECT count(broker_id) FROM ({INVOICE_UPSERT_SQL})").fetchone()[0]


def _document(spark, number, arrival, broker_id=1):
    text = f'{{"invoice_id": "INV-T{number}", "broker_id": {broker_id}, "invoice_amount": {arrival}}}'  # made up for the test
    at = datetime.datetime(2026, 1, 5) + datetime.timedelta(minutes=arrival)
    return spark.createDataFrame([(text, at)], "raw_data string, ingested_at timestamp")


def test_a_stream_of_few_documents_touches_few_buckets(spark, scratch):
    store = open_invoices(spark, f"{scratch}/invoices", Tables(spark, ROOT).invoices)
    before = store.latest(spark).tables["invoices"].folders
    for arrival in (3, 2):  # an older version that comes later doesn't count
        _document(spark, 1, arrival).write.mode("append").parquet(f"{scratch}/landing")
        start_ingest(spark, f"{scratch}/landing", IngestStore(f"{scratch}/in"), available_now=True, invoices=store).awaitTermination()
    after = store.latest(spark).tables["invoices"].folders
    assert sum(before[k] != after[k] for k in before) == 1 and len(before) > 5
    assert [int(r.invoice_amount) for r in stored_invoices(spark, store.root).where("invoice_id = 'INV-T1'").collect()] == [3]


def test_live_record_in_any_order_with_restarts(spark, scratch):
    tables, store = Tables(spark, ROOT), GoldenStore(f"{scratch}/live", buckets=8)
    feeds = {name: f"{scratch}/{name}" for name in FEEDS}
    orders = {"invoice_transactions_json": "raw_data", "load_postings": "rate_per_mile", "texas_weather": "avg_temp_f"}
    for part in range(3):
        for name, column in orders.items():
            rows = tables.table(name).withColumn("part", F.ntile(3).over(Window.orderBy(column)))
            # The last part repeats weather that was seen before.
            wanted = F.col("part") == part + 1 if name != "texas_weather" or part < 2 else F.col("part") > 1
            rows.where(wanted).drop("part").coalesce(1).write.mode("append").parquet(feeds[name])
        start_live(spark, tables, store, feeds, available_now=True, max_files_per_trigger=1).awaitTermination()
    assert_same(store.read(spark), duck(ROOT), LIVE_GOLDEN_RECORD_SQL)


def test_new_weather_and_new_versions_reach_their_brokers_only(spark, scratch):
    tables, store = Tables(spark, ROOT), GoldenStore(f"{scratch}/live", buckets=8)
    feeds = {name: f"{scratch}/{name}" for name in FEEDS}
    for name in FEEDS:
        tables.table(name).limit(0).write.parquet(feeds[name])
    _document(spark, 1, 1, broker_id=1).write.mode("append").parquet(feeds["invoice_transactions_json"])

    def run():
        start_live(spark, tables, store, feeds, available_now=True).awaitTermination()
        return {r.broker_id: r for r in store.read(spark).collect()}

    first = run()
    city = next(r.primary_origin.split(",")[0] for r in first.values() if r.primary_origin)
    row = tables.weather.limit(1).withColumns({"city_name": F.lit(city), "weather_risk_level": F.lit("SEVERE")})
    row.write.mode("append").parquet(feeds["texas_weather"])
    second = run()
    changed = {i for i, r in second.items() if r != first[i]}
    assert changed == {i for i, r in first.items() if (r.primary_origin or "").split(",")[0] == city}
    assert {second[i].current_weather_risk for i in changed} == {"SEVERE"}
    _document(spark, 1, 2, broker_id=2).write.mode("append").parquet(feeds["invoice_transactions_json"])
    third = run()  # the invoice moves from one broker to the other
    moved = {i: r.total_invoices - second[i].total_invoices for i, r in third.items() if r != second[i]}
    assert moved == {1: -1, 2: 1}
    assert third[1].total_invoices == tables.invoices.where("broker_id = 1").count()

"""Jobs on landed invoices, new invoices, carriers near loads, and refreshed road paths."""

import datetime
import json
import os

from pyspark.sql import functions as F
from haulmark.operators.growth import minute_counts, minute_growth
from haulmark.operators.route_refresh import refreshed_polylines
from haulmark.operators.late_payment import late_payment_risk
from haulmark.plans import broker, landing
from haulmark.sources.tables import CITY_GEOCODES, INVOICE_LANDING, ROUTE_POLYLINES, ROUTE_RESPONSES, Tables
from tests.conftest import data_dir

ROOT = os.path.join(data_dir(), "sf0.001")
CUTOFF = datetime.date(2025, 10, 1)
NOW = datetime.datetime(2026, 1, 5)


def test_landed_invoices_reach_the_metrics_and_reruns_change_nothing(spark, scratch):
    folder = f"{scratch}/invoices"
    first = sorted(map(str, landing.invoice_upsert(spark, ROOT, folder).collect()))
    merged = broker.payment_metrics(spark, ROOT, merged=folder).agg(F.sum("total_invoices")).first()[0]
    assert merged > broker.payment_metrics(spark, ROOT).agg(F.sum("total_invoices")).first()[0]
    assert sorted(map(str, landing.invoice_upsert(spark, ROOT, folder).collect())) == first


def test_late_payment_chances_rank_invoices_and_ignore_their_own_payment(spark):
    t = Tables(spark, os.path.join(data_dir(), "sf0.01"))
    rated = late_payment_risk(t.invoices, t.brokers, CUTOFF)
    rows = rated.toPandas()
    assert rows.invoice_id.is_unique and rows.late_probability.between(0, 1).all()
    paid = rows.dropna(subset="was_late")
    ranks, late = paid.late_probability.rank(), paid.was_late == 1
    pairs = late.sum() * (~late).sum()
    assert (ranks[late].sum() - late.sum() * (late.sum() + 1) / 2) / pairs >= 0.7
    assert ((paid.late_probability - paid.was_late) ** 2).mean() <= 0.9 * paid.was_late.var(ddof=0)

    unpaid = t.invoices.withColumn(
        "payment_received_date", F.when(F.col("invoice_date") < F.lit(CUTOFF), F.col("payment_received_date"))
    )
    again = late_payment_risk(unpaid, t.brokers, CUTOFF).toPandas()
    assert dict(zip(again.invoice_id, again.late_probability)) == dict(zip(rows.invoice_id, rows.late_probability))


def test_every_minute_is_listed_across_days(spark):
    start = datetime.datetime(2026, 1, 5, 23, 58, 59, 999999)
    docs = spark.createDataFrame(  # made-up arrivals
        [("{}", start), ("oops", start), ('{"invoice_id": "INV-T"}', start + datetime.timedelta(minutes=3))], INVOICE_LANDING
    )
    rows = minute_growth(minute_counts(docs)).orderBy("minute_start").collect()
    assert [(r.minute_start.minute, r.arrived, r.rejected, r.total_json_records) for r in rows] == [
        (58, 2, 2, 2), (59, 0, 0, 2), (0, 0, 0, 2), (1, 1, 0, 3)
    ]
    assert minute_growth(minute_counts(docs.limit(0))).count() == 0


def test_the_latest_response_replaces_its_lane(spark):
    # Made-up cities, stored paths and routing responses.
    cities = spark.createDataFrame([("Aton", "TX", 30.0, -100.0), ("Beton", "TX", 31.0, -100.0), ("Beton", "OK", 31.0, -100.0)], CITY_GEOCODES)
    stored = spark.createDataFrame(
        [("old", "Aton, TX", "Beton, OK", [[1.0, 2.0]], 5.0), ("alternative", "Aton, TX", "Beton, OK", None, None),
         ("other", "Beton, OK", "Aton, TX", [], None)],
        ROUTE_POLYLINES,
    )

    def answer(number, minute, points):
        text = json.dumps({"features": [{"geometry": {"coordinates": points}, "properties": {"segments": [{"distance": 1000.0 * number}]}}]})
        return number, -100.1, 30.1, -100.0, 30.9, NOW + datetime.timedelta(minutes=minute), text

    responses = spark.createDataFrame(
        [answer(1, 2, [[3.0, 4.0]]), answer(2, 2, [[5.0, 6.0]]), answer(3, 1, [[7.0, 8.0]]), answer(4, 9, []),
         (5, -100.0, 30.0, -100.0, 31.0, NOW + datetime.timedelta(minutes=9), "no route")],
        ROUTE_RESPONSES,
    )
    fresh = refreshed_polylines(stored, responses, cities)
    expected = {
        "other": ("Beton, OK", "Aton, TX", [], None),
        "Aton, TX -> Beton, OK": ("Aton, TX", "Beton, OK", [[5.0, 6.0]], 2.0),
    }
    assert {r[0]: tuple(r)[1:] for r in fresh.collect()} == expected
    as_text = stored.withColumn("coordinates", F.to_json("coordinates"))
    for again in (refreshed_polylines(as_text, responses, cities), refreshed_polylines(fresh, responses, cities)):
        assert {r[0]: tuple(r)[1:] for r in again.collect()} == expected

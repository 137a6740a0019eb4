"""Cash forecast, payment records without hindsight, double billing and weather on the road."""

import datetime
import os

from pyspark.sql import functions as F

from haulmark.operators.cash_forecast import cash_forecast
from haulmark.operators.double_billing import double_billed_hauls
from haulmark.operators.payment_history import payment_record_at_funding
from haulmark.operators.route_weather import route_weather_risk
from haulmark.sources.tables import Tables
from tests.conftest import data_dir

CUTOFF = datetime.date(2025, 10, 1)


def _day(day):
    return datetime.date(2025, 3, day)


def test_forecast_is_near_the_money_that_came_in_and_ignores_what_came_later(spark):
    invoices = Tables(spark, os.path.join(data_dir(), "sf0.01")).invoices
    rows = cash_forecast(invoices, CUTOFF).toPandas().astype({"actual_amount": float})
    assert not rows.duplicated(["broker_id", "week_start"]).any()
    assert (rows.groupby("broker_id", dropna=False).size() == 13).all()

    received = rows.actual_amount.sum()
    weekly = rows.groupby("week_start")[["expected_amount", "actual_amount"]].sum()
    assert (weekly.expected_amount - weekly.actual_amount).abs().sum() <= 0.15 * received

    owed = invoices.where((F.col("invoice_date") < F.lit(CUTOFF)) & ~F.coalesce(F.col("payment_received_date") < F.lit(CUTOFF), F.lit(False)))
    owed = owed.dropDuplicates(["invoice_id"]).groupBy("broker_id").agg(F.sum("invoice_amount").cast("double").alias("owed")).toPandas()
    brokers = rows.groupby("broker_id", dropna=False)[["expected_amount", "actual_amount"]].sum().reset_index().merge(owed, on="broker_id")
    spread = brokers.owed / brokers.owed.sum() * received
    missed = (brokers.expected_amount - brokers.actual_amount).abs().sum()
    assert missed <= 0.65 * (spread - brokers.actual_amount).abs().sum()

    unpaid = invoices.where(F.col("invoice_date") < F.lit(CUTOFF)).withColumn(
        "payment_received_date", F.when(F.col("payment_received_date") < F.lit(CUTOFF), F.col("payment_received_date"))
    )
    again = cash_forecast(unpaid, CUTOFF).toPandas().merge(rows, on=["broker_id", "week_start"])
    assert len(again) == len(rows) and (again.actual_amount_x == 0).all()
    assert ((again.expected_amount_x - again.expected_amount_y).abs() < 1e-6).all()
    assert cash_forecast(invoices.limit(0), CUTOFF).count() == 0


def test_records_leave_out_purchases_and_payments_of_the_same_day(spark):
    # Made-up invoices: number, broker, amount, dated, bought, paid.
    rows = [("A", 1, 100, _day(1), _day(2), _day(5)), ("A", 1, 100, _day(1), _day(2), _day(5)), ("B", 1, 50, _day(2), _day(2), None),
            ("C", 1, 10, _day(5), None, None), ("D", 1, 10, _day(6), None, None), ("E", None, 10, _day(6), None, _day(7)),
            ("F", 1, 30, _day(5), _day(9), _day(3)), ("G", 1, 1, _day(10), None, None)]
    invoices = spark.createDataFrame(
        rows, "invoice_id string, broker_id long, invoice_amount int, invoice_date date, factored_date date, payment_received_date date"
    ).withColumn("invoice_amount", F.col("invoice_amount").cast("decimal(18,2)"))
    found = {r.invoice_id: tuple(r)[3:] for r in payment_record_at_funding(invoices).collect()}
    none = (0, 0, None, 0, 0)
    assert found["A"] == found["B"] == found["E"] == none
    assert found["C"] == (2, 150, None, 0, 150)
    assert found["D"] == (3, 160, 4.0, 0, 60)
    assert found["F"] == (4, 170, 4.0, 0, 70)
    assert found["G"] == (5, 200, 1.0, 0, 70)


def test_hauls_billed_by_several_carriers(spark):
    # Made-up invoices: number, carrier, day of March, origin, amount, miles.
    rows = [("A", 1, 1, "Waco, TX", 5, 90), ("A", 1, 1, "Waco, TX", 5, 90), ("B", 1, 2, "WACO,TX", 5, 90), ("C", 2, 4, "Waco, TX", 5, 90),
            ("D", 3, 5, "Waco, TX", 5, 90), ("E", 3, 20, "Waco, TX", 5, 90), ("F", 4, 4, "Waco, TX", -5, 90), ("G", 5, 4, "Waco, TX", 5, None),
            ("H", 6, 4, "Hico, TX", 5, 90), ("I", 6, 21, "Hico, TX", 5, 90)]
    # One haul billed on one day by two carriers, a thousand times each.
    rows += [(f"X{i:04}", 7 + i % 2, 9, "Hot, TX", 5, 1) for i in range(2000)]
    invoices = spark.createDataFrame(
        [(n, 1, c, _day(d), amount, o, "El Paso, TX", miles, "Reefer") for n, c, d, o, amount, miles in rows],
        "invoice_id string, broker_id long, carrier_id long, invoice_date date, invoice_amount int, origin_city string, "
        "destination_city string, miles int, equipment_type string",
    )
    found = {r.invoice_id: tuple(r)[5:] for r in double_billed_hauls(invoices).collect()}
    hot = {n: found.pop(n) for n in list(found) if n.startswith("X")}
    assert found == {"A": (1, 1, "C"), "B": (2, 2, "C"), "C": (3, 2, "A"), "D": (2, 2, "B")}
    assert len(hot) == 2000 and hot["X0000"] == (1000, 1, "X0001") and hot["X0001"] == (1000, 1, "X0000")


def test_worst_weather_on_the_road(spark):
    # Made-up roads and weather; one degree of latitude is about 111 km.
    at = datetime.datetime(2025, 3, 1, 23, 30)
    loads = spark.createDataFrame(
        [("near", "A", "TX", "B", at), ("empty", "A", "TX", "C", at), ("none", "A", "TX", "D", at), ("calm", "A", "TX", "B", at.replace(day=9))],
        "load_id string, origin_city string, origin_state_code string, destination_city string, pickup_date timestamp",
    )
    polylines = spark.createDataFrame(
        [("r1", "A, TX", "B, TX", [[-97.0, 30.0], [-97.0, 31.0]], 111.0), ("r2", "A, TX", "C, TX", [], 0.0)],
        "route_key string, origin_city string, dest_city string, coordinates array<array<double>>, distance_km double",
    )
    geocodes = spark.createDataFrame(
        [("Waco", "TX", 31.4, -97.0), ("Waco", "TX", 31.4, -97.0), ("Hico", "TX", 30.0, -97.1), ("Far", "TX", 32.0, -97.0), ("Else", "OK", 30.0, -97.0)],
        "city_name string, state_code string, latitude double, longitude double",
    )
    weather = spark.createDataFrame(
        [("WACO ", _day(1), "HIGH"), ("waco", _day(1), "LOW"), ("Hico", _day(1), "HIGH"), ("Far", _day(1), "SEVERE"), ("Else", _day(1), "SEVERE"),
         ("Hico", _day(1), None), ("Hico", _day(2), "SEVERE"), ("Waco", _day(9), None)],
        "city_name string, date_valid_std date, weather_risk_level string",
    )
    found = {r.load_id: tuple(r)[1:] for r in route_weather_risk(loads, polylines, geocodes, weather).collect()}
    assert found == {"near": (2, "HIGH", "Hico"), "calm": (0, None, None)}

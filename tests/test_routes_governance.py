"""Routing responses, role masking and classification tags."""

import json

from pyspark.sql import functions as F

from haulmark.operators.governance import carriers_for_role, role_view, tag_references
from haulmark.operators.routes import route_geojson
from haulmark.sources.tables import CARRIER_PROFILES, PII_TAG

# Made-up routing responses for the test.
OK = {"type": "FeatureCollection", "features": [{"type": "Feature", "properties": {
    "segments": [{"distance": 12345.0, "duration": 1.0}]},
    "geometry": {"type": "LineString", "coordinates": [[-97.0, 32.0], [-96.5, 32.5]]}}]}


def test_route_geojson_cases(spark):
    rows = [
        (1, json.dumps(OK)),
        (2, json.dumps({"error": {"code": 2010, "message": "no route"}})),
        (3, None),
        (4, json.dumps(OK)[:60]),
        (5, json.dumps({"type": "FeatureCollection", "features": [{"geometry": {
            "coordinates": [[1.0, 2.0]]}, "properties": {}}]})),
    ]
    df = spark.createDataFrame(rows, "request_id long, response string")
    got = {r.request_id: r for r in route_geojson(df).collect()}
    assert got[1].ok and got[1].point_count == 2 and got[1].distance_km == 12.3
    assert got[1].coordinates == [[-97.0, 32.0], [-96.5, 32.5]]
    for rid in (2, 3, 4, 5):
        assert not got[rid].ok and got[rid].distance_km is None and got[rid].coordinates is None


def _carriers(spark):
    # made-up personal data for the test
    rows = [
        (1, "MC-1", "A", "Reefer", 3, "TX", "Dallas", -97.0, 32.0, None, "ACTIVE", "123-45-6789",
         "000111222333"),
        (2, "MC-2", "B", "Tanker", 3, "TX", "Austin", -97.0, 30.0, None, "ACTIVE", " 12 ", "12"),
        (3, "MC-3", "C", "Tanker", 3, "TX", "Austin", -97.0, 30.0, None, "ACTIVE", None, None),
    ]
    return spark.createDataFrame(rows, CARRIER_PROFILES)


def test_masks_reveal_at_most_last_four(spark):
    got = {r.carrier_id: r for r in carriers_for_role(_carriers(spark), "ANALYST").collect()}
    assert got[1].driver_ssn == "***-**-6789" and got[1].bank_account_number == "******2333"
    assert got[2].driver_ssn == "***-**- 12 " and got[2].bank_account_number == "******12"
    assert got[3].driver_ssn is None and got[3].bank_account_number is None


def test_privileged_role_sees_raw_values(spark):
    got = {r.carrier_id: r for r in carriers_for_role(_carriers(spark), "accountadmin").collect()}
    assert got[1].driver_ssn == "123-45-6789"


def test_tags_survive_masking_and_are_listed(spark):
    masked = role_view(_carriers(spark), "ANALYST")
    assert masked.schema["driver_ssn"].metadata[PII_TAG] == "SSN"
    tags = {(r.column_name, r.tag_value) for r in tag_references(spark, masked, "carrier_profiles").collect()}
    assert tags == {("driver_ssn", "SSN"), ("bank_account_number", "BANK_ACCOUNT")}
    assert masked.select(F.col("driver_ssn")).schema[0].metadata[PII_TAG] == "SSN"


def test_weather_feed_from_csv_gives_the_same_latest_rows(spark, scratch):
    import os

    from haulmark.operators.weather import latest_weather
    from haulmark.sources.tables import read_source, read_table
    from tests.conftest import data_dir

    src = read_table(spark, os.path.join(data_dir(), "sf0.001"), "texas_weather")
    src.write.mode("overwrite").option("header", "true").csv(f"{scratch}/weather_csv")
    feed = read_source(spark, f"{scratch}/weather_csv", "texas_weather", fmt="csv")
    assert feed.schema == src.schema
    assert sorted(latest_weather(feed).collect()) == sorted(latest_weather(src).collect())

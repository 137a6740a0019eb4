"""Declared schemas of the raw tables and their readers.

Tables are read with these schemas rather than inferred ones, so a file that
drifts from the declared layout fails loudly instead of silently changing types.
Carrier PII columns carry a ``PII_TYPE`` classification tag in their column
metadata; it survives projections and Parquet round trips.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

PII_TAG = "PII_TYPE"
# Allowed values of the PII_TYPE classification tag.
PII_TAG_VALUES = ("SSN", "BANK_ACCOUNT", "DRIVER_NAME")


def _f(name: str, dtype: T.DataType, metadata: dict | None = None) -> T.StructField:
    return T.StructField(name, dtype, True, metadata or {})


BROKER_PROFILES = T.StructType([
    _f("broker_id", T.LongType()),
    _f("mc_number", T.StringType()),
    _f("broker_name", T.StringType()),
    _f("credit_score", T.IntegerType()),
    _f("factoring_rate_pct", T.IntegerType()),
    _f("factoring_type", T.StringType()),
    _f("hq_state", T.StringType()),
    _f("relationship_start", T.DateType()),
    _f("total_factored_volume", T.LongType()),
    _f("double_broker_flag", T.BooleanType()),
    _f("dispute_count", T.IntegerType()),
    _f("status", T.StringType()),
])

CARRIER_PROFILES = T.StructType([
    _f("carrier_id", T.LongType()),
    _f("mc_number", T.StringType()),
    _f("carrier_name", T.StringType()),
    _f("equipment_type", T.StringType()),
    _f("fleet_size", T.IntegerType()),
    _f("home_state", T.StringType()),
    _f("home_city", T.StringType()),
    _f("home_longitude", T.DoubleType()),
    _f("home_latitude", T.DoubleType()),
    _f("onboarded_date", T.DateType()),
    _f("status", T.StringType()),
    _f("driver_ssn", T.StringType(), {PII_TAG: "SSN"}),
    _f("bank_account_number", T.StringType(), {PII_TAG: "BANK_ACCOUNT"}),
])

INVOICE_TRANSACTIONS = T.StructType([
    _f("invoice_id", T.StringType()),
    _f("broker_id", T.LongType()),
    _f("carrier_id", T.LongType()),
    _f("invoice_amount", T.DecimalType(18, 2)),
    _f("factoring_fee_pct", T.IntegerType()),
    _f("invoice_date", T.DateType()),
    _f("factored_date", T.DateType()),
    _f("payment_received_date", T.DateType()),
    _f("origin_city", T.StringType()),
    _f("destination_city", T.StringType()),
    _f("miles", T.IntegerType()),
    _f("status", T.StringType()),
    _f("equipment_type", T.StringType()),
    _f("funding_method", T.StringType()),
])

INVOICE_LANDING = T.StructType([
    _f("raw_data", T.StringType()),
    _f("ingested_at", T.TimestampType()),
])

LOAD_POSTINGS = T.StructType([
    _f("load_id", T.StringType()),
    _f("broker_id", T.LongType()),
    _f("origin_city", T.StringType()),
    _f("origin_state", T.StringType()),
    _f("origin_longitude", T.DoubleType()),
    _f("origin_latitude", T.DoubleType()),
    _f("destination_city", T.StringType()),
    _f("destination_state", T.StringType()),
    _f("miles", T.IntegerType()),
    _f("rate_per_mile", T.DoubleType()),
    _f("total_rate", T.DoubleType()),
    _f("equipment_required", T.StringType()),
    _f("weight_lbs", T.IntegerType()),
    _f("pickup_date", T.TimestampType()),
    _f("delivery_date", T.TimestampType()),
    _f("status", T.StringType()),
    _f("posted_at", T.TimestampType()),
    _f("origin_state_code", T.StringType()),
])

TEXAS_WEATHER = T.StructType([
    _f("city_name", T.StringType()),
    _f("postal_code", T.StringType()),
    _f("date_valid_std", T.DateType()),
    _f("avg_temp_f", T.DoubleType()),
    _f("max_wind_mph", T.DoubleType()),
    _f("precipitation_in", T.DoubleType()),
    _f("snowfall_in", T.DoubleType()),
    _f("cloud_cover_pct", T.IntegerType()),
    _f("weather_risk_level", T.StringType()),
])

CITY_GEOCODES = T.StructType([
    _f("city_name", T.StringType()),
    _f("state_code", T.StringType()),
    _f("latitude", T.DoubleType()),
    _f("longitude", T.DoubleType()),
])

ROUTE_POLYLINES = T.StructType([
    _f("route_key", T.StringType()),
    _f("origin_city", T.StringType()),
    _f("dest_city", T.StringType()),
    _f("coordinates", T.ArrayType(T.ArrayType(T.DoubleType()))),
    _f("distance_km", T.DoubleType()),
])

ROUTE_RESPONSES = T.StructType([
    _f("request_id", T.LongType()),
    _f("origin_longitude", T.DoubleType()),
    _f("origin_latitude", T.DoubleType()),
    _f("dest_longitude", T.DoubleType()),
    _f("dest_latitude", T.DoubleType()),
    _f("requested_at", T.TimestampType()),
    _f("response", T.StringType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "broker_profiles": BROKER_PROFILES,
    "carrier_profiles": CARRIER_PROFILES,
    "invoice_transactions": INVOICE_TRANSACTIONS,
    "invoice_transactions_json": INVOICE_LANDING,
    "load_postings": LOAD_POSTINGS,
    "texas_weather": TEXAS_WEATHER,
    "city_geocodes": CITY_GEOCODES,
    "route_polylines": ROUTE_POLYLINES,
    "route_responses": ROUTE_RESPONSES,
}

# The five batch tables copied by a sandbox snapshot.
SNAPSHOT_TABLES = (
    "broker_profiles",
    "carrier_profiles",
    "invoice_transactions",
    "load_postings",
    "texas_weather",
)


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root`` (one Parquet dataset per table)."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read raw table ``name`` from ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def stored_columns(spark: SparkSession, root: str, name: str) -> list[str]:
    """Columns that the files of table ``name`` really have.

    A read under the declared schema fills a missing column with NULLs, so
    checks on a table's columns look at the files.
    """
    return spark.read.parquet(table_path(root, name)).columns


def read_source(spark: SparkSession, path: str, name: str, fmt: str = "parquet",
                options: dict[str, str] | None = None) -> DataFrame:
    """Read table ``name`` from any file source under its declared schema.

    For feeds delivered as CSV or JSON lines (for example an external weather
    feed); the schema is applied on read, never inferred.
    """
    opts = {"header": "true"} if fmt == "csv" else {}
    opts.update(options or {})
    return spark.read.schema(SCHEMAS[name]).format(fmt).options(**opts).load(path)


@dataclass
class Tables:
    """Lazily read raw tables of one folder; each property is a fresh scan plan."""

    spark: SparkSession
    root: str

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @cached_property
    def brokers(self) -> DataFrame:
        return self.table("broker_profiles")

    @cached_property
    def carriers(self) -> DataFrame:
        return self.table("carrier_profiles")

    @cached_property
    def invoices(self) -> DataFrame:
        return self.table("invoice_transactions")

    @cached_property
    def landing(self) -> DataFrame:
        return self.table("invoice_transactions_json")

    @cached_property
    def loads(self) -> DataFrame:
        return self.table("load_postings")

    @cached_property
    def weather(self) -> DataFrame:
        return self.table("texas_weather")

    @cached_property
    def geocodes(self) -> DataFrame:
        return self.table("city_geocodes")

    @cached_property
    def polylines(self) -> DataFrame:
        return self.table("route_polylines")

    @cached_property
    def route_responses(self) -> DataFrame:
        return self.table("route_responses")

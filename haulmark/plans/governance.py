"""Governance jobs: carrier profiles per role and their PII classification tags."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from haulmark.operators import governance
from haulmark.sources.tables import Tables, stored_columns


def carriers_masked(spark: SparkSession, root: str, role: str = "ANALYST") -> DataFrame:
    """Carriers as a non-privileged role."""
    return governance.carriers_for_role(Tables(spark, root).carriers, role)


def carriers_privileged(spark: SparkSession, root: str, role: str = "ACCOUNTADMIN") -> DataFrame:
    """A privileged role sees them."""
    return governance.carriers_for_role(Tables(spark, root).carriers, role)


def pii_tags(spark: SparkSession, root: str) -> DataFrame:
    """PII classification tags of the carrier columns that the stored table has."""
    carriers = Tables(spark, root).carriers
    stored = stored_columns(spark, root, "carrier_profiles")
    return governance.tag_references(spark, carriers, "carrier_profiles", stored)


def masked_peek(spark: SparkSession, root: str) -> DataFrame:
    """The first five carriers with masked personal data."""
    return governance.masked_peek(Tables(spark, root).carriers)


CARRIERS_MASKED_SQL = """
SELECT carrier_id, carrier_name, equipment_type, home_city, status,
       '***-**-' || right(driver_ssn, 4) AS driver_ssn,
       '******' || right(bank_account_number, 4) AS bank_account_number
FROM carrier_profiles
"""

CARRIERS_PRIVILEGED_SQL = """
SELECT carrier_id, carrier_name, equipment_type, home_city, status, driver_ssn,
       bank_account_number
FROM carrier_profiles
"""

MASKED_PEEK_SQL = """
SELECT row_number() OVER (ORDER BY carrier_id)::INTEGER AS rank, carrier_id, carrier_name,
       '***-**-' || right(driver_ssn, 4) AS driver_ssn,
       '******' || right(bank_account_number, 4) AS bank_account_number
FROM carrier_profiles ORDER BY carrier_id LIMIT 5
"""

"""Role-based masking of carrier personal data and its classification tags.

Columns are classified through their schema metadata (``PII_TYPE``); a
masking rule is bound to each tag value. The role is decided when the view
is built, like a session's current role.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from haulmark.operators.ranking import top_k
from haulmark.sources.tables import PII_TAG

PRIVILEGED_ROLES = frozenset({"ACCOUNTADMIN"})


def mask_ssn(c: Column) -> Column:
    """``***-**-`` + last 4 characters as stored; NULL stays NULL."""
    return F.concat(F.lit("***-**-"), F.right(c, F.lit(4)))


def mask_bank_account(c: Column) -> Column:
    """``******`` + last 4 characters as stored; NULL stays NULL."""
    return F.concat(F.lit("******"), F.right(c, F.lit(4)))


def _hidden(value: Column) -> Column:
    """Nothing of the value: for tags without a masking rule of their own."""
    return F.when(F.lit(False), value)


# Masking rule per PII_TYPE tag value.
MASKS: dict[str, Callable[[Column], Column]] = {
    "SSN": mask_ssn,
    "BANK_ACCOUNT": mask_bank_account,
}


def role_view(df: DataFrame, role: str, privileged: Iterable[str] = PRIVILEGED_ROLES) -> DataFrame:
    """``df`` as ``role`` sees it: tagged columns masked unless the role is privileged.

    Masked columns keep their metadata (the tag) on the output.
    """
    if role.upper() in {r.upper() for r in privileged}:
        return df
    cols = []
    for field in df.schema.fields:
        tag = field.metadata.get(PII_TAG)
        if not tag:
            cols.append(F.col(field.name))
            continue
        mask = MASKS.get(tag, _hidden)
        cols.append(mask(F.col(field.name)).alias(field.name, metadata=field.metadata))
    return df.select(*cols)


CARRIER_VIEW_COLUMNS = (
    "carrier_id", "carrier_name", "equipment_type", "home_city", "status", "driver_ssn",
    "bank_account_number",
)


def carriers_for_role(carriers: DataFrame, role: str,
                      privileged: Iterable[str] = PRIVILEGED_ROLES) -> DataFrame:
    return role_view(carriers, role, privileged).select(*CARRIER_VIEW_COLUMNS)


def masked_peek(carriers: DataFrame, role: str = "ANALYST", k: int = 5) -> DataFrame:
    view = role_view(carriers, role)
    return top_k(view, [F.col("carrier_id").asc()], k).select(
        "rank", "carrier_id", "carrier_name", "driver_ssn", "bank_account_number"
    )


TAG_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("tag_name", T.StringType()),
    T.StructField("tag_value", T.StringType()),
])


def tag_references(spark: SparkSession, df: DataFrame, table_name: str,
                   stored: Iterable[str] | None = None) -> DataFrame:
    """Classification tags attached to ``df``'s columns (read from its schema).

    ``stored`` names the columns that the table's files have; tags of others
    are left out.
    """
    there = set(df.columns if stored is None else stored)
    rows = [
        (table_name, f.name, PII_TAG, f.metadata[PII_TAG])
        for f in df.schema.fields
        if PII_TAG in f.metadata and f.name in there
    ]
    return spark.createDataFrame(rows, TAG_SCHEMA)

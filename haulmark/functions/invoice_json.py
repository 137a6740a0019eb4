"""Typed extraction and validation of landed invoice JSON documents.

Each document is parsed once into a VARIANT; every field's JSON type is read
with ``schema_of_variant`` so a number written as text (``"8,689.0"``) or an
id written as text (``"B-17"``) is rejected rather than coerced. All of this
is built-in expressions, so batch and streaming plans share it unchanged.

All members are extracted at once as a struct of VARIANTs, so each field's
type and value are read from a cheap struct-field access and the generated
code stays small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Landing document fields by JSON type.
ID_FIELD = "invoice_id"
NUMBER_FIELDS = ("broker_id", "carrier_id", "invoice_amount", "factoring_fee_pct", "miles")
DATE_FIELDS = ("invoice_date", "factored_date", "payment_received_date")
TEXT_FIELDS = ("origin_city", "destination_city", "status", "equipment_type", "funding_method")

# Output order of a flattened invoice row.
FLAT_COLUMNS = (
    "invoice_id", "broker_id", "carrier_id", "invoice_amount", "factoring_fee_pct", "invoice_date",
    "factored_date", "payment_received_date", "origin_city", "destination_city", "miles", "status",
    "equipment_type", "funding_method",
)

_NUMBER_TYPES = ("BIGINT", "DECIMAL", "DOUBLE", "FLOAT", "INT", "SMALLINT", "TINYINT")
_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def parse_document(raw: Column) -> Column:
    """VARIANT of a JSON object text; NULL when the text is not one JSON object.

    The parser stops after the first complete value. So the text is parsed as
    the element of a list, which must end up with that one element. Text that
    closes the list itself would still pass; where a text has a closing
    bracket, it must also parse as the member of an object.
    """
    listed = F.try_parse_json(F.concat(F.lit("["), raw, F.lit("]")))
    member = F.try_parse_json(F.concat(F.lit('{"x":'), raw, F.lit("}")))
    doc = F.try_variant_get(listed, "$[0]", "variant")
    alone = F.try_variant_get(listed, "$[1]", "variant").isNull() & (
        ~F.contains(raw, F.lit("]")) | member.isNotNull()
    )
    return F.when(F.schema_of_variant(doc).startswith("OBJECT") & alone, doc)


def _m(name: str) -> str:
    return f"_m_{name}"


def _t(name: str) -> str:
    return f"_t_{name}"


def _v(name: str) -> str:
    return f"_v_{name}"


def _typed(name: str) -> Column:
    """Typed value of the extracted member of ``name`` (NULL when absent)."""
    m = F.col(_m(name))
    if name in NUMBER_FIELDS:
        # decimal(38,0) rounds half away from zero
        whole = F.try_variant_get(m, "$", "decimal(38,0)")
        return whole if name == "invoice_amount" else whole.try_cast("bigint")
    s = F.try_variant_get(m, "$", "string")
    if name in DATE_FIELDS:
        return F.when(s.rlike(_DATE_PATTERN), F.try_to_date(s, "yyyy-MM-dd"))
    return s


def _field_ok(name: str) -> Column:
    """True when ``name`` is absent, JSON null, or of its declared type and value."""
    t = F.col(_t(name))
    absent = t.isNull() | (t == F.lit("VOID"))
    if name in NUMBER_FIELDS:
        is_number = None
        for prefix in _NUMBER_TYPES:
            c = t.startswith(prefix)
            is_number = c if is_number is None else is_number | c
        good = is_number & F.col(_v(name)).isNotNull()
    elif name in DATE_FIELDS:
        good = (t == F.lit("STRING")) & F.col(_v(name)).isNotNull()
    else:
        good = t == F.lit("STRING")
    return absent | good


def with_validation(df: DataFrame, raw: str = "raw_data") -> DataFrame:
    """Add ``_doc``, typed ``_v_<field>`` columns and ``reason`` (NULL = valid).

    reason: MALFORMED (not one JSON object), MISSING_ID (invoice_id absent or
    not a string), BAD_VALUE (a field of the wrong JSON type or value).
    """
    members = "struct<" + ", ".join(f"{n}: variant" for n in FLAT_COLUMNS) + ">"
    staged = df.withColumn("_doc", parse_document(F.col(raw)))
    # one extraction of all members as a struct of VARIANTs
    staged = staged.withColumn("_members", F.try_variant_get(F.col("_doc"), "$", members))
    staged = staged.select(
        "*", *[F.col("_members").getField(n).alias(_m(n)) for n in FLAT_COLUMNS]
    )
    staged = staged.select(
        "*",
        *[F.schema_of_variant(F.col(_m(n))).alias(_t(n)) for n in FLAT_COLUMNS],
        *[_typed(n).alias(_v(n)) for n in FLAT_COLUMNS],
    )
    all_ok = None
    for n in (*NUMBER_FIELDS, *DATE_FIELDS, *TEXT_FIELDS):
        c = _field_ok(n)
        all_ok = c if all_ok is None else all_ok & c
    id_t = F.col(_t(ID_FIELD))
    reason = (
        F.when(F.col("_doc").isNull(), F.lit("MALFORMED"))
        .when(id_t.isNull() | (id_t != F.lit("STRING")), F.lit("MISSING_ID"))
        .when(~all_ok, F.lit("BAD_VALUE"))
    )
    return staged.withColumn("reason", reason).drop(
        "_members", *[_m(n) for n in FLAT_COLUMNS], *[_t(n) for n in FLAT_COLUMNS]
    )


def flat_columns() -> list[Column]:
    """Typed invoice columns from a frame produced by :func:`with_validation`."""
    return [F.col(_v(n)).alias(n) for n in FLAT_COLUMNS]

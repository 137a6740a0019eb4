"""Data-quality expectations as a DataFrame: one row per check.

Each source is aggregated exactly once into its (check, actual) rows; the
report is the union of those few rows, and each rule is evaluated over
that small result (one row per check, a fixed number). Schema checks
(column counts, column presence) read table metadata only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

PII_COLUMNS = ("driver_ssn", "bank_account_number")
RAW_TABLES = ("broker_profiles", "carrier_profiles", "invoice_transactions", "load_postings")

# check name -> (rule text, test of the actual value; ``ref`` is rows_broker_profiles)
RULES: dict[str, tuple[str, object]] = {
    **{f"rows_{t}": ("> 0", lambda a, ref: a > 0) for t in RAW_TABLES},
    "golden_rows": ("= rows_broker_profiles", lambda a, ref: a == ref),
    "golden_null_broker_id": ("= 0", lambda a, ref: a == 0),
    "golden_columns": (">= 25", lambda a, ref: a >= 25),
    "recommendation_rows": ("> 0", lambda a, ref: a > 0),
    "recommendation_null_keys": ("= 0", lambda a, ref: a == 0),
    "scores_outside_unit": ("= 0", lambda a, ref: a == 0),
    "pii_columns_present": ("= 2", lambda a, ref: a == len(PII_COLUMNS)),
}


def _long(df: DataFrame, **aggs: Column) -> DataFrame:
    """One aggregation of ``df``, returned as (check_name, actual) rows."""
    wide = df.agg(*[c.cast("long").alias(n) for n, c in aggs.items()])
    pairs = F.explode(F.array(*[
        F.struct(F.lit(n).alias("check_name"), F.col(n).alias("actual")) for n in aggs
    ]))
    return wide.select(pairs.alias("p")).select("p.*")


def quality_report(
    spark: SparkSession,
    tables: dict[str, DataFrame],
    golden: DataFrame,
    recs: DataFrame,
    carrier_columns: list[str] | None = None,
) -> DataFrame:
    """Row counts, key and range checks over raw tables, golden record and recommendations.

    ``carrier_columns`` are those that the carrier files have, by default those
    of the given table.
    """
    rows = F.count(F.lit(1))
    s = F.col("recommendation_score")
    parts = [_long(tables[t], **{f"rows_{t}": rows}) for t in RAW_TABLES]
    parts.append(_long(golden, golden_rows=rows,
                       golden_null_broker_id=F.count_if(F.col("broker_id").isNull())))
    parts.append(_long(
        recs,
        recommendation_rows=rows,
        recommendation_null_keys=F.count_if(F.col("driver_id").isNull() | F.col("load_id").isNull()),
        scores_outside_unit=F.count_if(s.isNull() | (s < 0) | (s > 1)),
    ))
    present = sum(1 for c in PII_COLUMNS if c in (carrier_columns or tables["carrier_profiles"].columns))
    meta = spark.createDataFrame(
        [("golden_columns", len(golden.columns)), ("pii_columns_present", present)],
        "check_name string, actual long",
    )
    report = meta
    for p in parts:
        report = report.unionByName(p)
    # the report has one row per check (a fixed, small number of rows)
    everything = Window.partitionBy()
    ref = F.max(F.when(F.col("check_name") == "rows_broker_profiles", F.col("actual"))).over(everything)
    expected = None
    passed = None
    for name, (rule, holds) in RULES.items():
        is_it = F.col("check_name") == name
        expected = F.when(is_it, F.lit(rule)) if expected is None else expected.when(is_it, F.lit(rule))
        ok = holds(F.col("actual"), ref)
        passed = F.when(is_it, ok) if passed is None else passed.when(is_it, ok)
    return report.select(
        "check_name",
        F.coalesce(F.col("actual"), F.lit(0)).cast("long").alias("actual"),
        expected.alias("expected"),
        F.coalesce(passed, F.lit(False)).alias("passed"),
    )

"""Invoice JSON landing table: flatten, quarantine, export, merge and monitor.

The same functions serve batch reads and streaming micro-batches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulmark.functions.invoice_json import FLAT_COLUMNS, flat_columns, with_validation
from haulmark.operators.ranking import top_k
from haulmark.session import run_folder
from haulmark.sources.snapshot import write_table
from haulmark.sources.tables import INVOICE_TRANSACTIONS


def rows_where(df: DataFrame, cond: Column, cols: list[Column]) -> DataFrame:
    """Rows of ``df`` where ``cond`` holds, projected to ``cols``.

    ``cond`` shares costly sub-expressions (JSON extraction) with ``cols``. A
    Filter would be pushed below the projection and evaluate them again; a
    generator over a 0-or-1 element array keeps one projection per row, where
    common sub-expressions are computed once.
    """
    packed = F.when(cond, F.array(F.struct(*cols)))
    return df.select(F.explode(packed).alias("_r")).select("_r.*")


def classify(landing: DataFrame) -> DataFrame:
    """Landing rows with typed field columns and ``reason`` (NULL = valid)."""
    return with_validation(landing)


def flatten_valid(classified: DataFrame, keep: tuple[str, ...] = ("ingested_at",)) -> DataFrame:
    """Typed invoice rows of the valid landing rows (whole numbers, dates, texts)."""
    return rows_where(classified, F.col("reason").isNull(), [*flat_columns(), *map(F.col, keep)])


def invoice_json_flatten(landing: DataFrame) -> DataFrame:
    """One typed row per valid landing row, re-deliveries included."""
    return flatten_valid(classify(landing))


def invoice_json_rejects(landing: DataFrame) -> DataFrame:
    """Quarantined landing rows with the reason they were refused."""
    return rows_where(
        classify(landing),
        F.col("reason").isNotNull(),
        [F.col("raw_data"), F.col("ingested_at"), F.col("reason")],
    )


def invoice_json_export(invoices: DataFrame) -> DataFrame:
    """Invoice rows as landing-format JSON; NULL columns are left out."""
    doc = F.to_json(F.struct(*[F.col(c) for c in FLAT_COLUMNS]), {"ignoreNullFields": "true"})
    return invoices.select("invoice_id", doc.alias("raw_data"))


def to_invoice_schema(flat: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Flattened rows in the invoice table's column types, and the columns of ``keep``.

    A document may hold a number that its column cannot, such as 3,000,000,000
    miles. Such rows are left out, so that one of them never stops a merge or a
    stream; :func:`refused` lists them.
    """
    return flat.where(_fits()).select(*[
        F.col(f.name).try_cast(f.dataType).alias(f.name) for f in INVOICE_TRANSACTIONS.fields
    ], *keep)


def _fits() -> Column:
    fits = F.lit(True)
    for f in INVOICE_TRANSACTIONS.fields:
        fits &= F.col(f.name).isNull() | F.col(f.name).try_cast(f.dataType).isNotNull()
    return fits


def refused(classified: DataFrame) -> DataFrame:
    """Landing rows that the invoice table cannot take: invalid ones, and those with a number out of range."""
    typed = classified.select("raw_data", "ingested_at", "reason", *flat_columns())
    reason = F.coalesce("reason", F.when(~_fits(), F.lit("OUT_OF_RANGE")))
    return typed.select("raw_data", "ingested_at", reason.alias("reason")).where("reason is not null")


def landed_invoices(classified: DataFrame) -> DataFrame:
    """All other landing rows as invoices, each with its arrival and text."""
    keep = ("ingested_at", "raw_data")
    return to_invoice_schema(flatten_valid(classified, keep), keep)


def latest_versions(flat: DataFrame) -> DataFrame:
    """Per invoice_id, the version with the greatest (ingested_at, raw_data).

    A partial aggregate (``max_by``), so a much-revised invoice costs one
    buffer per task, not a sorted group.
    """
    version = F.struct(*[F.col(c) for c in FLAT_COLUMNS])
    order = F.struct(F.col("ingested_at"), F.col("raw_data"))
    return flat.groupBy("invoice_id").agg(F.max_by(version, order).alias("_v")).select("_v.*")


def invoice_upsert(invoices: DataFrame, landing: DataFrame) -> DataFrame:
    """Invoice table after merging the latest landed version of each invoice_id.

    Rows whose id has a landed version are replaced by it (inserted when new);
    all other rows stay, repeats included. Versions that the invoice table
    cannot hold don't count. The landed versions are written once to the
    shared folder, so the documents are parsed only once.
    """
    folder = run_folder(invoices.sparkSession, "landed_versions")
    latest = write_table(latest_versions(landed_invoices(classify(landing))), folder)
    kept = invoices.join(latest.select("invoice_id"), "invoice_id", "left_anti")
    return kept.select(*latest.columns).unionByName(latest)


def ingest_monitor(landing: DataFrame) -> DataFrame:
    return landing.agg(
        F.count(F.lit(1)).alias("total_json_records"),
        F.max("ingested_at").alias("latest_ingestion"),
    )


def latest_ingested(landing: DataFrame, k: int = 5) -> DataFrame:
    return top_k(landing, [F.col("ingested_at").desc(), F.col("raw_data").asc()], k).select(
        "rank", "raw_data", "ingested_at"
    )

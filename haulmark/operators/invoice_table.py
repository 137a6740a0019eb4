"""The stored invoice table, which every job that lands invoices merges into.

It holds the columns of the invoice table and, for landed invoices, the
arrival and text of the version that is stored. One invoice has one landed
version at most, so a report counts it once however often it was sent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulmark.sources.buckets import BucketStore, Change
from haulmark.sources.tables import INVOICE_TRANSACTIONS

NAME = "invoices"
VERSION = ("ingested_at", "raw_data")


def _version() -> Column:
    return F.struct(*VERSION)


def _unversioned(invoices: DataFrame) -> DataFrame:
    """Invoices that count as older than any landed version."""
    no_version = (F.lit(None).cast(kind).alias(name) for name, kind in zip(VERSION, ("timestamp", "string"), strict=True))
    return invoices.select(*INVOICE_TRANSACTIONS.names, *no_version)


def create_invoices(change: Change, invoices: DataFrame) -> None:
    """Start the table with ``invoices``."""
    change.create(NAME, "invoice_id", _unversioned(invoices))


def merge_documents(change: Change, documents: DataFrame, invoices: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Store the latest version of every invoice in ``documents``; return the rows added and removed.

    ``documents`` has the invoice table's columns, ``ingested_at`` and
    ``raw_data``. A version replaces all rows of its invoice unless a later
    one is stored (ties: greatest text), so the order of merges doesn't matter
    and a repeated one changes nothing. Only the buckets that hold an invoice
    of ``documents`` are read and written. A new table starts with ``invoices``.
    """
    new = not change.has(NAME)
    row = F.struct(*documents.columns)
    latest = documents.groupBy("invoice_id").agg(F.max_by(row, _version()).alias("row")).select("row.*").persist()
    buckets = None if new else change.buckets_of(NAME, latest)
    stored = _unversioned(invoices) if new else change.read(NAME, buckets)
    landed = stored.where(F.col(VERSION[0]).isNotNull()).select("invoice_id", _version().alias("stored"))
    added = latest.join(landed, "invoice_id", "left").where(F.col("stored").isNull() | (_version() > F.col("stored"))).drop("stored")
    added = latest if new else added.persist()
    ids = added.select("invoice_id")
    if new:
        change.create(NAME, "invoice_id", stored.join(ids, "invoice_id", "left_anti").unionByName(added.hint("rebalance")))
        return added, stored.join(ids, "invoice_id", "left_semi")
    # One join finds the rows that stay and those that go.
    marked = stored.join(ids.withColumn("replaced", F.lit(True)), "invoice_id", "left")
    rows = marked.unionByName(added.withColumn("replaced", F.lit(False)).hint("rebalance"))
    return added, change.replace(NAME, buckets, rows, leaving="replaced")


def open_invoices(spark: SparkSession, folder: str, invoices: DataFrame) -> BucketStore:
    """The store of the invoice table at ``folder``, which starts with ``invoices`` when it is new."""
    store = BucketStore(folder)
    store.update(spark, "first build", 0, lambda change: create_invoices(change, invoices))
    return store


def stored_invoices(spark: SparkSession, folder: str) -> DataFrame:
    """The invoice table of the store at ``folder``."""
    return BucketStore(folder).read(spark, NAME).select(*INVOICE_TRANSACTIONS.names)

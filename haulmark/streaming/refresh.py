"""Bounded-staleness refresh of the golden record while its inputs arrive.

:func:`start_refresh` runs the ingest step of :mod:`haulmark.streaming.ingest`
and adds every newly accepted document to the invoices of the record.
:func:`start_live` follows invoice documents, load postings and weather
observations together, and counts each invoice once, in its latest version.

Both keep the record in a store of buckets (:mod:`haulmark.operators.record`):
a batch reads and writes the buckets of the brokers that it concerns. It ends
with one commit that names the batch, so readers see whole batches only, and a
batch that is replayed after a failure is applied once. With a processing-time
trigger, a row is at most one interval plus one batch behind its inputs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from haulmark.config import DEFAULT, RiskRules
from haulmark.operators.invoice_table import create_invoices, merge_documents
from haulmark.operators.landing import classify, landed_invoices, refused, to_invoice_schema
from haulmark.operators.record import GOLDEN, build_record, change_record
from haulmark.sources.buckets import BUCKETS, BucketStore, Change
from haulmark.sources.landing import file_stream, landing_stream
from haulmark.sources.tables import SCHEMAS, Tables, table_path
from haulmark.streaming.ingest import IngestStore, accept_batch, started

#: Tables that the live record follows, each as one column of the joint stream.
FEEDS = ("invoice_transactions_json", "load_postings", "texas_weather")


@dataclass(frozen=True)
class GoldenStore:
    """Folder layout of a refresh job; ``buckets`` counts for a new store."""

    root: str
    buckets: int = BUCKETS

    @property
    def ingest(self) -> IngestStore:
        return IngestStore(f"{self.root}/ingest")

    @property
    def tables(self) -> BucketStore:
        return BucketStore(f"{self.root}/tables", self.buckets)

    @property
    def rejects(self) -> str:
        return f"{self.root}/rejects"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"

    def read(self, spark: SparkSession) -> DataFrame:
        """The golden record as of the last commit."""
        return self.tables.read(spark, GOLDEN)


def all_invoices(spark: SparkSession, tables: Tables, store: GoldenStore) -> DataFrame:
    """The invoice table with the accepted landed invoices appended."""
    added = store.ingest.accepted_invoices(spark)
    return tables.invoices if added is None else tables.invoices.unionByName(added)


def start_refresh(
    spark: SparkSession,
    tables: Tables,
    landing_location: str,
    store: GoldenStore,
    processing_time: str | None = "1 minute",
    available_now: bool = False,
    max_files_per_trigger: int | None = None,
    rules: RiskRules = DEFAULT.risk,
) -> StreamingQuery:
    """Start the refresh stream, after a first build of the record for a new store.

    The record is behind by the trigger interval plus the time of a batch; one
    minute leaves four for the batch within the five that reports allow.
    """

    def first(change: Change) -> None:
        build_record(change, tables.brokers, tables.invoices, tables.loads, tables.weather, rules)

    def run(batch: DataFrame, batch_id: int) -> None:
        fresh = to_invoice_schema(accept_batch(batch, batch_id, store.ingest))
        store.tables.update(spark, "refresh", batch_id, lambda change: change_record(change, tables.brokers, fresh, rules=rules))

    store.tables.update(spark, "first build", 0, first)
    source = landing_stream(spark, landing_location, max_files_per_trigger)
    return started(source, run, store.checkpoint, processing_time, available_now)


def start_live(
    spark: SparkSession,
    tables: Tables,
    store: GoldenStore,
    feeds: dict[str, str] | None = None,
    processing_time: str | None = "1 minute",
    available_now: bool = False,
    max_files_per_trigger: int | None = None,
    rules: RiskRules = DEFAULT.risk,
) -> StreamingQuery:
    """Start the live record: brokers and invoices are there, the tables of ``FEEDS`` arrive.

    ``feeds`` gives other locations for them than beside ``tables``. Landed
    invoices are merged into the store's invoice table; documents that it
    cannot take go to ``rejects`` with their reason. In which order rows
    arrive doesn't matter.
    """

    def first(change: Change) -> None:
        create_invoices(change, tables.invoices)
        build_record(change, tables.brokers, tables.invoices, tables.loads.limit(0), tables.weather.limit(0), rules)

    def run(batch: DataFrame, batch_id: int) -> None:
        documents, loads, weather = (batch.where(F.col(name).isNotNull()).select(f"{name}.*") for name in FEEDS)
        classified = classify(documents).persist()
        refused(classified).write.mode("overwrite").parquet(f"{store.rejects}/batch_id={batch_id}")

        def change(tables_now: Change) -> None:
            added, removed = merge_documents(tables_now, landed_invoices(classified))
            change_record(tables_now, tables.brokers, added, removed, loads, weather, rules)

        store.tables.update(spark, "live", batch_id, change)
        classified.unpersist()

    store.tables.update(spark, "first build", 0, first)
    source = None
    for name in FEEDS:
        location = (feeds or {}).get(name) or table_path(tables.root, name)
        rows = file_stream(spark, location, SCHEMAS[name], max_files_per_trigger).select(F.struct("*").alias(name))
        source = rows if source is None else source.unionByName(rows, allowMissingColumns=True)
    return started(source, run, store.checkpoint, processing_time, available_now)

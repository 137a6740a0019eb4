"""Continuous ingest of landed invoice documents into the invoice store.

Each micro-batch (``foreachBatch``):

1. quarantines invalid documents with their reason (``rejects/batch_id=N``);
2. keeps one row per distinct document text, with its earliest arrival;
3. drops texts accepted by an earlier batch (exact re-deliveries), looking
   them up by the text's SHA-256 digest, so the lookup reads a narrow digest
   column of earlier batches and never their document texts;
4. writes the new rows to ``accepted/batch_id=N``;
5. merges the batch's invoices into the stored invoice table, if one is given.

Digests lie in buckets, and a batch looks only into those of its own texts.

When files land out of time order, a later batch may hold an earlier copy of
a text already accepted. That copy is accepted in the new batch and the older
row is listed in ``superseded/batch_id=N``; readers drop superseded rows, so
every text keeps exactly one row, with its earliest arrival.

A batch only reads batches before it and replaces its own folders, so a batch
replayed after a failure produces the same files: together with the source
offsets in the checkpoint, every document is applied exactly once.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from haulmark.functions.invoice_json import FLAT_COLUMNS, flat_columns
from haulmark.operators.invoice_table import merge_documents
from haulmark.operators.landing import classify, landed_invoices, refused, rows_where, to_invoice_schema
from haulmark.sources.buckets import BucketStore
from haulmark.sources.concurrent import run_all
from haulmark.sources.landing import exists, landing_stream

ACCEPTED_COLUMNS = (*FLAT_COLUMNS, "ingested_at")

# Stored batches are read with declared schemas: a folder whose first write was
# interrupted holds no file to infer one from.
ACCEPTED_SCHEMA = """
    invoice_id string, broker_id bigint, carrier_id bigint, invoice_amount decimal(38,0),
    factoring_fee_pct bigint, invoice_date date, factored_date date, payment_received_date date,
    origin_city string, destination_city string, miles bigint, status string,
    equipment_type string, funding_method string, ingested_at timestamp, raw_data string,
    text_digest binary, batch_id int, bucket int
"""
TEXT_BUCKETS = 16
SUPERSEDED_SCHEMA = "text_digest binary, of_batch int, batch_id int"


def text_digest(raw: Column) -> Column:
    """SHA-256 of the document text (32 bytes): equal digests mean equal texts."""
    return F.unhex(F.sha2(raw, 256))


@dataclass(frozen=True)
class IngestStore:
    """Folder layout of an ingest job."""

    root: str

    @property
    def accepted(self) -> str:
        return f"{self.root}/accepted"

    @property
    def rejects(self) -> str:
        return f"{self.root}/rejects"

    @property
    def superseded(self) -> str:
        return f"{self.root}/superseded"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"

    def read_accepted(
        self, spark: SparkSession, before_batch: int | None = None, buckets: list[int] | None = None
    ) -> DataFrame | None:
        """Live accepted rows (with ``text_digest``, ``raw_data``, ``batch_id``), or None if none yet."""
        if not exists(spark, self.accepted):
            return None
        df = spark.read.schema(ACCEPTED_SCHEMA).parquet(self.accepted)
        if before_batch is not None:
            df = df.filter(F.col("batch_id") < F.lit(before_batch))
        if buckets is not None:
            df = df.filter(F.col("bucket").isin(buckets))
        if exists(spark, self.superseded):
            gone = spark.read.schema(SUPERSEDED_SCHEMA).parquet(self.superseded)
            if before_batch is not None:
                gone = gone.filter(F.col("batch_id") < F.lit(before_batch))
            gone = gone.select("text_digest", F.col("of_batch").alias("batch_id"))
            df = df.join(gone, ["text_digest", "batch_id"], "left_anti")
        return df

    def accepted_rows(self, spark: SparkSession) -> DataFrame | None:
        """Accepted invoice rows (flattened columns and ingested_at)."""
        df = self.read_accepted(spark)
        return None if df is None else df.select(*ACCEPTED_COLUMNS)

    def accepted_invoices(self, spark: SparkSession) -> DataFrame | None:
        """Accepted rows cast to the invoice table's schema."""
        df = self.read_accepted(spark)
        return None if df is None else to_invoice_schema(df)


def accept_batch(batch: DataFrame, batch_id: int, store: IngestStore, invoices: BucketStore | None = None) -> DataFrame:
    """Split one micro-batch into quarantine and new accepted rows; write both.

    The quarantine also records documents with a number that the invoice table
    cannot hold. With ``invoices``, the store of that table, the latest version
    of each invoice in the batch is merged into it.

    Returns the rows of this batch whose text was not accepted before (read
    back from the written files); an earlier copy that supersedes an accepted
    row is written but not returned, since its invoice is already counted.
    """
    spark = batch.sparkSession
    classified = classify(batch).persist()
    rejects = refused(classified)
    valid = rows_where(
        classified, F.col("reason").isNull(),
        [F.struct(*flat_columns()).alias("_row"), F.col("raw_data"), F.col("ingested_at")],
    )
    # earliest arrival of each distinct valid text; its typed row is a function
    # of the text, so any copy's row is the same (a partial aggregate)
    firsts = (
        valid.withColumn("text_digest", text_digest(F.col("raw_data")))
        .groupBy("text_digest")
        .agg(
            F.min("ingested_at").alias("ingested_at"),
            F.any_value("_row").alias("_row"),
            F.any_value("raw_data").alias("raw_data"),
        )
        .withColumn("bucket", F.pmod(F.xxhash64("text_digest"), F.lit(TEXT_BUCKETS)).cast("int"))
    )
    prior = None
    if exists(spark, store.accepted):
        digests = valid.select(text_digest(F.col("raw_data")).alias("text_digest"))
        buckets = digests.select(F.pmod(F.xxhash64("text_digest"), F.lit(TEXT_BUCKETS))).distinct()
        prior = store.read_accepted(spark, before_batch=batch_id, buckets=[r[0] for r in buckets.collect()])
    superseded = None
    matched = None
    if prior is not None:
        # earlier rows with a digest of this batch are copies; only the narrow
        # digest, arrival and batch columns of earlier batches are read
        candidates = prior.select(
            "text_digest", F.col("ingested_at").alias("_old_at"), F.col("batch_id").alias("of_batch"),
        ).join(firsts.select("text_digest"), "text_digest", "left_semi")
        matched = firsts.join(candidates, "text_digest", "left").persist()
        earlier = F.col("_old_at").isNotNull() & (F.col("ingested_at") < F.col("_old_at"))
        superseded = matched.filter(earlier).select("text_digest", "of_batch")
        firsts = matched.filter(F.col("_old_at").isNull() | earlier).drop("_old_at", "of_batch").hint("rebalance")
    new_rows = firsts.select("_row.*", "ingested_at", "raw_data", "text_digest", "bucket")
    path = f"{store.accepted}/batch_id={batch_id}"
    gone_path = f"{store.superseded}/batch_id={batch_id}"
    writes = [
        lambda: rejects.write.mode("overwrite").parquet(f"{store.rejects}/batch_id={batch_id}"),
        lambda: new_rows.write.mode("overwrite").partitionBy("bucket").parquet(path),
    ]
    if superseded is not None:
        writes.append(lambda: superseded.write.mode("overwrite").parquet(gone_path))
    if invoices is not None:
        writes.append(
            lambda: invoices.update(spark, store.root, batch_id, lambda change: merge_documents(change, landed_invoices(classified)))
        )
    run_all(*writes)
    classified.unpersist()
    if matched is not None:
        matched.unpersist()
    written = spark.read.schema(ACCEPTED_SCHEMA).parquet(path).drop("batch_id", "bucket")
    if superseded is None:
        return written
    again = spark.read.parquet(gone_path).select("text_digest")
    return written.join(again, "text_digest", "left_anti").select(*written.columns)


def started(
    source: DataFrame, run: Callable[[DataFrame, int], None], checkpoint: str, processing_time: str | None, available_now: bool
) -> StreamingQuery:
    """Start ``run`` on the batches of a stream."""
    writer = source.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def start_ingest(
    spark: SparkSession,
    landing_location: str,
    store: IngestStore,
    processing_time: str | None = "1 minute",
    available_now: bool = False,
    max_files_per_trigger: int | None = None,
    invoices: BucketStore | None = None,
) -> StreamingQuery:
    """Start the ingest stream; ``available_now`` drains what has landed and stops.

    ``invoices`` is the store of the invoice table that accepted documents are
    merged into; see :func:`haulmark.operators.invoice_table.open_invoices`.
    """
    source = landing_stream(spark, landing_location, max_files_per_trigger)

    def run(batch: DataFrame, batch_id: int) -> None:
        accept_batch(batch, batch_id, store, invoices)

    return started(source, run, store.checkpoint, processing_time, available_now)

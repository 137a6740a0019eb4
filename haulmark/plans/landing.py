"""Invoice landing jobs: flatten, quarantine, export, merge, stream ingest, refresh."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from haulmark.operators import landing
from haulmark.operators.growth import minute_counts, minute_growth
from haulmark.operators.invoice_table import merge_documents, open_invoices, stored_invoices
from haulmark.plans.golden_sql import GOLDEN_RECORD_SQL
from haulmark.session import run_folder
from haulmark.sources.buckets import BucketStore
from haulmark.sources.snapshot import current_table, has_table
from haulmark.sources.tables import Tables, table_path
from haulmark.streaming.growth import start_growth
from haulmark.streaming.ingest import IngestStore, start_ingest
from haulmark.streaming.monitor import start_monitor
from haulmark.streaming.refresh import GoldenStore, start_live, start_refresh


def invoice_json_flatten(spark: SparkSession, root: str) -> DataFrame:
    """Typed rows of valid landed documents."""
    return landing.invoice_json_flatten(Tables(spark, root).landing)


def invoice_json_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Quarantined rows with their reason."""
    return landing.invoice_json_rejects(Tables(spark, root).landing)


def invoice_json_export(spark: SparkSession, root: str) -> DataFrame:
    """Invoices as landing JSON."""
    return landing.invoice_json_export(Tables(spark, root).invoices)


def invoice_upsert(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Merge landed versions into the invoice table and return it.

    The table is in the store at ``out``, by default a new one; the raw files
    stay as delivered. The ingest stream may merge into the same store. Jobs
    on invoices read it when given its folder as ``merged``. Documents that
    the table cannot take are in the store's ``rejects``, with their reason.
    """
    t = Tables(spark, root)
    folder = out or run_folder(spark, "invoice_table")
    if folder.rstrip("/") == table_path(root, "invoice_transactions"):
        raise ValueError("keep the merged invoice table at a location of its own, not over its source")
    store = BucketStore(folder)
    classified = landing.classify(t.landing).persist()
    run = store.latest(spark).batches.get("upsert", -1) + 1
    landing.refused(classified).write.mode("overwrite").parquet(f"{folder}/rejects/run={run}")
    store.update(spark, "upsert", run, lambda change: merge_documents(change, landing.landed_invoices(classified), t.invoices))
    classified.unpersist()
    return stored_invoices(spark, folder)


def latest_ingested(spark: SparkSession, root: str) -> DataFrame:
    """The 5 latest landed records."""
    return landing.latest_ingested(Tables(spark, root).landing)


def ingest_monitor(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Drain the landing stream through the live monitor and return its final row."""
    folder = work or run_folder(spark, "ingest_monitor")
    name = f"ingest_monitor_{uuid.uuid4().hex[:12]}"
    q = start_monitor(spark, table_path(root, "invoice_transactions_json"), name,
                      f"{folder}/_checkpoint", available_now=True)
    q.awaitTermination()
    return spark.table(name)


def landing_growth(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Drain the landing stream into its table of arrivals a minute; return every minute with running totals."""
    folder = work or run_folder(spark, "landing_growth")
    start_growth(spark, table_path(root, "invoice_transactions_json"), folder, available_now=True).awaitTermination()
    if has_table(spark, f"{folder}/minutes"):
        return minute_growth(current_table(spark, f"{folder}/minutes"))
    return minute_growth(minute_counts(Tables(spark, root).landing.limit(0)))


def invoice_stream_ingest(spark: SparkSession, root: str, work: str | None = None, out: str | None = None) -> DataFrame:
    """Drain the landing stream through the ingest job; return the accepted rows.

    Their latest versions are merged into the invoice table at ``out``, as by
    :func:`invoice_upsert`; by default it lies in the job's work folder.
    """
    store = IngestStore(work or run_folder(spark, "invoice_stream_ingest"))
    t = Tables(spark, root)
    table = open_invoices(spark, out or f"{store.root}/invoices", t.invoices)
    start_ingest(spark, table_path(root, "invoice_transactions_json"), store, available_now=True, invoices=table).awaitTermination()
    rows = store.accepted_rows(spark)
    return landing.invoice_json_flatten(t.landing).limit(0) if rows is None else rows


def golden_record_refresh(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Drain the landing stream through the refresh job; return the latest golden record."""
    store = GoldenStore(work or run_folder(spark, "golden_record_refresh"))
    location = table_path(root, "invoice_transactions_json")
    start_refresh(spark, Tables(spark, root), location, store, available_now=True).awaitTermination()
    return store.read(spark)


def live_golden_record(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Drain invoice documents, loads and weather as streams; return the golden record that follows them.

    Each landed invoice counts once, in its latest version.
    """
    store = GoldenStore(work or run_folder(spark, "live_golden_record"))
    start_live(spark, Tables(spark, root), store, available_now=True).awaitTermination()
    return store.read(spark)


_PARSED = """
WITH p AS (
  SELECT raw_data, ingested_at,
         CASE WHEN trim(raw_data) LIKE '{%}' AND coalesce(try(json_valid(raw_data)), false)
                   AND json_type(raw_data) = 'OBJECT'
              THEN raw_data::JSON END AS doc
  FROM invoice_transactions_json),
t AS (
  SELECT *,
    json_type(doc, '$.invoice_id') AS t_id,
    json_extract_string(doc, '$.invoice_date') AS s_inv,
    json_extract_string(doc, '$.factored_date') AS s_fac,
    json_extract_string(doc, '$.payment_received_date') AS s_pay
  FROM p),
v AS (
  SELECT *,
    CASE WHEN doc IS NULL THEN 'MALFORMED'
         WHEN t_id IS NULL OR t_id <> 'VARCHAR' THEN 'MISSING_ID'
         WHEN """ + " OR ".join(
    [f"(coalesce(json_type(doc, '$.{f}'), 'NULL') NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE'))"
     for f in ("broker_id", "carrier_id", "invoice_amount", "factoring_fee_pct", "miles")]
    + [f"(coalesce(json_type(doc, '$.{f}'), 'NULL') NOT IN ('NULL', 'VARCHAR'))"
       for f in ("origin_city", "destination_city", "status", "equipment_type", "funding_method",
                 "invoice_date", "factored_date", "payment_received_date")]
    + [f"({s} IS NOT NULL AND (NOT regexp_full_match({s}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
       f"OR try_strptime({s}, '%Y-%m-%d') IS NULL))" for s in ("s_inv", "s_fac", "s_pay")]
) + """ THEN 'BAD_VALUE' END AS reason
  FROM t)"""

_FLAT_SELECT = """
  json_extract_string(doc, '$.invoice_id') AS invoice_id,
  round(json_extract(doc, '$.broker_id')::DOUBLE)::BIGINT AS broker_id,
  round(json_extract(doc, '$.carrier_id')::DOUBLE)::BIGINT AS carrier_id,
  round(json_extract(doc, '$.invoice_amount')::DOUBLE)::DECIMAL(38,0) AS invoice_amount,
  round(json_extract(doc, '$.factoring_fee_pct')::DOUBLE)::BIGINT AS factoring_fee_pct,
  strptime(s_inv, '%Y-%m-%d')::DATE AS invoice_date,
  strptime(s_fac, '%Y-%m-%d')::DATE AS factored_date,
  strptime(s_pay, '%Y-%m-%d')::DATE AS payment_received_date,
  json_extract_string(doc, '$.origin_city') AS origin_city,
  json_extract_string(doc, '$.destination_city') AS destination_city,
  round(json_extract(doc, '$.miles')::DOUBLE)::BIGINT AS miles,
  json_extract_string(doc, '$.status') AS status,
  json_extract_string(doc, '$.equipment_type') AS equipment_type,
  json_extract_string(doc, '$.funding_method') AS funding_method"""

INVOICE_JSON_FLATTEN_SQL = f"""{_PARSED}
SELECT {_FLAT_SELECT}, ingested_at FROM v WHERE reason IS NULL
"""

INVOICE_JSON_REJECTS_SQL = f"""{_PARSED}
SELECT raw_data, ingested_at, reason FROM v WHERE reason IS NOT NULL
"""

INVOICE_STREAM_INGEST_SQL = f"""{_PARSED}
SELECT {_FLAT_SELECT}, ingested_at FROM (
  SELECT *, row_number() OVER (PARTITION BY raw_data ORDER BY ingested_at) AS rn
  FROM v WHERE reason IS NULL)
WHERE rn = 1
"""

INVOICE_UPSERT_SQL = f"""{_PARSED},
latest AS (
  SELECT * FROM (
    SELECT {_FLAT_SELECT},
           row_number() OVER (PARTITION BY json_extract_string(doc, '$.invoice_id')
                              ORDER BY ingested_at DESC, raw_data DESC) AS rn
    FROM v WHERE reason IS NULL)
  WHERE rn = 1)
SELECT * FROM main.invoice_transactions
WHERE invoice_id NOT IN (SELECT invoice_id FROM latest)
UNION ALL
SELECT invoice_id, broker_id, carrier_id, invoice_amount::DECIMAL(18,2),
       factoring_fee_pct::INTEGER, invoice_date, factored_date, payment_received_date,
       origin_city, destination_city, miles::INTEGER, status, equipment_type, funding_method
FROM latest
"""

LANDING_GROWTH_SQL = f"""{_PARSED},
m AS (SELECT date_trunc('minute', ingested_at) AS minute_start, count(*) AS arrived, count(reason) AS rejected
      FROM v GROUP BY 1),
minutes AS (SELECT unnest(generate_series(min(minute_start), max(minute_start), INTERVAL 1 MINUTE)) AS minute_start FROM m)
SELECT minute_start, coalesce(arrived, 0) AS arrived, coalesce(rejected, 0) AS rejected,
       (sum(coalesce(arrived, 0)) OVER (ORDER BY minute_start))::BIGINT AS total_json_records
FROM minutes LEFT JOIN m USING (minute_start)
"""

INGEST_MONITOR_SQL = """
SELECT count(*) AS total_json_records, max(ingested_at) AS latest_ingestion
FROM invoice_transactions_json
"""

LATEST_INGESTED_SQL = """
SELECT row_number() OVER (ORDER BY ingested_at DESC, raw_data)::INTEGER AS rank, raw_data,
       ingested_at
FROM invoice_transactions_json ORDER BY ingested_at DESC, raw_data LIMIT 5
"""

GOLDEN_RECORD_REFRESH_SQL = f"""WITH added AS ({INVOICE_STREAM_INGEST_SQL}),
invoice_transactions AS (
  SELECT * FROM main.invoice_transactions
  UNION ALL
  SELECT invoice_id, broker_id, carrier_id, invoice_amount::DECIMAL(18,2),
         factoring_fee_pct::INTEGER, invoice_date, factored_date, payment_received_date,
         origin_city, destination_city, miles::INTEGER, status, equipment_type, funding_method
  FROM added),
golden AS ({GOLDEN_RECORD_SQL})
SELECT * FROM golden
"""

LIVE_GOLDEN_RECORD_SQL = f"""WITH invoice_transactions AS ({INVOICE_UPSERT_SQL}),
golden AS ({GOLDEN_RECORD_SQL})
SELECT * FROM golden
"""

"""haulmark: freight-broker intelligence on Apache Spark.

The package turns raw broker, carrier, invoice, load and weather tables into a
per-broker golden record (payment behaviour, lanes, geographic spread, weather,
fraud class and a composite risk score), scores driver/load matches, and answers
the risk, exposure and dispatch questions built on top of them. It also covers
streaming ingestion of JSON invoices, role-based masking of personal data, a
metric model for grouped business questions, data-quality reports and a risk
classifier on Spark ML.

Layout:

* ``sources``   -- table schemas and readers, landing-table and snapshot I/O.
* ``functions`` -- Column expressions (exact rounding, hexagon cells, masking,
  JSON validation) that stay inside whole-stage code generation.
* ``operators`` -- DataFrame -> DataFrame building blocks (golden record,
  scoring, reports, metric model, routes, governance, quality, ML).
* ``streaming`` -- Structured Streaming jobs (invoice ingest, golden-record
  refresh, ingest monitor).
* ``plans``     -- ready-to-run jobs taking ``(spark, table_dir)``.
"""

__version__ = "0.1.0"

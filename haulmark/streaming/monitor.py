"""Live ingest monitor: count of landed records and the latest arrival."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from haulmark.operators.landing import ingest_monitor
from haulmark.sources.landing import landing_stream


def start_monitor(
    spark: SparkSession,
    landing_location: str,
    query_name: str,
    checkpoint: str,
    processing_time: str | None = "1 minute",
    available_now: bool = False,
) -> StreamingQuery:
    """Running totals in complete mode to an in-memory table named ``query_name``.

    The result is one row (a global aggregate), so the in-memory sink holds a
    bounded amount of data whatever the landing volume.
    """
    agg = ingest_monitor(landing_stream(spark, landing_location))
    writer = (
        agg.writeStream.format("memory")
        .queryName(query_name)
        .outputMode("complete")
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()

"""Keeps a table of arrivals a minute while invoice documents land."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from haulmark.operators.growth import minute_counts
from haulmark.sources.landing import landing_stream
from haulmark.sources.snapshot import replace_table


def start_growth(spark: SparkSession, landing_location: str, folder: str, available_now: bool = False) -> StreamingQuery:
    """Count arrivals and rejects per minute into the table at ``folder/minutes``.

    The state has a row per minute, whatever arrives in it. There is no
    watermark, so a row counts in its minute however late it is read. Each
    batch replaces the table whole, so a repeated batch changes nothing.
    """
    writer = (
        minute_counts(landing_stream(spark, landing_location))
        .writeStream.outputMode("complete")
        .option("checkpointLocation", f"{folder}/_checkpoint")
        .foreachBatch(lambda counts, _: replace_table(counts, f"{folder}/minutes") and None)
    )
    trigger = {"availableNow": True} if available_now else {"processingTime": "1 minute"}
    return writer.trigger(**trigger).start()

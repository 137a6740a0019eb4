"""Lane pricing benchmark over posted loads.

A lane is (origin city, destination state). Its benchmark is the count, mean
and sample spread of the posted rate per mile, so a dispatcher can see where
a load's rate sits against its lane. Partial aggregation keeps a lane that
holds a large share of loads to one buffer per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lane_rate_benchmark(loads: DataFrame, min_loads: int = 1) -> DataFrame:
    """Per lane with at least ``min_loads`` priced loads: count, mean, spread, range.

    The spread of a single load is NULL.
    """
    priced = loads.filter(F.col("rate_per_mile").isNotNull())
    stats = priced.groupBy("origin_city", "destination_state").agg(
        F.count(F.lit(1)).alias("load_count"),
        F.avg("rate_per_mile").alias("avg_rate_per_mile"),
        F.stddev_samp("rate_per_mile").alias("stddev_rate_per_mile"),
        F.min("rate_per_mile").alias("min_rate_per_mile"),
        F.max("rate_per_mile").alias("max_rate_per_mile"),
    )
    return stats.filter(F.col("load_count") >= F.lit(min_loads))

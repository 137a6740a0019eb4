"""Geographic spread of posted loads per broker.

Each load origin is binned into a hexagon cell (``functions.hexgrid``); the
broker's spread is the number of distinct cells and of distinct
(cell, destination state) pairs, NULL states counted as 'UNK'.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulmark.functions.hexgrid import hex_cell


def origin_cells(loads: DataFrame) -> DataFrame:
    """(broker_id, cell_q, cell_r, dest_state) per load with both origin coordinates."""
    pts = loads.filter(
        F.col("origin_latitude").isNotNull() & F.col("origin_longitude").isNotNull()
    )
    q, r = hex_cell(F.col("origin_latitude"), F.col("origin_longitude"))
    return pts.select(
        "broker_id",
        q.alias("cell_q"),
        r.alias("cell_r"),
        F.coalesce(F.col("destination_state"), F.lit("UNK")).alias("dest_state"),
    )


def geo_lane_density(loads: DataFrame) -> DataFrame:
    """Exact distinct origin cells and cell-to-state pairs per broker."""
    return cell_density(origin_cells(loads))


def cell_density(cells: DataFrame) -> DataFrame:
    """:func:`geo_lane_density` from the rows of :func:`origin_cells`, repeated or not."""
    return cells.groupBy("broker_id").agg(
        F.count_distinct("cell_q", "cell_r").alias("origin_cells"),
        F.count_distinct("cell_q", "cell_r", "dest_state").alias("lane_density"),
    )


def approx_lane_density(loads: DataFrame, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimates of the same two counts (fixed-size sketches, one of each per broker)."""
    cells = origin_cells(loads).distinct().repartition("broker_id")
    cell_key = F.xxhash64("cell_q", "cell_r")
    pair_key = F.xxhash64("cell_q", "cell_r", "dest_state")
    return cells.groupBy("broker_id").agg(
        F.approx_count_distinct(cell_key, rsd).alias("est_origin_cells"),
        F.approx_count_distinct(pair_key, rsd).alias("est_lane_density"),
    )

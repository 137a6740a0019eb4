"""Table writes: whole-table replacement and sandbox snapshots.

A written table is the unit other jobs read back, which also cuts the plan
lineage: a reader starts from files, not from the plan that produced them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulmark.sources.landing import exists, list_children
from haulmark.sources.tables import SNAPSHOT_TABLES, Tables


def write_table(df: DataFrame, path: str, cluster_by: tuple[str, ...] = ()) -> DataFrame:
    """Replace the Parquet table at ``path`` with ``df`` in one write; return it read back.

    ``cluster_by`` range-partitions and sorts the files on those columns so
    point lookups skip row groups by min/max statistics.
    """
    out = df
    if cluster_by:
        out = out.repartitionByRange(*cluster_by).sortWithinPartitions(*cluster_by)
    out.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def _versions(spark: SparkSession, folder: str) -> tuple[list[int], list[int]]:
    """All versions of a table folder, and those whose write was completed."""
    found = sorted(int(n[2:]) for n in list_children(spark, folder) if n.startswith("v="))
    return found, [v for v in found if exists(spark, f"{folder}/v={v}/_SUCCESS")]


def replace_table(df: DataFrame, folder: str, cluster_by: tuple[str, ...] = ()) -> DataFrame:
    """Make ``df`` the new version of the table at ``folder``; return it read back.

    Readers see the previous version until the write is complete, and keep it
    if the write fails. Earlier versions stay until an operator removes them.
    """
    found, _ = _versions(df.sparkSession, folder)
    return write_table(df, f"{folder}/v={max(found, default=0) + 1}", cluster_by)


def has_table(spark: SparkSession, folder: str) -> bool:
    """Whether ``folder`` has a complete table version."""
    return bool(_versions(spark, folder)[1])


def current_table(spark: SparkSession, folder: str) -> DataFrame:
    """The latest complete version of a table that :func:`replace_table` wrote."""
    _, complete = _versions(spark, folder)
    if not complete:
        raise FileNotFoundError(f"no complete table version under {folder}")
    return spark.read.parquet(f"{folder}/v={complete[-1]}")


def snapshot_tables(tables: Tables, dest: str, names: tuple[str, ...] = SNAPSHOT_TABLES) -> DataFrame:
    """Copy each named table to ``dest/<name>`` and report source vs snapshot rows.

    The snapshot is a physical copy, so later writes to a source never reach it.
    """
    spark = tables.spark
    parts = []
    for name in names:
        src = tables.table(name)
        path = f"{dest.rstrip('/')}/{name}"
        src.write.mode("overwrite").parquet(path)
        snap = spark.read.schema(src.schema).parquet(path)
        src_n = src.agg(F.count(F.lit(1))).scalar()
        snap_n = snap.agg(F.count(F.lit(1))).scalar()
        parts.append(
            spark.range(1).select(
                F.lit(name).alias("table_name"),
                src_n.alias("source_rows"),
                snap_n.alias("snapshot_rows"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def read_snapshot(tables_like: Tables, dest: str, name: str) -> DataFrame:
    """Read snapshot ``name`` written by :func:`snapshot_tables` under ``dest``."""
    from haulmark.sources.tables import SCHEMAS

    return tables_like.spark.read.schema(SCHEMAS[name]).parquet(f"{dest.rstrip('/')}/{name}")

"""Top-k and global positions without funnelling a whole table into one task.

* ``top_k``: ``orderBy(...).limit(k)`` plans as TakeOrderedAndProject (a bounded
  heap per task); only the k survivors are numbered.
* ``with_positions``: a dense 1..n position over a globally sorted table. The
  sort is range-partitioned and checkpointed; each row's position is its
  partition's offset (from per-partition counts, one row per partition) plus
  its index inside the partition, so no task ever holds more than its own
  range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_LOCAL_BITS = 33


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` numbered 1..k in ``rank_col``.

    ``order`` must be a total order (end with a unique key) for stable output.
    """
    head = df.orderBy(*order).limit(k)
    # at most k rows reach this window
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """The first ``k`` rows of each group; planned with a per-task group limit."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("int")).filter(
        F.col(rank_col) <= k
    )


def with_positions(df: DataFrame, order: Sequence[Column], pos_col: str = "position") -> DataFrame:
    """Number all rows 1..n in ``order`` (a total order) without a single-task window.

    The sorted, id-tagged table is checkpointed (written to the shared
    checkpoint folder) so the per-partition counts and the rows they offset
    come from the same files and partitions, whatever the runtime re-planning.
    """
    mid = F.monotonically_increasing_id()
    ranked = df.orderBy(*order).withColumn("_mid", mid).checkpoint(eager=True)
    ranked = ranked.withColumn("_pid", F.shiftright(F.col("_mid"), _LOCAL_BITS)).withColumn(
        "_local", F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    )
    # one row per partition of the sorted table
    counts = ranked.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_n").over(
                Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).select("_pid", "_offset")
    out = ranked.join(F.broadcast(offsets), "_pid").withColumn(
        pos_col, (F.col("_offset") + F.col("_local") + F.lit(1)).cast("int")
    )
    return out.drop("_mid", "_pid", "_local", "_offset")

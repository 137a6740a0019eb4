"""Mixing sources to target weights by capped water-filling.

Every source asks for its weight's share of the whole; no source may give more
than a set number of epochs of what it has. What capped sources can't give is
shared out among the others by weight until nobody is above its cap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haulmark.llm.staging import numbered, staged

MAX_EPOCHS = 3

#: Documents of a source fall into so many seeded groups; a fractional epoch takes whole groups.
GROUPS = 4096


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]++")), F.lit(0)).cast("long")


def cycled_weights(sizes: DataFrame, weights: tuple[float, ...] = (1.0, 2.0, 3.0)) -> DataFrame:
    """``sizes(source, source_size)`` with ``weight``: ``weights`` in turn, by source, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    given = F.array(*(F.lit(float(w)) for w in weights))
    return sizes.withColumn("weight", F.get(given, (place % len(weights)).cast("int")))


def fill_targets(sizes: DataFrame, max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """Water-filling over ``sizes(source, source_size, weight)``; adds ``target``.

    Sources are capped in order of cap per weight. A row's level is what is
    left per weight once the sources before it have got their caps. The highest
    level that its own source can still fill is where nobody is above a cap any
    more; a source gets its weight times that level, or its cap if that is
    less. The table has a row per source, which makes the global order cheap.
    """
    order = Window.orderBy(F.col("ratio"), F.col("source").asc_nulls_last())
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    levels = (
        sizes.withColumn("cap", F.col("source_size") * F.lit(float(max_epochs)))
        .withColumn("ratio", F.col("cap") / F.col("weight"))
        .withColumn("left", F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
        .withColumn("level", F.col("left") / F.sum("weight").over(after))
        .withColumn("level", F.max(F.when(F.col("level") <= F.col("ratio"), F.col("level"))).over(everything))
    )
    target = F.least("cap", F.coalesce(F.col("weight") * F.col("level"), F.col("cap")))
    return levels.select("source", "source_size", "weight", target.alias("target"))


def _group(id: str, seed: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), F.col(id)), F.lit(GROUPS)).cast("int")


def _chosen(groups: Column, words: Column) -> Column:
    """For each seeded group whether it is taken, to reach ``words`` without passing them.

    ``groups`` holds at most ``GROUPS`` pairs of group and size. They are taken
    in order; one too large for what is left is passed over.
    """
    start = F.struct(words.alias("left"), F.array().cast("array<int>").alias("taken"))

    def take(so_far: Column, group: Column) -> Column:
        fits = (so_far["left"] > 0) & (group["size"] <= so_far["left"])
        more = F.struct((so_far["left"] - group["size"]).alias("left"), F.array_append(so_far["taken"], group["group"]).alias("taken"))
        return F.when(fits, more).otherwise(so_far)

    every = F.sequence(F.lit(0), F.lit(GROUPS - 1))
    return F.aggregate(
        F.array_sort(groups), start, take, lambda end: F.transform(every, lambda group: F.array_contains(end["taken"], group))
    )


def _plan(sized: DataFrame, weights: tuple[float, ...], max_epochs: int) -> DataFrame:
    """A row per source: ``of, source_size, target``, the ``whole`` epochs, and the groups taken ``once_more``."""
    groups = sized.groupBy("source", "group").agg(F.sum("size").alias("size"))
    sources = groups.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.collect_list(F.struct("group", "size")).alias("groups")
    )
    targets = fill_targets(cycled_weights(sources.drop("groups"), weights), max_epochs).withColumnRenamed("source", "of")
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") + 1e-12)).otherwise(0)
    rest = F.floor(F.col("target") - F.col("whole") * F.col("source_size") + 1e-6)
    planned = targets.withColumn("whole", whole).join(sources.select("source", "groups"), F.expr("source <=> of"))
    return staged(planned.select("of", "source_size", "target", "whole", _chosen(F.col("groups"), rest).alias("once_more")), "mixing/plan")


def _planned(
    docs: DataFrame, id: str, text: str, source: str, weights: tuple[float, ...], max_epochs: int, seed: int
) -> tuple[DataFrame, DataFrame]:
    """Sizes of all documents, and the plan of their sources."""
    sized = staged(
        docs.select(
            F.col(id).alias("id"), F.col(source).alias("source"), word_count(F.col(text)).alias("size"), _group(id, seed).alias("group")
        ),
        "mixing/sizes",
    )
    return sized, _plan(sized, weights, max_epochs)


def _times(group: Column) -> Column:
    return F.col("whole") + F.get("once_more", group).cast("long")


def repetitions(
    docs: DataFrame,
    id: str = "doc_id",
    text: str = "text",
    source: str = "source",
    weights: tuple[float, ...] = (1.0, 2.0, 3.0),
    max_epochs: int = MAX_EPOCHS,
    seed: int = 11,
) -> DataFrame:
    """How often the mix takes every document: ``id, source, size, source_size, target, times``.

    A source whose target is r times its size gives each document floor(r)
    times, and once more those in the seeded groups that fill the rest. The
    seed and ``id`` decide the group, so reruns agree. Sizes are words; null and
    wordless texts have size 0 and follow their group, a null source is a source
    of its own, and repeated rows share one fate.
    """
    sized, plan = _planned(docs, id, text, source, weights, max_epochs, seed)
    return sized.join(plan, F.expr("source <=> of")).select(
        F.col("id").alias(id), F.col("source").alias(source), "size", "source_size", "target", _times(F.col("group")).alias("times")
    )


def mix(
    docs: DataFrame,
    id: str = "doc_id",
    text: str = "text",
    source: str = "source",
    weights: tuple[float, ...] = (1.0, 2.0, 3.0),
    max_epochs: int = MAX_EPOCHS,
    seed: int = 11,
) -> DataFrame:
    """``docs`` with every row as often as the mix takes it, columns unchanged.

    The number of copies follows from a row's source and id. So texts stay where
    they are read, as long as the plan, a row per source, is small enough for
    Spark to broadcast.
    """
    plan = _planned(docs, id, text, source, weights, max_epochs, seed)[1]
    rows, name = numbered(docs)
    times = _times(_group(name[id], seed)).cast("int")
    copies = F.explode(F.array_repeat(F.lit(True), times))
    return rows.join(plan, F.expr(f"{name[source]} <=> of")).select(*rows.columns, copies.alias("copy")).drop("copy").toDF(*docs.columns)

"""Connected components of a graph too large for one machine."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulmark.llm.staging import staged


def connected_components(edges: DataFrame, job: str = "components") -> DataFrame:
    """Map every node of ``edges(a, b)`` to the smallest node it reaches: ``(node, component)``.

    Alternates large-star and small-star steps: each node hands its larger,
    then its smaller neighbours to the smallest one it knows, until only stars
    remain. The edge count never grows, a node's neighbours are only ever
    reduced to a minimum before a shuffle, and each round is a written table.
    Nodes may be of any orderable type; null ends and loops are dropped.
    """
    pairs = (
        edges.where("a <> b")
        .select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
        .distinct()
    )
    seen = None
    while True:
        pairs = staged(pairs, job)
        state = tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first())
        if state == seen or not state[0]:
            break
        seen = state
        both = pairs.select(F.col("high").alias("node"), F.col("low").alias("next")).unionAll(
            pairs.select(F.col("low").alias("node"), F.col("high").alias("next"))
        )
        least = both.groupBy("node").agg(F.min("next").alias("least"))
        least = least.select("node", F.least("least", "node").alias("least"))
        large = (
            both.join(least, "node")
            .where("next > node")
            .select(F.col("next").alias("high"), F.col("least").alias("low"))
            .distinct()
        )
        least = large.groupBy("high").agg(F.min("low").alias("least"))
        small = large.join(least, "high")
        pairs = (
            small.where("low <> least")
            .select(F.col("low").alias("high"), F.col("least").alias("low"))
            .unionAll(least.select("high", F.col("least").alias("low")))
            .distinct()
        )
    return pairs.select(F.col("high").alias("node"), F.col("low").alias("component")).unionAll(
        pairs.select("low", "low").distinct().toDF("node", "component")
    )


def linked_classes(rows: DataFrame, nodes: DataFrame, links: DataFrame, job: str) -> DataFrame:
    """Class and number of links of every row, from links between distinct contents.

    ``rows(id, node)`` has a null ``node`` for what links with nothing;
    ``nodes(node, id, copies)`` has a row per distinct content, with its
    smallest id and its number of rows; ``links(node, links, head)`` has partial
    counts of linked rows and a content that ``node`` reaches. Returns
    ``id, node, class_id, n_links``; ``class_id`` is the smallest id in reach.
    """
    joined = connected_components(links.select(F.col("node").alias("a"), F.col("head").alias("b")), job)
    nodes = (
        nodes.select("node", "id", "copies")
        .join(links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
        .join(joined, "node", "left")
        .select("node", "id", "copies", "links", F.coalesce("component", "node").alias("class"))
    )
    classes = nodes.groupBy("class").agg(F.min("id").alias("class_id"))
    nodes = nodes.join(classes, "class").select(
        "node", "class_id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")
    )
    return (
        rows.select("id", "node")
        .join(nodes, "node", "left")
        .select(
            "id",
            "node",
            F.when(F.col("node").isNull(), F.col("id")).otherwise(F.col("class_id")).alias("class_id"),
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
        )
    )


def smallest_reached(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` rows the smallest one it reaches by the links ``a[i] - b[i]``."""
    label = np.arange(n)
    while True:
        nearest = label.copy()
        np.minimum.at(nearest, a, label[b])
        np.minimum.at(nearest, b, label[a])
        nearest = nearest[nearest]
        if (nearest == label).all():
            return label
        label = nearest

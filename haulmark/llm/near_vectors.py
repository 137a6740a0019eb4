"""Near-duplicate embeddings by Euclidean p-stable hashing and exact cosine checks.

Each hash table cuts random projections of the normalised vectors into steps;
vectors in the same step of all projections share a bucket. Every bucket is
compared within one task, large ones in a grid of tasks, and only rows per
vector leave a task.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulmark.llm.components import linked_classes, smallest_reached
from haulmark.llm.staging import staged
from haulmark.llm.text_arrays import combined

SIMILARITY = 0.93
RECALL = 0.995
STEP = 1.5

#: A bucket holds about so many unrelated vectors; a task compares two blocks of at most BLOCK.
STRANGERS = 8
BLOCK = 1000


def same_step(distance: float, step: float = STEP) -> float:
    """Chance that two vectors so far apart fall in the same step of a random projection."""
    r = step / distance
    return math.erf(r / math.sqrt(2)) - 2 / (math.sqrt(2 * math.pi) * r) * (1 - math.exp(-r * r / 2))


def choose_tables(count: int, similarity: float = SIMILARITY, recall: float = RECALL) -> tuple[int, int]:
    """Tables and projections per table for ``count`` vectors that are compared with each other.

    As many projections as leave about ``STRANGERS`` unrelated vectors in a
    bucket, and as many tables as find a pair at the threshold with
    probability ``recall``.
    """
    near, far = same_step(math.sqrt(2 - 2 * similarity)), same_step(math.sqrt(2))
    projections = max(1, math.ceil(math.log(max(1, count) / STRANGERS) / -math.log(far))) if count > STRANGERS else 1
    return math.ceil(math.log(1 - recall) / math.log1p(-(near**projections))), projections


def _normalised(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest and bytes of each normalised vector; null for one that cannot be compared."""
    for batch in batches:
        nodes, vectors = [], []
        for label, vector in zip(batch.column("label"), batch.column("vector"), strict=True):
            value = None
            if label.is_valid and vector.is_valid and len(vector) and not vector.values.null_count:
                value = vector.values.to_numpy(zero_copy_only=False).astype(np.float64)
                value = value / np.abs(value).max() if np.isfinite(value).all() and value.any() else None
            if value is not None:
                value = value / np.linalg.norm(value) + 0.0
            vectors.append(None if value is None else value.tobytes())
            nodes.append(None if value is None else hashlib.md5(label.as_py().encode() + b"\0" + vectors[-1]).digest())
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), batch.column("label"), pa.array(nodes, pa.binary()), pa.array(vectors, pa.binary())],
            ["id", "label", "node", "vector"],
        )


def _hashed(batches: Iterator[pa.RecordBatch], tables: int, projections: int) -> Iterator[pa.RecordBatch]:
    planes: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    for batch in batches:
        keys = np.zeros((len(batch), tables), np.int64)
        for i, (label, raw) in enumerate(zip(batch.column("label").to_pylist(), batch.column("vector").to_pylist(), strict=True)):
            vector = np.frombuffer(raw)
            if len(vector) not in planes:
                rng = np.random.default_rng(len(vector))
                planes[len(vector)] = rng.normal(size=(tables * projections, len(vector))), rng.uniform(0, STEP, tables * projections)
            direction, shift = planes[len(vector)]
            steps = np.floor((direction @ vector + shift) / STEP).astype(np.int64).reshape(tables, projections)
            group = int.from_bytes(hashlib.md5(f"{len(vector)} {label}".encode()).digest()[:8])
            keys[i] = combined([*steps.T, np.arange(tables), np.full(tables, group, np.uint64)]).view(np.int64)
        lists = pa.ListArray.from_arrays(np.arange(len(batch) + 1, dtype=np.int32) * tables, keys.ravel())
        yield pa.RecordBatch.from_arrays(
            [batch.column("node"), batch.column("copies"), batch.column("vector"), lists], ["node", "copies", "vector", "keys"]
        )


def _compare(cell: list[tuple], at: list[int], similarity: float) -> Iterator[tuple[bytes, int, bytes]]:
    table, _, row, col = at
    nodes, copies, vectors, keys, blocks = zip(*cell, strict=True)
    values, keys, blocks = np.array([np.frombuffer(v) for v in vectors]), np.array(keys), np.array(blocks)
    a, b = np.nonzero(np.triu(values @ values.T >= similarity, 1))
    if row != col:  # pairs within a block are compared in that block's own cell
        a, b = a[blocks[a] != blocks[b]], b[blocks[a] != blocks[b]]
    if not len(a):
        return
    new = ~(keys[a, :table] == keys[b, :table]).any(axis=1)  # else an earlier table has counted the pair
    a, b = a[new], b[new]
    links, n = np.zeros(len(nodes), np.int64), np.array(copies)
    np.add.at(links, a, n[b])
    np.add.at(links, b, n[a])
    heads = smallest_reached(len(nodes), a, b)
    for i in np.flatnonzero(links):
        yield nodes[i], int(links[i]), nodes[heads[i]]


def _verify(batches: Iterator[pa.RecordBatch], similarity: float) -> Iterator[pa.RecordBatch]:
    def result(rows: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*rows, strict=True)) or [[], [], []]
        kinds = (pa.binary(), pa.int64(), pa.binary())
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["node", "links", "head"])

    key, cell = None, []
    for batch in batches:
        found = []
        for *at, node, copies, vector, keys, block in zip(*(batch.column(i).to_pylist() for i in range(len(batch.schema))), strict=True):
            if at != key:
                if len(cell) > 1:
                    found.extend(_compare(cell, key, similarity))
                key, cell = at, []
            cell.append((node, copies, vector, keys, block))
        yield result(found)
    if len(cell) > 1:
        yield result(list(_compare(cell, key, similarity)))


def near_duplicates(
    vectors: DataFrame,
    id: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    similarity: float = SIMILARITY,
    recall: float = RECALL,
) -> DataFrame:
    """Link vectors of equal label with a cosine of at least ``similarity``.

    Returns one row per row of ``vectors``: ``id, n_links`` (other rows linked
    directly, exact copies included), ``component_id`` (smallest id reachable
    by links) and ``kept`` (whether that is its own). Vectors that are null,
    empty or zero, or hold a null or non-finite component, and vectors of a
    null label or of different lengths, link with nothing. Repeated rows are
    copies of each other.
    """
    id_type = vectors.schema[id].dataType.simpleString()
    rows = staged(
        vectors.select(
            F.col(id).alias("id"), F.col(label).cast("string").alias("label"), F.col(vector).cast("array<double>").alias("vector")
        ).mapInArrow(_normalised, f"id {id_type}, label string, node binary, vector binary"),
        "near_vectors/rows",
    )
    nodes = staged(
        rows.where("node is not null")
        .groupBy("node")
        .agg(F.min("id").alias("id"), F.count("*").alias("copies"), F.first("label").alias("label"), F.first("vector").alias("vector")),
        "near_vectors/nodes",
    )
    largest = nodes.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    tables, projections = choose_tables(largest, similarity, recall)
    hashed = nodes.select("node", "label", "copies", "vector").mapInArrow(
        partial(_hashed, tables=tables, projections=projections), "node binary, copies bigint, vector binary, keys array<bigint>"
    )
    placed = hashed.select("*", F.posexplode("keys").alias("table", "bucket"))
    counts = placed.groupBy("table", "bucket").agg(F.count("*").alias("n")).where("n > 1")
    grid = (
        placed.join(counts, ["table", "bucket"])
        .withColumn("blocks", F.ceil(F.col("n") / BLOCK))
        .withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("table", "bucket", F.least("block", "other").alias("row"), F.greatest("block", "other").alias("col"), "node", "copies", "vector", "keys", "block")
        .repartition("table", "bucket", "row", "col")
        .sortWithinPartitions("table", "bucket", "row", "col")
    )
    links = staged(grid.mapInArrow(partial(_verify, similarity=similarity), "node binary, links bigint, head binary"), "near_vectors/links")
    classes = linked_classes(rows, nodes, links, "near_vectors/classes")
    return classes.select(
        F.col("id").alias(id), "n_links", F.col("class_id").alias("component_id"), F.expr("id <=> class_id").alias("kept")
    )

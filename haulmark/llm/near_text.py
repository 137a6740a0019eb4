"""Near-duplicate texts: a Jaccard join over word shingles by MinHash banding.

Each text's MinHash signature is cut into bands; texts that share a band's
hash are candidates. Candidates that hang together are brought to one task
(large groups to a grid of tasks), where every pair is verified on its whole
shingle sets. Only rows per text leave a task, never rows per pair.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulmark.llm.components import connected_components, linked_classes, smallest_reached
from haulmark.llm.staging import numbered, staged
from haulmark.llm.text_arrays import combined, shingles, text_blocks

SHINGLE_WORDS = 5
SIMILARITY = 0.8
RECALL = 0.999
MOST_HASHES = 256

#: A task compares two blocks of at most about so many texts and words each.
BLOCK_TEXTS = 1500
BLOCK_WORDS = 1_000_000


def choose_bands(similarity: float, recall: float, most_hashes: int = MOST_HASHES) -> tuple[int, int]:
    """Bands and rows per band for the wanted recall at the threshold.

    Of all shapes that find a pair of exactly ``similarity`` with probability
    ``recall``, takes the one with the longest bands that needs no more than
    ``most_hashes`` hash functions: longer bands collide less by chance.
    """
    best = None
    for rows in range(1, most_hashes + 1):
        bands = math.ceil(math.log(1 - recall) / math.log1p(-(similarity**rows)))
        if bands * rows <= most_hashes:
            best = bands, rows
    if best is None:
        raise ValueError("no banding of so few hash functions reaches this recall")
    return best


def _signatures(
    batches: Iterator[pa.RecordBatch], size: int, bands: int, rows: int
) -> Iterator[pa.RecordBatch]:
    rng = np.random.default_rng(7)
    factors = rng.integers(0, 1 << 31, bands * rows, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    shifts = rng.integers(0, 1 << 32, bands * rows, dtype=np.uint32)
    for batch in batches:
        words = np.zeros(len(batch), np.int64)
        found = np.zeros((len(batch), bands), np.int64)
        for start, end, data, offsets in text_blocks(batch.column("text")):
            hashes, first, counts = shingles(data, offsets, size)
            words[start:end] = counts
            full = np.flatnonzero(np.diff(first))
            if not len(full):
                continue
            low, heads = (hashes >> np.uint64(32)).astype(np.uint32), first[full]
            for band in range(bands):
                least = []
                for i in range(band * rows, band * rows + rows):
                    least.append(np.minimum.reduceat(low * factors[i] + shifts[i], heads))
                found[start + full, band] = combined([*least, np.full(len(full), band)]).view(np.int64)
        lists = pa.ListArray.from_arrays(np.arange(len(batch) + 1, dtype=np.int32) * bands, found.ravel())
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), batch.column("node"), pa.array(words), lists], ["id", "node", "words", "bands"]
        )


def shared_counts(texts: np.ndarray, hashes: np.ndarray, n: int) -> np.ndarray:
    """``n x n`` counts of the hashes that two texts have in common, given their distinct pairs.

    Rare hashes are counted pair by pair, frequent ones by matrix products.
    """
    order = np.lexsort((texts, hashes))
    texts, hashes = texts[order], hashes[order]
    common = np.zeros(n * n, np.float32)
    new = np.concatenate([[True], hashes[1:] != hashes[:-1]]) if len(hashes) else np.zeros(0, bool)
    run = np.cumsum(new) - 1
    often = np.bincount(run)[run] > 32 if len(run) else new
    t, r = texts[~often], run[~often]
    for gap in range(1, 32):
        same = r[gap:] == r[:-gap]
        if not same.any():
            break
        np.add.at(common, (t[:-gap] * n + t[gap:])[same], 1)
    common = common.reshape(n, n)
    common += common.T.copy()
    t, r = texts[often], run[often]
    heads = np.flatnonzero(np.concatenate([[True], r[1:] != r[:-1]])) if len(r) else r
    for i in range(0, len(heads), 2048):
        end = heads[i + 2048] if i + 2048 < len(heads) else len(r)
        part = slice(heads[i], end)
        has = np.zeros((n, min(2048, len(heads) - i)), np.float32)
        has[t[part], np.searchsorted(heads, np.arange(heads[i], end), "right") - 1 - i] = 1
        common += has @ has.T
    return common


def _compare(rows: list[dict], size: int, similarity: float) -> tuple[list, list, list]:
    """Links of one grid cell: per text its number of linked texts, copies included, and one linked text."""
    column = pa.array([r["text"] for r in rows], pa.large_binary())
    texts, hashes, sizes = [], [], np.zeros(len(rows))
    for start, _, data, offsets in text_blocks(column):
        found, first, _ = shingles(data, offsets, size)
        for i in range(len(first) - 1):
            own = np.unique(found[first[i] : first[i + 1]])
            sizes[start + i] = len(own)
            texts.append(np.full(len(own), start + i))
            hashes.append(own)
    common = shared_counts(np.concatenate(texts), np.concatenate(hashes), len(rows))
    linked = common >= similarity * 0.999 * (sizes[:, None] + sizes - common)
    a, b = np.nonzero(linked)
    shared = common[a, b].astype(np.float64)
    right = (shared / (sizes[a] + sizes[b] - shared) >= similarity) & (a != b)
    block = np.array([r["block"] for r in rows])
    if rows[0]["row"] != rows[0]["col"]:  # pairs within a block are compared in that block's own cell
        right &= block[a] != block[b]
    linked[:] = False
    linked[a[right], b[right]] = True
    links = linked @ np.array([r["copies"] for r in rows], np.float64)
    heads = smallest_reached(len(rows), a[right], b[right])
    some = np.flatnonzero(linked.any(axis=1))
    return [rows[i]["node"] for i in some], [int(links[i]) for i in some], [rows[heads[i]]["node"] for i in some]


def _verify(batches: Iterator[pa.RecordBatch], size: int, similarity: float) -> Iterator[pa.RecordBatch]:
    def result(rows: list[dict]) -> pa.RecordBatch:
        nodes, links, heads = _compare(rows, size, similarity)
        return pa.RecordBatch.from_arrays(
            [pa.array(nodes, pa.binary()), pa.array(links, pa.int64()), pa.array(heads, pa.binary())],
            ["node", "links", "head"],
        )

    cell, rows = None, []
    for batch in batches:
        for row in batch.to_pylist():
            key = row["team"], row["row"], row["col"]
            if key != cell:
                if len(rows) > 1:
                    yield result(rows)
                cell, rows = key, []
            if not rows or rows[-1]["node"] != row["node"]:
                rows.append(row)
    if len(rows) > 1:
        yield result(rows)


def text_node(text: Column) -> Column:
    """Digest that equal texts share; null for a text without words."""
    return F.when(text.rlike(r"[^\x20\x09-\x0D]"), F.unhex(F.md5(text)))


def near_duplicates(
    docs: DataFrame,
    id: str = "doc_id",
    text: str = "text",
    size: int = SHINGLE_WORDS,
    similarity: float = SIMILARITY,
    recall: float = RECALL,
) -> DataFrame:
    """Classes of texts linked by a Jaccard similarity of at least ``similarity``.

    Returns one row per row of ``docs``: ``id``, ``node`` (binary digest of the
    text; null without words), ``class_id`` (smallest id of all texts reachable
    by links) and ``n_links`` (other rows linked directly, exact copies
    included). Similarity is that of the sets of ``size``-word shingles; texts
    of fewer words have one shingle, all their words. A null text, or one
    without words, links with nothing and keeps its own id as class. Repeated
    rows are copies of each other; a null id counts as larger than any other.
    Columns of ``docs`` other than the two named play no part.
    """
    bands, rows = choose_bands(similarity, recall)
    texts = docs.select(
        F.col(id).alias("id"), text_node(F.col(text)).alias("node"), F.concat(F.lit("\n"), F.col(text)).alias("text")
    )
    id_type = docs.schema[id].dataType.simpleString()
    signed = staged(
        texts.mapInArrow(
            partial(_signatures, size=size, bands=bands, rows=rows),
            f"id {id_type}, node binary, words bigint, bands array<bigint>",
        ),
        "near_text/signatures",
    )

    # Exact copies become one node; texts that share a band hang on the band's smallest node.
    nodes = (
        signed.where("node is not null")
        .groupBy("node")
        .agg(F.min("id").alias("id"), F.count("*").alias("copies"), F.first("words").alias("words"), F.first("bands").alias("bands"))
    )
    nodes = staged(nodes, "near_text/nodes")
    banded = nodes.select("node", F.explode("bands").alias("band"))
    leads = banded.groupBy("band").agg(F.min("node").alias("lead"), F.count("*").alias("n")).where("n > 1")
    candidates = banded.join(leads, "band").select(F.col("node").alias("a"), F.col("lead").alias("b"))
    teams = staged(connected_components(candidates, "near_text/candidates"), "near_text/teams")

    # A team that is too large for a task is cut into blocks; each pair of blocks is a grid cell.
    members = teams.withColumnRenamed("component", "team").join(nodes.drop("bands"), "node")
    blocks = members.groupBy("team").agg(
        F.ceil(F.greatest(F.count("*") / BLOCK_TEXTS, F.sum("words") / BLOCK_WORDS)).alias("blocks")
    )
    members = members.join(blocks, "team").withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
    chosen = members.select("id", "node", "copies", "team", "block", "blocks")
    found = (
        texts.join(chosen.withColumnRenamed("id", "own").withColumnRenamed("node", "of"), F.expr("node = of and id <=> own"))
        .select("text", "node", "copies", "team", "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
        .select("*", F.least("block", "other").alias("row"), F.greatest("block", "other").alias("col"))
        .drop("other")
        .repartition("team", "row", "col")
        .sortWithinPartitions("team", "row", "col", "node")
    )
    links = staged(
        found.mapInArrow(
            partial(_verify, size=size, similarity=similarity), "node binary, links bigint, head binary"
        ),
        "near_text/links",
    )

    classes = linked_classes(signed, nodes, links, "near_text/classes")
    return classes.select(F.col("id").alias(id), "node", "class_id", "n_links")


def without_near_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row of each class of near-duplicate texts: that of the smallest id.

    All columns stay as they are. Rows whose text has no words all stay.
    """
    kept = near_duplicates(docs, id, text).where(f"node is not null and class_id <=> `{id}`")
    kept = kept.select(F.col(id).alias("id"), F.col("node").alias("kept")).distinct()
    rows, name = numbered(docs)
    rows = rows.withColumn("node", text_node(F.col(name[text])))
    single = rows.join(kept, F.expr(f"node = kept and {name[id]} <=> id"), "left_semi").dropDuplicates([name[id], "node"])
    return single.unionAll(rows.where("node is null")).drop("node").toDF(*docs.columns)

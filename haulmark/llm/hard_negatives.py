"""Hard negatives: rows of another label that score nearly as high as a positive.

Scores are exact inner products of whole numbers, by the method of the Four
Russians. A row's components are stored as bit planes, each packed into a byte
for eight dimensions. For every anchor and eight dimensions a table holds the
sums of all 256 subsets of its components, so one lookup adds eight products
of a plane; shifting and adding the planes gives the score.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from haulmark.llm.blocks import finite_components, highest, matching_ids, meet, packed, smallest_kind, whole_components

#: Rows a block; anchors whose tables lie side by side.
ANCHOR_BLOCK, ROW_BLOCK, TOGETHER = 1024, 8192, 32


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Lists of whole numbers as rows of a matrix, filled up with zeros to a multiple of eight."""
    lists = vectors.combine_chunks()
    sizes = np.diff(lists.offsets.to_numpy())
    matrix = np.zeros((len(lists), -(-max(1, sizes.max(initial=0)) // 8) * 8), np.int64)
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return matrix


def bit_planes(matrix: np.ndarray) -> np.ndarray:
    """Two's-complement bits of a matrix as bytes ``[plane, eight dimensions, row]``; the first plane holds the signs."""
    count = int(max(matrix.max(initial=0), -1 - matrix.min(initial=0))).bit_length() + 1
    planes = (matrix >> np.arange(count - 1, -1, -1)[:, None, None]) & 1
    return np.ascontiguousarray(np.packbits(planes.astype(np.uint8), axis=2, bitorder="little").transpose(0, 2, 1))


def subset_sums(anchors: np.ndarray, kind: type) -> np.ndarray:
    """Tables ``[eight dimensions, subset, anchor]`` with the sum of every subset of eight components."""
    parts = anchors.T.reshape(-1, 8, len(anchors)).astype(kind)
    sums = np.zeros((len(parts), 256, len(anchors)), kind)
    for bit in range(8):
        sums[:, 1 << bit : 2 << bit] = sums[:, : 1 << bit] + parts[:, bit, None]
    return sums


def scores(sums: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """Inner products ``[row, anchor]`` of rows in bit planes with anchors in subset sums."""
    total = np.zeros((planes.shape[2], sums.shape[2]), sums.dtype)
    looked_up = np.empty_like(total)
    for number, plane in enumerate(planes):
        total <<= 1
        for part, subsets in zip(sums, plane, strict=False):  # dimensions that one side lacks count as zero
            np.take(part, subsets, axis=0, out=looked_up, mode="clip")
            total += looked_up
        if number == 0:  # the sign weighs negative
            np.negative(total, out=total)
    return total


def _encoded(table: pa.Table) -> pa.Table:
    """A block of rows by id, their vectors as bit planes of one byte string a row."""
    table = table.sort_by("id")
    planes = bit_planes(_matrix(table["vector"]))
    count, parts, rows = planes.shape
    flat = pa.FixedSizeBinaryArray.from_buffers(
        pa.binary(count * parts), rows, [None, pa.py_buffer(np.ascontiguousarray(planes.transpose(2, 0, 1)))]
    )
    return table.drop(["vector"]).append_column("planes", flat).append_column("parts", pa.array(np.full(rows, parts)))


def _scored(query: dict, block: pa.Table, same: bool) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(anchor's place, rows' places, scores)`` of every anchor with all other rows of its label, or of other labels."""
    anchors, parts = query["block"], block["parts"][0].as_py()
    planes = np.frombuffer(block["planes"].combine_chunks().buffers()[1], np.uint8).reshape(len(block), -1, parts)
    planes = np.ascontiguousarray(planes.transpose(1, 2, 0))
    vectors = _matrix(anchors["vector"])
    # A partial sum is at most the anchor's absolute sum times the planes' weight.
    kind = smallest_kind(int(np.abs(vectors.astype(np.float64)).sum(axis=1).max() + 1) << len(planes))
    ours, theirs = matching_ids(anchors["id"], block["id"])
    names = {label: i for i, label in enumerate(sorted(set(anchors["label"].to_pylist())))}
    label = np.array([names[x] for x in anchors["label"].to_pylist()])
    labels = np.array([names.get(x, -1) for x in block["label"].to_pylist()])
    for name in names.values():
        rows = np.flatnonzero((labels == name) == same)
        own = np.flatnonzero(label == name)
        for low in range(0, len(own) if len(rows) else 0, TOGETHER):
            places = own[low : low + TOGETHER]
            total = scores(subset_sums(vectors[places], kind), planes[:, :, rows])
            for column, place in enumerate(places):
                others = theirs[rows] != ours[place]
                yield int(place), rows[others], total[others, column]


def _positives(query: dict, block: pa.Table, k: int) -> pa.Table:
    anchors, rows, found = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for place, others, each in _scored(query, block, same=True):
        best = highest(each, k)
        anchors.append(np.full(len(best), place))
        rows.append(others[best])
        found.append(each[best].astype(np.int64))
    anchors = np.concatenate(anchors)
    ids = block["id"].take(pa.array(np.concatenate(rows)))
    return pa.table({"number": np.full(len(anchors), query["number"], np.int32), "place": anchors, "id": ids, "score": np.concatenate(found)})


def _negatives(query: dict, block: pa.Table, k: int, least: int) -> pa.Table:
    wanted: dict[int, list] = {}
    for positive in query["positives"]:
        wanted.setdefault(positive["place"], []).append(positive)
    rows, columns = [np.zeros(0, np.int64)], {"anchor": [], "positive_id": [], "positive_rank": [], "positive_score": [], "score": []}
    for place, others, each in _scored(query, block, same=False):
        for positive in wanted.get(place, []):
            top = positive["score"]
            near = np.flatnonzero((each <= top) & (each >= -(-least * top // 100)))
            best = near[highest(each[near], k)]
            rows.append(others[best])
            values = (place, positive["id"], positive["rank"], top)
            for name, value in zip(columns, values, strict=False):
                columns[name].extend([value] * len(best))
            columns["score"].extend(each[best].tolist())
    ids, anchors = block["id"].take(pa.array(np.concatenate(rows))), pa.array(columns.pop("anchor"), pa.int64())
    return pa.table(
        {
            "anchor": pa.array((np.int64(query["number"]) << 32) + anchors.to_numpy()),
            "anchor_id": query["block"]["id"].take(anchors),
            "positive_id": pa.array(columns["positive_id"], ids.type),
            "positive_rank": pa.array(columns["positive_rank"], pa.int32()),
            "positive_score": pa.array(columns["positive_score"], pa.int64()),
            "id": ids,
            "score": pa.array(columns["score"], pa.int64()),
        }
    )


def hard_negatives(
    anchors: DataFrame,
    rows: DataFrame,
    id: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    scale: int = 256,
    positives: int = 5,
    negatives: int = 5,
    least: int = 80,
) -> DataFrame:
    """For each anchor and each of its best ``positives``, the best ``negatives`` that come close to it.

    Scores are inner products of components times ``scale``, rounded down. An
    anchor's positives are the other rows of its label with the highest scores;
    a positive's negatives are the rows of other labels that score at most as
    high as it and at least ``least`` percent of that. Equal scores go by
    smaller id. Returns ``anchor_id, positive_id, rank, negative_id,
    positive_score, negative_score``, ranks from 1 within a positive.

    Rows without an id or a label take no part, nor those whose vector is null
    or holds a null or non-finite component; missing components of shorter
    vectors count as zero. A row with the anchor's id is never its positive or
    negative. Repeated rows are found, or answered, as often as they occur.
    """

    def side(df: DataFrame) -> DataFrame:
        named = df.select(F.col(id).alias("id"), F.col(label).alias("label"), F.col(vector).cast("array<double>").alias("vector"))
        usable = named.where(F.expr("id is not null and label is not null") & finite_components(F.col("vector")))
        return usable.withColumn("vector", whole_components(F.col("vector"), scale))

    id_type = rows.schema[id].dataType.simpleString()
    ours = packed(side(anchors), ANCHOR_BLOCK, "hard_negatives/anchors")
    theirs = packed(side(rows), ROW_BLOCK, "hard_negatives/rows", _encoded)
    order = [F.desc("score"), F.col("id")]
    rank = F.row_number().over(Window.partitionBy("number", "place").orderBy(*order))
    best = (
        meet(ours, theirs, partial(_positives, k=positives), f"number int, place bigint, id {id_type}, score bigint")
        .withColumn("rank", rank)
        .where(F.col("rank") <= positives)
    )
    # At most ANCHOR_BLOCK * positives entries a block.
    listed = best.groupBy("number").agg(F.collect_list(F.struct("place", "id", "score", "rank")).alias("positives"))
    found = meet(
        (ours[0].join(listed, "number"), ours[1]),
        theirs,
        partial(_negatives, k=negatives, least=least),
        f"anchor bigint, anchor_id {id_type}, positive_id {id_type}, positive_rank int, positive_score bigint, id {id_type}, score bigint",
    )
    rank = F.row_number().over(Window.partitionBy("anchor", "positive_rank").orderBy(*order))
    return (
        found.withColumn("rank", rank)
        .where(F.col("rank") <= negatives)
        .select(
            "anchor_id",
            "positive_id",
            "rank",
            F.col("id").alias("negative_id"),
            "positive_score",
            F.col("score").alias("negative_score"),
        )
    )

"""Compare a set of query rows with all rows of a table, block by block.

Both sides are packed into blocks of a bounded number of rows. Each query
block meets each row block once, in a group of its own, so no task holds more
than two blocks and a lost task repeats one meeting. Only packed blocks are
shuffled, never single rows or pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulmark.llm.staging import staged


def finite_components(vector: Column) -> Column:
    """Whether an array of doubles is not null and holds only finite numbers."""
    return vector.isNotNull() & F.forall(
        vector, lambda x: F.coalesce((F.abs(x) < float("inf")) & ~F.isnan(x), F.lit(False))
    )


def whole_components(vector: Column, scale: int) -> Column:
    """Every component times ``scale``, rounded down to a whole number."""
    return F.transform(vector, lambda x: F.floor(x * scale))


def smallest_kind(bound: int) -> type[np.signedinteger]:
    """The narrower of two integer types that holds sums up to ``bound`` exactly."""
    if bound >= 2**63:
        raise OverflowError("scores do not fit 64-bit integers")
    return np.int32 if bound < 2**31 else np.int64


def highest(scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, by partition selection; of equal scores the first places win."""
    if len(scores) <= k:
        return np.arange(len(scores))
    least = np.partition(scores, len(scores) - k)[len(scores) - k]
    above = np.flatnonzero(scores > least)
    return np.concatenate([above, np.flatnonzero(scores == least)[: k - len(above)]])


def matching_ids(queries: pa.ChunkedArray, rows: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """A number for the id of every query and of every row, equal where the ids are."""
    coded = rows.combine_chunks().dictionary_encode()
    ours = pc.fill_null(pc.index_in(queries, value_set=coded.dictionary), -1)
    return ours.to_numpy(), coded.indices.to_numpy()


def to_bytes(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def from_bytes(block: bytes) -> pa.Table:
    return pa.ipc.open_stream(block).read_all().combine_chunks()


def _pack(batches: Iterator[pa.RecordBatch], encode: Callable[[pa.Table], pa.Table] | None) -> Iterator[pa.RecordBatch]:
    kept = list(batches)
    if sum(map(len, kept)):
        table = pa.Table.from_batches(kept)
        yield pa.RecordBatch.from_arrays([pa.array([to_bytes(encode(table) if encode else table)], pa.binary())], ["block"])


def packed(rows: DataFrame, size: int, job: str, encode: Callable[[pa.Table], pa.Table] | None = None) -> tuple[DataFrame, int]:
    """``rows`` as a written table ``number, block`` of about ``size`` rows a block, and the number of blocks.

    Rows are dealt in turn, so copies and hot keys spread over all blocks.
    ``encode`` may change what a block holds.
    """
    count = max(1, -(-rows.count() // size))
    blocks = rows.repartition(count).mapInArrow(partial(_pack, encode=encode), "block binary")
    return staged(blocks.select(F.spark_partition_id().alias("number"), "block"), job), count


def meet(
    queries: tuple[DataFrame, int], rows: tuple[DataFrame, int], compare: Callable[[dict, pa.Table], pa.Table], schema: str
) -> DataFrame:
    """What ``compare(query block's row, row block)`` returns for every pair of blocks.

    ``queries`` may have columns beside ``number`` and ``block``; the
    comparison gets all of them, with the block unpacked.
    """

    def cell(ours: pa.Table, theirs: pa.Table) -> pa.Table:
        if not len(ours) or not len(theirs):
            return pa.schema([]).empty_table()
        query = ours.to_pylist()[0]
        return compare(query | {"block": from_bytes(query["block"])}, from_bytes(theirs["block"][0].as_py()))

    (left, n_left), (right, n_right) = queries, rows
    left = left.withColumn("cell", F.explode(F.sequence(F.lit(0), F.lit(n_right - 1)))).groupBy("number", "cell")
    right = right.withColumnRenamed("number", "cell").withColumn("number", F.explode(F.sequence(F.lit(0), F.lit(n_left - 1))))
    return left.cogroup(right.groupBy("number", "cell")).applyInArrow(cell, schema)

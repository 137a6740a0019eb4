"""Packing texts for training in length buckets that need the least padding.

A dynamic program over the histogram of all lengths places the bucket limits.
Inside a bucket, texts padded to its limit form batches of a fixed token budget.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from haulmark.llm.staging import staged
from haulmark.llm.token_spans import load_encoding

MAX_LENGTH = 2048
BUCKETS = 8
BATCH_BUDGET = 65_536

#: Sequences of a bucket are numbered in random parts of about so many rows.
PART_ROWS = 50_000


def cut_points(starts: np.ndarray, text: bytes, max_length: int) -> tuple[list[int], list[int]]:
    """Where the pieces of a text end, and how many tokens each has, at most ``max_length``.

    ``starts`` are the first bytes of the text's tokens. Pieces end between
    characters; a token that runs over such an end counts where it starts.
    """
    ends, lengths, at = [], [], 0
    while len(starts) - at > max_length:
        end = int(starts[at + max_length])
        while text[end] & 0xC0 == 0x80:
            end -= 1
        after = int(np.searchsorted(starts, end))
        ends.append(end)
        lengths.append(after - at)
        at = after
    return [*ends, len(text)], [*lengths, len(starts) - at]


def _cut(batches: Iterator[pa.RecordBatch], max_length: int, ranks: str | None) -> Iterator[pa.RecordBatch]:
    encoding, widths = load_encoding(ranks)
    for batch in batches:
        rows, pieces, texts, lengths = [], [], [], []
        for row, value in enumerate(batch.column("text").cast(pa.large_binary())):
            text = (value.as_py() or b"").decode("utf-8", "replace")
            raw = text.encode()
            if not raw.strip():
                continue
            tokens = encoding.encode_to_numpy(text, disallowed_special=())
            ends, counts = [len(raw)], [len(tokens)]
            if len(tokens) > max_length:
                ends, counts = cut_points(np.cumsum(widths[tokens]) - widths[tokens], raw, max_length)
            rows += [row] * len(ends)
            pieces += range(len(ends))
            texts += [raw[low:high] for low, high in zip([0, *ends], ends, strict=False)]
            lengths += counts
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("id").take(pa.array(rows, pa.int64())),
                pa.array(pieces, pa.int32()),
                pa.array(texts, pa.binary()).cast(pa.string()),
                pa.array(lengths, pa.int64()),
            ],
            ["id", "piece", "text", "length"],
        )


def pieces(docs: DataFrame, id: str, text: str, max_length: int = MAX_LENGTH, ranks: str | None = None) -> DataFrame:
    """Texts cut into pieces of at most ``max_length`` tokens: ``id, piece, text, length``.

    Every text is encoded once, as a whole. Its pieces, joined, are the text
    again. Texts without words give none. ``max_length`` is at least 4, as one
    character may take so many tokens.
    """
    if max_length < 4:
        raise ValueError("max_length must be at least 4 tokens")
    id_type = docs.schema[id].dataType.simpleString()
    return docs.select(F.col(id).alias("id"), F.col(text).alias("text")).mapInArrow(
        partial(_cut, max_length=max_length, ranks=ranks), f"id {id_type}, piece int, text string, length bigint"
    )


def best_limits(lengths: np.ndarray, counts: np.ndarray, buckets: int = BUCKETS) -> list[int]:
    """Bucket limits with the least total padding, ascending; the last is the greatest length.

    ``lengths`` ascend. Bucket ``(i, j]`` pads each of its texts to
    ``lengths[j]``; the program extends the best split into k - 1 buckets by a
    k-th one.
    """
    n = len(lengths)
    if not n:
        return []
    total = np.concatenate([[0], np.cumsum(counts.astype(np.float64))])
    cost = np.full(n + 1, np.inf)
    cost[0] = 0
    cuts = []
    for _ in range(min(buckets, n)):
        new, cut = np.full(n + 1, np.inf), np.zeros(n + 1, np.int64)
        for j in range(1, n + 1):
            tried = cost[:j] + lengths[j - 1] * (total[j] - total[:j])
            cut[j] = np.argmin(tried)
            new[j] = tried[cut[j]]
        cost, cuts = new, [*cuts, cut]
    limits, at = [], n
    for cut in reversed(cuts):
        limits.append(int(lengths[at - 1]))
        at = cut[at]
    return limits[::-1]


def pack(
    docs: DataFrame,
    id: str = "doc_id",
    text: str = "text",
    max_length: int = MAX_LENGTH,
    buckets: int = BUCKETS,
    budget: int = BATCH_BUDGET,
    seed: int = 5,
    ranks: str | None = None,
) -> DataFrame:
    """Assign every piece of every text to a batch.

    Returns ``id, piece, text, length, bucket, part, batch``: texts longer than
    ``max_length`` tokens are cut into pieces, ``bucket`` is the length to which
    a piece is padded, and pieces that agree in ``bucket, part, batch`` form a
    batch of at most ``budget`` padded tokens. Length counts tokens of the whole
    text's encoding, whose rank file is ``ranks`` or the one in the folder that
    TOKENIZER_DIR names. Texts that are null or have no words are in no batch;
    repeated rows are packed as often as they occur.
    """
    cut = staged(pieces(docs, id, text, max_length, ranks), "packing/pieces")

    # At most max_length rows, whatever the corpus.
    histogram = cut.groupBy("length").agg(F.count("*").alias("n")).orderBy("length").collect()
    lengths, counts = np.array([r[0] for r in histogram], np.int64), np.array([r[1] for r in histogram], np.int64)
    limits = best_limits(lengths, counts, buckets)
    bucket, parts, low = F.lit(None).cast("long"), F.lit(1), 0
    for limit in reversed(limits):
        bucket = F.when(F.col("length") <= limit, F.lit(limit).cast("long")).otherwise(bucket)
    for limit in limits:
        rows = int(counts[(lengths > low) & (lengths <= limit)].sum())
        parts = F.when(F.col("bucket") == limit, -(-rows // PART_ROWS)).otherwise(parts)
        low = limit

    chance = F.xxhash64(F.lit(seed), "id", "piece")
    placed = cut.withColumn("bucket", bucket).withColumn("part", F.pmod(F.shiftright(chance, 20), parts))
    place = F.row_number().over(Window.partitionBy("bucket", "part").orderBy(chance, "id", "piece")) - 1
    room = F.greatest(F.lit(1), F.floor(F.lit(budget) / F.col("bucket")))
    return placed.withColumn("batch", F.floor(place / room)).select(
        F.col("id").alias(id), "piece", "text", "length", "bucket", "part", "batch"
    )

"""Token counts of the parts of a document, from one encoding of the whole.

Encoding parts on their own gives other tokens at their edges than the model
will see. Here the whole document is encoded once, its tokens' byte spans are
joined with the spans of its parts, and every token counts for exactly one part.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RANKS_FILE = "byte_bpe_50k.tiktoken"
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=2)
def load_encoding(path: str | None = None) -> tuple[tiktoken.Encoding, np.ndarray]:
    """A byte-level encoding from a rank file, and the number of bytes of each of its tokens.

    Without a path, the rank file is the one in the folder that TOKENIZER_DIR names.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    widths = np.zeros(max(ranks.values()) + 1, np.int64)
    widths[list(ranks.values())] = [len(token) for token in ranks]
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}), widths


def allocate(token_ends: np.ndarray, part_ends: np.ndarray) -> np.ndarray:
    """Tokens per part, given ascending end offsets of tokens and parts over the same bytes.

    A token inside a part counts there. One that crosses a boundary counts for
    the part that holds most of its bytes, the earliest one if several do.
    """
    if not len(part_ends):
        return np.zeros(0, np.int64)
    starts = np.concatenate([[0], token_ends[:-1]])
    first, last = np.searchsorted(part_ends, starts, "right"), np.searchsorted(part_ends, token_ends, "left")
    counts = np.bincount(first[first == last], minlength=len(part_ends))
    for i in np.flatnonzero(first != last):
        edges = np.clip(part_ends[first[i] : last[i] + 1], starts[i], token_ends[i])
        counts[first[i] + np.argmax(np.diff(edges, prepend=starts[i]))] += 1
    return counts


def _count(batches: Iterator[pa.RecordBatch], path: str | None) -> Iterator[pa.RecordBatch]:
    encoding, widths = load_encoding(path)
    for batch in batches:
        lists = batch.column("parts")
        texts = pc.fill_null(lists.values.cast(pa.large_binary()), b"")
        bounds = np.asarray(lists.offsets)
        ends = np.cumsum(np.asarray(pc.binary_length(texts)))
        before = np.concatenate([[0], ends])
        whole = memoryview(pa.py_buffer(b"")) if not len(texts) else memoryview(texts.buffers()[2] or b"")
        shift = int(np.frombuffer(texts.buffers()[1], np.int64)[texts.offset]) if len(texts) else 0
        counts = np.zeros(len(texts), np.int64)
        for low, high in zip(bounds[:-1], bounds[1:], strict=True):
            begin, end = int(before[low]), int(before[high])
            if begin < end:
                text = bytes(whole[shift + begin : shift + end]).decode("utf-8", "surrogateescape")
                tokens = encoding.encode_to_numpy(text, disallowed_special=())
                counts[low:high] = allocate(np.cumsum(widths[tokens]), ends[low:high] - begin)
        base = int(bounds[0])
        found = pa.ListArray.from_arrays(pa.array(bounds - base, pa.int32()), pa.array(counts[base : int(bounds[-1])]))
        yield pa.RecordBatch.from_arrays([batch.column("id"), lists, found], ["id", "parts", "tokens"])


def lines(text: Column) -> Column:
    """The lines of a text, each with the line feed that ends it."""
    return F.split(text, r"(?<=\n)")


def part_tokens(docs: DataFrame, parts: Column, id: str = "doc_id", ranks: str | None = None) -> DataFrame:
    """Tokens of every part of every document: ``id, part, n_chars, n_tokens``.

    ``parts`` is an array of strings that joined make up the document, such as
    ``lines(text)`` or ``array(title, body)``. ``part`` counts from 0; null and
    empty parts have no tokens, and a document whose array is null or empty has
    no row. Repeated rows stay repeated. ``ranks`` is a rank file that every
    executor can open, by default the one in the folder that TOKENIZER_DIR names.
    """
    id_type = docs.schema[id].dataType.simpleString()
    counted = docs.select(F.col(id).alias("id"), parts.alias("parts")).where("size(parts) > 0").mapInArrow(
        partial(_count, path=ranks), f"id {id_type}, parts array<string>, tokens array<bigint>"
    )
    each = counted.select("id", F.posexplode(F.arrays_zip("parts", "tokens")).alias("part", "of"))
    return each.select(
        F.col("id").alias(id),
        "part",
        F.coalesce(F.length("of.parts"), F.lit(0)).alias("n_chars"),
        F.col("of.tokens").alias("n_tokens"),
    )

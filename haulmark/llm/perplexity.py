"""Quality rules and the perplexity of texts under two models of the whole corpus.

A Kneser-Ney model of characters judges spelling, the model of ``word_pairs``
wording and word order. The character model's units are bytes folded into 64 symbols, so a four-gram hashes into
24 bits without collisions and the model has a proven largest size, whatever
the corpus. Spark counts the four-grams of all texts; the counts become sorted
arrays of hashes and probabilities that every task receives.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulmark.llm.staging import staged
from haulmark.llm.text_arrays import SPACES, text_blocks
from haulmark.llm.word_pairs import surprises

SYMBOLS, ORDER = 64, 4
FENCE = 3.0
LEAST_WORDS = 50

#: Letters without case, white space, digits, sentence marks, other ASCII, first bytes of
#: longer characters by length, and their following bytes without the case of Latin letters.
_SYMBOL = np.zeros(256, np.uint32)
_SYMBOL[:128] = 29
_SYMBOL[SPACES] = 26
_SYMBOL[ord("0") : ord("9") + 1] = 27
_SYMBOL[[ord(c) for c in ".,;:?'-"]] = 28
_SYMBOL[ord("a") : ord("z") + 1] = _SYMBOL[ord("A") : ord("Z") + 1] = np.arange(26)
_SYMBOL[128:192] = 32 + np.arange(64) % 32
_SYMBOL[192:224], _SYMBOL[224:] = 30, 31

_SIGNS = np.zeros(256, bool)
_SIGNS[[ord(c) for c in "#*$%&|<>"]] = True


@dataclass
class KneserNey:
    """Interpolated four-gram model.

    ``hashes`` (sorted) and ``shares`` hold what seen four-grams have of their
    context's probability; ``rest`` is what a context leaves to the lower
    order, whose probabilities by three-gram are ``lower``.
    """

    hashes: np.ndarray
    shares: np.ndarray
    rest: np.ndarray
    lower: np.ndarray

    def bits(self) -> np.ndarray:
        """``-log2 p`` of every four-gram, spread out by hash for lookups in constant time."""
        table = np.repeat(self.rest, SYMBOLS).reshape(SYMBOLS, -1)
        table *= self.lower
        table = table.reshape(-1)
        table[self.hashes] += self.shares
        return np.negative(np.log2(table, out=table), out=table)


def _discounted(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Counts less their modified Kneser-Ney discount, and the discounts."""
    n1, n2, n3, n4 = (float(max(1, np.count_nonzero(counts == k))) for k in (1, 2, 3, 4))
    y = n1 / (n1 + 2 * n2)
    steps = np.clip([0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3], 0.05, [1, 0.95, 1.9, 2.85])
    taken = np.where(counts > 0, steps[np.minimum(counts, 3).astype(np.int64)], 0)
    return counts - taken, taken


def fit(hashes: np.ndarray, counts: np.ndarray) -> KneserNey:
    """The model of all four-grams' ascending hashes and counts.

    The highest order uses the counts, each lower one the number of different
    symbols seen before an n-gram.
    """
    lower, grams = np.full(1, 1 / SYMBOLS), [hashes]
    for order in range(ORDER - 1, 0, -1):
        grams.append(np.unique(grams[-1] % SYMBOLS**order))
    for order in range(1, ORDER):
        longer = grams[ORDER - order - 1]
        seen = np.bincount(longer % SYMBOLS**order, minlength=SYMBOLS**order)
        left, taken = _discounted(seen)
        by_context = np.maximum(1, seen.reshape(-1, SYMBOLS).sum(axis=1))
        unseen = seen.reshape(-1, SYMBOLS).sum(axis=1) == 0
        rest = np.where(unseen, 1, taken.reshape(-1, SYMBOLS).sum(axis=1) / by_context)
        below = np.tile(lower.reshape(-1, SYMBOLS) if order > 1 else np.full((1, SYMBOLS), lower[0]), (SYMBOLS if order > 1 else 1, 1))
        lower = (left.reshape(-1, SYMBOLS) / by_context[:, None] + rest[:, None] * below).reshape(-1)
    left, taken = _discounted(counts)
    context = hashes // SYMBOLS
    total = np.bincount(context, counts, SYMBOLS ** (ORDER - 1))
    rest = np.where(total > 0, np.bincount(context, taken, len(total)) / np.maximum(total, 1), 1)
    return KneserNey(
        hashes.astype(np.uint32), (left / total[context]).astype(np.float32), rest.astype(np.float32), lower.astype(np.float32)
    )


def _four_grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Four-gram hash ending at every byte, and which bytes end one within their text."""
    low = _SYMBOL[data]
    hashed = low.copy()
    for back in range(1, ORDER):
        hashed[back:] += low[:-back] << np.uint32(6 * back)
    whole = np.ones(len(data) + ORDER, bool)
    for ahead in range(ORDER - 1):
        whole[offsets[:-1] + ahead] = False
    return hashed, whole[: len(data)]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(SYMBOLS**ORDER, np.uint32)
    for batch in batches:
        for _, _, data, offsets in text_blocks(batch.column("text")):
            hashed, whole = _four_grams(data, offsets)
            found, times = np.unique(hashed[whole], return_counts=True)
            counts[found] += times.astype(np.uint32)
    found = np.flatnonzero(counts)
    for low in range(0, len(found), 100_000):
        part = found[low : low + 100_000]
        yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(counts[part].astype(np.int64))], ["hash", "n"])


def _padded(text: Column) -> Column:
    """A start symbol for each symbol of context; also keeps words of different texts apart."""
    return F.concat(F.lit("\n" * (ORDER - 1)), text)


def train(docs: DataFrame, text: str = "text") -> KneserNey:
    """Count the four-grams of every whole text of ``docs`` and fit the model."""
    counted = docs.select(_padded(F.col(text)).alias("text")).mapInArrow(_count, "hash bigint, n bigint")
    rows = counted.groupBy("hash").agg(F.sum("n").alias("n")).toArrow()  # at most 64**4 rows
    hashes, counts = rows["hash"].to_numpy(), rows["n"].to_numpy()
    order = np.argsort(hashes)
    return fit(hashes[order], counts[order])


def _repeats(words: list[bytes]) -> int:
    """Words within three-word windows that occur more than once."""
    windows = list(zip(words, words[1:], words[2:], strict=False))
    times = Counter(windows)
    if len(times) == len(windows):
        return 0
    covered = np.zeros(len(words), bool)
    again = np.flatnonzero([times[w] > 1 for w in windows])
    for ahead in range(3):
        covered[again + ahead] = True
    return int(covered.sum())


def _measures(batches: Iterator[pa.RecordBatch], model: Broadcast) -> Iterator[pa.RecordBatch]:
    bits = model.value.bits()
    for batch in batches:
        n = len(batch)
        words, chars, signs, lines, repeats = (np.zeros(n, np.int64) for _ in range(5))
        surprise = np.zeros(n)
        for start, end, data, offsets in text_blocks(batch.column("text")):
            full = np.flatnonzero(np.diff(offsets))
            if len(full):
                heads, rows = offsets[full], start + full
                hashed, whole = _four_grams(data, offsets)
                each = np.where(whole, bits[hashed], 0)
                surprise[rows] = np.add.reduceat(each, heads, dtype=np.float64) / np.maximum(1, np.add.reduceat(whole, heads, dtype=np.int64))
                chars[rows] = np.add.reduceat(~SPACES[data] & ((data & 0xC0) != 0x80), heads, dtype=np.int64)
                signs[rows] = np.add.reduceat(_SIGNS[data], heads, dtype=np.int64)
            raw = data.tobytes()
            for i in range(end - start):
                text = raw[offsets[i] : offsets[i + 1]]
                split = text.split()
                words[start + i], repeats[start + i] = len(split), _repeats(split)
                filled = [x for x in text.split(b"\n") if x and not x.isspace()]
                lines[start + i] = len(filled) - len(set(filled))
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in ("key", "id", "lang")), *map(pa.array, (words, chars, signs, lines, repeats, surprise))],
            ["key", "id", "lang", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "bits"],
        )


def judge(docs: DataFrame, id: str = "doc_id", text: str = "text", lang: str = "lang", fence: float = FENCE) -> DataFrame:
    """Quality figures of every text and whether it stays.

    Returns ``id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, kept, perplexity, low, high, word_perplexity, word_low,
    word_high``. A text fails the base rules with
    fewer than 50 words or when over half of its words lie in repeated
    three-word windows. The others stay when their perplexity per symbol is
    within the band of their language: ``fence`` interquartile ranges around
    the middle half of its texts, on a log scale. The same holds for their
    perplexity per word, whose band reaches on either side by twice ``fence``
    times the distance from median to quartile, as texts with copies in the
    corpus pull one side far out. A null language is one of its
    own; null and empty texts have no words and fail. Repeated rows are judged
    alike.
    """
    model = docs.sparkSession.sparkContext.broadcast(train(docs, text))
    id_type = docs.schema[id].dataType.simpleString()
    key = F.xxhash64(F.col(id), F.col(text))
    measures = docs.select(
        key.alias("key"), F.col(id).alias("id"), F.col(lang).cast("string").alias("lang"), _padded(F.col(text)).alias("text")
    ).mapInArrow(
        partial(_measures, model=model),
        f"key bigint, id {id_type}, lang string, n_words bigint, word_chars bigint, n_symbols bigint, "
        "n_dup_lines bigint, n_repeat_words bigint, bits double",
    )
    measured = staged(
        measures.join(surprises(docs, key, text).withColumnRenamed("bits", "word_bits"), "key")
        .drop("key")
        .withColumn("base_failed", F.expr(f"n_words < {LEAST_WORDS} or 100 * n_repeat_words > 50 * n_words")),
        "perplexity/measures",
    )
    quarters = (
        measured.where("not base_failed")
        .groupBy(F.col("lang").alias("of"))
        .agg(F.percentile_approx("bits", [0.25, 0.75], 1000).alias("q"), F.percentile_approx("word_bits", [0.25, 0.5, 0.75], 1000).alias("w"))
    )
    reach, q, w = fence * (F.col("q")[1] - F.col("q")[0]), F.col("q"), F.col("w")
    ends = {
        "low": q[0] - reach,
        "high": q[1] + reach,
        "word_low": w[0] - 2 * fence * (w[1] - w[0]),
        "word_high": w[2] + 2 * fence * (w[2] - w[1]),
    }
    bands = quarters.select("of", *(F.pow(F.lit(2.0), end).alias(name) for name, end in ends.items()))
    return measured.join(bands, F.expr("lang <=> of"), "left").select(
        F.col("id").alias(id),
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        F.expr("not base_failed and pow(2D, bits) between low and high and pow(2D, word_bits) between word_low and word_high").alias("kept"),
        F.expr("pow(2D, bits)").alias("perplexity"),
        "low",
        "high",
        F.expr("pow(2D, word_bits)").alias("word_perplexity"),
        "word_low",
        "word_high",
    )

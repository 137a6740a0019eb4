"""How well each text's words follow each other, by a word-pair model of the whole corpus.

Spark counts the words of all texts and then all pairs of neighbouring words.
Pairs of two very frequent words are few, whatever the corpus: their counts go
to every task, which scores them where it reads the text. All other pairs are
dealt to shards by the rarer of their words, so a shard meets every occurrence
of its pairs, and of its words as well. It counts and scores them and returns
a sum per text. So pairs and words may grow with the corpus, and none of those
in shards is frequent enough to fill one alone.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulmark.llm.staging import staged
from haulmark.llm.text_arrays import combined, text_blocks, word_hashes

#: How many occurrences the word's own frequency weighs against those after the word before it.
PRIOR = 500.0

#: Pairs of words that one shard scores, about.
SHARD_PAIRS = 2_000_000

#: Words whose counts every task receives, at most. The others are counted in the shards.
MOST_WORDS = 1 << 20

#: Ranges of word hashes, or of pairs of frequent words, that are each added up together.
BINS = 256

#: The most frequent words, whose pairs are scored where the text is read. Any further word,
#: and so any other pair, makes up at most one in so many.
FREQUENT = 1024

#: Counts packed by bin.
_BINNED = "bin int, size bigint, steps binary, times binary"

#: What a message to a shard may hold, and what comes back from there.
_PARTS = ("keys", "texts", "sizes", "pairs", "rare", "others", "sums")
_SUMS = ("keys", "texts", "sizes", "sums")

#: Stands before and after every text, as a word of its own.
BOUNDARY = np.uint64(1)

#: Thai, Lao, Burmese, Khmer, Japanese and Chinese characters: written without spaces, each
#: counts as a word of the model. Ranges are searched much faster than names of scripts.
_UNSPACED = (
    r"([\x{E00}-\x{EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}\x{3005}-\x{3007}\x{3040}-\x{30FF}"
    r"\x{31F0}-\x{31FF}\x{3400}-\x{9FFF}\x{F900}-\x{FAFF}\x{20000}-\x{3FFFF}])"
)


@dataclass
class Vocabulary:
    """The most frequent words of those that occur more than once, and the size of the corpus.

    ``hashes`` ascend, ``ranks`` are the words' places by falling count from 1,
    and ``counts`` is by rank. Rank 0 stands for all other words.
    ``total`` counts all words, ``different`` the different ones.
    ``pairs[a, b]`` counts how often rank ``b`` follows ``a``, both below
    ``frequent`` and not 0.
    """

    hashes: np.ndarray
    ranks: np.ndarray
    counts: np.ndarray
    total: int
    different: int
    frequent: int
    pairs: np.ndarray | None = None

    def ranked(self, words: np.ndarray) -> np.ndarray:
        if not len(self.hashes):
            return np.zeros(len(words), np.uint32)
        seen, place = np.unique(words, return_inverse=True)
        at = np.minimum(np.searchsorted(self.hashes, seen), len(self.hashes) - 1)
        return np.where(self.hashes[at] == seen, self.ranks[at], 0).astype(np.uint32)[place]

    def bits(self, pair: np.ndarray, word: np.ndarray) -> np.ndarray:
        """What pairs add to the sum of their text, from their counts and those of their second words.

        Every word of a text, its boundary included, comes first in one pair
        and second in another. So the second word's count can stand for the
        first one's: single pairs differ from ``surprise``, sums over a text don't.
        """
        return surprise(pair, word, word, self.total, self.different)


def surprise(pair: np.ndarray, before: np.ndarray, word: np.ndarray, total: int, different: int) -> np.ndarray:
    """``-log2 p`` of a word after another, from the counts of the pair and of both words.

    The occurrence that is scored is taken out of all counts, so a text isn't
    likely for having been counted itself. What remains is smoothed with the
    word's own frequency, and that with one occurrence of every word.
    """
    return -np.log2((pair - 1 + PRIOR * word / (total + different)) / (before - 1 + PRIOR))


def _spaced(text: Column) -> Column:
    """Text for the model: white space in front, and around characters of unspaced scripts."""
    text = F.coalesce(text, F.lit(""))
    return F.concat(F.lit("\n"), F.when(F.rlike(text, F.lit(_UNSPACED)), F.regexp_replace(text, _UNSPACED, " $1 ")).otherwise(text))


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts, each after a boundary, and how many each text has with it."""
    found, sizes = [], []
    for _, _, data, offsets in text_blocks(texts):
        starts, hashes = word_hashes(data)
        at = np.searchsorted(starts, offsets)
        found.append(np.insert(hashes, at[:-1], BOUNDARY))
        sizes.append(np.diff(at) + 1)
    return np.concatenate(found or [np.zeros(0, np.uint64)]), np.concatenate(sizes or [np.zeros(0, np.int64)])


def _packed(numbers: np.ndarray) -> bytes:
    """Compressed numbers. Bytes of equal weight lie together, which packs them better."""
    return pa.compress(numbers.view(np.uint8).reshape(len(numbers), numbers.itemsize).T.tobytes(), "zstd", asbytes=True)


def _unpacked(data: bytes, n: int, kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(data, n * width, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(width, n).T).view(kind).reshape(n)


def _added(words: list[np.ndarray], times: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Different words or pairs, ascending, and the sum of their counts."""
    every = np.concatenate(words)
    order = np.argsort(every, kind="stable")
    every = every[order]
    heads = np.flatnonzero(np.append(True, every[1:] != every[:-1])[: len(every)])
    return every[heads], np.add.reduceat(np.concatenate(times)[order], heads) if len(heads) else np.zeros(0, np.int64)


def _binned(found: np.ndarray, times: np.ndarray, end: int) -> pa.RecordBatch:
    """Counts of ascending numbers below ``end``, one packed row for each of their ``BINS``."""
    bins, heads = np.unique(found // np.uint64(-(-end // BINS)), return_index=True)
    parts = [slice(*ends) for ends in itertools.pairwise([*heads, len(found)])]
    return pa.RecordBatch.from_arrays(
        [
            pa.array(bins.astype(np.int32)),
            pa.array([part.stop - part.start for part in parts], pa.int64()),
            pa.array([_packed(np.diff(found[part], prepend=np.uint64(0))) for part in parts], pa.binary()),
            pa.array([_packed(times[part]) for part in parts], pa.binary()),
        ],
        ["bin", "size", "steps", "times"],
    )


def _add_up(counted: pa.Table) -> pa.Table:
    """Sums of all counts of one bin."""
    rows = counted.to_pylist()
    found = [np.cumsum(_unpacked(row["steps"], row["size"], np.uint64), dtype=np.uint64) for row in rows]
    found, times = _added(found, [_unpacked(row["times"], row["size"], np.int64) for row in rows])
    return pa.table({"found": found.view(np.int64), "n": times})


def _add_up_words(counted: pa.Table) -> pa.Table:
    """Counts of the words of one bin. Those that occur once share a row without hash."""
    every = _add_up(counted)
    again = every.filter(pc.greater(every["n"], 1))
    again = again.rename_columns(["hash", "n"]).append_column("words", pa.array(np.ones(len(again), np.int64)))
    return pa.concat_tables([again, pa.table({"hash": pa.array([None], pa.int64()), "n": [1], "words": [len(every) - len(again)]})])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    words, times = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    for batch in batches:
        found, n = np.unique(_words(batch.column("text"))[0], return_counts=True)
        words, times = _added([words, found], [times, n])
    yield _binned(words, times, 1 << 64)


def vocabulary(texts: DataFrame) -> Vocabulary:
    """Count the words of every whole ``text``."""
    counted = texts.select("text").mapInArrow(_count, _BINNED)
    counted = staged(counted.groupBy("bin").applyInArrow(_add_up_words, "hash bigint, n bigint, words bigint"), "word_pairs/words")
    sizes = counted.groupBy("n").agg(F.sum("words").alias("words")).orderBy(F.desc("n")).toArrow()
    n, words = sizes["n"].to_numpy(), sizes["words"].to_numpy()
    fitting = n[(np.cumsum(words) <= MOST_WORDS) & (n > 1)]
    rows = counted.where(F.col("n") >= int(fitting[-1] if len(fitting) else n.max(initial=0) + 1)).toArrow()
    hashes, counts = rows["hash"].to_numpy().view(np.uint64), rows["n"].to_numpy()
    order = np.argsort(hashes)
    hashes, counts = hashes[order], counts[order]
    falling = np.argsort(-counts, kind="stable")
    ranks = np.zeros(len(counts), np.uint32)
    ranks[falling] = np.arange(1, len(counts) + 1)
    return Vocabulary(hashes, ranks, np.append(0, counts[falling]), int(n @ words), int(words.sum()), FREQUENT)


def _neighbours(words: np.ndarray, known: Vocabulary) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ranks of both words of all pairs of neighbours, and which pairs are frequent."""
    before = known.ranked(words)
    word = np.append(before[1:], before[:1])  # a boundary ends the last text too
    often = (before > 0) & (before < known.frequent)
    return before, word, often & np.append(often[1:], often[:1])


def _count_frequent(batches: Iterator[pa.RecordBatch], known: Broadcast) -> Iterator[pa.RecordBatch]:
    most = known.value.frequent
    counts = np.zeros(most**2, np.int64)
    for batch in batches:
        before, word, frequent = _neighbours(_words(batch.column("text"))[0], known.value)
        counts += np.bincount(before[frequent].astype(np.int64) * most + word[frequent], minlength=len(counts))
    found = np.flatnonzero(counts)
    yield _binned(found.astype(np.uint64), counts[found], len(counts))


def frequent_pairs(texts: DataFrame, known: Broadcast) -> np.ndarray:
    """Counts of all pairs of frequent words, as ``Vocabulary.pairs``."""
    most = known.value.frequent
    counted = texts.select("text").mapInArrow(partial(_count_frequent, known=known), _BINNED)
    rows = counted.groupBy("bin").applyInArrow(_add_up, "found bigint, n bigint").toArrow()
    counts = np.zeros(most**2, np.int64)
    counts[rows["found"].to_numpy()] = rows["n"].to_numpy()
    return counts.reshape(most, most)


def _deal(batches: Iterator[pa.RecordBatch], known: Broadcast, shards: int) -> Iterator[pa.RecordBatch]:
    """Pairs of neighbouring words to their shards, with the texts that they are from.

    Texts are numbered within their batch, the ``block``. Its first message
    holds their keys, numbers of pairs and the sums of their frequent pairs,
    which are scored here; a shard only passes it on. Pairs of ranked words go
    out as the other word's rank and the rarer one's, whose remainder is the
    shard. Pairs with a word that has no rank form messages of their own.
    """
    model = known.value
    for batch in batches:
        words, sizes = _words(batch.column("text"))
        if not len(words):
            continue
        before, word, frequent = _neighbours(words, model)
        text, keys = np.repeat(np.arange(len(sizes), dtype=np.uint32), sizes), batch.column("key").to_numpy()
        block = int(combined([keys.view(np.uint64), np.arange(len(keys), dtype=np.uint64)]).sum(dtype=np.uint64).view(np.int64))

        def message(shard: int, block=block, **values: bytes) -> pa.RecordBatch:
            parts = [pa.array([values.get(name)], pa.binary()) for name in _PARTS]
            return pa.RecordBatch.from_arrays([pa.array([shard], pa.int32()), pa.array([block], pa.int64()), *parts], ["shard", "block", *_PARTS])

        def messages(own: np.ndarray, shard: np.ndarray, message=message, text=text, **values: np.ndarray) -> Iterator[pa.RecordBatch]:
            order = np.argsort(shard.astype(np.uint16), kind="stable")
            edges = np.append(0, np.cumsum(np.bincount(shard, minlength=shards)))
            for number in np.flatnonzero(np.diff(edges)):
                part = order[edges[number] : edges[number + 1]]
                of = text[own[part]]
                heads = np.flatnonzero(np.append(True, of[1:] != of[:-1]))
                yield message(
                    int(number),
                    texts=_packed(np.diff(of[heads], prepend=np.uint32(0))),
                    sizes=np.diff(heads, append=len(of)).astype(np.uint32).tobytes(),
                    **{name: _packed(value[part]) for name, value in values.items()},
                )

        own = np.flatnonzero(frequent)
        bits = model.bits(model.pairs[before[own], word[own]], model.counts[word[own]])
        sums = np.bincount(text[own], bits, len(keys)).astype(np.float32)
        yield message(block % shards, keys=keys.tobytes(), sizes=sizes.astype(np.uint32).tobytes(), sums=sums.tobytes())

        ranked = (before > 0) & (word > 0)
        own = np.flatnonzero(ranked & ~frequent)
        first, second = before[own], word[own]
        rarer = np.maximum(first, second)
        # The last bit tells whether the rarer word comes second.
        codes = np.minimum(first, second).astype(np.uint64) << np.uint64(32) | rarer // shards * 2 + (second == rarer)
        yield from messages(own, rarer % shards, pairs=codes)

        own = np.flatnonzero(~ranked)
        after = np.append(words[1:], words[:1])[own]
        first, second = before[own], word[own]
        last = second == 0
        rare = np.where(last, after, words[own])
        # Ranks stay below 2^31; of two words without rank, the first one's hash takes their place.
        other = np.where(last, np.where(first > 0, first, words[own] >> np.uint64(33) | np.uint64(1 << 31)), second).astype(np.uint32)
        # The first 16 bits choose the shard; the last one tells whether the rare word comes second.
        codes = rare << np.uint64(16) >> np.uint64(17) << np.uint64(1) | last
        yield from messages(own, (rare >> np.uint64(48)) % np.uint64(shards), rare=codes, others=other)


def _ranked_bits(pairs: np.ndarray, shard: int, shards: int, model: Vocabulary) -> np.ndarray:
    # Each different pair is scored once.
    found, place, times = np.unique(pairs, return_inverse=True, return_counts=True)
    other, rarer = found >> np.uint64(32), (found & np.uint64(0xFFFFFFFF)) // np.uint64(2) * np.uint64(shards) + np.uint64(shard)
    return model.bits(times, model.counts[np.where(found % np.uint64(2) == 1, rarer, other)])[place]


def _rare_bits(rare: np.ndarray, others: np.ndarray, model: Vocabulary) -> np.ndarray:
    words, place, n = np.unique(rare, return_inverse=True, return_counts=True)
    found, pair, times = np.unique(place.astype(np.uint64) << np.uint64(32) | others, return_inverse=True, return_counts=True)
    word, other = (found >> np.uint64(32)).astype(np.int64), found & np.uint64(0xFFFFFFFF)
    last = words[word] % np.uint64(2) == 1
    return model.bits(times, np.where(last, n[word], model.counts[np.where(last, 0, other)]))[pair]


def _score(shard: pa.Table, known: Broadcast, shards: int) -> pa.Table:
    """Sums of a shard's pairs by text, for every message."""
    rows, number = shard.drop_columns("shard").to_pylist(), shard["shard"][0].as_py()
    for kind in ("pairs", "rare"):
        own = [row for row in rows if row[kind] is not None]
        if not own:
            continue
        sizes = [np.frombuffer(row["sizes"], np.uint32).astype(np.int64) for row in own]
        codes = np.concatenate([_unpacked(row[kind], n.sum(), np.uint64) for row, n in zip(own, sizes, strict=True)])
        if kind == "pairs":
            bits = _ranked_bits(codes, number, shards, known.value)
        else:
            others = np.concatenate([_unpacked(row["others"], n.sum(), np.uint32) for row, n in zip(own, sizes, strict=True)])
            bits = _rare_bits(codes, others, known.value)
        every = np.concatenate(sizes)
        sums = np.add.reduceat(bits, np.cumsum(every) - every).astype(np.float32)
        for row, part in zip(own, np.split(sums, np.cumsum([len(n) for n in sizes])[:-1]), strict=True):
            row |= {"sizes": None, "sums": part.tobytes()}
    return pa.table({"block": [row["block"] for row in rows]} | {name: pa.array([row[name] for row in rows], pa.binary()) for name in _SUMS})


def _gather(block: pa.Table) -> pa.Table:
    """Sum and number of pairs of every text of a block, from all shards."""
    rows = block.to_pylist()
    heads = [row for row in rows if row["keys"] is not None]  # several, if a block is repeated
    keys = np.frombuffer(heads[0]["keys"], np.int64)
    sums = np.zeros(len(keys))
    for row in rows:
        own = np.frombuffer(row["sums"], np.float32)
        sums[slice(None) if row["texts"] is None else np.cumsum(_unpacked(row["texts"], len(own), np.uint32))] += own
    return pa.table({"key": keys, "bits": sums, "n": np.frombuffer(heads[0]["sizes"], np.uint32).astype(np.int64) * len(heads)})


def surprises(docs: DataFrame, key: Column, text: str) -> DataFrame:
    """``key, bits``: mean ``-log2 p`` of the words of every text and of its end, by ``key``."""
    texts = docs.select(key.alias("key"), _spaced(F.col(text)).alias("text"))
    known = vocabulary(texts)
    shards = min(1 << 16, -(-known.total // SHARD_PAIRS) or 1)
    context = texts.sparkSession.sparkContext
    known.pairs = frequent_pairs(texts, context.broadcast(known))
    known = context.broadcast(known)
    dealt = texts.mapInArrow(
        partial(_deal, known=known, shards=shards), f"shard int, block bigint, {', '.join(f'{name} binary' for name in _PARTS)}"
    )
    scored = dealt.groupBy("shard").applyInArrow(
        lambda shard: _score(shard, known, shards), f"block bigint, {', '.join(f'{name} binary' for name in _SUMS)}"
    )
    gathered = scored.groupBy("block").applyInArrow(_gather, "key bigint, bits double, n bigint")
    return gathered.groupBy("key").agg((F.sum("bits") / F.sum("n")).alias("bits"))

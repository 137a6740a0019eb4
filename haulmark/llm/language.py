"""Language identification in two steps: the language family, then the language within it.

Every decision is a vote of one-versus-one linear support vector machines over
hashed byte trigrams. Families are told apart first, so closely related
languages only ever compete with each other.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LinearSVC
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulmark.llm.text_arrays import text_blocks

UNDETERMINED = "und"
PREDICTED = ("lang_pred", "score")
FEATURES = 2048

#: About so many labelled texts per language train the machines.
TEXTS_PER_LANGUAGE = 500

#: Families of ISO 639-1 codes. A language that is not listed is a family of its own.
FAMILIES = {
    "germanic": "af da de en fy is lb nl no sv yi",
    "romance": "ca es fr gl it la oc pt ro",
    "slavic": "be bg cs hr mk pl ru sk sl sr uk",
    "uralic": "et fi hu",
    "indo-aryan": "bn gu hi mr ne pa si ur",
    "dravidian": "kn ml ta te",
    "turkic": "az kk ky tk tr tt uz",
    "semitic": "am ar he mt",
    "austronesian": "id jv mg ms tl",
    "baltic": "lt lv",
    "celtic": "br cy ga gd",
}

_FOLDED = np.arange(256, dtype=np.uint32)
_FOLDED[65:91] += 32
_FOLDED[48:58] = 48  # all digits count as one


@dataclass
class Vote:
    """One-versus-one machines among ``classes``: ``duels[k]`` is the pair of machine ``first + k``."""

    classes: list[str]
    first: int = 0
    duels: list[tuple[int, int]] = field(default_factory=list)


@dataclass
class LanguageModel:
    """``weights`` has a column per machine; ``families`` votes first, then ``members[family]``."""

    weights: np.ndarray
    biases: np.ndarray
    families: Vote
    members: dict[str, Vote]


def family_of(language: str) -> str:
    return next((name for name, codes in FAMILIES.items() if language in codes.split()), language)


def _grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashed trigram at every byte, and which bytes start one within their text."""
    low = _FOLDED[data]
    hashed = np.zeros(len(data), np.uint32)
    hashed[:-2] = ((low[:-2] << 16 | low[1:-1] << 8 | low[2:]) * np.uint32(2654435761)) >> 21
    whole = np.ones(len(data), bool)
    for back in (1, 2):
        whole[np.maximum(offsets[1:] - back, offsets[:-1])[np.diff(offsets) > 0]] = False
    return hashed.astype(np.intp), whole


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for _, _, data, offsets in text_blocks(batch.column("text")):
            hashed, whole = _grams(data, offsets)
            for low, high in zip(offsets[:-1], offsets[1:], strict=True):
                found = np.bincount(hashed[low:high][whole[low:high]], minlength=FEATURES)
                rows.append(found / max(1, found.sum()))
        flat = pa.array(np.concatenate(rows) if rows else np.zeros(0))
        lists = pa.ListArray.from_arrays(np.arange(len(batch) + 1, dtype=np.int32) * FEATURES, flat)
        yield pa.RecordBatch.from_arrays([batch.column("lang"), lists], ["lang", "features"])


def train(
    docs: DataFrame, id: str = "doc_id", text: str = "text", lang: str = "lang", per_language: int = TEXTS_PER_LANGUAGE
) -> LanguageModel:
    """Fit the machines on the labelled rows of ``docs``.

    A hash of ``id`` draws about ``per_language`` rows of each language, or all
    if it has fewer. Rows without a language or without a letter in their text are
    left out; when none is left, the model knows no language.
    """
    known = docs.select(F.col(id).alias("id"), F.col(lang).alias("lang"), F.col(text).alias("text")).where("lang is not null")
    counts = known.groupBy("lang").count().collect()  # a row per language
    if not counts:
        return LanguageModel(np.zeros((FEATURES, 0), np.float32), np.zeros(0), Vote([]), {})
    share = F.create_map(*(F.lit(x) for r in counts for x in (r["lang"], per_language / r["count"])))
    chance = F.pmod(F.xxhash64("id"), F.lit(1_000_003)) / 1_000_003
    sample = (
        known.where((chance < share[F.col("lang")]) & F.col("text").rlike(r"\p{L}"))
        .select("lang", "text")
        .mapInArrow(_features, "lang string, features array<double>")
        .select("lang", array_to_vector("features").alias("features"))
        .persist()
    )
    languages = sorted(r[0] for r in sample.select("lang").distinct().collect())
    members: dict[str, list[str]] = {}
    for language in languages:
        members.setdefault(family_of(language), []).append(language)

    weights, biases = [np.zeros((FEATURES, 0))], []

    def vote(groups: dict[str, list[str]]) -> Vote:
        result = Vote(sorted(groups), first=len(biases))
        for a, b in combinations(range(len(result.classes)), 2):
            ours, theirs = groups[result.classes[a]], groups[result.classes[b]]
            rows = sample.where(F.col("lang").isin(ours + theirs)).select(
                "features", F.col("lang").isin(ours).cast("double").alias("label")
            )
            machine = LinearSVC(maxIter=8, regParam=0.01).fit(rows)
            weights.append(machine.coefficients.toArray()[:, None])
            biases.append(machine.intercept)
            result.duels.append((a, b))
        return result

    families = vote(members)
    within = {name: vote({x: [x] for x in own}) for name, own in members.items()}
    sample.unpersist()
    return LanguageModel(np.hstack(weights).astype(np.float32), np.array(biases), families, within)


def _winners(vote: Vote, margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Class with most duels won (ties: larger summed margin) and its confidence, per row."""
    n = len(margins)
    won, total, least = (np.zeros((n, len(vote.classes))) for _ in range(3))
    least += np.inf
    for k, (a, b) in enumerate(vote.duels):
        m = margins[:, vote.first + k]
        for side, sign in ((a, m), (b, -m)):
            won[:, side] += sign > 0
            total[:, side] += sign
            least[:, side] = np.minimum(least[:, side], sign)
    best = np.argmax(won + 0.5 * np.tanh(total / max(1, len(vote.classes))) * 0.99, axis=1)
    return best, 1 / (1 + np.exp(-np.clip(2 * least[np.arange(n), best], -30, 30)))


def _predict(batches: Iterator[pa.RecordBatch], model: LanguageModel, text: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        margins = np.zeros((len(batch), len(model.biases)))
        for start, end, data, offsets in text_blocks(batch.column(text)):
            full = np.flatnonzero(np.diff(offsets))
            if not len(full) or not len(model.biases):
                continue
            hashed, whole = _grams(data, offsets)
            count = np.maximum(1, np.add.reduceat(whole, offsets[full], dtype=np.int64))
            for k in range(len(model.biases)):
                each = np.where(whole, model.weights[:, k][hashed], 0)
                margins[start + full, k] = np.add.reduceat(each, offsets[full], dtype=np.float64) / count
        margins += model.biases
        family, score = _winners(model.families, margins) if model.members else (np.zeros(0), np.zeros(len(batch)))
        names = np.full(len(batch), UNDETERMINED, object)
        for i, name in enumerate(model.families.classes):
            own = np.flatnonzero(family == i)
            if len(own):
                best, sure = _winners(model.members[name], margins[own])
                names[own] = np.array(model.members[name].classes, object)[best]
                score[own] *= sure
        wordless = ~np.asarray(batch.column("_letters"))
        names[wordless], score[wordless] = UNDETERMINED, 0.0
        keep = [i for i, x in enumerate(batch.schema.names) if x not in ("_letters", *PREDICTED)]
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(i) for i in keep), pa.array(names, pa.string()), pa.array(score)],
            [*(batch.schema.names[i] for i in keep), "lang_pred", "score"],
        )


def identify(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1) appended.

    ``lang_pred`` is a language that ``model`` learned, or ``und`` with score 0
    for a null text or one without a letter, and for all if it learned none. The whole text counts. Columns of
    ``docs`` that have one of the two names are replaced.
    """
    given = docs.drop(*(name for name in PREDICTED if name != text))
    names = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in given.drop("_letters", *PREDICTED).schema)
    marked = given.withColumn("_letters", F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)))
    return marked.mapInArrow(partial(_predict, model=model, text=text), f"{names}{', ' * bool(names)}lang_pred string, score double")

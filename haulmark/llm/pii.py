"""Personal data in texts: broad candidates, boosted trees that judge them, thresholds that decide.

Exact rules give the base spans, which always count. Broader patterns propose
further candidates, such as a card number that a neighbouring number runs into.
Boosted trees judge each by its format and context, and those above their
kind's calibrated threshold are added. The trees are rewritten as a column
expression, so texts are searched, judged and redacted where they are read.
"""

from __future__ import annotations

import random
import re
from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")

_SPANS = "array<struct<start:int,end:int,found:string>>"
_RANKED = "array<struct<start:int,rank:int,end:int>>"
_NAME = "[A-Za-z0-9._%+-]"

#: Base patterns. Possessive repeats and the look at the character before a match only keep
#: the search linear; they match what the plain patterns match.
BASE = {
    "email": rf"(?:\G|(?<!{_NAME})){_NAME}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?+[0-9]){13,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

#: Broader patterns for what the base rules miss.
BROAD = {
    "email": rf"(?<!{_NAME}){_NAME}++\x20?[(\[](?:at|AT)[)\]]\x20?[A-Za-z0-9-]++(?:\x20?(?:\.|[(\[](?:dot|DOT)[)\]])\x20?[A-Za-z0-9-]++)++",
    "card": r"(?<![0-9])(?:[0-9]{4}[\x20-]?){3}[0-9]{4}(?![0-9])|(?<![0-9])3[0-9]{3}[\x20-]?[0-9]{6}[\x20-]?[0-9]{5}(?![0-9])",
    "phone": r"(?:\+[0-9]{1,3}[\x20.-]?)?\([0-9]{2,4}\)\x20?[0-9]{3,4}[\x20.-]?[0-9]{3,4}(?![0-9])"
    r"|\+[0-9]{1,3}(?:[\x20.-]?[0-9]{2,4}){3}(?![0-9])"
    r"|(?<![0-9])(?<![0-9][.-])[0-9]{3}[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9]|[.-][0-9])",
}

#: What every text that has such data contains.
_NEEDS = {"email": "@", "ip": ".", "phone": "+"}

FEATURES = ("kind", "digits", "chars", "checksum", "plus", "gaps", "joined", "cue")

#: Words before a number that say it is a reference, not personal data.
_CUE = r"(?i)(?:order|ref|reference|invoice|version|serial|isbn|id|no)[\x20.:#]*$"


def find(text: Column, pattern: str) -> Column:
    """Leftmost matches of a pattern that never matches nothing: ``array<struct<start, end, found>>``.

    The gaps between matches, as long as they are, give the positions, which
    count code points.
    """
    gaps, found = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    return F.aggregate(
        F.arrays_zip(gaps.alias("gap"), found.alias("found")),
        F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("spans")),
        lambda done, x: F.struct(
            (done["at"] + F.length(x["gap"]) + F.coalesce(F.length(x["found"]), F.lit(0))).alias("at"),
            F.when(x["found"].isNull(), done["spans"])
            .otherwise(
                F.array_append(
                    done["spans"],
                    F.struct(
                        (done["at"] + F.length(x["gap"])).alias("start"),
                        (done["at"] + F.length(x["gap"]) + F.length(x["found"])).alias("end"),
                        x["found"].alias("found"),
                    ),
                )
            )
            .alias("spans"),
        ),
        lambda done: done["spans"],
    )


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def _valid(kind: str, found: Column) -> Column:
    n = F.length(_digits(found))
    if kind == "ip":
        return F.forall(F.split(found, r"\."), lambda part: part.cast("double") <= 255)
    if kind == "card":
        return n.between(14, 19) & F.call_function("luhn_check", _digits(found))
    return n.between(10, 15) if kind == "phone" else F.lit(True)


def _ranked(spans: Column, rank: Column) -> Column:
    return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), rank.alias("rank"), s["end"].alias("end")))


def base_spans(text: Column, kind: str) -> Column:
    """Base spans of one kind; a match that is not valid is dropped without a retry."""
    spans = F.filter(find(text, BASE[kind]), lambda s: _valid(kind, s["found"]))
    return F.when(F.contains(text, F.lit(_NEEDS[kind])), spans).otherwise(F.array().cast(_SPANS)) if kind in _NEEDS else spans


def candidates(text: Column) -> Column:
    """Spans that the broad patterns propose, of all kinds, with the features that judge them."""

    def described(kind: str) -> Column:
        def features(s: Column) -> Column:
            before = F.substr(text, F.greatest(s["start"] - 11, F.lit(1)), F.least(s["start"], F.lit(12)))
            number = F.length(_digits(s["found"]))
            values = {
                "kind": F.lit(KINDS.index(kind)),
                "digits": number,
                "chars": F.length(s["found"]),
                "checksum": F.call_function("luhn_check", F.concat(F.lit("0"), _digits(s["found"]))).cast("int"),
                "plus": F.startswith(s["found"], F.lit("+")).cast("int"),
                "gaps": F.length(s["found"]) - number,
                "joined": F.rlike(before, F.lit(r"[\p{L}0-9_=/]$")).cast("int"),
                "cue": F.rlike(before, F.lit(_CUE)).cast("int"),
            }
            return F.struct(
                F.lit(KINDS.index(kind)).alias("rank"),
                s["start"].alias("start"),
                s["end"].alias("end"),
                s["found"].alias("found"),
                *(values[name].cast("double").alias(name) for name in FEATURES),
            )

        return F.transform(find(text, BROAD[kind]), features)

    return F.concat(*(described(kind) for kind in BROAD))


def _examples(n: int, seed: int) -> list[tuple[str, list[str]]]:
    """Made-up texts that hold personal data or look-alikes, each with what is personal in it."""
    draw = random.Random(seed)

    def digits(count: int) -> str:
        return "".join(draw.choice("0123456789") for _ in range(count))

    def card(valid: bool) -> str:
        while True:
            number = digits(16)
            doubled = sum(sum(divmod(int(d) * (2 - i % 2), 10)) for i, d in enumerate(number))
            if (doubled % 10 == 0) == valid:
                gap = draw.choice(["", "", " ", "-"])
                return gap.join(number[i : i + 4] for i in range(0, 16, 4))

    def phone() -> str:
        area, rest = digits(3), f"{digits(3)}-{digits(4)}"
        gap = draw.choice(" .-")
        plain = f"{area}{gap}{digits(3)}{gap}{digits(4)}"
        return draw.choice([f"+{draw.randint(1, 99)} ({area}) {rest}", f"({area}) {rest}", f"+{draw.randint(1, 99)} {area} {digits(3)} {digits(4)}", plain])

    rows = []
    for _ in range(n):
        kind = draw.randrange(6)
        lead = draw.choice(["call me at ", "my number is ", "word ", "", "paid with ", "mail "])
        label = draw.choice(["order no. ", "ref: ", "invoice ", "serial ", "id "])
        if kind == 0:
            item = f"{draw.choice('abc')}{digits(2)} {draw.choice(['(at)', '[at]'])} host{digits(1)} {draw.choice(['(dot)', '[dot]'])} org"
            rows.append((lead + item + " thanks", [item]))
        elif kind in (1, 2):
            item = card(True) if kind == 1 else phone()
            rows.append((lead + item + draw.choice([" then", f" {digits(2)}.{digits(2)}", ""]), [item]))
        elif kind == 3:
            rows.append((lead + card(False) + " then", []))
        elif kind == 4:
            rows.append((label + draw.choice([card(True), phone()]), []))
        else:
            rows.append((draw.choice("xyz_=") + draw.choice([card(True), phone()]), []))
    return rows


def _tree_column(lines: list[str], feature: dict[int, Column]) -> Column:
    """One tree of a model's printed form as nested conditions."""
    line = lines.pop(0).strip()
    if line.startswith("Predict:"):
        return F.lit(float(line.split()[1]))
    index, limit = re.match(r"If \(feature (\d+) <= (\S+)\)", line).groups()
    below = _tree_column(lines, feature)
    lines.pop(0)  # the Else line
    return F.when(feature[int(index)] <= float(limit), below).otherwise(_tree_column(lines, feature))


class PiiModel:
    """Boosted trees and a threshold per kind."""

    def __init__(self, trees: list[str], weights: list[float], thresholds: list[float]):
        self.trees, self.weights, self.thresholds = trees, weights, thresholds

    def score(self, candidate: Column) -> Column:
        """Probability that a candidate is personal data."""
        feature = {i: candidate[name] for i, name in enumerate(FEATURES)}
        votes = [_tree_column(tree.splitlines()[1:], feature) * w for tree, w in zip(self.trees, self.weights, strict=True)]
        return 1 / (1 + F.exp(-2 * reduce(Column.__add__, votes)))

    def accepts(self, candidate: Column) -> Column:
        return self.score(candidate) >= F.element_at(F.array(*map(F.lit, self.thresholds)), candidate["rank"] + 1)


def train(spark: SparkSession, examples: int = 1500, precision: float = 0.99, seed: int = 3) -> PiiModel:
    """Fit the trees on made-up examples and calibrate thresholds on others.

    A kind's threshold is the lowest score at which at least ``precision`` of
    the calibration candidates at or above it are personal data.
    """

    def judged(n: int, seed: int) -> DataFrame:
        texts = spark.createDataFrame(_examples(n, seed), "text string, personal array<string>")
        each = texts.select("personal", F.explode(candidates(F.col("text"))).alias("c")).select("personal", "c.*")
        marked = each.withColumn("label", F.array_contains("personal", F.col("found")).cast("double"))
        return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(marked).select("rank", "features", "label")

    model = GBTClassifier(maxIter=8, maxDepth=4, stepSize=0.3, seed=seed).fit(judged(examples, seed).coalesce(1))
    held = model.transform(judged(examples, seed + 1)).select("rank", "label", vector_to_array("probability")[1].alias("p"))
    scores: dict[int, list[tuple[float, float]]] = {}
    for rank, label, p in held.collect():  # a bounded number of made-up candidates
        scores.setdefault(rank, []).append((p, label))
    thresholds = []
    for rank in range(len(KINDS)):
        best, right, ordered = 1.0, 0.0, sorted(scores.get(rank, []), reverse=True)
        for n, (p, label) in enumerate(ordered, 1):
            right += label
            if right >= precision * n and (n == len(ordered) or ordered[n][0] < p):
                best = p
        thresholds.append(best - 1e-9)
    return PiiModel([t.toDebugString for t in model.trees], list(model.treeWeights), thresholds)


def find_pii(docs: DataFrame, model: PiiModel, text: str = "text") -> DataFrame:
    """``docs`` with ``base`` and ``spans``, arrays of ``struct<start, rank, end>`` in order.

    ``rank`` is the place of the span's kind in ``KINDS``; ``start`` and ``end``
    count code points, the end excluded. ``spans`` has the base spans and the
    accepted candidates that overlap none of them. A null or empty text has no
    spans. Columns of ``docs`` with one of the two names are replaced.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    base = F.concat(*(_ranked(base_spans(content, kind), F.lit(rank)) for rank, kind in enumerate(KINDS)))
    found = docs.withColumn("base", F.array_sort(base)).withColumn(
        "_more", F.when(F.rlike(content, F.lit(r"[0-9]{3}|\+[0-9]|[(\[](?:at|AT)[)\]]")), candidates(content))
    )
    more = F.filter(
        F.filter("_more", lambda c: ~F.exists("base", lambda b: (b["start"] < c["end"]) & (c["start"] < b["end"]))), model.accepts
    )
    more = F.coalesce(F.transform(more, lambda c: F.struct(c["start"].alias("start"), c["rank"].alias("rank"), c["end"].alias("end"))), F.array().cast(_RANKED))
    return found.withColumn("spans", F.array_sort(F.concat("base", more))).drop("_more")


def redact(docs: DataFrame, model: PiiModel, text: str = "text") -> DataFrame:
    """``docs`` with every span of personal data in ``text`` replaced by its kind, such as ``[EMAIL]``.

    Of overlapping spans the first gives the name. All other columns stay as
    they are, and so does a text without personal data.
    """
    names = F.array(*(F.lit(f"[{kind.upper()}]") for kind in KINDS))
    found = find_pii(docs.select(F.struct(*docs.columns).alias("row"), F.col(text).alias("text")), model)
    cleaned = F.aggregate(
        "spans",
        F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("kept")),
        lambda done, s: F.struct(
            F.greatest(done["at"], s["end"]).alias("at"),
            F.when(s["start"] < done["at"], done["kept"])
            .otherwise(
                F.concat(
                    done["kept"],
                    F.array(F.substr("text", done["at"] + 1, s["start"] - done["at"]), F.element_at(names, s["rank"] + 1)),
                )
            )
            .alias("kept"),
        ),
        lambda done: F.concat(F.array_join(done["kept"], ""), F.substr("text", done["at"] + 1)),
    )
    result = F.when(F.size("spans") > 0, cleaned).otherwise(F.col("text"))
    return found.select(*(result.alias(c) if c == text else F.col("row")[c].alias(c) for c in docs.columns))


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["rank"] + 1), s["start"], s["end"])), ","
    )

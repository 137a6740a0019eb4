"""Licence notices in texts, by a trained paragraph classifier.

Logistic regression over hashed word n-grams names the licence family of each
paragraph, or ``unknown``; a prediction counts above a calibrated probability
and when the paragraph holds most words of one of the family's templates.
"""

from __future__ import annotations

import math
import random
import re
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF, NGram
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulmark.llm.pii import find

UNKNOWN = "unknown"
FEATURES = 1 << 14

#: Usual notices of each family.
TEMPLATES = {
    "apache": [
        "Licensed under the Apache License, Version 2.0",
        "you may not use this file except in compliance with the License",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an AS IS BASIS",
    ],
    "bsd": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
        "Use of this source code is governed by a BSD-style license",
        "Licensed under the BSD 3-Clause License",
    ],
    "cc-by": [
        "Licensed under CC BY 4.0",
        "This work is licensed under a Creative Commons Attribution 4.0 International License",
    ],
    "cc-by-nc": [
        "Licensed under CC BY-NC 4.0",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
    ],
    "cc-by-sa": [
        "Licensed under CC BY-SA 4.0",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
    ],
    "gpl": [
        "This work is licensed under the GNU General Public License, version 3",
        "it under the terms of the GNU General Public License as published by the Free Software Foundation",
    ],
    "lgpl": [
        "This library is licensed under the GNU Lesser General Public License, version 2.1",
        "it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation",
    ],
    "mit": [
        "Released under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
        "Licensed under the MIT license",
    ],
    "mpl": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        "Licensed under the Mozilla Public License 2.0",
    ],
    "reserved": ["All rights reserved", "Copyright, all rights reserved, no part may be reproduced without permission"],
}

#: Sentences that talk about licences without granting one, and everyday ones.
OTHER = [
    "the driver must hold a valid license and proof of insurance",
    "the public version of the report was released by the general office under the new law",
    "you may use the side entrance with written permission of the owner",
    "the terms of the contract are subject to review by both parties",
    "general information for the public about rights and duties",
    "a free copy of the map is available to any person at the desk",
    "the band released its second album under a new label",
    "rooms are reserved in the name of the group",
    "the weather was mild and the road was dry all the way",
    "and the of to in is it that was for on are as with his they at be this from",
    "a large part of the work was done by hand in the first year",
    "version two of the form adds a field for the date",
]


@dataclass
class LicenceModel:
    classes: list[str]
    regression: LogisticRegressionModel
    threshold: float


def words(text: Column) -> Column:
    """Lower-case words of letters and digits; versions such as 2.0 stay whole."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}0-9]++(?:\.[0-9]++)*+"), F.lit(0))


def _features(paragraphs: DataFrame) -> DataFrame:
    """Adds ``features``: hashed counts of the words and word pairs of ``words``."""
    pairs = NGram(n=2, inputCol="words", outputCol="_pairs").transform(paragraphs)
    return HashingTF(numFeatures=FEATURES, inputCol="_grams", outputCol="features").transform(
        pairs.withColumn("_grams", F.concat("words", "_pairs"))
    ).drop("_pairs", "_grams")


def _examples(n: int, seed: int) -> list[tuple[str, str]]:
    """Made-up paragraphs: notices and other sentences with words left out, added and cut short."""
    draw = random.Random(seed)
    filler = " ".join(OTHER).split()
    rows = []
    for i in range(n):
        family = draw.choice([*TEMPLATES, *[UNKNOWN] * len(TEMPLATES)])
        if family == UNKNOWN:
            source = draw.choice(OTHER).split() if i % 2 else draw.choices(filler, k=draw.randint(1, 40))
            loose = draw.choice(draw.choice(list(TEMPLATES.values()))).split()
            text = source + draw.sample(loose, k=min(len(loose), draw.randint(0, 2)))
        else:
            text = [w for w in draw.choice(TEMPLATES[family]).split() if draw.random() > 0.04]
            text = draw.choices(filler, k=draw.choice([0, 0, 0, 3, 8])) + text
        rows.append((family, " ".join(text)))
    return rows


def train(spark: SparkSession, examples: int = 3000, false_alarms: float = 0.002, seed: int = 9) -> LicenceModel:
    """Fit the regression on made-up paragraphs and calibrate it on others.

    The threshold is the probability that at most ``false_alarms`` of the
    calibration paragraphs without a licence exceed for any family, and at
    least one half.
    """
    classes = sorted([*TEMPLATES, UNKNOWN])

    def made(seed: int) -> DataFrame:
        rows = spark.createDataFrame([(float(classes.index(f)), t) for f, t in _examples(examples, seed)], "label double, text string")
        return _features(rows.coalesce(1).withColumn("words", words(F.col("text"))))

    regression = LogisticRegression(regParam=0.0005, maxIter=40, standardization=False).fit(made(seed))
    held = regression.transform(made(seed + 1)).where(F.col("label") == classes.index(UNKNOWN))
    wrong = F.array_max(F.filter(vector_to_array("probability"), lambda p, i: i != classes.index(UNKNOWN)))
    highest = held.agg(F.percentile(wrong, 1 - false_alarms)).first()[0]
    return LicenceModel(classes, regression, max(0.5, highest))


#: Two or more lines with letters or digits and no blank line between them.
_WRAPPED = r"[^\p{L}0-9\n]*+[\p{L}0-9][^\n]*+(?:\n[^\p{L}0-9\n]*+[\p{L}0-9][^\n]*+)++"


def _telling_words(confirm: float) -> str:
    """Pattern of words of which every text that holds ``confirm`` of a template's words has one.

    A template that may lack n of its different words has one of any n + 1;
    the longest are taken, as they are the rarest.
    """
    found = set()
    for template in sum(TEMPLATES.values(), []):
        own = sorted({w for w in re.findall(r"[a-z0-9]+(?:\.[0-9]+)*", template.lower())}, key=lambda w: (-len(w), w))
        found.update(own[: len(own) - math.ceil(confirm * len(own)) + 1])
    return rf"(?i)(?<![\p{{L}}0-9])(?:{'|'.join(map(re.escape, sorted(found)))})(?![\p{{L}}0-9])"


def scan(docs: DataFrame, model: LicenceModel, id: str = "doc_id", text: str = "text", confirm: float = 0.75) -> DataFrame:
    """Licence notices in the lines and wrapped paragraphs of every whole text.

    Returns one row per line, or per paragraph of several lines joined, whose
    family is predicted above the model's threshold and that holds at least the
    share ``confirm`` of the different words of a template of that family:
    ``id, paragraph, family, probability, likeness``. ``paragraph`` is the line,
    counted from 0, with which it begins. Blank lines end a paragraph; one with
    a line that holds such a share by itself is left to its lines. Null and
    empty texts have no rows, repeated rows have theirs again. What has no word
    that the confirmation needs is not classified, since no family could be
    confirmed.
    """
    telling = _telling_words(confirm)
    texts = docs.where(F.rlike(F.col(text), F.lit(telling))).select(F.col(id).alias("id"), F.col(text).alias("text"))
    single = F.transform(
        F.split("text", "\n"), lambda line, i: F.struct(i.cast("int").alias("paragraph"), line.alias("line"), F.lit(False).alias("wrapped"))
    )
    joined = F.transform(
        find(F.col("text"), _WRAPPED),
        lambda s: F.struct(
            F.regexp_count(F.substr("text", F.lit(1), s["start"]), F.lit("\n")).alias("paragraph"), s["found"].alias("line"), F.lit(True).alias("wrapped")
        ),
    )
    lines = texts.select("id", F.explode(F.concat(single, joined)).alias("of")).select("id", "of.*")
    lines = lines.where(F.rlike("line", F.lit(telling))).select(
        "id", "paragraph", words(F.col("line")).alias("words"), F.when(F.col("wrapped"), F.split("line", "\n")).alias("lines")
    )
    scored = model.regression.transform(_features(lines)).select(
        "id", "paragraph", "words", "lines", F.col("prediction").cast("int").alias("best"), vector_to_array("probability").alias("p")
    )
    names = F.array(*map(F.lit, model.classes))
    found = scored.where(F.col("best") != model.classes.index(UNKNOWN)).select(
        "id", "paragraph", "words", "lines", F.element_at(names, F.col("best") + 1).alias("family"), F.element_at("p", F.col("best") + 1).alias("probability")
    )

    def likeness(held: Column) -> Column:
        share = F.lit(0.0)
        for family, templates in TEMPLATES.items():
            share = F.when(F.col("family") == family, F.greatest(*(_share(t, held) for t in templates), F.lit(0.0))).otherwise(share)
        return share

    return (
        found.where(F.col("probability") >= model.threshold)
        .withColumn("likeness", likeness(F.col("words")))
        .where(F.col("likeness") >= confirm)
        .where(F.col("lines").isNull() | ~F.exists("lines", lambda line: likeness(words(line)) >= confirm))
        .select(F.col("id").alias(id), "paragraph", "family", "probability", "likeness")
    )


def _share(template: str, held: Column) -> Column:
    wanted = F.array_distinct(words(F.lit(template)))
    return F.size(F.array_intersect(wanted, held)) / F.size(wanted)

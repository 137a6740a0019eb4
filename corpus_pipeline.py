"""From raw documents to training batches: the stages of the text corpus pipeline.

Each stage takes ``(spark, docs, root)`` and returns a DataFrame, which is
written as Parquet and read again as the next stage's ``docs``. All but the
last return the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from haulmark.llm import language, mixing, near_text, packing, pii
from haulmark.llm.staging import numbered, staged


def known_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents whose language can be told; without any labelled document, all that have a letter."""
    if docs.where("lang is not null and text rlike '\\\\p{L}'").isEmpty():
        return docs.where("text rlike '\\\\p{L}'")
    rows, name = numbered(docs)
    found = language.identify(rows, language.train(docs), text=name["text"])
    told = found.where(f"lang_pred <> '{language.UNDETERMINED}'")
    return told.drop("lang_pred", "score").toDF(*docs.columns)


def distinct_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of every group of near duplicates."""
    return near_text.without_near_duplicates(docs)


def private_data_removed(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, personal data in their texts replaced by its kind."""
    return pii.redact(docs, pii.train(spark))


def mixed_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.mix(docs)


def training_batches(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents, long ones in pieces, with the batch that each belongs to."""
    return packing.pack(docs)


STAGES = [
    ("language", known_language),
    ("near duplicates", distinct_texts),
    ("personal data", private_data_removed),
    ("source mix", mixed_sources),
    ("packing", training_batches),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Run all stages on the documents in ``root`` and return the training batches."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, root), f"pipeline/{name.replace(' ', '_')}")
    return docs

"""Ready-to-run jobs ``(spark, root) -> DataFrame`` over the corpus tables in ``root``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulmark.llm import exact_search, language, licences, mixing, near_text, near_vectors, packing, perplexity, pii, token_spans


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones.

    ``held_out`` marks the documents that took no part in learning.
    """
    docs = _table(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = language.train(docs.where(~held_out))
    return language.identify(docs.select("doc_id", held_out.alias("held_out"), "text"), model).drop("text")


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Class of near-duplicate documents and number of links of every document."""
    return near_text.near_duplicates(_table(spark, root, "documents")).select("doc_id", "class_id", "n_links")


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix of all sources, weighted 1, 2, 3 in turn and at most 3 epochs each, takes of every document."""
    taken = mixing.repetitions(_table(spark, root, "documents"))
    return taken.select("doc_id", "size", "source_size", "target", (F.col("times") * F.col("size")).alias("taken"))


def document_batches(spark: SparkSession, root: str) -> DataFrame:
    """Training batch of every document or piece of a long one."""
    return packing.pack(_table(spark, root, "documents")).drop("text")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality figures of every document and whether base rules and its perplexity let it stay."""
    return perplexity.judge(_table(spark, root, "documents"))


def line_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every line of every document, from one encoding of the whole document."""
    return token_spans.part_tokens(_table(spark, root, "documents"), token_spans.lines(F.col("text")))


def document_pii(spark: SparkSession, root: str) -> DataFrame:
    """Spans of personal data in every document: counts by base kind, digest of the base spans, all spans."""
    found = pii.find_pii(_table(spark, root, "documents").select("doc_id", "text"), pii.train(spark))
    counts = [
        F.size(F.filter("base", lambda s: s["rank"] == rank)).cast("long").alias(f"n_{kind}") for rank, kind in enumerate(pii.KINDS)
    ]
    return found.select(
        "doc_id", *counts, F.sha2(pii.listed(F.col("base")), 256).alias("base_sha256"), pii.listed(F.col("spans")).alias("spans")
    )


def document_licences(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices in the paragraphs of every document."""
    return licences.scan(_table(spark, root, "documents"), licences.train(spark))


def embedding_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Links, component and whether it is kept for every embedding, compared within its label."""
    return near_vectors.near_duplicates(_table(spark, root, "embeddings"))


def embedding_matches(spark: SparkSession, root: str) -> DataFrame:
    """The 20 best matches, by inner product in steps of 1/64, of every 20th embedding among all others."""
    vectors = _table(spark, root, "embeddings").select("vec_id", exact_search.sparse_terms(F.col("embedding"), 64).alias("terms"))
    found = exact_search.top_matches(vectors.where("vec_id % 20 = 0"), vectors, k=20, id="vec_id")
    return found.withColumnRenamed("id", "vec_id")

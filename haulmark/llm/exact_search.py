"""Exact search for the rows with the highest inner products.

Rows are sparse: a list of terms with integer weights. Within a block, every
term has a posting list of the rows that hold it. The terms of the queries are
taken one at a time, and each scatters its weighted postings into a dense
array of scores; partition selection then keeps the best of every query. The
best of all blocks are merged at the end.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haulmark.llm.blocks import finite_components, highest, matching_ids, meet, packed, smallest_kind, whole_components

#: Rows a block; queries whose scores are summed side by side.
QUERY_BLOCK, ROW_BLOCK, TOGETHER = 1024, 8192, 64


def sparse_terms(vector: Column, scale: int) -> Column:
    """Terms of a dense vector: the places of its components and ``floor(scale * component)``, zeros left out.

    Null for a vector that is null or holds a null or non-finite component.
    """
    values = vector.cast("array<double>")
    terms = F.transform(whole_components(values, scale), lambda w, i: F.struct(i.cast("long").alias("term"), w.alias("weight")))
    return F.when(finite_components(values), F.filter(terms, lambda t: t["weight"] != 0))


def _entries(block: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(row, term, weight)`` of all terms in a block, by term and row; equal terms of a row are summed."""
    lists = block["terms"].combine_chunks()
    rows = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
    terms, weights = (x.to_numpy(zero_copy_only=False) for x in lists.flatten().flatten())
    order = np.lexsort((rows, terms))
    rows, terms, weights = rows[order], terms[order], weights[order]
    new = np.flatnonzero((np.diff(terms, prepend=0) != 0) | (np.diff(rows, prepend=-1) != 0))
    return rows[new], terms[new], np.add.reduceat(weights, new) if len(new) else weights


def _largest(rows: np.ndarray, weights: np.ndarray, count: int) -> int:
    """A bound of any row's sum of absolute weights."""
    return int(np.bincount(rows, np.abs(weights.astype(np.float64)), count).max(initial=0)) + 1


def _search(query: dict, block: pa.Table, k: int) -> pa.Table:
    block = block.sort_by("id")
    queries = query["block"]
    rows, terms, weights = _entries(block)
    asked, asked_terms, factors = _entries(queries)
    bound = _largest(asked, factors, len(queries)) * int(np.abs(weights.astype(np.float64)).max(initial=0) + 1)
    kind = smallest_kind(bound)
    weights, factors = weights.astype(kind), factors.astype(kind)
    ours, theirs = matching_ids(queries["id"], block["id"])
    found_queries, found_rows, found_scores = [], [], []
    for low in range(0, len(queries), TOGETHER):
        high = min(low + TOGETHER, len(queries))
        scores = np.zeros((len(block), high - low), kind)
        part = (asked >= low) & (asked < high)
        names, place = np.unique(asked_terms[part], return_inverse=True)
        table = np.zeros((len(names), high - low), kind)
        table[place, asked[part] - low] = factors[part]
        begins, ends = np.searchsorted(terms, names), np.searchsorted(terms, names, "right")
        for factor, begin, end in zip(table, begins, ends, strict=True):
            scores[rows[begin:end]] += weights[begin:end, None] * factor
        for place in range(low, high):
            others = np.flatnonzero(theirs != ours[place])
            each = scores[others, place - low]
            best = highest(each, k)
            found_queries.append(np.full(len(best), place))
            found_rows.append(others[best])
            found_scores.append(each[best].astype(np.int64))
    places = np.concatenate(found_queries)
    return pa.table(
        {
            "query": (np.int64(query["number"]) << 32) + places,
            "query_id": queries["id"].take(pa.array(places)),
            "id": block["id"].take(pa.array(np.concatenate(found_rows))),
            "score": np.concatenate(found_scores),
        }
    )


def top_matches(queries: DataFrame, rows: DataFrame, k: int, id: str = "id", terms: str = "terms") -> DataFrame:
    """The ``k`` rows with the highest inner product for every query.

    ``terms`` is ``array<struct<term bigint, weight bigint>>``; a missing term
    weighs zero. Returns ``query_id, rank, id, score``, ranks from 1, equal
    scores by smaller id. A row with the query's id is no match of it. Queries
    and rows without an id or terms take no part; an empty list takes part and
    scores zero. A repeated row is found as often as it occurs, and a repeated
    query is answered as often. With fewer than ``k`` other rows, all are returned.
    """

    def side(df: DataFrame) -> DataFrame:
        return df.select(F.col(id).alias("id"), F.col(terms).alias("terms")).where("id is not null and terms is not null")

    id_type = rows.schema[id].dataType.simpleString()
    found = meet(
        packed(side(queries), QUERY_BLOCK, "exact_search/queries"),
        packed(side(rows), ROW_BLOCK, "exact_search/rows"),
        partial(_search, k=k),
        f"query bigint, query_id {id_type}, id {id_type}, score bigint",
    )
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")

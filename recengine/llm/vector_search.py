"""Exact top-k search by inner product over whole-number vectors, by MaxScore.

Each dimension is a query term, and a shard of vectors keeps one posting list per dimension with
the smallest and largest value in it. These bound what a term can add to a score. Given the k-th
best score so far, the terms with small bounds are non-essential: they can't lift a vector over it
by themselves. The essential lists are added up for the whole shard, the others only for vectors
that can still reach the k best.

Queries meet shards in a grid of cells of bounded size; the k best of each cell are merged.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_FOUND = "query_id long, vec_id long, score long"

# Vectors and queries that one cell holds.
SHARD = 4096
QUERIES = 2048

_PROBED = 8


def whole_numbers(vectors: DataFrame, id_column: str, vector_column: str, scale: int = 256) -> DataFrame:
    """Rows of (vec_id, vector) with each component x as floor(scale * x).

    Vectors that are null, or hold a null, infinite or undefined component, are left out, and so
    are rows without an id.
    """
    vector = F.col(vector_column).cast("array<double>")
    # A product that is no number or infinite fails the comparison, and so does a null.
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < F.lit(float("inf")), F.lit(False)) & ~F.isnan(x))
    return vectors.where(F.col(id_column).isNotNull() & F.col(vector_column).isNotNull() & finite).select(
        F.col(id_column).cast("long").alias("vec_id"),
        F.transform(vector, lambda x: F.floor(x * F.lit(float(scale)))).alias("vector"),
    )


def _best(query: np.ndarray, lists: np.ndarray, low: np.ndarray, high: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and scores of all vectors in the shard that may be among the k best, ties included."""
    n = lists.shape[1]
    if n <= k:
        return np.arange(n), query @ lists
    bounds = np.maximum(query * low, query * high)
    terms = np.argsort(-bounds, kind="stable")
    # What the terms after each one can add at most.
    rest = np.append(np.cumsum(bounds[terms][::-1])[::-1], 0)
    first_scores = query @ lists[:, : 4 * k]
    bar = np.partition(first_scores, len(first_scores) - k)[len(first_scores) - k]
    essential = int(np.argmax(rest < bar)) if (rest < bar).any() else len(terms)
    scores = query[terms[:essential]] @ lists[terms[:essential]]
    places = np.arange(n)
    while True:
        near = scores + rest[essential] >= bar
        places, scores = places[near], scores[near]
        if essential == len(terms):
            return places, scores
        probed = terms[essential : essential + _PROBED]
        scores = scores + query[probed] @ lists[np.ix_(probed, places)]
        essential += len(probed)


def _search_cell(k: int):
    def search(queries: pd.DataFrame, shard: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(queries) and len(shard):
            ids = shard["vec_id"].to_numpy()
            lists = np.stack(shard["vector"].to_list()).astype(np.int64).T
            asked = np.stack(queries["vector"].to_list()).astype(np.int64)
            # Doubles add whole numbers exactly below 2**53 and are much faster.
            largest = float(np.abs(lists).max(initial=0)) * float(np.abs(asked).max(initial=0)) * max(1, len(lists))
            if largest < 2**53:
                lists, asked = lists.astype(np.float64), asked.astype(np.float64)
            lists = np.ascontiguousarray(lists)
            low, high = lists.min(axis=1), lists.max(axis=1)
            for query_id, query in zip(queries["vec_id"], asked):
                places, scores = _best(query, lists, low, high, k + 1)
                other = ids[places] != query_id
                places, scores = places[other], scores[other]
                order = np.lexsort((ids[places], -scores))[:k]
                found.append((np.full(len(order), query_id), ids[places[order]], scores[order].astype(np.int64)))
        columns = (np.concatenate(c) for c in zip(*found)) if found else [np.zeros(0, np.int64)] * 3
        return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), columns)))

    return search


def top_k(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The k highest inner products of each query with all other vectors: query_id, rank, vec_id, score.

    Both inputs are rows of (vec_id, vector) with whole numbers. A query doesn't find rows with
    its own id. Equal scores are ranked by vec_id. Vectors of another length than the query's
    aren't compared with it. With fewer than k others, all are returned.
    """
    shards = max(1, math.ceil(vectors.count() / SHARD))
    groups = max(1, math.ceil(queries.count() / QUERIES))
    asked = queries.distinct().select(
        "*", F.size("vector").alias("length"), F.pmod(F.xxhash64("vec_id"), F.lit(groups)).alias("group"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))).alias("shard"),
    )
    held = vectors.distinct().select(
        "*", F.size("vector").alias("length"), F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long"))).alias("group"),
        F.pmod(F.xxhash64("vec_id"), F.lit(shards)).alias("shard"),
    )
    cell = ("length", "group", "shard")
    found = asked.groupBy(*cell).cogroup(held.groupBy(*cell)).applyInPandas(_search_cell(k), _FOUND)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

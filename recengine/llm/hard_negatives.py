"""Hard negatives for contrastive training, scored exactly with the method of Four Russians.

An anchor's hard negatives are rows of other labels that score nearly as high as its positives, but
not higher. All scores are inner products of whole-number vectors. They are added up from tables:

* Each eight dimensions of an anchor get a table with the sums of all 256 subsets of its values.
* Candidates are packed into bit planes: one byte holds one bit of each of eight dimensions. That
  byte is the place of a subset's sum in the anchor's table.
* Looking up a plane, doubling the total and going on to the next lower plane gives the score.

Anchors meet candidates in a grid of cells of bounded size, once to find the positives and once, with
their scores known, to find the negatives. Each cell returns its few best rows per anchor.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Anchors and candidates that one cell holds, and how many of them are scored at once.
ANCHORS = 4096
CANDIDATES = 65536
ANCHORS_AT_ONCE = 64
CANDIDATES_AT_ONCE = 4096

_PACKED = "vec_id long, label long, length int, planes binary"
_FOUND = "anchor_id long, positive_id long, positive_score long, vec_id long, score long"


def labelled_vectors(rows: DataFrame, id_column: str, label_column: str, vector_column: str, scale: int = 256) -> DataFrame:
    """Rows of (vec_id, label, vector) with each component x as floor(scale * x).

    Rows without an id, a label or a vector are left out, and so are vectors that hold a null,
    infinite or undefined component.
    """
    vector = F.col(vector_column).cast("array<double>")
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return rows.where(F.col(id_column).isNotNull() & F.col(label_column).isNotNull() & vector.isNotNull() & finite).select(
        F.col(id_column).cast("long").alias("vec_id"),
        F.col(label_column).cast("long").alias("label"),
        F.transform(vector, lambda x: F.floor(x * float(scale))).alias("vector"),
    )


def bit_planes(vectors: np.ndarray, lowest: int, planes: int) -> np.ndarray:
    """Bytes by row, plane (highest first) and eight dimensions: one bit of each value above ``lowest``."""
    raised = vectors - lowest
    bits = (raised[:, None, :] >> np.arange(planes - 1, -1, -1)[:, None]) & 1
    return np.packbits(bits.astype(np.uint8), axis=2, bitorder="little")


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """Tables by eight dimensions, subset and anchor: the sum of the anchor's values in the subset."""
    n, length = anchors.shape
    values = np.zeros((-(-length // 8) * 8, n), anchors.dtype)
    values[:length] = anchors.T
    tables = np.zeros((len(values) // 8, 256, n), anchors.dtype)
    for j in range(8):
        tables[:, 1 << j : 2 << j] = tables[:, : 1 << j] + values[j::8, None]
    return tables


def table_scores(tables: np.ndarray, packed: np.ndarray, lowest: int) -> np.ndarray:
    """Inner products by candidate and anchor: lookups for each plane, each worth twice the next one's."""
    scores = np.zeros((len(packed), tables.shape[2]), tables.dtype)
    for plane in range(packed.shape[1]):
        scores <<= 1
        for group, table in enumerate(tables):
            scores += table[packed[:, plane, group]]
    # The full subset of each table adds up to the sum of the anchor's values.
    return scores + lowest * tables[:, 255].sum(axis=0)


def _pack(lowest: int, planes: int):
    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            frame = batch.to_pandas()
            for length, rows in frame.groupby(frame["vector"].map(len)):
                packed = bit_planes(np.stack(rows["vector"].to_list()).astype(np.int64), lowest, planes) if length else np.zeros((len(rows), 0))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(rows["vec_id"]), pa.array(rows["label"]), pa.array([length] * len(rows), pa.int32()), pa.array([p.tobytes() for p in packed], pa.binary())],
                    ["vec_id", "label", "length", "planes"],
                )

    return pack


def _first(places: np.ndarray, scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Of the given places, the ``k`` with the highest scores, ties by id."""
    if len(places) > k:
        found = scores[places]
        places = places[found >= np.partition(found, len(found) - k)[len(found) - k]]
    return places[np.lexsort((ids[places], -scores[places]))[:k]]


def _search(lowest: int, planes: int, kind: type, k: int, percent: int | None):
    """Search one cell for rows of the anchors' labels, or with ``percent`` for hard negatives."""

    def search(anchors: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(anchors) and len(candidates) and anchors["length"].iloc[0]:
            ids, labels = candidates["vec_id"].to_numpy(), candidates["label"].to_numpy()
            packed = np.frombuffer(b"".join(candidates["planes"]), np.uint8).reshape(len(ids), planes, -1)
            for label, alike in anchors.groupby("label"):
                wanted = np.flatnonzero((labels == label) == (percent is None))
                for start in range(0, len(alike) if len(wanted) else 0, ANCHORS_AT_ONCE):
                    block = alike.iloc[start : start + ANCHORS_AT_ONCE]
                    tables = subset_sums(np.stack(block["vector"].to_list()).astype(kind))
                    for first in range(0, len(wanted), CANDIDATES_AT_ONCE):
                        some = wanted[first : first + CANDIDATES_AT_ONCE]
                        scores = np.ascontiguousarray(table_scores(tables, packed[some], lowest).T).astype(np.int64)
                        for anchor, bars, row in zip(block["vec_id"], block["positives"], scores):
                            others = ids[some] != anchor
                            for bar in bars if percent is not None else [None]:
                                fits = others
                                if bar is not None:
                                    fits = others & (row <= bar["score"]) & (100 * row >= percent * bar["score"])
                                best = _first(np.flatnonzero(fits), row, ids[some], k)
                                positive = (0, 0) if bar is None else (bar["vec_id"], bar["score"])
                                found.append((np.full(len(best), anchor), np.full(len(best), positive[0]), np.full(len(best), positive[1]), ids[some][best], row[best]))
        names = ("anchor_id", "positive_id", "positive_score", "vec_id", "score")
        return pd.DataFrame({n: np.concatenate(c).astype(np.int64) for n, c in zip(names, zip(*found))} if found else {n: np.zeros(0, np.int64) for n in names})

    return search


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5, percent: int = 80) -> DataFrame:
    """Rows of other labels that score from ``percent`` of a positive's score up to all of it.

    Both inputs are rows of (vec_id, label, vector) with whole numbers, as ``labelled_vectors``
    makes them. An anchor's positives are the first rows of its label, its own id aside. Returns
    anchor_id, positive_id, rank, negative_id, positive_score and negative_score: the first
    ``negatives`` rows for each positive, higher scores first and ties by vec_id. Fewer are returned
    if there are fewer, and none for positives that score below 0. Equal rows count once. Vectors of
    another length than the anchor's aren't compared with it. Scores must fit in 64 bits.
    """
    spark = vectors.sparkSession
    vectors, anchors = vectors.distinct(), anchors.distinct()
    smallest, largest, longest, n = vectors.agg(
        F.min(F.array_min("vector")), F.max(F.array_max("vector")), F.max(F.size("vector")), F.count("*")
    ).first()
    lowest, span = smallest or 0, (largest or 0) - (smallest or 0)
    planes = max(1, span.bit_length())
    reach = max(abs(smallest or 0), abs(largest or 0))
    kind = np.int32 if reach * 2 ** (planes + 1) * (longest or 1) < 2**31 else np.int64

    groups = max(1, math.ceil(anchors.count() / ANCHORS))
    # Small tables are cut finer, to give all cores some cells.
    finer = min(4 * spark.sparkContext.defaultParallelism // groups, n // 1024)
    shards = max(1, math.ceil(n / CANDIDATES), finer)
    cell = ("length", "group", "shard")

    def numbers(count: int):
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    packed = vectors.mapInArrow(_pack(lowest, planes), _PACKED)
    held = packed.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int")).withColumn("group", numbers(groups))

    def best(asked: DataFrame, k: int, percent: int | None) -> DataFrame:
        asked = asked.select(
            "*", F.size("vector").alias("length"), F.pmod(F.xxhash64("vec_id"), F.lit(groups)).cast("int").alias("group"), numbers(shards).alias("shard")
        )
        sides = [side.repartition(groups * shards, *cell).groupBy(*cell) for side in (asked, held)]
        search = _search(lowest, planes, kind, k, percent)
        found = sides[0].cogroup(sides[1]).applyInPandas(lambda a, b: search(a, b), _FOUND)
        order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    none = F.expr("cast(null as array<struct<vec_id: long, score: long>>)")
    nearest = best(anchors.withColumn("positives", none), positives, None)
    bars = nearest.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("vec_id", "score")).alias("positives"))
    return best(anchors.join(bars, "vec_id"), negatives, percent).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )

"""Links between rows: finding them within groups, and the connected components they form."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each node of ``links`` (a, b) reaches: node, component.

    In each round every node joins itself and its neighbours to the smallest of them, which
    shortens all paths, until each component is a star around its smallest node. A node with
    many neighbours costs a row for each of them, never a group in memory. Nodes that only
    appear in links to themselves or to null aren't returned.
    """
    edges = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("component"))
    edges = edges.where("node > component").distinct().checkpoint()
    state = None
    while True:
        both = edges.union(edges.select("component", "node"))
        lowest = both.groupBy("node").agg(F.min("component").alias("low")).withColumn("low", F.least("node", "low"))
        joined = both.join(lowest, "node").select(F.col("component").alias("node"), F.col("low").alias("component"))
        edges = joined.union(lowest.select("node", "low")).where("node > component").distinct().checkpoint()
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "component").cast("decimal(38,0)"))).first()
        if now == state:
            return edges
        state = now


def grouped(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """The rows of each key, from batches sorted by it."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch.column(key).to_numpy()
        starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else []
        for a, b in zip(starts, np.append(starts[1:], len(keys))):
            if held and held[-1].column(key)[0].as_py() != keys[a]:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(a, b - a))
    if held:
        yield pa.Table.from_batches(held)


def spanning_links(n: int, similar: Callable[[int, np.ndarray], np.ndarray]) -> Iterator[tuple[int, np.ndarray]]:
    """Links that connect all that is similar: who is reached once is never searched for again."""
    waiting = np.arange(n)
    while len(waiting):
        reached, waiting = [int(waiting[0])], waiting[1:]
        while reached and len(waiting):
            one = reached.pop()
            near = similar(one, waiting)
            if near.any():
                yield one, waiting[near]
                reached += waiting[near].tolist()
                waiting = waiting[~near]

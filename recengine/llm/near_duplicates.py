"""Link documents whose sets of word shingles are nearly the same, and name each group.

1. Each text becomes its set of five-word shingles, of which a digest and a sketch of minwise
   tokens are kept. Texts with equal sets are one class from here on.
2. Chosen paths find the classes worth comparing: independent trees branch them by one minwise
   token after another, chosen at random for each node, until a few tasks can compare them. A node
   gets a second branch now and then, and the first ones get several, so that similar pairs aren't
   lost on the way. In each node all sketches are compared, which gives clusters that hold every
   likely link.
3. The full sets of each cluster are compared, and only links that hold there count.

What is too heavy for one task is cut into blocks, and each two blocks are compared in a task. Texts
that stay together on all levels, such as those made from one template, are compared that way too:
no pair is left out, at a cost that grows with the square of their number. Clusters too large even
for that are compared node by node.

A pair that shares just 80% of its shingles meets nowhere in one case of 7,000, or one of 2,800 if
its nodes branch on all levels; at 85% these are one of 30,000 and one of 15,000.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recengine.llm.components import connected_components, grouped, spanning_links
from recengine.llm.text import LOWER, WORD_BASE, flat, pieces, span_hashes, spread, words

SHINGLE = 5
TOKENS = 64
TREES = 6
DEPTH = 4
FIRST_BRANCHES = 6

# What a node or cluster may weigh: shingles of its texts, each text counting as LIGHTEST at least.
HEAVIEST = 2_000_000
LIGHTEST = 1_000

# Nodes and clusters of up to so many times that weight are cut into blocks right away.
BLOCKWISE = 4

_FACTORS = np.random.default_rng(5).integers(2**61, 2**62, TOKENS).astype(np.uint64) * np.uint64(2) + np.uint64(1)
_PRINTS = "doc_id long, n_shingles long, digest long, sketch array<int>"


def _shingles(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles, text by text, and the n + 1 borders of the texts."""
    data, borders = flat(column)
    if len(data) == 0:
        return np.zeros(0, np.uint64), np.zeros(len(column) + 1, np.int64)
    data = LOWER[data]
    starts, ends, first = words(data, borders)
    word = span_hashes(data, starts, ends)
    counts = np.diff(first)
    # Hashes of up to SHINGLE words from each word on; a text shorter than that is one shingle.
    reach = np.repeat(first[1:], counts) - np.arange(len(word))
    hashes = np.zeros(len(word), np.uint64)
    for step in range(SHINGLE):
        there = reach > step
        hashes[there] = hashes[there] * np.uint64(WORD_BASE) + word[np.flatnonzero(there) + step]
    opening = np.arange(len(word)) == np.repeat(first[:-1], counts)
    taken = (reach >= SHINGLE) | opening
    return spread(hashes[taken] + np.minimum(reach[taken], SHINGLE).astype(np.uint64)), np.append(0, np.cumsum(taken))[first]


def _prints(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece in pieces(batches, "text"):
        hashes, borders = _shingles(piece.column("text"))
        sizes, digests = np.zeros(piece.num_rows, np.int64), np.zeros(piece.num_rows, np.int64)
        for row, (a, b) in enumerate(zip(borders[:-1].tolist(), borders[1:].tolist())):
            if b > a:
                distinct = np.unique(hashes[a:b])
                sizes[row] = len(distinct)
                digests[row] = spread(distinct).sum(dtype=np.uint64).view(np.int64)
        filled = np.flatnonzero(np.diff(borders))
        sketch = np.zeros((len(filled), TOKENS), np.int32)
        if len(filled):
            for token, factor in enumerate(_FACTORS):
                smallest = np.minimum.reduceat(hashes * factor, borders[filled])
                sketch[:, token] = (smallest >> np.uint64(24)).astype(np.uint32).view(np.int32)
        offsets = np.append(0, np.cumsum(np.diff(borders) > 0)) * TOKENS
        yield pa.RecordBatch.from_arrays(
            [
                piece.column("doc_id"),
                pa.array(sizes),
                pa.array(digests),
                pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(sketch.reshape(-1))),
            ],
            ["doc_id", "n_shingles", "digest", "sketch"],
        )


def _links(pairs: Iterable[tuple[np.ndarray, int, np.ndarray]]) -> pa.RecordBatch:
    pairs = [(np.full(len(others), ids[one]), ids[others]) for ids, one, others in pairs]
    a, b = (np.concatenate(side) for side in zip(*pairs)) if pairs else [np.zeros(0, np.int64)] * 2
    return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])


def _compare_sketches(least: float):
    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for node in grouped(batches, "node"):
            ids = node.column("doc_id").to_numpy()
            sketch = node.column("sketch").combine_chunks().flatten().to_numpy().reshape(len(ids), TOKENS)
            similar = lambda one, others: (sketch[others] == sketch[one]).sum(axis=1) >= least * TOKENS
            yield _links((ids, one, others) for one, others in spanning_links(len(ids), similar))

    return compare


def _compare_sets(percent: int):
    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cluster in grouped(batches, "cluster"):
            ids = cluster.column("doc_id").to_numpy()
            sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in cluster.column("shingles").combine_chunks()]
            sizes = np.array([len(s) for s in sets])
            names, numbers = np.unique(np.concatenate(sets), return_inverse=True)
            starts = np.append(0, np.cumsum(sizes))
            marked = np.zeros(len(names), bool)

            def similar(one: int, others: np.ndarray) -> np.ndarray:
                own = numbers[starts[one] : starts[one + 1]]
                marked[own] = True
                alike = (np.minimum(sizes[others], len(own)) * 100 >= percent * np.maximum(sizes[others], len(own))).nonzero()[0]
                shared = np.zeros(len(others), np.int64)
                for at in alike:
                    other = others[at]
                    shared[at] = np.count_nonzero(marked[numbers[starts[other] : starts[other + 1]]])
                marked[own] = False
                return 100 * shared >= percent * (sizes[others] + len(own) - shared)

            yield _links((ids, one, others) for one, others in spanning_links(len(ids), similar))

    return compare


def _sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece in pieces(batches, "text"):
        hashes, borders = _shingles(piece.column("text"))
        sets = [np.unique(hashes[a:b]).tobytes() for a, b in zip(borders[:-1], borders[1:])]
        yield pa.RecordBatch.from_arrays([piece.column("doc_id"), piece.column("cluster"), pa.array(sets, pa.binary())], ["doc_id", "cluster", "shingles"])


def _cells(rows: DataFrame, group: str) -> DataFrame:
    """Groups that one task can compare: ``group``, doc_id. Each two texts of a group share one.

    Takes the count ``n`` and the weight ``total`` of each group along with its rows.
    """
    blocks = F.when(F.col("total") <= HEAVIEST, 1).otherwise(F.least("n", F.ceil(F.col("total") * 2 / HEAVIEST))).cast("int")
    own = F.pmod(F.xxhash64("doc_id", group), F.col("blocks")).cast("int")
    rows = rows.withColumn("blocks", blocks).withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    cell = F.when(F.col("blocks") == 1, F.col(group)).otherwise(F.xxhash64(group, F.least("own", "other"), F.greatest("own", "other")))
    return rows.select(cell.alias(group), "doc_id")


def _leaves(classes: DataFrame, percent: int) -> DataFrame:
    """The last nodes of all trees, with at least two classes in them: node, doc_id."""
    # A pair at the limit stays together in percent / 100 of the branches, so nodes have 100 / percent on average.
    twofold = round(10_000 / percent - 100)
    light = F.greatest("n_shingles", F.lit(LIGHTEST)).alias("weight")
    first = F.explode(F.transform(F.sequence(F.lit(0), F.lit(TREES - 1)), lambda t: F.xxhash64(t, F.element_at("sketch", t + 1))))
    rows = classes.select(first.alias("node"), "doc_id", light)
    leaves = None
    for depth in range(DEPTH + 1):
        sizes = rows.groupBy("node").agg(F.count("*").alias("n"), F.sum("weight").alias("total")).where("n > 1")
        rows = rows.join(sizes, "node").checkpoint()
        last = (F.col("total") <= BLOCKWISE * HEAVIEST) | (F.col("n") == 2) | F.lit(depth == DEPTH)
        found = _cells(rows.where(last), "node")
        leaves = found if leaves is None else leaves.union(found)
        rows = rows.where(~last)
        if depth == DEPTH or rows.isEmpty():
            return leaves
        # The node chooses the next token of each branch.
        chosen = lambda branch: F.xxhash64("node", F.lit(branch), F.element_at("sketch", F.pmod(F.xxhash64("node", F.lit(branch)), F.lit(TOKENS)).cast("int") + 1))
        if depth == 0:
            branches = F.array(*(chosen(b) for b in range(1, FIRST_BRANCHES + 1)))
        else:
            branches = F.when(F.pmod(F.xxhash64(F.lit("second"), "node"), F.lit(100)) < twofold, F.array(chosen(1), chosen(2))).otherwise(F.array(chosen(1)))
        rows = rows.select("node", "doc_id", "weight").join(classes.select("doc_id", "sketch"), "doc_id").select(F.explode(branches).alias("node"), "doc_id", "weight")


def near_duplicate_groups(documents: DataFrame, percent: int = 85) -> DataFrame:
    """Groups of documents linked by 100 * intersection >= ``percent`` * union of their shingle sets.

    Returns doc_id, n_shingles, component_id (the smallest doc_id reachable over links) and kept
    (doc_id = component_id), one row per input row. Words are runs without white space, A to Z
    in lower case; a text of fewer than five words is one shingle. Texts without words, and rows
    without a doc_id, are linked with nothing and kept. Rows that repeat a doc_id count as one
    document with the links of all of them.
    """
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    prints = texts.mapInArrow(_prints, _PRINTS).checkpoint()
    linkable = prints.where("n_shingles > 0 and doc_id is not null")
    classes = linkable.groupBy("digest", "n_shingles").agg(F.min("doc_id").alias("doc_id"), F.first("sketch").alias("sketch")).checkpoint()

    leaves = _leaves(classes, percent).checkpoint()
    partitions = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Sketches are off by four standard deviations in about one pair of 10,000.
    share = percent / 100
    margin = 4 * (share * (1 - share) / TOKENS) ** 0.5
    likely = (
        leaves.join(classes.select("doc_id", "sketch"), "doc_id")
        .repartition(partitions, "node")
        .sortWithinPartitions("node")
        .mapInArrow(_compare_sketches(share - margin), "a long, b long")
    )
    clusters = connected_components(likely)
    clusters = clusters.union(clusters.select("component", "component").distinct())

    weights = classes.select("doc_id", F.greatest("n_shingles", F.lit(LIGHTEST)).alias("weight"))
    totals = clusters.join(weights, clusters.node == weights.doc_id).groupBy("component").agg(F.count("*").alias("n"), F.sum("weight").alias("total"))
    sized = clusters.join(totals, "component").select(F.col("node").alias("doc_id"), F.col("component").alias("cluster"), "n", "total")
    whole = _cells(sized.where(F.col("total") <= BLOCKWISE * HEAVIEST), "cluster")
    by_node = sized.where(F.col("total") > BLOCKWISE * HEAVIEST).join(leaves, "doc_id").select(F.xxhash64("cluster", "node").alias("cluster"), "doc_id")
    links = (
        texts.join(whole.union(by_node), "doc_id")
        .mapInArrow(_sets, "doc_id long, cluster long, shingles binary")
        .repartition(partitions, "cluster")
        .sortWithinPartitions("cluster")
        .mapInArrow(_compare_sets(percent), "a long, b long")
    )
    same = linkable.join(classes.select("digest", "n_shingles", F.col("doc_id").alias("b")), ["digest", "n_shingles"]).select(F.col("doc_id").alias("a"), "b")
    components = connected_components(links.union(same)).select(F.col("node").alias("doc_id"), F.col("component").alias("component_id"))
    component = F.coalesce("component_id", "doc_id")
    return prints.join(components, "doc_id", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept")
    )

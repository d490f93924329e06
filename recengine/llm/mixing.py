"""Mix sources to target weights by taking each document a whole number of times.

A source that should give 1.4 times its words gives each document once and another 0.4 times.
Drawing each document for itself would miss the target by chance, so the fractions are rounded
together (pivotal rounding): of two documents, one hands words to the other at random until one
of them is taken wholly or not at all. The number of words stays the same in every step, each
document keeps its probability, and one open document is left at the end.

The steps form a tree: blocks of documents leave one open document each, and these meet in the
next level's blocks. No task sees more than a block, however large its source is. In the block
where a source's tree ends, the last open document is rounded to the nearer side, and smaller
ones make up for the words that this adds or takes away.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
BLOCK = 64

# Shares of a document's words below this, or as near to the whole, are rounding errors of doubles.
_TINY = 1e-9


def source_targets(sizes: DataFrame, weights: Sequence[float], most: float) -> DataFrame:
    """Words to take from each source, from rows of (source, size).

    The sources, ordered by code point with null last, get ``weights`` in turn and share the
    total number of words by them. No target exceeds ``most`` times its source's words; what a
    source can't give, the others share by weight. That is one common rate per weight, cut off
    at each source's limit: sources are sorted by the rate that exhausts them, and the rate is
    settled at the first source that it doesn't exhaust.
    """
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    turn = F.array(*(F.lit(float(w)) for w in weights))[(number - 1) % len(weights)]
    sources = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("weight", turn)
        .withColumn("limit", F.col("source_size") * F.lit(float(most)))
        .withColumn("exhausting", F.col("limit") / F.col("weight"))
    )
    everything = Window.partitionBy()
    ordered = Window.orderBy("exhausting", F.col("source").asc_nulls_last())
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    onwards = ordered.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    total = F.sum("source_size").over(everything)
    rate = (total - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("weight").over(onwards)
    settled = F.min(F.when(F.col("rate") <= F.col("exhausting"), F.struct("exhausting", "rate"))).over(everything)
    return (
        sources.withColumn("rate", rate)
        .withColumn("target", F.least("limit", F.col("weight") * F.coalesce(settled["rate"], F.col("exhausting"))))
        .select("source", "source_size", "target")
    )


def _chance(seed: int, *columns: Column) -> Column:
    """A number from 0 to 1 that depends on the columns only, so that reruns agree."""
    return F.pmod(F.xxhash64(F.lit(seed), *columns), F.lit(2**52)) / F.lit(float(2**52))


def _is_open(row: Column) -> Column:
    return (row["words"] > row["size"] * _TINY) & (row["words"] < row["size"] * (1 - _TINY))


def _settle_block(rows: Column, seed: int) -> Column:
    """Pair the documents of a block one after another; at most the last of the result stays open."""

    def pair(done: Column, row: Column) -> Column:
        held = F.element_at(done, -1)
        to_held = F.least(held["size"] - held["words"], row["words"])
        to_row = F.least(row["size"] - row["words"], held["words"])
        rises = _chance(seed, held["doc_id"], row["doc_id"]) * (to_held + to_row) < to_row
        moved = F.when(rises, to_held).otherwise(-to_row)
        held_after = held.withField("words", held["words"] + moved)
        row_after = row.withField("words", row["words"] - moved)
        settled = F.slice(done, F.lit(1), F.greatest(F.size(done) - 1, F.lit(0)))
        return (
            F.when((F.size(done) == 0) | ~_is_open(held), F.array_append(done, row))
            .when(_is_open(held_after), F.concat(settled, F.array(row_after, held_after)))
            .otherwise(F.concat(settled, F.array(held_after, row_after)))
        )

    return F.aggregate(rows, F.slice(rows, 1, 0), pair)


def _round_off(rows: Column) -> Column:
    """Close what is open: round each document's words, and hand the rest to the next smaller one."""
    start = F.struct(F.lit(0.0).alias("rest"), F.slice(rows, 1, 0).alias("rows"))

    def close(done: Column, row: Column) -> Column:
        wanted = row["words"] + done["rest"]
        words = F.when(wanted > row["size"] / 2, row["size"].cast("double")).otherwise(0.0)
        return F.struct((wanted - words).alias("rest"), F.array_append(done["rows"], row.withField("words", words)).alias("rows"))

    return F.aggregate(F.sort_array(rows, asc=False), start, close)["rows"]


def take_documents(documents: DataFrame, weights: Sequence[float] = (5, 2, 1), most: float = 3, seed: int = 0) -> DataFrame:
    """How often the mix takes each document: doc_id, source, size, source_size, target, copies.

    Size is the number of words (runs without white space; 0 for null). ``copies`` is a whole
    number of at most ``most`` rounded up. The copies of a source add up to its target but for
    a few words, as near as its small documents allow. Documents without words are taken 0 times. Every input row gives one row, repeated rows
    and rows without doc_id or source included; all rows without a source form one source.
    """
    sizes = documents.select(
        F.col("doc_id").cast("long"), "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")
    ).checkpoint()
    targets = source_targets(sizes, weights, most)
    targets = targets.select(F.col("source").alias("of"), "source_size", "target")
    share = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rows = (
        sizes.join(targets, F.col("source").eqNullSafe(F.col("of")))
        .withColumn("whole", F.when(F.col("size") > 0, F.floor(share)).otherwise(0))
        .withColumn("words", F.when(F.col("size") > 0, (share - F.floor(share)) * F.col("size")).otherwise(0.0))
    )
    fields = ["size", "doc_id", "source_size", "target", "whole", "words"]
    counts = sizes.groupBy(F.col("source").alias("of")).agg(F.count("*").alias("n"))
    largest = counts.agg(F.max("n")).first()[0] or 0
    level, width, settled = 0, 1, []
    remaining = rows.select("source", *fields)
    while width < largest or level == 0:
        width *= BLOCK
        # As many blocks as the source's open documents fill; large sources are dealt out by document.
        blocks = (
            remaining.join(counts, F.col("source").eqNullSafe(F.col("of")))
            .withColumn("blocks", F.ceil(F.col("n") / width))
            .groupBy("source", "blocks", F.pmod(F.xxhash64(F.lit(level), "doc_id", "size"), "blocks").alias("block"))
            .agg(F.sort_array(F.collect_list(F.struct(*fields)), asc=False).alias("rows"))
            # One block waits for the last level, which then has small documents to round off with.
            .withColumn("waits", (F.col("blocks") > 1) & (F.col("block") == 0))
            .withColumn("rows", F.when(F.col("waits"), F.col("rows")).otherwise(_settle_block(F.col("rows"), seed + level)))
            .withColumn("rows", F.when(F.col("blocks") == 1, _round_off(F.col("rows"))).otherwise(F.col("rows")))
        )
        after = blocks.select("source", F.explode("rows").alias("row")).select("source", "row.*").checkpoint()
        still_open = _is_open(F.struct("words", "size"))
        settled.append(after.where(~still_open))
        remaining = after.where(still_open)
        level += 1
    copies = F.col("whole") + F.when(F.col("words") > F.col("size") / 2, 1).otherwise(0)
    return reduce(DataFrame.unionByName, settled).select(
        "doc_id", "source", "size", "source_size", "target", copies.cast("int").alias("copies")
    )

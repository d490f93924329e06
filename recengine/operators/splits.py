"""Dataset splits that do not depend on partitioning.

* :func:`random_split` hashes each (user, product) pair into one of 10000
  buckets; buckets below 8000 train. It is a projection, so it costs no
  shuffle and is identical on every run and every cluster layout.
* :func:`ordered_split` numbers rows in file order without a single-partition
  window over the rows: they are numbered within blocks of lines (a huge file
  is spread over many), and shifted by the counts of the blocks before.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recengine.functions.hashing import DEFAULT_SEED, in_training, split_bucket

BLOCK_LINES = 1_000_000


def random_split(ratings: DataFrame, train_fraction: float = 0.8, seed: int = DEFAULT_SEED) -> DataFrame:
    """Add ``bucket`` and ``side`` ('train' or 'test') to every rating row."""
    bucket = split_bucket("user_id", "product_id", seed)
    return ratings.withColumn("bucket", bucket).withColumn(
        "side", F.when(in_training(F.col("bucket"), train_fraction), F.lit("train")).otherwise(F.lit("test"))
    )


def training_part(ratings: DataFrame, train_fraction: float = 0.8, seed: int = DEFAULT_SEED) -> DataFrame:
    return ratings.where(in_training(split_bucket("user_id", "product_id", seed), train_fraction))


def holdout_part(ratings: DataFrame, train_fraction: float = 0.8, seed: int = DEFAULT_SEED) -> DataFrame:
    return ratings.where(~in_training(split_bucket("user_id", "product_id", seed), train_fraction))


def persisted_split(ratings: DataFrame, train_fraction: float = 0.8, seed: int = DEFAULT_SEED):
    """Split once and keep the typed rows, so training and holdout do not re-read the feed.

    Returns ``(sided, train, holdout)``; call ``sided.unpersist()`` when done.
    Only three typed columns and the side are kept, far less than the raw text.
    """
    sided = random_split(ratings.select("user_id", "product_id", "rating"), train_fraction, seed)
    sided = sided.select("user_id", "product_id", "rating", "side").persist()
    train = sided.where(F.col("side") == "train").drop("side")
    holdout = sided.where(F.col("side") == "test").drop("side")
    return sided, train, holdout


def number_in_order(rows: DataFrame, order: list[str], drop: tuple[str, ...] = ()) -> tuple[DataFrame, int]:
    """Add ``position``, the 1-based place of each row in ``order`` (ties broken arbitrarily).

    ``order`` starts with the file and the line number. Lines are counted per block of
    ``BLOCK_LINES`` numbers; the few counts give each block's offset, and rows are numbered within
    their block. Returns the numbered rows, without the columns in ``drop``, and their count.
    """
    file, line = order[:2]
    # Structs with nulls in them equal each other in joins, so rows without a file or line number stay.
    block = F.struct(F.col(file).alias("file"), F.floor(F.col(line) / BLOCK_LINES).alias("number"))
    counts = rows.groupBy(block.alias("_block")).agg(F.count("*").alias("_n"))
    before = F.sum("_n").over(Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.select("_block", F.coalesce(before, F.lit(0)).alias("_before"))
    local = F.row_number().over(Window.partitionBy("_block").orderBy(*order))
    numbered = rows.withColumn("_block", block).withColumn("_local", local).drop(*drop).join(offsets, "_block")
    numbered = numbered.withColumn("position", (F.col("_before") + F.col("_local")).cast("bigint"))
    total = counts.agg(F.sum("_n")).first()[0] or 0
    return numbered.select(*(c for c in rows.columns if c not in drop), "position"), total


def ordered_split(
    rows: DataFrame,
    order: list[str],
    train_fraction: float = 0.9,
    drop: tuple[str, ...] = (),
) -> DataFrame:
    """Number rows in ``order`` and mark the first ``floor(train_fraction * n)`` as 'train'."""
    numbered, total = number_in_order(rows, order, drop)
    cut = math.floor(total * float(train_fraction))
    side = F.when(F.col("position") <= F.lit(cut), F.lit("train")).otherwise(F.lit("test"))
    return numbered.withColumn("side", side)

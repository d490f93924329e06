"""Splits are disjoint, complete and independent of partitioning."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import plan_text
from recengine.operators.splits import number_in_order, ordered_split, random_split


@pytest.mark.parametrize("n,train", [(0, 0), (1, 0), (10, 9), (19, 17)])
def test_ordered_split_cut(spark, n, train):
    rows = spark.range(n).select(F.lit("f").alias("source_file"), F.col("id").alias("line_no"))
    split = ordered_split(rows, ["source_file", "line_no"], 0.9)
    assert split.where("side = 'train'").count() == train
    assert split.count() == n


def test_positions_follow_order_even_in_one_huge_file(spark):
    rows = spark.range(5000).select(
        F.when(F.col("id") < 4000, F.lit("big")).otherwise(F.lit("small")).alias("source_file"),
        (F.lit(10000) - F.col("id")).alias("line_no"),
    ).repartition(7)
    numbered, total = number_in_order(rows, ["source_file", "line_no"])
    got = [r["line_no"] for r in numbered.orderBy("position").collect()]
    assert total == 5000
    assert [r["position"] for r in numbered.orderBy("position").collect()] == list(range(1, 5001))
    big = sorted(10000 - i for i in range(4000))
    small = sorted(10000 - i for i in range(4000, 5000))
    assert got == big + small


def test_random_split_ignores_partitioning(spark):
    ratings = spark.range(2000).select(
        (F.col("id") % 97).cast("int").alias("user_id"), (F.col("id") % 13).cast("int").alias("product_id"),
        F.lit(3.0).alias("rating"),
    )
    a = {tuple(r) for r in random_split(ratings).collect()}
    b = {tuple(r) for r in random_split(ratings.repartition(11)).collect()}
    assert a == b
    sides = {}
    for u, p, _, bucket, side in a:
        assert side == ("train" if bucket < 8000 else "test")
        assert sides.setdefault((u, p), side) == side


def test_split_bucket_value(spark):
    # md5('42:1:10') starts with the hex digits that give this bucket.
    import hashlib

    want = int(hashlib.md5(b"42:1:10").hexdigest()[:8], 16) % 10000
    row = random_split(spark.createDataFrame([(1, 10, 4.0)], "user_id int, product_id int, rating double")).first()
    assert row["bucket"] == want


def test_only_the_counts_of_an_ordered_split_meet_in_one_partition(spark):
    rows = spark.range(100).select(F.lit("f").alias("source_file"), F.col("id").alias("line_no"))
    plan = plan_text(ordered_split(rows, ["source_file", "line_no"], 0.9))
    assert plan.count("SinglePartition") <= 1
    assert "hashpartitioning(" in plan


def test_positions_run_on_over_blocks_and_files(spark):
    rows = [(f, n) for f in ("a", "b") for n in (1, 2, 999_999, 1_000_000, 1_000_001, 5_000_000)]
    numbered, total = number_in_order(spark.createDataFrame(rows[::-1], "source_file string, line_no long"), ["source_file", "line_no"])
    assert total == 12
    assert [tuple(r)[:2] for r in sorted(numbered.collect(), key=lambda r: r.position)] == rows
    assert sorted(r.position for r in numbered.collect()) == list(range(1, 13))


def test_rows_without_file_or_line_number_stay(spark):
    rows = [("a", None), ("a", None), (None, 1), (None, None), ("a", 3)]
    numbered, total = number_in_order(spark.createDataFrame(rows, "source_file string, line_no long"), ["source_file", "line_no"])
    assert total == 5 and sorted(r.position for r in numbered.collect()) == [1, 2, 3, 4, 5]

"""File and catalog sinks round-trip their rows."""

from __future__ import annotations

import glob
import hashlib
import os

from conftest import plan_text
from recengine.session import run_database
from recengine.sinks import catalog as CAT
from recengine.sinks import files as FILES
from recengine.sources.tables import ENRICHED_RESULT

# Made-up enriched rows for the test, with tricky category text.
ROWS = [
    (1, 10, 4.0, 1, "07", "web"),
    (1, 10, 4.0, 1, "books", "app"),
    (2, 11, 5.0, 1, "7", "app"),
    (3, 12, 7.0, 1, None, None),
    (4, 13, 1.5, 2, "home/kitchen", ""),
    (5, 14, 2.5, 1, " toys", "web"),
    (6, 15, 3.5, 1, "", "web"),
    (7, 16, 3.5, 1, "Books", "web"),
    (8, 17, 0.5, 1, "a,b", None),
]


def _files(path):
    out = {}
    for f in sorted(glob.glob(f"{path}/**/*", recursive=True)):
        if os.path.isfile(f) and "/category_key=" in f:
            with open(f, "rb") as fh:
                out[os.path.relpath(f, path)] = hashlib.md5(fh.read()).hexdigest()
    return out


def test_export_by_category_round_trip(spark, scratch):
    df = spark.createDataFrame(ROWS, ENRICHED_RESULT)
    FILES.write_by_category(df, scratch)
    back = sorted(tuple(r) for r in FILES.read_by_category(spark, scratch, ENRICHED_RESULT).collect())
    want = sorted(r for r in ROWS if r[4] not in (None, ""))
    assert back == want
    folders = {os.path.basename(d) for d in glob.glob(f"{scratch}/category_key=*")}
    assert len(folders) == 7
    assert [tuple(r) for r in FILES.read_by_category(spark, scratch, ENRICHED_RESULT, value="07").collect()] == [ROWS[0]]
    assert [tuple(r) for r in FILES.read_by_category(spark, scratch, ENRICHED_RESULT, value="7").collect()] == [ROWS[2]]


def test_refresh_replaces_only_the_named_category(spark, scratch):
    df = spark.createDataFrame(ROWS, ENRICHED_RESULT)
    FILES.write_by_category(df, scratch)
    before = _files(scratch)
    fresh = spark.createDataFrame([(9, 18, 9.0, 1, "books", "web")], ENRICHED_RESULT)
    FILES.write_by_category(fresh, scratch)
    after = _files(scratch)
    untouched = {k: v for k, v in before.items() if "category_key=books" not in k}
    assert {k: v for k, v in after.items() if "category_key=books" not in k} == untouched
    books = FILES.read_by_category(spark, scratch, ENRICHED_RESULT, value="books").collect()
    assert [tuple(r) for r in books] == [(9, 18, 9.0, 1, "books", "web")]


def test_single_csv_file_with_empty_nulls(spark, scratch):
    df = spark.createDataFrame([(1, "a", None), (2, "", "x")], "product_id int, category string, channel string")
    FILES.write_csv(df, scratch, single_file=True)
    parts = glob.glob(f"{scratch}/part-*")
    assert len(parts) == 1
    assert sorted(open(parts[0]).read().splitlines()) == ['1,a,', '2,"",x']


def test_catalog_tables(spark):
    db = run_database(spark, "sinks_test")
    df = spark.createDataFrame(ROWS, ENRICHED_RESULT)
    empty = CAT.create_empty_table(df, f"{db}.channel_result")
    assert empty.count() == 0 and empty.schema == spark.table(f"{db}.channel_result").schema
    assert [f.name for f in empty.schema] == [f.name for f in ENRICHED_RESULT]
    table = CAT.replace_table(df, f"{db}.channel_result")
    assert table.count() == len(ROWS)
    cats = spark.createDataFrame([(1, "a", "web"), (2, None, "app")], "product_id int, category string, channel string")
    CAT.replace_table(cats, f"{db}.category_type")
    reordered = spark.createDataFrame([("store", "b", 3)], "channel string, category string, product_id int")
    out = CAT.insert_overwrite_by_name(reordered, f"{db}.category_type")
    assert [tuple(r) for r in out.collect()] == [(3, "b", "store")]
    assert out.columns == ["product_id", "category", "channel"]


def test_sql_over_view_binds_values(spark):
    # A made-up category value that would break SQL if it were spliced into the statement text.
    df = spark.createDataFrame([(1, "x'); DROP TABLE t; --"), (2, "b")], "id int, category string")
    out = CAT.sql_over_view(
        spark, df, "recs_view", ["SELECT id FROM recs_view WHERE category = :c"], args={"c": "x'); DROP TABLE t; --"}
    )
    assert [r["id"] for r in out.collect()] == [1]


def test_large_category_is_written_by_several_tasks(spark, scratch):
    from pyspark.sql import functions as F

    big = spark.range(0, 5000, 1, 8).select(
        F.col("id").cast("int").alias("user_id"), F.lit(1).alias("product_id"), F.lit(1.0).alias("score"),
        F.lit(1).alias("rec_rank"), F.when(F.col("id") < 4900, F.lit("hot")).otherwise(F.lit("cold")).alias("category"),
        F.lit("web").alias("channel"),
    )
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "2k")
    try:
        FILES.write_by_category(big, scratch)
    finally:
        spark.conf.set(size, before)
    hot = glob.glob(f"{scratch}/category_key=hot/part-*")
    cold = glob.glob(f"{scratch}/category_key=cold/part-*")
    assert len(hot) >= 4 and len(cold) == 1
    assert FILES.read_by_category(spark, scratch, ENRICHED_RESULT, value="hot").count() == 4900


def test_files_of_a_category_hold_a_bounded_number_of_rows(spark, scratch):
    rows = [(i, 1, 1.0, 1, "books", "web") for i in range(50)]
    FILES.write_by_category(spark.createDataFrame(rows, ENRICHED_RESULT), scratch, rows_per_writer=10)
    files = glob.glob(f"{scratch}/category_key=books/part-*")
    assert len(files) >= 5 and all(len(open(f).readlines()) <= 10 for f in files)


def test_export_computes_its_rows_once(spark):
    plan = plan_text(FILES.gathered_by_category(spark.range(9).selectExpr("id", "string(id % 3) AS category")), "simple")
    assert plan.count("Range (") == 1 and "REBALANCE_PARTITIONS_BY_COL" in plan


def test_table_sample_is_a_sub_multiset(spark, scratch):
    from recengine.plans.jobs import export_table_sample

    rows = [(i, "" if i % 3 == 0 else None if i % 3 == 1 else f"c{i}", "web") for i in range(80)]
    table = spark.createDataFrame(rows, "product_id int, category string, channel string")
    sample = [tuple(r) for r in export_table_sample(spark, table, scratch, 50).collect()]
    assert len(sample) == 50 and set(sample) <= set(rows)
    assert len(glob.glob(f"{scratch}/part-*")) == 1


def test_replaced_category_can_become_empty_and_text_keeps_line_breaks(spark, scratch):
    rows = [(1, 2, 0.5, 1, "a/b: c", "two\nlines"), (1, 3, 0.5, 2, "other", "x")]
    df = spark.createDataFrame(rows, ENRICHED_RESULT)
    FILES.write_by_category(df, scratch)
    assert sorted(tuple(r) for r in FILES.read_by_category(spark, scratch, ENRICHED_RESULT).collect()) == rows
    FILES.replace_category(df, scratch, "a/b: c")
    assert [tuple(r) for r in FILES.read_by_category(spark, scratch, ENRICHED_RESULT, value="a/b: c").collect()] == rows[:1]
    FILES.replace_category(df.limit(0), scratch, "a/b: c")
    assert [tuple(r) for r in FILES.read_by_category(spark, scratch, ENRICHED_RESULT).collect()] == rows[1:]

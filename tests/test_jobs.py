"""The submitted jobs: loads, exports and the main job's promises on reruns."""

from __future__ import annotations

import glob
import json
import os

import numpy as np
import pytest
from pyspark.errors import PySparkException

from conftest import data_dir
from recengine.operators.factors import FactorModel
from recengine.plans import cli, jobs, queries
from recengine.session import run_database
from recengine.sinks.catalog import scan_table
from recengine.sinks.files import read_by_category, write_by_category
from recengine.sources.tables import ENRICHED_RESULT, PRODUCT_CATEGORIES, RATING_LINES, read_table


def _file(path: str, text: str) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as out:
        out.write(text)


def _run(capsys, *argv: str) -> dict:
    cli.main(list(argv))
    return json.loads(capsys.readouterr().out.strip().splitlines()[-1])


def test_loads_and_export_from_the_command_line(spark, scratch, capsys):
    # Made-up result and category files for the test.
    _file(f"{scratch}/results/a/part-0.csv", "1|10|2.5|books|web\nno result\n")
    _file(f"{scratch}/results/a/b/part-1.csv", "2|11|3|07|app|more\n")
    _file(f"{scratch}/results/notes.txt", "3|12|1.0|x|y\n")
    _file(f"{scratch}/catalog/lines.txt", "10,books,web\n11,07\nx,toys,web\n")
    db = run_database(spark, "jobs_test")

    report = _run(capsys, "load-results", "--folder", f"{scratch}/results", "--table", f"{db}.results")
    assert report == {"loaded_rows": 2, "rejected_rows": 1}
    rows = sorted(tuple(r) for r in spark.table(f"{db}.results").collect())
    assert rows == [(1, 10, 2.5, "books", "web"), (2, 11, 3.0, "07", "app")]

    report = _run(capsys, "load-categories", "--categories", f"{scratch}/catalog", "--table", f"{db}.categories")
    assert report == {"loaded_rows": 2}
    assert sorted(tuple(r) for r in spark.table(f"{db}.categories").collect()) == [(10, "books", "web"), (11, "07", None)]

    report = _run(capsys, "export-table", "--table", f"{db}.categories", "--output", f"{scratch}/sample", "--rows", "1")
    assert report == {"exported_rows": 1} and len(glob.glob(f"{scratch}/sample/part-*")) == 1


def test_classifier_from_the_command_line(spark, capsys):
    report = _run(capsys, "classifier", "--ratings", f"{data_dir('sf0.001')}/rating_lines.parquet")
    assert report["classes"] == 20 and report["train_rows"] > report["test_rows"] > 0
    assert 0 <= report["accuracy"] <= 1


def test_main_job_reruns_without_duplicates_and_leaves_other_folders(spark, scratch):
    folder = data_dir("sf0.001")
    ratings = spark.read.parquet(f"{folder}/clean_rating_lines.parquet")
    categories = read_table(spark, folder, "category_lines")
    table = f"{run_database(spark, 'jobs_test')}.channel_result"
    # A made-up category that the job's result doesn't hold.
    other = spark.createDataFrame([(1, 2, 0.5, 1, "not in the result", "web")], ENRICHED_RESULT)
    write_by_category(other, f"{scratch}/exports")

    counts = []
    for _ in range(2):
        result, report = jobs.train_recommend_publish(
            spark, ratings, categories, f"{scratch}/exports", table, strict=True, model_path=f"{scratch}/model"
        )
        counts.append(result.count())
        assert report["invalid_rating_lines"] == 0 and report["rmse"] > 0
    assert counts[0] == counts[1] > 0
    exported = read_by_category(spark, f"{scratch}/exports", ENRICHED_RESULT)
    assert exported.count() == 1 + result.where("category <> ''").count()
    assert exported.where("category = 'not in the result'").count() == 1

    model = FactorModel.load(spark, f"{scratch}/model")
    users = {r["id"]: np.array(r["features"], float) for r in model.user_factors.collect()}
    products = {r["id"]: np.array(r["features"], float) for r in model.product_factors.collect()}
    for r in result.collect():
        scores = users[r["user_id"]] @ products[r["product_id"]]
        assert r["score"] == pytest.approx(scores)


def test_strict_main_job_stops_before_it_publishes(spark, scratch):
    folder = data_dir("sf0.001")
    table = f"{run_database(spark, 'jobs_test')}.channel_result"
    feeds = read_table(spark, folder, "rating_lines"), read_table(spark, folder, "category_lines")
    with pytest.raises(PySparkException, match="invalid rating line"):
        jobs.train_recommend_publish(spark, *feeds, f"{scratch}/exports", table, strict=True)
    assert not spark.catalog.tableExists(table) and not os.path.exists(f"{scratch}/exports")


CLEAN = [(u, p, 1.0 + (u * p) % 5) for u in range(1, 25) for p in range(10, 22) if (u + p) % 4]


def _feed(spark, rows):
    # A made-up feed for the test.
    table = [("f.txt", i, None, line) for i, line in enumerate(rows)]
    return spark.createDataFrame(table, RATING_LINES)


def test_catalog_load_accounts_for_every_file(spark, scratch, capsys):
    # Made-up files for the test; of one nothing loads, and names hold what paths must escape.
    _file(f"{scratch}/catalog/a b/1+2%.txt", "10,books,web\n\n11, toys\n")
    _file(f"{scratch}/catalog/none.txt", "header\n")
    _file(f"{scratch}/results/é/x.csv", "1|10|2.5|books|web\n1,10,2.5\n")
    _file(f"{scratch}/results/old.csv", "x\n")
    _file(f"{scratch}/results/note.txt", "1|10|2.5|books|web\n")
    db = run_database(spark, "jobs_test")
    folders = ("--categories", f"{scratch}/catalog", "--results", f"{scratch}/results", "--sample", f"{scratch}/sample")
    report = _run(capsys, "load-catalog", *folders, "--database", db, "--report", f"{scratch}/report")
    assert report == {"files": 4, "loaded_rows": 3, "rejected_rows": 4}
    files = {(r.table_name, r.file): (r.loaded_rows, r.rejected_rows) for r in spark.read.json(f"{scratch}/report").collect()}
    assert files == {
        ("category_type", "a b/1+2%.txt"): (2, 1), ("category_type", "none.txt"): (0, 1),
        ("recommend_result", "é/x.csv"): (1, 1), ("recommend_result", "old.csv"): (0, 1),
    }
    assert {tuple(r) for r in scan_table(spark, f"{db}.category_type").collect()} == {(10, "books", "web"), (11, " toys", None)}
    assert [tuple(r) for r in scan_table(spark, f"{db}.recommend_result").collect()] == [(1, 10, 2.5, "books", "web")]


def test_csv_export_loses_nothing(spark, scratch, capsys):
    texts = [None, "", " ", "a,b", '"', 'a"b', '""', "\\", 'a\\"b', "\\,", "\r", "\n", "a\r\nb", "\t", "\0", "07", "7", "#x", "null", "é中😀", " x ", "x\\"]
    rows = [(i % 3, a, b) for i, (a, b) in enumerate([*zip(texts, texts[1:]), *zip(texts, texts), (None, None), (None, None)])]
    db = run_database(spark, "jobs_test")
    spark.createDataFrame(rows, PRODUCT_CATEGORIES).write.saveAsTable(f"{db}.source")
    argv = ("--table", f"{db}.source", "--output", f"{scratch}/csv", "--copy", f"{db}.copy")
    assert _run(capsys, "check-export", *argv)["equal"]
    assert sorted(map(repr, rows)) == sorted(repr(tuple(r)) for r in spark.table(f"{db}.copy").collect())
    one_more = spark.table(f"{db}.copy").unionByName(spark.createDataFrame([(0, None, None)], PRODUCT_CATEGORIES))
    differing = jobs.count_rows_in_both(spark.table(f"{db}.source"), one_more).where("source_rows <> loaded_rows")
    assert [tuple(r)[:3] for r in differing.collect()] == [(0, None, None)]


def test_best_users_for_products_leave_the_main_table_alone(spark, scratch):
    lines = _feed(spark, [*(f"{u}|{p}|{r}" for u, p, r in CLEAN), "bad line"])
    categories = _feed(spark, ["10,books,web", "11,toys,app", "11,books,app"])
    db = run_database(spark, "jobs_test")
    table, report = jobs.train_recommend_publish(
        spark, lines, categories, f"{scratch}/out", f"{db}.users_for_products", users_for_products=True
    )
    assert report["invalid_rating_lines"] == 1 and report["rmse"] > 0
    assert table.columns == ["product_id", "user_id", "score", "rec_rank", "category", "channel"]
    assert sorted(r["product_id"] for r in table.collect()) == sorted([11, *range(10, 22)])
    assert sorted(os.listdir(f"{scratch}/out"))[-2:] == ["category_key=books", "category_key=toys"]

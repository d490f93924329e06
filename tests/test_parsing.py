"""Hand-written rating, category and export lines, including malformed ones."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.utils import AnalysisException

from recengine.operators.quality import count_ratings, rating_file_quality_report
from recengine.sources import rating_lines as RL
from recengine.sources.exports import count_rejected_result_lines, parse_result_lines
from recengine.sources.tables import RATING_LINES

LANDED = dt.datetime(2026, 1, 2, 3, 4, 5)

# Made-up lines for the test, many deliberately malformed: (line, expected typed row or reject reason).
RATING_CASES = [
    ("1|10|4.0", (1, 10, 4.0)),
    ("1|11|3.5|999", (1, 11, 3.5)),
    (" 2 |10| 5", (2, 10, 5.0)),
    ("-3|10|1", (-3, 10, 1.0)),
    ("3|12", "short"),
    ("", "short"),
    ("user_id|product_id|rating|ts", "bad_user_id"),
    ("x|10|1", "bad_user_id"),
    ('"4"|10|2', "bad_user_id"),
    ("6.0|10|1", "bad_user_id"),
    ("3000000000|10|1", "bad_user_id"),
    ("1||3", "bad_product_id"),
    ("5|10|nan", "bad_rating"),
    ("5|10|inf", "bad_rating"),
    ("5|10|4,5", "bad_rating"),
    ("5|10|", "bad_rating"),
    ("5|10|1e3", "bad_rating"),
    ("5\t|10|1", "bad_user_id"),
    ("5,10,3.0", "short"),
]


def _lines(spark, texts, source="landing/f1.txt"):
    rows = [(source, i + 1, LANDED, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, RATING_LINES)


def test_valid_and_rejected_lines(spark):
    lines = _lines(spark, [c[0] for c in RATING_CASES])
    parsed = {tuple(r) for r in RL.parse_rating_lines(lines).collect()}
    assert parsed == {c[1] for c in RATING_CASES if isinstance(c[1], tuple)}
    reasons = {(r["line"], r["reason"]) for r in RL.quarantine_rating_lines(lines).collect()}
    assert reasons == {(c[0], c[1]) for c in RATING_CASES if isinstance(c[1], str)}


def test_strict_mode_fails_on_first_invalid_line(spark, scratch):
    good = _lines(spark, ["1|10|4.0", "2|11|3"])
    assert RL.parse_rating_lines_strict(good).count() == 2
    bad = _lines(spark, ["1|10|4.0", "x|10|1"])
    with pytest.raises(PySparkException, match="invalid rating line"):
        RL.parse_rating_lines_strict(bad).write.parquet(f"{scratch}/out")
    with pytest.raises(AnalysisException):
        spark.read.parquet(f"{scratch}/out").count()


def test_split_fields_keep_text_untouched(spark):
    lines = _lines(spark, [" 2 |10| 5|7", "3|12", ""])
    rows = sorted(RL.split_rating_fields(lines).collect(), key=lambda r: r["line_no"])
    assert [tuple(r)[2:] for r in rows] == [(" 2 ", "10", " 5", 4), ("3", "12", None, 2), ("", None, None, 1)]


def test_counts_and_file_report(spark):
    texts = [c[0] for c in RATING_CASES]
    lines = _lines(spark, texts).unionByName(_lines(spark, texts[:3]))
    counts = count_ratings(lines).first()
    assert (counts["total_lines"], counts["valid_lines"]) == (len(texts) + 3, 4 + 3)
    report = rating_file_quality_report(lines).first()
    assert report["total_rows"] == len(texts) + 3
    assert report["repeated_rows"] == 3
    assert report["short_rows"] == 3 and report["bad_rating_rows"] == 5


def test_event_time_from_fourth_field(spark):
    lines = _lines(spark, ["1|10|4|1767225600", "1|10|4| 1767225600 ", "1|10|4|x", "1|10|4"])
    times = [r["event_time"] for r in sorted(RL.stamped_ratings(lines).collect(), key=lambda r: r["line_no"])]
    assert times[0] == times[1] == dt.datetime(2026, 1, 1)
    assert times[2] is None and times[3] is None


def test_result_lines(spark):
    rows = [
        ("exports/r/2026-05-31/books/part-0.csv", "1|10|2.5|books|web"),
        ("exports/r/2026-05-31/books/part-0.csv", "2|11|3.0|books||"),
        ("exports/r/2026-05-31/books/part-0.csv", "10,1,2.5,books,web"),
        ("exports/r/2026-05-31/books/part-0.csv", "3||2.0|books|web"),
        ("exports/r/2026-05-31/books/.part-0.csv.crc", "crc0af3"),
        ("exports/r/2026-05-31/notes.txt", "1|10|2.5|books|web"),
    ]
    lines = spark.createDataFrame(rows, "path string, line string")
    parsed = {tuple(r) for r in parse_result_lines(lines).collect()}
    assert parsed == {(1, 10, 2.5, "books", "web"), (2, 11, 3.0, "books", "")}
    assert count_rejected_result_lines(lines) == 2


def test_fast_validity_agrees_with_the_reasons(spark):
    from pyspark.sql import functions as F

    from recengine.functions.lines import is_valid_rating_line

    extra = ["1|2|3|\n", "1|2|3\n", " 1 | 2 | 3 ", "1|2|.5", "1|2|5.", "-0|-0|-0", "1|2|3|a|b", "1 |2|3\t", "１|2|3"]
    lines = _lines(spark, [c[0] for c in RATING_CASES] + extra)
    checked = RL.check_rating_lines(lines).withColumn("fast", is_valid_rating_line("line"))
    mismatched = checked.where(F.col("fast") != F.col("reason").isNull()).collect()
    assert mismatched == []


def test_approximate_matrix_size_is_within_five_percent(spark):
    from conftest import data_dir
    from recengine.plans import queries

    folder = data_dir("sf0.01")
    exact = queries.rating_matrix_size(spark, folder).first()
    approx = queries.approx_matrix_size(spark, folder).first()
    assert approx["ratings"] == exact["ratings"]
    for name in ("users", "products", "pairs"):
        assert abs(approx[f"{name}_estimate"] - exact[name]) <= 0.05 * exact[name]

"""The report on landed rating files, on rows made up for the test."""

from __future__ import annotations

from datetime import datetime

from recengine.operators.quality import rating_file_quality_report

SCHEMA = "source_file string, line_no bigint, landed_at timestamp, line string"


def test_rows_are_dealt_out_before_repeats_collapse(spark, capsys):
    landed = datetime(2026, 1, 2)
    rows = [("a", 1, landed, "1|2|3"), ("a", 1, landed, "1|2|3"), ("a", 2, landed, "1|2|3"), ("a", 3, landed, "1|2")]
    rows += [("b", None, landed, "1|2|3"), ("b", None, landed, "1|2|3"), ("b", None, landed, "x|2|3")]
    report = rating_file_quality_report(spark.createDataFrame(rows, SCHEMA))
    got = {r["source_file"]: (r["total_rows"], r["valid_rows"], r["short_rows"], r["bad_user_id_rows"], r["repeated_rows"]) for r in report.collect()}
    assert got == {"a": (4, 3, 1, 0, 1), "b": (3, 2, 0, 1, 1)}
    # The scan is at the bottom of the plan. An aggregate next to it would hold a whole task's lines in memory.
    rating_file_quality_report(spark.createDataFrame(rows, SCHEMA)).explain()
    plan = capsys.readouterr().out
    assert plan.rindex("Exchange") > plan.rindex("HashAggregate")

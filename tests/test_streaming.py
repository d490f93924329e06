"""Streaming ingestion survives restarts, replays and files delivered twice."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from recengine.session import run_folder
from recengine.sources.tables import RATING_LINES
from recengine.streaming import charts

DAY = dt.datetime(2026, 1, 10, 3, 0, 0)


def _land(spark, landing, name, rows):
    """Land one more file in the landing folder (``name`` only labels the delivery)."""
    spark.createDataFrame(rows, RATING_LINES).coalesce(1).write.mode("append").parquet(landing)


def test_late_ratings_correct_earlier_charts(spark):
    # Made-up ratings in two weeks; the week of 5 January 2026 starts at second 1767571200.
    root = run_folder(spark, "charts-test")
    first, week = 1767571200, 7 * 86400
    _land(spark, f"{root}/landing", "a", [("f1.txt", i, DAY, f"{u}|{p}|5|{t}") for i, (u, p, t) in enumerate([
        (1, 10, first), (2, 11, first + 5), (1, 10, first + week), (2, 10, first + week), (3, 12, first - 1), (4, 11, "soon"),
    ])])
    job = (spark, f"{root}/landing", f"{root}/raters", f"{root}/checkpoint")
    charts.refresh_charts(*job)

    def chart(day):
        rows = charts.read_charts(spark, f"{root}/raters", k=2).where(F.col("week_start") == F.lit(day)).orderBy("chart_rank")
        return [tuple(r)[1:] for r in rows.collect()]

    assert chart(dt.date(2026, 1, 5)) == [(1, 10, 1, None), (2, 11, 1, None)]
    assert chart(dt.date(2026, 1, 12)) == [(1, 10, 2, 1)]
    # A file lands late, with a repeated rating and two more raters of product 11 in the first week.
    _land(spark, f"{root}/landing", "b", [("f2.txt", i, DAY, f"{u}|11|1|{first + 9}|x") for i, u in enumerate([2, 5, 6])])
    charts.refresh_charts(*job)
    assert chart(dt.date(2026, 1, 5)) == [(1, 11, 3, None), (2, 10, 1, None)]
    assert chart(dt.date(2026, 1, 12)) == [(1, 10, 2, 2)]
    assert chart(dt.date(2025, 12, 29)) == [(1, 12, 1, None)]

"""Weekly charts of the most rated products, kept current as rating files land.

Each micro-batch adds the different (week, product, user) it holds to a keyed table. A rating counts in its
own week whenever it lands, and a line that lands again adds nothing, so charts don't depend on the order
of files and no state has to be kept open for late ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recengine.functions import lines as L
from recengine.operators.upsert import compact_now_and_then, merge_batch, read_keyed_table
from recengine.sources.rating_lines import VALID_RATING_LINES_SQL
from recengine.streaming.ingest import batch_name, landed_lines_stream

LATEST_SECOND = 9_999_999_999


def weekly_raters(lines: DataFrame) -> DataFrame:
    """Different ``week_start, product_id, user_id`` of the valid lines whose fourth field is a time."""
    fields = L.rating_fields("line")
    seconds = L.trim_spaces(L.field(fields, 3))
    second = F.when(seconds.rlike(L.INTEGER_PATTERN), seconds.try_cast("bigint"))
    # Day 0 of the epoch was a Thursday; the session's time zone plays no part.
    day = F.floor(second / 86400).cast("int")
    week = F.date_add(F.lit("1970-01-01").cast("date"), day - F.pmod(day + 3, F.lit(7)))
    timed = lines.where(L.is_valid_rating_line("line") & second.between(0, LATEST_SECOND))
    return timed.select(
        week.alias("week_start"), L.typed_product(fields).alias("product_id"), L.typed_user(fields).alias("user_id")
    ).distinct()


def refresh_charts(
    spark: SparkSession, landing: str, table: str, checkpoint: str, glob: str | None = None, files_per_batch: int | None = None
) -> None:
    """Add every file landed so far to the raters at ``table``, and stop; call again to resume."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        merge_batch(spark, table, weekly_raters(batch), DataFrame.distinct, batch_name(spark, checkpoint, batch_id))
        compact_now_and_then(spark, table, DataFrame.distinct, batch_id)

    query = (
        landed_lines_stream(spark, landing, glob, files_per_batch)
        .writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_charts(spark: SparkSession, table: str, k: int = 10) -> DataFrame:
    """The ``k`` products with most raters of each week: ``week_start, chart_rank, product_id, users, previous_rank``.

    Ties go to the lower product id. ``previous_rank`` is the product's place in the chart of the week before.
    """
    raters = read_keyed_table(spark, table, DataFrame.distinct).groupBy("week_start", "product_id").agg(F.count("*").alias("users"))
    best = Window.partitionBy("week_start").orderBy(F.desc("users"), "product_id")
    charts = raters.withColumn("chart_rank", F.row_number().over(best)).where(F.col("chart_rank") <= k)
    charted = Window.partitionBy("product_id").orderBy("week_start")
    followed = F.lag("week_start").over(charted) == F.date_sub("week_start", 7)
    return charts.select(
        "week_start", "chart_rank", "product_id", "users", F.when(followed, F.lag("chart_rank").over(charted)).alias("previous_rank")
    )


# Reference SQL (DuckDB) over a view named rating_lines.
WEEKLY_CHARTS_SQL = rf"""
WITH timed AS (
  SELECT DISTINCT CAST(date_trunc('week', to_timestamp(CAST(t AS BIGINT)) AT TIME ZONE 'UTC') AS DATE) AS week_start, product_id, user_id
  FROM (SELECT *, trim(string_split(line, '|')[4]) AS t FROM ({VALID_RATING_LINES_SQL}))
  WHERE regexp_full_match(t, '-?[0-9]+') AND TRY_CAST(t AS BIGINT) BETWEEN 0 AND 9999999999
), charts AS (
  SELECT *, row_number() OVER (PARTITION BY week_start ORDER BY users DESC, product_id) AS chart_rank
  FROM (SELECT week_start, product_id, count(*) AS users FROM timed GROUP BY ALL) QUALIFY chart_rank <= 10
)
SELECT c.week_start, CAST(c.chart_rank AS INTEGER) AS chart_rank, c.product_id, c.users, CAST(p.chart_rank AS INTEGER) AS previous_rank
FROM charts c LEFT JOIN charts p ON p.product_id = c.product_id AND p.week_start = c.week_start - 7
"""

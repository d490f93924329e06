"""Published recommendation runs, read back from their export: what changed, and what came of them.

An exported line lies in a folder named for the date of its run. Runs are few, so their dates are the
only thing that is ordered or collected as a whole; everything else is a join or a grouping by pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recengine.functions import lines as L
from recengine.sources.exports import check_result_lines

PAIR = ["user_id", "product_id"]


def exported_runs(lines: DataFrame, date_part: int = 2) -> DataFrame:
    """``run_date, user_id, product_id, score, category`` of every exported line that loads.

    The date of a run is the part of the path with this number, counted from 0.
    """
    fields = F.col("fields")
    return check_result_lines(lines).where("loads").select(
        F.get(F.split("path", "/"), date_part).alias("run_date"),
        L.typed_user(fields).alias("user_id"),
        L.typed_product(fields).alias("product_id"),
        L.typed_rating(fields).alias("score"),
        L.field(fields, 3).alias("category"),
    )


def run_changes(runs: DataFrame) -> DataFrame:
    """What differs between the two latest runs: pairs ``added``, ``removed`` and ``rescored``.

    A pair's score is its highest one in the run. With a single run, all of it is added.
    """
    dates = [row[0] for row in runs.select("run_date").distinct().orderBy(F.desc("run_date")).limit(2).collect()]

    def scores(date: str | None, name: str) -> DataFrame:
        return runs.where(F.col("run_date") == F.lit(date)).groupBy(*PAIR).agg(F.max("score").alias(name))

    latest, before = [*dates, None, None][:2]
    both = scores(before, "old_score").join(scores(latest, "new_score"), PAIR, "full")
    change = (
        F.when(F.col("old_score").isNull(), "added")
        .when(F.col("new_score").isNull(), "removed")
        .when(F.col("old_score") != F.col("new_score"), "rescored")
    )
    return both.select(*PAIR, change.alias("change"), "old_score", "new_score").where("change is not null")


def measure_runs(runs: DataFrame, records: DataFrame) -> DataFrame:
    """Per run and category: users, recommended entries, and how many of them were rated and how well.

    A run lasts from midnight UTC of its date until the next one. ``rated_before`` and ``rated_after``
    count entries whose user rated the product before or during the run; ``mean_rating`` takes each
    entry's first rating during the run, the highest if several share that moment.
    """
    start = F.to_timestamp(F.concat("run_date", F.lit(" 00:00:00+00:00")), "yyyy-MM-dd HH:mm:ssXXX")
    periods = runs.select("run_date").distinct().withColumn("start", start)
    periods = periods.withColumn("end", F.lead("start").over(Window.orderBy("start")))
    entries = runs.select("run_date", "category", *PAIR).distinct().join(periods, "run_date")

    finite = F.abs("rating") < float("inf")
    rated = records.where(finite & F.col("rated_at").isNotNull()).select(*PAIR, "rated_at", F.col("rating").cast("double").alias("rating"))
    during = (F.col("rated_at") >= F.col("start")) & (F.col("end").isNull() | (F.col("rated_at") < F.col("end")))
    # An entry without any rating has a null in each of these.
    per_entry = entries.join(rated, PAIR, "left").groupBy("run_date", "category", *PAIR).agg(
        F.count_if(F.col("rated_at") < F.col("start")).alias("before"),
        F.min(F.when(during, F.struct("rated_at", (-F.col("rating")).alias("lowered")))).alias("first"),
    )
    return per_entry.groupBy(F.to_date("run_date").alias("run_date"), "category").agg(
        F.countDistinct("user_id").alias("users"),
        F.count("*").alias("entries"),
        F.count_if(F.col("before") > 0).alias("rated_before"),
        F.count("first").alias("rated_after"),
        F.avg(-F.col("first.lowered")).alias("mean_rating"),
    )


# Reference SQL (DuckDB) over views export_lines and rating_records.
_RUNS = r"""
runs AS (
  SELECT string_split(path, '/')[3] AS run_date, CAST(trim(f[1]) AS INTEGER) AS user_id,
         CAST(trim(f[2]) AS INTEGER) AS product_id, CAST(trim(f[3]) AS DOUBLE) AS score, f[4] AS category
  FROM (SELECT *, string_split(line, '|') AS f FROM export_lines WHERE path LIKE '%.csv')
  WHERE len(f) >= 5
    AND regexp_full_match(trim(f[1]), '-?[0-9]+') AND TRY_CAST(trim(f[1]) AS INTEGER) IS NOT NULL
    AND regexp_full_match(trim(f[2]), '-?[0-9]+') AND TRY_CAST(trim(f[2]) AS INTEGER) IS NOT NULL
    AND regexp_full_match(trim(f[3]), '-?([0-9]+(\.[0-9]*)?|\.[0-9]+)') AND isfinite(TRY_CAST(trim(f[3]) AS DOUBLE))
), dates AS (SELECT run_date, row_number() OVER (ORDER BY run_date DESC) AS age,
                    lead(run_date) OVER (ORDER BY run_date) AS next_date FROM (SELECT DISTINCT run_date FROM runs))
"""

RUN_CHANGES_SQL = f"""
WITH {_RUNS}, scored AS (SELECT age, user_id, product_id, max(score) AS score FROM runs JOIN dates USING (run_date) GROUP BY ALL)
SELECT user_id, product_id,
       CASE WHEN o.score IS NULL THEN 'added' WHEN n.score IS NULL THEN 'removed' ELSE 'rescored' END AS change,
       o.score AS old_score, n.score AS new_score
FROM (SELECT * FROM scored WHERE age = 2) o FULL JOIN (SELECT * FROM scored WHERE age = 1) n USING (user_id, product_id)
WHERE o.score IS DISTINCT FROM n.score
"""

MEASURE_RUNS_SQL = f"""
WITH {_RUNS}, entries AS (
  SELECT DISTINCT run_date, category, user_id, product_id, CAST(run_date AS TIMESTAMPTZ) AS s, CAST(next_date AS TIMESTAMPTZ) AS e
  FROM runs JOIN dates USING (run_date)
), rated AS (
  SELECT * FROM rating_records WHERE rated_at IS NOT NULL AND CAST(rating AS VARCHAR) NOT IN ('nan', 'inf', '-inf')
), judged AS (
  SELECT *, EXISTS (SELECT 1 FROM rated r WHERE r.user_id = n.user_id AND r.product_id = n.product_id AND r.rated_at < s) AS before,
         (SELECT max(rating) FROM rated r WHERE r.user_id = n.user_id AND r.product_id = n.product_id AND r.rated_at = (
            SELECT min(rated_at) FROM rated q WHERE q.user_id = n.user_id AND q.product_id = n.product_id
              AND q.rated_at >= s AND (e IS NULL OR q.rated_at < e))) AS first
  FROM entries n
)
SELECT CAST(run_date AS DATE) AS run_date, category, count(DISTINCT user_id) AS users, count(*) AS entries,
       count(*) FILTER (WHERE before) AS rated_before, count(first) AS rated_after, avg(first) AS mean_rating
FROM judged GROUP BY ALL
"""

"""Size and quality reports over the rating feed.

All of these are single aggregations. Exact distinct counts first reduce the
feed to its distinct (user, product) pairs with a partial (map-side)
aggregation, so a best-selling product or a very active user never puts more
than one row per pair into the shuffle. The approximate report uses
HyperLogLog++ sketches and needs no shuffle of individual rows at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recengine.functions.lines import is_valid_rating_line
from recengine.sources.rating_lines import (
    CHECKED_RATING_LINES_SQL,
    VALID_RATING_LINES_SQL,
    check_rating_lines,
    valid_ratings,
)



def count_ratings(lines: DataFrame) -> DataFrame:
    """Total, valid and invalid rating lines in one pass."""
    return lines.agg(
        F.count("*").alias("total_lines"),
        F.count_if(is_valid_rating_line("line")).alias("valid_lines"),
    ).withColumn("invalid_lines", F.col("total_lines") - F.col("valid_lines"))


def rating_matrix_size(ratings: DataFrame) -> DataFrame:
    """Ratings, distinct users, products and pairs, and the density of the user x product matrix."""
    pairs = ratings.groupBy("user_id", "product_id").agg(F.count("*").alias("n"))
    sizes = pairs.agg(
        F.sum("n").cast("bigint").alias("ratings"),
        F.countDistinct("user_id").alias("users"),
        F.countDistinct("product_id").alias("products"),
        F.count("*").alias("pairs"),
    )
    return sizes.select(
        F.coalesce(F.col("ratings"), F.lit(0)).cast("bigint").alias("ratings"),
        "users",
        "products",
        "pairs",
        F.when(
            F.col("pairs") > 0,
            F.col("pairs").cast("double") / (F.col("users").cast("double") * F.col("products").cast("double")),
        ).alias("density"),
    )


def approx_matrix_size(ratings: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Exact rating count and HyperLogLog++ estimates of distinct users, products and pairs."""
    pair = F.xxhash64("user_id", "product_id")
    return ratings.agg(
        F.count("*").alias("ratings"),
        F.approx_count_distinct("user_id", relative_sd).cast("double").alias("users_estimate"),
        F.approx_count_distinct("product_id", relative_sd).cast("double").alias("products_estimate"),
        F.approx_count_distinct(pair, relative_sd).cast("double").alias("pairs_estimate"),
    )


def rating_file_quality_report(lines: DataFrame) -> DataFrame:
    """Per landed file: rows, valid rows, rows per reject reason, exact repeats and landing time.

    Identical rows are first collapsed with a count (they share their reason),
    so the per-file aggregation sees each distinct row once. Hardly any row repeats, so collapsing them
    where they are read would hold all text of a task's input in memory; rows are dealt out first.
    """
    checked = check_rating_lines(lines).select("source_file", "line_no", "landed_at", "line", "reason")
    checked = checked.repartition("source_file", "line_no", "line")
    distinct_rows = checked.groupBy("source_file", "line_no", "landed_at", "line", "reason").agg(
        F.count("*").alias("copies")
    )

    def rows_with(reason):
        return F.sum(F.when(F.col("reason") == F.lit(reason), F.col("copies")).otherwise(0)).cast("bigint")

    report = distinct_rows.groupBy("source_file").agg(
        F.max("landed_at").alias("landed_at"),
        F.sum("copies").cast("bigint").alias("total_rows"),
        F.sum(F.when(F.col("reason").isNull(), F.col("copies")).otherwise(0)).cast("bigint").alias("valid_rows"),
        rows_with("short").alias("short_rows"),
        rows_with("bad_user_id").alias("bad_user_id_rows"),
        rows_with("bad_product_id").alias("bad_product_id_rows"),
        rows_with("bad_rating").alias("bad_rating_rows"),
        F.count("*").alias("distinct_rows"),
    )
    return report.withColumn("repeated_rows", F.col("total_rows") - F.col("distinct_rows")).drop("distinct_rows")


# Reference SQL (DuckDB) for the reports over a view named rating_lines.
COUNT_RATINGS_SQL = f"""
SELECT count(*) AS total_lines, count(*) FILTER (WHERE reason IS NULL) AS valid_lines,
       count(*) FILTER (WHERE reason IS NOT NULL) AS invalid_lines
FROM ({CHECKED_RATING_LINES_SQL})
"""

RATING_MATRIX_SIZE_SQL = f"""
SELECT count(*) AS ratings, count(DISTINCT user_id) AS users, count(DISTINCT product_id) AS products,
       count(DISTINCT (user_id, product_id)) AS pairs,
       CASE WHEN count(*) > 0 THEN count(DISTINCT (user_id, product_id))::DOUBLE
            / (count(DISTINCT user_id)::DOUBLE * count(DISTINCT product_id)::DOUBLE) END AS density
FROM ({VALID_RATING_LINES_SQL})
"""

RATING_FILE_QUALITY_REPORT_SQL = f"""
SELECT source_file, max(landed_at) AS landed_at, count(*) AS total_rows,
       count(*) FILTER (WHERE reason IS NULL) AS valid_rows,
       count(*) FILTER (WHERE reason = 'short') AS short_rows,
       count(*) FILTER (WHERE reason = 'bad_user_id') AS bad_user_id_rows,
       count(*) FILTER (WHERE reason = 'bad_product_id') AS bad_product_id_rows,
       count(*) FILTER (WHERE reason = 'bad_rating') AS bad_rating_rows,
       count(*) - count(DISTINCT (line_no, landed_at, line)) AS repeated_rows
FROM ({CHECKED_RATING_LINES_SQL})
GROUP BY source_file
"""

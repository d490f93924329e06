"""Stored recommendation lists: flattening, category enrichment and summaries.

The category dimension is joined with a plain left equi-join and Spark picks
the strategy: a broadcast hash join while the dimension's size statistics stay
under ``spark.sql.autoBroadcastJoinThreshold``, a sort-merge join beyond it,
with adaptive execution splitting a best-seller's oversized partition.
Summaries that only need distinct values shrink the recommendation side with
a partial aggregation before the join, so the join sees each product once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F



def flatten_recommendations(lists: DataFrame, key: str = "user_id", item: str = "product_id") -> DataFrame:
    """One row per list entry: ``key, item, score DOUBLE, rec_rank`` (1-based list position).

    Null and empty lists give no rows; a user with two rows gets the entries of both.
    """
    exploded = lists.select(key, F.posexplode("recommendations").alias("pos", "entry"))
    return exploded.select(
        key,
        F.col(f"entry.{item}").alias(item),
        F.col("entry.rating").cast("double").alias("score"),
        (F.col("pos") + 1).cast("int").alias("rec_rank"),
    )


def enrich_with_category(flat: DataFrame, categories: DataFrame, key: str = "product_id") -> DataFrame:
    """Left-join category and channel by product; a product listed m times yields m rows."""
    dim = categories.select(key, "category", "channel")
    enriched = flat.join(dim, key, "left")
    return enriched.select(*flat.columns, "category", "channel")


def enriched_recommendations(lists: DataFrame, categories: DataFrame) -> DataFrame:
    return enrich_with_category(flatten_recommendations(lists), categories)


def distinct_categories(lists: DataFrame, categories: DataFrame) -> DataFrame:
    """Distinct categories of the enriched result, null included.

    Only which products were recommended matters, so the entries are reduced
    to distinct products before the join.
    """
    products = flatten_recommendations(lists).select("product_id").distinct()
    joined = products.join(categories.select("product_id", "category"), "product_id", "left")
    return joined.select("category").distinct()


def uncategorized_recommended_products(lists: DataFrame, categories: DataFrame) -> DataFrame:
    """Recommended products with no category row, with how many list entries name them."""
    entries = (
        flatten_recommendations(lists)
        .where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.count("*").alias("entries"))
    )
    return entries.join(categories.select("product_id"), "product_id", "left_anti")


def recommendations_in_category(enriched: DataFrame, category: str) -> DataFrame:
    """Rows whose category equals ``category`` exactly; the value is bound as a literal, never parsed."""
    return enriched.where(F.col("category") == F.lit(category))


def exportable(enriched: DataFrame) -> DataFrame:
    """Rows that get an export folder: non-null, non-empty category."""
    return enriched.where(F.col("category").isNotNull() & (F.col("category") != F.lit("")))


def category_export_counts(enriched: DataFrame) -> DataFrame:
    """Rows and distinct users per exportable category."""
    per_user = exportable(enriched).groupBy("category", "user_id").agg(F.count("*").alias("n"))
    return per_user.groupBy("category").agg(
        F.sum("n").cast("bigint").alias("row_count"), F.count("*").alias("user_count")
    )


def category_rating_summary(ratings: DataFrame, categories: DataFrame) -> DataFrame:
    """Valid ratings, distinct raters and mean rating per category (null for uncategorised products).

    Ratings are first reduced to one row per (product, user) with partial sums,
    so a best-selling product contributes one row per rater to the join and a
    product's m category rows multiply only that reduced row.
    """
    per_pair = ratings.groupBy("product_id", "user_id").agg(
        F.count("*").alias("n"), F.sum("rating").alias("total")
    )
    joined = per_pair.join(categories.select("product_id", "category"), "product_id", "left")
    per_user = joined.groupBy("category", "user_id").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    return per_user.groupBy("category").agg(
        F.sum("n").cast("bigint").alias("rating_count"),
        F.count("*").alias("user_count"),
        (F.sum("total") / F.sum("n")).alias("mean_rating"),
    )


# Reference SQL (DuckDB) over views user_recommendations and product_categories.
FLATTEN_RECOMMENDATIONS_SQL = """
SELECT user_id, entry.product_id AS product_id, CAST(entry.rating AS DOUBLE) AS score,
       CAST(pos AS INTEGER) AS rec_rank
FROM (
  SELECT user_id, unnest(recommendations) AS entry, unnest(range(1, len(recommendations) + 1)) AS pos
  FROM user_recommendations WHERE recommendations IS NOT NULL AND len(recommendations) > 0
)
"""

ENRICHED_RECOMMENDATIONS_SQL = f"""
SELECT f.user_id, f.product_id, f.score, f.rec_rank, c.category, c.channel
FROM ({FLATTEN_RECOMMENDATIONS_SQL}) f LEFT JOIN product_categories c ON f.product_id = c.product_id
"""

DISTINCT_CATEGORIES_SQL = f"SELECT DISTINCT category FROM ({ENRICHED_RECOMMENDATIONS_SQL})"

UNCATEGORIZED_RECOMMENDED_PRODUCTS_SQL = f"""
SELECT product_id, count(*) AS entries FROM ({FLATTEN_RECOMMENDATIONS_SQL}) f
WHERE product_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM product_categories c WHERE c.product_id = f.product_id)
GROUP BY product_id
"""

HOME_KITCHEN_RECOMMENDATIONS_SQL = f"""
SELECT * FROM ({ENRICHED_RECOMMENDATIONS_SQL}) WHERE category = 'home/kitchen'
"""

CATEGORY_EXPORT_COUNTS_SQL = f"""
SELECT category, count(*) AS row_count, count(DISTINCT user_id) AS user_count
FROM ({ENRICHED_RECOMMENDATIONS_SQL}) WHERE category IS NOT NULL AND category <> ''
GROUP BY category
"""


def unified_ratings(line_ratings: DataFrame, record_ratings: DataFrame) -> DataFrame:
    """Valid feed ratings and clean export ratings in one set, tagged with their origin."""
    cols = ["user_id", "product_id", F.col("rating").cast("double").alias("rating")]
    return line_ratings.select(*cols, F.lit("lines").alias("origin")).unionByName(
        record_ratings.select(*cols, F.lit("records").alias("origin"))
    )


def category_rating_summary_sql(valid_ratings_sql: str) -> str:
    return f"""
SELECT c.category, count(*) AS rating_count, count(DISTINCT r.user_id) AS user_count, avg(r.rating) AS mean_rating
FROM ({valid_ratings_sql}) r LEFT JOIN product_categories c ON r.product_id = c.product_id
GROUP BY c.category
"""


def unified_ratings_sql(valid_ratings_sql: str, clean_records_sql: str) -> str:
    return f"""
SELECT user_id, product_id, rating, 'lines' AS origin FROM ({valid_ratings_sql})
UNION ALL
SELECT user_id, product_id, rating, 'records' AS origin FROM ({clean_records_sql})
"""

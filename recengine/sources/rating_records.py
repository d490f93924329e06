"""The typed ratings export (``user_id INT, product_id INT, rating FLOAT, rated_at``).

A Parquet scan does not enforce declared non-null flags, so nulls are checked
explicitly here, as column expressions next to the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Checks applied to each record, in order; the first failing one is the reject reason.
RECORD_CHECKS = ("null_user_id", "null_product_id", "null_rating", "nan_rating")


def record_reject_reason() -> Column:
    rating = F.col("rating")
    return (
        F.when(F.col("user_id").isNull(), F.lit("null_user_id"))
        .when(F.col("product_id").isNull(), F.lit("null_product_id"))
        .when(rating.isNull(), F.lit("null_rating"))
        .when(F.isnan(rating), F.lit("nan_rating"))
    )


def is_clean_record() -> Column:
    return (
        F.col("user_id").isNotNull()
        & F.col("product_id").isNotNull()
        & F.col("rating").isNotNull()
        & ~F.isnan(F.col("rating"))
    )


def ingest_rating_records(records: DataFrame) -> DataFrame:
    """Every record with ``rating`` widened to DOUBLE, a ``status`` ('ok'/'rejected') and a ``reason``."""
    reason = record_reject_reason()
    return records.select(
        "user_id",
        "product_id",
        F.col("rating").cast("double").alias("rating"),
        "rated_at",
        F.when(reason.isNull(), F.lit("ok")).otherwise(F.lit("rejected")).alias("status"),
        reason.alias("reason"),
    )


def clean_ratings(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Records with ids and a non-NaN rating, as ``user_id, product_id, rating DOUBLE`` (repeats kept)."""
    return records.where(is_clean_record()).select(
        "user_id", "product_id", F.col("rating").cast("double").alias("rating"), *keep
    )


def preview_ratings(records: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` records by rated_at, user, product and rating (nulls last, NaN above numbers)."""
    order = [F.col(c).asc_nulls_last() for c in ("rated_at", "user_id", "product_id", "rating")]
    return records.orderBy(*order).limit(n)


# Reference SQL (DuckDB) over a view named rating_records.
CLEAN_RATINGS_SQL = """
SELECT user_id, product_id, CAST(rating AS DOUBLE) AS rating, rated_at FROM rating_records
WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating)
"""

INGEST_RATING_RECORDS_SQL = """
SELECT user_id, product_id, CAST(rating AS DOUBLE) AS rating, rated_at,
       CASE WHEN reason IS NULL THEN 'ok' ELSE 'rejected' END AS status, reason
FROM (
  SELECT *, CASE WHEN user_id IS NULL THEN 'null_user_id'
                 WHEN product_id IS NULL THEN 'null_product_id'
                 WHEN rating IS NULL THEN 'null_rating'
                 WHEN isnan(rating) THEN 'nan_rating' END AS reason
  FROM rating_records
)
"""

PREVIEW_RATINGS_SQL = """
SELECT * FROM rating_records
ORDER BY rated_at ASC NULLS LAST, user_id ASC NULLS LAST, product_id ASC NULLS LAST, rating ASC NULLS LAST
LIMIT 20
"""

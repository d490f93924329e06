"""Declared schemas of the recommender's inputs and a reader for a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RATING_LINES = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("line", T.StringType()),
    ]
)

CATEGORY_LINES = RATING_LINES

CLEAN_RATING_LINES = RATING_LINES

RATING_RECORDS = T.StructType(
    [
        T.StructField("user_id", T.IntegerType()),
        T.StructField("product_id", T.IntegerType()),
        T.StructField("rating", T.FloatType()),
        T.StructField("rated_at", T.TimestampType()),
    ]
)

STORED_PREDICTIONS = T.StructType(
    [
        T.StructField("user_id", T.IntegerType()),
        T.StructField("product_id", T.IntegerType()),
        T.StructField("prediction", T.FloatType()),
    ]
)

PRODUCT_CATEGORIES = T.StructType(
    [
        T.StructField("product_id", T.IntegerType()),
        T.StructField("category", T.StringType()),
        T.StructField("channel", T.StringType()),
    ]
)

FACTORS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("features", T.ArrayType(T.FloatType())),
    ]
)

RECOMMENDATION_LISTS = T.StructType(
    [
        T.StructField("user_id", T.IntegerType()),
        T.StructField(
            "recommendations",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("product_id", T.IntegerType()),
                        T.StructField("rating", T.FloatType()),
                    ]
                )
            ),
        ),
    ]
)

EXPORT_LINES = T.StructType([T.StructField("path", T.StringType()), T.StructField("line", T.StringType())])

TUNING_TRIALS = T.StructType(
    [
        T.StructField("trial_id", T.LongType()),
        T.StructField("study", T.StringType()),
        T.StructField("rank", T.IntegerType()),
        T.StructField("max_iter", T.IntegerType()),
        T.StructField("reg_param", T.DoubleType()),
        T.StructField("rmse", T.DoubleType()),
        T.StructField("finished_at", T.TimestampType()),
    ]
)

# The enriched recommendation result: a flat recommendation plus category and channel.
ENRICHED_RESULT = T.StructType(
    [
        T.StructField("user_id", T.IntegerType()),
        T.StructField("product_id", T.IntegerType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("rec_rank", T.IntegerType()),
        T.StructField("category", T.StringType()),
        T.StructField("channel", T.StringType()),
    ]
)

SCHEMAS = {
    "rating_lines": RATING_LINES,
    "category_lines": CATEGORY_LINES,
    "clean_rating_lines": CLEAN_RATING_LINES,
    "rating_records": RATING_RECORDS,
    "stored_predictions": STORED_PREDICTIONS,
    "product_categories": PRODUCT_CATEGORIES,
    "user_factors": FACTORS,
    "product_factors": FACTORS,
    "user_recommendations": RECOMMENDATION_LISTS,
    "export_lines": EXPORT_LINES,
    "tuning_trials": TUNING_TRIALS,
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with its declared schema when one is known."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(f"{folder.rstrip('/')}/{name}.parquet")

"""Exported recommendation files read back: ``user|product|score|category|channel`` lines.

Only files whose name ends in ``.csv`` are data; checksum (``.crc``) and note
(``.txt``) files are ignored. Every matching file of the folder tree is read,
in parallel, by Spark's file source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recengine.functions import lines as L
from recengine.sources.text import file_path


def read_export_lines(spark: SparkSession, folder: str) -> DataFrame:
    """``path, line`` for every line of every ``.csv`` file below ``folder``."""
    text = (
        spark.read.option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.csv")
        .text(folder)
    )
    return text.select(file_path().alias("path"), F.col("value").alias("line"))


def check_result_lines(lines: DataFrame, separator: str = "|") -> DataFrame:
    """Add ``loads``: the line comes from a .csv file and has five fields with typed ids and score."""
    name = F.element_at(F.split(F.col("path"), "/"), -1)
    fields = L.split_literal("line", separator)
    loads = (
        name.endswith(".csv")
        & (F.coalesce(F.size(fields), F.lit(0)) >= 5)
        & L.is_int32(L.trim_spaces(L.field(fields, 0)))
        & L.is_int32(L.trim_spaces(L.field(fields, 1)))
        & L.is_finite_decimal(L.trim_spaces(L.field(fields, 2)))
    )
    return lines.withColumn("fields", fields).withColumn("is_data_file", name.endswith(".csv")).withColumn(
        "loads", F.coalesce(loads, F.lit(False))
    )


def parse_result_lines(lines: DataFrame, separator: str = "|") -> DataFrame:
    """Typed rows of the loading lines: ``user_id, product_id, score, category, channel`` (repeats kept)."""
    checked = check_result_lines(lines, separator).where("loads")
    fields = F.col("fields")
    return checked.select(
        L.trim_spaces(L.field(fields, 0)).try_cast("int").alias("user_id"),
        L.trim_spaces(L.field(fields, 1)).try_cast("int").alias("product_id"),
        L.trim_spaces(L.field(fields, 2)).try_cast("double").alias("score"),
        L.field(fields, 3).alias("category"),
        L.field(fields, 4).alias("channel"),
    )


def count_rejected_result_lines(lines: DataFrame, separator: str = "|") -> int:
    """Lines of .csv files that do not load (legacy comma lines, empty products, ...)."""
    checked = check_result_lines(lines, separator)
    return checked.where(F.col("is_data_file") & ~F.col("loads")).count()


# Reference SQL (DuckDB) over a view named export_lines.
LOAD_RESULT_FILES_SQL = r"""
SELECT CAST(trim(f[1]) AS INTEGER) AS user_id, CAST(trim(f[2]) AS INTEGER) AS product_id,
       CAST(trim(f[3]) AS DOUBLE) AS score, f[4] AS category, f[5] AS channel
FROM (SELECT *, string_split(line, '|') AS f FROM export_lines WHERE path LIKE '%.csv')
WHERE len(f) >= 5
  AND regexp_full_match(trim(f[1]), '-?[0-9]+') AND TRY_CAST(trim(f[1]) AS INTEGER) IS NOT NULL
  AND regexp_full_match(trim(f[2]), '-?[0-9]+') AND TRY_CAST(trim(f[2]) AS INTEGER) IS NOT NULL
  AND regexp_full_match(trim(f[3]), '-?([0-9]+(\.[0-9]*)?|\.[0-9]+)') AND isfinite(TRY_CAST(trim(f[3]) AS DOUBLE))
"""

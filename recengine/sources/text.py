"""Plain text files as line tables, and the typed ratings CSV."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def scan_text_lines(
    spark: SparkSession, path: str, base_uri: str | None = None, nested: bool = False
) -> DataFrame:
    """One row per line of the files at ``path`` (a file, folder or glob): ``value STRING``.

    A relative path is resolved against ``base_uri`` (for example
    ``hdfs://namenode:8020/data``) when one is given; full URIs pass unchanged.
    ``nested`` also reads the files of all folders below it.
    """
    if base_uri and "://" not in path and not path.startswith("/"):
        path = f"{base_uri.rstrip('/')}/{path}"
    return spark.read.option("recursiveFileLookup", str(nested).lower()).text(path)


def file_path() -> Column:
    """The path of the file that a row was read from, as it is named there; Spark gives it with escapes."""
    return F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))


def read_landed_text(
    spark: SparkSession, path: str, base_uri: str | None = None, nested: bool = False
) -> DataFrame:
    """Landed text files as ``source_file, line_no, landed_at, line``.

    The text source reads files in parallel splits, so a line's number in its
    file is not known here and ``line_no`` is null; the landing time is the
    file's modification time.
    """
    lines = scan_text_lines(spark, path, base_uri, nested)
    return lines.select(
        file_path().alias("source_file"),
        F.lit(None).cast("bigint").alias("line_no"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.col("value").alias("line"),
    )


RATINGS_CSV = T.StructType(
    [
        T.StructField("user_id", T.IntegerType()),
        T.StructField("product_id", T.IntegerType()),
        T.StructField("rating", T.FloatType()),
    ]
)


def scan_ratings_csv(spark: SparkSession, path: str, header: bool = False, drop_nulls: bool = False) -> DataFrame:
    """Comma CSV of ``user_id INT, product_id INT, rating FLOAT``, with an explicit null check.

    A file scan does not enforce non-null flags, so rows with a missing or
    unparsable value either fail the job (default) or are dropped.
    """
    df = spark.read.schema(RATINGS_CSV).option("header", str(header).lower()).option("mode", "PERMISSIVE").csv(path)
    complete = F.col("user_id").isNotNull() & F.col("product_id").isNotNull() & F.col("rating").isNotNull()
    if drop_nulls:
        return df.where(complete)
    failure = F.raise_error(F.lit("ratings CSV row with a null or bad value"))
    return df.where(F.when(complete, F.lit(True)).otherwise(failure))

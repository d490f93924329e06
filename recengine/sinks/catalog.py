"""Catalog sinks: replacing tables, empty tables from a schema, overwrites by column name.

Identifiers are always quoted and qualified; values never become SQL text.
A table that is rewritten from a query over itself must be materialised
first (``checkpoint``), because Spark refuses to overwrite a table it reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def quote(name: str) -> str:
    """Quote a possibly qualified identifier: db.table -> `db`.`table`."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in name.split("."))


def replace_table(df: DataFrame, name: str) -> DataFrame:
    """Replace a catalog table's schema and rows with ``df``'s; returns the new table."""
    df.write.mode("overwrite").saveAsTable(name)
    return df.sparkSession.table(name)


def create_empty_table(df: DataFrame, name: str) -> DataFrame:
    """Create (or replace) ``name`` with ``df``'s schema and no rows; no input row is read."""
    df.where("false").write.mode("overwrite").saveAsTable(name)
    return df.sparkSession.table(name)


def insert_overwrite_by_name(df: DataFrame, name: str) -> DataFrame:
    """Replace all rows of an existing table, matching ``df``'s columns to the table's by name."""
    spark = df.sparkSession
    spark.sql(f"INSERT OVERWRITE TABLE {quote(name)} BY NAME SELECT * FROM {{src}}", src=df)
    return spark.table(name)


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    """All columns of a catalog table."""
    return spark.table(name)


def sql_over_view(spark: SparkSession, df: DataFrame, view: str, statements: list[str], args=None) -> DataFrame:
    """Register ``df`` as a temporary view and run SQL statements on it in order.

    Returns the last statement's result. Values go in through ``args`` as
    named parameters (``:name``), never by formatting them into the text.
    """
    df.createOrReplaceTempView(view)
    result = None
    for statement in statements:
        result = spark.sql(statement, args=args)
    if result is None:
        raise ValueError("no SQL statement given")
    return result

"""File sinks: headerless CSV folders and one folder per category value.

Per-category export is one parallel write with ``partitionBy`` on a copy of
the category column (``category_key``) and dynamic partition overwrite: the
folders of categories present in the written rows are replaced, every other
folder is left byte for byte as it was. Files keep the category column, so
each folder is self-contained. One shuffle brings a category's rows together,
and a large category is still written by many tasks.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recengine.operators.recommendations import exportable

# Writer options that keep text verbatim: no trimming, nulls as empty fields,
# empty strings quoted so they read back as empty strings rather than nulls.
_VERBATIM = {
    "header": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "escape": '"',  # quotes are doubled, and backslashes are text like any other
}


def write_csv(df: DataFrame, path: str, single_file: bool = False, sep: str = ",") -> None:
    """Replace ``path`` with a headerless CSV folder; one part file only when asked for."""
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").options(**_VERBATIM).option("sep", sep).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType, sep: str = ",") -> DataFrame:
    """Read a headerless CSV folder with a declared schema; no type inference.

    Empty unquoted fields read as null and quoted empty fields as empty
    strings, so a folder written by :func:`write_csv` reads back unchanged.
    """
    return (
        spark.read.schema(schema)
        .options(header="false", ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false", escape='"')
        .option("nullValue", uuid.uuid4().hex)  # what empty fields read as on their way to null; no text equals it
        .options(multiLine="true", lineSep="\n")  # quoted text may hold line breaks of any kind
        .option("sep", sep)
        .csv(path)
    )


def gathered_by_category(df: DataFrame, column: str = "category") -> DataFrame:
    """Rows with a category and its copy ``<column>_key``, each category's rows brought together.

    Adaptive execution splits a category that holds more than one task should
    write, and joins small ones, from the sizes it sees in this one shuffle.
    """
    rows = exportable(df) if column == "category" else df.where(F.col(column).isNotNull() & (F.col(column) != ""))
    return rows.withColumn(f"{column}_key", F.col(column)).hint("rebalance", f"{column}_key")


def write_by_category(
    df: DataFrame, path: str, column: str = "category", sep: str = ",", rows_per_writer: int = 1_000_000
) -> None:
    """Write each non-null, non-empty value of ``column`` to its own folder under ``path``.

    Folders are ``<column>_key=<value>`` (Spark escapes '/' and other unsafe
    characters). Only folders of values present in ``df`` are replaced.
    Files hold at most ``rows_per_writer`` rows.
    """
    key = f"{column}_key"
    (
        gathered_by_category(df, column)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("maxRecordsPerFile", rows_per_writer)
        .options(**_VERBATIM)
        .option("sep", sep)
        .partitionBy(key)
        .csv(path)
    )


def replace_category(df: DataFrame, path: str, value: str, column: str = "category", sep: str = ",") -> None:
    """Replace one value's folder by its rows in ``df``, also if there are none left; others stay."""
    unsafe = "\"#%'*/:=?\\{[]^\x7f"  # what Spark writes as %XX in folder names, with control characters
    name = "".join(f"%{ord(c):02X}" if c in unsafe or c < " " else c for c in value)
    write_csv(df.where(F.col(column) == F.lit(value)), f"{path.rstrip('/')}/{column}_key={name}", sep=sep)


def read_by_category(
    spark: SparkSession, path: str, schema: T.StructType, column: str = "category", value: str | None = None
) -> DataFrame:
    """Read a per-category export back with its declared schema; optionally one category only.

    The folder key is declared as STRING, so '07' stays '07' and never merges with '7';
    filtering on it prunes every other folder.
    """
    key = f"{column}_key"
    full = T.StructType(schema.fields + [T.StructField(key, T.StringType())])
    df = read_csv(spark, path, full)
    if value is not None:
        df = df.where(F.col(key) == F.lit(value))
    return df.drop(key)

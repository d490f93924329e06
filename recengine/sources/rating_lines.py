"""The landed rating feed: one row per line of a landed text file.

Every function here is a projection or filter over the lines, so Spark keeps
them in one whole-stage-generated pipeline right after the Parquet scan; the
split of each line is computed once and reused by all checks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recengine.functions import lines as L

TYPED_COLUMNS = ("user_id", "product_id", "rating")


def check_rating_lines(lines: DataFrame, separator: str = "|") -> DataFrame:
    """Add ``fields`` (the split line) and ``reason`` (first broken rule, null when valid).

    The rule-by-rule diagnosis runs only for lines that fail the compact
    validity test, so valid lines pay for one pattern match.
    """
    with_fields = lines.withColumn("fields", L.rating_fields("line", separator))
    reason = F.when(~L.is_valid_rating_line("line", separator), L.rating_reject_reason(F.col("fields")))
    return with_fields.withColumn("reason", reason)


def valid_ratings(lines: DataFrame, keep: tuple[str, ...] = (), separator: str = "|") -> DataFrame:
    """Typed ratings of the valid lines, repeats kept (drop mode of the parser).

    The row filter is one compact predicate (a whole-line pattern plus range
    checks) that Spark evaluates right after the scan; the line is then split
    once to type the three fields.
    """
    fields = L.rating_fields("line", separator)
    valid = lines.where(L.is_valid_rating_line("line", separator))
    return valid.select(
        *keep,
        L.typed_user(fields).alias("user_id"),
        L.typed_product(fields).alias("product_id"),
        L.typed_rating(fields).alias("rating"),
    )


def parse_rating_lines(lines: DataFrame) -> DataFrame:
    """``user_id INT, product_id INT, rating DOUBLE`` for every valid line; invalid lines are dropped."""
    return valid_ratings(lines)


def parse_rating_lines_strict(lines: DataFrame) -> DataFrame:
    """Like :func:`parse_rating_lines`, but the first invalid line fails the whole job.

    The failure is raised by a filter right after the scan, so a write of this
    DataFrame aborts before its commit and leaves no rows behind.
    """
    checked = check_rating_lines(lines)
    fields = F.col("fields")
    message = F.concat(
        F.lit("invalid rating line ("),
        F.col("reason"),
        F.lit(") at "),
        F.coalesce(F.col("source_file"), F.lit("?")),
        F.lit(":"),
        F.coalesce(F.col("line_no").cast("string"), F.lit("?")),
        F.lit(": "),
        F.coalesce(F.col("line"), F.lit("<null>")),
    )
    guarded = checked.where(F.when(F.col("reason").isNull(), F.lit(True)).otherwise(F.raise_error(message)))
    return guarded.select(
        L.typed_user(fields).alias("user_id"),
        L.typed_product(fields).alias("product_id"),
        L.typed_rating(fields).alias("rating"),
    )


def split_rating_fields(lines: DataFrame, separator: str = "|") -> DataFrame:
    """The first three fields of each line as untrimmed text, plus the field count."""
    fields = L.split_literal("line", separator)
    return lines.select(
        "source_file",
        "line_no",
        L.field(fields, 0).alias("user_id"),
        L.field(fields, 1).alias("product_id"),
        L.field(fields, 2).alias("rating"),
        F.size(fields).cast("int").alias("n_fields"),
    )


def quarantine_rating_lines(lines: DataFrame) -> DataFrame:
    """Every invalid line with its file position and the first rule it breaks."""
    return (
        check_rating_lines(lines)
        .where(F.col("reason").isNotNull())
        .select("source_file", "line_no", "line", "reason")
    )


def stamped_ratings(lines: DataFrame) -> DataFrame:
    """Valid lines typed, keeping their file position and event time (field 4 as epoch seconds)."""
    checked = check_rating_lines(lines)
    return checked.where(F.col("reason").isNull()).select(
        "source_file",
        "line_no",
        "landed_at",
        "line",
        L.typed_user(F.col("fields")).alias("user_id"),
        L.typed_product(F.col("fields")).alias("product_id"),
        L.typed_rating(F.col("fields")).alias("rating"),
        L.event_time(F.col("fields")).alias("event_time"),
    )


# Reference SQL (DuckDB) for the checks above, over a view named rating_lines.
# It yields the input columns plus the trimmed fields and the reject reason.
CHECKED_RATING_LINES_SQL = r"""
SELECT source_file, line_no, landed_at, line, fields, u, p, r, e,
       CASE
         WHEN line IS NULL OR len(fields) < 3 THEN 'short'
         WHEN NOT coalesce(regexp_full_match(u, '-?[0-9]+') AND TRY_CAST(u AS INTEGER) IS NOT NULL, false)
           THEN 'bad_user_id'
         WHEN NOT coalesce(regexp_full_match(p, '-?[0-9]+') AND TRY_CAST(p AS INTEGER) IS NOT NULL, false)
           THEN 'bad_product_id'
         WHEN NOT coalesce(regexp_full_match(r, '-?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                           AND isfinite(TRY_CAST(r AS DOUBLE)), false)
           THEN 'bad_rating'
       END AS reason
FROM (
  SELECT *, trim(fields[1]) AS u, trim(fields[2]) AS p, trim(fields[3]) AS r, trim(fields[4]) AS e
  FROM (SELECT *, string_split(line, '|') AS fields FROM rating_lines)
)
"""

VALID_RATING_LINES_SQL = f"""
SELECT source_file, line_no, landed_at, line,
       CAST(u AS INTEGER) AS user_id, CAST(p AS INTEGER) AS product_id, CAST(r AS DOUBLE) AS rating,
       CASE WHEN regexp_full_match(e, '-?[0-9]+') THEN to_timestamp(CAST(e AS BIGINT)) END AS event_time
FROM ({CHECKED_RATING_LINES_SQL}) WHERE reason IS NULL
"""

PARSE_RATING_LINES_SQL = f"SELECT user_id, product_id, rating FROM ({VALID_RATING_LINES_SQL})"

SPLIT_RATING_FIELDS_SQL = """
SELECT source_file, line_no, fields[1] AS user_id, fields[2] AS product_id, fields[3] AS rating,
       CAST(len(fields) AS INTEGER) AS n_fields
FROM (SELECT *, string_split(line, '|') AS fields FROM rating_lines)
"""

QUARANTINE_RATING_LINES_SQL = f"""
SELECT source_file, line_no, line, reason FROM ({CHECKED_RATING_LINES_SQL}) WHERE reason IS NOT NULL
"""

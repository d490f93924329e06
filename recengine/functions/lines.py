"""Column expressions that parse delimited text lines without leaving the JVM.

Rating feeds are ``user|product|rating[|epoch_seconds[|...]]`` with no quoting.
A line is valid when it has at least three fields, the first two (trimmed of
spaces) are 32-bit integers written as digits with an optional minus, and the
third (trimmed) is a finite decimal number. The first broken rule is reported
as the line's reason, in the order ``short``, ``bad_user_id``,
``bad_product_id``, ``bad_rating``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regular expressions; \z anchors at the very end, so a trailing newline is rejected.
# Integer ids: digits with an optional leading minus, nothing else.
INTEGER_PATTERN = r"^-?[0-9]+\z"
# Ratings: plain decimal notation, no exponent, no comma, no quotes.
DECIMAL_PATTERN = r"^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"

# Reasons a rating line is rejected, in the order they are checked.
REJECT_REASONS = ("short", "bad_user_id", "bad_product_id", "bad_rating")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def literal_pattern(separator: str) -> str:
    """A Java regular expression matching ``separator`` literally.

    A single character is written as ``\\c``, the form Java's ``String.split``
    handles without compiling a regular expression for every row; longer
    separators are quoted.
    """
    if len(separator) == 1:
        return separator if separator.isalnum() else "\\" + separator
    return "\\Q" + separator + "\\E"


def split_literal(line: Column | str, separator: str) -> Column:
    """Split at every occurrence of ``separator`` taken literally; an empty line is one empty field."""
    return F.split(_col(line), literal_pattern(separator), -1)


def field(fields: Column, index: int) -> Column:
    """Field ``index`` (0-based) of a split line, null when the line is shorter."""
    return F.get(fields, index)


def trim_spaces(text: Column) -> Column:
    """Remove leading and trailing ASCII spaces only (tabs and other blanks are data)."""
    return F.trim(text, F.lit(" "))


def is_int32(text: Column) -> Column:
    """True when ``text`` is an integer literal that fits in 32 bits."""
    return F.coalesce(text.rlike(INTEGER_PATTERN) & text.try_cast("int").isNotNull(), F.lit(False))


def is_finite_decimal(text: Column) -> Column:
    """True when ``text`` is a plain decimal number whose value is finite."""
    value = text.try_cast("double")
    return F.coalesce(
        text.rlike(DECIMAL_PATTERN) & value.isNotNull() & (F.abs(value) < F.lit(float("inf"))),
        F.lit(False),
    )


def rating_fields(line: Column | str, separator: str = "|") -> Column:
    return split_literal(line, separator)


def rating_reject_reason(fields: Column) -> Column:
    """First validation rule a split rating line breaks, or null for a valid line."""
    user = trim_spaces(field(fields, 0))
    product = trim_spaces(field(fields, 1))
    rating = trim_spaces(field(fields, 2))
    return (
        F.when(F.coalesce(F.size(fields), F.lit(0)) < 3, F.lit("short"))
        .when(~is_int32(user), F.lit("bad_user_id"))
        .when(~is_int32(product), F.lit("bad_product_id"))
        .when(~is_finite_decimal(rating), F.lit("bad_rating"))
    )


def rating_line_shape(separator: str = "|") -> str:
    """One regular expression for the layout of a valid rating line.

    Three space-padded fields (integer, integer, decimal) and optionally a
    separator followed by anything. Together with the 32-bit range checks of
    :func:`is_valid_rating_line` it accepts exactly the lines
    :func:`rating_reject_reason` leaves without a reason, while keeping the
    row filter one compact predicate.
    """
    sep = "\\Q" + separator + "\\E"
    return (
        "(?s)^ *-?[0-9]+ *" + sep + " *-?[0-9]+ *" + sep
        + " *-?([0-9]+(\\.[0-9]*)?|\\.[0-9]+) *(" + sep + ".*)?\\z"
    )


def is_valid_rating_line(line: Column | str, separator: str = "|") -> Column:
    """True when a rating line is valid (see :func:`rating_reject_reason` for the rules)."""
    text = _col(line)
    fields = split_literal(text, separator)
    rating = trim_spaces(field(fields, 2)).try_cast("double")
    return F.coalesce(
        text.rlike(rating_line_shape(separator))
        & typed_user(fields).isNotNull()
        & typed_product(fields).isNotNull()
        & (F.abs(rating) < F.lit(float("inf"))),
        F.lit(False),
    )


def typed_user(fields: Column) -> Column:
    return trim_spaces(field(fields, 0)).try_cast("int")


def typed_product(fields: Column) -> Column:
    return trim_spaces(field(fields, 1)).try_cast("int")


def typed_rating(fields: Column) -> Column:
    return trim_spaces(field(fields, 2)).try_cast("double")


def event_time(fields: Column) -> Column:
    """Field 4 as epoch seconds when it is an integer in the years 1 to 9999, else null."""
    text = trim_spaces(field(fields, 3))
    seconds = F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))
    return F.timestamp_seconds(F.when(seconds.between(-62_135_596_800, 253_402_300_799), seconds))


def category_fields(line: Column | str, separator: str = ",") -> Column:
    return split_literal(line, separator)


def category_product(fields: Column) -> Column:
    """Product id of a category line: first field trimmed, a 32-bit integer, else null."""
    text = trim_spaces(field(fields, 0))
    return F.when(is_int32(text), text.try_cast("int"))

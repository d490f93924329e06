"""Random lines: Spark's validation agrees with a direct statement of the rules in Python."""

from __future__ import annotations

import datetime as dt
import math
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from recengine.sources import rating_lines as RL
from recengine.sources.tables import RATING_LINES

INT32 = range(-(2**31), 2**31)


def _is_int32(text: str | None) -> bool:
    if text is None or re.fullmatch(r"-?[0-9]+", text) is None:
        return False
    return int(text) in INT32


def _is_finite_decimal(text: str | None) -> bool:
    if text is None or re.fullmatch(r"-?([0-9]+(\.[0-9]*)?|\.[0-9]+)", text) is None:
        return False
    return math.isfinite(float(text))


def expected_reason(line: str) -> str | None:
    fields = line.split("|")
    if len(fields) < 3:
        return "short"
    user, product, rating = (f.strip(" ") for f in fields[:3])
    if not _is_int32(user):
        return "bad_user_id"
    if not _is_int32(product):
        return "bad_product_id"
    if not _is_finite_decimal(rating):
        return "bad_rating"
    return None


pieces = st.sampled_from(["1", "42", "-7", "0", "2147483647", "2147483648", "-2147483648", "3.5", ".5", "5.",
                          "nan", "inf", "4,5", '"4"', " ", "  ", "|", "||", "-", ".", "x", "\t", "1e3", "\n"])
lines = st.lists(pieces, min_size=0, max_size=9).map("".join)
structured = st.tuples(
    st.sampled_from(["1", " 2 ", "-3", "x", "", "99999999999", " 0"]),
    st.sampled_from(["10", " 11", "", "1.0", "-0"]),
    st.sampled_from(["4", " 4.5 ", "nan", "", "-1", "1.", ".25", "7,5"]),
    st.sampled_from(["", "|1767225600", "|", "|a|b"]),
).map(lambda t: f"{t[0]}|{t[1]}|{t[2]}{t[3]}")


@settings(max_examples=5, deadline=None)
@given(st.lists(st.one_of(lines, structured), min_size=50, max_size=200))
def test_reasons_match_the_rules(spark, batch):
    now = dt.datetime(2026, 1, 1)
    df = spark.createDataFrame([("f", i, now, text) for i, text in enumerate(batch)], RATING_LINES)
    got = {r["line_no"]: r["reason"] for r in RL.check_rating_lines(df).select("line_no", "reason").collect()}
    assert got == {i: expected_reason(text) for i, text in enumerate(batch)}
    valid = {r["line_no"] for r in RL.valid_ratings(df, keep=("line_no",)).collect()}
    assert valid == {i for i, text in enumerate(batch) if expected_reason(text) is None}


def expected_category(line: str):
    fields = line.split(",")
    head = fields[0].strip(" ")
    if not _is_int32(head):
        return None
    return (int(head), fields[1] if len(fields) > 1 else None, fields[2] if len(fields) > 2 else None)


category_pieces = st.sampled_from(["12", " 7 ", "07", "SKU-9", "", ",", ",,", "books", "Books", " toys", "a/b",
                                   "家居", "-3", "4294967296", "web", "\t"])

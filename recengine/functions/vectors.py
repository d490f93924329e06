"""Vector expressions on ``ARRAY<FLOAT|DOUBLE>`` factor columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def dot(left: Column | str, right: Column | str) -> Column:
    """Dot product of whole vectors in double precision; null if one is null, an error if lengths differ."""
    a, b = _col(left), _col(right)
    unequal = a.isNotNull() & b.isNotNull() & (F.size(a) != F.size(b))
    products = F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double"))
    total = F.aggregate(products, F.lit(0.0).cast("double"), lambda acc, x: acc + x)
    return F.when(unequal, F.raise_error(F.lit("vectors of unequal length")).cast("double")).otherwise(total)


def has_bad_element(features: Column | str) -> Column:
    """True when a vector holds a null, NaN or infinite element."""
    return F.exists(
        _col(features),
        lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(float("inf"))),
    )


def is_zero_vector(features: Column | str) -> Column:
    """True for a non-empty vector whose elements are all zero."""
    f = _col(features)
    return (F.size(f) > 0) & F.forall(f, lambda x: x == F.lit(0.0))

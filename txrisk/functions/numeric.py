"""Numeric predicates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(c: str | Column) -> Column:
    """True for a non-null, non-NaN, non-infinite number.

    NaN sorts above +inf in Spark, so one comparison rejects NaN and both
    infinities; a null compares to null, which the coalesce turns into false.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.abs(col.cast("double")) < F.lit(float("inf")), F.lit(False))

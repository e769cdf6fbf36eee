"""Seeded, partitioning-independent hash buckets of an id."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def md5_bucket(id_col: str | Column, prefix: str, modulus: int) -> Column:
    """First 8 hex digits of md5(prefix || id), read unsigned, modulo ``modulus``.

    The value depends only on the id, so rows sharing an id share a bucket and
    the result ignores row order and partitioning.  A null id gives null.
    """
    col = F.col(id_col) if isinstance(id_col, str) else id_col
    digest = F.md5(F.concat(F.lit(prefix), col.cast("string")))
    word = F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")
    return (word % F.lit(modulus)).cast("int")

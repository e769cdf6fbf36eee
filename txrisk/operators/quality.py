"""Data-quality reports over transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _nan_safe(df: DataFrame) -> list:
    # NaN already equals NaN in Spark grouping; nulls group together too
    return [F.col(c) for c in df.columns]


def duplicate_transaction_ids(payments: DataFrame) -> DataFrame:
    """Ids on two or more rows: rows, distinct versions, and whether versions conflict.

    First each distinct full row is counted (nulls equal to nulls, NaN to NaN:
    Spark's grouping treats both as equal), then versions are counted per id.
    Both steps are aggregations with map-side partial counts, so a hot id
    costs one partial row per task before the shuffle.
    """
    rows = payments.where(F.col("transaction_id").isNotNull())
    versions = rows.groupBy(*_nan_safe(rows)).agg(F.count(F.lit(1)).alias("_n"))
    per_id = versions.groupBy("transaction_id").agg(
        F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("versions")
    )
    return per_id.where(F.col("rows") > 1).select(
        "transaction_id",
        F.col("rows").cast("long"),
        F.col("versions").cast("long"),
        (F.col("versions") > 1).alias("conflicting"),
    )

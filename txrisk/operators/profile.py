"""Table profiles and repeatable previews."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def table_profile(name: str, df: DataFrame) -> DataFrame:
    """(table_name, column_position, column_name, data_type, row_count) per column.

    The row count is one aggregate over the scan (no column is read), joined to
    the schema by spreading the schema rows out of a single aggregated row.
    """
    cols = F.array(
        *[
            F.struct(
                F.lit(i + 1).alias("column_position"),
                F.lit(f.name).alias("column_name"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
            )
            for i, f in enumerate(df.schema.fields)
        ]
    )
    counted = df.agg(F.count(F.lit(1)).alias("row_count"))
    return counted.select(F.lit(name).alias("table_name"), F.explode(cols).alias("c"), "row_count").select(
        "table_name", "c.column_position", "c.column_name", "c.data_type", "row_count"
    )


def preview(df: DataFrame, n: int = 5, keys: tuple[str, ...] = ("transaction_id", "transaction_time",
                                                                 "amount", "device_id")) -> DataFrame:
    """The first ``n`` rows by ``keys`` ascending, nulls last (a distributed top-n)."""
    return df.orderBy(*[F.asc_nulls_last(k) for k in keys]).limit(n)

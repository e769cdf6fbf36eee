"""Running totals in a sort order, without sorting any group in one task.

Rows are range-partitioned by group and order, so a large group is cut into several
parts of about equal size.  A small table with one row per group and part says what the
earlier parts of the group add up to; a window inside each part adds the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txrisk.tables import shared_dir


def running_totals(rows: DataFrame, group: list[str], order: list[str], values: list[str]) -> DataFrame:
    """Add ``<value>_before`` (sum over the rows of the group that come earlier) and
    ``<value>_total`` (sum over the whole group) for each of ``values``.

    ``order`` must be unique within a group and ``group`` never null.  With an empty
    ``group`` all rows are one group.  The rows are computed once and checkpointed.
    """
    shared_dir(rows.sparkSession)
    parts = rows.repartitionByRange(*group, *order).withColumn("_part", F.spark_partition_id()).checkpoint()
    sums = parts.groupBy(*group, "_part").agg(*[F.sum(v).alias(v) for v in values])
    whole = Window.partitionBy(*group)
    earlier = whole.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(
        *group, "_part",
        *[F.coalesce(F.sum(v).over(earlier), F.lit(0)).alias(f"_{v}_earlier") for v in values],
        *[F.sum(v).over(whole).alias(f"{v}_total") for v in values],
    )
    inside = Window.partitionBy(*group, "_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    own = parts.select("*", *[F.coalesce(F.sum(v).over(inside), F.lit(0)).alias(f"_{v}_inside") for v in values])
    return own.join(offsets, [*group, "_part"]).select(
        *rows.columns,
        *[(F.col(f"_{v}_earlier") + F.col(f"_{v}_inside")).alias(f"{v}_before") for v in values],
        *[f"{v}_total" for v in values],
    )

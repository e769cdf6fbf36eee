"""How far the model's features have moved between two tables of transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.operators.running import running_totals
from txrisk.schema import CATEGORICAL_SLOTS, FEATURE_COLS, SLOT_COLS


def feature_drift(history: DataFrame, new: DataFrame) -> DataFrame:
    """(slot, feature, history_rows, new_rows, distance) for the slots f0 to f9.

    Both tables have the slots of usable rows.  A category's distance is half the summed
    difference of its shares (total variation); a number's is the largest difference of
    the two cumulative distributions (Kolmogorov-Smirnov).  It is exact, from 0 to 1, and
    null when a table is empty.  Rows shrink to one per distinct value before any sort.
    """
    both = history.select(*SLOT_COLS, F.lit(1).alias("h"), F.lit(0).alias("n")).unionByName(
        new.select(*SLOT_COLS, F.lit(0).alias("h"), F.lit(1).alias("n"))
    )
    cells = F.posexplode(F.array(*SLOT_COLS)).alias("slot", "value")
    counts = both.select("h", "n", cells).groupBy("slot", "value").agg(F.sum("h").alias("h"), F.sum("n").alias("n"))
    running = running_totals(counts, ["slot"], ["value"], ["h", "n"])
    present = (F.col("h_total") > 0) & (F.col("n_total") > 0)
    share = F.when(present, F.abs(F.col("h") / F.col("h_total") - F.col("n") / F.col("n_total")))
    below = F.when(present, F.abs(
        (F.col("h_before") + F.col("h")) / F.col("h_total") - (F.col("n_before") + F.col("n")) / F.col("n_total")
    ))
    distance = F.when(F.col("slot").isin(*CATEGORICAL_SLOTS), F.sum(share) / 2).otherwise(F.max(below))
    found = running.groupBy("slot").agg(
        F.max("h_total").alias("history_rows"), F.max("n_total").alias("new_rows"), distance.alias("distance")
    )
    names = history.sparkSession.createDataFrame(list(enumerate(FEATURE_COLS)), "slot int, feature string")
    return names.join(found, "slot", "left").select(
        "slot", "feature",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("history_rows", "new_rows")],
        F.when(F.col("distance") > 1, 1.0).otherwise(F.col("distance")).alias("distance"),  # rounding
    )

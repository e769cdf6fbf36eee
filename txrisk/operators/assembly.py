"""Feature slots, usability checks and reject reasons.

A row can be turned into a feature vector only when every slot is a finite
number.  The category slots never fail (unknown values have their own index),
so the checks look at the id, label, time, amount, balances and history count.
The reasons are ordered; a row gets the first that applies.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txrisk.functions.numeric import is_finite
from txrisk.schema import FEATURE_COLS, SLOT_COLS


def reject_reason(require_id: bool = False, require_label: bool = False) -> Column:
    """First failing check of a row with row features, or null when usable."""
    checks: list[tuple[Column, str]] = []
    if require_id:
        checks.append((F.col("transaction_id").isNull(), "null_id"))
    if require_label:
        checks.append(
            (~F.coalesce(F.col("fraud_label").isin(0, 1), F.lit(False)), "bad_label")
        )
    checks += [
        (F.col("transaction_time").isNull(), "null_time"),
        (~is_finite("amount"), "bad_amount"),
        (~(is_finite("balance_diff_orig") & is_finite("balance_diff_dest")), "bad_balance"),
        (F.col("past_transactions_count").isNull(), "null_history"),
    ]
    expr = None
    for cond, reason in checks:
        expr = F.when(cond, F.lit(reason)) if expr is None else expr.when(cond, F.lit(reason))
    return expr


def split_usable(
    df: DataFrame, require_id: bool = False, require_label: bool = False
) -> tuple[DataFrame, DataFrame]:
    """(usable rows, rejected rows with a ``reason`` column) of a featured frame.

    Both come from one reason expression, so every row lands in exactly one.
    """
    reason = reject_reason(require_id, require_label)
    flagged = df.withColumn("_reason", reason)
    usable = flagged.where(F.col("_reason").isNull()).drop("_reason")
    rejects = flagged.where(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason")
    return usable, rejects


def slot_columns() -> list[Column]:
    """f0 .. f9 as DOUBLE, in the model's fixed slot order."""
    return [F.col(c).cast("double").alias(s) for c, s in zip(FEATURE_COLS, SLOT_COLS)]


def vector_assembler(output_col: str = "features") -> VectorAssembler:
    """Assemble the ten feature columns into one vector (inputs must be finite)."""
    return VectorAssembler(inputCols=FEATURE_COLS, outputCol=output_col, handleInvalid="error")

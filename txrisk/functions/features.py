"""Per-row fraud features as Column expressions.

Every feature depends only on its own row, so they all compile into one
projection inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txrisk.schema import LARGE_AMOUNT_LIMIT


def hour_of_day(time: str | Column = "transaction_time") -> Column:
    """Hour 0-23 of a zone-less time; null stays null."""
    return F.hour(F.col(time) if isinstance(time, str) else time)


def day_of_week(time: str | Column = "transaction_time") -> Column:
    """Weekday with 1 = Sunday to 7 = Saturday; null stays null."""
    return F.dayofweek(F.col(time) if isinstance(time, str) else time)


def location_mismatch(
    origin: str = "origin_location", destination: str = "destination_location"
) -> Column:
    """1 when both locations are present and differ as exact strings, else 0."""
    return F.when(F.col(origin) != F.col(destination), 1).otherwise(0)


def origin_balance_delta(old: str = "oldbalanceOrg", new: str = "newbalanceOrig") -> Column:
    """Sender's debit: old minus new balance (signed)."""
    return F.col(old) - F.col(new)


def dest_balance_delta(old: str = "oldbalanceDest", new: str = "newbalanceDest") -> Column:
    """Receiver's credit: new minus old balance (signed)."""
    return F.col(new) - F.col(old)


def large_amount_flag(amount: str = "amount", limit: float = LARGE_AMOUNT_LIMIT) -> Column:
    """1 when the amount is strictly above ``limit`` (NaN counts as above), else 0."""
    return F.when(F.col(amount) > F.lit(limit), 1).otherwise(0)


def history_count_default(df: DataFrame) -> Column:
    """The supplied history count, or 1 for a row with an id and 0 without one.

    The placeholder is not a real count; see ``operators.history`` for one.
    """
    if "past_transactions_count" in df.columns:
        return F.col("past_transactions_count").cast("int")
    return F.col("transaction_id").isNotNull().cast("int")


ROW_FEATURES = [
    "hour_of_day",
    "day_of_week",
    "geo_location_mismatch",
    "balance_diff_orig",
    "balance_diff_dest",
    "is_large_transaction",
    "past_transactions_count",
]


def with_row_features(df: DataFrame) -> DataFrame:
    """Add the seven per-row features to every input column, in one projection."""
    history = history_count_default(df)
    keep = [c for c in df.columns if c not in ROW_FEATURES]
    return df.select(
        *keep,
        hour_of_day().alias("hour_of_day"),
        day_of_week().alias("day_of_week"),
        location_mismatch().alias("geo_location_mismatch"),
        origin_balance_delta().alias("balance_diff_orig"),
        dest_balance_delta().alias("balance_diff_dest"),
        large_amount_flag().alias("is_large_transaction"),
        history.alias("past_transactions_count"),
    )

"""What an account did shortly before each of its payments: velocity and new devices.

Sums over a sliding day come from running totals: the total before a payment less the
total before the same moment a day earlier.  So no account has to fit in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.functions.numeric import is_finite
from txrisk.operators.running import running_totals

#: Amounts of at least this size are added as doubles, all others exactly.
EXACT_BELOW = 1e18


def without_repeats(df: DataFrame) -> DataFrame:
    """``df`` with exact repeats of a row left out; nulls equal each other, and so do NaNs.

    The rows are dealt out first.  Otherwise each task that reads a file would keep all its
    distinct rows in memory, to combine repeats that are rare.
    """
    return df.repartition(*df.columns).distinct()


def _day_sums(moments: DataFrame) -> DataFrame:
    """(account_id, transaction_time, nth, payments_24h, amount_24h) per moment of an account.

    ``nth`` is how many earlier moments the account has.
    """
    moments = moments.withColumn("moment", F.lit(1).cast("long"))
    sums = ["n", "exact", "large", "moment"]
    start = moments.select(
        "account_id", (F.col("transaction_time") - F.expr("interval 24 hours")).alias("at"), F.lit(False).alias("is_payment"),
        "transaction_time", *[F.lit(0).cast(moments.schema[c].dataType).alias(c) for c in sums],
    )
    marks = start.unionByName(moments.select(
        "account_id", F.col("transaction_time").alias("at"), F.lit(True).alias("is_payment"), "transaction_time", *sums,
    ))
    # a day's start sorts before a payment at the same moment, which therefore counts
    totals = running_totals(marks, ["account_id"], ["at", "is_payment"], sums)
    sign = F.when(F.col("is_payment"), 1).otherwise(-1)
    within = totals.groupBy("account_id", "transaction_time").agg(
        F.max(F.when(F.col("is_payment"), F.col("moment_before"))).alias("nth"),
        F.sum(sign * F.col("n_before")).cast("long").alias("payments_24h"),
        # the two totals are subtracted as they are, so an empty day gives exactly 0
        (F.max(F.when(F.col("is_payment"), F.col("exact_before")))
         - F.max(F.when(~F.col("is_payment"), F.col("exact_before")))).cast("double").alias("exact"),
        (F.max(F.when(F.col("is_payment"), F.col("large_before")))
         - F.max(F.when(~F.col("is_payment"), F.col("large_before")))).alias("large"),
    )
    return within.select("account_id", "transaction_time", "nth", "payments_24h", (F.col("exact") + F.col("large")).alias("amount_24h"))


def _with_previous(moments: DataFrame) -> DataFrame:
    """Add ``previous``, the moment before each one of the same account, by their places ``nth``."""
    earlier = moments.select("account_id", F.col("transaction_time").alias("previous"), (F.col("nth") + 1).alias("nth"))
    return moments.join(earlier, ["account_id", "nth"], "left").drop("nth")


def account_behaviour(**sources: DataFrame) -> DataFrame:
    """Every payment of all ``sources`` with its account's behaviour before it.

    The sources are one timeline; each keyword becomes the value of ``source``.  Exact
    repeats within a source count once, and rows without an account or a time are left
    out.  Payments at the same moment don't count for each other.

    Returns source, transaction_id, account_id, transaction_time, payments_24h and
    amount_24h (number and sum over the 24 hours before), seconds_since_previous, and
    new_device (no earlier payment of the account came from this device).
    """
    rows = reduce(DataFrame.unionByName, [
        without_repeats(df.where("account_id is not null and transaction_time is not null")).select(
            F.lit(name).alias("source"), "transaction_id", "account_id", "transaction_time", "device_id", "amount"
        )
        for name, df in sources.items()
    ]).checkpoint()
    finite, small = is_finite("amount"), F.abs("amount") < EXACT_BELOW
    moments = rows.groupBy("account_id", "transaction_time").agg(
        F.count("*").alias("n"),
        F.coalesce(F.sum(F.when(finite & small, F.col("amount")).cast("decimal(28, 10)")), F.lit(0)).cast("decimal(38, 10)").alias("exact"),
        F.coalesce(F.sum(F.when(finite & ~small, F.col("amount"))), F.lit(0.0)).alias("large"),
    ).checkpoint()
    first_use = rows.where("device_id is not null").groupBy("account_id", "device_id").agg(F.min("transaction_time").alias("first_use"))
    key = ["account_id", "transaction_time"]
    before = _with_previous(_day_sums(moments).checkpoint())
    # devices first: the texts of their ids need not travel on with the sums
    known = rows.join(first_use, ["account_id", "device_id"], "left").select(
        "source", "transaction_id", *key, (F.col("first_use") == F.col("transaction_time")).alias("new_device")
    )
    return known.join(before, key).select(
        "source", "transaction_id", *key, "payments_24h", "amount_24h",
        (F.timestamp_diff("MICROSECOND", F.col("previous"), F.col("transaction_time")) / F.lit(1e6)).alias("seconds_since_previous"),
        "new_device",
    )

"""True per-account history counts: how many transactions an account made before each one.

Only narrow rows are sorted.  Exact repeats count once; whole rows are compared only for
the few keys that occur more than once.  Running totals over ranges of (account, time,
id) spread a busy account over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.operators.running import running_totals

KEY = ["account_id", "transaction_time", "transaction_id"]


def distinct_transactions(payments: DataFrame) -> DataFrame:
    """(account_id, transaction_time, transaction_id, versions): distinct rows per key without a null."""
    rows = payments.where(" and ".join(f"{c} is not null" for c in KEY))
    keys = rows.groupBy(*KEY).agg(F.count("*").alias("n")).checkpoint()
    repeated = rows.join(keys.where("n > 1").select(*KEY), KEY, "left_semi").distinct()
    return keys.where("n = 1").select(*KEY, F.lit(1).cast("long").alias("versions")).unionByName(
        repeated.groupBy(*KEY).agg(F.count("*").alias("versions"))
    )


def earlier_transactions(*tables: DataFrame) -> DataFrame:
    """(account_id, transaction_time, transaction_id, versions, past_transactions_count) over all tables together.

    Repeats are dropped within each table, not between them.  The count takes the
    account's rows that come strictly earlier by (time, id).
    """
    keys = distinct_transactions(tables[0])
    for table in tables[1:]:
        keys = keys.unionByName(distinct_transactions(table))
    keys = keys.groupBy(*KEY).agg(F.sum("versions").alias("versions"))
    return running_totals(keys, KEY[:1], KEY[1:], ["versions"]).select(
        *KEY, "versions", F.col("versions_before").cast("long").alias("past_transactions_count")
    )


def account_history_count(payments: DataFrame) -> DataFrame:
    """(transaction_id, account_id, transaction_time, past_transactions_count) per distinct row."""
    return earlier_transactions(payments).select(
        "transaction_id", "account_id", "transaction_time", "past_transactions_count",
        F.explode(F.sequence(F.lit(1).cast("long"), "versions")).alias("_version"),
    ).drop("_version")


def with_history_count(new: DataFrame, history: DataFrame) -> DataFrame:
    """``new`` with past_transactions_count over both tables; null where part of the key is null."""
    counts = earlier_transactions(history, new).drop("versions")
    return new.drop("past_transactions_count").join(counts, KEY, "left").select(
        *[c for c in new.columns if c != "past_transactions_count"], "past_transactions_count"
    )

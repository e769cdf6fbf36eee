"""Running counts over the scored stream: hourly alert counts, counts with a late policy,
and account history.

Hourly counts keep no stream state.  Each micro-batch writes its own sums and its
distinct (hour, transaction id) pairs under its batch number, so a batch that is repeated
after a stop replaces only itself; reading adds the batches up.

With a late policy, an hour closes some time after its end.  Records that arrive later
are counted apart and kept in a table of their own.  Transaction ids are de-duplicated in
state that is dropped once the hour has closed.

The account history count keeps one counter per account in
``applyInPandasWithState``; each record gets the number of records of its
account seen before it (within a batch, in time order).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from txrisk import tables

HOUR = "1 hour"


def _hour() -> Column:
    # window() works on the zone-less value itself, so the hour never shifts
    # with the session time zone and stays timestamp_ntz
    return F.window("transaction_time", HOUR).start


def _scored(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("verdict").isin("alert", "safe")).withColumn("window_start", _hour())


def _count_if(condition: Column) -> Column:
    return F.count(F.when(condition, 1))


def start_hourly_counts(scored: DataFrame, out_dir: str, checkpoint_dir: str,
                        available_now: bool = True) -> StreamingQuery:
    """Count a stream of routed rows (verdict column) per hour of transaction time."""

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = _scored(batch)
        sums = rows.groupBy("window_start").agg(
            F.count("*").alias("scored"), _count_if(F.col("verdict") == "alert").alias("alerts")
        )
        sums.write.mode("overwrite").parquet(f"{out_dir}/sums/batch={batch_id}")
        ids = rows.where("transaction_id is not null").select("window_start", "transaction_id").distinct()
        ids.write.mode("overwrite").parquet(f"{out_dir}/ids/batch={batch_id}")

    return _started(scored.writeStream.foreachBatch(write), checkpoint_dir, available_now)


def _started(writer, checkpoint_dir: str, available_now: bool, path: str | None = None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(path) if path else writer.start()


def _with_distinct(sums: DataFrame, ids: DataFrame, columns: list[str]) -> DataFrame:
    sums = sums.groupBy("window_start").agg(*[F.sum(c).alias(c) for c in columns])
    distinct = ids.groupBy("window_start").agg(F.countDistinct("transaction_id").alias("n"))
    return sums.join(distinct, "window_start", "left").select(
        "window_start", *columns[:2], F.coalesce("n", F.lit(0)).alias("distinct_transactions"), *columns[2:]
    )


def read_hourly_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """(window_start, scored, alerts, distinct_transactions) over all batches so far."""
    sums, ids = spark.read.parquet(f"{out_dir}/sums"), spark.read.parquet(f"{out_dir}/ids")
    return _with_distinct(sums, ids, ["scored", "alerts"])


@dataclass
class LatePolicy:
    """How long an hour takes records after its end, and how far apart in broker time the
    topic's partitions may be read; both in hours."""

    lateness: int = 24
    disorder: int = 1

    def on_time(self) -> Column:
        closes = F.col("window_start") + F.expr(f"interval {self.lateness + 1} hours")
        return F.col("record_ts") < closes


def instant(time: Column) -> Column:
    """A zone-less time as the instant it names in UTC, whatever the session's time zone."""
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), time))


def start_counts_with_late_policy(scored: DataFrame, out_dir: str, checkpoint_dir: str,
                                  policy: LatePolicy = LatePolicy(), available_now: bool = True) -> list[StreamingQuery]:
    """Count routed rows per hour, late ones apart; late rows also go to ``<out_dir>/late``.

    An id is forgotten when its hour has closed, which bounds the state by the ids of
    about ``lateness + disorder`` hours.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = _scored(batch).withColumn("on_time", policy.on_time())
        on_time, alert = F.col("on_time"), F.col("verdict") == "alert"
        sums = rows.groupBy("window_start").agg(
            _count_if(on_time).alias("scored"), _count_if(on_time & alert).alias("alerts"),
            _count_if(~on_time).alias("late_scored"), _count_if(~on_time & alert).alias("late_alerts"),
        )
        sums.write.mode("overwrite").parquet(f"{out_dir}/sums/batch={batch_id}")
        rows.where(~on_time).drop("on_time").write.mode("overwrite").parquet(f"{out_dir}/late/batch={batch_id}")

    tally = _started(scored.writeStream.foreachBatch(write), f"{checkpoint_dir}/sums", available_now)
    ids = _scored(scored).where(policy.on_time() & F.col("transaction_id").isNotNull()).select(
        "window_start", "transaction_id", instant(F.col("record_ts")).alias("arrived")
    )
    # an on-time repeat follows the first record by less than the hour, the lateness and the disorder
    ids = ids.withWatermark("arrived", f"{policy.lateness + policy.disorder + 1} hours")
    first = ids.dropDuplicatesWithinWatermark(["window_start", "transaction_id"])
    return [tally, _started(first.writeStream.format("parquet"), f"{checkpoint_dir}/ids", available_now, f"{out_dir}/ids")]


def read_counts_with_late_policy(spark: SparkSession, out_dir: str) -> DataFrame:
    """(window_start, scored, alerts, distinct_transactions, late_scored, late_alerts) so far."""
    sums, ids = spark.read.parquet(f"{out_dir}/sums"), spark.read.parquet(f"{out_dir}/ids")
    return _with_distinct(sums, ids, ["scored", "alerts", "late_scored", "late_alerts"])


HISTORY_SCHEMA = (
    "topic_partition int, record_offset bigint, account_id bigint, transaction_id bigint, "
    "transaction_time timestamp_ntz, past_transactions_count bigint"
)


def _count_history(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    seen = state.get[0] if state.exists else 0
    # a large group arrives in several pieces; its narrow rows are ordered as a whole
    rows = pd.concat(list(batches)).sort_values(
        ["transaction_time", "transaction_id", "topic_partition", "record_offset"], kind="stable", na_position="last"
    )
    yield rows.assign(past_transactions_count=range(seen, seen + len(rows)))[
        ["topic_partition", "record_offset", "account_id", "transaction_id", "transaction_time", "past_transactions_count"]
    ]
    state.update((seen + len(rows),))


def account_history_stream(decoded: DataFrame) -> DataFrame:
    """Per decoded record with an account: how many records of that account came before.

    State is one counter per account; a batch holds at most the records of one
    trigger, so even a hot account's group is bounded by the trigger size.
    """
    tables.ship_package(decoded.sparkSession)
    rows = decoded.where((F.col("status") == "ok") & F.col("account_id").isNotNull()).select(
        "topic_partition", "record_offset", "account_id", "transaction_id", "transaction_time"
    )
    return rows.groupBy("account_id").applyInPandasWithState(
        _count_history,
        outputStructType=HISTORY_SCHEMA,
        stateStructType="seen long",
        outputMode="append",
        timeoutConf=GroupStateTimeout.NoTimeout,
    )

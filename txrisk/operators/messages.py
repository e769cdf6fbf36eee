"""Record-level checks of the transactions topic: quarantine, redelivery, lateness."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txrisk.functions import features as feat
from txrisk.functions.json_codec import decode, payload_text
from txrisk.functions.numeric import is_finite
from txrisk.schema import MESSAGE_TRANSACTION


def decoded_records(records: DataFrame) -> DataFrame:
    """Topic records with the decoded transaction columns and a status."""
    return decode(records)


def quarantine_reason() -> Column:
    """First reason a decoded record cannot be scored, or null when it can.

    A missing id is not a reason: such rows are scored with a history of 0.
    """
    balances = ["oldbalanceOrg", "newbalanceOrig", "oldbalanceDest", "newbalanceDest"]
    missing = F.col("transaction_time").isNull() | F.col("amount").isNull()
    for b in balances:
        missing = missing | F.col(b).isNull()
    not_finite = ~(
        is_finite("amount") & is_finite(feat.origin_balance_delta()) & is_finite(feat.dest_balance_delta())
    )
    return (
        F.when(F.col("status") == "empty", F.lit("empty"))
        .when(F.col("status") == "corrupt", F.lit("corrupt"))
        .when(missing, F.lit("missing_feature"))
        .when(not_finite, F.lit("not_finite"))
    )


def with_quarantine_reason(decoded: DataFrame) -> DataFrame:
    return decoded.withColumn("reason", quarantine_reason())


def quarantined(decoded: DataFrame) -> DataFrame:
    """(topic_partition, record_offset, raw, reason) of records that cannot be scored."""
    return with_quarantine_reason(decoded).where(F.col("reason").isNotNull()).select(
        "topic_partition", "record_offset", payload_text("record_value").alias("raw"), "reason"
    )


def redelivered(decoded: DataFrame) -> DataFrame:
    """Payloads delivered more than once: first copy, number of copies, decoded id.

    Copies are found by grouping on the payload bytes; the first copy is the
    minimum of (broker time, partition, offset), kept as a partial aggregate
    so a payload repeated many times costs one row per task before the shuffle.
    """
    first = F.struct("record_ts", "topic_partition", "record_offset", "transaction_id")
    grouped = (
        decoded.where(F.col("record_value").isNotNull())
        .groupBy("record_value")
        .agg(F.count(F.lit(1)).alias("copies"), F.min(first).alias("first"))
        .where(F.col("copies") > 1)
    )
    return grouped.select(
        F.col("first.topic_partition").alias("first_partition"),
        F.col("first.record_offset").alias("first_offset"),
        F.col("copies").cast("long"),
        F.col("first.transaction_id").alias("transaction_id"),
    )


LATENESS_BUCKETS = ["negative", "under_1m", "1m_to_1h", "1h_to_1d", "over_1d"]


def lateness(decoded: DataFrame) -> DataFrame:
    """Records per delay bucket (broker time minus transaction time) with the largest delay."""
    delay = F.timestamp_diff("MICROSECOND", F.col("transaction_time"), F.col("record_ts")) / F.lit(1e6)
    bucket = (
        F.when(delay < 0, "negative")
        .when(delay < 60, "under_1m")
        .when(delay < 3600, "1m_to_1h")
        .when(delay < 86400, "1h_to_1d")
        .otherwise("over_1d")
    )
    ok = decoded.where((F.col("status") == "ok") & F.col("transaction_time").isNotNull())
    return (
        ok.select(bucket.alias("bucket"), delay.alias("delay"))
        .groupBy("bucket")
        .agg(F.count(F.lit(1)).alias("records"), F.max("delay").alias("max_delay_seconds"))
    )


def latest_transactions(decoded: DataFrame) -> DataFrame:
    """The decoded columns of each transaction_id's latest record, taken whole.

    Latest means the highest (broker time, partition, offset).  Only records that decode
    and have an id count.
    """
    columns = MESSAGE_TRANSACTION.fieldNames()
    order = F.struct("record_ts", "topic_partition", "record_offset")
    usable = decoded.where("status = 'ok' and transaction_id is not null")
    last = usable.groupBy("transaction_id").agg(F.max_by(F.struct(*columns[1:]), order).alias("last"))
    return last.select("transaction_id", "last.*")


def without_a_transaction(decoded: DataFrame) -> DataFrame:
    """(topic_partition, record_offset, raw, reason) of records that name no transaction:
    'empty', 'corrupt' or 'null_id'."""
    reason = F.when(F.col("status") != "ok", F.col("status")).when(F.col("transaction_id").isNull(), "null_id")
    return decoded.withColumn("reason", reason).where("reason is not null").select(
        "topic_partition", "record_offset", payload_text("record_value").alias("raw"), "reason"
    )

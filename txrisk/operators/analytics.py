"""Historical fraud rates, amount percentiles and device cardinality."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.functions import features as feat
from txrisk.schema import DEVICE_CAP, LARGE_AMOUNT_LIMIT


def _labelled(df: DataFrame) -> DataFrame:
    return df.where(F.col("fraud_label").isin(0, 1))


def fraud_rate_by_type(payments: DataFrame) -> DataFrame:
    """Rows, fraud rows, fraud rate and total finite amount per exact type (null included)."""
    amount_ok = F.col("amount").isNotNull() & ~F.isnan("amount")
    return (
        _labelled(payments)
        .groupBy("transaction_type")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum(F.col("fraud_label")).cast("long").alias("fraud_rows"),
            F.sum(F.when(amount_ok, F.col("amount"))).alias("total_amount"),
        )
        .select("transaction_type", "rows", "fraud_rows",
                (F.col("fraud_rows") / F.col("rows")).alias("fraud_rate"), "total_amount")
    )


def fraud_rate_by_hour(payments: DataFrame) -> DataFrame:
    """Rows, fraud rows and fraud rate per (weekday, hour) of zone-less time."""
    return (
        _labelled(payments)
        .where(F.col("transaction_time").isNotNull())
        .groupBy(feat.day_of_week().alias("day_of_week"), feat.hour_of_day().alias("hour_of_day"))
        .agg(F.count(F.lit(1)).alias("rows"), F.sum("fraud_label").cast("long").alias("fraud_rows"))
        .select("day_of_week", "hour_of_day", "rows", "fraud_rows",
                (F.col("fraud_rows") / F.col("rows")).alias("fraud_rate"))
    )


def device_cardinality_estimate(payments: DataFrame, cap: int = DEVICE_CAP, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct non-null devices, and whether it exceeds ``cap``.

    The sketch is merged from per-partition partial sketches, so memory stays
    fixed whatever the number of devices.
    """
    est = payments.agg(F.approx_count_distinct("device_id", rsd).cast("double").alias("distinct_devices"))
    return est.select("distinct_devices", (F.col("distinct_devices") > cap).alias("over_cap"))


PERCENTILES = [0.5, 0.9, 0.99, 0.999]


def amount_quantiles(payments: DataFrame, probabilities: list[float] = PERCENTILES,
                     accuracy: int = 10000) -> DataFrame:
    """Approximate amount percentiles (rank error at most 1/accuracy of the rows),
    with the exact share of amounts above the large-amount limit."""
    finite = payments.where(F.col("amount").isNotNull() & ~F.isnan("amount"))
    wide = finite.agg(
        F.percentile_approx("amount", probabilities, accuracy).alias("q"),
        F.avg(F.when(F.col("amount") > LARGE_AMOUNT_LIMIT, 1.0).otherwise(0.0)).alias("share_above_limit"),
    )
    return wide.select(
        F.posexplode("q").alias("i", "amount"), "share_above_limit"
    ).select(
        F.element_at(F.array(*[F.lit(p) for p in probabilities]), F.col("i") + 1).alias("p"),
        "amount",
        "share_above_limit",
    )

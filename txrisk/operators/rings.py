"""Rings of accounts that fraudulent payments tie together through shared devices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.operators.components import connected_components


def fraud_rings(payments: DataFrame, shared_devices: DataFrame) -> DataFrame:
    """(account_id, ring_id, ring_accounts, ring_devices) per account of a ring.

    Two accounts are linked when fraud was paid from one device by both.  A ring is a
    group of two or more accounts connected by such links; ring_id is its smallest
    account.  ``shared_devices`` (one column, device_id) lists terminals that many people
    use; they link nobody.  Spaces around a device id don't matter.  ring_devices also
    counts devices that a single account of the ring used.

    A device links its accounts to the smallest of them instead of to each other, so the
    number of links never exceeds that of (account, device) pairs.
    """
    used = (
        payments.where("fraud_label = 1 and account_id is not null")
        .select("account_id", F.trim("device_id").alias("device_id")).where("device_id <> ''").distinct()
        .join(shared_devices.select(F.trim("device_id").alias("device_id")), "device_id", "left_anti")
        .checkpoint()
    )
    devices = used.groupBy("device_id").agg(F.min("account_id").alias("first_account"))
    links = used.join(devices, "device_id").select("account_id", "first_account")
    rings = connected_components(links, "account_id", "first_account").checkpoint()
    accounts = rings.groupBy("component").agg(F.count("*").alias("ring_accounts"))
    per_ring = (
        devices.groupBy(F.col("first_account").alias("node")).agg(F.count("*").alias("n"))
        .join(rings, "node").groupBy("component").agg(F.sum("n").alias("ring_devices"))
    )
    return rings.join(accounts, "component").join(per_ring, "component").select(
        F.col("node").alias("account_id"), F.col("component").alias("ring_id"), "ring_accounts", "ring_devices"
    )

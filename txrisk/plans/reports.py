"""Report queries over labelled history: fraud rates, amounts, devices,
duplicates, true history counts, table profiles and previews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txrisk import tables
from txrisk.operators import analytics, history, profile, quality
from txrisk.sources import parquet


def _payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_table(spark, data_dir, "payments")


def fraud_rate_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud rate and volume per exact transaction type."""
    return analytics.fraud_rate_by_type(_payments(spark, data_dir))


def fraud_rate_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud rate per weekday and hour."""
    return analytics.fraud_rate_by_hour(_payments(spark, data_dir))


def device_cardinality_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct devices, to size the device dictionary and the forest's bins."""
    return analytics.device_cardinality_estimate(_payments(spark, data_dir))


def amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate amount percentiles and the share above the large-amount limit."""
    return analytics.amount_quantiles(_payments(spark, data_dir))


def duplicate_transaction_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids used by more than one row, telling exact repeats from conflicting versions."""
    return quality.duplicate_transaction_ids(_payments(spark, data_dir))


def account_history_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """A true count of each account's earlier transactions."""
    return history.account_history_count(_payments(spark, data_dir))


def parquet_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored payments table, exactly as stored."""
    return parquet.read_parquet(spark, tables.table_path(data_dir, "payments"))


def parquet_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write new payments, then payments over them into the same folder; read back."""
    path = f"{tables.run_dir(spark, 'overwrite')}/table"
    parquet.write_parquet(tables.read_table(spark, data_dir, "new_payments"), path)
    parquet.write_parquet(_payments(spark, data_dir), path)
    return parquet.read_parquet(spark, path)


PROFILED_TABLES = ["payments", "new_payments", "payment_messages", "csv_lines"]


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, column names and types of each input table."""
    frames = [profile.table_profile(t, tables.read_table(spark, data_dir, t)) for t in PROFILED_TABLES]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def preview(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` payments in a repeatable order."""
    return profile.preview(_payments(spark, data_dir), n)


# ---------------------------------------------------------------- expected results in SQL

FRAUD_RATE_BY_TYPE_SQL = """
SELECT transaction_type, count(*) AS rows, sum(fraud_label) AS fraud_rows,
       sum(fraud_label) / count(*) AS fraud_rate,
       sum(amount) FILTER (amount IS NOT NULL AND NOT isnan(amount)) AS total_amount
FROM payments WHERE fraud_label IN (0, 1) GROUP BY transaction_type"""

FRAUD_RATE_BY_HOUR_SQL = """
SELECT CAST(dayofweek(transaction_time) + 1 AS INTEGER) AS day_of_week,
       CAST(hour(transaction_time) AS INTEGER) AS hour_of_day,
       count(*) AS rows, sum(fraud_label) AS fraud_rows, sum(fraud_label) / count(*) AS fraud_rate
FROM payments WHERE fraud_label IN (0, 1) AND transaction_time IS NOT NULL
GROUP BY ALL"""

DUPLICATE_TRANSACTION_IDS_SQL = """
WITH v AS (SELECT *, count(*) AS n FROM payments WHERE transaction_id IS NOT NULL GROUP BY ALL)
SELECT transaction_id, CAST(sum(n) AS BIGINT) AS rows, count(*) AS versions, count(*) > 1 AS conflicting
FROM v GROUP BY transaction_id HAVING sum(n) > 1"""

ACCOUNT_HISTORY_COUNT_SQL = """
WITH d AS (SELECT DISTINCT * FROM payments
           WHERE account_id IS NOT NULL AND transaction_time IS NOT NULL AND transaction_id IS NOT NULL)
SELECT transaction_id, account_id, transaction_time,
       rank() OVER (PARTITION BY account_id ORDER BY transaction_time, transaction_id) - 1
         AS past_transactions_count
FROM d"""

PARQUET_SCAN_SQL = "SELECT * FROM payments"

PARQUET_OVERWRITE_SQL = "SELECT * FROM payments"

TABLE_PROFILE_SQL = """
WITH counts AS (
  SELECT 'payments' AS table_name, count(*) AS row_count FROM payments
  UNION ALL SELECT 'new_payments', count(*) FROM new_payments
  UNION ALL SELECT 'payment_messages', count(*) FROM payment_messages
  UNION ALL SELECT 'csv_lines', count(*) FROM csv_lines)
SELECT c.table_name, CAST(c.ordinal_position AS INTEGER) AS column_position, c.column_name,
       CASE c.data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int'
                        WHEN 'DOUBLE' THEN 'double' WHEN 'VARCHAR' THEN 'string'
                        WHEN 'TIMESTAMP' THEN 'timestamp_ntz' WHEN 'BLOB' THEN 'binary'
                        ELSE lower(c.data_type) END AS data_type,
       n.row_count
FROM information_schema.columns c JOIN counts n ON n.table_name = c.table_name"""

PREVIEW_SQL = """
SELECT * FROM payments
ORDER BY transaction_id ASC NULLS LAST, transaction_time ASC NULLS LAST,
         amount ASC NULLS LAST, device_id ASC NULLS LAST
LIMIT 5"""

"""Feature queries: row features, dictionaries, encoding, assembly, split and folds."""

from __future__ import annotations

import logging

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk import tables
from txrisk.functions import features as feat
from txrisk.operators import dictionaries as dicts
from txrisk.operators.assembly import slot_columns, split_usable
from txrisk.operators.split import fold_of, split_bucket, split_name, with_split
from txrisk.plans.io import write_parquet
from txrisk.schema import DEVICE_CAP, TRAIN_BUCKETS

log = logging.getLogger("txrisk")


def _payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_table(spark, data_dir, "payments")


# ---------------------------------------------------------------- row features

def _one_feature(spark, data_dir, name, expr):
    return _payments(spark, data_dir).select("transaction_id", expr.alias(name))


def hour_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour 0-23 of each payment's zone-less time."""
    return _one_feature(spark, data_dir, "hour_of_day", feat.hour_of_day())


def day_of_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekday of each payment, 1 = Sunday to 7 = Saturday."""
    return _one_feature(spark, data_dir, "day_of_week", feat.day_of_week())


def origin_balance_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sender's debit of each payment: old minus new balance."""
    return _one_feature(spark, data_dir, "balance_diff_orig", feat.origin_balance_delta())


def dest_balance_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receiver's credit of each payment: new minus old balance."""
    return _one_feature(spark, data_dir, "balance_diff_dest", feat.dest_balance_delta())


def location_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """1 where origin and destination differ exactly (null on a side gives 0)."""
    return _one_feature(spark, data_dir, "geo_location_mismatch", feat.location_mismatch())


def large_amount_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """1 where the amount is strictly above 10,000 (NaN included)."""
    return _one_feature(spark, data_dir, "is_large_transaction", feat.large_amount_flag())


def history_count_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """History count of payments (supplied) and new payments (placeholder)."""
    frames = []
    for source in ("payments", "new_payments"):
        df = tables.read_table(spark, data_dir, source)
        frames.append(
            df.select(
                F.lit(source).alias("source"),
                "transaction_id",
                feat.history_count_default(df).alias("past_transactions_count"),
            )
        )
    return frames[0].unionByName(frames[1])


def row_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """All per-row features of each payment."""
    return feat.with_row_features(_payments(spark, data_dir)).select(
        "transaction_id",
        "hour_of_day",
        "day_of_week",
        "geo_location_mismatch",
        "balance_diff_orig",
        "balance_diff_dest",
        "is_large_transaction",
        "past_transactions_count",
    )


# ---------------------------------------------------------------- dictionaries

def type_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction-type dictionary fitted on all payments."""
    return dicts.fit_dictionary(_payments(spark, data_dir), "transaction_type")


def device_dictionary(spark: SparkSession, data_dir: str, cap: int = DEVICE_CAP) -> DataFrame:
    """Device dictionary of the ``cap`` most frequent devices of all payments."""
    return dicts.fit_dictionary(_payments(spark, data_dir), "device_id", cap=cap)


def fit_encoders(df: DataFrame, cap: int = DEVICE_CAP):
    """Type and device encoders fitted on ``df``."""
    type_labels = dicts.dictionary_labels(dicts.fit_dictionary(df, "transaction_type"))
    device_labels = dicts.dictionary_labels(dicts.fit_dictionary(df, "device_id", cap=cap))
    return dicts.encoder(type_labels, "transaction_type"), dicts.encoder(device_labels, "device_id")


def category_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode new payments' type and device with the stored dictionaries."""
    labels = dicts.saved_dictionaries(
        tables.read_table(spark, data_dir, "category_labels"), ("transaction_type", "device_id")
    )
    new = tables.read_table(spark, data_dir, "new_payments")
    encoders = (dicts.encoder(labels["transaction_type"], "transaction_type"),
                dicts.encoder(labels["device_id"], "device_id"))
    return dicts.encode(new, *encoders).select(
        "transaction_id", "transaction_type_indexed", "device_id_indexed"
    )


def save_encoders(encoders, path: str) -> None:
    """Save dictionaries as one MLlib pipeline, replacing an earlier save."""
    PipelineModel(stages=list(encoders)).write().overwrite().save(path)


def dictionary_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on payments, save (twice, the second replacing the first), reload in a
    new session and encode new payments."""
    encoders = fit_encoders(_payments(spark, data_dir))
    path = f"{tables.run_dir(spark, 'dictionaries')}/encoders"
    save_encoders(encoders, path)
    save_encoders(encoders, path)
    with tables.fresh_session(spark) as fresh:
        reloaded = PipelineModel.load(path)
        new = tables.read_table(fresh, data_dir, "new_payments")
        return reloaded.transform(new).select(
            "transaction_id", "transaction_type_indexed", "device_id_indexed"
        )


# ---------------------------------------------------------------- enrichment

ENRICHED_FEATURES = [
    "transaction_type_indexed",
    "device_id_indexed",
    "hour_of_day",
    "day_of_week",
    "geo_location_mismatch",
    "balance_diff_orig",
    "balance_diff_dest",
    "is_large_transaction",
]


def enrich(df: DataFrame, encoders) -> DataFrame:
    """Every input column, plus the encoded categories and the row features."""
    featured = feat.with_row_features(df)
    encoded = dicts.encode(featured, *encoders)
    extra = ["past_transactions_count"] if "past_transactions_count" not in df.columns else []
    return encoded.select(*df.columns, *extra, *ENRICHED_FEATURES)


def prepare_features_job(payments: DataFrame, out_dir: str, cap: int = DEVICE_CAP) -> DataFrame:
    """Fit dictionaries, enrich every row, write the table and save the dictionaries."""
    encoders = fit_encoders(payments, cap)
    enriched = enrich(payments, encoders)
    write_parquet(enriched, f"{out_dir}/enriched", "enriched transactions")
    save_encoders(encoders, f"{out_dir}/encoders")
    return payments.sparkSession.read.parquet(f"{out_dir}/enriched")


def prepare_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The enriched payments table, as written by the preparation job."""
    return prepare_features_job(_payments(spark, data_dir), tables.run_dir(spark, "prepare"))


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The id and nine derived columns of the enriched payments."""
    payments = _payments(spark, data_dir)
    return enrich(payments, fit_encoders(payments)).select(
        "transaction_id",
        "transaction_type_indexed",
        "device_id_indexed",
        "hour_of_day",
        "day_of_week",
        "geo_location_mismatch",
        "balance_diff_orig",
        "balance_diff_dest",
        "is_large_transaction",
        "past_transactions_count",
    )


# ---------------------------------------------------------------- assembly

def feature_vector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slots f0..f9 of every usable new payment, encoded with the stored dictionaries."""
    labels = dicts.saved_dictionaries(
        tables.read_table(spark, data_dir, "category_labels"), ("transaction_type", "device_id")
    )
    encoders = [dicts.encoder(values, column) for column, values in labels.items()]
    featured = feat.with_row_features(tables.read_table(spark, data_dir, "new_payments"))
    usable, _ = split_usable(featured)
    return dicts.encode(usable, *encoders).select("transaction_id", *slot_columns())


def training_rows(payments: DataFrame, encoders) -> tuple[DataFrame, DataFrame]:
    """(usable labelled rows with features, rejected rows with a reason)."""
    featured = feat.with_row_features(payments)
    usable, rejects = split_usable(featured, require_id=True, require_label=True)
    return dicts.encode(usable, *encoders), rejects


def _training_set(payments: DataFrame, encoders) -> DataFrame:
    usable, _ = training_rows(payments, encoders)
    return usable.select("transaction_id", *slot_columns(), F.col("fraud_label").cast("int"))


def training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training projection: id, f0..f9 and label of every usable labelled payment."""
    payments = _payments(spark, data_dir)
    return _training_set(payments, fit_encoders(payments))


def assemble_training_set_job(payments: DataFrame, out_dir: str, cap: int = DEVICE_CAP) -> DataFrame:
    """Write the training set (id, slots, label) and its rejects; return the set."""
    encoders = fit_encoders(payments, cap)
    usable, rejects = training_rows(payments, encoders)
    train = usable.select("transaction_id", *slot_columns(), F.col("fraud_label").cast("int"))
    write_parquet(train, f"{out_dir}/training_set", "training set")
    write_parquet(rejects.select("transaction_id", "reason"), f"{out_dir}/rejects", "training rejects")
    save_encoders(encoders, f"{out_dir}/encoders")
    return payments.sparkSession.read.parquet(f"{out_dir}/training_set")


def assemble_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training set as written by the assembly job (rejects written beside it)."""
    return assemble_training_set_job(_payments(spark, data_dir), tables.run_dir(spark, "assemble"))


def reject_unusable_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments that cannot become a training vector, with the first failing check."""
    featured = feat.with_row_features(_payments(spark, data_dir))
    _, rejects = split_usable(featured, require_id=True, require_label=True)
    return rejects.select("transaction_id", "reason")


def reject_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows set aside per reason: labelled history for training (id and label
    required) and new payments for scoring (any id)."""
    history = feat.with_row_features(_payments(spark, data_dir))
    _, history_rejects = split_usable(history, require_id=True, require_label=True)
    new = feat.with_row_features(tables.read_table(spark, data_dir, "new_payments"))
    _, new_rejects = split_usable(new)
    return (
        history_rejects.select(F.lit("payments").alias("source"), "reason")
        .unionByName(new_rejects.select(F.lit("new_payments").alias("source"), "reason"))
        .groupBy("source", "reason")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


# ---------------------------------------------------------------- split and folds

def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split bucket and split name of every payment with an id."""
    rows = _payments(spark, data_dir).where(F.col("transaction_id").isNotNull())
    return rows.select("transaction_id", split_bucket().alias("bucket")).withColumn(
        "split", split_name(F.col("bucket"))
    )


def fold_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validation fold of every training-split payment."""
    rows = _payments(spark, data_dir).where(
        F.col("transaction_id").isNotNull() & (split_bucket() < TRAIN_BUCKETS)
    )
    return rows.select("transaction_id", fold_of().alias("fold"))


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per (split, fold, label) of the usable training rows."""
    featured = feat.with_row_features(_payments(spark, data_dir))
    usable, _ = split_usable(featured, require_id=True, require_label=True)
    return (
        with_split(usable.select("transaction_id", "fraud_label"))
        .groupBy("split", "fold", "fraud_label")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


# ---------------------------------------------------------------- expected results in SQL
# DuckDB statements over views named like the tables (payments, new_payments,
# category_labels).  DuckDB's dayofweek counts from 0 = Sunday, one lower than
# Spark's, and its hour returns BIGINT, so both are adjusted and cast.

_ROW_FEATURES_SQL = """
    CAST(hour(transaction_time) AS INTEGER) AS hour_of_day,
    CAST(dayofweek(transaction_time) + 1 AS INTEGER) AS day_of_week,
    CASE WHEN origin_location <> destination_location THEN 1 ELSE 0 END AS geo_location_mismatch,
    oldbalanceOrg - newbalanceOrig AS balance_diff_orig,
    newbalanceDest - oldbalanceDest AS balance_diff_dest,
    CASE WHEN amount > 10000 THEN 1 ELSE 0 END AS is_large_transaction"""

HOUR_OF_DAY_SQL = """
SELECT transaction_id, CAST(hour(transaction_time) AS INTEGER) AS hour_of_day FROM payments"""

DAY_OF_WEEK_SQL = """
SELECT transaction_id, CAST(dayofweek(transaction_time) + 1 AS INTEGER) AS day_of_week FROM payments"""

ORIGIN_BALANCE_DELTA_SQL = """
SELECT transaction_id, oldbalanceOrg - newbalanceOrig AS balance_diff_orig FROM payments"""

DEST_BALANCE_DELTA_SQL = """
SELECT transaction_id, newbalanceDest - oldbalanceDest AS balance_diff_dest FROM payments"""

LOCATION_MISMATCH_SQL = """
SELECT transaction_id,
       CASE WHEN origin_location <> destination_location THEN 1 ELSE 0 END AS geo_location_mismatch
FROM payments"""

LARGE_AMOUNT_FLAG_SQL = """
SELECT transaction_id, CASE WHEN amount > 10000 THEN 1 ELSE 0 END AS is_large_transaction
FROM payments"""

HISTORY_COUNT_DEFAULT_SQL = """
SELECT 'payments' AS source, transaction_id, past_transactions_count FROM payments
UNION ALL
SELECT 'new_payments', transaction_id,
       CASE WHEN transaction_id IS NOT NULL THEN 1 ELSE 0 END FROM new_payments"""

ROW_FEATURES_SQL = f"""
SELECT transaction_id, {_ROW_FEATURES_SQL}, past_transactions_count FROM payments"""

_DICTIONARIES_SQL = """
type_dict AS (
  SELECT transaction_type AS label, count(*) AS frequency,
         CAST(row_number() OVER (ORDER BY count(*) DESC, transaction_type) - 1 AS INTEGER) AS label_index
  FROM payments WHERE transaction_type IS NOT NULL GROUP BY transaction_type),
device_dict AS (
  SELECT * FROM (
    SELECT device_id AS label, count(*) AS frequency,
           CAST(row_number() OVER (ORDER BY count(*) DESC, device_id) - 1 AS INTEGER) AS label_index
    FROM payments WHERE device_id IS NOT NULL GROUP BY device_id)
  WHERE label_index < 255)"""

TYPE_DICTIONARY_SQL = f"WITH {_DICTIONARIES_SQL} SELECT * FROM type_dict"

DEVICE_DICTIONARY_SQL = f"WITH {_DICTIONARIES_SQL} SELECT * FROM device_dict"

_SAVED_DICTIONARIES_SQL = """
type_dict AS (SELECT DISTINCT label, label_index FROM category_labels
              WHERE dictionary = 'transaction_type'),
device_dict AS (SELECT DISTINCT label, label_index FROM category_labels
                WHERE dictionary = 'device_id')"""

_ENCODE_SQL = """
SELECT t.*,
       CAST(coalesce(td.label_index, (SELECT count(*) FROM type_dict)) AS DOUBLE) AS transaction_type_indexed,
       CAST(coalesce(dd.label_index, (SELECT count(*) FROM device_dict)) AS DOUBLE) AS device_id_indexed
FROM {source} t
LEFT JOIN type_dict td ON t.transaction_type = td.label
LEFT JOIN device_dict dd ON t.device_id = dd.label"""

CATEGORY_ENCODE_SQL = f"""
WITH {_SAVED_DICTIONARIES_SQL},
encoded AS ({_ENCODE_SQL.format(source="new_payments")})
SELECT transaction_id, transaction_type_indexed, device_id_indexed FROM encoded"""

DICTIONARY_RELOAD_SQL = f"""
WITH {_DICTIONARIES_SQL},
encoded AS ({_ENCODE_SQL.format(source="new_payments")})
SELECT transaction_id, transaction_type_indexed, device_id_indexed FROM encoded"""

_ENRICHED_SQL = f"""
WITH {_DICTIONARIES_SQL},
encoded AS ({_ENCODE_SQL.format(source="payments")})
SELECT *, {_ROW_FEATURES_SQL} FROM encoded"""

PREPARE_FEATURES_SQL = _ENRICHED_SQL

FEATURE_TABLE_SQL = f"""
SELECT transaction_id, transaction_type_indexed, device_id_indexed, hour_of_day, day_of_week,
       geo_location_mismatch, balance_diff_orig, balance_diff_dest, is_large_transaction,
       past_transactions_count
FROM ({_ENRICHED_SQL})"""

_SLOTS_SQL = """
       transaction_type_indexed AS f0, amount AS f1, CAST(hour_of_day AS DOUBLE) AS f2,
       CAST(day_of_week AS DOUBLE) AS f3, CAST(geo_location_mismatch AS DOUBLE) AS f4,
       device_id_indexed AS f5, balance_diff_orig AS f6, balance_diff_dest AS f7,
       CAST(past_transactions_count AS DOUBLE) AS f8, CAST(is_large_transaction AS DOUBLE) AS f9"""

_USABLE_SQL = """
       transaction_time IS NOT NULL AND isfinite(amount) AND isfinite(balance_diff_orig)
       AND isfinite(balance_diff_dest) AND past_transactions_count IS NOT NULL"""

FEATURE_VECTOR_SQL = f"""
WITH {_SAVED_DICTIONARIES_SQL},
encoded AS ({_ENCODE_SQL.format(source="new_payments")}),
featured AS (SELECT *, {_ROW_FEATURES_SQL},
                    CASE WHEN transaction_id IS NOT NULL THEN 1 ELSE 0 END AS past_transactions_count
             FROM encoded)
SELECT transaction_id, {_SLOTS_SQL} FROM featured WHERE {_USABLE_SQL}"""

TRAINING_SET_SQL = f"""
SELECT transaction_id, {_SLOTS_SQL}, fraud_label
FROM ({_ENRICHED_SQL})
WHERE transaction_id IS NOT NULL AND fraud_label IN (0, 1) AND {_USABLE_SQL}"""

ASSEMBLE_TRAINING_SET_SQL = TRAINING_SET_SQL

REJECT_UNUSABLE_ROWS_SQL = f"""
SELECT transaction_id, reason FROM (
  SELECT transaction_id,
         CASE WHEN transaction_id IS NULL THEN 'null_id'
              WHEN fraud_label IS NULL OR fraud_label NOT IN (0, 1) THEN 'bad_label'
              WHEN transaction_time IS NULL THEN 'null_time'
              WHEN amount IS NULL OR NOT isfinite(amount) THEN 'bad_amount'
              WHEN balance_diff_orig IS NULL OR NOT isfinite(balance_diff_orig)
                OR balance_diff_dest IS NULL OR NOT isfinite(balance_diff_dest) THEN 'bad_balance'
              WHEN past_transactions_count IS NULL THEN 'null_history'
         END AS reason
  FROM (SELECT *, {_ROW_FEATURES_SQL} FROM payments))
WHERE reason IS NOT NULL"""

_BUCKET_SQL = (
    "CAST(CAST(('0x' || substr(md5('{prefix}' || CAST(transaction_id AS VARCHAR)), 1, 8)) "
    "AS BIGINT) % {modulus} AS INTEGER)"
)
_SPLIT_BUCKET_SQL = _BUCKET_SQL.format(prefix="42:", modulus=100)
_FOLD_SQL = _BUCKET_SQL.format(prefix="fold:42:", modulus=3)

TRAIN_TEST_SPLIT_SQL = f"""
SELECT transaction_id, {_SPLIT_BUCKET_SQL} AS bucket,
       CASE WHEN {_SPLIT_BUCKET_SQL} < 80 THEN 'train' ELSE 'test' END AS split
FROM payments WHERE transaction_id IS NOT NULL"""

FOLD_ASSIGNMENT_SQL = f"""
SELECT transaction_id, {_FOLD_SQL} AS fold
FROM payments WHERE transaction_id IS NOT NULL AND {_SPLIT_BUCKET_SQL} < 80"""

CLASS_BALANCE_SQL = f"""
SELECT split, fold, fraud_label, count(*) AS rows FROM (
  SELECT CASE WHEN {_SPLIT_BUCKET_SQL} < 80 THEN 'train' ELSE 'test' END AS split,
         CASE WHEN {_SPLIT_BUCKET_SQL} < 80 THEN {_FOLD_SQL} ELSE -1 END AS fold,
         fraud_label
  FROM ({TRAINING_SET_SQL}))
GROUP BY ALL"""

REJECT_REASON_COUNTS_SQL = f"""
WITH h AS ({REJECT_UNUSABLE_ROWS_SQL}),
n AS (
  SELECT CASE WHEN transaction_time IS NULL THEN 'null_time'
              WHEN amount IS NULL OR NOT isfinite(amount) THEN 'bad_amount'
              WHEN balance_diff_orig IS NULL OR NOT isfinite(balance_diff_orig)
                OR balance_diff_dest IS NULL OR NOT isfinite(balance_diff_dest) THEN 'bad_balance'
         END AS reason
  FROM (SELECT *, {_ROW_FEATURES_SQL} FROM new_payments))
SELECT 'payments' AS source, reason, count(*) AS rows FROM h GROUP BY reason
UNION ALL
SELECT 'new_payments', reason, count(*) FROM n WHERE reason IS NOT NULL GROUP BY reason"""

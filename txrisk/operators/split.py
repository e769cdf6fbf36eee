"""Train/test split and cross-validation folds from a seeded hash of the id.

A row is for training when md5('42:' || id) falls in buckets 0-79 of 100;
training rows get fold md5('fold:42:' || id) mod 3.  Both depend only on the
id, so repeated ids share a split and a fold, and no shuffle or row order is
involved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txrisk.functions.hashing import md5_bucket
from txrisk.schema import NUM_FOLDS, SPLIT_SEED, TRAIN_BUCKETS


def split_bucket(id_col: str = "transaction_id") -> Column:
    return md5_bucket(id_col, f"{SPLIT_SEED}:", 100)


def fold_of(id_col: str = "transaction_id") -> Column:
    return md5_bucket(id_col, f"fold:{SPLIT_SEED}:", NUM_FOLDS)


def split_name(bucket: Column) -> Column:
    return F.when(bucket < TRAIN_BUCKETS, F.lit("train")).otherwise(F.lit("test"))


def with_split(df: DataFrame) -> DataFrame:
    """Add ``split`` ('train'/'test') and ``fold`` (-1 for test rows)."""
    bucket = split_bucket()
    return df.withColumn("split", split_name(bucket)).withColumn(
        "fold", F.when(bucket < TRAIN_BUCKETS, fold_of()).otherwise(F.lit(-1))
    )

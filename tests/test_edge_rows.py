"""Edge cases on small rows built here: features, dictionaries, metrics,
verdicts, message decoding, CSV lines and the train/test split."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txrisk.functions.features import with_row_features
from txrisk.functions.json_codec import decode
from txrisk.operators import dictionaries as dicts
from txrisk.operators import messages as msg
from txrisk.operators import metrics
from txrisk.operators.assembly import split_usable
from txrisk.operators.scoring import prediction_of, verdict_of
from txrisk.operators.split import split_bucket

RAW = T.StructType([
    T.StructField("transaction_id", T.LongType()),
    T.StructField("transaction_time", T.TimestampNTZType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("origin_location", T.StringType()),
    T.StructField("destination_location", T.StringType()),
    T.StructField("oldbalanceOrg", T.DoubleType()),
    T.StructField("newbalanceOrig", T.DoubleType()),
    T.StructField("oldbalanceDest", T.DoubleType()),
    T.StructField("newbalanceDest", T.DoubleType()),
])

NAN = float("nan")
ROWS = [
    (1, dt.datetime(2024, 1, 7, 0, 0, 0), 10000.0, "NY", "NY", 15000.0, 5000.0, 0.0, 10000.0),
    (2, dt.datetime(2024, 1, 6, 23, 59, 59), 10000.01, "NY", "ny", 100.0, 150.0, 80.0, 30.0),
    (3, dt.datetime(2024, 2, 29, 12, 30, 0), -5.0, None, "LA", None, 10.0, 5.0, 5.0),
    (4, dt.datetime(2024, 1, 8, 4, 0, 0), NAN, "LA", "NY", 1.0, 1.0, 1.0, None),
    (None, None, None, None, None, 0.0, 0.0, 0.0, 0.0),
]
# hour, weekday, mismatch, debit, credit, large, history
EXPECTED = {
    1: (0, 1, 0, 10000.0, 10000.0, 0, 1),
    2: (23, 7, 1, -50.0, -50.0, 1, 1),
    3: (12, 5, 0, None, 0.0, 0, 1),
    4: (4, 2, 1, 0.0, None, 1, 1),
    None: (None, None, 0, 0.0, 0.0, 0, 0),
}


def test_row_features_on_edge_rows(spark):
    out = with_row_features(spark.createDataFrame(ROWS, RAW)).collect()
    for r in out:
        got = (r["hour_of_day"], r["day_of_week"], r["geo_location_mismatch"], r["balance_diff_orig"],
               r["balance_diff_dest"], r["is_large_transaction"], r["past_transactions_count"])
        assert got == EXPECTED[r["transaction_id"]]


def test_edge_rows_become_rejects(spark):
    featured = with_row_features(spark.createDataFrame(ROWS, RAW))
    usable, rejects = split_usable(featured)
    assert sorted(r["transaction_id"] for r in usable.collect()) == [1, 2]
    reasons = {r["transaction_id"]: r["reason"] for r in rejects.collect()}
    assert reasons == {3: "bad_balance", 4: "bad_amount", None: "null_time"}


def test_dictionary_order_and_unknowns(spark):
    df = spark.createDataFrame([(v,) for v in ["z", "z", "b", "a", "B", None, None, None]], "t string")
    fitted = {r["label"]: r["label_index"] for r in dicts.fit_dictionary(df, "t").collect()}
    assert fitted == {"z": 0, "B": 1, "a": 2, "b": 3}
    enc = dicts.encoder(dicts.dictionary_labels(dicts.fit_dictionary(df, "t")), "t")
    probe = spark.createDataFrame([("z",), ("q",), (None,), ("b",)], "t string")
    assert [r["t_indexed"] for r in enc.transform(probe).collect()] == [0.0, 4.0, 4.0, 3.0]


def test_numbers_rank_as_strings(spark):
    df = spark.createDataFrame([(2,), (10,), (1,)], "t int")
    fitted = {r["label"]: r["label_index"] for r in dicts.fit_dictionary(df, "t").collect()}
    assert fitted == {"1": 0, "10": 1, "2": 2}


def test_capped_dictionary_keeps_uncapped_indexes(spark):
    rows = [(f"d{i:02d}",) for i in range(40) for _ in range(40 - i)]
    df = spark.createDataFrame(rows, "device_id string")
    full = {r["label"]: r["label_index"] for r in dicts.fit_dictionary(df, "device_id").collect()}
    capped = {r["label"]: r["label_index"] for r in dicts.fit_dictionary(df, "device_id", cap=10).collect()}
    assert capped == {k: v for k, v in full.items() if v < 10}


def test_metrics_on_small_table(spark):
    rows = [(1, .9), (1, .8), (0, .8), (0, .6), (1, .4), (0, .3), (0, .2), (0, .1)]
    df = spark.createDataFrame(rows, "fraud_label int, fraud_probability double")
    counts = metrics.score_counts(df)
    assert metrics.auc_from_counts(counts).first()["auc"] == pytest.approx(0.833333, abs=1e-6)
    w = metrics.weighted_from_confusion(metrics.confusion_from_counts(counts, 0.5)).first()
    assert w["weighted_precision"] == pytest.approx(0.65625)
    assert w["weighted_recall"] == pytest.approx(0.625)
    assert w["weighted_f1"] == pytest.approx(0.630952, abs=1e-6)
    points = {r["threshold"]: (r["fpr"], r["tpr"]) for r in metrics.roc_points(counts).collect()}
    assert points[0.1] == (1.0, 1.0)
    assert points[0.8] == (0.2, pytest.approx(2 / 3))


def test_auc_is_null_with_one_class(spark):
    df = spark.createDataFrame([(0, .5), (0, .7)], "fraud_label int, fraud_probability double")
    row = metrics.auc_from_counts(metrics.score_counts(df)).first()
    assert row["auc"] is None and row["rows"] == 2


def test_verdict_and_prediction_thresholds(spark):
    df = spark.createDataFrame([(p,) for p in [0.0, 0.5, 0.7, 0.8, 0.8000001, 1.0, None]], "fraud_probability double")
    out = df.select(verdict_of().alias("v"), prediction_of().alias("p")).collect()
    assert [r["v"] for r in out] == ["safe", "safe", "safe", "safe", "alert", "alert", None]
    assert [r["p"] for r in out] == [0.0, 0.0, 1.0, 1.0, 1.0, 1.0, None]


def _record(value):
    return (0, 0, None if value is None else bytearray(value))


def test_message_decoding_edge_cases(spark):
    # made up for the test: hand-written payloads, several deliberately broken
    good = (b'{"transaction_id": 100040000001.0, "transaction_time": "2026-03-18 03:44:28", "amount": 5.5,'
            b' "device_id": NaN, "origin_location": "NaN", "oldbalanceOrg": 1, "newbalanceOrig": 0,'
            b' "oldbalanceDest": 0, "newbalanceDest": 5.5, "extra": 1}')
    payloads = [
        good,
        b'{bad',
        b'{"transaction_id": 1, "amount": "n/a"}',
        b'{}',
        None,
        b'{"transaction_id": 2, "transaction_time": "2026-03-18 03:44:28", "amount": NaN,'
        b' "oldbalanceOrg": 1, "newbalanceOrig": 0, "oldbalanceDest": 0, "newbalanceDest": 1}',
        b'{"transaction_id": 3, "memo": "caf\xff"}',
        b'[1, 2]',
    ]
    df = spark.createDataFrame([(0, i, None if p is None else bytearray(p)) for i, p in enumerate(payloads)],
                               "topic_partition int, record_offset bigint, record_value binary")
    out = {r["record_offset"]: r for r in msg.with_quarantine_reason(decode(df)).collect()}
    assert [out[i]["status"] for i in range(8)] == ["ok", "corrupt", "corrupt", "ok", "empty", "ok", "corrupt",
                                                    "corrupt"]
    assert out[0]["transaction_id"] == 100040000001
    assert out[0]["device_id"] is None and out[0]["origin_location"] is None
    assert out[0]["reason"] is None
    assert out[2]["transaction_id"] is None
    assert math.isnan(out[5]["amount"])
    assert [out[i]["reason"] for i in range(8)] == [None, "corrupt", "corrupt", "missing_feature", "empty",
                                                    "not_finite", "corrupt", "corrupt"]


def test_split_ignores_partitioning(spark):
    ids = spark.range(0, 5000).select(F.col("id").alias("transaction_id"))
    a = {r[0]: r[1] for r in ids.repartition(7).select("transaction_id", split_bucket().alias("b")).collect()}
    b = {r[0]: r[1] for r in ids.coalesce(1).select("transaction_id", split_bucket().alias("b")).collect()}
    assert a == b
    share = sum(1 for v in a.values() if v < 80) / len(a)
    assert 0.77 < share < 0.83


def test_roc_points_with_one_class(spark):
    df = spark.createDataFrame([(0, .5), (0, .7)], "fraud_label int, fraud_probability double")
    rows = metrics.roc_points(metrics.score_counts(df)).collect()
    assert sorted((r["threshold"], r["fpr"], r["tpr"]) for r in rows) == [(0.5, 1.0, None), (0.7, 0.5, None)]

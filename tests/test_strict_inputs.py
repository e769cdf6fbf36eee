"""Rows made up for these tests: inputs that a reader must refuse or keep exactly."""

from datetime import datetime

from pyspark.sql import functions as F

from txrisk.functions.json_codec import decode
from txrisk.operators.metrics import auc_from_counts
from txrisk.plans.scoring import rule_score


def test_rule_score_is_null_without_a_time_or_an_id(spark):
    rows = [
        (1, None, 20000.0, "A", "B", None),
        (None, datetime(2026, 1, 1, 3), 20000.0, "A", "B", None),
        (1, datetime(2026, 1, 1, 3), 20000.0, "A", "B", 1.0),
        (2, datetime(2026, 1, 1, 12), None, "A", "A", 0.0),
    ]
    df = spark.createDataFrame(
        rows, "transaction_id long, transaction_time timestamp_ntz, amount double, "
        "origin_location string, destination_location string, expected double"
    )
    assert df.where(~rule_score().eqNullSafe(F.col("expected"))).count() == 0


def test_auc_of_billions_of_rows_does_not_overflow(spark):
    n = 8_000_000_000
    counts = spark.createDataFrame([(0.1, 0, n), (0.5, n // 2, 0), (0.05, n // 2, 0)], "score double, pos long, neg long")
    assert auc_from_counts(counts).first()["auc"] == 0.5


def test_json_that_is_not_one_strict_object_is_corrupt(spark):
    bad = ['{"transaction_id": 1} xyz', '{"transaction_id": 1}{"transaction_id": 2}', "{'transaction_id': 1}",
           '{"transaction_id": 1.0000001}', '{"amount": "5d"}', "{bad", "null", ""]
    good = ["{}", '{"transaction_id": 7.0, "amount": NaN}', '{"transaction_id": 7, "amount": 5.5e2}']
    df = spark.createDataFrame([(t, "corrupt") for t in bad] + [(t, "ok") for t in good], "t string, expected string")
    rows = decode(df.withColumn("record_value", F.col("t").cast("binary"))).select("t", "expected", "status").collect()
    assert [(r["t"], r["status"]) for r in rows if r["status"] != r["expected"]] == []


def test_a_dictionary_of_many_labels_is_ranked_without_gaps(spark):
    from txrisk.operators.dictionaries import fit_dictionary

    n = 120_000
    rows = spark.range(n).selectExpr("concat('k', id) as v").union(spark.range(5).selectExpr("'k7' as v"))
    fitted = fit_dictionary(rows, "v")
    assert fitted.agg(F.min("label_index"), F.max("label_index"), F.countDistinct("label_index")).first() == (0, n - 1, n)
    assert fitted.where("label_index = 0").first()["label"] == "k7"
    order = [r["label"] for r in fitted.where("label_index between 1 and 5").orderBy("label_index").collect()]
    assert order == sorted(f"k{i}" for i in range(n) if i != 7)[:5]

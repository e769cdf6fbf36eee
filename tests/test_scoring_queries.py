"""Scoring and quality queries against their expected SQL."""

import pytest

from oracle import assert_same, duckdb_rows
from txrisk.plans import scoring as q

CASES = [
    ("batch_score", q.BATCH_SCORE_SQL),
    ("score_new_payments", q.SCORE_NEW_PAYMENTS_SQL),
    ("model_reload", q.MODEL_RELOAD_SQL),
    ("fraud_probability", q.FRAUD_PROBABILITY_SQL),
    ("prediction_table", q.PREDICTION_TABLE_SQL),
    ("feature_importance", q.FEATURE_IMPORTANCE_SQL),
    ("alert_verdict", q.ALERT_VERDICT_SQL),
    ("confusion_counts", q.CONFUSION_COUNTS_SQL),
    ("roc_auc", q.ROC_AUC_SQL),
    ("weighted_precision", q.WEIGHTED_PRECISION_SQL),
    ("weighted_recall", q.WEIGHTED_RECALL_SQL),
    ("weighted_f1", q.WEIGHTED_F1_SQL),
    ("score_labelled_history", q.SCORE_LABELLED_HISTORY_SQL),
    ("threshold_sweep", q.THRESHOLD_SWEEP_SQL),
    ("roc_curve_points", q.ROC_CURVE_POINTS_SQL),
    ("score_distribution", q.SCORE_DISTRIBUTION_SQL),
    ("top_alert_devices", q.TOP_ALERT_DEVICES_SQL),
    ("fraud_class_quality", q.FRAUD_CLASS_QUALITY_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_sql(spark, data_dir, name, sql):
    assert_same(getattr(q, name)(spark, data_dir), data_dir, sql)


def test_binned_auc_is_close_to_exact(spark, data_dir):
    binned = q.roc_auc_binned(spark, data_dir).collect()[0]
    _, exact = duckdb_rows(data_dir, q.ROC_AUC_SQL)
    auc, rows = exact[0]
    assert binned["rows"] == rows
    assert abs(binned["auc"] - auc) <= 0.01 * auc

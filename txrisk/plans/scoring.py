"""Scoring queries: the stored model applied to new and labelled transactions,
its quality on labelled history, and reports for investigators."""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txrisk import tables
from txrisk.functions import features as feat
from txrisk.operators import forest, metrics
from txrisk.operators.scoring import PipelineScorer, score_transactions, verdict_of
from txrisk.operators.split import split_bucket
from txrisk.plans.io import write_parquet
from txrisk.schema import ALERT_THRESHOLD, DECISION_THRESHOLD, SLOT_COLS, TRAIN_BUCKETS


def stored_scorer(spark: SparkSession, data_dir: str) -> PipelineScorer:
    """The stored dictionaries and forest of a data folder."""
    return PipelineScorer.from_tables(
        tables.read_table(spark, data_dir, "category_labels"),
        tables.read_table(spark, data_dir, "forest_nodes"),
    )


def _scored(spark: SparkSession, data_dir: str, table: str) -> tuple[DataFrame, DataFrame]:
    return score_transactions(stored_scorer(spark, data_dir), tables.read_table(spark, data_dir, table))


def _scored_labelled(scorer, payments: DataFrame) -> DataFrame:
    # Row filters go before scoring: they reach the Parquet scan, and only the
    # rows that count are scored.
    scored, _ = score_transactions(scorer, payments.where(F.col("fraud_label").isin(0, 1)))
    return scored


def scored_holdout(scorer, payments: DataFrame) -> DataFrame:
    """The usable labelled rows of the test split, scored."""
    return _scored_labelled(scorer, _test_split(payments))


def _test_split(df: DataFrame) -> DataFrame:
    return df.where(F.col("transaction_id").isNotNull() & (split_bucket() >= TRAIN_BUCKETS))


# ---------------------------------------------------------------- scoring

def batch_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slots, fraud probability and predicted class of every usable new payment."""
    scored, _ = _scored(spark, data_dir, "new_payments")
    return scored.select("transaction_id", *SLOT_COLS, "fraud_probability", "prediction")


def score_new_payments_job(scorer, new_payments: DataFrame, out_dir: str) -> DataFrame:
    """Write the predictions table and the unusable rows; return the predictions."""
    scored, rejects = score_transactions(scorer, new_payments)
    write_parquet(
        scored.select("transaction_id", "prediction", "fraud_probability"),
        f"{out_dir}/predictions",
        "predictions",
    )
    write_parquet(rejects.select("transaction_id", "reason"), f"{out_dir}/rejects", "scoring rejects")
    return new_payments.sparkSession.read.parquet(f"{out_dir}/predictions")


def score_new_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predictions table of new payments, as written by the scoring job."""
    return score_new_payments_job(
        stored_scorer(spark, data_dir),
        tables.read_table(spark, data_dir, "new_payments"),
        tables.run_dir(spark, "score"),
    )


def fraud_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Safe and fraud probability of every usable payment (supplied history count)."""
    scored, _ = _scored(spark, data_dir, "payments")
    return scored.select(
        "transaction_id",
        (F.lit(1.0) - F.col("fraud_probability")).alias("safe_probability"),
        "fraud_probability",
    )


def prediction_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions of every usable payment, written as a table and read back."""
    scored, _ = _scored(spark, data_dir, "payments")
    path = f"{tables.run_dir(spark, 'predictions')}/predictions"
    write_parquet(scored.select("transaction_id", "prediction", "fraud_probability"), path, "predictions")
    return spark.read.parquet(path)


def model_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the stored model (twice, the second replacing the first), reload it in a
    new session and score the new payments."""
    path = f"{tables.run_dir(spark, 'model')}/model"
    scorer = stored_scorer(spark, data_dir)
    scorer.save(path)
    scorer.save(path)
    with tables.fresh_session(spark) as fresh:
        reloaded = PipelineScorer.load(fresh, path)
        scored, _ = score_transactions(reloaded, tables.read_table(fresh, data_dir, "new_payments"))
        return scored.select("transaction_id", "prediction", "fraud_probability")


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impurity importance of each slot in the stored forest."""
    return forest.feature_importance(tables.read_table(spark, data_dir, "forest_nodes"))


# ---------------------------------------------------------------- stand-in score

def rule_score() -> Column:
    """A fixed rule score in [0, 1] that needs no model: large amount 0.4,
    location mismatch 0.3, night hour 0.2, odd id 0.1.  Null without an id or a time."""
    points = (
        F.when(F.col("amount") > F.lit(10000.0), 4).otherwise(0)
        + F.when(feat.location_mismatch() == 1, 3).otherwise(0)
        + F.when(feat.hour_of_day() < 4, 2).when(feat.hour_of_day().isNotNull(), 0)
        + F.col("transaction_id") % 2
    )
    return points.cast("double") / 10.0


def alert_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert or safe for every payment by the rule score (null score stays undecided)."""
    df = tables.read_table(spark, data_dir, "payments").select("transaction_id", rule_score().alias("score"))
    return df.withColumn("verdict", verdict_of("score"))


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per (label, predicted class) of the rule score; all four pairs present."""
    df = tables.read_table(spark, data_dir, "payments").where(
        F.col("transaction_id").isNotNull()
        & F.col("transaction_time").isNotNull()
        & F.col("fraud_label").isin(0, 1)
    )
    conf = metrics.confusion_from_counts(
        metrics.score_counts(df.select(rule_score().alias("s"), "fraud_label"), "s"),
        DECISION_THRESHOLD,
    )
    cells = [(0, 0, "count_tn"), (0, 1, "count_fp"), (1, 0, "count_fn"), (1, 1, "count_tp")]
    return conf.select(
        F.explode(
            F.array(*[F.struct(F.lit(l).alias("fraud_label"), F.lit(p).alias("prediction"),
                               F.col(c).alias("rows")) for l, p, c in cells])
        ).alias("c")
    ).select("c.fraud_label", "c.prediction", "c.rows")


# ---------------------------------------------------------------- quality on labelled rows

def _holdout_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.score_counts(scored_holdout(stored_scorer(spark, data_dir), tables.read_table(spark, data_dir, "payments")))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact AUC of the stored model on the held-out split."""
    return metrics.auc_from_counts(_holdout_counts(spark, data_dir))


def roc_auc_binned(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUC from MLlib's evaluator with its default curve of about 1000 bins."""
    counts = _holdout_counts(spark, data_dir).checkpoint()
    # the evaluator weighs each row; per-score counts become weighted rows
    weighted = counts.select(
        F.col("score"),
        F.explode(F.array(
            F.struct(F.lit(1.0).alias("label"), F.col("pos").cast("double").alias("w")),
            F.struct(F.lit(0.0).alias("label"), F.col("neg").cast("double").alias("w")),
        )).alias("x"),
    ).select("score", "x.label", "x.w").where(F.col("w") > 0)
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="score", labelCol="label", weightCol="w", metricName="areaUnderROC", numBins=1000
    )
    auc = evaluator.evaluate(weighted)
    return counts.agg(
        F.lit(auc).alias("auc"), F.coalesce(F.sum(F.col("pos") + F.col("neg")), F.lit(0)).cast("long").alias("rows")
    )


def _holdout_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    conf = metrics.confusion_from_counts(_holdout_counts(spark, data_dir), DECISION_THRESHOLD)
    return metrics.weighted_from_confusion(conf)


def weighted_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-weighted precision of the stored model on the held-out split."""
    return _holdout_weighted(spark, data_dir).select("weighted_precision")


def weighted_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-weighted recall (accuracy) of the stored model on the held-out split."""
    return _holdout_weighted(spark, data_dir).select("weighted_recall")


def weighted_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-weighted F1 of the stored model on the held-out split."""
    return _holdout_weighted(spark, data_dir).select("weighted_f1")


def fraud_class_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall and F1 of the fraud class alone on the held-out split,
    with the counts behind them: the figures that label-weighted metrics hide
    when fraud is rare."""
    conf = metrics.confusion_from_counts(_holdout_counts(spark, data_dir), DECISION_THRESHOLD)
    tp, fp, fn = (F.col(c).cast("double") for c in ("count_tp", "count_fp", "count_fn"))
    precision = F.when(tp + fp > 0, tp / (tp + fp))
    recall = F.when(tp + fn > 0, tp / (tp + fn))
    return conf.select(
        precision.alias("fraud_precision"),
        recall.alias("fraud_recall"),
        F.when(precision + recall > 0, 2 * precision * recall / (precision + recall)).alias("fraud_f1"),
        F.col("count_tp").alias("caught"),
        F.col("count_fn").alias("missed"),
        F.col("count_fp").alias("false_alarms"),
    )


QUALITY_METRICS = [
    "auc", "weighted_precision", "weighted_recall", "weighted_f1",
    "count_tn", "count_fp", "count_fn", "count_tp",
]


def quality_report(counts: DataFrame) -> DataFrame:
    """(metric, value) rows: AUC, weighted metrics, confusion counts and alerts."""
    counts = counts.checkpoint()
    auc = metrics.auc_from_counts(counts).select("auc")
    weighted = metrics.weighted_from_confusion(metrics.confusion_from_counts(counts, DECISION_THRESHOLD))
    alerts = counts.agg(
        F.coalesce(F.sum(F.when(F.col("score") > F.lit(ALERT_THRESHOLD), F.col("pos") + F.col("neg"))),
                   F.lit(0)).alias("alerts")
    )
    report = metrics.metric_rows(auc, ["auc"]).unionByName(
        metrics.metric_rows(weighted, QUALITY_METRICS[1:])
    ).unionByName(metrics.metric_rows(alerts, ["alerts"]))
    return report


def score_labelled_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of the stored model over all usable labelled payments."""
    return quality_report(metrics.score_counts(_scored_labelled(stored_scorer(spark, data_dir), tables.read_table(spark, data_dir, "payments"))))


SWEEP_THRESHOLDS = [round(0.05 * i, 2) for i in range(1, 20)]


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts, precision and recall at thresholds 0.05, 0.10, ..., 0.95."""
    return metrics.threshold_sweep(metrics.score_counts(_scored_labelled(stored_scorer(spark, data_dir), tables.read_table(spark, data_dir, "payments"))), SWEEP_THRESHOLDS)


def roc_curve_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exact ROC curve of the stored model over labelled payments."""
    return metrics.roc_points(metrics.score_counts(_scored_labelled(stored_scorer(spark, data_dir), tables.read_table(spark, data_dir, "payments"))))


# ---------------------------------------------------------------- reports on new payments

def score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored new payments and alerts in ten equal-width probability bins."""
    scored, _ = _scored(spark, data_dir, "new_payments")
    p = F.col("fraud_probability")
    binned = scored.select(F.least(F.floor(p * 10), F.lit(9)).cast("int").alias("bin"), p)
    wide = binned.agg(
        *[F.sum(F.when(F.col("bin") == b, 1).otherwise(0)).alias(f"r{b}") for b in range(10)],
        *[F.sum(F.when((F.col("bin") == b) & (p > ALERT_THRESHOLD), 1).otherwise(0)).alias(f"a{b}")
          for b in range(10)],
    )
    return wide.select(
        F.explode(F.array(*[
            F.struct(F.lit(b).alias("bin"), F.lit(b / 10).alias("lower"),
                     F.coalesce(F.col(f"r{b}"), F.lit(0)).cast("long").alias("rows"),
                     F.coalesce(F.col(f"a{b}"), F.lit(0)).cast("long").alias("alerts"))
            for b in range(10)
        ])).alias("b")
    ).select("b.bin", "b.lower", "b.rows", "b.alerts")


def top_alert_devices(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """The ``top`` devices with the most alerts among new payments."""
    scored, _ = _scored(spark, data_dir, "new_payments")
    per_device = (
        scored.where(F.col("device_id").isNotNull())
        .groupBy("device_id")
        .agg(
            F.sum(F.when(F.col("fraud_probability") > ALERT_THRESHOLD, 1).otherwise(0)).cast("long").alias("alerts"),
            F.count(F.lit(1)).alias("scored"),
            F.max("fraud_probability").alias("max_probability"),
        )
        .where(F.col("alerts") > 0)
    )
    order = [F.desc("alerts"), F.desc("scored"), F.asc("device_id")]
    best = per_device.orderBy(*order).limit(top)
    return best.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("device_rank"),
        "device_id", "alerts", "scored", "max_probability",
    )


# ---------------------------------------------------------------- expected results in SQL
# DuckDB statements over views named like the tables.  The forest is walked
# with a recursive query: every (row, tree) starts at node 0 and steps to a
# child until it reaches a leaf.  Lists are 1-based in DuckDB.

def _scored_sql(source: str, history: str) -> str:
    """Usable rows of ``source`` with slots and fraud_probability from the stored forest."""
    return f"""
WITH RECURSIVE
type_dict AS (SELECT DISTINCT label, label_index FROM category_labels
              WHERE dictionary = 'transaction_type'),
device_dict AS (SELECT DISTINCT label, label_index FROM category_labels
                WHERE dictionary = 'device_id'),
featured AS (
  SELECT t.*,
         CAST(coalesce(td.label_index, (SELECT count(*) FROM type_dict)) AS DOUBLE) AS f0,
         amount AS f1,
         CAST(hour(transaction_time) AS DOUBLE) AS f2,
         CAST(dayofweek(transaction_time) + 1 AS DOUBLE) AS f3,
         CASE WHEN origin_location <> destination_location THEN 1.0 ELSE 0.0 END AS f4,
         CAST(coalesce(dd.label_index, (SELECT count(*) FROM device_dict)) AS DOUBLE) AS f5,
         oldbalanceOrg - newbalanceOrig AS f6,
         newbalanceDest - oldbalanceDest AS f7,
         CAST({history} AS DOUBLE) AS f8,
         CASE WHEN amount > 10000 THEN 1.0 ELSE 0.0 END AS f9
  FROM {source} t
  LEFT JOIN type_dict td ON t.transaction_type = td.label
  LEFT JOIN device_dict dd ON t.device_id = dd.label),
usable AS (
  SELECT row_number() OVER () AS rid, * FROM featured
  WHERE transaction_time IS NOT NULL AND isfinite(f1) AND isfinite(f6) AND isfinite(f7)
        AND f8 IS NOT NULL),
nodes AS (SELECT DISTINCT tree_id, node_id, left_child, right_child, feature_index,
                 split_values, num_categories, impurity_stats FROM forest_nodes),
walk(rid, tree_id, node_id) AS (
  SELECT u.rid, t.tree_id, 0 FROM usable u, (SELECT DISTINCT tree_id FROM nodes) t
  UNION ALL
  SELECT w.rid, w.tree_id,
         CASE WHEN (CASE WHEN n.num_categories = -1 THEN x.v <= n.split_values[1]
                         ELSE list_contains(n.split_values, x.v) END)
              THEN n.left_child ELSE n.right_child END
  FROM walk w
  JOIN nodes n ON n.tree_id = w.tree_id AND n.node_id = w.node_id
  JOIN (SELECT rid, unnest([f0, f1, f2, f3, f4, f5, f6, f7, f8, f9]) AS v,
               unnest(range(10)) AS slot FROM usable) x
    ON x.rid = w.rid AND x.slot = n.feature_index
  WHERE n.left_child <> -1),
shares AS (
  -- rounded so that equal scores stay equal whatever order DuckDB sums in
  SELECT w.rid, round(avg(n.impurity_stats[2] / (n.impurity_stats[1] + n.impurity_stats[2])), 12) AS p
  FROM walk w JOIN nodes n ON n.tree_id = w.tree_id AND n.node_id = w.node_id
  WHERE n.left_child = -1 GROUP BY w.rid)
SELECT u.*, s.p AS fraud_probability,
       CASE WHEN s.p > 0.5 THEN 1.0 ELSE 0.0 END AS prediction
FROM usable u JOIN shares s ON s.rid = u.rid"""


_NEW_SCORED_SQL = _scored_sql("new_payments", "CASE WHEN transaction_id IS NOT NULL THEN 1 ELSE 0 END")
_PAYMENTS_SCORED_SQL = _scored_sql("payments", "past_transactions_count")

BATCH_SCORE_SQL = f"""
SELECT transaction_id, f0, f1, f2, f3, f4, f5, f6, f7, f8, f9, fraud_probability, prediction
FROM ({_NEW_SCORED_SQL})"""

SCORE_NEW_PAYMENTS_SQL = f"""
SELECT transaction_id, prediction, fraud_probability FROM ({_NEW_SCORED_SQL})"""

MODEL_RELOAD_SQL = SCORE_NEW_PAYMENTS_SQL

FRAUD_PROBABILITY_SQL = f"""
SELECT transaction_id, 1.0 - fraud_probability AS safe_probability, fraud_probability
FROM ({_PAYMENTS_SCORED_SQL})"""

PREDICTION_TABLE_SQL = f"""
SELECT transaction_id, prediction, fraud_probability FROM ({_PAYMENTS_SCORED_SQL})"""

FEATURE_IMPORTANCE_SQL = """
WITH nodes AS (SELECT DISTINCT tree_id, node_id, feature_index, gain * raw_count AS w
               FROM forest_nodes WHERE left_child <> -1),
per_slot AS (SELECT tree_id, feature_index, sum(w) AS w FROM nodes GROUP BY ALL),
per_tree AS (SELECT tree_id, sum(w) AS tw FROM per_slot GROUP BY ALL),
shares AS (SELECT feature_index, sum(w / tw) AS s FROM per_slot JOIN per_tree USING (tree_id)
           WHERE tw > 0 GROUP BY ALL),
slots AS (SELECT * FROM (VALUES (0, 'transaction_type_indexed'), (1, 'amount'), (2, 'hour_of_day'),
          (3, 'day_of_week'), (4, 'geo_location_mismatch'), (5, 'device_id_indexed'),
          (6, 'balance_diff_orig'), (7, 'balance_diff_dest'), (8, 'past_transactions_count'),
          (9, 'is_large_transaction')) v(slot, feature))
SELECT CAST(slot AS INTEGER) AS slot, feature,
       coalesce(s, 0.0) / (SELECT sum(s) FROM shares) AS importance
FROM slots LEFT JOIN shares ON shares.feature_index = slots.slot"""

_RULE_SCORE_SQL = """
CAST((CASE WHEN amount > 10000 THEN 4 ELSE 0 END)
   + (CASE WHEN origin_location <> destination_location THEN 3 ELSE 0 END)
   + (CASE WHEN hour(transaction_time) < 4 THEN 2 WHEN transaction_time IS NOT NULL THEN 0 END)
   + transaction_id % 2 AS DOUBLE) / 10"""

ALERT_VERDICT_SQL = f"""
SELECT transaction_id, score,
       CASE WHEN score > 0.8 THEN 'alert' WHEN score <= 0.8 THEN 'safe' END AS verdict
FROM (SELECT transaction_id, {_RULE_SCORE_SQL} AS score FROM payments)"""

CONFUSION_COUNTS_SQL = f"""
WITH scored AS (
  SELECT fraud_label, CASE WHEN {_RULE_SCORE_SQL} > 0.5 THEN 1 ELSE 0 END AS prediction
  FROM payments
  WHERE transaction_id IS NOT NULL AND transaction_time IS NOT NULL AND fraud_label IN (0, 1)),
cells AS (SELECT * FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) v(fraud_label, prediction))
SELECT CAST(c.fraud_label AS INTEGER) AS fraud_label, CAST(c.prediction AS INTEGER) AS prediction,
       count(s.fraud_label) AS rows
FROM cells c LEFT JOIN scored s USING (fraud_label, prediction)
GROUP BY ALL"""

_HOLDOUT_SQL = f"""
SELECT * FROM ({_PAYMENTS_SCORED_SQL})
WHERE fraud_label IN (0, 1) AND transaction_id IS NOT NULL
  AND CAST(('0x' || substr(md5('42:' || CAST(transaction_id AS VARCHAR)), 1, 8)) AS BIGINT) % 100 >= 80"""

_LABELLED_SQL = f"SELECT * FROM ({_PAYMENTS_SCORED_SQL}) WHERE fraud_label IN (0, 1)"


def _auc_sql(rows_sql: str) -> str:
    return f"""
WITH r AS ({rows_sql}),
c AS (SELECT fraud_probability AS s, sum(fraud_label) AS pos, sum(1 - fraud_label) AS neg
      FROM r GROUP BY 1),
cum AS (SELECT *, coalesce(sum(neg) OVER (ORDER BY s ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
                  AS neg_below FROM c)
SELECT CASE WHEN sum(pos) > 0 AND sum(neg) > 0
            THEN CAST(sum(pos * (neg_below + neg / 2.0)) AS DOUBLE) / (sum(pos) * sum(neg)) END AS auc,
       CAST(coalesce(sum(pos + neg), 0) AS BIGINT) AS rows
FROM cum"""


def _weighted_sql(rows_sql: str) -> str:
    return f"""
WITH r AS ({rows_sql}),
k AS (SELECT count(*) FILTER (fraud_label = 0 AND prediction = 0) AS tn,
             count(*) FILTER (fraud_label = 0 AND prediction = 1) AS fp,
             count(*) FILTER (fraud_label = 1 AND prediction = 0) AS fn,
             count(*) FILTER (fraud_label = 1 AND prediction = 1) AS tp FROM r),
m AS (SELECT *, tn + fp + fn + tp AS n,
             CASE WHEN tn + fn > 0 THEN tn / (tn + fn) ELSE 0 END AS p0,
             CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS p1,
             CASE WHEN tn + fp > 0 THEN tn / (tn + fp) ELSE 0 END AS r0,
             CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS r1 FROM k)
SELECT tn, fp, fn, tp,
       ((tn + fp) * p0 + (fn + tp) * p1) / n AS weighted_precision,
       ((tn + fp) * r0 + (fn + tp) * r1) / n AS weighted_recall,
       ((tn + fp) * CASE WHEN p0 + r0 > 0 THEN 2 * p0 * r0 / (p0 + r0) ELSE 0 END
        + (fn + tp) * CASE WHEN p1 + r1 > 0 THEN 2 * p1 * r1 / (p1 + r1) ELSE 0 END) / n AS weighted_f1
FROM m"""


ROC_AUC_SQL = _auc_sql(_HOLDOUT_SQL)
WEIGHTED_PRECISION_SQL = f"SELECT weighted_precision FROM ({_weighted_sql(_HOLDOUT_SQL)})"
WEIGHTED_RECALL_SQL = f"SELECT weighted_recall FROM ({_weighted_sql(_HOLDOUT_SQL)})"
WEIGHTED_F1_SQL = f"SELECT weighted_f1 FROM ({_weighted_sql(_HOLDOUT_SQL)})"

SCORE_LABELLED_HISTORY_SQL = f"""
WITH a AS ({_auc_sql(_LABELLED_SQL)}),
w AS ({_weighted_sql(_LABELLED_SQL)}),
al AS (SELECT count(*) AS alerts FROM ({_LABELLED_SQL}) WHERE fraud_probability > 0.8)
SELECT * FROM (
  SELECT 'auc' AS metric, auc AS value FROM a
  UNION ALL SELECT 'weighted_precision', weighted_precision FROM w
  UNION ALL SELECT 'weighted_recall', weighted_recall FROM w
  UNION ALL SELECT 'weighted_f1', weighted_f1 FROM w
  UNION ALL SELECT 'count_tn', tn FROM w
  UNION ALL SELECT 'count_fp', fp FROM w
  UNION ALL SELECT 'count_fn', fn FROM w
  UNION ALL SELECT 'count_tp', tp FROM w
  UNION ALL SELECT 'alerts', alerts FROM al)"""

THRESHOLD_SWEEP_SQL = f"""
WITH r AS ({_LABELLED_SQL}),
t AS (SELECT CAST(round(0.05 * i, 2) AS DOUBLE) AS threshold FROM range(1, 20) v(i))
SELECT t.threshold,
       count(r.fraud_label) AS alerts,
       count(r.fraud_label) FILTER (r.fraud_label = 1) AS true_alerts,
       CASE WHEN count(r.fraud_label) > 0
            THEN count(r.fraud_label) FILTER (r.fraud_label = 1) / count(r.fraud_label) END AS precision,
       (count(r.fraud_label) FILTER (r.fraud_label = 1))
         / nullif((SELECT count(*) FROM r WHERE fraud_label = 1), 0) AS recall
FROM t LEFT JOIN r ON r.fraud_probability > t.threshold
GROUP BY t.threshold"""

ROC_CURVE_POINTS_SQL = f"""
WITH r AS ({_LABELLED_SQL}),
c AS (SELECT fraud_probability AS s, sum(fraud_label) AS pos, sum(1 - fraud_label) AS neg
      FROM r GROUP BY 1)
SELECT s AS threshold,
       sum(neg) OVER (ORDER BY s DESC) / (SELECT sum(neg) FROM c) AS fpr,
       sum(pos) OVER (ORDER BY s DESC) / (SELECT sum(pos) FROM c) AS tpr
FROM c"""

SCORE_DISTRIBUTION_SQL = f"""
WITH r AS ({_NEW_SCORED_SQL}),
b AS (SELECT CAST(least(floor(fraud_probability * 10), 9) AS INTEGER) AS bin, fraud_probability AS p FROM r)
SELECT CAST(i AS INTEGER) AS bin, i / 10 AS lower,
       count(b.bin) AS rows, count(b.bin) FILTER (b.p > 0.8) AS alerts
FROM range(0, 10) v(i) LEFT JOIN b ON b.bin = v.i
GROUP BY i"""

TOP_ALERT_DEVICES_SQL = f"""
WITH r AS ({_NEW_SCORED_SQL}),
d AS (SELECT device_id, count(*) FILTER (fraud_probability > 0.8) AS alerts, count(*) AS scored,
             max(fraud_probability) AS max_probability
      FROM r WHERE device_id IS NOT NULL GROUP BY device_id HAVING alerts > 0)
SELECT CAST(row_number() OVER (ORDER BY alerts DESC, scored DESC, device_id) AS INTEGER) AS device_rank,
       device_id, alerts, scored, max_probability
FROM d ORDER BY device_rank LIMIT 20"""

FRAUD_CLASS_QUALITY_SQL = f"""
WITH r AS ({_HOLDOUT_SQL}),
k AS (SELECT count(*) FILTER (fraud_label = 1 AND prediction = 1) AS tp,
             count(*) FILTER (fraud_label = 0 AND prediction = 1) AS fp,
             count(*) FILTER (fraud_label = 1 AND prediction = 0) AS fn FROM r),
m AS (SELECT *, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS p,
                CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS rc FROM k)
SELECT p AS fraud_precision, rc AS fraud_recall,
       CASE WHEN p + rc > 0 THEN 2 * p * rc / (p + rc) END AS fraud_f1,
       tp AS caught, fn AS missed, fp AS false_alarms
FROM m"""

"""Classifier quality from per-score label counts.

All metrics here start from ``score_counts``: one row per distinct score
with its label-1 (``pos``) and label-0 (``neg``) rows.  The scan and the
scoring run once; the partial aggregation shrinks the data to the number of
distinct scores before any shuffle, and every metric is computed from that
small table.

Cumulative counts along the score order avoid a window over one partition: see
``running_totals``, which cuts the scores into ranges that hold equally many.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txrisk.operators.running import running_totals


def score_counts(df: DataFrame, score: str = "fraud_probability", label: str = "fraud_label") -> DataFrame:
    """(score, pos, neg) per distinct score of rows with label 0 or 1."""
    lab = F.col(label).cast("int")
    return (
        df.where(lab.isin(0, 1) & F.col(score).isNotNull())
        .groupBy(F.col(score).alias("score"))
        .agg(
            F.sum(F.when(lab == 1, 1).otherwise(0)).cast("long").alias("pos"),
            F.sum(F.when(lab == 0, 1).otherwise(0)).cast("long").alias("neg"),
        )
    )


def cumulative_below(counts: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Add ``pos_below`` and ``neg_below`` (rows with a strictly lower score) and
    the class totals ``pos_total`` and ``neg_total``, within each group of ``by``."""
    running = running_totals(counts, by or [], ["score"], ["pos", "neg"])
    return running.withColumnsRenamed({"pos_before": "pos_below", "neg_before": "neg_below"})


def auc_from_counts(counts: DataFrame, by: list[str] | None = None) -> DataFrame:
    """(auc, rows), one row or one per group of ``by``: exact area under the ROC curve,
    tied pairs counting half.

    auc = sum over scores of pos * (neg_below + neg / 2) / (P * N); null when a
    class is absent.
    """
    agg = cumulative_below(counts, by).groupBy(*by or []).agg(
        F.sum(F.col("pos").cast("double") * (F.col("neg_below") + F.col("neg") / 2.0)).alias("_wins"),
        F.sum("pos").alias("_p"),
        F.sum("neg").alias("_n"),
    )
    return agg.select(
        *by or [],
        F.when((F.col("_p") > 0) & (F.col("_n") > 0), F.col("_wins") / F.col("_p").cast("double") / F.col("_n"))
        .alias("auc"),
        (F.coalesce(F.col("_p"), F.lit(0)) + F.coalesce(F.col("_n"), F.lit(0))).cast("long").alias("rows"),
    )


def roc_points(counts: DataFrame) -> DataFrame:
    """(threshold, fpr, tpr) per distinct score: shares of each class scoring >= it."""
    cum = cumulative_below(counts)
    p, n = F.col("pos_total"), F.col("neg_total")
    # a class with no rows has no rate (and ANSI mode forbids dividing by zero)
    return cum.select(
        F.col("score").alias("threshold"),
        F.when(n > 0, (n - F.col("neg_below")) / n).alias("fpr"),
        F.when(p > 0, (p - F.col("pos_below")) / p).alias("tpr"),
    )


def confusion_from_counts(counts: DataFrame, threshold: float) -> DataFrame:
    """One row (count_tn, count_fp, count_fn, count_tp); predicted 1 when score > threshold."""
    above = F.col("score") > F.lit(threshold)
    return counts.agg(
        F.coalesce(F.sum(F.when(~above, F.col("neg"))), F.lit(0)).cast("long").alias("count_tn"),
        F.coalesce(F.sum(F.when(above, F.col("neg"))), F.lit(0)).cast("long").alias("count_fp"),
        F.coalesce(F.sum(F.when(~above, F.col("pos"))), F.lit(0)).cast("long").alias("count_fn"),
        F.coalesce(F.sum(F.when(above, F.col("pos"))), F.lit(0)).cast("long").alias("count_tp"),
    )


def _safe_div(a: Column, b: Column) -> Column:
    return F.when(b > 0, a / b).otherwise(F.lit(0.0))


def weighted_from_confusion(conf: DataFrame) -> DataFrame:
    """Add label-weighted precision, recall and F1 to a confusion row.

    w_c is the share of rows with label c; a class never predicted has
    precision 0; F1_c is 0 when P_c + R_c is 0.
    """
    tn, fp, fn, tp = (F.col(c).cast("double") for c in ("count_tn", "count_fp", "count_fn", "count_tp"))
    n = tn + fp + fn + tp
    p0, p1 = _safe_div(tn, tn + fn), _safe_div(tp, tp + fp)
    r0, r1 = _safe_div(tn, tn + fp), _safe_div(tp, tp + fn)
    f0 = _safe_div(2 * p0 * r0, p0 + r0)
    f1 = _safe_div(2 * p1 * r1, p1 + r1)
    w0, w1 = (tn + fp) / n, (fn + tp) / n
    return conf.select(
        "*",
        F.when(n > 0, w0 * p0 + w1 * p1).alias("weighted_precision"),
        F.when(n > 0, w0 * r0 + w1 * r1).alias("weighted_recall"),
        F.when(n > 0, w0 * f0 + w1 * f1).alias("weighted_f1"),
    )


def threshold_sweep(counts: DataFrame, thresholds: list[float]) -> DataFrame:
    """(threshold, alerts, true_alerts, precision, recall) per threshold, in one pass."""
    aggs = []
    for i, t in enumerate(thresholds):
        above = F.col("score") > F.lit(t)
        aggs += [
            F.coalesce(F.sum(F.when(above, F.col("pos") + F.col("neg"))), F.lit(0)).alias(f"a{i}"),
            F.coalesce(F.sum(F.when(above, F.col("pos"))), F.lit(0)).alias(f"t{i}"),
        ]
    aggs.append(F.coalesce(F.sum("pos"), F.lit(0)).alias("_p"))
    wide = counts.agg(*aggs)
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(t).alias("threshold"),
                    F.col(f"a{i}").cast("long").alias("alerts"),
                    F.col(f"t{i}").cast("long").alias("true_alerts"),
                )
                for i, t in enumerate(thresholds)
            ]
        )
    )
    return wide.select(rows.alias("r"), "_p").select(
        "r.threshold",
        "r.alerts",
        "r.true_alerts",
        F.when(F.col("r.alerts") > 0, F.col("r.true_alerts") / F.col("r.alerts")).alias("precision"),
        F.when(F.col("_p") > 0, F.col("r.true_alerts") / F.col("_p")).alias("recall"),
    )


def metric_rows(wide: DataFrame, names: list[str]) -> DataFrame:
    """Turn one wide row into (metric, value) rows."""
    return wide.select(
        F.explode(
            F.array(*[F.struct(F.lit(n).alias("metric"), F.col(n).cast("double").alias("value")) for n in names])
        ).alias("m")
    ).select("m.metric", "m.value")

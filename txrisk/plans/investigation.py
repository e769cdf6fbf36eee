"""What investigators ask about alerts: why a payment was flagged, which accounts belong
together, and what an account did before."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk import tables
from txrisk.operators import behaviour, rings
from txrisk.operators.forest import leaf_contributions
from txrisk.operators.scoring import PipelineScorer, score_transactions
from txrisk.plans.io import write_parquet
from txrisk.plans.scoring import stored_scorer
from txrisk.schema import ALERT_THRESHOLD, FEATURE_COLS


def fraud_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts tied together by fraud from the same devices; frequent terminals tie nobody."""
    labels = tables.read_table(spark, data_dir, "category_labels").where("dictionary = 'device_id'")
    return rings.fraud_rings(tables.read_table(spark, data_dir, "payments"), labels.select(F.col("label").alias("device_id")))


def account_behaviour_job(payments: DataFrame, new_payments: DataFrame, path: str) -> DataFrame:
    """Write the behaviour before every payment, old and new, to ``path``, replacing it."""
    write_parquet(behaviour.account_behaviour(history=payments, new=new_payments), path, "account behaviour")
    return payments.sparkSession.read.parquet(path)


def account_behaviour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each payment with its account's activity over the day before and whether the device is new."""
    old, new = (tables.read_table(spark, data_dir, t) for t in ("payments", "new_payments"))
    return account_behaviour_job(old, new, f"{tables.run_dir(spark, 'behaviour')}/behaviour")


def explain(scorer: PipelineScorer, nodes: DataFrame, payments: DataFrame, threshold: float = ALERT_THRESHOLD) -> DataFrame:
    """Alerts among ``payments``, each with what every feature added to its probability.

    ``base`` is the mean fraud share of the trees' roots.  c0 to c9 add up, over all trees,
    how the share changed at the steps that tested the slot; base and c0 to c9 sum to the
    probability.  Alerts that fall into the same leaves share one explanation, so it is
    worked out once for each such group.
    """
    featured, _ = score_transactions(scorer, payments, leaves=True)
    alerts = featured.where(F.col("fraud_probability") > F.lit(threshold)).select("transaction_id", "fraud_probability", "leaves").checkpoint()
    parts = leaf_contributions(nodes)
    trees = F.lit(float(scorer.forest.getNumTrees))
    slots = [f"c{i}" for i in range(len(FEATURE_COLS))]
    why = (
        alerts.select("leaves").distinct().select("leaves", F.posexplode("leaves").alias("tree", "leaf"))
        .join(parts, ["tree", "leaf"]).groupBy("leaves").agg(
            (F.sum("root_share") / trees).alias("base"),
            *[(F.sum(F.col("contributions")[i]) / trees).alias(c) for i, c in enumerate(slots)],
        )
    )
    names = F.array(*[F.lit(name) for name in FEATURE_COLS])
    values = F.array(*slots)
    return alerts.join(why, "leaves").select(
        "transaction_id", "fraud_probability", "base", *slots,
        names[(F.array_position(values, F.array_max(values)) - 1).cast("int")].alias("main_feature"),
    )


def explain_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Why each new payment raised an alert."""
    tables.shared_dir(spark)
    nodes, new = (tables.read_table(spark, data_dir, t) for t in ("forest_nodes", "new_payments"))
    return explain(stored_scorer(spark, data_dir), nodes, new)

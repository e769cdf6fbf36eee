"""A forest stored as node rows: turned into an MLlib model, weighed and explained.

Each row holds one node ``(tree_id, node_id, left_child, right_child, feature_index,
split_values, num_categories, impurity_stats, ...)``.  These are the fields of MLlib's own
saved forests, so writing them in that layout is all it takes to load the forest as a
``RandomForestClassificationModel``.
"""

from __future__ import annotations

import json

from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txrisk.schema import FEATURE_COLS

_CLASSES = "org.apache.spark.ml.classification"


def _metadata(model: str, uid: str, version: str, **extra) -> str:
    """Metadata of a saved model; parameters that scoring doesn't need keep their defaults."""
    return json.dumps({"class": f"{_CLASSES}.{model}", "timestamp": 0, "sparkVersion": version, "uid": uid,
                       "paramMap": {"impurity": "gini"}, "defaultParamMap": {}, **extra})


def mllib_forest(nodes: DataFrame, path: str) -> RandomForestClassificationModel:
    """Write the stored forest to ``path`` in MLlib's layout and load it.  Repeated rows count once."""
    spark = nodes.sparkSession
    split = F.struct(
        F.col("feature_index").alias("featureIndex"), F.col("split_values").alias("leftCategoriesOrThreshold"),
        F.col("num_categories").alias("numCategories"),
    )
    node = F.struct(
        F.col("node_id").alias("id"), "prediction", "impurity", F.col("impurity_stats").alias("impurityStats"),
        F.col("raw_count").alias("rawCount"), "gain", F.col("left_child").alias("leftChild"),
        F.col("right_child").alias("rightChild"), split.alias("split"),
    )
    # a model is small: one file per table, written without a shuffle
    nodes.coalesce(1).distinct().select(F.col("tree_id").alias("treeID"), node.alias("nodeData")).write.mode("overwrite").parquet(f"{path}/data")
    trees = nodes.agg(F.sort_array(F.collect_set("tree_id"))).first()[0]
    about = [(t, _metadata("DecisionTreeClassificationModel", f"tree_{t}", spark.version), 1.0) for t in trees]
    spark.createDataFrame(about, "_1 int, _2 string, _3 double").coalesce(1).write.mode("overwrite").parquet(f"{path}/treesMetadata")
    forest = _metadata("RandomForestClassificationModel", "stored_forest", spark.version,
                       numFeatures=len(FEATURE_COLS), numClasses=2, numTrees=len(trees))
    spark.createDataFrame([(forest,)], "value string").coalesce(1).write.mode("overwrite").text(f"{path}/metadata")
    return RandomForestClassificationModel.load(path)


def feature_importance(nodes: DataFrame) -> DataFrame:
    """Impurity importance per slot, summing to 1: (slot, feature, importance).

    Per tree, gain x raw_count of each internal node is added to its slot and
    the tree's totals are normalised; the per-tree shares are then summed over
    trees and normalised again.  Slots never split on get 0.
    """
    internal = nodes.where(F.col("left_child") != -1).select(
        "tree_id", "node_id", "feature_index", (F.col("gain") * F.col("raw_count")).alias("w")
    ).distinct()
    per_slot = internal.groupBy("tree_id", "feature_index").agg(F.sum("w").alias("w"))
    per_tree = per_slot.groupBy("tree_id").agg(F.sum("w").alias("tree_w"))
    shares = (
        per_slot.join(per_tree, "tree_id")
        .where(F.col("tree_w") > 0)
        .groupBy("feature_index")
        .agg(F.sum(F.col("w") / F.col("tree_w")).alias("share"))
    )
    spark = nodes.sparkSession
    slots = spark.createDataFrame(
        [(i, name) for i, name in enumerate(FEATURE_COLS)], "slot int, feature string"
    )
    joined = slots.join(shares, slots.slot == shares.feature_index, "left").select(
        "slot", "feature", F.coalesce(F.col("share"), F.lit(0.0)).alias("share")
    )
    # ten rows: one per slot, so the window over all of them is tiny
    total = F.sum("share").over(Window.partitionBy())
    return (
        joined.withColumn("total", total)
        .select(
            "slot",
            "feature",
            F.when(F.col("total") > 0, F.col("share") / F.col("total"))
            .otherwise(F.lit(0.0))
            .alias("importance"),
        )
        .orderBy("slot")
    )


def leaf_contributions(nodes: DataFrame) -> DataFrame:
    """(tree, leaf, root_share, contributions) per leaf of a stored forest.

    A node's share is the part of fraud among its training rows.  Each step down the
    tree adds the change of the share to the slot that was tested; ``contributions`` has
    the sums per slot on the way to the leaf.  Leaves are numbered from left to right, as
    MLlib numbers them.  One join per level follows all trees at once.
    """
    stats = F.col("impurity_stats")
    tree = nodes.distinct().select(
        "tree_id", "node_id", "left_child", "right_child", "feature_index", (stats[1] / (stats[0] + stats[1])).alias("share")
    ).checkpoint()
    child = tree.withColumnsRenamed({c: f"_{c}" for c in tree.columns if c != "tree_id"})
    none = F.array_repeat(F.lit(0.0), len(FEATURE_COLS))
    level = tree.where("node_id = 0").select("*", F.col("share").alias("root_share"), none.alias("contributions"), F.lit("").alias("way"))
    leaves = level.where("left_child = -1")
    while not (inner := level.where("left_child <> -1")).isEmpty():
        added = F.transform(
            "contributions", lambda c, i: F.when(i == F.col("feature_index"), c + F.col("_share") - F.col("share")).otherwise(c)
        )
        turn = F.when(F.col("_node_id") == F.col("left_child"), "0").otherwise("1")
        step = inner.join(child, "tree_id").where("_node_id in (left_child, right_child)").withColumns(
            {"contributions": added, "way": F.concat("way", turn)}
        )
        level = step.select(
            "tree_id", *[F.col(f"_{c}").alias(c) for c in tree.columns if c != "tree_id"], "root_share", "contributions", "way"
        ).checkpoint()
        leaves = leaves.unionByName(level.where("left_child = -1"))
    order = F.row_number().over(Window.partitionBy("tree_id").orderBy("way")) - 1
    return leaves.select(F.col("tree_id").alias("tree"), order.alias("leaf"), "root_share", "contributions")

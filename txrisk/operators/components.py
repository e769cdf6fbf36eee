"""Connected components of a link table, as joins and minima that Spark spreads.

Each pass links every node to the smallest node it knows of: first the larger neighbours,
then the smaller ones.  Chains fold together at least twice as fast as by passing a label
from node to node, and a node with very many links never meets them in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.tables import shared_dir


def _least_neighbour(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.min("other").alias("least"))


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38, 0)"))).first())


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """(node, component) for every node with a link to another one.

    ``component`` is the smallest node that can be reached.  Repeats, links of a node to
    itself and links with a null don't matter; direction doesn't either.
    """
    shared_dir(links.sparkSession)
    down = (
        links.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other"))
        .distinct().checkpoint()
    )
    before, now = None, _state(down)
    while now != before:
        # larger neighbours of a node move to the smallest node next to it
        both = down.unionByName(down.select(F.col("other").alias("node"), F.col("node").alias("other")))
        least = _least_neighbour(both).select("node", F.least("node", "least").alias("least"))
        up = both.join(least, "node").where("other > node").select(F.col("other").alias("node"), F.col("least").alias("other"))
        up = up.distinct().checkpoint()
        # smaller neighbours of a node, and the node itself, move to the smallest of them
        least = _least_neighbour(up)
        moved = up.join(least, "node").where("other <> least").select(F.col("other").alias("node"), F.col("least").alias("other"))
        down = moved.unionByName(least.withColumnRenamed("least", "other")).distinct().checkpoint()
        before, now = now, _state(down)
    roots = down.select(F.col("other").alias("node"), F.col("other").alias("component")).distinct()
    return down.withColumnRenamed("other", "component").unionByName(roots)

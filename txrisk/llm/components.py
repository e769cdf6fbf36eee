"""Connected components of a link table, by a distributed union-find."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.llm.common import BROADCAST_ROWS, python_workers, settled


def spanning_links(n: int, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links (node, root) with the same components as the links (a, b) among nodes 0 to n-1.

    At most one link per node remains; the root is the smallest node of its component.
    """
    root = np.arange(n)
    while len(a):
        low = np.minimum(root[a], root[b])
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        while not np.array_equal(root, root[root]):
            root = root[root]
        open_ = root[a] != root[b]
        a, b = a[open_], b[open_]
    node = np.flatnonzero(root != np.arange(n))
    return node, root[node]


def _finished(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Components of all links of one task."""
    links = pd.concat([pd.DataFrame({"a": [], "b": []}, dtype="int64"), *batches])
    nodes, ends = np.unique(links[["a", "b"]].to_numpy(np.int64), return_inverse=True)
    ends = ends.reshape(-1, 2)
    component = np.arange(len(nodes))
    node, root = spanning_links(len(nodes), ends[:, 0], ends[:, 1])
    component[node] = root
    yield pd.DataFrame({"node": nodes, "component": nodes[component]})


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every linked node: columns node and component (its smallest node).

    ``links`` has long columns a and b; order, repeats, self-links and nulls don't
    matter.  Each pass hooks every node to the smallest neighbour, first from the
    larger side and then from the smaller, until all components are stars.  Minima are
    combined before the shuffle, so a node with very many links is no hot spot.  Once at
    most ``BROADCAST_ROWS`` links are left, one task finishes them without more shuffles.
    """
    python_workers(links.sparkSession)
    stars = settled(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    seen = None
    while True:
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state[0] <= BROADCAST_ROWS:
            return stars.coalesce(1).mapInPandas(_finished, "node long, component long")
        if state == seen:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                stars.select("b", "b").distinct()
            )
        seen = state
        both = stars.union(stars.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a and b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.union(stars.join(least, "a").where("a <> m").select("a", "m")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(lowest, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        stars = settled(small.union(lowest.select("a", F.col("m").alias("b"))).distinct())

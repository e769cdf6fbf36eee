"""Near-duplicate documents by SimHash fingerprints under a small bit distance.

Fingerprints are searched with a hierarchical index.  Two fingerprints that differ in at
most d bits agree on at least one of d + 1 parts of their bits, so the upper nodes of the
index are groups that share one part.  Groups that grow too large are divided again by
the bits that are still free, which keeps every group within one task's reach at any
input size and loses no link.  Inside a group, fingerprints are sorted by Gray rank, so
those with equal leading bits lie together; each run of them is a node that holds the
shared pattern once.  Pairs of nodes add up their differences from the top, and a pair
over the limit drops all fingerprints below it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.llm.common import settled
from txrisk.llm.components import connected_components, spanning_links
from txrisk.tables import read_table, ship_package

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
#: Fingerprints that one search group holds at most before it is divided.
GROUP_LIMIT = 1024
#: Leading bits that the levels below a group share.
LEVELS = (16, 32, 48, 64)


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """SimHash of a UTF-8 text: bit i is set when over half of the shingle hashes set it.

    Only A-Z are lower-cased.  A text with fewer words than a shingle is one shingle;
    a null text or one without words gives 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate((len(w) + 1 for w in words)))
    starts = [0, *ends[: max(0, len(words) - shingle_words)]]
    hashes = np.fromiter(
        (xxhash.xxh64_intdigest(joined[s : e - 1], 42) for s, e in zip(starts, ends[min(shingle_words, len(words)) - 1 :])),
        np.uint64,
    )
    bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return int(np.packbits(2 * bits.sum(0, dtype=np.int64) > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id and the fingerprint (long, the 64 bits as they are) of every document."""
    ship_package(docs.sparkSession)

    def work(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            codes = np.fromiter((fingerprint(t, shingle_words) for t in rows["text"]), np.uint64, len(rows))
            yield pd.DataFrame({"doc_id": rows["doc_id"], "code": codes.view(np.int64)})

    # ids travel as text: next to nulls pandas would round long numbers
    ids = F.col("doc_id").cast("long").cast("string").alias("doc_id")
    codes = docs.select(ids, F.col("text").cast("binary")).mapInPandas(work, "doc_id string, code long")
    return codes.select(F.col("doc_id").cast("long"), "code")


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Place of each 64-bit pattern in the reflected Gray sequence."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def close_pairs(group: np.ndarray, codes: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions (a, b), a < b, of codes in the same group that differ in at most ``limit`` bits.

    Rows must be sorted by group, then Gray rank.
    """
    n = len(codes)
    new_node = np.r_[True, group[1:] != group[:-1]]
    starts = np.flatnonzero(new_node)
    a = b = np.arange(len(starts))
    apart = np.zeros(len(starts), np.int64)
    above = np.uint64(0)
    for bits in LEVELS:
        mask = np.uint64((2**64 - 1) ^ (2 ** (64 - bits) - 1))
        pattern = codes & mask
        new_node = new_node | np.r_[True, pattern[1:] != pattern[:-1]]
        below = np.flatnonzero(new_node)
        # children of a node are the nodes of this level from first[i] to first[i + 1]
        first = np.r_[np.searchsorted(below, starts), len(below)]
        wide, tall = first[a + 1] - first[a], first[b + 1] - first[b]
        size = wide * tall
        pair = np.repeat(np.arange(len(a)), size)
        place = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
        a, b = first[a][pair] + place // tall[pair], first[b][pair] + place % tall[pair]
        ahead = a <= b
        a, b, pair = a[ahead], b[ahead], pair[ahead]
        fresh = (codes[below[a]] ^ codes[below[b]]) & (mask ^ above)
        apart = apart[pair] + np.bitwise_count(fresh)
        near = apart <= limit
        a, b, apart = a[near], b[near], apart[near]
        starts, above = below, mask
    return starts[a][a < b], starts[b][a < b]


def _links(limit: int):
    def work(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Spanning links of each group; the last group of a batch waits for its other rows."""
        rest: pd.DataFrame | None = None

        def found(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
            group, codes = rows["part"].to_numpy(), rows["code"].to_numpy().view(np.uint64)
            ids = rows["node"].to_numpy()
            begin = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
            sizes = np.diff(np.r_[begin, len(group)])
            # as many groups at a time as keep the pairs of nodes within bounds
            step = np.cumsum(sizes**2) // GROUP_LIMIT**2
            for at in np.flatnonzero(np.r_[True, step[1:] != step[:-1]]):
                until = np.searchsorted(step, step[at], "right")
                own = slice(begin[at], begin[until] if until < len(begin) else len(group))
                order = np.lexsort((gray_rank(codes[own]), group[own]))
                a, b = close_pairs(group[own][order], codes[own][order], limit)
                a, b = spanning_links(len(order), order[a], order[b])
                yield pd.DataFrame({"a": ids[own][a], "b": ids[own][b]})

        for rows in batches:
            rows = rows if rest is None else pd.concat([rest, rows], ignore_index=True)
            last = (rows["part"] == rows["part"].iloc[-1]).to_numpy()
            rest = rows[last]
            if not last.all():
                yield from found(rows[~last])
        if rest is not None:
            yield from found(rest)

    return work


def _parts(free: int, count: int) -> list[int]:
    """The set bits of ``free`` dealt into ``count`` masks of neighbouring bits."""
    bits = [i for i in range(64) if free >> i & 1]
    cuts = [round(k * len(bits) / count) for k in range(count + 1)]
    return [sum(1 << i for i in bits[x:y]) for x, y in zip(cuts, cuts[1:]) if x < y]


def _signed(mask: int) -> int:
    return mask - 2**64 if mask >> 63 else mask


def fingerprint_links(codes: DataFrame, limit: int = MAX_DISTANCE, group_limit: int = GROUP_LIMIT) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within ``limit`` bits of each other.

    ``codes`` has columns node (long, unique) and code (long, unique).  Links are a
    spanning set: whatever is within reach over steps of at most ``limit`` bits is
    connected, though not each close pair has a link of its own.
    """
    spark = codes.sparkSession
    ship_package(spark)
    masks, links = [0], None
    grouped = codes.withColumn("mask", F.lit(0).cast("long"))
    while True:
        # each mask of shared bits so far is extended by every part of the free ones
        children = {m: [m | p for p in _parts((2**64 - 1) ^ m, limit + 1)] for m in masks}
        table = spark.createDataFrame(
            [(_signed(m), _signed(c)) for m, cs in children.items() for c in cs], "mask long, child long"
        )
        grouped = settled(
            grouped.join(F.broadcast(table), "mask")
            .select("node", "code", F.col("child").alias("mask"))
            .withColumn("part", F.xxhash64("mask", F.col("code").bitwiseAND(F.col("mask"))))
        )
        masks = sorted({c for cs in children.values() for c in cs})
        large = settled(grouped.groupBy("part").count().where(F.col("count") > group_limit).select("part"))
        any_large = not large.isEmpty()
        small = grouped.join(large, "part", "left_anti") if any_large else grouped
        found = small.select("part", "code", "node").repartition("part").sortWithinPartitions("part").mapInPandas(
            _links(limit), "a long, b long"
        )
        links = found if links is None else links.union(found)
        if not any_large:
            return links
        grouped = grouped.join(large, "part", "left_semi").drop("part")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, limit: int = MAX_DISTANCE) -> DataFrame:
    """doc_id, code (the fingerprint) and component_id of every document.

    Documents link when their fingerprints differ in at most ``limit`` bits;
    component_id is the smallest doc_id reachable over links.  Texts without words
    have fingerprint 0 and link like any other.  Ids may repeat or be null; a
    component without any id has a null component_id.  An empty table gives no rows.
    """
    codes = settled(fingerprints(docs, shingle_words))
    nodes = settled(codes.groupBy("code").agg(F.min("doc_id").alias("_first")))
    components = connected_components(fingerprint_links(nodes.select(F.col("code").alias("node"), "code"), limit))
    named = nodes.join(components, F.col("code") == F.col("node"), "left")
    named = settled(named.select("code", "_first", F.coalesce("component", "code").alias("_component")))
    firsts = named.groupBy("_component").agg(F.min("_first").alias("component_id"))
    named = named.join(firsts, "_component").select("code", "component_id")
    return codes.join(named, "code").select("doc_id", "code", "component_id")


def fingerprint_text(code: Column) -> Column:
    """A fingerprint as 16 lower-case hexadecimal digits."""
    return F.lower(F.lpad(F.hex(code), 16, "0"))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    return near_duplicates(read_table(spark, data_dir, "documents")).select(
        "doc_id", fingerprint_text(F.col("code")).alias("fingerprint"), "component_id"
    )

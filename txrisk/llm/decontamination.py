"""Find documents that hold benchmark items, in order or in pieces, by greedy string tiling.

Runs of five words that a document shares with an item are the seeds.  Each seeded pair
is tiled: the longest common run of unmarked words is marked in both texts, again and
again, until no run of five words is left.  Tiles may stand in any order, so reordered
passages count.  The marked part of the item is its coverage.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.llm.common import BROADCAST_ROWS, joined, python_workers, settled
from txrisk.llm.wordhash import signed, window_hashes, word_hashes
from txrisk.tables import read_table

#: Words in the shortest tile.
TILE_WORDS = 5
#: Part of an item's words that tiles must cover.
COVERAGE = 0.8


def tiles(text: np.ndarray, item: np.ndarray, least: int = TILE_WORDS) -> list[tuple[int, int, int]]:
    """Greedy tiles (start in text, start in item, words) of two arrays of word hashes.

    Common runs come from matching window hashes, which roll over each text once, and
    are taken longest first, then leftmost.  A run that meets marked words is cut to its
    free pieces and waits for its new turn.
    """
    in_text, in_item = window_hashes(text, least), window_hashes(item, least)
    order = np.argsort(in_item, kind="stable")
    low = np.searchsorted(in_item[order], in_text, "left")
    count = np.searchsorted(in_item[order], in_text, "right") - low
    i = np.repeat(np.arange(len(in_text)), count)
    j = order[np.repeat(low, count) + np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)]
    # neighbouring matches on one diagonal are one run
    by_run = np.lexsort((i, i - j))
    i, j = i[by_run], j[by_run]
    begins = np.flatnonzero(np.r_[True, (np.diff(i) != 1) | (np.diff(j) != 1)])[: len(i)]
    sizes = np.diff(np.r_[begins, len(i)]) + least - 1
    heap = [(-int(n), int(i[b]), int(j[b])) for b, n in zip(begins, sizes)]
    heapq.heapify(heap)
    used_text, used_item = np.zeros(len(text), bool), np.zeros(len(item), bool)
    found = []
    while heap and not used_item.all():
        n, a, b = heapq.heappop(heap)
        used = used_text[a : a - n] | used_item[b : b - n]
        if not used.any():
            used_text[a : a - n] = used_item[b : b - n] = True
            found.append((a, b, -n))
            continue
        edges = np.flatnonzero(np.diff(np.r_[True, used, True].astype(np.int8)))
        for start, end in zip(edges[::2].tolist(), edges[1::2].tolist()):
            if end - start >= least:
                heapq.heappush(heap, (start - end, a + start, b + start))
    return found


def _seeds(id_name: str, wanted: np.ndarray | None = None):
    """Distinct (seed, id) rows of the texts; with ``wanted``, a sorted array, of these seeds only."""

    def work(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            words = [word_hashes((text or b"").lower()) for text in rows["text"]]
            sizes = np.fromiter(map(len, words), np.int64, len(words))
            seeds = window_hashes(np.concatenate([np.empty(0, np.uint64), *words]), TILE_WORDS)
            owner = np.repeat(np.arange(len(words)), sizes)
            whole = owner[: len(seeds)] == owner[len(owner) - len(seeds) :]  # no run crosses into the next text
            seeds, owner = seeds[whole], owner[: len(seeds)][whole]
            if wanted is not None:
                place = np.minimum(np.searchsorted(wanted, seeds), max(len(wanted) - 1, 0))
                hit = wanted[place] == seeds if len(wanted) else np.zeros(len(seeds), bool)
                seeds, owner = seeds[hit], owner[hit]
            found = pd.DataFrame({"seed": signed(seeds), id_name: rows[id_name].to_numpy()[owner]})
            yield found.drop_duplicates()

    return work


def _tiled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in batches:
        out, last, words = [], None, None
        for doc_id, item_id, text, item in rows[["doc_id", "item_id", "text", "item"]].itertuples(index=False):
            if doc_id != last:
                last, words = doc_id, word_hashes((text or b"").lower())
            own = word_hashes(item.lower())
            found = tiles(words, own)
            out.append((doc_id, item_id, sum(n for _, _, n in found) / len(own), len(found)))
        yield pd.DataFrame(out, columns=["doc_id", "item_id", "coverage", "tiles"])


def contaminated(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """Pairs (doc_id, item_id) where tiles cover at least ``coverage`` of the item's words.

    ``docs`` has unique doc_id and text, ``benchmark`` unique item_id and text.  Also
    returns the coverage and the number of tiles.  A-Z count as a-z.  Items and texts
    under five words, null texts and rows with a null id never match.  Other columns are
    ignored.  Empty tables give no rows.
    """
    python_workers(docs.sparkSession)
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    items = benchmark.where("item_id is not null").select(F.col("item_id").cast("long"), F.col("text").cast("binary"))
    item_seeds = settled(items.mapInPandas(_seeds("item_id"), "seed long, item_id long"))
    few = item_seeds.select("seed").distinct().limit(BROADCAST_ROWS + 1).toPandas()["seed"].to_numpy(np.int64)
    # a benchmark with few seeds lets the tasks drop all others before the join
    wanted = np.sort(few.view(np.uint64)) if len(few) <= BROADCAST_ROWS else None
    pairs = settled(
        joined(texts.mapInPandas(_seeds("doc_id", wanted), "seed long, doc_id long"), item_seeds, ["seed"])
        .select("doc_id", "item_id").distinct()
    )
    return (
        joined(texts, pairs, ["doc_id"])
        .join(items.withColumnRenamed("text", "item"), "item_id")
        .mapInPandas(_tiled, "doc_id long, item_id long, coverage double, tiles long")
        .where(F.col("coverage") >= coverage)
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain a benchmark item, with the item and how much of it they hold."""
    return contaminated(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))

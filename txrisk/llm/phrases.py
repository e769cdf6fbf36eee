"""Find word pairs and triples that occur together more often than their words suggest.

Phrases are counted level by level: words, then pairs of frequent words, then triples of
frequent pairs, since a phrase is never more frequent than its parts.  Each task counts
in hash containers under a shallow trie of word ids.  A container that grows too large
bursts into two, and when memory runs short, the largest subtrees leave the task as runs
sorted by their words.  Spark merges the runs, dealt out by the first word and a part of
the rest, so that a very common first word is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txrisk.llm.common import hash_filter, may_hold, python_workers, settled
from txrisk.tables import read_table

LONGEST = 3
#: Counted phrases in one container, and in all containers of a task.
BURST, HELD = 1 << 18, 1 << 21
#: Bits for one word's id in a path; a task starts afresh when its ids run out.
ID_BITS = 21
#: Windows that are counted at once.
SLICE = 1 << 20
#: Parts into which the phrases of one first word are dealt.
PARTS = 64

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE, _BREAK = 1, 2
_KIND = np.zeros(256, np.uint8)
_KIND[[0x20, 0x09]] = _SPACE
_KIND[list(b".,;:!?\n\x0b\x0c\r")] = _BREAK


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The lower-cased words of all texts as binary, and the number of the piece each lies in.

    Pieces end at punctuation, line breaks and the ends of texts.
    """
    texts = texts.cast(pa.large_string())
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    if raw is None or bounds[0] == bounds[-1]:
        return pa.array([], pa.large_binary()), np.empty(0, np.int64)
    data = _LOWER[np.frombuffer(raw, np.uint8)[bounds[0] : bounds[-1]]]
    bounds = bounds - bounds[0]
    kind = _KIND[data]
    inside = kind == 0
    text_start = np.zeros(len(data) + 1, bool)
    text_start[bounds[:-1]] = True
    first = inside.copy()
    first[1:] &= ~inside[:-1] | text_start[1:-1]
    starts = np.flatnonzero(first)
    ends = np.cumsum(inside)
    offsets = np.r_[ends[starts] - 1, ends[-1]].astype(np.int64)
    pieces = np.cumsum((kind == _BREAK) | text_start[:-1])[starts]
    words = pa.py_buffer(data[inside])
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), words]), pieces


def _phrase_hashes(lang: int, words: list[np.ndarray]) -> np.ndarray:
    """Hashes of phrases of one or two words, from the words' hashes; ``_phrase_hash`` does the same in Spark."""
    key = words[0] ^ np.uint64(lang)
    return key if len(words) == 1 else key ^ (words[1] << np.uint64(1) | words[1] >> np.uint64(63))


def _phrase_hash() -> Column:
    turned = F.xxhash64("tail")
    turned = F.shiftleft(turned, 1).bitwiseOR(F.shiftrightunsigned(turned, 63))
    key = F.xxhash64("lang").bitwiseXOR(F.xxhash64("head"))
    return F.when(F.col("tail").isNull(), key).otherwise(key.bitwiseXOR(turned))


class PhraseTrie:
    """Counts of one language's phrases of ``size`` words in a task.

    A phrase is a path of word ids, packed into one number.  ``roots`` are the first
    paths of the containers, in order; each container is a table of paths and counts.
    """

    def __init__(self, size: int):
        self.size = size
        self.ids: dict[bytes, int] = {}
        self.words: list[pa.Array] = []
        self.roots = np.zeros(1, np.int64)
        self.containers = [(np.empty(0, np.int64), np.empty(0, np.int64))]

    def __len__(self) -> int:
        return sum(len(paths) for paths, _ in self.containers)

    def known(self, words: pa.Array) -> np.ndarray:
        """Ids of distinct words; new words get the next ones."""
        before = len(self.ids)
        ids = np.array([self.ids.setdefault(w, len(self.ids)) for w in words.to_pylist()], np.int64)
        self.words.append(words.take(pa.array(np.flatnonzero(ids >= before))))
        return ids

    def add(self, ids: np.ndarray) -> None:
        """Count phrases given as an array with one row of word ids per place in the phrase."""
        paths = ids[0]
        for row in ids[1:]:
            paths = paths << ID_BITS | row
        places, paths = pd.factorize(paths)
        counts = np.bincount(places, minlength=len(paths))
        home = np.searchsorted(self.roots, paths, "right") - 1
        order = np.argsort(home, kind="stable")
        cuts = np.searchsorted(home[order], np.arange(len(self.roots) + 1))
        grown = []
        for (old, old_counts), low, high in zip(self.containers, cuts, cuts[1:]):
            new = order[low:high]
            places, merged = pd.factorize(np.r_[old, paths[new]])
            total = np.bincount(places, np.r_[old_counts, counts[new]], len(merged)).astype(np.int64)
            grown += self._burst(merged, total)
        self.containers = grown
        self.roots = np.array([0] + [int(paths.min()) for paths, _ in grown[1:]], np.int64)

    def _burst(self, paths: np.ndarray, counts: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        if len(paths) <= BURST:
            return [(paths, counts)]
        low = paths < np.partition(paths, len(paths) // 2)[len(paths) // 2]
        return self._burst(paths[low], counts[low]) + self._burst(paths[~low], counts[~low])

    def spill(self, keep: int) -> Iterator[tuple[pa.Array, pa.Array, pa.Array]]:
        """Sorted runs (first words, rests, counts) of the largest containers, until ``keep`` phrases are left."""
        words = pa.concat_arrays(self.words) if self.words else pa.array([], pa.large_binary())
        for i in sorted(range(len(self.containers)), key=lambda i: -len(self.containers[i][0])):
            paths, counts = self.containers[i]
            if len(self) <= keep or not len(paths):
                return
            self.containers[i] = (np.empty(0, np.int64), np.empty(0, np.int64))
            order = np.argsort(paths)
            paths = paths[order]
            parts = [words.take(pa.array(paths >> ID_BITS * k & (1 << ID_BITS) - 1)).cast(pa.large_string())
                     for k in reversed(range(self.size))]
            between = pa.scalar(" ", pa.large_string())
            rest = pc.binary_join_element_wise(*parts[1:], between) if self.size > 1 else pa.nulls(len(paths))
            yield parts[0], rest, pa.array(counts[order])


def _counter(size: int, frequent: np.ndarray | None):
    """A function that counts the phrases of ``size`` words in batches of (lang, text) rows."""

    def rows(lang: str, head: pa.Array, tail: pa.Array, n: pa.Array) -> pa.RecordBatch:
        langs = pa.array([lang]).take(pa.array(np.zeros(len(n), np.int64)))
        return pa.RecordBatch.from_arrays([langs, head.cast(pa.string()), tail.cast(pa.string()), n], ["lang", "head", "tail", "n"])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tries: dict[str, PhraseTrie] = {}
        totals: dict[str, int] = {}
        for batch in batches:
            for lang in pc.unique(batch["lang"]).to_pylist():
                words, pieces = split_words(batch["text"].filter(pc.equal(batch["lang"], lang)))
                totals[lang] = totals.get(lang, 0) + len(words)
                coded = words.dictionary_encode()
                ids, distinct = coded.indices.to_numpy(), coded.dictionary
                starts = np.arange(len(ids) - size + 1) if len(ids) >= size else np.empty(0, np.int64)
                if size > 1:
                    starts = starts[pieces[starts] == pieces[starts + size - 1]]
                    hashes = np.fromiter((xxhash.xxh64_intdigest(w, 42) for w in distinct.to_pylist()), np.uint64, len(distinct))
                    seed = xxhash.xxh64_intdigest(lang, 42)
                    for k in (0, 1):  # both parts that lack one word at an end
                        part = _phrase_hashes(seed, [hashes[ids[starts + k + j]] for j in range(size - 1)])
                        starts = starts[may_hold(frequent, part)]
                for low in range(0, len(starts), SLICE):
                    own = ids[starts[low : low + SLICE] + np.arange(size)[:, None]]
                    used = np.unique(own)
                    trie = tries.setdefault(lang, PhraseTrie(size))
                    if len(trie.ids) + len(used) > 1 << ID_BITS:
                        yield from (rows(lang, *run) for run in trie.spill(0))
                        trie = tries[lang] = PhraseTrie(size)
                    place = np.empty(len(distinct), np.int64)
                    place[used] = trie.known(distinct.take(pa.array(used)))
                    trie.add(place[own])
            while sum(map(len, tries.values())) > HELD:
                lang, trie = max(tries.items(), key=lambda x: len(x[1]))
                yield from (rows(lang, *run) for run in trie.spill(len(trie) // 2))
        for lang, trie in tries.items():
            yield from (rows(lang, *run) for run in trie.spill(0))
        if size == 1:
            for lang, n in totals.items():
                yield rows(lang, pa.nulls(1, pa.string()), pa.nulls(1, pa.string()), pa.array([n]))

    return work


def phrase_counts(docs: DataFrame, least: int) -> list[DataFrame]:
    """Tables (lang, head, tail, n) of the words, pairs and triples with ``least`` occurrences or more.

    ``head`` is the first word and ``tail`` the rest, null for single words.  The first
    table also has a row without head per language, with the number of all its words.
    """
    python_workers(docs.sparkSession)
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    levels, frequent = [], None
    for size in range(1, LONGEST + 1):
        runs = texts.mapInArrow(_counter(size, frequent), "lang string, head string, tail string, n long")
        runs = runs.withColumn("part", F.pmod(F.hash("tail"), F.lit(PARTS))).repartition("lang", "head", "part")
        merged = runs.groupBy("lang", "head", "part", "tail").agg(F.sum("n").alias("n")).drop("part")
        levels.append(settled(merged.where((F.col("n") >= least) | F.col("head").isNull())))
        if size < LONGEST:
            frequent = hash_filter(levels[-1].where("head is not null").select(_phrase_hash()))
    return levels


def collocations(docs: DataFrame, least: int = 10, top: int = 2000, covered: int = 50) -> DataFrame:
    """The ``top`` phrases of two and three words per language that are most tied together.

    A phrase cut in two scores a * a / (l * r) millionths, from its count a and the counts
    l and r of its parts; its weakest cut counts.  Pairs are left out when some triple that
    holds them has ``covered`` percent of their occurrences.  ``docs`` has text and lang;
    null texts are empty and a null lang is ``und``.  Other columns are ignored.

    Returns lang, rank, phrase, a, l, r, n (all words of the language) and score; ties are
    ordered by count, then phrase.  An empty table gives no rows.
    """
    words, pairs, triples = phrase_counts(docs, least)
    totals = words.where("head is null").select("lang", F.col("n").alias("total"))
    phrase = F.concat_ws(" ", "head", "tail").alias("phrase")
    counts = words.where("head is not null").union(pairs).select("lang", phrase, "n")
    last = F.substring_index("tail", " ", -1)
    second = F.substring_index("tail", " ", 1)
    cuts = pairs.union(triples).select("lang", phrase, F.col("n").alias("a"), F.lit(1).alias("k"), F.col("head").alias("first"), F.col("tail").alias("rest"))
    cuts = cuts.union(triples.select("lang", phrase, "n", F.lit(2), F.concat_ws(" ", "head", second), last))
    cuts = cuts.join(counts.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"])
    cuts = cuts.join(counts.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"])
    # counts below 10^15 keep the products within 38 digits
    exact = {name: F.col(name).cast("decimal(15,0)") for name in "alr"}
    score = F.call_function("div", exact["a"] * exact["a"] * F.lit(1_000_000), exact["l"] * exact["r"])
    weakest = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    holders = triples.select("lang", "n", F.explode(F.array(F.concat_ws(" ", "head", second), "tail")).alias("phrase"))
    holders = holders.groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    free = weakest.join(holders, ["lang", "phrase"], "left").where(f"longer is null or 100 * longer < {covered} * a")
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    best = free.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return best.join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", F.col("total").alias("n"), "cut.score"
    )


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 strongest phrases of each language over all documents."""
    return collocations(read_table(spark, data_dir, "documents"))

"""Remove long word passages that an earlier document already has.

A passage is a run of ``length`` words.  The search goes up in levels: windows of half
the length come first, and only where one of them occurs in several contexts is the full
length compared.  To read each text once per level, a document sends one half-length
window per stretch: of the half-length windows inside a full one, the one with the
smallest hash.  Equal passages pick equal windows, so none is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from txrisk.llm.common import ids_identify_rows, numbered, settled
from txrisk.llm.wordhash import mixed, signed, window_hashes, word_hashes
from txrisk.tables import read_table, ship_package

PASSAGE_WORDS = 13
#: Characters of text whose windows are combined before they are shuffled.
CHUNK_CHARS = 20_000_000
#: Most hashes of undecided stretches that are sent whole to every task; more are shuffled.
BROADCAST_HASHES = 2_000_000
_SHIFT = np.uint64(0x9E3779B97F4A7C15)


def stretches(words: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The full windows of a text, gathered by the half-length window that stands for them.

    Returns, per stretch: hash of the half-length window, hash of all words of the stretch
    and the window's place in it, first full window, and one past the last full window.
    """
    half = (length + 1) // 2
    small = window_hashes(words, half)
    count, span = len(words) - length + 1, length - half + 1
    if count <= 0:
        none = np.empty(0, np.uint64)
        return none, none, np.empty(0, np.int64), np.empty(0, np.int64)
    views = np.lib.stride_tricks.sliding_window_view(small, span)
    chosen = views.argmin(1) + np.arange(count)
    begin = np.flatnonzero(np.r_[True, chosen[1:] != chosen[:-1]])
    end = np.r_[begin[1:], count]
    chosen = chosen[begin]
    # hash of the words from begin to end + length - 1, from one running sum
    powers = np.cumprod(np.full(len(words), _SHIFT))
    total = np.r_[np.zeros(1, np.uint64), np.cumsum(mixed(words) * powers)]
    inverse = np.cumprod(np.full(len(words) + 1, np.uint64(pow(int(_SHIFT), -1, 2**64))))
    context = (total[end + length - 1] - total[begin]) * inverse[begin]
    context = mixed(context + mixed(((end - begin) * 64 + chosen - begin).astype(np.uint64)))
    return small[chosen], context, begin, end


def _contexts(length: int):
    def work(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """One row per distinct stretch of a chunk: its smallest document and, packed, the others."""
        halves, contexts, owners, size = [], [], [], 0

        def combined() -> pd.DataFrame:
            half, context, doc = np.concatenate(halves), np.concatenate(contexts), np.concatenate(owners)
            order = np.lexsort((doc, context))
            half, context, doc = half[order], context[order], doc[order]
            own = np.r_[True, (context[1:] != context[:-1]) | (doc[1:] != doc[:-1])]
            half, context, doc = half[own], context[own], doc[own]
            fresh = np.r_[True, context[1:] != context[:-1]]
            begin = np.flatnonzero(fresh)
            many = np.diff(np.r_[begin, len(doc)])
            rest = np.full(len(begin), None, dtype=object)
            for i in np.flatnonzero(many > 1):
                rest[i] = doc[begin[i] + 1 : begin[i] + many[i]].tobytes()
            return pd.DataFrame({"half": signed(half[begin]), "context": signed(context[begin]), "doc_id": doc[begin], "others": rest})

        for rows in batches:
            for doc_id, text in zip(rows["doc_id"].tolist(), rows["text"]):
                half, context, *_ = stretches(word_hashes(text), length)
                halves.append(half)
                contexts.append(context)
                owners.append(np.full(len(half), doc_id, np.int64))
                size += len(text or b"")
                if size > CHUNK_CHARS:
                    yield combined()
                    halves, contexts, owners, size = [], [], [], 0
        if halves:
            yield combined()

    return work


def _unpacked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """A row (doc_id, context, open) for every document of a stretch that needs a decision."""
    for rows in batches:
        first, known = rows["doc_id"].to_numpy(), rows["earliest"].to_numpy()
        context, shared = rows["context"].to_numpy(), rows["shared"].to_numpy()
        needed = (known < first) | shared
        out = [pd.DataFrame({"doc_id": first[needed], "context": context[needed], "open": ~(known < first)[needed]})]
        for own, packed in zip(context, rows["others"]):
            if packed is not None:
                out.append(pd.DataFrame({"doc_id": np.frombuffer(packed, np.int64), "context": own, "open": False}))
        yield pd.concat(out, ignore_index=True)


def _open_windows(length: int):
    def work(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Full-length windows of the stretches that halves alone could not decide."""
        for rows in batches:
            for doc_id, text, wanted in zip(rows["doc_id"].tolist(), rows["text"], rows["undecided"]):
                words = word_hashes(text)
                _, context, begin, end = stretches(words, length)
                at = np.isin(signed(context), wanted)
                starts = np.concatenate([np.arange(b, e) for b, e in zip(begin[at], end[at])] or [np.empty(0, int)])
                full = np.unique(window_hashes(words, length)[starts])
                yield pd.DataFrame({"full": signed(full), "doc_id": np.full(len(full), doc_id, np.int64)})

    return work


def _kept(length: int):
    def work(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            out = []
            for doc_id, text, earlier, full in zip(rows["doc_id"], rows["text"], rows["earlier"], rows["full"]):
                parts = (text or b"").split()
                gone = np.zeros(len(parts) + 1, np.int64)
                if earlier is not None or full is not None:
                    words = word_hashes(text)
                    _, context, begin, end = stretches(words, length)
                    if earlier is not None:
                        at = np.isin(signed(context), earlier)
                        np.add.at(gone, begin[at], 1)
                        np.add.at(gone, end[at] + length - 1, -1)
                    if full is not None:
                        starts = np.flatnonzero(np.isin(signed(window_hashes(words, length)), full))
                        np.add.at(gone, starts, 1)
                        np.add.at(gone, starts + length, -1)
                covered = np.cumsum(gone[:-1]) > 0
                kept = b" ".join([w for w, c in zip(parts, covered.tolist()) if not c] if covered.any() else parts)
                out.append((doc_id, len(parts), int(covered.sum()), kept.decode("utf-8", "replace")))
            yield pd.DataFrame(out, columns=["doc_id", "n_words", "n_removed", "kept_text"])

    return work


def without_repeats(docs: DataFrame, length: int = PASSAGE_WORDS) -> DataFrame:
    """Every document without the words that a repeated passage covers.

    A word goes when some run of ``length`` words over it also starts in a document with a
    smaller doc_id.  Runs are judged on the input, not on what is left.  Returns doc_id,
    n_words, n_removed (long) and kept_text, the other words joined by single spaces.  A
    null text has no words.  Words are compared by 64-bit hashes.  Rows that share an id
    count as documents of their own, and rows without one as the last.  Other columns are
    ignored, and an empty table gives no rows.
    """
    ship_package(docs.sparkSession)
    if not ids_identify_rows(docs):
        rows = numbered(docs.select("doc_id", "text"))
        found = without_repeats(rows.select(F.col("_row").alias("doc_id"), "text"), length)
        ids = rows.select("_row", F.col("doc_id").cast("long").alias("doc_id"))
        return ids.join(found.withColumnRenamed("doc_id", "_row"), "_row").drop("_row")
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    by_half, by_context = Window.partitionBy("half"), Window.partitionBy("half", "context")
    marked = settled(
        texts.mapInPandas(_contexts(length), "half long, context long, doc_id long, others binary")
        .withColumn("earliest", F.min("doc_id").over(by_context))
        .withColumn("shared", F.min("context").over(by_half) != F.max("context").over(by_half))
        .where("shared or earliest < doc_id or others is not null")
        .select("context", "doc_id", "others", "earliest", "shared")
        .mapInPandas(_unpacked, "doc_id long, context long, open boolean")
        .groupBy("doc_id")
        .agg(
            F.collect_set(F.when(~F.col("open"), F.col("context"))).alias("earlier"),
            F.collect_set(F.when(F.col("open"), F.col("context"))).alias("undecided"),
        )
    )
    undecided = marked.where(F.size("undecided") > 0).select("doc_id", "undecided")
    if undecided.agg(F.coalesce(F.sum(F.size("undecided") + 1), F.lit(0))).first()[0] <= BROADCAST_HASHES:
        undecided = F.broadcast(undecided)
    windows = settled(texts.join(undecided, "doc_id").mapInPandas(_open_windows(length), "full long, doc_id long"))
    first = windows.groupBy("full").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    full = settled(
        windows.join(first, "full").where("first < doc_id").groupBy("doc_id").agg(F.collect_set("full").alias("full"))
    )
    found = marked.where(F.size("earlier") > 0).select("doc_id", "earlier").join(full, "doc_id", "full")
    return texts.join(found, "doc_id", "left").mapInPandas(
        _kept(length), "doc_id long, n_words long, n_removed long, kept_text string"
    )


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and repeated words of every document, with a digest of what is kept."""
    return without_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )

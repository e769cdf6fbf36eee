"""Sampled SentencePiece segmentations that are reproducible and decode without loss.

A text is one lattice of vocabulary pieces.  Forward filtering sums the probability of
all ways to reach each place in it; backward sampling then draws one segmentation from
the end, piece by piece.  Every draw is a hash of the seed, the row's key and the place,
so a row gets the same pieces wherever and however often it is computed.  No piece
crosses from a character to a following space or over a line break, so the lattice falls
into independent stretches, and equal stretches share their forward sums.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.llm.common import python_workers
from txrisk.llm.wordhash import mixed
from txrisk.tables import read_table

#: The mark that pieces carry for a space.
SPACE = "▁"
STRETCH = re.compile(r"\n| *[^ \n]+| +")
#: Characters that one pass over the lattice holds; longer texts are one pass each.
PASS_CHARS = 500_000
_STEP = np.uint64(0x9E3779B97F4A7C15)


class Pieces:
    """A SentencePiece vocabulary as arrays.

    The stored scores of a BPE vocabulary are minus its merge ranks.  Zipf's law turns a
    rank into a log-probability, and ``sharpness`` scales it: higher values stay closer
    to the single best segmentation.
    """

    def __init__(self, model: bytes, sharpness: float):
        vocabulary = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = vocabulary.get_piece_size()
        self.raw: list[bytes] = [b""] * size
        self.byte_ids = np.zeros(256, np.int32)
        known: dict[str, int] = {}
        for i in range(size):
            piece = vocabulary.id_to_piece(i)
            if vocabulary.is_byte(i):
                self.byte_ids[int(piece[3:5], 16)] = i
                self.raw[i] = bytes([int(piece[3:5], 16)])
            elif not (vocabulary.is_control(i) or vocabulary.is_unknown(i) or vocabulary.is_unused(i)):
                known[piece] = i
                self.raw[i] = piece.replace(SPACE, " ").encode()
        self.longest = max(map(len, known))
        hashes = np.array([self._hash(p.replace(SPACE, " ")) for p in known], np.uint64)
        ranks = np.array([-vocabulary.get_score(i) for i in known.values()])
        order = np.argsort(hashes)
        self.hashes = hashes[order]
        self.ids = np.fromiter(known.values(), np.int32)[order]
        self.log_p = -sharpness * np.log(ranks[order] + 10)
        self.fallback = -sharpness * np.log(10.0 * size)
        # where the hashes that start with the same 20 bits begin, and how many there are at most
        heads = (self.hashes >> np.uint64(44)).astype(np.int64)
        self.first = np.full(1 << 20, -1, np.int32)
        self.first[heads[::-1]] = np.arange(len(heads))[::-1]
        self.crowd = int(np.bincount(heads).max())

    @staticmethod
    def _hash(piece: str) -> int:
        total = np.zeros(1, np.uint64)
        for c in piece:
            total = mixed(total * _STEP + np.uint64(ord(c) + 1))
        return int(total[0])

    def edges(self, points: np.ndarray, left: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Pieces that fit at each place: start, length, id (-1 for raw bytes) and log-probability.

        ``left`` is the number of characters from each place to the end of its stretch.
        """
        at, hashes = np.arange(len(points)), np.zeros(len(points), np.uint64)
        found = []
        for length in range(1, self.longest + 1):
            inside = left[at] >= length
            at, hashes = at[inside], hashes[inside]
            hashes = mixed(hashes * _STEP + points[at + length - 1] + np.uint64(1))
            where = self.first[(hashes >> np.uint64(44)).astype(np.int64)]
            maybe = np.flatnonzero(where >= 0)
            where, wanted = where[maybe], hashes[maybe]
            for _ in range(self.crowd - 1):
                where = np.minimum(where + (self.hashes[where] < wanted), len(self.hashes) - 1)
            same = self.hashes[where] == wanted
            maybe, where = maybe[same], where[same]
            found.append(self._edge(at[maybe], length, self.ids[where], self.log_p[where]))
            if length == 1:  # characters that the vocabulary lacks are written as bytes
                other = np.ones(len(at), bool)
                other[maybe] = False
                lone = at[other]
                found.append(self._edge(lone, 1, np.full(len(lone), -1, np.int32), np.full(len(lone), self.fallback)))
        return tuple(np.concatenate(x) for x in zip(*found))

    @staticmethod
    def _edge(at: np.ndarray, length: int, ids: np.ndarray, log_p: np.ndarray) -> tuple[np.ndarray, ...]:
        """Edges from the places ``at``; a pass has millions of them, so their numbers take 32 bits."""
        return at.astype(np.int32), np.full(len(at), length, np.int32), ids, log_p


@lru_cache(maxsize=2)
def _pieces(model: bytes, sharpness: float) -> Pieces:
    return Pieces(model, sharpness)


def sample_pieces(texts: list[str], keys: np.ndarray, pieces: Pieces) -> list[np.ndarray]:
    """Piece ids of one sampled segmentation per text; ``keys`` seed the draws.

    Texts are taken in passes of about PASS_CHARS characters, and long ones in several.
    """
    found: list[list[np.ndarray]] = [[] for _ in texts]
    owners, firsts, parts, held = [], [], [], 0
    for i, text in enumerate(texts):
        own = STRETCH.findall(" " + text)
        ends = np.cumsum(np.fromiter(map(len, own), np.int64, len(own)))
        cuts = [0, *(np.flatnonzero(np.diff(ends // PASS_CHARS)) + 1).tolist(), len(own)]
        for low, high in zip(cuts, cuts[1:]):
            owners.append(i)
            firsts.append(low)
            parts.append(own[low:high])
            held += int(ends[high - 1] - (ends[low - 1] if low else 0))
            if held >= PASS_CHARS or (i == len(texts) - 1 and high == len(own)):
                for owner, ids in zip(owners, _sample_stretches(parts, np.array(firsts), keys[owners], pieces)):
                    found[owner].append(ids)
                owners, firsts, parts, held = [], [], [], 0
    return [ids[0] if len(ids) == 1 else np.concatenate(ids) for ids in found]


def _sample_stretches(
    stretches: list[list[str]], firsts: np.ndarray, keys: np.ndarray, pieces: Pieces
) -> list[np.ndarray]:
    """Piece ids for lists of stretches; ``firsts`` has the place in its text of each list's first."""
    sizes = np.fromiter(map(len, stretches), np.int64, len(stretches))
    which, distinct = pd.factorize(np.array([s for own in stretches for s in own], dtype=object))
    lengths = np.fromiter(map(len, distinct), np.int64, len(distinct))
    points = np.frombuffer("".join(distinct).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    # the space mark itself must not match a piece's space; hashes are over plain spaces
    ends = np.cumsum(lengths)
    left = np.repeat(ends, lengths) - np.arange(len(points))
    start, length, ids, log_p = pieces.edges(points, left)
    # a stretch of n characters has n + 1 nodes, so that neighbours share none
    source = start + np.repeat(np.arange(len(distinct), dtype=np.int32), lengths)[start]
    target = source + length
    depth = start + length - np.repeat((ends - lengths).astype(np.int32), lengths)[start]
    del length
    order = np.lexsort((target, depth))
    # one after the other, so that only one of the unsorted copies is held beside its sorted one
    source = source[order]
    target = target[order]
    ids = ids[order]
    log_p = log_p[order]
    start = start[order]
    depth = depth[order]
    del order
    forward = np.zeros(len(points) + len(distinct))
    levels = np.flatnonzero(np.r_[True, depth[1:] != depth[:-1]])
    nodes = np.flatnonzero(np.r_[True, target[1:] != target[:-1]])
    in_level = np.r_[np.searchsorted(nodes, levels), len(nodes)]
    weight = np.empty(len(source))
    for k, (low, high) in enumerate(zip(levels, np.r_[levels[1:], len(source)])):
        weight[low:high] = forward[source[low:high]] + log_p[low:high]
        own = nodes[in_level[k] : in_level[k + 1]]
        forward[target[own]] = np.logaddexp.reduceat(weight[low:high], own - low)
    del log_p, depth
    # probabilities of the pieces that end at one node add up to 1, so one running sum serves all
    weight -= forward[target]
    running = np.cumsum(np.exp(weight, out=weight), out=weight)
    rank = np.zeros(len(forward), np.int64)
    rank[target[nodes]] = np.arange(len(nodes))
    last = np.r_[nodes[1:], len(source)] - 1
    first_node = ends - lengths + np.arange(len(distinct))

    begins = np.cumsum(sizes) - sizes
    place = np.arange(len(which)) - np.repeat(begins - firsts, sizes)
    state = mixed(np.repeat(keys, sizes) + place.astype(np.uint64) * _STEP)
    active, node, drawn = np.arange(len(which)), (first_node + lengths)[which], []
    while len(active):
        state = mixed(state + _STEP)
        at = rank[node]
        # few pieces end at one place, so the drawn one is found by stepping through them
        drawn_at, edge, final = at + (state >> np.uint64(11)) * 2.0**-53, nodes[at], last[at]
        going = np.flatnonzero((running[edge] < drawn_at) & (edge < final))
        while len(going):
            edge[going] += 1
            now = edge[going]
            going = going[(running[now] < drawn_at[going]) & (now < final[going])]
        drawn.append((active, edge))
        node = source[edge]
        going = node != first_node[which[active]]
        active, node, state = active[going], node[going], state[going]
    owner = np.concatenate([a for a, _ in drawn])
    edge = np.concatenate([e for _, e in drawn])
    back = np.repeat(np.arange(len(drawn)), [len(a) for a, _ in drawn])
    order = np.lexsort((-back, owner))
    owner, edge = owner[order], edge[order]
    out, raw = ids[edge], ids[edge] < 0
    if raw.any():
        spelled = [chr(c).encode("utf-8", "surrogatepass") for c in points[start[edge[raw]]].tolist()]
        many = np.ones(len(out), np.int64)
        many[raw] = [len(b) for b in spelled]
        out, owner, raw = np.repeat(out, many), np.repeat(owner, many), np.repeat(raw, many)
        out[raw] = pieces.byte_ids[np.frombuffer(b"".join(spelled), np.uint8)]
    cuts = np.searchsorted(owner, begins[1:])
    return np.split(out.astype(np.int32), cuts)


def _sampled(texts: pd.Series, keys: pd.Series, pieces: Pieces, seed: int) -> pd.Series:
    seeds = mixed(keys.fillna(0).to_numpy(np.int64).view(np.uint64) * _STEP + np.uint64(seed + 1))
    out = np.full(len(texts), None, dtype=object)
    there = np.flatnonzero(texts.notna().to_numpy())
    for i, ids in zip(there, sample_pieces(texts.iloc[there].tolist(), seeds[there], pieces)):
        out[i] = ids
    return pd.Series(out)


def _spelled(ids: np.ndarray | None, raw: list[bytes]) -> str | None:
    return None if ids is None else b"".join([raw[i] for i in ids.tolist()])[1:].decode("utf-8", "surrogatepass")


def encode(text: Column, key: Column, model: bytes, seed: int = 0, sharpness: float = 1.0) -> Column:
    """Piece ids (array<int>) of a sampled segmentation of ``text``, drawn by ``seed`` and ``key``.

    ``key`` is a long.  A null text gives null and an empty text the piece for the leading
    space alone.
    """
    python_workers(SparkSession.active())

    @F.pandas_udf("array<int>")
    def sampled(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        pieces = _pieces(model, sharpness)
        for texts, keys in batches:
            yield _sampled(texts, keys, pieces, seed)

    return sampled(text, key)


def decode(pieces: Column, model: bytes) -> Column:
    """The exact text that piece ids were sampled from; null gives null."""
    python_workers(SparkSession.active())

    @F.pandas_udf("string")
    def joined(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        raw = _pieces(model, 1.0).raw
        for rows in batches:
            yield pd.Series([_spelled(ids, raw) for ids in rows], dtype=object)

    return joined(pieces)


def default_model() -> bytes:
    """The SentencePiece model in the folder that TOKENIZER_DIR names, read on the driver."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def with_sampled_pieces(docs: DataFrame, model: bytes, seed: int = 0, sharpness: float = 1.0) -> DataFrame:
    """``docs`` with pieces (array<int>), n_pieces and lossless (whether decoding gives the text back).

    Draws are seeded by doc_id; rows with a null id share the key 0.  A null text has null
    in all three.  Columns of ``docs`` with these names are replaced.
    """
    python_workers(docs.sparkSession)

    @F.pandas_udf("pieces array<int>, lossless boolean")
    def checked(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        pieces = _pieces(model, sharpness)
        for texts, keys in batches:
            found = _sampled(texts, keys, pieces, seed)
            same = [None if ids is None else _spelled(ids, pieces.raw) == text for ids, text in zip(found, texts)]
            yield pd.DataFrame({"pieces": found, "lossless": pd.Series(same, dtype=object)})

    return (
        docs.drop("pieces", "n_pieces", "lossless")
        .withColumn("_sampled", checked(F.col("text"), F.col("doc_id").cast("long")))
        .withColumns({
            "pieces": F.col("_sampled.pieces"),
            "n_pieces": F.when(F.col("_sampled.pieces").isNotNull(), F.size("_sampled.pieces")),
            "lossless": F.col("_sampled.lossless"),
        })
        .drop("_sampled")
    )


def sampled_document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """A sampled segmentation of every document, checked by decoding it."""
    return with_sampled_pieces(read_table(spark, data_dir, "documents"), default_model()).select(
        "doc_id", "pieces", "n_pieces", "lossless"
    )

"""Fingerprints that tell how much text two documents share, from prefix polynomial hashes.

The hash of a text's first i characters is a polynomial modulo a prime, so the hash of
any span follows from the hashes at its two ends.  Two spans are equal when their hashes
are, and the longest common extension of two places is found by binary search.

A fingerprint keeps the prefix hashes of a text at a few places only: at regular steps,
and at cuts that the 16 characters before them decide, so that they move with the text
when something is put in or taken out elsewhere.  Any two fingerprints can be compared
without their texts.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txrisk.llm.common import python_workers

#: Two primes under 2^31 and a base for each; together they give 62 bits.
PRIMES = np.array([[2147483647], [2147483629]], np.uint64)
BASES = (1_103_515_245, 1_566_083_941)
#: Characters that decide whether a text is cut after them; also the shortest common run that counts.
WINDOW = 16
#: Most cuts and most regular steps that a fingerprint keeps.
CUTS, STEPS = 24, 8
#: Cuts are this many characters apart on average, at least.
SPACING = 16

_HEAD = np.dtype([("length", "<u4"), ("cuts", "u1"), ("limit", "u1")])
_CUT = np.dtype([("at", "<u4"), ("rank", "u1")])


@lru_cache(maxsize=None)
def _table(size: int) -> tuple[np.ndarray, np.ndarray]:
    tables = []
    for bases in (BASES, [pow(b, -1, int(p)) for b, p in zip(BASES, PRIMES[:, 0])]):
        powers = np.ones((2, 1), np.uint64)
        while powers.shape[1] < size:
            step = [[pow(b, powers.shape[1], int(p))] for b, p in zip(bases, PRIMES[:, 0])]
            powers = np.hstack([powers, powers * np.array(step, np.uint64) % PRIMES])
        tables.append(powers)
    return tuple(tables)


def _powers(longest: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the bases and of their inverses, for texts of up to ``longest`` characters."""
    return _table(1 << max(16, int(longest).bit_length()))


class Prefixes:
    """Prefix hashes of one text at the ascending places ``at``; ``sums`` has a column for each."""

    def __init__(self, at: np.ndarray, sums: np.ndarray):
        self.at, self.sums = at, sums

    @classmethod
    def of(cls, text: str) -> Prefixes:
        """The hashes at every place of a text, 0 and its end included."""
        points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64) + np.uint64(1)
        sums = np.zeros((2, len(points) + 1), np.uint64)
        np.cumsum(points * _powers(len(points))[0][:, : len(points)] % PRIMES, axis=1, out=sums[:, 1:])
        return cls(np.arange(len(points) + 1), sums % PRIMES)

    def spans(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of the spans between two places each, given by their position in ``at``."""
        parts = (self.sums[:, end] + PRIMES - self.sums[:, start]) * _powers(self.at[-1])[1][:, self.at[start]] % PRIMES
        return parts[0] << np.uint64(31) | parts[1]

    def extension(self, start: int, other: Prefixes, other_start: int) -> int:
        """How many places the spans from two places stay equal; found by binary search."""
        low, high = 0, min(len(self.at) - start, len(other.at) - other_start) - 1
        while low < high:
            middle = (low + high + 1) // 2
            ends = [start + middle], [other_start + middle]
            same = self.at[ends[0]] - self.at[start] == other.at[ends[1]] - other.at[other_start]
            if same and self.spans([start], ends[0]) == other.spans([other_start], ends[1]):
                low = middle
            else:
                high = middle - 1
        return low


def _stride(length: int) -> int:
    """The smallest power of two that gives a text at most STEPS regular steps."""
    return 1 << (length // (STEPS + 1)).bit_length()


def fingerprint(text: str) -> str:
    """The fingerprint of a text as base64; equal texts have equal ones."""
    whole = Prefixes.of(text)
    length = len(whole.at) - 1
    cuts, ranks, limit = np.empty(0, np.int64), np.empty(0, np.int64), (1 << 31) // SPACING
    if length > WINDOW:
        window = (whole.sums[0, WINDOW:-1] + PRIMES[0] - whole.sums[0, : -WINDOW - 1]) % PRIMES[0]
        window = window * _powers(length)[1][0, : len(window)] % PRIMES[0]
        if len(window) > CUTS:  # the largest power of two below which at most CUTS hashes lie
            limit = min(limit, 1 << max(int(np.partition(window, CUTS)[CUTS]).bit_length() - 1, 0))
        cuts = np.flatnonzero(window < np.uint64(limit))
        ranks = np.frexp(window[cuts].astype(float))[1]
        cuts += WINDOW
    steps = np.arange(1, length // _stride(length) + 1) * _stride(length)
    head = np.array([(length, len(cuts), limit.bit_length() - 1)], _HEAD)
    kept = np.empty(len(cuts), _CUT)
    kept["at"], kept["rank"] = cuts, ranks
    sums = whole.sums[:, np.r_[length, steps, cuts]].astype("<u4")
    return base64.b64encode(head.tobytes() + kept.tobytes() + sums.tobytes()).decode()


class _Sketch:
    """A fingerprint read back."""

    def __init__(self, code: str):
        raw = base64.b64decode(code)
        length, cuts, self.limit = np.frombuffer(raw, _HEAD, 1)[0].tolist()
        kept = np.frombuffer(raw, _CUT, cuts, _HEAD.itemsize)
        sums = np.frombuffer(raw, "<u4", -1, _HEAD.itemsize + kept.nbytes).reshape(2, -1).astype(np.uint64)
        zero, own = np.zeros((2, 1), np.uint64), sums.shape[1] - cuts
        self.length, self.stride = length, _stride(length)
        self.steps = np.hstack([zero, sums[:, 1:own]])
        self.ranks = kept["rank"]
        self.cuts = Prefixes(np.r_[0, kept["at"], length].astype(np.int64), np.hstack([zero, sums[:, own:], sums[:, :1]]))

    def every(self, stride: int) -> Prefixes:
        """The regular steps that a text with this larger stride has too."""
        sums = self.steps[:, :: stride // self.stride]
        return Prefixes(np.arange(sums.shape[1]) * stride, sums)

    def below(self, limit: int) -> Prefixes:
        """The cuts that a fingerprint with this lower limit would have kept."""
        keep = np.r_[True, self.ranks <= limit, True]
        return Prefixes(self.cuts.at[keep], self.cuts.sums[:, keep])


def _shared(a: Prefixes, b: Prefixes) -> int:
    """Characters of ``a`` in runs of WINDOW or more that ``b`` has too."""
    if len(a.at) < 2 or len(b.at) < 2:
        return 0
    place = dict(zip(b.spans(np.arange(len(b.at) - 1), np.arange(1, len(b.at))).tolist(), range(len(b.at) - 1)))
    own = a.spans(np.arange(len(a.at) - 1), np.arange(1, len(a.at))).tolist()
    i = total = 0
    while i < len(own):
        run = a.extension(i, b, place[own[i]]) if own[i] in place else 0
        size = int(a.at[i + run] - a.at[i])
        total += size if size >= WINDOW else 0
        i += max(run, 1)
    return total


def likeness(one: str, other: str) -> float:
    """The part of the longer text that two fingerprints show to be shared, from 0 to 1.

    It counts the common start, or all common runs between cuts if they are longer.
    """
    if one == other:
        return 1.0
    a, b = _Sketch(one), _Sketch(other)
    stride = max(a.stride, b.stride)
    start = a.every(stride).extension(0, b.every(stride), 0) * stride
    limit = min(a.limit, b.limit)
    a_cuts, b_cuts = a.below(limit), b.below(limit)
    return max(start, min(_shared(a_cuts, b_cuts), _shared(b_cuts, a_cuts))) / max(a.length, b.length)


def with_fingerprints(docs: DataFrame, texts: list[str], keep: list[str]) -> DataFrame:
    """Columns ``keep`` of ``docs`` and, for each column in ``texts``, its <name>_fingerprint.

    A null text counts as empty.  Memory is bounded by one batch of texts and the longest text.
    """
    python_workers(docs.sparkSession)
    kept, size = docs.select(*keep), len(keep)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            made = [pa.array([fingerprint(t or "") for t in rows.column(size + i).to_pylist()], pa.string())
                    for i in range(len(texts))]
            yield pa.RecordBatch.from_arrays(rows.columns[:size] + made, names)

    names = keep + [f"{name}_fingerprint" for name in texts]
    schema = kept.schema
    for name in names[size:]:
        schema = schema.add(name, "string")
    given = [F.col(name) for name in keep] + [F.col(name).alias(f"_text_{i}") for i, name in enumerate(texts)]
    return docs.select(*given).mapInArrow(work, schema)


def fingerprint_likeness(one: Column, other: Column) -> Column:
    """``likeness`` of two fingerprint columns; null if either is null."""

    @F.pandas_udf("double")
    def compared(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([None if x is None or y is None else likeness(x, y) for x, y in zip(a, b)], dtype=float)

    return compared(one, other)

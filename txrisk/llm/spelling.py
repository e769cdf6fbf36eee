"""Group the spellings of a vocabulary that differ by one edit, by composing automata.

Two words one edit apart agree before and after it.  Words are dealt by the letters they
would share, so the work starts from the automaton state behind a common start (or, read
backwards, a common end).  There the minimal acceptor of the remaining letters is
composed with a one-edit transducer and with itself; its accepted pairs are the near
words.  Groups that stay large are dealt again by half of the letters still free, until
they are small or only one letter is free, so no group grows with the vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txrisk.llm.common import joined, python_workers, settled

LETTERS = r"[A-Za-zÀ-ÿ]+"
#: Words in a group that are not dealt again.
GROUP_WORDS = 2000


class Acceptor:
    """The minimal acyclic automaton of a list of words.

    States with the same endings are one state, so what two states share is worked out
    once for all words that lead to them.
    """

    def __init__(self, words: list[str]):
        self.states: list[tuple[bool, dict[str, int]]] = []
        self._register: dict[tuple, int] = {}
        self._common: dict[tuple[int, int], list[str]] = {}
        self._near: dict[int, list[tuple[str, str]]] = {}
        self.start = self._state(sorted(set(words)), 0)

    def _state(self, words: list[str], depth: int) -> int:
        final = len(words[0]) == depth
        branches: dict[str, list[str]] = {}
        for word in words[final:]:
            branches.setdefault(word[depth], []).append(word)
        arcs = {letter: self._state(own, depth + 1) for letter, own in branches.items()}
        key = (final, *arcs.items())
        if key not in self._register:
            self._register[key] = len(self.states)
            self.states.append((final, arcs))
        return self._register[key]

    def common(self, p: int, q: int) -> list[str]:
        """Endings that both states accept."""
        key = (p, q) if p < q else (q, p)
        if key not in self._common:
            (p_final, p_arcs), (q_final, q_arcs) = self.states[p], self.states[q]
            found = [""] if p_final and q_final else []
            for letter in p_arcs.keys() & q_arcs.keys():
                found += [letter + end for end in self.common(p_arcs[letter], q_arcs[letter])]
            self._common[key] = found
        return self._common[key]

    def near(self, state: int) -> list[tuple[str, str]]:
        """All pairs of endings of one state that are one edit apart, each once."""
        if state not in self._near:
            arcs = list(self.states[state][1].items())
            found = []
            for i, (letter, after) in enumerate(arcs):
                found += [(letter + a, letter + b) for a, b in self.near(after)]
                for other, other_after in arcs[:i]:  # the letter is replaced
                    found += [(letter + end, other + end) for end in self.common(after, other_after)]
                # the letter is deleted; of a run of equal letters, the last one
                found += [(letter + end, end) for end in self.common(after, state) if end[:1] != letter]
            self._near[state] = found
        return self._near[state]


def _near_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in batches:
        out = []
        for length, start, end, words in zip(*(rows.column(i).to_pylist() for i in range(4))):
            # read backwards when more letters are shared at the end, so that the start state is behind them
            step = 1 if start >= end else -1
            counts = {w["word"][::step]: w["n"] for w in words}
            shared = max(start, end)
            head = next(iter(counts))[:shared]
            automaton = Acceptor([w[shared:] for w in counts])
            for a, b in automaton.near(automaton.start):
                if min(len(a), len(b)) + shared == length:
                    a, b = head + a, head + b
                    out += [(a[::step], b[::step], counts[b]), (b[::step], a[::step], counts[a])]
        columns = list(zip(*out)) or [[], [], []]
        kinds = pa.string(), pa.string(), pa.int64()
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["word", "near", "near_n"])


def near_words(vocabulary: DataFrame) -> DataFrame:
    """Ordered pairs of words one inserted, deleted or replaced character apart.

    ``vocabulary`` has distinct words and their counts n.  Returns word, near and near_n
    (the count of ``near``), each pair in both directions.
    """
    python_workers(vocabulary.sparkSession)
    size = F.length("word")
    # a group holds words of one length and the next; the first ``start`` and the last ``end`` letters are shared
    rows = vocabulary.where("word <> ''").select("word", "n", F.explode(F.array(size, size - 1)).alias("length"))
    rows = rows.where("length > 0").select("word", "n", "length", F.lit(0).alias("start"), F.lit(0).alias("end"))
    keys = ["length", "start", "end", "head", "tail"]
    done = []
    while True:
        rows = rows.withColumns({"head": F.expr("left(word, start)"), "tail": F.expr("right(word, end)")})
        groups = settled(rows.groupBy(*keys).agg(F.count("*").alias("words")).where("words > 1"))
        free = F.col("length") - F.col("start") - F.col("end")
        large = (F.col("words") > GROUP_WORDS) & (free > 1)
        done.append(joined(rows, groups.where(~large), keys))
        again = groups.where(large)
        if again.isEmpty():
            break
        half = F.expr("(length - start - end) div 2")
        parts = F.array(
            F.struct((F.col("start") + half).alias("start"), F.col("end").alias("end")),
            F.struct(F.col("start").alias("start"), (F.col("length") - F.col("start") - half).alias("end")),
        )
        rows = joined(rows, again, keys).select("word", "n", "length", F.explode(parts).alias("part"))
        rows = settled(rows.select("word", "n", "length", "part.start", "part.end"))
    grouped = reduce(DataFrame.unionByName, done).groupBy(*keys).agg(F.collect_list(F.struct("word", "n")).alias("words"))
    pairs = grouped.select("length", "start", "end", "words").mapInArrow(_near_words, "word string, near string, near_n long")
    return pairs.distinct()


def spelling_variants(words: DataFrame, min_length: int = 5, least: int = 3, ratio: int = 2) -> DataFrame:
    """The words of a corpus with the more frequent spelling that each is a variant of.

    ``words`` has one row per occurrence, in column word; A-Z count as a-z.  Words with
    fewer than ``min_length`` characters or ``least`` occurrences are left out, and so are
    nulls.  A word's form is its most frequent near word (ties: the first in code-point
    order), if that is at least ``ratio`` times as frequent (2 or more).  Returns word,
    form, root (the last form reached, or the word itself), n, n_near and form_n.
    """
    vocabulary = words.where(F.length("word") >= min_length).groupBy(lower_ascii(F.col("word")).alias("word"))
    vocabulary = settled(vocabulary.agg(F.count("*").alias("n")).where(F.col("n") >= least))
    best = F.min(F.struct((-F.col("near_n")).alias("order"), F.col("near").alias("form"))).alias("best")
    near = near_words(vocabulary).groupBy("word").agg(F.count("*").alias("n_near"), best)
    found = vocabulary.join(near, "word", "left").withColumn("form_n", -F.col("best.order"))
    accepted = F.col("form_n") >= ratio * F.col("n")
    found = settled(found.select(
        "word", F.when(accepted, F.col("best.form")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(accepted, F.col("form_n")).alias("form_n"),
    ))
    roots = _last_forms(found.where("form is not null").select("word", F.col("form").alias("root")))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def _last_forms(links: DataFrame) -> DataFrame:
    """Follow each word's link to the end of its chain; every pass doubles the steps taken."""
    links = settled(links)
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if links.join(further, "root", "left_semi").isEmpty():
            return links
        links = settled(links.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")))


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z, and no other letter, in lower case."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def letter_runs(text: Column) -> Column:
    """All runs of letters of a text, as an array; a null text has none."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(LETTERS), F.lit(0))

"""Line-first quality rules: drop bad lines, then documents that lose too much text."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.llm.common import words
from txrisk.tables import read_table

SYMBOLS = r"[#*$%&|<>]"
#: A sentence end anywhere in the line, in Latin, Arabic, Indic or CJK punctuation.
SENTENCE_END = r"[.!?:;…。！？؟।](?=[\"'”’»)\]]*(\s|$))"
#: Phrases of a page's frame, in lower case; they mark short lines only.
BOILERPLATE = [
    "enable javascript", "accept cookies", "accept all cookies", "cookie policy", "cookie settings",
    "privacy policy", "terms of use", "terms and conditions", "all rights reserved",
    "subscribe to our newsletter", "sign in", "log in", "skip to content", "skip to main content",
    "back to top", "share on facebook", "share on twitter",
]
SHORT_LINE = 120
#: Characters a line needs for each symbol or separator, and for each run of exclamation marks.
CHARS_PER_SYMBOL = 30
CHARS_PER_SHOUT = 30
#: Part of a document's characters that may go with bad lines.
MOST_LOST = 0.5


def good_line(line: Column) -> Column:
    """Whether a line passes the punctuation, navigation, shouting and boilerplate rules.

    Blank lines pass: they carry layout, not text.
    """
    framed = F.lit(False)
    for phrase in BOILERPLATE:
        framed = framed | F.contains(F.lower(line), F.lit(phrase))
    return ~line.rlike(r"[^\x20\x09-\x0D]") | (
        line.rlike(SENTENCE_END)
        & (F.regexp_count(line, F.lit(SYMBOLS)) * CHARS_PER_SYMBOL <= F.length(line))
        & (~F.contains(line, F.lit("!!")) | (F.regexp_count(line, F.lit("!!+")) * CHARS_PER_SHOUT <= F.length(line)))
        & ~((F.length(line) < SHORT_LINE) & framed)
    )


def _window_is(step: int) -> Callable[[Column, Column], Column]:
    """Whether the sorted window ``step`` places on has the same three words."""
    def same(w: Column, i: Column) -> Column:
        other = F.get("_windows", i + step)
        return F.coalesce((other["0"] == w["0"]) & (other["1"] == w["1"]) & (other["2"] == w["2"]), F.lit(False))
    return same


def quality_report(docs: DataFrame) -> DataFrame:
    """Every document with its cleaned text, line and word measures, and a verdict.

    Adds to ``docs``:

    - clean_text: the text without its bad lines (null stays null)
    - n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words (long), measured on
      the whole original text; a null text counts as empty
    - base_failed: under 50 words, or more than half of the words in repeated windows
    - kept: not base_failed, and the bad lines hold at most half of the characters

    Columns of ``docs``
    with one of these names are replaced.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    made = ["clean_text", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    split = docs.drop(*made).withColumns({"_words": words(F.col("text")), "_lines": F.split(text, "\n")})
    n_windows = F.greatest(F.size("_words") - 2, F.lit(0))
    counted = split.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)).cast("long"),
        "_worded": F.filter("_lines", lambda line: line.rlike(r"[^\x20\x09-\x0D]")),
        "_good": F.filter("_lines", good_line),
        # the words of every window and its place, equal windows side by side
        "_windows": F.sort_array(
            F.arrays_zip(
                F.slice("_words", 1, n_windows),
                F.slice("_words", 2, n_windows),
                F.slice("_words", 3, n_windows),
                F.slice(F.sequence(F.lit(0), F.size("_words")), 1, n_windows),
            )
        ),
    })
    measured = counted.withColumns({
        "n_dup_lines": (F.size("_worded") - F.size(F.array_distinct("_worded"))).cast("long"),
        "clean_text": F.when(F.col("text").isNotNull(), F.array_join("_good", "\n")),
        "_at": F.sort_array(
            F.transform(
                F.filter("_windows", lambda w, i: _window_is(-1)(w, i) | _window_is(1)(w, i)),
                lambda w: w["3"],
            )
        ),
    })
    # a window adds three words, less those that the previous repeated window covers
    n_repeat = F.aggregate(
        F.transform("_at", lambda p, i: F.least(F.lit(3), p - F.coalesce(F.get("_at", i - 1), F.lit(-3)))),
        F.lit(0).cast("long"),
        lambda total, n: total + n,
    )
    judged = (
        measured.withColumn("n_repeat_words", n_repeat)
        .withColumn(
            "base_failed",
            (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")),
        )
        .withColumn(
            "kept",
            ~F.col("base_failed")
            & (F.length(text) - F.length(F.coalesce("clean_text", F.lit(""))) <= MOST_LOST * F.length(text)),
        )
    )
    # a generator of one row: filters on the verdict stay above it instead of repeating all rules below
    return judged.select(*split.drop("_words", "_lines").columns, F.inline(F.array(F.struct(*made))))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return quality_report(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )

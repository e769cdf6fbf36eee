"""Find leaked secrets: fixed formats, and strings that look random to a character model.

Two first-order Markov models over characters, one of random strings and one of
ordinary identifiers, score each long run of key-like characters.  The log-likelihood
ratio of the two decides.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.llm.common import bound
from txrisk.tables import read_table

#: Fixed formats in the order that breaks ties: name, pattern, checked group, its least length.
FORMATS = [
    ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    ("access", r"AKIA[A-Z0-9]+", 0, 18),
    ("hex", r"[0-9a-f]+", 0, 16),
]
#: Quick tests that any text with a span of the format passes.
HINTS = {
    "assign": r"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]",
    "access": r"AKIA[A-Z0-9]{14}",
    "hex": r"[0-9a-f]{16}",
}
RANDOM = "random"
#: Runs that the character models judge.
CANDIDATE = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}"
#: Words that stand for ordinary identifiers in training.
IDENTIFIER = r"^[A-Za-z_]{12,}$"
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-"
NO_SPANS = "cast(array() as array<struct<start:int,kind_order:int,end:int,kind:string,value:string>>)"
#: A run is random when its log-likelihood ratio exceeds this many nats.
LEAST_RATIO = math.log(1e6)


def format_spans(text: Column, kind: str, pattern: str, group: int, least: int, order: int) -> Column:
    """Leftmost non-overlapping matches as structs (start, kind_order, end, kind, value).

    Positions count code points, end exclusive.  Matches whose ``group`` is shorter
    than ``least`` are dropped after matching, so they still hide what they cover.
    """
    made = F.arrays_zip(
        F.transform(F.split(text, pattern, -1), lambda piece: F.length(piece)).alias("gap"),
        F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda m: F.length(m)).alias("size"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"),
    )
    start = F.aggregate(
        made,
        F.struct(
            F.lit(0).alias("at"),
            F.expr(NO_SPANS).alias("found"),
        ),
        lambda state, m: F.struct(
            (state["at"] + m["gap"] + F.coalesce(m["size"], F.lit(0))).alias("at"),
            F.when(
                F.length(m["value"]) >= least,
                F.concat(
                    state["found"],
                    F.array(
                        F.struct(
                            (state["at"] + m["gap"]).alias("start"),
                            F.lit(order).alias("kind_order"),
                            (state["at"] + m["gap"] + m["size"]).alias("end"),
                            F.lit(kind).alias("kind"),
                            m["value"].alias("value"),
                        )
                    ),
                ),
            )
            .otherwise(state["found"])
            .alias("found"),
        ),
        lambda state: state["found"],
    )
    return start


def _hex_pattern(kind: str, pattern: str, least: int) -> str:
    """Runs of one character class match whole, so the least length can join the pattern."""
    return pattern[:-1] + "{%d,}" % least if kind == "hex" else pattern


def _may_have(text: Column, kind: str) -> Column:
    found = text.rlike(HINTS[kind])
    return (F.contains(text, F.lit(":")) | F.contains(text, F.lit("="))) & found if kind == "assign" else found


def base_spans(text: Column) -> Column:
    """All fixed-format spans of a text, by start, then in the order of ``FORMATS``."""
    found = [
        F.when(
            _may_have(text, kind),
            format_spans(text, kind, _hex_pattern(kind, pattern, least), group, least, order),
        ).otherwise(F.expr(NO_SPANS))
        for order, (kind, pattern, group, least) in enumerate(FORMATS)
    ]
    return F.sort_array(F.concat(*found))


def transitions(samples: DataFrame) -> str:
    """Fit both models; the result is a JSON array of log-likelihood ratios per character pair.

    ``samples`` has columns value (string) and is_random (boolean), one row per labelled
    string.  Characters outside ``ALPHABET`` are skipped.  Counts cover every row; only
    the pair table, at most ``len(ALPHABET)`` squared per class, leaves the cluster.
    An absent class gets the uniform model.
    """
    n = len(ALPHABET)
    counts = (
        samples.where(F.length("value") > 1)
        .select("is_random", F.explode(F.expr("transform(sequence(1, length(value) - 1), i -> substr(value, i, 2))")).alias("pair"))
        .groupBy("is_random", "pair")
        .count()
        .select(
            "is_random",
            F.instr(F.lit(ALPHABET), F.substring("pair", 1, 1)).alias("a"),
            F.instr(F.lit(ALPHABET), F.substring("pair", 2, 1)).alias("b"),
            "count",
        )
        .where("a > 0 and b > 0")
        .collect()
    )
    pairs = {True: [[0] * n for _ in range(n)], False: [[0] * n for _ in range(n)]}
    for row in counts:
        pairs[row["is_random"]][row["a"] - 1][row["b"] - 1] += row["count"]

    def log_p(table: list[list[int]]) -> list[float]:
        # rare pairs fall back on how common the second character is
        total = sum(map(sum, table))
        single = [(sum(row[b] for row in table) + 1) / (total + n) for b in range(n)]
        return [math.log((row[b] + n * single[b]) / (sum(row) + n)) for row in table for b in range(n)]

    ratios = [r - o for r, o in zip(log_p(pairs[True]), log_p(pairs[False]))]
    return json.dumps([round(r, 5) for r in ratios])


def randomness(value: Column, model: str) -> Column:
    """Log-likelihood ratio (random over ordinary) of a string, in nats."""
    ratios = F.from_json(F.lit(model), "array<double>")
    n = len(ALPHABET)
    codes = F.transform(F.split(value, ""), lambda c: F.instr(F.lit(ALPHABET), c))
    return bound(
        F.filter(codes, lambda c: c > 0),
        lambda known: F.aggregate(
            F.transform(known, lambda c, i: F.coalesce(F.get(ratios, (F.get(known, i - 1) - 1) * n + c - 1), F.lit(0.0))),
            F.lit(0.0),
            lambda total, r: total + r,
        ),
    )


def labelled_samples(docs: DataFrame) -> DataFrame:
    """Training strings from a corpus: values in fixed-format spans against ordinary identifiers.

    Values must mix letters and digits: digits alone are card and account numbers, and
    letters alone may be words.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.select(
        F.explode(
            F.concat(
                F.transform(
                    F.filter(base_spans(text), lambda s: s["value"].rlike("[0-9]") & s["value"].rlike("[A-Za-z]")),
                    lambda s: F.struct(s["value"].alias("value"), F.lit(True).alias("is_random")),
                ),
                F.transform(
                    F.filter(F.split(text, " "), lambda w: (F.octet_length(w) >= 12) & w.rlike(IDENTIFIER)),
                    lambda v: F.struct(v.alias("value"), F.lit(False).alias("is_random")),
                ),
            )
        ).alias("sample")
    ).select("sample.*")


def find_secrets(docs: DataFrame, model: str) -> DataFrame:
    """Every document with its secret spans.

    Adds ``base`` (fixed-format spans) and ``spans`` (those, and runs that ``model`` finds
    random and no base span touches), arrays of structs with start, kind_order, end, kind
    and value, by start.  A null or empty text has no spans.  Columns of ``docs`` with
    these names are replaced.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    judged = F.when(
        text.rlike(CANDIDATE),
        F.filter(
            format_spans(text, RANDOM, CANDIDATE, 0, 0, len(FORMATS)),
            lambda s: (randomness(s["value"], model) > LEAST_RATIO)
            & ~F.exists("base", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])),
        ),
    ).otherwise(F.expr(NO_SPANS))
    return (
        docs.drop("base", "spans")
        .withColumn("base", base_spans(text))
        .withColumn("spans", F.sort_array(F.concat("base", judged)))
    )


def redact(text: Column, spans: Column) -> Column:
    """The text with every span replaced by ``[SECRET]``; overlapping spans become one."""
    state = F.aggregate(
        spans,
        F.struct(F.lit(0).alias("at"), F.lit("").alias("done")),
        lambda s, span: F.struct(
            F.greatest(s["at"], span["end"]).alias("at"),
            F.when(
                span["start"] >= s["at"],
                F.concat(s["done"], F.substring(text, s["at"] + 1, span["start"] - s["at"]), F.lit("[SECRET]")),
            )
            .otherwise(s["done"])
            .alias("done"),
        ),
        lambda s: F.concat(s["done"], F.substring(text, s["at"] + 1, F.length(text))),
    )
    return F.when(text.isNotNull(), state)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts per fixed format, their digest, and all spans."""
    docs = read_table(spark, data_dir, "documents")
    model = transitions(labelled_samples(docs))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return find_secrets(docs, model).select(
        "doc_id",
        *[count(kind) for kind, *_ in FORMATS],
        F.sha2(_listed(F.col("base")), 256).alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"),
    )

"""Shared pieces of the corpus operators: word splitting, checkpoints and safe column names."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.tables import shared_dir, ship_package

#: Characters that separate words: space, tab, newline, vertical tab, form feed, return.
WORD_SEPARATORS = r"[\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """The words of a text as an array; a null text has none."""
    parts = F.split(F.coalesce(text, F.lit("")), WORD_SEPARATORS)
    return F.filter(parts, lambda w: w != "")


#: Most bytes of text that Spark hands to a Python worker at once.
BATCH_BYTES = 8 << 20


def python_workers(spark: SparkSession) -> None:
    """Ready the session for stages that run this package in Python workers.

    Ships the package and lowers the session's limit on the bytes of an Arrow batch, so
    that a worker's memory doesn't depend on how long the texts are.
    """
    ship_package(spark)
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    limit = int(spark.conf.get(name).rstrip("b"))
    if limit <= 0 or limit > BATCH_BYTES:
        spark.conf.set(name, str(BATCH_BYTES))


def settled(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder, its lineage cut."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


#: Most rows of a table that is sent whole to every task.
BROADCAST_ROWS = 200_000


def joined(large: DataFrame, small: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """``large`` joined with ``small``, sent to every task only after its rows were counted.

    ``small`` should be a settled table of narrow rows.  Above ``BROADCAST_ROWS`` rows
    Spark's shuffled join takes over, which splits hot keys itself.
    """
    few = small.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS
    return large.join(F.broadcast(small) if few else small, keys, how)


#: Bits of a ``hash_filter``, as a power of two: 8 MB, however many hashes it holds.
FILTER_BITS = 26


#: Bits of a filter that one row holds on the way to the driver, as a power of two.
_BLOCK_BITS = 19


def _filter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    blocks: dict[int, np.ndarray] = {}
    for rows in batches:
        places = rows.column("place").to_numpy()
        for block in np.unique(places >> _BLOCK_BITS).tolist():
            bits = blocks.setdefault(block, np.zeros(1 << _BLOCK_BITS, bool))
            bits[places[places >> _BLOCK_BITS == block] & (1 << _BLOCK_BITS) - 1] = True
    packed = [np.packbits(bits, bitorder="little").tobytes() for bits in blocks.values()]
    columns = [pa.array(list(blocks), pa.int64()), pa.array(packed, pa.binary())]
    yield pa.RecordBatch.from_arrays(columns, ["block", "bits"])


def hash_filter(hashes: DataFrame) -> np.ndarray:
    """A table of fixed size that tells which hashes may be in the one long column of ``hashes``."""
    python_workers(hashes.sparkSession)
    place = F.col(hashes.columns[0]).bitwiseAND(F.lit((1 << FILTER_BITS) - 1)).alias("place")
    dealt = hashes.select(place).repartition(F.shiftright("place", _BLOCK_BITS))
    out = np.zeros(1 << FILTER_BITS - 6, np.uint64)
    words = 1 << _BLOCK_BITS - 6
    for row in dealt.mapInArrow(_filter_blocks, "block long, bits binary").collect():
        out[row["block"] * words : (row["block"] + 1) * words] = np.frombuffer(row["bits"], np.uint64)
    return out


def may_hold(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which unsigned hashes a filter may hold; none that it holds is missed."""
    place = hashes & np.uint64((1 << FILTER_BITS) - 1)
    return bits[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1) > 0


def ids_identify_rows(docs: DataFrame) -> bool:
    """Whether every row has a doc_id of its own."""
    ids = docs.select(F.col("doc_id").cast("long").alias("doc_id")).groupBy("doc_id").count()
    return ids.where("doc_id is null or count > 1").isEmpty()


def numbered(docs: DataFrame) -> DataFrame:
    """``docs``, settled, with a unique long _row in the order of doc_id; rows without an id come last."""
    order = F.col("doc_id").cast("long").asc_nulls_last(), F.xxhash64("text")
    return settled(docs.orderBy(*order).withColumn("_row", F.monotonically_increasing_id()))

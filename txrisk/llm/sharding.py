"""Cut a corpus into contiguous shards of nearly equal byte size.

Rows are range-partitioned by id.  Each partition's byte total gives the
partition's place in one global prefix sum, and the sum is cut at equal targets,
so no task ever sees more than its own range of ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from txrisk.llm.common import settled
from txrisk.tables import read_table


def shard_positions(docs: DataFrame, shards: int) -> DataFrame:
    """Shard and slot of every document, in id order.

    Returns doc_id, size (UTF-8 bytes of the text plus one separator; a null text
    counts as empty), text_crc32, shard (0 to ``shards`` - 1) and slot (position in
    the shard from 0, without gaps).  A document goes to the shard its middle byte
    falls in, so shard sizes differ from the mean by at most one document.  Null
    ids come first, and equal rows are interchangeable.  An empty table gives no rows.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    order = ["doc_id", "text_crc32", "size"]
    rows = settled(
        docs.select(
            "doc_id",
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"),
        )
        .repartitionByRange(*order)
        .withColumn("_part", F.spark_partition_id())
    )
    # one row per partition: a table as small as the number of tasks
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    offsets = (
        rows.groupBy("_part")
        .agg(F.sum("size").alias("_bytes"), F.count("*").alias("_rows"))
        .select(
            "_part",
            F.coalesce(F.sum("_bytes").over(before), F.lit(0)).alias("_bytes_before"),
            F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_rows_before"),
            F.sum("_bytes").over(everything).alias("_total"),
        )
    )
    inside = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    placed = (
        rows.withColumn("_end", F.sum("size").over(inside))
        .withColumn("_nth", F.count(F.lit(1)).over(inside))
        .join(F.broadcast(offsets), "_part")
        .withColumn("_middle", F.col("_bytes_before") + F.col("_end") - F.col("size") / 2)
        .withColumn("shard", F.floor(F.col("_middle") * shards / F.col("_total")).cast("int"))
        .withColumn("_index", F.col("_rows_before") + F.col("_nth") - 1)
    )
    firsts = placed.groupBy("shard").agg(F.min("_index").alias("_first"))
    return placed.join(F.broadcast(firsts), "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("_index") - F.col("_first")).alias("slot")
    )


def write_shards(docs: DataFrame, positions: DataFrame, path: str) -> None:
    """Write the documents as one Parquet folder per shard (``shard=N``), in slot order.

    Every column of ``docs`` is written; ids must be unique.
    """
    place = positions.select(F.col("doc_id").alias("_id"), F.col("shard").alias("_shard"), F.col("slot").alias("_slot"))
    (
        docs.join(place, docs["doc_id"].eqNullSafe(place["_id"]))
        .repartitionByRange("_shard", "_slot")
        .sortWithinPartitions("_shard", "_slot")
        .withColumnRenamed("_shard", "shard")
        .drop("_id", "_slot")
        .write.partitionBy("shard")
        .parquet(path)
    )


def balanced_byte_shards(spark: SparkSession, data_dir: str, shards: int = 16) -> DataFrame:
    """Shard of every document under the ``bytes`` law: near-equal bytes per shard."""
    return shard_positions(read_table(spark, data_dir, "documents"), shards).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )

"""Clean a document corpus for language-model training, stage by stage.

Each stage takes all documents the previous one kept and is written as Parquet, so a lost
executor costs at most one stage.  All stages but the last return the columns of the
documents table.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.llm.common import ids_identify_rows, numbered
from txrisk.llm.decontamination import contaminated
from txrisk.llm.lines import without_near_lines
from txrisk.llm.quality import quality_report
from txrisk.llm.sampling import default_model, with_sampled_pieces
from txrisk.llm.simhash import near_duplicates
from txrisk.tables import read_table, run_dir


def _with_text(docs: DataFrame, text: str, columns: list[str]) -> DataFrame:
    """``docs`` with column ``text`` as its text and the character count brought up to date."""
    docs = docs.withColumn("text", F.col(text))
    if "n_chars" in columns:
        kind = docs.schema["n_chars"].dataType
        docs = docs.withColumn("n_chars", F.length("text").cast(kind))
    return docs.select(*columns)


def _row_by_row(stage: Callable) -> Callable:
    """``stage`` for any doc_id: where ids are null or repeat, each row gets a number for the time of the stage."""

    @wraps(stage)
    def work(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        if ids_identify_rows(docs):
            return stage(spark, docs, sf_dir)
        rows = numbered(docs)
        kept = stage(spark, rows.withColumn("doc_id", F.col("_row")).drop("_row"), sf_dir)
        return kept.withColumnRenamed("doc_id", "_row").join(rows.select("_row", "doc_id"), "_row").select(*docs.columns)

    return work


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, and bad lines from the others."""
    return _with_text(quality_report(docs).where("kept"), "clean_text", docs.columns)


@_row_by_row
def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one line of each near-duplicate group; documents left without any line go."""
    cleaned = without_near_lines(docs).where("n_removed < n_lines or n_lines = 0")
    return _with_text(cleaned, "text", docs.columns)


@_row_by_row
def near_document_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group."""
    firsts = near_duplicates(docs).where("doc_id = component_id").select("doc_id")
    return docs.join(firsts, "doc_id", "left_semi")


@_row_by_row
def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    leaks = contaminated(docs, read_table(spark, sf_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti")


def segmentation(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add a sampled segmentation of each text, checked by decoding it."""
    return with_sampled_pieces(docs, default_model())


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near-duplicate documents", near_document_dedup),
    ("benchmark decontamination", decontamination),
    ("sampled segmentation", segmentation),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; returns the result of the last."""
    docs = read_table(spark, sf_dir, "documents")
    folder = run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

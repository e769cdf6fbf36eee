"""The live model of a job: a small append-only table of promotions.

A model is saved in a folder of its own first and promoted by one more row in the
table, so a reader finds either the old model or a complete new one.  Nothing that an
earlier promotion wrote is ever changed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from txrisk.operators.scoring import PipelineScorer


@dataclass
class LiveModel:
    """Version and path of the model in use."""

    version: int
    path: str


class ModelRegistry:
    """Promotions under ``folder``, in a table (version, path, promoted_at)."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.table = spark, f"{folder}/promotions"

    def live(self) -> LiveModel | None:
        """The model promoted last, or None before the first promotion."""
        try:
            row = self.spark.read.parquet(self.table).orderBy(F.desc("version")).first()
        except AnalysisException as error:
            if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                raise
            return None
        return row and LiveModel(row["version"], row["path"])

    def load(self) -> PipelineScorer:
        """The live model, ready to score."""
        live = self.live()
        if live is None:
            raise LookupError(f"no model was promoted in {self.table}")
        return PipelineScorer.load(self.spark, live.path)

    def promote(self, path: str) -> LiveModel:
        """Make the complete model saved at ``path`` the live one."""
        live = self.live()
        new = LiveModel(live.version + 1 if live else 1, path)
        row = self.spark.createDataFrame([(new.version, path)], "version int, path string")
        row.withColumn("promoted_at", F.current_timestamp()).coalesce(1).write.mode("append").parquet(self.table)
        return new

    def promote_if_better(self, path: str, auc: float | None, live_auc: float | None) -> bool:
        """Promote only a strictly higher AUC; on a tie or a missing AUC the live model stays."""
        better = auc is not None and live_auc is not None and auc > live_auc
        if better:
            self.promote(path)
        return better

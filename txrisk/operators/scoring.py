"""Scoring: dictionaries + forest applied to transactions, batch or stream.

``PipelineScorer`` wraps an MLlib ``PipelineModel`` (indexers, assembler, random forest),
trained here or put together from stored tables.  It takes rows that already carry the row
features and are usable, and adds the slots, ``fraud_probability`` and ``prediction``.
Nothing here keeps state between rows, so the same call scores a static DataFrame or a
streaming one.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.operators import dictionaries as dicts
from txrisk.operators import forest
from txrisk.operators.assembly import split_usable, vector_assembler
from txrisk.functions.features import with_row_features
from txrisk.schema import ALERT_THRESHOLD, DECISION_THRESHOLD, FEATURE_COLS, SLOT_COLS
from txrisk.tables import run_dir


def prediction_of(probability: str | Column = "fraud_probability",
                  threshold: float = DECISION_THRESHOLD) -> Column:
    """1.0 when the fraud probability is strictly above ``threshold``, else 0.0."""
    p = F.col(probability) if isinstance(probability, str) else probability
    return F.when(p > F.lit(threshold), F.lit(1.0)).when(p.isNotNull(), F.lit(0.0))


def verdict_of(probability: str | Column = "fraud_probability",
               threshold: float = ALERT_THRESHOLD) -> Column:
    """'alert' strictly above ``threshold``, 'safe' at or below it, null for null."""
    p = F.col(probability) if isinstance(probability, str) else probability
    return F.when(p > F.lit(threshold), F.lit("alert")).when(p <= F.lit(threshold), F.lit("safe"))


@dataclass
class PipelineScorer:
    """An MLlib pipeline: the two dictionaries, the assembler and a random forest."""

    model: PipelineModel

    @classmethod
    def from_tables(cls, category_labels: DataFrame, forest_nodes: DataFrame) -> "PipelineScorer":
        """A model stored as a table of dictionary labels and a table of forest nodes."""
        labels = dicts.saved_dictionaries(category_labels, ("transaction_type", "device_id"))
        encoders = [dicts.encoder(values, column) for column, values in labels.items()]
        trees = forest.mllib_forest(forest_nodes, f"{run_dir(forest_nodes.sparkSession, 'stored_forest')}/forest")
        return cls(PipelineModel(stages=[*encoders, vector_assembler(), trees]))

    @property
    def forest(self) -> RandomForestClassificationModel:
        return self.model.stages[-1]

    def encode(self, df: DataFrame) -> DataFrame:
        """Add the two encoded categories."""
        return dicts.encode(df, *self.model.stages[:2])

    def score(self, usable: DataFrame, only_where: Column | None = None, leaves: bool = False) -> DataFrame:
        """Add slots f0..f9, ``fraud_probability`` and ``prediction``.

        The probability is the mean fraud share of the leaves that a row falls into.
        With ``only_where``, rows failing it keep every column but get no slots and no
        score.  The model sees zeros for them, since it refuses missing values.  With
        ``leaves``, an array of the leaf in each tree is added too.
        """
        scorable = F.lit(True) if only_where is None else F.coalesce(only_where, F.lit(False))
        encoded = {"transaction_type_indexed", "device_id_indexed"}
        rows = usable.select(
            F.struct(*usable.columns).alias("_row"), scorable.alias("_scorable"), "transaction_type", "device_id",
            *[F.when(scorable, F.col(c)).otherwise(F.lit(0)).alias(c) for c in FEATURE_COLS if c not in encoded],
        )
        model = self.model
        if leaves:
            model = PipelineModel(stages=[*model.stages[:-1], model.stages[-1].copy({model.stages[-1].leafCol: "_leaves"})])
        slots, known = vector_to_array("features"), F.col("_scorable")
        share = vector_to_array("rawPrediction")[1] / F.lit(float(self.forest.getNumTrees))
        scores = [F.when(known, share).alias("fraud_probability")]
        if leaves:
            scores.append(vector_to_array("_leaves").cast("array<int>").alias("leaves"))
        # The scores leave through a generator, so that a later filter on them (alerts
        # only, say) stays above the forest and doesn't score the rows a second time.
        return model.transform(rows).select(
            "_row.*",
            *sorted(encoded, reverse=True),
            *[F.when(known, slots[i]).alias(s) for i, s in enumerate(SLOT_COLS)],
            F.inline(F.array(F.struct(*scores))),
        ).withColumn("prediction", prediction_of())

    def save(self, path: str) -> None:
        """Save the pipeline, replacing ``path``."""
        self.model.write().overwrite().save(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PipelineScorer":
        return cls(PipelineModel.load(path))


def score_transactions(scorer, raw: DataFrame, require_id: bool = False,
                       require_label: bool = False, leaves: bool = False) -> tuple[DataFrame, DataFrame]:
    """Derive row features, set aside unusable rows, score the rest.

    Returns (scored rows, rejected rows with a reason).
    """
    featured = with_row_features(raw)
    usable, rejects = split_usable(featured, require_id=require_id, require_label=require_label)
    return scorer.score(usable, leaves=leaves), rejects

"""Category dictionaries: fit by frequency, keep the most frequent, encode.

A dictionary maps each kept label to an index 0, 1, 2, ... by descending
frequency, ties broken by binary string order.  Null and unlisted values
encode to the dictionary's size (the unknown index).  Encoding uses Spark's
``StringIndexerModel`` so the indexes carry nominal ML metadata and the forest
treats the slot as categorical.
"""

from __future__ import annotations

from pyspark.ml.feature import StringIndexerModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txrisk.tables import shared_dir

# Upper bound on the labels of a dictionary that becomes part of a model; they are
# gathered on the driver, so their number is checked first.
MAX_LABELS = 100_000


def label_counts(df: DataFrame, column: str) -> DataFrame:
    """Rows per distinct non-null value (partial aggregation before the shuffle)."""
    return (
        df.select(F.col(column).cast("string").alias("label"))
        .where(F.col("label").isNotNull())
        .groupBy("label")
        .agg(F.count(F.lit(1)).alias("frequency"))
    )


def ranked(rows: DataFrame, order: list[Column], name: str) -> DataFrame:
    """Add each row's place in ``order``, from 0, without sorting in one task.

    Rows are range-partitioned; a table with one row per partition says how many
    rows come before each.
    """
    shared_dir(rows.sparkSession)
    parts = rows.repartitionByRange(*order).withColumn("_part", F.spark_partition_id()).checkpoint()
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.groupBy("_part").count().select(
        "_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before")
    )
    inside = F.row_number().over(Window.partitionBy("_part").orderBy(*order))
    return (
        parts.withColumn("_nth", inside)
        .join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_before") + F.col("_nth") - 1).cast("int"))
        .drop("_part", "_nth", "_before")
    )


def fit_dictionary(df: DataFrame, column: str, cap: int | None = None) -> DataFrame:
    """Fit a dictionary over ``column``: (label, frequency, label_index).

    With a cap only the ``cap`` most frequent labels are kept; they are picked
    by a distributed top-k (each partition keeps its best ``cap``), so no more
    than ``cap`` rows per partition ever meet.  A kept label has the index it
    would have without the cap.  Without a cap there is one row per distinct
    value, however many there are.
    """
    counts = label_counts(df, column)
    order = [F.desc("frequency"), F.asc("label")]
    if cap is None:
        return ranked(counts, order, "label_index").select("label", "frequency", "label_index")
    place = (F.row_number().over(Window.orderBy(*order)) - 1).cast("int")
    return counts.orderBy(*order).limit(cap).withColumn("label_index", place)


def dictionary_labels(dictionary: DataFrame, max_labels: int = MAX_LABELS) -> list[str]:
    """The labels of a fitted dictionary in index order, checked for size."""
    rows = (
        dictionary.select("label", "label_index")
        .distinct()
        .orderBy("label_index")
        .limit(max_labels + 1)
        .collect()
    )
    if len(rows) > max_labels:
        raise ValueError(f"dictionary holds more than {max_labels} labels; set a cap")
    indexes = [r["label_index"] for r in rows]
    if indexes != list(range(len(rows))):
        raise ValueError("dictionary indexes must run 0, 1, 2, ... without gaps")
    return [r["label"] for r in rows]


def saved_dictionaries(category_labels: DataFrame, names: tuple[str, ...],
                       max_labels: int = MAX_LABELS) -> dict[str, list[str]]:
    """Labels in index order of several stored dictionaries, gathered in one pass
    and checked for size and gap-free indexes."""
    rows = (
        category_labels.where(F.col("dictionary").isin(*names))
        .select("dictionary", "label_index", "label")
        .distinct()
        .limit(len(names) * max_labels + 1)
        .collect()
    )
    if len(rows) > len(names) * max_labels:
        raise ValueError(f"stored dictionaries hold more than {max_labels} labels each")
    out = {}
    for name in names:
        pairs = sorted((r["label_index"], r["label"]) for r in rows if r["dictionary"] == name)
        if [i for i, _ in pairs] != list(range(len(pairs))):
            raise ValueError(f"dictionary {name} indexes must run 0, 1, 2, ... without gaps")
        out[name] = [label for _, label in pairs]
    return out


def encoder(labels: list[str], input_col: str, output_col: str | None = None) -> StringIndexerModel:
    """A ``StringIndexerModel`` over fixed labels; unknown and null give ``len(labels)``."""
    return StringIndexerModel.from_labels(
        labels,
        inputCol=input_col,
        outputCol=output_col or f"{input_col}_indexed",
        handleInvalid="keep",
    )


def encode(df: DataFrame, *models: StringIndexerModel) -> DataFrame:
    """Apply dictionary encoders in turn."""
    for model in models:
        df = model.transform(df)
    return df

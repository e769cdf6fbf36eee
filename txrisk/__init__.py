"""Fraud scoring for payment transactions on Spark.

The package prepares raw payment tables, derives the ten model features,
fits category dictionaries, trains and evaluates a random forest, and scores
tables and message streams with one saved model.  Every function takes and
returns DataFrames (or Columns); the caller owns the SparkSession.
"""

__all__ = ["schema", "tables"]

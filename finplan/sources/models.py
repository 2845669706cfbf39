"""Model tables: one row per series and model family, saved as Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def save_models(models: DataFrame, path: str) -> None:
    """Write a model table to ``path``, replacing earlier contents."""
    models.write.mode("overwrite").parquet(path)


def load_models(spark: SparkSession, path: str) -> DataFrame:
    """Read a model table written by :func:`save_models`."""
    return spark.read.parquet(path)

"""The typed index saved as a table, lossless for any file name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_index_table(index: DataFrame, path: str) -> None:
    """Saves ``word, postings array<struct<file, lines>>`` as Parquet; fails if ``path`` exists."""
    index.write.mode("errorifexists").parquet(path)


def read_index_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)

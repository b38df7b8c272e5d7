"""Index blocks saved so that one word can be read without the rest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Bytes of a row group: what a reader of one word reads at least.
ROW_GROUP_BYTES = 4 << 20


def write_index_blocks(blocks: DataFrame, path: str, row_group_bytes: int = ROW_GROUP_BYTES) -> None:
    """Saves blocks as Parquet ordered by word; fails if ``path`` exists.

    A word's blocks lie together, so the smallest and largest word of a row group
    rule out nearly all groups. Bloom filters rule out the rest when a word
    between them is not in the index.
    """
    (
        blocks.orderBy("word", "block")
        .write.mode("errorifexists")
        .option("parquet.block.size", row_group_bytes)
        .option("parquet.bloom.filter.enabled#word", "true")
        .parquet(path)
    )


def read_index_blocks(spark: SparkSession, path: str, word: str | None = None) -> DataFrame:
    """The saved blocks, or those of one word, for which other row groups are skipped."""
    blocks = spark.read.parquet(path)
    return blocks if word is None else blocks.where(F.col("word") == word)

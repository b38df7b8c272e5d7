"""Stable shards by jump consistent hashing.

A row's shard is a pure function of its key and the number of shards: no ring
table is stored, and growing from ``n`` to ``n + 1`` shards moves only the
``1 / (n + 1)`` of the keys that land in the new shard.

Null keys share one hash and so one shard. Repeated keys go to the same shard
and get different slots. An empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from concordia.sources.tables import read_table

#: Numbering blocks per shard; bounds the rows that one task sorts to 1 / (shards * SLOT_BLOCKS).
SLOT_BLOCKS = 256


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """Shard (0 to ``shards - 1``) of every 64-bit key.

    Follows Lamping and Veach, "A Fast, Minimal Memory, Consistent Hash
    Algorithm" (2014): each key jumps forward through the shard counts at
    which it would move, until the next jump passes ``shards``. All keys jump
    together; keys that have arrived drop out.
    """
    state = keys.astype(np.uint64)
    shard = np.zeros(len(state), dtype=np.int64)
    moving = np.arange(len(state))
    while len(moving):
        state[moving] = state[moving] * np.uint64(2862933555777941757) + np.uint64(1)
        draw = (state[moving] >> np.uint64(33)).astype(np.float64) + 1.0
        landed = np.floor((shard[moving] + 1) * (2.0**31 / draw))
        moving, landed = moving[landed < shards], landed[landed < shards]
        shard[moving] = landed.astype(np.int64)
    return shard


def shard_of(key: Column, shards: int) -> Column:
    """The shard of a key of any type, as an int."""
    if shards < 1:
        raise ValueError("shards must be at least 1")

    @F.pandas_udf("int")
    def jump(hashes: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(hashes.to_numpy(dtype=np.int64), shards))

    return jump(F.xxhash64(key))


def number_within_shards(rows: DataFrame, key: str, shards: int) -> DataFrame:
    """Adds ``shard`` and ``slot``: each shard's rows numbered from 0 without gaps.

    Numbering a shard in one task would gather 1 / ``shards`` of the table, so
    its rows are cut into SLOT_BLOCKS blocks by a hash of the key. Blocks are
    numbered apart and shifted by the sizes of the shard's earlier blocks, a
    table of at most ``shards * SLOT_BLOCKS`` rows.
    """
    block = F.pmod(F.hash(F.lit("slot"), F.col(key)), F.lit(SLOT_BLOCKS))
    earlier = (
        Window.partitionBy("shard").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    )
    sizes = (
        rows.select(shard_of(F.col(key), shards).alias("shard"), block.alias("_block"))
        .groupBy("shard", "_block")
        .agg(F.count(F.lit(1)).alias("_rows"))
        .select(
            "shard", "_block", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before")
        )
    )
    place = F.row_number().over(Window.partitionBy("shard", "_block").orderBy(key)) - 1
    return (
        rows.withColumns({"shard": shard_of(F.col(key), shards), "_block": block})
        .withColumn("_place", place)
        .join(F.broadcast(sizes), ["shard", "_block"])
        .withColumn("slot", F.col("_before") + F.col("_place"))
        .drop("_block", "_place", "_before")
    )


def shard_documents(spark: SparkSession, tables_dir: str, shards: int = 40) -> DataFrame:
    """Shard and slot of every document, and its shard if one more were added.

    Also gives the bytes a document takes (UTF-8 text plus a 16-byte record
    head) and the CRC-32 of its text; a null text counts as empty.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    facts = read_table(spark, tables_dir, "documents").select(
        "doc_id",
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
    )
    return number_within_shards(facts, "doc_id", shards).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("key").alias("law"),
        "shard",
        "slot",
        shard_of(F.col("doc_id"), shards + 1).alias("grown_shard"),
    )

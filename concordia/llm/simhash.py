"""Near-duplicate documents by SimHash fingerprints.

A document's fingerprint has a bit set where over half of its word shingles'
hashes have it set, so texts that share most shingles differ in few bits.
Fingerprints within a few bits of each other are found by the pigeonhole
principle: cut into more blocks than bits may differ, two close fingerprints
agree on some blocks, so a join on blocks meets every close pair.

Null, empty and blank texts have fingerprint zero and are linked like any
other. Equal fingerprints are one node, however many documents share them. An
empty table gives an empty result.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from concordia.llm.components import connected_components, saved
from concordia.sources.tables import read_table

SHINGLE_WORDS = 4
MAX_BITS = 4
#: Blocks that a join key holds. With ``max_bits + KEY_BLOCKS`` blocks, every
#: close pair agrees on at least this many; more make keys more selective.
KEY_BLOCKS = 2
HASH_SEED = 42


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit fingerprint of one text, as a signed integer.

    Words are runs of characters other than ASCII white space, with A-Z lower-cased.
    Repeated shingles count each time. A text shorter than a shingle is one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    runs = [words[i:] for i in range(min(shingle_words, len(words)))]
    shingles = map(b" ".join, zip(*runs))
    count, ones = 0, np.zeros(64, dtype=np.int64)
    hashes = (xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles)
    total = len(words) - len(runs) + 1
    for start in range(0, total, 1 << 16):
        size = min(1 << 16, total - start)
        block = np.fromiter(hashes, dtype="<u8", count=size)
        bits = np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
        count += size
    packed = np.packbits(2 * ones > count, bitorder="little")
    return int(packed.view("<i8")[0])


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of a text column, as a long."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle_words) for t in texts], dtype="int64")

    return of(text)


def close_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs ``a, b`` of distinct ``fingerprint`` values that differ in at most ``max_bits`` bits.

    Every fingerprint is keyed by each choice of KEY_BLOCKS of its blocks. A
    pair that agrees on several choices is returned for the first one only.
    """
    count = max_bits + KEY_BLOCKS
    edges = [round(i * 64 / count) for i in range(count + 1)]
    masks = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    choices = list(combinations(range(count), KEY_BLOCKS))

    def keep(value: Column, blocks: tuple[int, ...]) -> Column:
        return value.bitwiseAND(F.lit(sum(signed[i] for i in blocks)))

    keyed = prints.select(
        "fingerprint",
        F.posexplode(F.array(*(keep(F.col("fingerprint"), c) for c in choices))).alias(
            "choice", "key"
        ),
    )
    differs = F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint"))
    agrees = [keep(differs, (i,)) == 0 for i in range(count)]
    first = F.coalesce(
        *(
            F.when(reduce(Column.__and__, (agrees[i] for i in choice)), F.lit(n))
            for n, choice in enumerate(choices)
        )
    )
    return (
        keyed.alias("a")
        .join(
            keyed.alias("b"),
            (F.col("a.choice") == F.col("b.choice"))
            & (F.col("a.key") == F.col("b.key"))
            & (F.col("a.fingerprint") < F.col("b.fingerprint"))
            & (F.bit_count(differs) <= max_bits)
            & (first == F.col("a.choice")),
        )
        .select(F.col("a.fingerprint").alias("a"), F.col("b.fingerprint").alias("b"))
    )


def fingerprint_groups(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``fingerprint, first_id`` for ``doc_id, fingerprint`` rows.

    ``first_id`` is the smallest document id that can be reached over close
    fingerprints; null if no document of the group has an id.
    """
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(close_fingerprints(distinct, max_bits))
    rooted = distinct.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    ).withColumn("root", F.coalesce("root", "fingerprint"))
    firsts = rooted.groupBy("root").agg(F.min("first_id").alias("first_id"))
    return rooted.select("fingerprint", "root").join(firsts, "root")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """Keeps one document of each group: the one with the smallest id.

    Of repeated rows with that id one stays, and one row of a group without ids.
    """
    columns = [F.col(f"_doc.{name}") for name in docs.columns]
    printed = saved(
        docs.select(
            F.col("doc_id"),
            fingerprint(F.col("text"), shingle_words).alias("fingerprint"),
            F.struct(*(docs[name] for name in docs.columns)).alias("_doc"),
        ),
        "fingerprints",
    )
    prints = printed.select("doc_id", "fingerprint")
    groups = fingerprint_groups(prints, max_bits)
    chosen = (
        prints.join(groups, "fingerprint")
        .where(F.col("doc_id").eqNullSafe(F.col("first_id")))
        .groupBy("root")
        .agg(F.min(F.struct("doc_id", "fingerprint")).alias("_chosen"))
        .select("_chosen.*")
    )
    return (
        printed.join(
            chosen.select(F.col("doc_id").alias("_id"), F.col("fingerprint").alias("_print")),
            F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("fingerprint") == F.col("_print")),
            "left_semi",
        )
        .dropDuplicates(["doc_id", "fingerprint"])
        .select(*columns)
    )


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint and the smallest document id in its near-duplicate group."""
    docs = read_table(spark, tables_dir, "documents")
    prints = saved(
        docs.select("doc_id", fingerprint(F.col("text")).alias("fingerprint")), "fingerprints"
    )
    return prints.join(fingerprint_groups(prints), "fingerprint").select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("first_id").alias("component_id"),
    )

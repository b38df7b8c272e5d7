"""Tokens, word occurrences and stop-word removal."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from concordia.functions.text import split_tokens


def tokenize(numbered: DataFrame, keep: tuple[str, ...] = ("path", "file", "line_no")) -> DataFrame:
    """One row per token of every line: the ``keep`` columns and ``token``.

    Lines are cut at the 33 delimiters; empty pieces are dropped, so blank and
    punctuation-only lines give nothing. Case is kept.
    """
    return (
        numbered.select(*keep, F.explode(split_tokens(F.col("line"))).alias("token"))
        .where(F.col("token") != F.lit(""))
    )


def lowercase_tokens(tokens: DataFrame) -> DataFrame:
    """Replaces ``token`` by ``word`` = its full Unicode lowercase (final sigma included).

    Lowercasing follows splitting, as the tokens are lowercased one at a time.
    """
    others = [c for c in tokens.columns if c != "token"]
    return tokens.select(F.lower(F.col("token")).alias("word"), *others)


def remove_stopwords(occurrences: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Drops the occurrences whose ``word`` equals a stop word, keeping repeats of all others.

    A left anti join on the whole word, for which Spark broadcasts a stop list
    below its own size limit.
    """
    return occurrences.join(stopwords.select("word"), "word", "left_anti")


def flag_stopwords(occurrences: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Adds ``is_stop``: whether the occurrence's word is a stop word."""
    flags = stopwords.select("word").distinct().withColumn("is_stop", F.lit(True))
    return occurrences.join(flags, "word", "left").withColumn(
        "is_stop", F.coalesce(F.col("is_stop"), F.lit(False))
    )


def stopword_hits(occurrences: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Occurrences each stop word removed: ``word, n_removed``, 0 for those that removed none.

    Only stop-word occurrences survive the semi join, and the count is partial
    on the map side, so the shuffle carries at most one row per stop word per task.
    """
    small = stopwords.select("word").distinct()
    removed = (
        occurrences.join(small, "word", "left_semi")
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("n_removed"))
    )
    return small.join(removed, "word", "left").select(
        "word", F.coalesce(F.col("n_removed"), F.lit(0)).cast("long").alias("n_removed")
    )

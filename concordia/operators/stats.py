"""Summaries of an index: word counts, document frequency, per-file and whole-index sizes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from concordia.functions.text import base_name, contains_delimiter

# Words of one file are ranked in this many independent groups first, so a
# file with a huge vocabulary is ranked by many tasks; see top_words_per_file.
RANK_SPREAD = 32


def word_counts(kept: DataFrame) -> DataFrame:
    """Occurrences of every indexed word over all files: ``word, n``."""
    return kept.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def posting_counts(kept: DataFrame) -> DataFrame:
    """Occurrences of every word in every file label: ``word, file, n``."""
    return kept.groupBy("word", "file").agg(F.count(F.lit(1)).alias("n"))


def document_frequency(kept: DataFrame, held_by: tuple[str, ...] = ("path", "block")) -> DataFrame:
    """Per word: distinct labels, paths and lines holding it, and its occurrences.

    ``kept`` has a row per occurrence, whose line is told by ``path`` and ``offset``.
    Lines were dealt to tasks by ``held_by`` and are counted there, so that only
    one row for each word and part of a file is shuffled.
    """
    per_part = (
        kept.groupBy(*held_by, "word", "offset")
        .agg(F.count(F.lit(1)).alias("c"))
        .groupBy(*held_by, "word")
        .agg(F.count(F.lit(1)).alias("n_lines"), F.sum("c").alias("n_occurrences"))
        .select("word", "path", "n_lines", "n_occurrences")
    )
    per_path = (
        # dealt out by word once, which serves all aggregates
        per_part.repartition("word")
        .groupBy("word", "path")
        .agg(F.sum("n_lines").alias("n_lines"), F.sum("n_occurrences").alias("n_occurrences"))
        .withColumn("file", base_name(F.col("path")))
    )
    return per_path.groupBy("word").agg(
        F.count_distinct("file").alias("n_files"),
        F.count(F.lit(1)).alias("n_paths"),
        F.sum("n_lines").cast("long").alias("n_lines"),
        F.sum("n_occurrences").cast("long").alias("n_occurrences"),
    )


def ranked_top(df: DataFrame, k: int, score: str, tie: str = "word") -> DataFrame:
    """The ``k`` rows with the largest ``score`` (ties by smaller ``tie`` bytes), with ``rank``.

    ``limit`` after ``orderBy`` is planned as a per-partition top-k and a
    merge of at most ``k`` rows per partition; only those ``k`` rows are ranked.
    """
    top = df.orderBy(F.desc(score), F.asc(tie)).limit(k)
    w = Window.orderBy(F.desc(score), F.asc(tie))
    return top.withColumn("rank", F.row_number().over(w).cast("int"))


def top_words(counts: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most frequent words: ``rank, word, n``."""
    return ranked_top(counts, k, "n").select("rank", "word", "n")


def top_words_per_file(kept: DataFrame, k: int = 5, spread: int = RANK_SPREAD) -> DataFrame:
    """The ``k`` most frequent words of every path: ``path, rank, word, n``.

    Each word falls in exactly one of ``spread`` hash groups, so the overall
    top ``k`` of a path is among the union of the groups' top ``k``. Ranking
    the groups first keeps a path with a huge vocabulary from being ranked by
    a single task; the final ranking sees at most ``spread * k`` rows per path.
    """
    counts = kept.groupBy("path", "word").agg(F.count(F.lit(1)).alias("n"))
    order = [F.desc("n"), F.asc("word")]
    grouped = counts.withColumn("_group", F.pmod(F.xxhash64("word"), F.lit(spread)))
    w_group = Window.partitionBy("path", "_group").orderBy(*order)
    candidates = grouped.withColumn("_r", F.row_number().over(w_group)).where(F.col("_r") <= k)
    w_path = Window.partitionBy("path").orderBy(*order)
    return (
        candidates.withColumn("rank", F.row_number().over(w_path).cast("int"))
        .where(F.col("rank") <= k)
        .select("path", "rank", "word", "n")
    )


def base_name_collisions(chunk_counts: DataFrame) -> DataFrame:
    """Base names shared by two or more paths: ``file, n_paths, n_lines``."""
    return (
        chunk_counts.groupBy(base_name(F.col("path")).alias("file"))
        .agg(
            F.count_distinct("path").alias("n_paths"),
            F.sum("n_lines").alias("n_lines"),
        )
        .where(F.col("n_paths") >= 2)
    )


def unmatchable_stopwords(stop_lists: DataFrame) -> DataFrame:
    """Stop-list rows whose lowercase form is empty or holds a delimiter."""
    low = F.lower(F.col("entry"))
    return (
        stop_lists.dropDuplicates(["list_name", "line_no"])
        .where((low == F.lit("")) | contains_delimiter(low))
        .select("list_name", "line_no", "entry")
    )


def file_term_stats(
    chunk_counts: DataFrame, flagged_tokens: DataFrame
) -> DataFrame:
    """Per path: lines, chunks, tokens, kept occurrences and distinct kept words.

    ``chunk_counts`` holds ``path, chunk, n_lines``; ``flagged_tokens`` holds
    ``path, word, is_stop`` for every token. Paths without tokens get zeros.
    """
    line_stats = chunk_counts.groupBy("path").agg(
        F.sum("n_lines").cast("long").alias("n_lines"), F.count(F.lit(1)).alias("n_chunks")
    )
    token_stats = flagged_tokens.groupBy("path").agg(
        F.count(F.lit(1)).alias("n_tokens"),
        F.sum(F.when(F.col("is_stop"), 0).otherwise(1)).cast("long").alias("n_occurrences"),
    )
    word_stats = (
        flagged_tokens.where(~F.col("is_stop"))
        .select("path", "word")
        .distinct()
        .groupBy("path")
        .agg(F.count(F.lit(1)).alias("n_words"))
    )
    zero = F.lit(0).cast("long")
    return (
        line_stats.join(token_stats, "path", "left")
        .join(word_stats, "path", "left")
        .select(
            "path",
            base_name(F.col("path")).alias("file"),
            "n_lines",
            "n_chunks",
            F.coalesce(F.col("n_tokens"), zero).alias("n_tokens"),
            F.coalesce(F.col("n_occurrences"), zero).alias("n_occurrences"),
            F.coalesce(F.col("n_words"), zero).alias("n_words"),
        )
    )


def index_entry_sizes(kept: DataFrame, label: str = "file") -> DataFrame:
    """Per word: ``n_bytes`` of its index line, ``n_files`` and ``n_occurrences``.

    The byte length of ``word<TAB>(f,n,..),(g,n,..)`` is summed from the digits
    of the line numbers and the lengths of the labels, so neither the line nor
    a list of its numbers is ever built.
    """
    per_file = kept.groupBy("word", label).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.length(F.col("line_no").cast("string"))).alias("digits")
    )
    # an entry is '(' label (',' number)... ')', and a comma follows all but the last
    entry_bytes = F.octet_length(F.col(label)) + F.col("n") + F.col("digits") + 3
    return per_file.groupBy("word").agg(
        (F.octet_length("word") + F.sum(entry_bytes)).cast("long").alias("n_bytes"),
        F.count(F.lit(1)).alias("n_files"),
        F.sum("n").cast("long").alias("n_occurrences"),
    )


def largest_index_entries(kept: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` words with the largest index lines: ``rank, word, n_bytes, n_files, n_occurrences``."""
    return ranked_top(index_entry_sizes(kept), k, "n_bytes").select(
        "rank", "word", "n_bytes", "n_files", "n_occurrences"
    )


def one_row(parts: list[DataFrame]) -> DataFrame:
    """Combines single-row aggregates with distinct columns into one row.

    The rows are stacked with ``unionByName`` (missing columns null) and folded
    by ``max``, which avoids joining them.
    """
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    names = [c for p in parts for c in p.columns]
    return stacked.agg(*[F.max(c).alias(c) for c in names])


def index_summary(
    chunk_counts: DataFrame,
    flagged_tokens: DataFrame,
    postings: DataFrame,
) -> DataFrame:
    """One row: paths, files, lines, tokens, occurrences, postings and words of an index."""
    lines_part = chunk_counts.agg(
        F.count_distinct("path").alias("n_paths"),
        F.count_distinct(base_name(F.col("path"))).alias("n_files"),
        F.sum("n_lines").cast("long").alias("n_lines"),
    )
    tokens_part = flagged_tokens.agg(
        F.count(F.lit(1)).alias("n_tokens"),
        F.coalesce(F.sum(F.when(F.col("is_stop"), 0).otherwise(1)), F.lit(0))
        .cast("long")
        .alias("n_occurrences"),
    )
    postings_part = postings.agg(F.count(F.lit(1)).alias("n_postings"))
    words_part = postings.select("word").distinct().agg(F.count(F.lit(1)).alias("n_words"))
    return one_row([lines_part, tokens_part, postings_part, words_part]).select(
        *[
            F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
            for c in [
                "n_paths",
                "n_files",
                "n_lines",
                "n_tokens",
                "n_occurrences",
                "n_postings",
                "n_words",
            ]
        ]
    )

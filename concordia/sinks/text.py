"""Sorted text outputs of the index.

Each writer sorts with a range-partitioned ``orderBy``; part files named in
partition order are therefore globally sorted when read in file-name order.
Writing fails when the target folder exists, before any file is written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from concordia.functions.render import index_line, postings_line, render_lines


def write_sorted_text(rows: DataFrame, key: Column, value: Column, path: str, single_file: bool = False) -> None:
    """Writes ``value`` of ``rows`` ordered by ``key``, both expressions over its columns, as text files.

    The columns are sorted as they are and rendered afterwards, so that no text
    is shuffled both in the key and in the value. With ``single_file`` one task
    sorts and writes all rows.
    """
    ordered = rows.repartition(1).sortWithinPartitions(key) if single_file else rows.orderBy(key)
    ordered.select(value.alias("value")).write.mode("errorifexists").text(path)


def postings_text(postings: DataFrame, label: str = "file") -> DataFrame:
    """``key, value`` of postings lines: ``value`` = ``word:file<TAB>lines``, ``key`` = ``word:file``."""
    return postings.select(
        F.concat(F.col("word"), F.lit(":"), F.col(label)).alias("key"),
        postings_line(F.col("word"), F.col(label), render_lines(F.col("lines"))).alias("value"),
    )


def write_postings(postings: DataFrame, path: str, label: str = "file", single_file: bool = False) -> None:
    """Saves ``word, label, lines`` postings as text ordered by the bytes of ``word:file``."""
    rows = postings.select("word", label, render_lines(F.col("lines")).alias("lines_text"))
    key = F.concat(F.col("word"), F.lit(":"), F.col(label))
    write_sorted_text(rows, key, postings_line(F.col("word"), F.col(label), F.col("lines_text")), path, single_file)


def write_posting_pieces(pieces: DataFrame, path: str, label: str = "file") -> None:
    """Like :func:`write_postings`, for postings whose line numbers still lie in several rows ``word, label, lines``.

    The shuffle that orders the text also brings the pieces of a posting together.
    """
    # no word holds a ':', so rows ordered by this and the label are ordered by 'word:label'
    head = F.concat(F.col("word"), F.lit(":")).alias("head")
    merged = (
        pieces.select(head, label, "lines")
        .repartitionByRange("head", label)
        .groupBy("head", label)
        .agg(F.sort_array(F.flatten(F.collect_list("lines")), asc=False).alias("lines"))
        .orderBy("head", label)
    )
    value = F.concat(F.col("head"), F.col(label), F.lit("\t"), render_lines(F.col("lines")))
    merged.select(value.alias("value")).write.mode("errorifexists").text(path)


def write_index(index: DataFrame, path: str, single_file: bool = False) -> None:
    """Saves ``word, entries`` rows as ``word<TAB>entries`` text ordered by word bytes."""
    write_sorted_text(index, F.col("word"), index_line(F.col("word"), F.col("entries")), path, single_file)


def write_chunk_counts(counts: DataFrame, path: str, identity: str = "path") -> None:
    """Saves ``identity, chunk, n_lines`` as ``path,chunk<TAB>n_lines`` lines."""
    key = F.concat(F.col(identity), F.lit(","), F.col("chunk").cast("string"))
    write_sorted_text(counts, key, F.concat(key, F.lit("\t"), F.col("n_lines").cast("string")), path)


def read_text_values(spark: SparkSession, path: str) -> DataFrame:
    """A written text folder read back: one row per line in ``value``.

    Only LF ends a line, since a word may hold a CR.
    """
    return spark.read.option("lineSep", "\n").text(path)


def parse_index_text(values: DataFrame) -> DataFrame:
    """Index text ``word<TAB>entries`` back into ``word, entries``.

    Words never hold a tab (it is a delimiter), so the first tab ends the word.
    """
    return values.select(
        F.substring_index(F.col("value"), "\t", 1).alias("word"),
        F.expr("substr(value, instr(value, '\t') + 1)").alias("entries"),
    )


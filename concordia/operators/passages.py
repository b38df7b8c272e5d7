"""Passages that a document shares with an earlier one, as runs of equal words.

Runs of ``length`` consecutive words that may occur in several documents are found first,
by a hash that neighbouring runs share. Each of them is reduced to a fingerprint of 128 bits.
A window finds the first document and place of each fingerprint, so a
passage that thousands of documents share costs one row for each of them and never a pair.
Neighbouring hits in the same source are then merged into one passage.

Documents are cut into words within their rows, by SQL functions alone.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from concordia.functions.text import FINAL_LINE_END_PATTERN, LINE_END_PATTERN, split_tokens, strip_leading_bom

PASSAGE_WORDS = 20


def _line_words(text: Column) -> Column:
    """The lowercased words of each line of a text, stop words included."""
    lines = F.split(F.regexp_replace(strip_leading_bom(text), FINAL_LINE_END_PATTERN, ""), LINE_END_PATTERN)
    return F.transform(
        lines, lambda line: F.transform(F.filter(split_tokens(line), lambda t: t != ""), lambda t: F.lower(t))
    )


def _words(documents: DataFrame, *keep: str) -> DataFrame:
    """``doc_id, words, lines``, the words of every text and the line of each, and the ``keep`` columns."""
    by_line = documents.select("doc_id", _line_words(F.col("text")).alias("by_line"), *keep)
    numbers = F.transform("by_line", lambda words, i: F.array_repeat((i + 1).cast("long"), F.size(words)))
    # two plain arrays, as a field of an array of structs would be copied whole for every run
    return by_line.select("doc_id", F.flatten("by_line").alias("words"), F.flatten(numbers).alias("lines"), *keep)


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once even where ``use`` reads it for every item of an array."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _marked_spans(words: Column, length: int) -> Column:
    """Every run of ``length`` words, as spans ``mark, start, stop`` of neighbouring runs with the same mark.

    A run's mark is the smallest hash of the shorter runs in it. Equal runs have equal
    marks, and neighbours mostly share theirs, so there are far fewer spans than runs.
    """
    part = (length + 1) // 2
    count = F.size(words) - (length - 1)

    def spans(marks: Column) -> Column:
        begins = F.filter(
            F.sequence(F.lit(1), count), lambda i: (i == 1) | (F.get(marks, i - 1) != F.get(marks, i - 2))
        )
        return _let(
            begins,
            lambda starts: F.transform(
                starts,
                lambda start, i: F.struct(
                    F.get(marks, start - 1).alias("mark"),
                    start.alias("start"),
                    (F.coalesce(F.get(starts, i + 1), count + 1) - 1).alias("stop"),
                ),
            ),
        )

    def marks(parts: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(1), count), lambda i: F.array_min(F.slice(parts, i, F.lit(length - part + 1)))
        )

    def parts(hashes: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(hashes) - (part - 1))
        return F.transform(starts, lambda i: F.xxhash64(F.slice(hashes, i, F.lit(part))))

    hashes = F.transform(words, lambda word: F.xxhash64(word))
    return F.when(count >= 1, _let(_let(_let(hashes, parts), marks), spans))


def repeated_runs(documents: DataFrame, length: int) -> DataFrame:
    """``doc_id, starts``: the places of all runs of ``length`` words that another document may hold too.

    Runs whose mark no other document has are left out, which are nearly all in most texts.
    """
    spans = _words(documents).select("doc_id", F.explode(_marked_spans(F.col("words"), length)).alias("span"))
    alike = Window.partitionBy("mark")
    return (
        spans.select("doc_id", "span.*")
        .withColumns({"_first": F.min("doc_id").over(alike), "_last": F.max("doc_id").over(alike)})
        .where(F.col("_first") < F.col("_last"))
        .groupBy("doc_id")
        .agg(F.array_distinct(F.flatten(F.collect_list(F.sequence("start", "stop")))).alias("starts"))
    )


def word_runs(documents: DataFrame, length: int) -> DataFrame:
    """``doc_id, first_word, first_line, last_line, print`` of every run of ``length`` words in ``starts``."""

    def run(start: Column) -> Column:
        held = F.slice("words", start, F.lit(length))
        return F.struct(
            start.cast("long").alias("first_word"),
            F.get("lines", start - 1).alias("first_line"),
            F.get("lines", start + (length - 2)).alias("last_line"),
            F.struct(F.xxhash64(held).alias("a"), F.xxhash64(F.lit(1), held).alias("b")).alias("print"),
        )

    # where rows share a doc_id, a start may lie beyond the end of one of them
    starts = F.filter("starts", lambda start: start <= F.size("words") - (length - 1))
    words = _words(documents, "starts")
    return words.select("doc_id", F.explode(F.transform(starts, run)).alias("run")).select("doc_id", "run.*")


def shared_passages(documents: DataFrame, length: int = PASSAGE_WORDS) -> DataFrame:
    """The longest runs of ``length`` or more words whose every part comes from one earlier document.

    The source of ``length`` words is the smallest ``doc_id`` that holds them. Returns
    ``doc_id, first_word, n_words, first_line, last_line, source_id, source_line``;
    ``source_line`` is where the first ``length`` words first begin in the source.
    """
    texts = documents.where(F.col("doc_id").isNotNull() & F.col("text").isNotNull())
    runs = word_runs(texts.join(repeated_runs(texts, length), "doc_id"), length)
    first = F.min(F.struct("doc_id", "first_word", "first_line")).over(Window.partitionBy("print"))
    hits = (
        runs.withColumn("source", first)
        .where(F.col("source.doc_id") < F.col("doc_id"))
        .select(
            "doc_id",
            "first_word",
            "first_line",
            "last_line",
            F.col("source.doc_id").alias("source_id"),
            F.col("source.first_line").alias("source_line"),
        )
    )
    # within a source, hits that follow each other keep the same distance from their place in order
    in_order = Window.partitionBy("doc_id", "source_id").orderBy("first_word")
    return (
        hits.withColumn("_passage", F.col("first_word") - F.row_number().over(in_order))
        .groupBy("doc_id", "source_id", "_passage")
        .agg(
            F.min(F.struct("first_word", "first_line", "source_line")).alias("start"),
            (F.count(F.lit(1)) + (length - 1)).alias("n_words"),
            F.max("last_line").alias("last_line"),
        )
        .select(
            "doc_id", "start.first_word", "n_words", "start.first_line", "last_line", "source_id", "start.source_line"
        )
    )

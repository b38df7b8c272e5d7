"""Postings (word, file, line numbers) and the index (word, all its postings).

``file`` is the label a posting is keyed by: the base name by default, or any
other column such as the full path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from concordia.functions.render import join_sorted_entries, render_entry, render_lines


def build_postings(occurrences: DataFrame, label: str = "file") -> DataFrame:
    """Per word and label: ``n`` occurrences and ``line_sum`` of their line numbers.

    Both are algebraic, so the aggregate is fully combined on the map side.
    """
    return occurrences.groupBy("word", label).agg(
        F.count(F.lit(1)).alias("n"), F.sum("line_no").cast("long").alias("line_sum")
    )


def posting_pieces(occurrences: DataFrame, label: str = "file", held_by: tuple[str, ...] = ()) -> DataFrame:
    """``word, label, lines``: the line numbers of each word, gathered where its lines already are.

    ``held_by`` names the columns by which the lines were dealt to tasks. A label
    whose lines lie in several tasks has a piece from each of them.
    """
    return (
        occurrences.groupBy(*dict.fromkeys([*held_by, "word", label]))
        .agg(F.collect_list("line_no").alias("lines"))
        .select("word", label, "lines")
    )


def sort_posting_lines(occurrences: DataFrame, label: str = "file", held_by: tuple[str, ...] = ()) -> DataFrame:
    """Per word and label: ``lines`` = every occurrence's line number, descending, repeats kept.

    With ``held_by`` (see :func:`posting_pieces`) the pieces are dealt out by word
    alone, so that gathering a word's postings into an index row needs no other shuffle.
    """
    if not held_by:
        lines = F.collect_list("line_no")
        return occurrences.groupBy("word", label).agg(F.sort_array(lines, asc=False).alias("lines"))
    pieces = posting_pieces(occurrences, label, held_by).repartition("word")
    lines = F.flatten(F.collect_list("lines"))
    return pieces.groupBy("word", label).agg(F.sort_array(lines, asc=False).alias("lines"))


def merge_postings(postings: DataFrame, label: str = "file") -> DataFrame:
    """One typed row per word: ``postings`` = array of ``(file, lines)`` ordered by file bytes."""
    entry = F.struct(F.col(label).alias("file"), F.col("lines").alias("lines"))
    return postings.groupBy("word").agg(F.sort_array(F.collect_list(entry)).alias("postings"))


def format_postings(postings: DataFrame, label: str = "file") -> DataFrame:
    """Renders each posting as ``entry`` = ``(file,n,n,...)``: ``word, label, entry``."""
    return postings.select(
        "word", label, render_entry(F.col(label), render_lines(F.col("lines"))).alias("entry")
    )


def format_index(entries: DataFrame, label: str = "file") -> DataFrame:
    """Joins each word's entries by ',' in the byte order of the label: ``word, entries``."""
    pair = F.struct(F.col(label).alias("key"), F.col("entry").alias("entry"))
    return entries.groupBy("word").agg(join_sorted_entries(F.collect_list(pair)).alias("entries"))


def format_typed_index(index: DataFrame) -> DataFrame:
    """Renders a typed index (``word, postings``) as ``word, entries``."""
    rendered = F.transform(
        F.col("postings"), lambda p: render_entry(p["file"], render_lines(p["lines"]))
    )
    return index.select("word", F.array_join(rendered, ",").alias("entries"))


def sort_index(index: DataFrame) -> DataFrame:
    """Orders index rows by the UTF-8 bytes of ``word`` (a range-partitioned sort)."""
    return index.orderBy("word")


def index_from_occurrences(
    occurrences: DataFrame, label: str = "file", held_by: tuple[str, ...] = ()
) -> DataFrame:
    """The rendered index of kept occurrences: ``word, entries``.

    One shuffle by ``word`` if ``held_by`` tells how the lines were dealt to tasks;
    else postings are shuffled first, and then their entries.
    """
    return format_index(format_postings(sort_posting_lines(occurrences, label, held_by), label), label)

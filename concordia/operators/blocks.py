"""The index in blocks of bounded size, each holding gaps between line numbers.

A common word's postings do not fit one row. Here they are a list of (file, line
number) in order, cut into blocks of equal size, so that no row grows with the
corpus. Numbers are stored as differences, which are small and compress well.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_LINES = 128
# Lines of a file whose postings of one word travel in one row.
PIECE_LINES = 1 << 12


def place_in_order(occurrences: DataFrame, held_by: tuple[str, ...] = ()) -> DataFrame:
    """``word, file, piece, lines``: the line numbers of each word in every ``PIECE_LINES`` lines, ascending.

    ``held_by`` names the columns by which the lines were dealt to tasks; line numbers
    are gathered there first. Rows are then dealt out once, by ranges of words.
    """
    rows = occurrences.withColumn("piece", F.floor(F.col("line_no") / PIECE_LINES))
    if held_by:
        gathered = rows.groupBy(*held_by, "word", "file", "piece").agg(F.collect_list("line_no").alias("lines"))
    else:
        gathered = rows.withColumn("lines", F.array("line_no"))
    return (
        gathered.select("word", "file", "piece", "lines")
        .repartitionByRange("word")
        .groupBy("word", "file", "piece")
        .agg(F.sort_array(F.flatten(F.collect_list("lines"))).alias("lines"))
    )


def _gaps(lines: Column) -> Column:
    """The first of ascending numbers, then each one's difference from the number before it."""
    return F.transform(lines, lambda n, i: F.when(i == 0, n).otherwise(n - F.get(lines, i - 1)))


def posting_blocks(placed: DataFrame, size: int = BLOCK_LINES) -> DataFrame:
    """``word, block, n, first_file, first_line, postings``: every ``size`` line numbers of a word in one row.

    ``postings`` holds ``(file, gaps)`` in the order of the files' UTF-8 bytes. Rows
    that :func:`place_in_order` has just dealt out are not shuffled again.
    """
    upto = Window.partitionBy("word").orderBy("file", "piece").rowsBetween(Window.unboundedPreceding, 0)
    end = F.col("end")
    start = end - F.size("lines")

    def part(block: Column) -> Column:
        first = F.greatest(block * size, start)
        held = F.slice("lines", (first - start + 1).cast("int"), (F.least((block + 1) * size, end) - first).cast("int"))
        return F.struct(block.alias("block"), held.alias("lines"))

    touched = F.sequence(F.floor(start / size), F.floor((end - 1) / size))
    files = (
        placed.withColumn("end", F.sum(F.size("lines")).over(upto))
        .select("word", "file", F.explode(F.transform(touched, part)).alias("part"))
        .groupBy("word", "part.block", "file")
        .agg(F.sort_array(F.flatten(F.collect_list("part.lines"))).alias("lines"))
    )
    posting = F.struct("file", _gaps(F.col("lines")).alias("gaps"))
    return (
        files.groupBy("word", "block")
        .agg(F.sum(F.size("lines")).alias("n"), F.sort_array(F.collect_list(posting)).alias("postings"))
        .select(
            "word",
            "block",
            "n",
            F.get("postings", F.lit(0))["file"].alias("first_file"),
            F.get(F.get("postings", F.lit(0))["gaps"], F.lit(0)).alias("first_line"),
            "postings",
        )
    )


def postings_from_blocks(blocks: DataFrame) -> DataFrame:
    """``word, file, lines`` (descending, repeats kept) from blocks alone."""
    gaps = F.col("posting.gaps")
    upto = lambda i: F.aggregate(F.slice(gaps, F.lit(1), i), F.lit(0).cast("long"), lambda a, x: a + x)
    lines = F.transform(F.sequence(F.lit(1), F.size(gaps)), upto)
    return (
        blocks.select("word", F.explode("postings").alias("posting"))
        .select("word", "posting.file", lines.alias("lines"))
        .groupBy("word", "file")
        .agg(F.sort_array(F.flatten(F.collect_list("lines")), asc=False).alias("lines"))
    )

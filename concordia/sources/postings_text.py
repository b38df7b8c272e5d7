"""Postings text written by earlier index runs, parsed back into typed rows.

Input rows are ``run, part_file, line_no, value``: one line of one output file
of one run. Lines that are not well formed (see
:mod:`concordia.functions.parsing`) are set aside for quarantine rather than
guessed at.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from concordia.functions.parsing import postings_value_parts
from concordia.operators.numbering import number_lines
from concordia.sources.text_lines import read_text_folder

SAVED_KEY = ["run", "part_file", "line_no"]


def parsed_saved_postings(saved: DataFrame) -> DataFrame:
    """Distinct saved lines with their parsed parts and a ``well_formed`` flag."""
    parts = postings_value_parts(F.col("value"))
    return saved.dropDuplicates(SAVED_KEY).select(
        *SAVED_KEY,
        "value",
        parts["word"].alias("word"),
        parts["file"].alias("file"),
        parts["lines_text"].alias("lines_text"),
        parts["lines"].alias("lines"),
        parts["well_formed"].alias("well_formed"),
    )


def read_postings(saved: DataFrame) -> DataFrame:
    """Well-formed lines as ``run, part_file, line_no, word, file, lines``.

    Numbers keep their written order and repeats; values are taken byte for byte.
    """
    return (
        parsed_saved_postings(saved)
        .where(F.col("well_formed"))
        .select(*SAVED_KEY, "word", "file", "lines")
    )


def validate_saved_postings(saved: DataFrame) -> DataFrame:
    """The distinct lines that are not well formed: ``run, part_file, line_no, value``."""
    return (
        parsed_saved_postings(saved)
        .where(~F.col("well_formed"))
        .select(*SAVED_KEY, "value")
    )


def read_postings_with_quarantine(saved: DataFrame, quarantine: str) -> DataFrame:
    """Writes the malformed lines to ``quarantine`` (Parquet) and returns the well-formed rows.

    Fails before writing if ``quarantine`` exists.
    """
    validate_saved_postings(saved).write.mode("errorifexists").parquet(quarantine)
    return read_postings(saved)


def read_postings_folder(spark: SparkSession, folder: str) -> DataFrame:
    """A folder of postings text files in the ``run, part_file, line_no, value`` shape.

    Line numbers are counted per file from 1 with the chunked numbering, so
    large part files are never read by one task.
    """
    numbered = number_lines(read_text_folder(spark, folder), block=F.col("chunk"))
    return numbered.select(
        F.lit(folder).alias("run"),
        F.col("file").alias("part_file"),
        "line_no",
        F.col("line").alias("value"),
    )

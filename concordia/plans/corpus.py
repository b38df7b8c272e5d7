"""The stages every text_lines job shares, built lazily from the corpus tables.

``tables_dir`` holds ``text_lines.parquet``, ``stop_lists.parquet`` and the
other corpus tables. Each function returns a lazy DataFrame; jobs compose
them and Catalyst reuses identical shuffles within one plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from concordia.functions.text import is_hidden
from concordia.operators import numbering, tokens
from concordia.sources.stopwords import load_stopwords
from concordia.sources.tables import read_table
from concordia.sources.text_lines import clean_lines, delivered_lines, visible_lines

DEFAULT_STOP_LIST = "en"
# The columns by which numbered lines are dealt to tasks.
HELD_BY = ("path", "block")


def stopwords(spark: SparkSession, tables_dir: str, list_name: str = DEFAULT_STOP_LIST) -> DataFrame:
    return load_stopwords(read_table(spark, tables_dir, "stop_lists"), list_name)


def lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visible, deduplicated lines of text_lines: ``path, chunk, offset, line``."""
    return visible_lines(read_table(spark, tables_dir, "text_lines"))


def delivered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines as delivered, for jobs that drop repeats while they number or count."""
    return delivered_lines(read_table(spark, tables_dir, "text_lines"))


def numbered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numbered lines: ``path, file, line_no, line, chunk, offset, block``."""
    tasks = numbering.task_count(spark, read_table(spark, tables_dir, "text_lines").count())
    return numbering.number_lines(delivered(spark, tables_dir), tasks=tasks)


def token_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens: ``path, file, line_no, block, token``."""
    return tokens.tokenize(numbered(spark, tables_dir), keep=("path", "file", "line_no", "block"))


def occurrences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lowercased tokens: ``word, path, file, line_no, block``."""
    return tokens.lowercase_tokens(token_rows(spark, tables_dir))


def kept(spark: SparkSession, tables_dir: str, list_name: str = DEFAULT_STOP_LIST) -> DataFrame:
    """Occurrences that are not stop words: ``word, path, file, line_no, block``."""
    return tokens.remove_stopwords(
        occurrences(spark, tables_dir), stopwords(spark, tables_dir, list_name)
    )


def line_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lowercased tokens without line numbers, for counts that need none: ``word, path, file, offset``."""
    found = tokens.tokenize(
        clean_lines(read_table(spark, tables_dir, "text_lines")), keep=("path", "file", "offset")
    )
    return tokens.lowercase_tokens(found)


def kept_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Those of :func:`line_words` that are not stop words."""
    return tokens.remove_stopwords(line_words(spark, tables_dir), stopwords(spark, tables_dir))


def kept_block_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Indexed words of lines dealt to tasks by path and block, without line numbers: ``word, path, block, offset``."""
    found = tokens.tokenize(numbering.lines_in_blocks(delivered(spark, tables_dir)), keep=("path", "block", "offset"))
    return tokens.remove_stopwords(tokens.lowercase_tokens(found), stopwords(spark, tables_dir))


def flagged(spark: SparkSession, tables_dir: str, list_name: str = DEFAULT_STOP_LIST) -> DataFrame:
    """All words with ``is_stop``: ``word, path, file, offset, is_stop``."""
    return tokens.flag_stopwords(
        line_words(spark, tables_dir), stopwords(spark, tables_dir, list_name)
    )


def chunk_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``path, chunk, n_lines`` of text_lines."""
    table = read_table(spark, tables_dir, "text_lines")
    return numbering.count_chunk_lines(table.where(~is_hidden(F.col("path"))))

"""Stop-word lists: one entry per line, lowercased, neither trimmed nor split."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class MissingStopListError(LookupError):
    """The named stop list has no rows, as when its file is missing."""


def load_stopwords(
    stop_lists: DataFrame, list_name: str = "en", case_sensitive: bool = False
) -> DataFrame:
    """The distinct lowercased entries of one list of a ``stop_lists`` table: ``word``.

    ``lower`` is Spark's locale-neutral full Unicode lowercasing (with the
    final-sigma rule). An entry with a space, a CR or punctuation stays as it
    is and so can never equal a token; the empty entry matches nothing.
    With ``case_sensitive`` entries stay as they are.
    Raises :class:`MissingStopListError` at once when the list has no rows.
    """
    rows = stop_lists.where(F.col("list_name") == F.lit(list_name))
    if rows.isEmpty():
        raise MissingStopListError(f"stop list {list_name!r} has no entries")
    entry = F.col("entry")
    return rows.select((entry if case_sensitive else F.lower(entry)).alias("word")).distinct()


def read_stopword_file(spark: SparkSession, path: str, case_sensitive: bool = False) -> DataFrame:
    """The distinct lines of a stop-word file: ``word``, lowercased unless ``case_sensitive``.

    A missing file fails here, before anything is written.
    """
    value = F.col("value")
    words = spark.read.text(path).select((value if case_sensitive else F.lower(value)).alias("word"))
    return words.distinct()


def stopwords_from_entries(spark: SparkSession, entries: Iterable[str]) -> DataFrame:
    """A stop list given as literal entries, lowercased like a list file."""
    listed = F.array(*map(F.lit, entries)).cast("array<string>")
    return spark.range(1).select(F.explode(F.transform(listed, F.lower)).alias("word")).distinct()

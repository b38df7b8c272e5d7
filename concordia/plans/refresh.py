"""Upsert of a saved index: replace the postings of refreshed files, keep all others.

The saved index lives in a versioned store: each version is a complete
Parquet table of postings in its own folder, and a version becomes current
only when its commit marker is created, after the whole table is written.
Readers always see one complete version.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from concordia.functions.text import base_name
from concordia.operators import postings, tokens
from concordia.plans import corpus
from concordia.plans.document_jobs import LATEST_DOC_TEXT_LINES_VIEWS
from concordia.plans.postings_jobs import SAVED_POSTINGS_VIEWS
from concordia.plans.text_lines_jobs import duckdb_word
from concordia.session import list_names, new_work_path, write_marker
from concordia.sources import documents as docs
from concordia.sources.postings_text import read_postings
from concordia.sources.tables import read_table

COMMITS = "_commits"


def refresh_postings(old: DataFrame, doc_texts: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Refreshed postings ``word, file, lines`` (lines descending, repeats kept).

    ``old`` holds ``word, file, lines`` rows, possibly several per posting.
    A label is refreshed when it is the base name of a ``doc_texts`` path: its
    postings are rebuilt from the current revisions of all paths with that
    base name, each numbered within its path, and its old postings vanish.
    Every other label keeps all its old numbers, concatenated. The refreshed
    labels come from the ``path`` column alone.
    """
    current = docs.latest_revisions(doc_texts)
    refreshed = doc_texts.select(base_name(F.col("path")).alias("file")).distinct()
    lines = docs.split_text(current, F.col("text"), [base_name(F.col("path")).alias("file")])
    kept = tokens.remove_stopwords(
        tokens.lowercase_tokens(tokens.tokenize(lines, keep=("file", "line_no"))), stopwords
    )
    fresh = postings.sort_posting_lines(kept)
    untouched = (
        old.join(refreshed, "file", "left_anti")
        .groupBy("word", "file")
        .agg(F.sort_array(F.flatten(F.collect_list("lines")), asc=False).alias("lines"))
    )
    return fresh.unionByName(untouched)


def commit_version(spark: SparkSession, store: str, table: DataFrame) -> str:
    """Writes ``table`` as a new version of ``store`` and then marks it current."""
    version = f"v-{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
    table.write.mode("errorifexists").parquet(f"{store}/{version}")
    write_marker(spark, f"{store}/{COMMITS}/{version}", version)
    return version


def current_version(spark: SparkSession, store: str) -> DataFrame | None:
    """The latest committed version of ``store``, or None if none was committed."""
    committed = list_names(spark, f"{store}/{COMMITS}")
    if not committed:
        return None
    return spark.read.parquet(f"{store}/{committed[-1]}")


def refresh_saved_index(
    spark: SparkSession, store: str, doc_texts: DataFrame, stopwords: DataFrame
) -> DataFrame:
    """Refreshes the current version of ``store`` with ``doc_texts`` and commits the result."""
    old = current_version(spark, store)
    if old is None:
        raise FileNotFoundError(f"no committed version in {store}")
    commit_version(spark, store, refresh_postings(old, doc_texts, stopwords))
    return current_version(spark, store)


REFRESH_INDEX_FILES_SQL = (
    LATEST_DOC_TEXT_LINES_VIEWS
    + r""",
tok AS (
  SELECT file AS label, line_no, token FROM (
    SELECT file, line_no,
           unnest(regexp_split_to_array(line, '[\t\x20-\x2F\x3A-\x3F\x5B-\x60\x7B-\x7E]+')) AS token
    FROM dl)
  WHERE token <> ''
),
occ AS (
  SELECT * FROM (
    SELECT @WORD@ AS word, label, line_no FROM tok)
  WHERE word NOT IN (SELECT word FROM stop)
),
fresh AS (SELECT word, label AS file, list(line_no ORDER BY line_no DESC) AS lines
          FROM occ GROUP BY word, label),
labels AS (SELECT DISTINCT regexp_extract(path, '[^/]*$') AS file FROM doc_texts),
""".replace("@WORD@", duckdb_word("token"))
    + SAVED_POSTINGS_VIEWS.replace("WITH s AS", "s AS", 1)
    + r""",
old AS (
  SELECT word, file, unnest(list_transform(string_split(lst, ','), lambda x: x::BIGINT)) AS n
  FROM q WHERE well_formed AND file NOT IN (SELECT file FROM labels)
)
SELECT word, file, lines FROM fresh
UNION ALL
SELECT word, file, list(n ORDER BY n DESC) AS lines FROM old GROUP BY word, file
"""
)


def refresh_index_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saves the old postings as a store, refreshes it with the current documents, reads it back."""
    store = new_work_path(spark, "postings-store")
    old = read_postings(read_table(spark, tables_dir, "saved_postings")).select(
        "word", "file", "lines"
    )
    commit_version(spark, store, old)
    return refresh_saved_index(
        spark, store, read_table(spark, tables_dir, "doc_texts"), corpus.stopwords(spark, tables_dir)
    )

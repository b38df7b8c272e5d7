"""Jobs over whole documents: the ``doc_texts`` store and the shared ``documents`` table.

Each stored row is split into lines with the text reader's rules, then
indexed exactly like a text file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from concordia.operators import passages, postings, revisions, tokens
from concordia.operators.numbering import chunk_line_offsets, number_positioned
from concordia.plans import corpus
from concordia.plans.text_lines_jobs import duckdb_word
from concordia.sources import documents as docs
from concordia.sources.stopwords import stopwords_from_entries
from concordia.sources.tables import read_table

# The stop list used with the shared documents table: used whole and
# lowercased, so "don't" can never match a token.
DOCUMENTS_STOP_ENTRIES = ["The", "AND", "of", "to", "is", "le", "la", "de", "der", "und", "el", "don't"]

# Consecutive document ids whose lines one task counts when a source's lines are numbered.
DOCUMENTS_PER_RANGE = 1 << 12

# DuckDB: lines of doc_texts rows after the reader's line-end rules.
DOC_TEXT_LINES_TEMPLATE = r"""
WITH d AS (
  SELECT doc_id, path, revision, modified_at, regexp_extract(path, '[^/]*$') AS file,
         CASE WHEN starts_with(text, chr(65279)) THEN substr(text, 2) ELSE text END AS body
  FROM doc_texts
),
arr AS (
  SELECT doc_id, path, revision, modified_at, file,
         regexp_split_to_array(regexp_replace(body, '(\r\n|\r|\n)\z', ''), '\r\n|\r|\n') AS a
  FROM d WHERE body IS NOT NULL AND body <> '' {where}
),
dl AS (
  SELECT doc_id, path, revision, modified_at, file, unnest(a) AS line,
         generate_subscripts(a, 1)::BIGINT AS line_no
  FROM arr
),
stop AS (SELECT DISTINCT lower(entry) AS word FROM stop_lists WHERE list_name = 'en')
"""
DOC_TEXT_LINES_VIEWS = DOC_TEXT_LINES_TEMPLATE.format(where="")
LATEST_DOC_TEXT_LINES_VIEWS = DOC_TEXT_LINES_TEMPLATE.format(
    where="""AND doc_id IN (
    SELECT doc_id FROM (
      SELECT doc_id, row_number() OVER (
               PARTITION BY path ORDER BY revision DESC, modified_at DESC, doc_id DESC) AS rn
      FROM doc_texts)
    WHERE rn = 1)"""
)


def index_sql(lines_cte: str, label: str) -> str:
    """DuckDB CTEs tokenizing ``lines_cte`` and rendering the index keyed by ``label``."""
    word = duckdb_word("token")
    return rf"""
, tok AS (
  SELECT {label} AS label, line_no, token FROM (
    SELECT {label}, line_no,
           unnest(regexp_split_to_array(line, '[\t\x20-\x2F\x3A-\x3F\x5B-\x60\x7B-\x7E]+')) AS token
    FROM {lines_cte})
  WHERE token <> ''
),
occ AS (
  SELECT * FROM (
    SELECT {word} AS word, label, line_no FROM tok)
  WHERE word NOT IN (SELECT word FROM stop)
),
post AS (
  SELECT word, label, list(line_no ORDER BY line_no DESC) AS lines,
         string_agg(line_no::VARCHAR, ',' ORDER BY line_no DESC) AS lines_csv
  FROM occ GROUP BY word, label
),
idx AS (
  SELECT word, string_agg('(' || label || ',' || lines_csv || ')', ',' ORDER BY label) AS entries
  FROM post GROUP BY word
)
"""


def _doc_index(lines: DataFrame, stop: DataFrame, label: str, *held_by: str) -> DataFrame:
    kept = tokens.remove_stopwords(
        tokens.lowercase_tokens(tokens.tokenize(lines, keep=(label, "line_no", *held_by))), stop
    )
    return kept


SPLIT_LINES_SQL = DOC_TEXT_LINES_VIEWS + "SELECT doc_id, file, line_no, line FROM dl"


def split_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored revision split into numbered lines."""
    return docs.split_lines(read_table(spark, tables_dir, "doc_texts").repartition("doc_id"))


INVERTED_INDEX_FROM_TABLE_SQL = (
    DOC_TEXT_LINES_VIEWS + index_sql("dl", "file") + "SELECT word, entries FROM idx"
)


def inverted_index_from_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The index of a document table: each row one file, labelled by its base name."""
    lines = docs.split_lines(read_table(spark, tables_dir, "doc_texts").repartition("doc_id"))
    kept = _doc_index(lines, corpus.stopwords(spark, tables_dir), "file")
    return postings.index_from_occurrences(kept)


INDEX_LATEST_REVISIONS_SQL = (
    LATEST_DOC_TEXT_LINES_VIEWS
    + index_sql("dl", "path")
    + "SELECT word, label AS path, lines FROM post"
)


def index_latest_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Postings of the current revision of every path, keyed by full path."""
    current = docs.latest_revisions(read_table(spark, tables_dir, "doc_texts"))
    lines = docs.split_text(current, F.col("text"), ["path"])
    kept = _doc_index(lines, corpus.stopwords(spark, tables_dir), "path")
    return postings.sort_posting_lines(kept, label="path")


INDEX_REVISION_CHANGES_SQL = (
    DOC_TEXT_LINES_VIEWS
    + index_sql("dl", "doc_id")
    + """,
ordered AS (
  SELECT doc_id, path, lag(doc_id) OVER (PARTITION BY path ORDER BY revision, modified_at, doc_id) AS before
  FROM doc_texts
),
sides AS (
  SELECT doc_id, path, word, [] AS old_lines, lines AS new_lines FROM ordered JOIN post ON label = doc_id
  UNION ALL
  SELECT doc_id, path, word, lines, [] FROM ordered JOIN post ON label = before
)
SELECT doc_id, path, word, max(old_lines) AS old_lines, max(new_lines) AS new_lines
FROM sides GROUP BY doc_id, path, word HAVING max(old_lines) <> max(new_lines)
"""
)


def index_revision_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each stored revision changes in the index, compared with the one before it."""
    return revisions.revision_changes(read_table(spark, tables_dir, "doc_texts"), corpus.stopwords(spark, tables_dir))


# DuckDB: the shared documents table seen as files.
DOCUMENTS_VIEWS = r"""
WITH arr AS (
  SELECT doc_id, coalesce(source, 'unknown') AS source, string_split(text, chr(10)) AS a FROM documents
),
raw AS (
  SELECT doc_id, source, generate_subscripts(a, 1) AS seq, unnest(a) AS line FROM arr
),
d_lines AS (SELECT 'doc_' || doc_id || '.txt' AS file, seq::BIGINT AS line_no, line FROM raw),
s_lines AS (
  SELECT source || '.txt' AS file, line,
         (row_number() OVER (PARTITION BY source ORDER BY doc_id, seq))::BIGINT AS line_no
  FROM raw
),
stop AS (SELECT DISTINCT lower(w) AS word FROM unnest(
  ['The', 'AND', 'of', 'to', 'is', 'le', 'la', 'de', 'der', 'und', 'el', 'don''t']) t(w))
"""

INDEX_DOCUMENTS_SQL = DOCUMENTS_VIEWS + index_sql("d_lines", "file") + "SELECT word, entries FROM idx"


def index_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The index of the documents table with each document as file ``doc_<id>.txt``."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text").repartition("doc_id")
    lines = docs.documents_as_files(documents)
    stop = stopwords_from_entries(spark, DOCUMENTS_STOP_ENTRIES)
    return postings.index_from_occurrences(_doc_index(lines, stop, "file", "doc_id"), held_by=("doc_id",))


INDEX_DOCUMENT_SOURCES_SQL = (
    DOCUMENTS_VIEWS + index_sql("s_lines", "file") + "SELECT word, entries FROM idx"
)


def index_document_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The index of the documents table with each source as one file ``<source>.txt``.

    A source's documents are its chunks in ``doc_id`` order: line numbers run
    on from one document to the next through the chunked numbering, so no
    source is ever gathered in one task. Documents without a source are lines
    of ``unknown.txt``.
    """
    source = F.coalesce("source", F.lit("unknown"))
    documents = (
        read_table(spark, tables_dir, "documents")
        .select("doc_id", source.alias("source"), "text")
        .repartition("doc_id")
    )
    pieces = docs.split_text(
        documents,
        F.col("text"),
        [F.concat(F.col("source"), F.lit(".txt")).alias("file"), F.col("doc_id").alias("chunk")],
    ).withColumnRenamed("line_no", "pos")
    counts = pieces.groupBy("file", "chunk").agg(F.max("pos").alias("n_lines"))
    offsets = chunk_line_offsets(counts, identity="file", width=DOCUMENTS_PER_RANGE)
    lines = number_positioned(pieces, offsets, identity="file")
    stop = stopwords_from_entries(spark, DOCUMENTS_STOP_ENTRIES)
    return postings.index_from_occurrences(_doc_index(lines, stop, "file"))


def shared_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The passages of 20 or more words that each document shares with an earlier one."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text").repartition("doc_id")
    return passages.shared_passages(documents)

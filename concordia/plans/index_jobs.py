"""The staged index jobs over the corpus tables, each run in fresh folders under the work dir."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from concordia.operators import blocks, numbering
from concordia.plans import cli, corpus
from concordia.plans import staged_index as staged
from concordia.plans.text_lines_jobs import CASE_SENSITIVE_INDEX_SQL, TEXT_LINES_VIEWS
from concordia.session import new_work_path
from concordia.sinks import blocks as block_sink
from concordia.sources.text_lines import read_text_folder

LINE_REBUILD_SQL = TEXT_LINES_VIEWS + "SELECT path, chunk, count(*) AS n_lines FROM vis GROUP BY path, chunk"


def _chunked_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lines of text_lines, checked to be numberable chunk by chunk."""
    lines = corpus.delivered(spark, tables_dir)
    numbering.require_disjoint_chunks(lines)
    return lines


def line_rebuild(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage 1: the saved line counts of every chunk, read back."""
    temp = new_work_path(spark, "index-temp")
    return staged.saved_chunk_counts(spark, corpus.delivered(spark, tables_dir), temp)


WORD_LINE_POSTINGS_SQL = TEXT_LINES_VIEWS + "SELECT word, file, lines FROM post"


def word_line_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stages 1 and 2: postings numbered from the saved chunk counts, read back."""
    temp = new_work_path(spark, "index-temp")
    return staged.saved_postings(
        spark,
        _chunked_lines(spark, tables_dir),
        corpus.stopwords(spark, tables_dir),
        temp,
    )


INVERTED_INDEX_SQL = TEXT_LINES_VIEWS + "SELECT word, entries FROM idx"


def inverted_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All three stages: the published index text read back as ``word, entries``."""
    base = new_work_path(spark, "inverted-index")
    return staged.build_staged_index(
        spark,
        _chunked_lines(spark, tables_dir),
        corpus.stopwords(spark, tables_dir),
        temp=f"{base}/temp",
        output=f"{base}/output",
    )


INDEX_COMMAND_OPTIONS_SQL = (
    "SELECT row_number() OVER (ORDER BY word) AS line_no, word || chr(9) || entries AS value "
    f"FROM ({CASE_SENSITIVE_INDEX_SQL})"
)


def index_command_options(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The one sorted file that the index command writes when words keep their case."""
    base = new_work_path(spark, "index-command")
    tables = tables_dir.rstrip("/")
    paths = [f"{tables}/text_lines.parquet", f"{base}/temp", f"{base}/output", f"{tables}/stop_lists.parquet#en"]
    if cli.main([*paths, "--case-sensitive", "--single-file"], spark=spark):
        raise RuntimeError("the index command failed")
    written = read_text_folder(spark, f"{base}/output", line_sep="\n")
    return numbering.number_lines(written, F.col("chunk"), strip_bom=False).select(
        "line_no", F.col("line").alias("value")
    )


WRITE_INDEX_BLOCKS_SQL = TEXT_LINES_VIEWS + """,
placed AS (
  SELECT word, file, line_no, (row_number() OVER (PARTITION BY word ORDER BY file, line_no) - 1) // 128 AS block
  FROM occ
),
gapped AS (
  SELECT *, line_no - coalesce(lag(line_no) OVER (PARTITION BY word, block, file ORDER BY line_no), 0) AS gap
  FROM placed
),
files AS (
  SELECT word, block, file, count(*) AS n, min(line_no) AS first_line, list(gap ORDER BY line_no, gap DESC) AS gaps
  FROM gapped GROUP BY word, block, file
)
SELECT word, block, sum(n)::BIGINT AS n, min(file) AS first_file, arg_min(first_line, file) AS first_line,
       list({'file': file, 'gaps': gaps} ORDER BY file) AS postings
FROM files GROUP BY word, block
"""


def write_index_blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The index saved in blocks of 128 line numbers, read back."""
    out = new_work_path(spark, "index-blocks")
    placed = blocks.place_in_order(corpus.kept(spark, tables_dir), corpus.HELD_BY)
    block_sink.write_index_blocks(blocks.posting_blocks(placed), out)
    return block_sink.read_index_blocks(spark, out)

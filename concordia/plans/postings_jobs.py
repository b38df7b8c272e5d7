"""Jobs over postings text saved by earlier index runs (the ``saved_postings`` table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from concordia.functions.render import render_entry
from concordia.operators import postings as postings_ops
from concordia.plans import corpus
from concordia.plans.text_lines_jobs import TEXT_LINES_VIEWS
from concordia.session import new_work_path
from concordia.sinks import text as text_sink
from concordia.sources import postings_text
from concordia.sources.tables import read_table

# DuckDB: distinct saved lines with the well-formedness rule and parsed parts.
SAVED_POSTINGS_VIEWS = r"""
WITH s AS (SELECT DISTINCT run, part_file, line_no, value FROM saved_postings),
p AS (
  SELECT run, part_file, line_no, value,
         regexp_extract(value, '(?s)^([^:]+):(.+)\t([1-9][0-9]*(?:,[1-9][0-9]*)*)$', 1) AS word,
         regexp_extract(value, '(?s)^([^:]+):(.+)\t([1-9][0-9]*(?:,[1-9][0-9]*)*)$', 2) AS file,
         regexp_extract(value, '(?s)^([^:]+):(.+)\t([1-9][0-9]*(?:,[1-9][0-9]*)*)$', 3) AS lst,
         regexp_full_match(value, '(?s)([^:]+):(.+)\t([1-9][0-9]*(?:,[1-9][0-9]*)*)') AS shape_ok
  FROM s
),
q AS (
  SELECT *, shape_ok AND list_bool_and(list_transform(string_split(lst, ','),
           lambda x: length(x) < 19 OR (length(x) = 19 AND x <= '9223372036854775807'))) AS well_formed
  FROM p
)
"""

READ_POSTINGS_SQL = SAVED_POSTINGS_VIEWS + (
    "SELECT run, part_file, line_no, word, file, "
    "list_transform(string_split(lst, ','), lambda x: x::BIGINT) AS lines FROM q WHERE well_formed"
)


def read_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Well-formed saved postings lines parsed into typed rows; malformed ones are quarantined."""
    return postings_text.read_postings_with_quarantine(
        read_table(spark, tables_dir, "saved_postings"), new_work_path(spark, "postings-quarantine")
    )


VALIDATE_SAVED_POSTINGS_SQL = SAVED_POSTINGS_VIEWS + (
    "SELECT run, part_file, line_no, value FROM q WHERE NOT coalesce(well_formed, false)"
)


def validate_saved_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved postings lines that are not well formed, for quarantine."""
    return postings_text.validate_saved_postings(read_table(spark, tables_dir, "saved_postings"))


def minimized_index(parsed: DataFrame) -> DataFrame:
    """One row per word from parsed saved lines: ``word, entries``.

    Each well-formed line gives one entry ``(file,list)`` with its list as
    written; entries are ordered by the bytes of file, then of the list. Words are
    dealt out by ranges, so that saving the rows in order needs no other shuffle.
    """
    pairs = F.sort_array(F.collect_list(F.struct("file", "lines_text")))
    entries = F.transform(pairs, lambda p: render_entry(p["file"], p["lines_text"]))
    dealt = parsed.select("word", "file", "lines_text").repartitionByRange("word")
    return dealt.groupBy("word").agg(F.array_join(entries, ",").alias("entries"))


def minimize_saved_postings(saved: DataFrame, output: str, quarantine: str) -> None:
    """Merges saved postings into index text at ``output``; malformed lines go to ``quarantine``.

    Both folders must not exist. The quarantine is written first, so a run
    that fails leaves no index behind.
    """
    parsed = postings_text.parsed_saved_postings(saved)
    parsed.where(~F.col("well_formed")).select(
        "run", "part_file", "line_no", "value"
    ).write.mode("errorifexists").parquet(quarantine)
    text_sink.write_index(minimized_index(parsed.where("well_formed")), output)


INDEX_MINIMIZE_SQL = SAVED_POSTINGS_VIEWS + (
    "SELECT word, string_agg('(' || file || ',' || lst || ')', ',' ORDER BY file, lst) AS entries "
    "FROM q WHERE well_formed GROUP BY word"
)


def index_minimize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merges the saved postings of earlier runs into sorted index text and returns it parsed."""
    out = new_work_path(spark, "minimized-index")
    minimize_saved_postings(
        read_table(spark, tables_dir, "saved_postings"), f"{out}/index", f"{out}/quarantine"
    )
    return text_sink.parse_index_text(text_sink.read_text_values(spark, f"{out}/index"))


def postings_drift(saved: DataFrame, current: DataFrame) -> DataFrame:
    """Compares saved postings lines with current postings ``word, file, lines``.

    One row per distinct well-formed saved line: ``run, part_file, line_no,
    word, file, status`` where status is ``same`` (the current posting lists
    exactly these numbers in this order), ``changed`` (the posting exists with
    other numbers) or ``missing`` (the word no longer occurs in that file).
    Both sides are keyed by ``(word, file)``, so the join spreads by posting.
    """
    now = current.select("word", "file", F.col("lines").alias("current_lines"))
    joined = postings_text.read_postings(saved).join(now, ["word", "file"], "left")
    status = (
        F.when(F.col("current_lines").isNull(), F.lit("missing"))
        .when(F.col("lines") == F.col("current_lines"), F.lit("same"))
        .otherwise(F.lit("changed"))
    )
    return joined.select("run", "part_file", "line_no", "word", "file", status.alias("status"))


def saved_postings_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which saved postings lines still match the current index of text_lines (stop list 'en')."""
    current = postings_ops.sort_posting_lines(corpus.kept(spark, tables_dir))
    return postings_drift(read_table(spark, tables_dir, "saved_postings"), current)


def _saved_postings_drift_sql() -> str:
    return (
        TEXT_LINES_VIEWS
        + ","
        + SAVED_POSTINGS_VIEWS.replace("WITH s AS", "s AS", 1)
        + """
SELECT q.run, q.part_file, q.line_no, q.word, q.file,
       CASE WHEN post.word IS NULL THEN 'missing'
            WHEN list_transform(string_split(q.lst, ','), lambda x: x::BIGINT) = post.lines THEN 'same'
            ELSE 'changed' END AS status
FROM q LEFT JOIN post ON post.word = q.word AND post.file = q.file
WHERE q.well_formed
"""
    )


SAVED_POSTINGS_DRIFT_SQL = _saved_postings_drift_sql()

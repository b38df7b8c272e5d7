"""Jobs over the ``text_lines`` and ``stop_lists`` tables of a corpus folder.

Each job is a function ``(spark, tables_dir) -> DataFrame``. The ``*_SQL``
constants state the same results in DuckDB SQL over views named after the
tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from concordia.operators import numbering, postings, sketches, stats, tokens
from concordia.plans import corpus
from concordia.session import new_work_path
from concordia.sinks import table as table_sink
from concordia.sinks import text as text_sink
from concordia.sources import stopwords
from concordia.sources.tables import read_table
from concordia.sources.text_lines import clean_lines



def duckdb_word(column: str) -> str:
    """DuckDB expression lowercasing a token like Spark's ``lower``.

    DuckDB lowercases a final capital sigma to σ, so the token is rewritten to
    ς first where the Unicode final-sigma rule applies (after a letter, not
    before one).
    """
    return (
        rf"lower(regexp_replace({column}, '(\pL\p{{Mn}}*)Σ(\p{{Mn}}*)($|[^\pL\p{{Mn}}])', "
        r"'\1ς\2\3', 'g'))"
    )


# DuckDB views shared by the SQL statements of this module.
TEXT_LINES_VIEWS = r"""
WITH vis AS (
  SELECT DISTINCT path, chunk, "offset", line FROM text_lines
  WHERE NOT regexp_matches(path, '(^|/)[_.]')
),
num AS (
  SELECT path, regexp_extract(path, '[^/]*$') AS file, chunk, "offset", line AS raw_line,
         row_number() OVER (PARTITION BY path ORDER BY "offset") AS line_no
  FROM vis
),
lines AS (
  SELECT path, file, chunk, "offset", line_no,
         CASE WHEN line_no = 1 AND starts_with(raw_line, chr(65279)) THEN substr(raw_line, 2)
              ELSE raw_line END AS line
  FROM num
),
tok AS (
  SELECT path, file, line_no, token FROM (
    SELECT path, file, line_no,
           unnest(regexp_split_to_array(line, '[\t\x20-\x2F\x3A-\x3F\x5B-\x60\x7B-\x7E]+')) AS token
    FROM lines)
  WHERE token <> ''
),
low AS (
  SELECT @WORD@ AS word, path, file, line_no, token
  FROM tok
),
stop AS (SELECT DISTINCT lower(entry) AS word FROM stop_lists WHERE list_name = 'en'),
occ AS (SELECT word, path, file, line_no FROM low WHERE word NOT IN (SELECT word FROM stop)),
post AS (
  SELECT word, file, count(*) AS n, sum(line_no)::BIGINT AS line_sum,
         list(line_no ORDER BY line_no DESC) AS lines,
         string_agg(line_no::VARCHAR, ',' ORDER BY line_no DESC) AS lines_csv
  FROM occ GROUP BY word, file
),
idx AS (
  SELECT word, string_agg('(' || file || ',' || lines_csv || ')', ',' ORDER BY file) AS entries
  FROM post GROUP BY word
)
""".replace("@WORD@", duckdb_word("token"))


def _sql(select: str) -> str:
    return TEXT_LINES_VIEWS + select


# --- scans and line numbering -------------------------------------------------

SCAN_TEXT_LINES_SQL = _sql('SELECT file, path, chunk, "offset", line FROM lines')


def scan_text_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corpus lines: hidden paths dropped, repeated deliveries once, first-line BOM removed."""
    return clean_lines(read_table(spark, tables_dir, "text_lines"))


NUMBER_LINES_SQL = _sql("SELECT path, file, line_no, line FROM lines")


def number_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line numbered from 1 within its path, whatever the chunks and arrival order."""
    return corpus.numbered(spark, tables_dir).select("path", "file", "line_no", "line")


COUNT_CHUNK_LINES_SQL = _sql("SELECT path, chunk, count(*) AS n_lines FROM vis GROUP BY path, chunk")


def count_chunk_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct lines in each chunk of each path."""
    return corpus.chunk_counts(spark, tables_dir)


CHUNK_LINE_OFFSETS_SQL = _sql(
    "SELECT path, chunk, (min(line_no) - 1)::BIGINT AS line_offset FROM lines GROUP BY path, chunk"
)


def chunk_line_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of the same path in all earlier chunks, for every chunk."""
    return numbering.chunk_line_offsets(corpus.chunk_counts(spark, tables_dir))


# --- tokens and stop words ----------------------------------------------------

TOKENIZE_SQL = _sql("SELECT path, line_no, token FROM tok")


def tokenize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every token of every numbered line, case kept."""
    return corpus.token_rows(spark, tables_dir).select("path", "line_no", "token")


LOWERCASE_TOKENS_SQL = _sql("SELECT word, path, line_no FROM low")


def lowercase_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every token lowercased: one word occurrence per token."""
    return corpus.occurrences(spark, tables_dir).select("word", "path", "line_no")


REMOVE_STOPWORDS_SQL = _sql("SELECT word, path, line_no FROM occ")


def remove_stopwords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word occurrences that are not in stop list 'en', repeats kept."""
    return corpus.kept(spark, tables_dir).select("word", "path", "line_no")


LOAD_STOPWORDS_SQL = _sql("SELECT word FROM stop")


def load_stopwords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stop list 'en' as distinct lowercased entries."""
    return corpus.stopwords(spark, tables_dir)


STOPWORD_HITS_SQL = _sql(
    "SELECT s.word, count(l.word) AS n_removed FROM stop s LEFT JOIN low l ON l.word = s.word "
    "GROUP BY s.word"
)


def stopword_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many occurrences each stop word removed, zeros included."""
    return tokens.stopword_hits(
        corpus.line_words(spark, tables_dir), corpus.stopwords(spark, tables_dir)
    )


UNMATCHABLE_STOPWORDS_SQL = r"""
SELECT DISTINCT list_name, line_no, entry FROM stop_lists
WHERE lower(entry) = '' OR regexp_matches(lower(entry), '[\t\x20-\x2F\x3A-\x3F\x5B-\x60\x7B-\x7E]')
"""


def unmatchable_stopwords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stop-list entries, of every list, that can never remove a word."""
    return stats.unmatchable_stopwords(read_table(spark, tables_dir, "stop_lists"))


# --- postings and the index ---------------------------------------------------

BUILD_POSTINGS_SQL = _sql("SELECT word, file, n, line_sum FROM post")


def build_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per word and file label: occurrences and the sum of their line numbers."""
    return postings.build_postings(corpus.kept(spark, tables_dir))


SORT_POSTING_LINES_SQL = _sql("SELECT word, file, lines FROM post")


def sort_posting_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per word and file label: every line number, descending, repeats kept."""
    return postings.sort_posting_lines(corpus.kept(spark, tables_dir), held_by=corpus.HELD_BY)


MERGE_POSTINGS_SQL = _sql(
    "SELECT word, list({'file': file, 'lines': lines} ORDER BY file) AS postings "
    "FROM post GROUP BY word"
)


def merge_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One typed index row per word: its postings ordered by file bytes."""
    return postings.merge_postings(sort_posting_lines(spark, tables_dir))


FORMAT_POSTINGS_SQL = _sql(
    "SELECT word, file, '(' || file || ',' || lines_csv || ')' AS entry FROM post"
)


def format_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each posting rendered as '(file,n,n,...)'."""
    return postings.format_postings(sort_posting_lines(spark, tables_dir))


FORMAT_INDEX_SQL = _sql("SELECT word, entries FROM idx")


def format_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each word's entries joined by ',' in file byte order."""
    return postings.index_from_occurrences(corpus.kept(spark, tables_dir), held_by=corpus.HELD_BY)


SORT_INDEX_SQL = _sql("SELECT word, entries FROM idx ORDER BY word")


def sort_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rendered index ordered by word bytes, as the output files list it."""
    return postings.sort_index(format_index(spark, tables_dir))


INVERTED_INDEX_BY_PATH_SQL = _sql(
    """, ppost AS (
  SELECT word, path, string_agg(line_no::VARCHAR, ',' ORDER BY line_no DESC) AS lines_csv
  FROM occ GROUP BY word, path
)
SELECT word, string_agg('(' || path || ',' || lines_csv || ')', ',' ORDER BY path) AS entries
FROM ppost GROUP BY word
"""
)


def inverted_index_by_path(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The index with full paths as file identity, so equal base names stay apart."""
    return postings.index_from_occurrences(corpus.kept(spark, tables_dir), "path", corpus.HELD_BY)


CASE_SENSITIVE_INDEX_SQL = _sql(
    """, cs_stop AS (SELECT DISTINCT entry FROM stop_lists WHERE list_name = 'en'),
cs_post AS (
  SELECT token AS word, file, string_agg(line_no::VARCHAR, ',' ORDER BY line_no DESC) AS lines_csv
  FROM tok WHERE token NOT IN (SELECT entry FROM cs_stop) GROUP BY token, file
)
SELECT word, string_agg('(' || file || ',' || lines_csv || ')', ',' ORDER BY file) AS entries
FROM cs_post GROUP BY word
"""
)


def case_sensitive_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The index without lowercasing; a token is dropped only if a stop entry equals it exactly."""
    exact = stopwords.load_stopwords(
        read_table(spark, tables_dir, "stop_lists"), corpus.DEFAULT_STOP_LIST, case_sensitive=True
    )
    as_written = corpus.token_rows(spark, tables_dir).withColumnRenamed("token", "word")
    return postings.index_from_occurrences(tokens.remove_stopwords(as_written, exact), held_by=corpus.HELD_BY)


# --- sinks ----------------------------------------------------------------------

WRITE_POSTINGS_SQL = _sql("SELECT word || ':' || file || chr(9) || lines_csv AS value FROM post")


def write_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saves the postings as sorted 'word:file<TAB>lines' text and returns the lines read back."""
    out = new_work_path(spark, "postings-text")
    pieces = postings.posting_pieces(corpus.kept(spark, tables_dir), held_by=corpus.HELD_BY)
    text_sink.write_posting_pieces(pieces, out)
    return text_sink.read_text_values(spark, out)


WRITE_INDEX_SQL = _sql("SELECT word || chr(9) || entries AS value FROM idx")


def write_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saves the index as 'word<TAB>entries' text sorted by word and returns it read back."""
    out = new_work_path(spark, "index-text")
    text_sink.write_index(format_index(spark, tables_dir), out)
    return text_sink.read_text_values(spark, out)


WRITE_INDEX_TABLE_SQL = MERGE_POSTINGS_SQL


def write_index_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saves the typed index as a Parquet table and returns it read back."""
    out = new_work_path(spark, "index-table")
    table_sink.write_index_table(merge_postings(spark, tables_dir), out)
    return table_sink.read_index_table(spark, out)


# --- statistics -------------------------------------------------------------------

WORD_COUNTS_SQL = _sql("SELECT word, count(*) AS n FROM occ GROUP BY word")


def word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of every indexed word over the whole corpus."""
    return stats.word_counts(corpus.kept_words(spark, tables_dir))


DOCUMENT_FREQUENCY_SQL = _sql(
    "SELECT word, count(DISTINCT file) AS n_files, count(DISTINCT path) AS n_paths, "
    "count(DISTINCT (path, line_no)) AS n_lines, count(*) AS n_occurrences FROM occ GROUP BY word"
)


def document_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per word: distinct file labels, paths and lines holding it, and its occurrences."""
    return stats.document_frequency(corpus.kept_block_words(spark, tables_dir), corpus.HELD_BY)


TOP_WORDS_SQL = _sql(
    """, wc AS (SELECT word, count(*) AS n FROM occ GROUP BY word)
SELECT (row_number() OVER (ORDER BY n DESC, word))::INTEGER AS rank, word, n
FROM wc ORDER BY n DESC, word LIMIT 100
"""
)


def top_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 most frequent indexed words, ties broken by word bytes."""
    return stats.top_words(word_counts(spark, tables_dir), 100)


TOP_WORDS_PER_FILE_SQL = _sql(
    """, pc AS (SELECT path, word, count(*) AS n FROM occ GROUP BY path, word),
r AS (SELECT path, (row_number() OVER (PARTITION BY path ORDER BY n DESC, word))::INTEGER AS rank,
             word, n FROM pc)
SELECT path, rank, word, n FROM r WHERE rank <= 5
"""
)


def top_words_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five most frequent words of every path."""
    return stats.top_words_per_file(corpus.kept_words(spark, tables_dir), 5)


LARGEST_INDEX_ENTRIES_SQL = _sql(
    """, sizes AS (
  SELECT i.word, octet_length(encode(i.word || chr(9) || i.entries))::BIGINT AS n_bytes,
         p.n_files, p.n_occurrences
  FROM idx i JOIN (SELECT word, count(*) AS n_files, sum(n)::BIGINT AS n_occurrences
                   FROM post GROUP BY word) p USING (word)
)
SELECT (row_number() OVER (ORDER BY n_bytes DESC, word))::INTEGER AS rank, word, n_bytes,
       n_files, n_occurrences
FROM sizes ORDER BY n_bytes DESC, word LIMIT 100
"""
)


def largest_index_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 words with the largest rendered index lines."""
    return stats.largest_index_entries(corpus.kept(spark, tables_dir), 100)


BASE_NAME_COLLISIONS_SQL = _sql(
    "SELECT regexp_extract(path, '[^/]*$') AS file, count(DISTINCT path) AS n_paths, "
    "count(*) AS n_lines FROM vis GROUP BY 1 HAVING count(DISTINCT path) >= 2"
)


def base_name_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Base names shared by several paths, whose postings the base-name index merges."""
    return stats.base_name_collisions(corpus.chunk_counts(spark, tables_dir))


FILE_TERM_STATS_SQL = _sql(
    """, ls AS (SELECT path, file, count(*) AS n_lines, count(DISTINCT chunk) AS n_chunks
           FROM lines GROUP BY path, file),
ts AS (SELECT path, count(*) AS n_tokens FROM low GROUP BY path),
os AS (SELECT path, count(*) AS n_occurrences, count(DISTINCT word) AS n_words FROM occ GROUP BY path)
SELECT ls.path, ls.file, ls.n_lines, ls.n_chunks, coalesce(ts.n_tokens, 0) AS n_tokens,
       coalesce(os.n_occurrences, 0) AS n_occurrences, coalesce(os.n_words, 0) AS n_words
FROM ls LEFT JOIN ts USING (path) LEFT JOIN os USING (path)
"""
)


def file_term_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per path: lines, chunks, tokens, kept occurrences and distinct words."""
    return stats.file_term_stats(
        corpus.chunk_counts(spark, tables_dir), corpus.flagged(spark, tables_dir)
    )


INDEX_SUMMARY_SQL = _sql(
    """SELECT (SELECT count(DISTINCT path) FROM lines) AS n_paths,
       (SELECT count(DISTINCT file) FROM lines) AS n_files,
       (SELECT count(*) FROM lines) AS n_lines,
       (SELECT count(*) FROM tok) AS n_tokens,
       (SELECT count(*) FROM occ) AS n_occurrences,
       (SELECT count(*) FROM post) AS n_postings,
       (SELECT count(*) FROM idx) AS n_words
"""
)


def index_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row with the sizes of the index at every stage."""
    return stats.index_summary(
        corpus.chunk_counts(spark, tables_dir),
        corpus.flagged(spark, tables_dir),
        corpus.kept_words(spark, tables_dir).select("word", "file").distinct(),
    )


# --- estimates ----------------------------------------------------------------------


def approx_distinct_words_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A HyperLogLog++ estimate of each path's distinct indexed words."""
    return sketches.approx_distinct_words_per_file(corpus.kept_words(spark, tables_dir))


def approx_top_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """About the 100 most frequent indexed words, from a mergeable frequent-items sketch."""
    return sketches.approx_top_words(corpus.kept_words(spark, tables_dir), 100)

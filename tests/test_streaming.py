"""Streaming jobs over a stream built by the test: late and repeated chunks, and a restart."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from concordia.operators import postings, tokens
from concordia.operators.numbering import number_lines
from concordia.sources.stopwords import stopwords_from_entries
from concordia.sources.text_lines import visible_lines
from concordia.streaming.revisions import (
    compact_revision_index,
    current_revision_index,
    start_revision_index,
)
from concordia.streaming.word_counts import compact_word_counts, current_word_counts, start_word_counts

SCHEMA = "path string, chunk bigint, offset bigint, line string, read_at timestamp"

# Made-up deliveries: f.txt's chunk 100 arrives first, chunk 0 (with the
# file's first line and its U+FEFF) arrives in a later batch, and chunk 100
# is delivered again.
BATCHES = [
    [("/c/f.txt", 100, 100, "dog fox", "2026-01-01 10:05:00"),
     ("/c/f.txt", 100, 150, "\ufeffodd dog", "2026-01-01 10:05:00"),
     ("/c/g.txt", 0, 0, "\ufeffThe dog", "2026-01-01 11:00:00")],
    [("/c/f.txt", 0, 3, "\ufeffFox the", "2026-01-03 09:00:00"),
     ("/c/f.txt", 100, 100, "dog fox", "2026-01-01 10:05:00"),
     ("/c/_hidden.txt", 0, 0, "dog", "2026-01-03 09:00:00")],
    [("/c/f.txt", 100, 150, "\ufeffodd dog", "2026-01-01 10:05:00"),
     ("/d/g.txt", 0, 7, "dog", "2026-01-03 09:30:00")],
]


def _write_batch(spark, folder, rows):
    df = spark.createDataFrame(rows, "path string, chunk bigint, offset bigint, line string, read_at string")
    df.withColumn("read_at", F.to_timestamp("read_at")).coalesce(1).write.mode("append").parquet(folder)


def _batch_index(spark, rows, stop):
    df = spark.createDataFrame(rows, "path string, chunk bigint, offset bigint, line string, read_at string")
    kept = tokens.remove_stopwords(tokens.lowercase_tokens(tokens.tokenize(number_lines(visible_lines(df)))), stop)
    return {r.word: r.entries for r in postings.index_from_occurrences(kept).collect()}


@pytest.fixture()
def stop(spark):
    return stopwords_from_entries(spark, ["the"])


def _run(start, spark, source, stop, state, checkpoint):
    stream = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(source)
    start(stream, stop, state, checkpoint).awaitTermination()


def test_word_counts_per_hour(spark, tmp_path, stop):
    source, state, ckpt = str(tmp_path / "src"), str(tmp_path / "state"), str(tmp_path / "ckpt")
    _write_batch(spark, source, BATCHES[0])
    _run(start_word_counts, spark, source, stop, state, ckpt)
    compact_word_counts(spark, state)
    for rows in BATCHES[1:]:
        _write_batch(spark, source, rows)
    _run(start_word_counts, spark, source, stop, state, ckpt)
    got = {(str(r.window_start), r.word): r.n for r in current_word_counts(spark, state).collect()}
    compact_word_counts(spark, state)
    assert {(str(r.window_start), r.word): r.n for r in current_word_counts(spark, state).collect()} == got
    assert got == {
        ("2026-01-01 10:00:00", "dog"): 2, ("2026-01-01 10:00:00", "fox"): 1,
        ("2026-01-01 10:00:00", "\ufeffodd"): 1, ("2026-01-01 11:00:00", "dog"): 1,
        ("2026-01-03 09:00:00", "fox"): 1, ("2026-01-03 09:00:00", "dog"): 1,
    }


def test_revision_index_keeps_newest(spark, tmp_path, stop):
    source, state, ckpt = str(tmp_path / "src"), str(tmp_path / "state"), str(tmp_path / "ckpt")
    schema = "doc_id bigint, path string, revision int, modified_at timestamp, ingested_at timestamp, text string"
    # Made-up revisions: revision 2 arrives before the late revision 1.
    batches = [
        [(2, "/p/a.txt", 2, "2026-01-02 00:00:00", "2026-01-02 00:00:01", "new text\nnew")],
        [(1, "/p/a.txt", 1, "2026-01-01 00:00:00", "2026-01-05 00:00:00", "old words"),
         (3, "/p/b.txt", 1, "2026-01-01 00:00:00", "2026-01-05 00:00:00", None)],
    ]
    for rows in batches:
        df = spark.createDataFrame(rows, "doc_id bigint, path string, revision int, modified_at string, ingested_at string, text string")
        df.select("doc_id", "path", "revision", F.to_timestamp("modified_at").alias("modified_at"),
                  F.to_timestamp("ingested_at").alias("ingested_at"), "text").coalesce(1).write.mode("append").parquet(source)
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(source)
        start_revision_index(stream, stop, state, ckpt).awaitTermination()
        compact_revision_index(spark, state)
    got = sorted((r.word, r.path, list(r.lines)) for r in current_revision_index(spark, state).collect())
    assert got == [("new", "/p/a.txt", [2, 1]), ("text", "/p/a.txt", [1])]

"""Indexed-word counts per UTC hour of arrival while lines stream in.

Each micro-batch commits count changes: +1 for every occurrence in a line
never seen before, counted in the hour of its own ``read_at`` however late it
comes. A file's first line loses a leading U+FEFF; when a late chunk brings a
line before a stored first line that starts with U+FEFF, the batch also
commits the correction for that line. Summing the committed changes gives
the counts. No watermark drops anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from concordia.functions.text import BYTE_ORDER_MARK, split_tokens, strip_leading_bom
from concordia.operators.tokens import remove_stopwords
from concordia.streaming import line_store
from concordia.streaming.epoch_log import EpochLog

DELTAS_SCHEMA = "window_start timestamp, word string, n bigint, epoch bigint"
WINDOW = "1 hour"


def _signed_words(rows: DataFrame, stopwords: DataFrame) -> DataFrame:
    tokens = rows.select(
        "read_at", "sign", F.explode(split_tokens(F.col("line"))).alias("token")
    ).where(F.col("token") != F.lit(""))
    words = tokens.select("read_at", "sign", F.lower(F.col("token")).alias("word"))
    return remove_stopwords(words, stopwords)


def count_batch(log: EpochLog, stopwords: DataFrame, batch: DataFrame, epoch: int) -> None:
    """Commits the count changes of one micro-batch of ``text_lines`` rows."""
    if log.is_committed(epoch):
        return
    lines = line_store.batch_lines(batch).persist()
    try:
        stored = line_store.stored_lines(log, line_store.touched_buckets(lines), lines.select("path").distinct())
        # read once for all uses below, which need no text but that of lines with a leading U+FEFF
        marked = F.when(F.col("line").startswith(BYTE_ORDER_MARK), F.col("line"))
        earlier = stored.select("path", "offset", "read_at", marked.alias("line")).persist()
        new = lines.join(earlier.select("path", "offset"), ["path", "offset"], "left_anti").persist()
        firsts_before = earlier.groupBy("path").agg(F.min("offset").alias("first_before"))
        firsts_after = (
            earlier.select("path", "offset")
            .unionByName(new.select("path", "offset"))
            .groupBy("path")
            .agg(F.min("offset").alias("first_after"))
        )
        firsts = firsts_after.join(firsts_before, "path", "left")
        added = new.join(firsts, "path").select(
            "read_at",
            F.when(F.col("offset") == F.col("first_after"), strip_leading_bom(F.col("line")))
            .otherwise(F.col("line"))
            .alias("line"),
            F.lit(1).alias("sign"),
        )
        demoted = earlier.join(firsts, "path").where(
            (F.col("offset") == F.col("first_before"))
            & (F.col("first_after") < F.col("first_before"))
            & F.col("line").startswith(BYTE_ORDER_MARK)
        )
        corrections = demoted.select(
            "read_at", strip_leading_bom(F.col("line")).alias("line"), F.lit(-1).alias("sign")
        ).unionByName(demoted.select("read_at", "line", F.lit(1).alias("sign")))
        deltas = (
            _signed_words(added.unionByName(corrections), stopwords)
            .groupBy(F.window("read_at", WINDOW).start.alias("window_start"), "word")
            .agg(F.sum("sign").cast("long").alias("n"))
            .where(F.col("n") != 0)
        )
        attempt = log.new_attempt(epoch)
        line_store.store_new(log, attempt, new, epoch)
        log.write(attempt, "deltas", deltas, epoch)
        log.commit(epoch, attempt)
        new.unpersist()
        earlier.unpersist()
    finally:
        lines.unpersist()


def start_word_counts(
    lines_stream: DataFrame,
    stopwords: DataFrame,
    state_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Starts counting indexed words per hour of a stream of ``text_lines`` rows."""
    log = EpochLog(lines_stream.sparkSession, state_dir)
    log.claim(checkpoint_dir)
    writer = lines_stream.writeStream.foreachBatch(
        lambda df, epoch: count_batch(log, stopwords, df, epoch)
    ).option("checkpointLocation", checkpoint_dir)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def current_word_counts(spark: SparkSession, state_dir: str) -> DataFrame:
    """Counts so far: ``window_start, word, n``."""
    deltas = EpochLog(spark, state_dir).read("deltas", DELTAS_SCHEMA)
    return (
        deltas.groupBy("window_start", "word")
        .agg(F.sum("n").cast("long").alias("n"))
        .where(F.col("n") > 0)
    )


def compact_word_counts(spark: SparkSession, state_dir: str) -> int | None:
    """Folds the committed epochs of the hourly counts into one snapshot (between stream runs)."""
    log = EpochLog(spark, state_dir)

    def totals() -> DataFrame:
        return (
            log.read("deltas", DELTAS_SCHEMA)
            .groupBy("window_start", "word")
            .agg(F.sum("n").cast("long").alias("n"), F.max("epoch").alias("epoch"))
            .where(F.col("n") != 0)
        )

    return log.compact(
        {"lines": (lambda: line_store.all_lines(log), "bucket"), "deltas": (totals, None)}
    )

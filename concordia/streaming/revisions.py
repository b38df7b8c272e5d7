"""The current-revision document index maintained while revisions stream in.

A revision replaces a path's postings only when it is newer than the stored
one by (revision, modified_at, doc_id); a late older revision changes
nothing. Each micro-batch commits the versions it accepted and their
postings; the current index takes, for every path, the postings of its
newest committed version, so replaced postings disappear.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from concordia.operators import postings, tokens
from concordia.sources.documents import latest_revisions, split_text
from concordia.streaming.epoch_log import EpochLog

VERSIONS_SCHEMA = "path string, revision int, modified_at timestamp, doc_id bigint, epoch bigint"
POSTINGS_SCHEMA = "word string, path string, lines array<bigint>, epoch bigint"


def _version_key(prefix: str = "") -> F.Column:
    return F.struct(
        F.col(f"{prefix}revision").alias("revision"),
        F.col(f"{prefix}modified_at").alias("modified_at"),
        F.col(f"{prefix}doc_id").alias("doc_id"),
    )


def revision_batch(log: EpochLog, stopwords: DataFrame, batch: DataFrame, epoch: int) -> None:
    """Accepts the revisions of one micro-batch that are newer than the stored ones."""
    if log.is_committed(epoch):
        return
    winners = latest_revisions(batch).persist()
    try:
        stored = (
            log.read("versions", VERSIONS_SCHEMA)
            .groupBy("path")
            .agg(F.max(_version_key()).alias("stored_key"))
        )
        newer = (
            winners.join(stored, "path", "left")
            .where(F.col("stored_key").isNull() | (_version_key() > F.col("stored_key")))
            .drop("stored_key")
            .persist()
        )
        lines = split_text(newer, F.col("text"), ["path"])
        kept = tokens.remove_stopwords(
            tokens.lowercase_tokens(tokens.tokenize(lines, keep=("path", "line_no"))), stopwords
        )
        attempt = log.new_attempt(epoch)
        log.write(attempt, "versions", newer.select("path", "revision", "modified_at", "doc_id"), epoch)
        log.write(attempt, "postings", postings.sort_posting_lines(kept, label="path"), epoch)
        log.commit(epoch, attempt)
        newer.unpersist()
    finally:
        winners.unpersist()


def start_revision_index(
    docs_stream: DataFrame,
    stopwords: DataFrame,
    state_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Starts maintaining the current-revision index of a stream of ``doc_texts`` rows."""
    log = EpochLog(docs_stream.sparkSession, state_dir)
    log.claim(checkpoint_dir)
    writer = docs_stream.writeStream.foreachBatch(
        lambda df, epoch: revision_batch(log, stopwords, df, epoch)
    ).option("checkpointLocation", checkpoint_dir)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def current_revision_index(spark: SparkSession, state_dir: str) -> DataFrame:
    """Postings of every path's newest accepted revision: ``word, path, lines``."""
    log = EpochLog(spark, state_dir)
    current = (
        log.read("versions", VERSIONS_SCHEMA)
        .groupBy("path")
        .agg(F.max_by("epoch", _version_key()).alias("epoch"))
    )
    return (
        log.read("postings", POSTINGS_SCHEMA)
        .join(current, ["path", "epoch"])
        .select("word", "path", "lines")
    )


def compact_revision_index(spark: SparkSession, state_dir: str) -> int | None:
    """Folds the committed epochs of the revision index into one snapshot (between stream runs)."""
    log = EpochLog(spark, state_dir)

    def versions() -> DataFrame:
        best = (
            log.read("versions", VERSIONS_SCHEMA)
            .groupBy("path")
            .agg(F.max_by(F.struct("revision", "modified_at", "doc_id", "epoch"), _version_key()).alias("v"))
        )
        return best.select(
            "path", "v.revision", "v.modified_at", "v.doc_id", F.col("v.epoch").alias("epoch")
        )

    def current() -> DataFrame:
        return log.read("postings", POSTINGS_SCHEMA).join(
            versions().select("path", "epoch"), ["path", "epoch"]
        ).select("word", "path", "lines", "epoch")

    return log.compact({"versions": (versions, None), "postings": (current, None)})

"""Importance resampling: drawing the documents that look most like a target text.

Texts are bags of hashed word runs. A run's bucket weighs as much as it is more
frequent in the target than in the corpus, a document's weight is the sum over
its runs, and Gumbel noise on the weights turns the highest scores into a random
draw without replacement (Xie et al., "Data Selection for Language Models via
Importance Resampling", 2023).

A run's bucket is its CRC-32 modulo the number of buckets, and hashing is most of the
work. Word frequencies have a short head and a long tail: tasks are sent a table
of the CRC states of frequent words and pairs, from which longer runs go on, and
hash only the runs that are not in it. Which runs are in the table changes the speed
and never a bucket, so a sample of documents is enough to choose them.

Every text is read whole. A null text, or one without words, has no features and
weight 0. Repeated rows are documents of their own. A null id draws like an empty
one and comes first among equal scores. An empty corpus gives an empty result;
against an empty target rare runs weigh more than frequent ones.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from concordia.llm.components import saved
from concordia.operators.prefix import exclusive_running_sum
from concordia.sources.tables import read_table

BUCKETS = 10_000
#: Documents from which the frequent words are taken, and how many words and pairs are sent to tasks.
HEAD_DOCUMENTS = 2000
HEAD_WORDS = 20_000
HEAD_PAIRS = 20_000
#: Bytes of a text whose words are held at once.
PIECE_BYTES = 1 << 20

#: Lower-cases A to Z; other ASCII characters but digits become spaces, and all others stay.
_WORD_BYTES = bytes(
    b if b >= 128 or chr(b).isdigit() or chr(b).islower() else b + 32 if chr(b).isupper() else 32 for b in range(256)
)


class Head(dict):
    """CRC-32 of frequent words, and of frequent pairs; that of any other word is computed."""

    def __init__(self, words: list[bytes] = (), pairs: list[tuple[bytes, bytes]] = ()):
        super().__init__((word, crc32(word)) for word in words)
        self.pairs = {pair: crc32(b" ".join(pair)) for pair in pairs}

    def __missing__(self, word: bytes) -> int:
        return crc32(word)

    def __reduce__(self):
        return Head, (list(self), list(self.pairs))


class Runs(NamedTuple):
    """How many words a feature may have, and the buckets that features are hashed to."""

    longest: int = 1
    buckets: int = BUCKETS


def words_of(text: str) -> Iterator[list[bytes]]:
    """The words of a whole text in order, a piece at a time."""
    data = text.encode().translate(_WORD_BYTES)
    start = 0
    while start < len(data):
        end = data.find(b" ", start + PIECE_BYTES)
        end = len(data) if end < 0 else end
        yield data[start:end].split()
        start = end


def run_buckets(text: str | None, runs: Runs, head: Head) -> Iterator[tuple[int, np.ndarray]]:
    """Words and the buckets of all runs that end in them, a piece of the text at a time."""
    before: list[bytes] = []
    for new in words_of(text or ""):
        words = before + new
        codes = list(map(head.__getitem__, words))
        found = [codes[len(before) :]]
        for length in range(2, runs.longest + 1):
            ends = words[length - 1 :]
            if length == 2:
                known = map(head.pairs.get, zip(words, ends))
                codes = [crc32(b" " + w, c) if k is None else k for c, w, k in zip(codes, ends, known)]
            else:
                codes = [crc32(b" " + w, c) for c, w in zip(codes, ends)]
            found.append(codes[max(0, len(before) - length + 1) :])
        flat = np.fromiter((c for part in found for c in part), np.int64) if len(found) > 1 else np.array(found[0], np.int64)
        yield len(new), flat % runs.buckets
        before = words[len(words) - runs.longest + 1 :] if runs.longest > 1 else []


def frequent_runs(docs: DataFrame, runs: Runs) -> Head:
    """The most frequent words, and pairs if features have any, of about HEAD_DOCUMENTS documents."""
    sample = docs.select("text").sample(min(1.0, HEAD_DOCUMENTS / max(1, docs.count())), seed=0)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, pairs = Counter(), Counter()
        for text in (t for batch in batches for t in batch.column(0).to_pylist() if t):
            for piece in words_of(text):
                words.update(piece)
                if runs.longest > 1:
                    pairs.update(zip(piece, piece[1:]))
        top = [(w, b"", n) for w, n in words.most_common(HEAD_WORDS)]
        top += [(*pair, n) for pair, n in pairs.most_common(HEAD_PAIRS)]
        yield pa.RecordBatch.from_arrays(
            [pa.array([x[i] for x in top], kind) for i, kind in enumerate((pa.binary(), pa.binary(), pa.int64()))],
            names=["first", "second", "n"],
        )

    counted = sample.mapInArrow(count, "first binary, second binary, n long").groupBy("first", "second").agg(F.sum("n").alias("n"))
    best = [F.desc("n"), F.asc("first"), F.asc("second")]
    single = F.octet_length("second") == 0
    words = [bytes(r.first) for r in counted.where(single).orderBy(*best).limit(HEAD_WORDS).collect()]
    if runs.longest == 1:
        return Head(words)
    pairs = counted.where(~single).orderBy(*best).limit(HEAD_PAIRS).collect()
    return Head(words, [(bytes(r["first"]), bytes(r["second"])) for r in pairs])


def bucket_totals(texts: DataFrame, runs: Runs, head: Head) -> np.ndarray:
    """How many features of all rows' ``text`` fall in each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(runs.buckets, np.int64)
        for batch in batches:
            for text in batch.column(0):
                for _, buckets in run_buckets(text.as_py(), runs, head):
                    total += np.bincount(buckets, minlength=runs.buckets)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], names=["bucket", "n"])

    rows = texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    out = np.zeros(runs.buckets, np.int64)
    for row in rows.collect():
        out[row.bucket] = row.n
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target to that in the corpus.

    One feature is added to every bucket of both, and gains are rounded down.
    """
    extra, all_corpus, all_target = len(corpus), int(corpus.sum()), int(target.sum())
    return np.array(
        [
            math.floor(1000 * math.log((t + 1) * (all_corpus + extra) / ((s + 1) * (all_target + extra))))
            for s, t in zip(corpus.tolist(), target.tolist())
        ],
        np.int64,
    )


def _weighed(text: Column, gains: np.ndarray, runs: Runs, head: Head) -> Column:
    @F.arrow_udf("struct<n_words:long,n_features:long,weight:long>")
    def weigh(texts: pa.Array) -> pa.Array:
        out = np.zeros((3, len(texts)), np.int64)
        for i, text in enumerate(texts):
            for n_words, buckets in run_buckets(text.as_py(), runs, head):
                out[:, i] += n_words, len(buckets), gains[buckets].sum()
        return pa.StructArray.from_arrays([pa.array(x) for x in out], names=["n_words", "n_features", "weight"])

    return weigh(text)


def gumbel_noise(key: Column, seed: int) -> Column:
    """Thousandths of a Gumbel variable that depends on ``seed`` and the key alone, rounded down."""
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit("")))
    drawn = F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("long")
    return F.floor(-1000 * F.log(-F.log((drawn + 0.5) / F.lit(2.0**32))))


def resample(
    docs: DataFrame, target: DataFrame, percent: int, min_words: int = 20, runs: Runs = Runs(), seed: int = 0
) -> DataFrame:
    """Draws ``percent`` of the documents that have ``min_words`` words, those most like the target first.

    ``docs`` has ``doc_id`` and ``text``, ``target`` has ``text``. Returns all
    documents with ``n_features``, ``weight``, ``score`` and ``rank``, the place
    in the draw from 1; null if not drawn. Equal scores go by smaller id.
    """
    head = frequent_runs(docs, runs)
    gains = bucket_gains(bucket_totals(docs, runs, head), bucket_totals(target, runs, head))
    # written first, as a sort reads its input twice
    weighed = saved(docs.select("doc_id", _weighed(F.col("text"), gains, runs, head).alias("of")), "weights")
    scored = weighed.select(
        "doc_id", "of.*", (F.col("of.weight") + gumbel_noise(F.col("doc_id"), seed)).alias("score")
    ).withColumn("short", F.col("n_words") < min_words)
    # sorted once over all tasks; a rank is the place in a task's part and the rows of earlier parts
    order = ["short", F.desc("score"), "doc_id", "weight", "n_features"]
    ordered = saved(
        scored.orderBy(*order).withColumns(
            {
                "part": F.spark_partition_id().cast("long"),
                "place": F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)),
            }
        ),
        "scores",
    )
    sizes = ordered.groupBy("part").agg(F.count(F.lit(1)).alias("rows"), F.count_if(~F.col("short")).alias("long_enough"))
    drawn = (sizes.agg(F.sum("long_enough")).first()[0] or 0) * percent // 100
    before = exclusive_running_sum(sizes.withColumn("all", F.lit(0)), "all", "part", "rows", "before")
    rank = F.col("before") + F.col("place") + 1
    return ordered.join(before.select("part", "before"), "part").select(
        "doc_id", "n_features", "weight", "score", F.when(rank <= drawn, rank).alias("rank")
    )


def resample_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Draws a tenth of ``documents`` by their likeness to the texts of ``benchmark``."""
    docs, target = (read_table(spark, tables_dir, name) for name in ("documents", "benchmark"))
    return resample(docs, target, percent=10, seed=2024)

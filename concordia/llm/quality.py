"""Text quality by compression.

Two zstandard dictionaries are built, one from good and one from bad labelled
text. A text that compresses better with the good one resembles good text. The
normalised difference of its compressed sizes, with how far it compresses at
all (repetitive junk shrinks to almost nothing under either), is calibrated on
other labelled documents to the probability of a good label.

Texts are compressed whole, in segments, so that the dictionaries count as much
at the end of a long text as at its start. Null texts count as empty, and both
get the score that the calibration gives to no text. Without labels of both
kinds every score is the share of good labels, or 0.5 if there are none.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from concordia.sources.tables import read_table

SEGMENT_BYTES = 1000
DICTIONARY_BYTES = 112_640
#: Bounds of what is learned from: labelled documents, and segments of their texts, of each label.
SAMPLE_DOCS = 2000
SAMPLE_SEGMENTS = 5000
#: Stands for a text's fixed cost, so that the ratio of very short texts stays finite.
BASE_BYTES = 20


class QualityModel(NamedTuple):
    """Dictionaries of bad and good text, and the weights that calibrate their sizes."""

    dictionaries: tuple[bytes, bytes] | None
    weights: tuple[float, float, float]


def _build_dictionary(segments: list[bytes], size: int) -> bytes:
    """A trained dictionary, or the segments themselves where they are too few to train on."""
    try:
        return zstandard.train_dictionary(size, segments).as_bytes()
    except zstandard.ZstdError:
        return b"".join(segments)[-size:]


def compression_traits(
    texts: Iterable[str | None], dictionaries: tuple[bytes, bytes]
) -> np.ndarray:
    """Per text: the normalised size difference, and the log of the compressed share."""
    compressors = []
    for content in dictionaries:
        dictionary = zstandard.ZstdCompressionDict(content)
        dictionary.precompute_compress(level=3)
        compressors.append(
            zstandard.ZstdCompressor(
                dict_data=dictionary, write_content_size=False, write_dict_id=False
            )
        )
    traits = []
    for text in texts:
        data = (text or "").encode()
        bad, good = (
            sum(
                len(c.compress(data[i : i + SEGMENT_BYTES]))
                for i in range(0, max(1, len(data)), SEGMENT_BYTES)
            )
            for c in compressors
        )
        share = min(bad, good) / (len(data) + BASE_BYTES)
        traits.append((20 * (bad - good) / (bad + good), np.log(share)))
    return np.array(traits, dtype=np.float64).reshape(-1, 2)


def _calibrate(traits: np.ndarray, good: np.ndarray) -> tuple[float, float, float]:
    """Logistic regression by Newton's method, with a small ridge that keeps weights finite."""
    x = np.column_stack([traits, np.ones(len(traits))])
    weights, ridge = np.zeros(3), 0.1 * np.eye(3)
    for _ in range(50):
        p = _logistic(x @ weights)
        slope = x.T @ (p - good) + ridge @ weights
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, slope)
        weights -= step / max(1.0, np.abs(step).max() / 2)
    return tuple(weights.tolist())


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def train_quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Learns from ``docs`` (``doc_id, text``) that ``labels`` (``doc_id, quality``) marks 0 or 1.

    Uses at most SAMPLE_DOCS documents of each label, drawn by a hash of their
    ids: six tenths of them for the dictionaries, the rest to calibrate.
    """
    order = F.xxhash64("doc_id", F.lit("quality"))
    marked = labels.where(F.col("doc_id").isNotNull()).select("doc_id", "quality")
    drawn = [
        marked.where(F.col("quality") == y).orderBy(order, "doc_id").limit(SAMPLE_DOCS)
        for y in (0, 1)
    ]
    sample = (
        docs.select("doc_id", "text")
        .join(F.broadcast(drawn[0].unionByName(drawn[1])), "doc_id")
        .withColumn("_calibrates", F.pmod(order, F.lit(10)) >= 6)
    )
    data = F.encode(F.col("text"), "UTF-8")
    starts = F.sequence(F.lit(0), F.octet_length("text"), F.lit(SEGMENT_BYTES))
    segments = (
        sample.where(~F.col("_calibrates") & (F.length("text") > 0))
        .select("doc_id", "quality", F.explode(starts).alias("start"), data.alias("data"))
        .withColumn("segment", F.expr(f"substring(data, start + 1, {SEGMENT_BYTES})"))
        .where(F.octet_length("segment") > 0)
    )
    kinds = [
        [
            bytes(row.segment)
            for row in segments.where(F.col("quality") == y)
            .select("doc_id", "start", "segment")
            .orderBy(F.xxhash64("doc_id", "start"), "segment")
            .limit(SAMPLE_SEGMENTS)
            .collect()
        ]
        for y in (0, 1)
    ]
    share = labels.agg(F.avg(F.col("quality").cast("double"))).first()[0]
    prior = QualityModel(None, (0.0, 0.0, _log_odds(0.5 if share is None else share)))
    if not all(kinds):
        return prior
    size = min(DICTIONARY_BYTES, *(sum(map(len, kind)) for kind in kinds))
    dictionaries = tuple(_build_dictionary(kind, size) for kind in kinds)

    @F.pandas_udf("array<double>")
    def traits(texts: pd.Series) -> pd.Series:
        return pd.Series(compression_traits(texts, dictionaries).tolist(), dtype=object)

    rows = (
        sample.where("_calibrates")
        .select("doc_id", "quality", traits("text").alias("traits"))
        .orderBy("doc_id", "quality")
        .collect()
    )
    if not rows:
        return prior
    measured = np.array([row.traits for row in rows])
    return QualityModel(dictionaries, _calibrate(measured, np.array([r.quality for r in rows])))


def _log_odds(p: float) -> float:
    p = min(max(p, 1e-6), 1 - 1e-6)
    return float(np.log(p / (1 - p)))


def quality_score(text: Column, model: QualityModel) -> Column:
    """The probability, 0 to 1, that a text would be labelled good."""
    *slopes, base = model.weights
    if model.dictionaries is None:
        return F.lit(float(_logistic(np.array(base))))

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(_logistic(compression_traits(texts, model.dictionaries) @ slopes + base))

    return score(text)


def drop_low_quality(docs: DataFrame, model: QualityModel, minimum: float = 0.5) -> DataFrame:
    """Keeps the documents whose score is at least ``minimum``."""
    return docs.where(quality_score(F.col("text"), model) >= minimum)


def _held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def learn_from_tables(docs: DataFrame, tables_dir: str) -> QualityModel:
    """The model of ``docs`` and the folder's labels; a third of the ids is held out to test it."""
    labels = read_table(docs.sparkSession, tables_dir, "labels")
    return train_quality_model(docs, labels.where(~_held_out()))


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores every document; ``held_out`` marks those that the model never learned from."""
    docs = read_table(spark, tables_dir, "documents")
    model = learn_from_tables(docs, tables_dir)
    return docs.select(
        "doc_id", _held_out().alias("held_out"), quality_score(F.col("text"), model).alias("score")
    ).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))

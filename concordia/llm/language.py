"""Language identification by averaged subword embeddings.

A text is the average of the embeddings of its character n-grams, hashed into a
fixed table, under a linear softmax over the languages (Joulin et al., "Bag of
Tricks for Efficient Text Classification", 2016). Embeddings and softmax are
trained together by stochastic gradient descent. Probabilities are calibrated
on documents that training left out; a text is rejected if even its likeliest
language is unlikely.

A text that is null or has no letter is ``und`` with score 0, and is rejected.
So is every text when no labelled text was given to learn from.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from concordia.sources.tables import read_table

UNKNOWN = "und"
BUCKETS = 1 << 14
GRAM_SIZES = (2, 3, 4)
DIMENSIONS = 16
#: Passes over the examples: at least EPOCHS, and enough to see each language STEPS times.
EPOCHS = 6
STEPS = 400
LEARNING_RATE = 0.5
#: Labelled documents learned from: in all, and of each language at most and at least, if it has them.
SAMPLE_TOTAL = 6000
SAMPLE_DOCS = 400
LEAST_DOCS = 20
LABEL_NOISE = 0.01
#: A text whose likeliest language has a lower calibrated probability is rejected.
MIN_CONFIDENCE = 0.4
BLOCK_BYTES = 1 << 18

#: Maps bytes that are not part of a word to spaces; all bytes of non-ASCII characters stay.
_WORD_BYTES = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))


class LanguageModel(NamedTuple):
    """Known languages, the embedding of each n-gram bucket, and the calibrated softmax.

    While there are few languages, ``table`` holds their logits instead, and
    ``weights`` changes nothing.
    """

    languages: list[str]
    table: np.ndarray
    weights: np.ndarray
    bias: np.ndarray


def subwords(text: str) -> Iterator[np.ndarray]:
    """Buckets of all n-grams within the words of a text, block by block.

    Words are lower-cased and stand between spaces, which n-grams may begin or
    end with but not hold.
    """
    data = (" " + text.lower() + " ").encode().translate(_WORD_BYTES)
    longest = max(GRAM_SIZES)
    for start in range(0, len(data), BLOCK_BYTES):
        block = np.frombuffer(data[start : start + BLOCK_BYTES + longest - 1], dtype=np.uint8)
        letter = block != 32
        for size in GRAM_SIZES:
            # n-grams that start beyond this block belong to the next one
            count = min(len(block) - size + 1, BLOCK_BYTES)
            if count <= 0:
                continue
            code = np.full(count, size, dtype=np.uint32)
            inside = letter[:count] | letter[size - 1 : size - 1 + count]
            for i in range(size):
                code = code * np.uint32(0x01000193) ^ block[i : i + count]
                if 0 < i < size - 1:
                    inside &= letter[i : i + count]
            code ^= code >> np.uint32(15)
            yield code[inside] & np.uint32(BUCKETS - 1)


def _histogram(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The buckets that a text's n-grams fall in, and how many fall in each."""
    counts = sum((np.bincount(b, minlength=BUCKETS) for b in subwords(text)), np.zeros(BUCKETS, int))
    at = np.flatnonzero(counts)
    return at.astype(np.int32), counts[at].astype(np.int32)


def _softmax(logits: np.ndarray) -> np.ndarray:
    odds = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return odds / odds.sum(axis=-1, keepdims=True)


def fit(examples: list[tuple[str, np.ndarray, np.ndarray]], seed: int = 0) -> LanguageModel:
    """Trains on ``(language, buckets, counts)`` examples; every fifth one calibrates instead."""
    languages = sorted({language for language, _, _ in examples})
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS, 0)), np.zeros((0, 0)), np.zeros(0))
    rng = np.random.default_rng(seed)
    embeddings = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS))
    weights, bias = np.zeros((DIMENSIONS, len(languages))), np.zeros(len(languages))
    encoded = [(languages.index(lang), at, n / n.sum()) for lang, at, n in examples if len(at)]
    kept_back, learned = encoded[::5], [x for i, x in enumerate(encoded) if i % 5]
    epochs = max(EPOCHS, STEPS * len(languages) // max(1, len(learned)))
    for epoch in range(epochs):
        rate = LEARNING_RATE * (1 - epoch / epochs)
        for i in rng.permutation(len(learned)):
            target, at, share = learned[i]
            hidden = share @ embeddings[at]
            error = _softmax(hidden @ weights + bias)
            error[target] -= 1
            back = weights @ error
            weights -= rate * np.outer(hidden, error)
            bias -= rate * error
            embeddings[at] -= (rate * len(at) ** 0.5) * share[:, None] * back
    if len(languages) <= DIMENSIONS:
        embeddings, weights = embeddings @ weights, np.eye(len(languages))
    scale = _temperature([(t, s @ embeddings[at] @ weights + bias) for t, at, s in kept_back])
    return LanguageModel(languages, embeddings, weights * scale, bias * scale)


def _temperature(held: list[tuple[int, np.ndarray]]) -> float:
    """The factor on the logits under which the examples kept back are likeliest.

    Allows for a share of LABEL_NOISE wrong labels, which would otherwise make
    every text look doubtful.
    """
    if not held:
        return 1.0
    targets, logits = np.array([t for t, _ in held]), np.array([x for _, x in held])
    scales = np.geomspace(0.1, 10, 41)
    loss = [
        -np.log(_softmax(logits * s)[np.arange(len(targets)), targets] + LABEL_NOISE).mean()
        for s in scales
    ]
    return float(scales[int(np.argmin(loss))])


def identify(text: str | None, model: LanguageModel) -> tuple[str, float]:
    """The likeliest language of one whole text and its probability."""
    if not model.languages or not text or not any(map(str.isalpha, text)):
        return UNKNOWN, 0.0
    total, count = np.zeros(model.table.shape[1]), 0
    for buckets in subwords(text):
        total += model.table[buckets].sum(axis=0)
        count += len(buckets)
    chances = _softmax(total / max(1, count) @ model.weights + model.bias)
    best = int(chances.argmax())
    return model.languages[best], float(chances[best])


def train_language_model(docs: DataFrame) -> LanguageModel:
    """Learns from the ``text`` and non-null ``lang`` of ``docs``.

    Shares SAMPLE_TOTAL documents out among the languages, SAMPLE_DOCS at most and
    LEAST_DOCS at least for each, and takes them by a hash of their ids. Tasks reduce
    each whole text to its n-gram counts, at most BUCKETS of them, before these
    reach the driver.
    """
    labelled = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    sizes = labelled.groupBy("lang").count()
    wanted = max(LEAST_DOCS, min(SAMPLE_DOCS, SAMPLE_TOTAL // max(1, sizes.count())))
    shares = sizes.select("lang", (F.lit(float(wanted)) / F.col("count")).alias("share"))
    drawn = F.pmod(F.xxhash64("doc_id", F.lit("language")), F.lit(1_000_000)) < F.col("share") * 1_000_000

    @F.pandas_udf("struct<at:array<int>,n:array<int>>")
    def counts(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([_histogram(t) for t in texts], columns=["at", "n"])

    rows = (
        labelled.select("doc_id", "lang", "text")
        .join(F.broadcast(shares), "lang")  # one short row for each language
        .where(drawn)
        .select("lang", F.xxhash64("doc_id").alias("order"), counts("text").alias("grams"))
        .collect()
    )
    rows.sort(key=lambda r: (r.order or 0, r.lang))
    return fit([(r.lang, np.array(r.grams.at, dtype=int), np.array(r.grams.n)) for r in rows])


def language_of(text: Column, model: LanguageModel) -> Column:
    """A struct of the likeliest ``lang`` and its ``score``."""

    @F.pandas_udf("struct<lang:string,score:double>")
    def of(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([identify(t, model) for t in texts], columns=["lang", "score"])

    return of(text)


def drop_unidentified(
    docs: DataFrame, model: LanguageModel, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Keeps the documents whose language is known with at least ``min_confidence``."""
    return docs.where(language_of(F.col("text"), model)["score"] >= min_confidence)


def _held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def learn_from_documents(docs: DataFrame) -> LanguageModel:
    """The model of a table of documents; a fifth of the ids is held out to test it."""
    return train_language_model(docs.where(~_held_out()))


def identify_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document; ``held_out`` marks those never learned from."""
    docs = read_table(spark, tables_dir, "documents")
    found = language_of(F.col("text"), learn_from_documents(docs))
    return (
        docs.select("doc_id", _held_out().alias("held_out"), found.alias("found"))
        .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")
        .withColumn("rejected", F.col("score") < MIN_CONFIDENCE)
    )

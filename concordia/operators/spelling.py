"""Suggestions for words that an index lacks: its most similar words, by edit distance.

Comparing every looked-up word with the whole vocabulary would need a cross
join. Instead both sides are turned into keys that two words within two edits of each
other must share, joined on them, and then measured:

- Short words share what remains after at most two characters are deleted from each.
- Long words have too many such remains. An indexed word is cut into three
  segments; two edits leave one of them whole, so it occurs in the other word,
  at most two characters from its place.

Characters are Unicode code points throughout.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_EDITS = 2
#: Looked-up words up to this length are found by deletions, longer ones by segments.
SHORT_WORD = 12


def _without_one(word: Column) -> Column:
    """All forms of ``word`` with one character deleted; the word itself if it is empty."""
    return F.transform(
        F.sequence(F.lit(1), F.greatest(F.length(word), F.lit(1))),
        lambda i: F.concat(F.substring(word, F.lit(1), i - 1), F.substring(word, i + 1, F.length(word))),
    )


def deletion_keys(word: Column) -> Column:
    """``word`` and all that remains of it after one or two deletions."""
    once = F.array_distinct(_without_one(word))
    twice = F.flatten(F.transform(once, _without_one))
    return F.array_distinct(F.concat(F.array(word), once, twice))


def _segment_start(length: Column, number: int) -> Column:
    """Where segment ``number`` (from 0) of a word of ``length`` begins, from 1."""
    return F.floor(length * number / (MAX_EDITS + 1)).cast("int") + 1


def _segment_key(length: Column, number: int, text: Column) -> Column:
    return F.concat_ws(":", length, F.lit(number), text)


def segment_keys(word: Column) -> Column:
    """The three segments of an indexed word, each with its number and the word's length."""
    length = F.length(word)
    return F.array(
        *(
            _segment_key(length, i, F.substring(word, start, _segment_start(length, i + 1) - start))
            for i in range(MAX_EDITS + 1)
            for start in [_segment_start(length, i)]
        )
    )


def matching_segments(word: Column) -> Column:
    """Keys of all indexed words' segments that a looked-up word holds near their place."""
    keys = []
    for difference in range(-MAX_EDITS, MAX_EDITS + 1):
        length = F.length(word) + difference
        for i in range(MAX_EDITS + 1):
            start = _segment_start(length, i)
            size = _segment_start(length, i + 1) - start
            for shift in range(-MAX_EDITS, MAX_EDITS + 1):
                at = start + shift
                held = F.when((at >= 1) & (at + size - 1 <= F.length(word)), F.substring(word, at, size))
                keys.append(F.when(held.isNotNull(), _segment_key(length, i, held)))
    return F.array_distinct(F.array_compact(F.array(*keys)))


def similar_words(wanted: DataFrame, indexed: DataFrame) -> DataFrame:
    """The best indexed word within two edits of each ``word`` of ``wanted``.

    ``indexed`` has distinct ``word`` and its count ``n``. Returns ``word,
    suggestion, distance``: the smallest distance, then the larger count, then the
    smaller word in UTF-8 bytes. Words without a similar one give no row. The
    best is kept by an aggregate that combines before the shuffle.
    """
    short, length = F.length("word") <= SHORT_WORD, F.length("word")
    asked = wanted.select(
        "word", F.explode(F.when(short, deletion_keys(F.col("word"))).otherwise(matching_segments(F.col("word")))).alias("key")
    )
    no_keys = F.array().cast("array<string>")
    by_deletion = F.when(length <= SHORT_WORD + MAX_EDITS, deletion_keys(F.col("word"))).otherwise(no_keys)
    by_segment = F.when(length > SHORT_WORD - MAX_EDITS, segment_keys(F.col("word"))).otherwise(no_keys)
    known = indexed.select(
        F.col("word").alias("suggestion"), "n", F.explode(F.concat(by_deletion, by_segment)).alias("key")
    )
    distance = F.levenshtein("word", "suggestion", MAX_EDITS)
    near = (
        asked.join(known, "key")
        .where(F.abs(F.length("word") - F.length("suggestion")) <= MAX_EDITS)
        .withColumn("distance", distance)
        .where(F.col("distance") >= 0)
    )
    best = F.min(F.struct("distance", (-F.col("n")).alias("fewer"), "suggestion"))
    return near.groupBy("word").agg(best.alias("best")).select("word", "best.suggestion", "best.distance")

"""Suggestions for missing words against a comparison with the whole vocabulary."""

import os

import pytest
from pyspark.sql import functions as F

from concordia.operators import spelling


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def best(word, vocabulary):
    near = [(distance(word, w), -n, w.encode(), w) for w, n in vocabulary.items() if abs(len(w) - len(word)) <= 2]
    found = min(near, default=(3,))
    return (found[3], found[0]) if found[0] <= 2 else None


@pytest.fixture(scope="module")
def words():
    base = ["a", "é", "ab", "graph", "grahp", "concordance", "concordances", "information", "transformation",
            "東京都庁舎", "naïveté", "étude", "𝔘nicode", "internationalisation", "x" * 300, "ab" * 9]
    edits = [w[:i] + x + w[i + k :] for w in base for i in range(0, len(w), max(1, len(w) // 5)) for x in ("", "q", "qz")
             for k in (0, 1, 2)]
    return base, sorted({w for w in edits if w})


def test_similar_words_match_full_comparison(spark, words):
    base, edited = words
    vocabulary = {w: 1 + i % 4 for i, w in enumerate(base + edited[::3])}
    wanted = [w for w in edited if w not in vocabulary]
    found = spelling.similar_words(
        spark.createDataFrame([(w,) for w in wanted], "word string"),
        spark.createDataFrame(list(vocabulary.items()), "word string, n long"),
    )
    expected = {w: best(w, vocabulary) for w in wanted}
    assert {r.word: (r.suggestion, r.distance) for r in found.collect()} == {w: b for w, b in expected.items() if b}


def test_keys_per_word_stay_few(spark):
    row = spark.range(1).select(
        F.size(spelling.segment_keys(F.repeat(F.lit("abc"), 9999))), F.size(spelling.matching_segments(F.repeat(F.lit("abc"), 9999))),
        F.size(spelling.deletion_keys(F.lit("abcdefghijklmn"))),
    ).first()
    assert row[0] == 3 and row[1] <= 75 and row[2] <= 1 + 14 + 91

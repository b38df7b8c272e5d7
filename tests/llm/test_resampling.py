"""Importance resampling against a plain computation of the same draw."""

import hashlib
import math
import re
from collections import Counter
from zlib import crc32

import pytest

from concordia.llm import resampling as rs

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
VOCABULARY = "the of And été ὁδός 42 river stone x_y light's over 東京 ﬁn Zebra".split()


def features(text, longest):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = WORD.findall(lowered)
    runs = [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
    return len(words), [crc32(run.encode()) % 10_000 for run in runs]


def brute_force(docs, target, longest, percent, min_words, seed):
    bags = {i: features(text, longest) for i, text in docs}
    corpus = Counter(b for _, bag in bags.values() for b in bag)
    wanted = Counter(b for text in target for b in features(text, longest)[1])
    s_all, t_all = corpus.total(), wanted.total()
    gain = lambda b: math.floor(
        1000 * math.log((wanted[b] + 1) * (s_all + 10_000) / ((corpus[b] + 1) * (t_all + 10_000))))
    rows = {}
    for i, (n, bag) in bags.items():
        h = int(hashlib.sha256(f"{seed}:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, bag))
        rows[i] = (len(bag), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))))
    able = sorted((i for i in bags if bags[i][0] >= min_words), key=lambda i: (-rows[i][2], i))
    rank = {i: r + 1 for r, i in enumerate(able[: len(able) * percent // 100])}
    return sorted((i, *row, rank.get(i)) for i, row in rows.items())


@pytest.mark.parametrize("longest", [1, 2, 3])
def test_draw_matches_plain_computation(spark, longest, monkeypatch):
    # few frequent runs and short pieces, so that tails and runs across pieces take part
    monkeypatch.setattr(rs, "HEAD_WORDS", 5)
    monkeypatch.setattr(rs, "HEAD_PAIRS", 5)
    monkeypatch.setattr(rs, "PIECE_BYTES", 40)
    text = lambda i: " ".join(VOCABULARY[(i * k + k * k) % len(VOCABULARY)] for k in range(i % 37))
    docs = [(i, text(i)) for i in range(200)] + [(200, None), (201, ""), (202, " \n--"), (203, "É" * 500)]
    docs += [(i, "one text that has many copies, " * 5) for i in range(300, 400)]
    target = ["river stone over 東京", None, "", "the river"]
    found = rs.resample(
        spark.createDataFrame(docs, "doc_id long, text string").repartition(3),
        spark.createDataFrame([(t,) for t in target], "text string"),
        percent=30, min_words=10, runs=rs.Runs(longest), seed=7,
    )
    assert found.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    expected = brute_force(docs, target, longest, 30, 10, 7)
    assert sorted(map(tuple, found.collect()), key=lambda r: r[0]) == expected


def test_empty_tables_and_odd_rows(spark):
    schema = "doc_id long, text string, score string"
    docs = spark.createDataFrame([(1, "a b c", "x"), (1, "a b c", "x"), (None, "d e f", None)], schema)
    nothing = docs.where("doc_id < 0")
    assert rs.resample(nothing, docs, percent=50).count() == 0
    found = rs.resample(docs, nothing, percent=100, min_words=1).collect()
    assert sorted(r["rank"] for r in found) == [1, 2, 3] and {r.n_features for r in found} == {3}

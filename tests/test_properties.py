"""Laws that tie the jobs together, and the error bounds of the estimates, on the corpus tables."""

import os

import pytest
from pyspark.sql import functions as F

from concordia.functions.text import split_tokens
from concordia.operators import stats
from concordia.plans import corpus
from concordia.plans import text_lines_jobs as tl


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_line_lists_add_up(spark, folder):
    counts = {r.word: r.n for r in tl.word_counts(spark, folder).collect()}
    listed = {
        r.word: r.n
        for r in tl.sort_posting_lines(spark, folder)
        .groupBy("word")
        .agg(F.sum(F.size("lines")).alias("n"))
        .collect()
    }
    assert counts == listed
    summary = tl.index_summary(spark, folder).first()
    assert summary.n_occurrences == sum(counts.values())
    assert summary.n_words == len(counts)


def test_lines_are_descending_and_hold_their_word(spark, folder):
    bad = tl.sort_posting_lines(spark, folder).where(F.col("lines") != F.sort_array("lines", asc=False))
    assert bad.limit(1).count() == 0
    numbered = corpus.numbered(spark, folder)
    kept = corpus.kept(spark, folder)
    joined = kept.join(numbered.select("path", "line_no", "line"), ["path", "line_no"])
    words_of_line = F.transform(split_tokens(F.col("line")), lambda t: F.lower(t))
    assert joined.where(~F.array_contains(words_of_line, F.col("word"))).limit(1).count() == 0


def test_numbering_has_no_gaps(spark, folder):
    per_path = corpus.numbered(spark, folder).groupBy("path").agg(
        F.count("*").alias("n"), F.max("line_no").alias("m"), F.count_distinct("line_no").alias("d")
    )
    assert per_path.where((F.col("n") != F.col("m")) | (F.col("n") != F.col("d"))).count() == 0


def test_approx_distinct_words_within_bounds(spark, folder):
    exact = {r.path: r.n_words for r in tl.file_term_stats(spark, folder).where("n_words > 0").collect()}
    est = {r.path: r.est_words for r in tl.approx_distinct_words_per_file(spark, folder).collect()}
    assert set(est) == set(exact)
    close = sum(abs(est[p] - exact[p]) <= 0.05 * exact[p] for p in exact)
    assert close >= 0.99 * len(exact)
    assert all(abs(est[p] - exact[p]) <= 0.15 * exact[p] + 1 and est[p] >= 1 for p in exact)


def test_approx_top_words_within_bounds(spark, folder):
    counts = {r.word: r.n for r in tl.word_counts(spark, folder).collect()}
    n = sum(counts.values())
    c100 = sorted(counts.values(), reverse=True)[min(99, len(counts) - 1)]
    est = {r.word: r.est_n for r in tl.approx_top_words(spark, folder).collect()}
    assert len(est) <= 100
    assert all(abs(est[w] - counts[w]) <= 0.001 * n for w in est)
    assert all(w in est for w, c in counts.items() if c > c100 + 0.002 * n)
    assert all(counts[w] >= c100 - 0.002 * n for w in est)


def test_top_words_per_file_brute_force(spark, folder):
    kept = corpus.kept(spark, folder)
    got = {(r.path, r.rank): (r.word, r.n) for r in stats.top_words_per_file(kept, 5, spread=3).collect()}
    counts = {}
    for r in kept.groupBy("path", "word").count().collect():
        counts.setdefault(r.path, []).append((-r["count"], r.word.encode("utf-8"), r.word))
    expected = {}
    for path, items in counts.items():
        for rank, (neg, _, word) in enumerate(sorted(items)[:5], start=1):
            expected[(path, rank)] = (word, -neg)
    assert got == expected

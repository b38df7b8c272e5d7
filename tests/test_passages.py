"""Shared passages against a comparison of all runs of words."""

import os
import re

import pytest

from concordia.operators import passages
from concordia.plans import document_jobs

DELIMITERS = re.compile(r"[\t\x20-\x2F\x3A-\x3F\x5B-\x60\x7B-\x7E]+")


def brute_force(docs, length):
    words, source = {}, {}
    for i, text in sorted(docs):
        text = (text or "").removeprefix("﻿")
        lines = re.split(r"\r\n|\r|\n", re.sub(r"(\r\n|\r|\n)\Z", "", text))
        words[i] = [(w.lower(), n) for n, line in enumerate(lines, 1) for w in DELIMITERS.split(line) if w]
        for at in range(len(words[i]) - length + 1):
            source.setdefault(tuple(w for w, _ in words[i][at : at + length]), (i, words[i][at][1]))
    out = set()
    for i, own in words.items():
        start = None
        found = [source[tuple(w for w, _ in own[at : at + length])] for at in range(len(own) - length + 1)]
        for at, (doc, line) in enumerate([*found, (None, 0)]):
            if start is not None and doc != found[start][0]:
                end = at + length - 2
                out.add((i, start + 1, end - start + 1, own[start][1], own[end][1], *found[start]))
                start = None
            if start is None and doc not in (None, i):
                start = at
    return out


def test_made_up_passages(spark):
    passage = "one two three\nfour five six\r\nseven"
    docs = [(1, passage), (2, f"before {passage} after"), (3, f"x\n{passage}\n\n{passage}"), (4, None), (5, ""),
            (6, "ONE, two - three; four five"), (7, "one two three four five six seven after eight nine"),
            (8, "same same same same same same"), (9, "same same same same same same same"), (10, "six seven")]
    table = spark.createDataFrame(docs, "doc_id long, text string")
    found = [tuple(r) for r in passages.shared_passages(table, 4).collect()]
    assert len(found) == len(set(found)) and set(found) == brute_force(docs, 4)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_documents_match_comparison_of_all_runs(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    docs = [tuple(r) for r in spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text").collect()]
    found = {tuple(r) for r in document_jobs.shared_passages(spark, tables).collect()}
    assert found and found == brute_force(docs, 20)


def test_only_runs_that_another_document_may_hold_are_compared(spark):
    shared = [f"s{n}" for n in range(30)]
    own = lambda doc: [f"d{doc}w{n}" for n in range(500)]
    docs = [(doc, " ".join(own(doc) + (shared if doc < 2 else []))) for doc in range(4)]
    found = {r.doc_id: r.starts for r in passages.repeated_runs(spark.createDataFrame(docs, "doc_id long, text string"), 20).collect()}
    assert found.keys() == {0, 1}
    for starts in found.values():
        assert set(range(501, 512)) <= set(starts) and len(starts) < 40

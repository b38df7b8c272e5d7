"""Tokenizer, lowercasing, stop-list and postings-text rules on small literal inputs."""

from pyspark.sql import functions as F

from concordia.functions.parsing import chunk_count_parts, postings_value_parts
from concordia.functions.text import contains_delimiter, split_tokens
from concordia.operators.stats import unmatchable_stopwords
from concordia.sources.stopwords import MissingStopListError, load_stopwords

import pytest


def _tokens(spark, text):
    df = spark.createDataFrame([(text,)], "line string")
    row = df.select(F.filter(split_tokens(F.col("line")), lambda t: t != "").alias("t")).first()
    return list(row.t)


def test_delimiters_and_kept_characters(spark):
    assert _tokens(spark, "don't 3.14 me@x.org") == ["don", "t", "3", "14", "me@x", "org"]
    assert _tokens(spark, "a\u00a0b\u3000c\fd\ufeffe\ufffdf\u2014g") == ["a\u00a0b\u3000c\fd\ufeffe\ufffdf\u2014g"]
    assert _tokens(spark, "...;;") == []
    delims = "\t !\"#$%&'()*+,-./:;<=>?[\\]^_`{|}~"
    assert len(delims) == 33
    assert _tokens(spark, "x".join(delims) + "y") == ["x"] * 32 + ["y"]


def test_lowercase_follows_splitting(spark):
    df = spark.createDataFrame([("\u039f\u0394\u039f\u03a3",), ("STRASSE",), ("E\u0301",)], "t string")
    got = [r.w for r in df.select(F.lower("t").alias("w")).collect()]
    assert got == ["\u03bf\u03b4\u03bf\u03c2", "strasse", "e\u0301"]


def test_stop_list_rules(spark):
    rows = [("en", 1, "The"), ("en", 2, "THE"), ("en", 3, "and "), ("en", 4, "of\r"),
            ("en", 5, ""), ("en", 6, "don't"), ("en", 7, "\ufeffle"), ("el", 1, "\u039f\u0394\u039f\u03a3")]
    stop_lists = spark.createDataFrame(rows, "list_name string, line_no bigint, entry string")
    words = sorted(r.word for r in load_stopwords(stop_lists, "en").collect())
    assert words == ["", "and ", "don't", "of\r", "the", "\ufeffle"]
    assert [r.word for r in load_stopwords(stop_lists, "el").collect()] == ["\u03bf\u03b4\u03bf\u03c2"]
    with pytest.raises(MissingStopListError):
        load_stopwords(stop_lists, "fr")
    flagged = sorted((r.list_name, r.line_no) for r in unmatchable_stopwords(stop_lists).collect())
    assert flagged == [("en", 3), ("en", 5), ("en", 6)]


def test_contains_delimiter(spark):
    df = spark.createDataFrame([("ok",), ("i.e.",), ("a b",), ("x@y",)], "s string")
    assert [r.d for r in df.select(contains_delimiter(F.col("s")).alias("d")).collect()] == [False, True, True, False]


def _parse(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "value string")
    parts = postings_value_parts(F.col("value"))
    return df.select("value", *[parts[k].alias(k) for k in ("word", "file", "lines", "well_formed")]).collect()


def test_postings_values(spark):
    # Made-up postings lines, malformed on purpose where listed as bad.
    long_list = ",".join(str(n) for n in range(100000, 0, -1))
    good = ["dog:b.txt\t2,1", "a:b:c.txt\t9223372036854775807", "w:my f+\u00e9%.txt\t3,3,1",
            "x\ty:f\t1", "w:" + "f\t" + long_list]
    bad = ["", "no tab", "nocolon\t1", ":f\t1", "w:\t1", "w:f\t", "w:f\t1,", "w:f\t1,,2", "w:f\t01",
           "w:f\t1\r", "w:f\t 1", "w:f\t9223372036854775808", "w:f\t0", "w:f\t1a", "w\t1:2"]
    rows = {r.value: r for r in _parse(spark, good + bad)}
    for v in good:
        assert rows[v].well_formed, v
    for v in bad:
        assert not rows[v].well_formed, repr(v)
    assert rows["dog:b.txt\t2,1"].lines == [2, 1]
    assert rows["a:b:c.txt\t9223372036854775807"].file == "b:c.txt"
    assert rows["x\ty:f\t1"].word == "x\ty"
    assert len(rows["w:f\t" + long_list].lines) == 100000


def test_chunk_count_lines(spark):
    df = spark.createDataFrame([("/a,b/c.txt,8192\t3",), ("bad",), ("p,x\t1",)], "value string")
    parts = chunk_count_parts(F.col("value"))
    rows = df.select(*[parts[k].alias(k) for k in ("path", "chunk", "n_lines", "well_formed")]).collect()
    assert (rows[0].path, rows[0].chunk, rows[0].n_lines, rows[0].well_formed) == ("/a,b/c.txt", 8192, 3, True)
    assert not rows[1].well_formed and not rows[2].well_formed

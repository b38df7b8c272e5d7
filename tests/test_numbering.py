"""Line numbers across chunks: split invariance, gaps, hot files and folder quirks."""

import bz2
import gzip
import random

import pytest
from pyspark.sql import functions as F

from concordia.operators import numbering, postings, tokens
from concordia.operators.prefix import exclusive_running_sum
from concordia.sources.stopwords import stopwords_from_entries
from concordia.sources.text_lines import read_text_folder, visible_lines
from tests.conftest import write_files


def test_gaps_between_chunks(spark):
    counts = spark.createDataFrame(
        [("f", 0, 3), ("f", 5, 2), ("f", 9, 4), ("g", 2, 1)], "path string, chunk bigint, n_lines bigint"
    )
    got = sorted(tuple(r) for r in numbering.chunk_line_offsets(counts).collect())
    assert got == [("f", 0, 0), ("f", 5, 3), ("f", 9, 5), ("g", 2, 0)]


def test_running_sum_with_a_hot_key_matches_brute_force(spark):
    rng = random.Random(7)
    rows = [("hot", i * 3, rng.randint(1, 9)) for i in range(3000)]
    rows += [(f"k{j}", c, rng.randint(1, 9)) for j in range(50) for c in rng.sample(range(1000), 5)]
    df = spark.createDataFrame(rows, "key string, o bigint, v bigint")
    got = {(r.key, r.o): r.s for r in exclusive_running_sum(df, "key", "o", "v", "s", width=7).collect()}
    expected = {}
    for key in {r[0] for r in rows}:
        total = 0
        for _, o, v in sorted(r for r in rows if r[0] == key):
            expected[(key, o)] = total
            total += v
    assert got == expected


def test_out_of_order_and_repeated_chunks(spark):
    # Made-up lines of one file: chunk 8192 arrives before chunk 0 and twice.
    rows = [("/d/f.txt", 8192, 8200, "c"), ("/d/f.txt", 8192, 8300, "d"), ("/d/f.txt", 8192, 8200, "c"),
            ("/d/f.txt", 8192, 8300, "d"), ("/d/f.txt", 0, 10, "a"), ("/d/f.txt", 0, 40, "b"),
            ("/d/_h.txt", 0, 0, "hidden"), ("/d/.x/f.txt", 0, 0, "hidden too")]
    df = spark.createDataFrame(rows, "path string, chunk bigint, offset bigint, line string")
    got = sorted((r.path, r.line_no, r.line) for r in numbering.number_lines(visible_lines(df)).collect())
    assert got == [("/d/f.txt", 1, "a"), ("/d/f.txt", 2, "b"), ("/d/f.txt", 3, "c"), ("/d/f.txt", 4, "d")]


@pytest.fixture(scope="module")
def big_folder(tmp_path_factory):
    root = tmp_path_factory.mktemp("big")
    n = 5000
    text = "".join(f"w{i} common\r\n" for i in range(1, n + 1)).encode("utf-8")
    (root / "plain1.txt").write_bytes(text)
    (root / "plain2.txt").write_bytes(text)
    with gzip.open(root / "packed.txt.gz", "wb") as fh:
        fh.write(text)
    with bz2.open(root / "packed.txt.bz2", "wb") as fh:
        fh.write(text)
    return str(root), n


@pytest.mark.parametrize("split_bytes", ["4096", "65536", None])
def test_split_invariance(spark, big_folder, split_bytes):
    folder, n = big_folder
    key = "spark.sql.files.maxPartitionBytes"
    old = spark.conf.get(key)
    if split_bytes:
        spark.conf.set(key, split_bytes)
    try:
        lines = read_text_folder(spark, folder)
        numbered = numbering.number_lines(lines, F.col("chunk"), strip_bom=False)
        bad = numbered.where(F.col("line") != F.concat(F.lit("w"), F.col("line_no").cast("string"), F.lit(" common")))
        assert bad.count() == 0
        per_file = {r.file: r.n for r in numbered.groupBy("file").agg(F.count("*").alias("n")).collect()}
        assert per_file == {"plain1.txt": n, "plain2.txt": n, "packed.txt.gz": n, "packed.txt.bz2": n}
    finally:
        spark.conf.set(key, old)


def test_folder_quirks(spark, tmp_path):
    write_files(str(tmp_path), {
        "a.txt": "w", "sub/n.txt": "w", "k=1/b.txt": "w", "_h.txt": "w", ".d.txt": "w",
        "d1/same.txt": "w", "d2/same.txt": "\nw",
    })
    lines = read_text_folder(spark, str(tmp_path))
    assert sorted({r.file for r in lines.select(F.substring_index("path", "/", -1).alias("file")).collect()}) == [
        "a.txt", "b.txt", "n.txt", "same.txt"]
    numbered = numbering.number_lines(lines, F.col("chunk"), strip_bom=False)
    kept = tokens.lowercase_tokens(tokens.tokenize(numbered))
    index = {r.word: r.entries for r in postings.index_from_occurrences(kept).collect()}
    assert index["w"] == "(a.txt,1),(b.txt,1),(n.txt,1),(same.txt,2,1)"


def test_invalid_utf8_is_replaced(spark, tmp_path):
    # Deliberately corrupted bytes, made up for the test: 0xFF is never valid UTF-8.
    (tmp_path / "bad.txt").write_bytes(b"A\xffB")
    lines = read_text_folder(spark, str(tmp_path))
    kept = tokens.lowercase_tokens(tokens.tokenize(numbering.number_lines(lines, F.col("chunk"), strip_bom=False)))
    assert [r.word for r in kept.collect()] == ["a\ufffdb"]


def test_fixed_stop_entries(spark):
    words = sorted(r.word for r in stopwords_from_entries(spark, ["The", "THE", "don't"]).collect())
    assert words == ["don't", "the"]


def test_clean_lines_strips_only_the_first_lines_bom(spark):
    from concordia.sources.text_lines import clean_lines

    # Made-up lines: the file's first line (offset 5) arrives last; a later line also starts with U+FEFF.
    rows = [("/a/x.txt", 0, 40, "\ufeffkept"), ("/a/x.txt", 0, 5, "\ufeffstripped"),
            ("/a/x.txt", 0, 40, "\ufeffkept"), ("/a/.hid/y.txt", 0, 0, "\ufeffhidden")]
    df = spark.createDataFrame(rows, "path string, chunk bigint, offset bigint, line string")
    got = sorted((r.file, r.offset, r.line) for r in clean_lines(df).collect())
    assert got == [("x.txt", 5, "stripped"), ("x.txt", 40, "\ufeffkept")]


def test_numbers_follow_offsets_not_chunks(spark):
    rows = [("/f", 0, 40, "b"), ("/f", 8192, 10, "a"), ("/f", 0, 3 << 20, "c"), ("/g", 5, 7, "a")]
    df = spark.createDataFrame(rows, "path string, chunk bigint, offset bigint, line string")
    key = "spark.sql.exchange.reuse"
    spark.conf.set(key, "false")
    try:
        got = sorted((r.path, r.line_no, r.line) for r in numbering.number_lines(df).collect())
    finally:
        spark.conf.unset(key)
    assert got == [("/f", 1, "a"), ("/f", 2, "b"), ("/f", 3, "c"), ("/g", 1, "a")]
    with pytest.raises(ValueError, match="/f"):
        numbering.require_disjoint_chunks(df)
    numbering.require_disjoint_chunks(df.where("chunk = 0 or path = '/g'"))


def test_missing_chunk_count_fails(spark):
    lines = spark.createDataFrame([("/f", 0, 1, "a"), ("/f", 9, 9, "b")], "path string, chunk bigint, offset bigint, line string")
    offsets = spark.createDataFrame([("/f", 0, 0)], "path string, chunk bigint, line_offset bigint")
    with pytest.raises(Exception, match="no line count for chunk 9"):
        numbering.number_from_counts(lines, offsets).collect()

"""Text and table sinks: sorted part files, no overwrite, lossless round trips."""

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from concordia.operators import postings
from concordia.plans.postings_jobs import minimized_index
from concordia.sinks import table as table_sink
from concordia.sinks import text as text_sink
from concordia.sources.postings_text import read_postings


def _lines_in_name_order(folder):
    out = []
    for part in sorted(p for p in os.listdir(folder) if p.startswith("part-")):
        with open(os.path.join(folder, part), encoding="utf-8", newline="") as fh:
            out.extend(fh.read().split("\n")[:-1])
    return out


@pytest.fixture()
def sample_postings(spark):
    rows = [(f"w{i % 97}", f"f{i % 13}.txt", [i + 2, i + 1]) for i in range(3000)]
    rows.append(("a", "x, y:(z)\t.txt", [5, 5, 1]))
    return spark.createDataFrame(rows, "word string, file string, lines array<bigint>").dropDuplicates(["word", "file"])


def test_postings_text_sorted_and_round_trip(spark, tmp_path, sample_postings):
    out = str(tmp_path / "postings")
    text_sink.write_postings(sample_postings.repartition(7), out)
    lines = _lines_in_name_order(out)
    keys = [line.rsplit("\t", 1)[0].encode("utf-8") for line in lines]
    assert keys == sorted(keys)
    saved = spark.read.text(out).select(
        F.lit("r").alias("run"), F.lit("p").alias("part_file"),
        F.monotonically_increasing_id().alias("line_no"), "value")
    back = {(r.word, r.file): list(r.lines) for r in read_postings(saved).collect()}
    expected = {(r.word, r.file): list(r.lines) for r in sample_postings.collect()}
    assert back == expected


def test_index_refuses_existing_folder(spark, tmp_path, sample_postings):
    index = postings.format_index(postings.format_postings(sample_postings))
    out = str(tmp_path / "index")
    text_sink.write_index(index, out)
    before = sorted(os.listdir(out))
    with pytest.raises(AnalysisException):
        text_sink.write_index(index, out)
    assert sorted(os.listdir(out)) == before
    words = [line.split("\t", 1)[0].encode("utf-8") for line in _lines_in_name_order(out)]
    assert words == sorted(words) and len(words) == len(set(words))


def test_single_file_option(spark, tmp_path, sample_postings):
    index = postings.format_index(postings.format_postings(sample_postings))
    out = str(tmp_path / "one")
    text_sink.write_index(index, out, single_file=True)
    assert len([p for p in os.listdir(out) if p.startswith("part-")]) == 1


def test_index_table_is_lossless(spark, tmp_path, sample_postings):
    typed = postings.merge_postings(sample_postings)
    out = str(tmp_path / "table")
    table_sink.write_index_table(typed, out)
    back = table_sink.read_index_table(spark, out)
    assert back.schema.simpleString() == "struct<word:string,postings:array<struct<file:string,lines:array<bigint>>>>"
    assert sorted(map(repr, back.collect())) == sorted(map(repr, typed.collect()))


def test_typed_index_renders_like_the_text_index(spark, sample_postings):
    typed = postings.format_typed_index(postings.merge_postings(sample_postings))
    direct = postings.format_index(postings.format_postings(sample_postings))
    assert sorted(map(tuple, typed.collect())) == sorted(map(tuple, direct.collect()))


def test_postings_folder_reads_back_with_line_numbers(spark, tmp_path, sample_postings):
    from concordia.sources.postings_text import read_postings_folder

    out = str(tmp_path / "postings")
    text_sink.write_postings(sample_postings, out)
    saved = read_postings_folder(spark, out)
    numbers = sorted(r.line_no for r in saved.collect())
    per_file = saved.groupBy("part_file").agg(F.max("line_no").alias("m"), F.count("*").alias("n")).collect()
    assert all(r.m == r.n for r in per_file)
    assert len(numbers) == sample_postings.count()
    back = {(r.word, r.file): list(r.lines) for r in read_postings(saved).collect()}
    assert back == {(r.word, r.file): list(r.lines) for r in sample_postings.collect()}


def test_pieces_of_postings_are_saved_merged_and_in_order(spark, tmp_path):
    pieces = [("a", "f", [1]), ("a1", "f", [4]), ("a", "f", [9, 2]), ("a", "e:x", [2, 2]), ("b", "f", [10])]
    text_sink.write_posting_pieces(spark.createDataFrame(pieces, "word string, file string, lines array<long>"), f"{tmp_path}/out")
    written = "".join(part.read_text() for part in sorted((tmp_path / "out").glob("part-*")))
    assert written.splitlines() == ["a1:f\t4", "a:e:x\t2,2", "a:f\t9,2,1", "b:f\t10"]


def test_merged_postings_are_saved_in_order_with_one_shuffle(spark):
    parsed = spark.createDataFrame([("b", "f", "1"), ("a", "f", "2"), ("b", "e", "3")], "word string, file string, lines_text string")
    ordered = minimized_index(parsed).orderBy("word")
    assert ordered._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1
    assert [tuple(row) for row in ordered.collect()] == [("a", "(f,2)"), ("b", "(e,3),(f,1)")]

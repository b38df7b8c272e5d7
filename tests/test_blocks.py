"""The index in blocks: bounded rows, a lossless round trip, and reads of single words."""

import os

import pytest
from pyspark.sql import functions as F

from concordia.operators import blocks, postings
from concordia.plans import text_lines_jobs
from concordia.sinks.blocks import read_index_blocks, write_index_blocks


@pytest.fixture(scope="module")
def saved(spark, data_root, tmp_path_factory):
    """Blocks of seven numbers, in row groups small enough to be skipped in a small table."""
    folder = str(tmp_path_factory.mktemp("blocks"))
    kept = text_lines_jobs.remove_stopwords(spark, os.path.join(data_root, "sf0.001"))
    rows = kept.withColumn("file", F.substring_index("path", "/", -1))
    blocks.place_in_order(rows).write.parquet(f"{folder}/ordered")
    made = blocks.posting_blocks(spark.read.parquet(f"{folder}/ordered"), size=7)
    write_index_blocks(made, f"{folder}/blocks", row_group_bytes=1 << 12)
    return f"{folder}/blocks"


def test_blocks_are_full_and_rebuild_the_index(spark, data_root, saved):
    rows = spark.read.parquet(saved)
    sizes = rows.groupBy("word").agg(F.max("block").alias("last"), F.count(F.lit(1)).alias("blocks"), F.sum("n").alias("n"))
    assert sizes.where((F.col("last") + 1 != F.col("blocks")) | (F.ceil(F.col("n") / 7) != F.col("blocks"))).count() == 0
    rebuilt = postings.merge_postings(blocks.postings_from_blocks(rows)).collect()
    expected = text_lines_jobs.merge_postings(spark, os.path.join(data_root, "sf0.001")).collect()
    assert sorted(rebuilt) == sorted(expected)


def rows_scanned(df):
    """Rows that the plan's scan passed on, after a run."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan()
    plan = plan.executedPlan() if "Adaptive" in plan.nodeName() else plan
    while plan.children().size():
        plan = plan.children().apply(0)
    return plan.metrics().apply("numOutputRows").value()


def test_one_word_is_read_without_the_rest(spark, saved):
    total = spark.read.parquet(saved).count()
    word = spark.read.parquet(saved).orderBy(F.desc("block"), "word").first().word
    wanted = read_index_blocks(spark, saved, word)
    assert 0 < wanted.count() < total
    assert rows_scanned(read_index_blocks(spark, saved, word)) < total / 4
    # not in the index, though between words that are
    assert rows_scanned(read_index_blocks(spark, saved, word + "\u0001")) == 0


def test_lines_of_files_with_one_name_are_cut_in_order(spark):
    """Files that share a name interleave their lines, and long files reach a block in several pieces."""
    found = [("w", path, "f", line) for path, lines in {"a/f": range(1, 9000, 7), "b/f": range(4, 9000, 5)}.items() for line in lines]
    rows = spark.createDataFrame([*found, ("w", "e", "e", 3), ("w", "e", "e", 3)], "word string, path string, file string, line_no long")
    ordered = [("e", 3), ("e", 3), *sorted(row[2:] for row in found)]
    made = blocks.posting_blocks(blocks.place_in_order(rows, ("path",)), size=50).orderBy("block").collect()
    assert [row.n for row in made[:-1]] == [50] * (len(made) - 1)
    assert [(row.first_file, row.first_line) for row in made] == ordered[::50]
    rebuilt = blocks.postings_from_blocks(spark.createDataFrame(made)).collect()
    assert {row.file: row.lines for row in rebuilt} == {
        name: sorted((line for file, line in ordered if file == name), reverse=True) for name in ("e", "f")
    }


def test_saving_blocks_shuffles_postings_once(spark):
    rows = spark.createDataFrame([("w", "f", "f", 1)], "word string, path string, file string, line_no long")
    made = blocks.posting_blocks(blocks.place_in_order(rows.repartition("path"), ("path",))).orderBy("word", "block")
    plan = made._jdf.queryExecution().executedPlan().toString()
    # one by path, where the lines are, and one by word
    assert plan.count("Exchange ") == 2

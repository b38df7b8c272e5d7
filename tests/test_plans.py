"""Physical plans: no Python in the hot path, pruned scans, pushed filters."""

import os
import re

import pytest

from concordia.operators import numbering
from concordia.plans import corpus, staged_index
from concordia.plans import document_jobs as dj
from concordia.plans import text_lines_jobs as tl

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.mark.parametrize(
    "job",
    [tl.format_index, tl.merge_postings, tl.document_frequency, tl.file_term_stats, tl.top_words_per_file,
     tl.index_summary, dj.index_documents, dj.index_document_sources,
     dj.index_latest_revisions],
)
def test_no_python_in_plan(spark, folder, job):
    plan = _plan(job(spark, folder))
    assert not any(node in plan for node in PYTHON_NODES)


def test_scans_are_pruned_and_filtered(spark, folder):
    plan = _plan(tl.format_index(spark, folder))
    text_scans = [line for line in plan.split("\n") if "FileScan parquet" in line and "text_lines" in line]
    assert text_scans and all("read_at" not in line for line in text_scans)
    stop_scans = [line for line in plan.split("\n") if "FileScan parquet" in line and "stop_lists" in line]
    assert stop_scans and all("EqualTo(list_name,en)" in line for line in stop_scans)


def test_numbering_shuffles_the_text_once(spark, folder):
    plan = _plan(tl.number_lines(spark, folder))
    exchanges = [line for line in plan.split("\n") if " Exchange " in line]
    assert exchanges and all("hashpartitioning(path" in line for line in exchanges)
    scans = [line for line in plan.split("\n") if "FileScan parquet" in line]
    assert sum("line#" in line for line in scans) == 1
    windows = re.findall(r"Window \[.*?\], \[([^\]]*)\], \[([^\]]*)\]", plan)
    for keys, order in windows:
        # Only the running sum over totals of ranges may be partitioned by path alone.
        if [k.strip().split("#")[0] for k in keys.split(",")] == ["path"]:
            assert order.strip().startswith("_range"), order


def test_large_tables_are_dealt_to_more_tasks(spark, folder, monkeypatch):
    monkeypatch.setattr(numbering, "LINES_PER_TASK", 20)
    counts = corpus.chunk_counts(spark, folder)
    staged = staged_index.postings_stage(corpus.delivered(spark, folder), corpus.stopwords(spark, folder), counts)
    for found in [tl.merge_postings(spark, folder), staged]:
        tasks = re.findall(r"hashpartitioning\(path#\d+, \w+#\d+L, (\d+)\), REPARTITION_BY_NUM", _plan(found))
        assert tasks and all(int(n) > 4 for n in tasks)


def test_postings_stage_shuffles_the_text_once(spark, folder):
    counts = corpus.chunk_counts(spark, folder)
    plan = _plan(staged_index.postings_stage(corpus.delivered(spark, folder), corpus.stopwords(spark, folder), counts))
    scans = [line for line in plan.split("\n") if "FileScan parquet" in line and "line#" in line]
    assert len(scans) == 1 and "hashpartitioning(path" in plan
    # a shuffle or aggregate on whole lines would be a second one
    assert not re.search(r"(hashpartitioning|keys=)[^)\]]*\bline#", plan)


@pytest.mark.parametrize(
    "job",
    [tl.word_counts, tl.top_words, tl.top_words_per_file, tl.stopword_hits, tl.file_term_stats, tl.index_summary,
     tl.approx_distinct_words_per_file, tl.approx_top_words, tl.document_frequency
     ],
)
def test_counts_number_no_lines(spark, folder, job):
    assert "dense_rank" not in _plan(job(spark, folder))


@pytest.mark.parametrize(
    "job",
    [tl.format_index, tl.merge_postings, tl.inverted_index_by_path, tl.case_sensitive_index, dj.index_documents],
)
def test_postings_are_shuffled_once(spark, folder, job):
    plan = _plan(job(spark, folder))
    assert re.search(r"hashpartitioning\(word#\d+, \d+\)", plan)
    assert not re.search(r"hashpartitioning\([^)]*(word#\d+, (file|path)#|(file|path)#\d+, word#)", plan)


def test_occurrences_are_counted_before_they_are_shuffled(spark, folder):
    plan = _plan(tl.document_frequency(spark, folder))
    assert re.search(r"hashpartitioning\(word#\d+, \d+\)", plan)
    assert not re.search(r"hashpartitioning\([^)]*word#\d+, \w+#", plan)


def test_sketches_of_short_files_start_small(spark, folder):
    plan = _plan(tl.approx_distinct_words_per_file(spark, folder))
    # the other estimate keeps all its registers from a path's first word on
    assert "hll_sketch_agg" in plan and "approx_count_distinct" not in plan


def test_postings_of_revisions_are_not_shuffled(spark, folder):
    assert not re.search(r"hashpartitioning\([^)]*path#[^)]*word#", _plan(dj.index_revision_changes(spark, folder)))

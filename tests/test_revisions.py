"""Changes between stored revisions, and what was current at a moment."""

import datetime as dt
import os

import pytest
from concordia.plans import document_jobs

SCHEMA = "doc_id long, path string, revision int, modified_at timestamp, ingested_at timestamp, text string"


def at(hour):
    return dt.datetime(2026, 1, 1, hour)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_replayed_changes_give_the_current_index(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    docs = spark.read.parquet(f"{tables}/doc_texts.parquet").select("doc_id", "revision", "modified_at")
    changes = document_jobs.index_revision_changes(spark, tables).join(docs, "doc_id").collect()
    index = {}
    for r in sorted(changes, key=lambda r: (r.revision, r.modified_at, r.doc_id)):
        assert index.get((r.path, r.word), []) == r.old_lines != r.new_lines
        index[r.path, r.word] = r.new_lines
    current = document_jobs.index_latest_revisions(spark, tables).collect()
    assert {k: v for k, v in index.items() if v} == {(r.path, r.word): r.lines for r in current}

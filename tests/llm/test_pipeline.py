"""The whole pipeline on a folder of tables."""

import os
import zlib

import numpy as np

import corpus_pipeline


def test_pipeline_packs_what_its_stages_keep(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    docs = {r.doc_id for r in spark.read.parquet(f"{tables}/documents.parquet").collect()}
    pieces, sequences = {}, {}
    for r in corpus_pipeline.run(spark, tables).collect():
        assert r.length == len(r.ids) and r.ids_crc32 == zlib.crc32(np.array(r.ids, dtype="<u4"))
        pieces.setdefault(r.doc_id, []).append(r)
        sequences.setdefault(r.sequence_id, []).append(r)
    # duplicates, junk and unknown languages go, but most documents stay, whole
    assert len(docs) / 2 < len(pieces) < len(docs) and set(pieces) <= docs
    assert all(sum(r.length for r in rows) == rows[0].doc_tokens for rows in pieces.values())
    assert all(sum(r.length for r in rows) <= 2048 for rows in sequences.values())

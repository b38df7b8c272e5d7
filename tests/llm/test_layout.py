"""Shards, packed sequences, web archives and pieces: round trips and exact properties."""

import os
import zlib

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2
from tokenizers import Tokenizer

from concordia.llm import packing, pieces, sharding, warc
from concordia.session import new_work_path

TOKENIZERS = os.environ["TOKENIZER_DIR"]


def test_one_more_shard_takes_rows_only_into_itself():
    keys = np.random.default_rng(0).integers(-(2**63), 2**63 - 1, 20_000)
    before = sharding.jump_hash(keys, 1)
    assert not before.any()
    for shards in range(2, 30):
        after = sharding.jump_hash(keys, shards)
        moved = after != before
        assert (after[moved] == shards - 1).all()
        assert moved.mean() == pytest.approx(1 / shards, rel=0.2)
        before = after


def test_slots_have_no_gaps(spark):
    rows = spark.range(3000).select(F.when(F.col("id") > 20, F.col("id")).alias("key"), F.lit("own").alias("slot"))
    placed = sharding.number_within_shards(rows, "key", 7).collect()
    slots = {}
    for r in placed:
        slots.setdefault(r.shard, []).append(r.slot)
    assert len(placed) == 3000 and len(slots) == 7
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.number_within_shards(rows.where("key < 0"), "key", 7).count() == 0


def test_packed_ids_restore_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").select("doc_id", "text")
    docs = docs.unionByName(spark.createDataFrame([(-1, None), (-2, "")], "doc_id long, text string"))
    cut = packing.token_pieces(docs, f"{TOKENIZERS}/byte_bpe_50k.tiktoken", with_ids=True)
    packed = packing.pack_pieces(cut, max_segments=20)
    tokenizer = Tokenizer.from_file(f"{TOKENIZERS}/byte_bpe_50k.json")
    by_doc, by_sequence = {}, {}
    for r in packed.collect():
        by_doc.setdefault(r.doc_id, []).append(r)
        by_sequence.setdefault(r.sequence_id, []).append(r)
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, dtype="<u4"))
    for doc_id, text in docs.collect():
        ids = [i for r in sorted(by_doc[doc_id], key=lambda r: r.start) for i in r.ids]
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
    for rows in by_sequence.values():
        rows.sort(key=lambda r: r.offset)
        ends = np.cumsum([r.length for r in rows])
        assert [r.offset for r in rows] == [0, *ends[:-1]] and ends[-1] <= 2048 and len(rows) <= 20
    # at most the last sequence of each of the tasks has room left
    loose = [rows for rows in by_sequence.values() if sum(r.length for r in rows) < 2000]
    assert len(loose) <= docs.rdd.getNumPartitions()


def test_bins_keep_every_limit():
    rng = np.random.default_rng(0)
    sizes = np.column_stack([rng.integers(1, 100, 300), np.ones(300), rng.integers(0, 60, 300)])
    limits = np.array([100.0, 5, 80])
    bins = packing.fill_bins(sizes, limits)
    assert sorted(i for b in bins for i in b) == list(range(300))
    assert all((sizes[b].sum(axis=0) <= limits + 1e-6).all() for b in bins)
    with pytest.raises(ValueError):
        packing.fill_bins(np.array([[101.0, 1, 0]]), limits)


def test_archives_restore_payloads(spark):
    large = "ü\r\n\r\nWARC/1.1\r\n" * 9000
    rows = [(1, "http://a.test", large), (2, "http://b.test\r\nX: y", None), (3, None, ""), (4, "u", large), (None, "n", "only")]
    pages = spark.createDataFrame(rows, "record_id long, uri string, html string").select(
        "record_id", "uri", F.encode("html", "UTF-8").alias("payload")
    )
    chunks = warc.chunk_records(warc.assign_types(pages))
    archives = warc.write_archives(chunks, new_work_path(spark, "archives"))
    payloads, facts = {}, {}
    for r in warc.read_archives(archives, chunk_bytes=1000).orderBy("record_id", "chunk_no").collect():
        payloads[r.record_id] = payloads.get(r.record_id, b"") + bytes(r.data)
        facts[r.record_id] = (r.record_type, r.refers_to, r.payload_bytes)
    size = len(large.encode())
    assert facts == {
        1: ("revisit", 4, size), 2: ("revisit", 3, 0), 3: ("response", None, 0), 4: ("response", None, size),
        None: ("response", None, 4),
    }
    assert payloads[4] == large.encode() and payloads[None] == b"only"
    empty = warc.write_archives(chunks.where("record_id < 0"), new_work_path(spark, "archives"))
    assert warc.read_archives(empty).count() == 0


def test_repeated_record_ids_keep_every_payload(spark):
    rows = [(1, "u", b"shared"), (1, "u", b"own"), (2, "u", b"shared")]
    typed = warc.assign_types(spark.createDataFrame(rows, "record_id long, uri string, payload binary"))
    found = {(r.record_id, bytes(r.payload), r.record_type, r.refers_to) for r in typed.collect()}
    assert found == {
        (1, b"shared", "revisit", 2), (1, b"own", "response", None), (2, b"shared", "response", None)
    }


@pytest.fixture(scope="module")
def vocabulary():
    with open(f"{TOKENIZERS}/piece_bpe_32k.model", "rb") as file:
        return file.read()


def test_pieces_match_unigram_encoder(vocabulary):
    ours = pieces.read_vocabulary(vocabulary)
    proto = sentencepiece_model_pb2.ModelProto.FromString(vocabulary)
    proto.trainer_spec.model_type = sentencepiece_model_pb2.TrainerSpec.UNIGRAM
    for piece, score in zip(proto.pieces, ours.scores):
        if score is not None:
            piece.score = score
    theirs = sentencepiece.SentencePieceProcessor(model_proto=proto.SerializeToString())
    segmenter = pieces.Segmenter(ours)
    texts = ["Hello  world\n ü𝒳", "   ", " lead", "trail ", "The quick brown fox jumps", "\t\tx", "你好世界 梦", "é" * 30, ""]
    for text in texts:
        assert segmenter.encode(text) == theirs.encode(text)
        assert segmenter.decode(segmenter.encode(text)) == text


def test_documents_come_back_from_pieces(spark, data_root):
    rows = pieces.encode_documents(spark, f"{data_root}/odd").collect()
    assert all(r.restored for r in rows)

"""Packing tokenized examples into fixed-length sequences.

Vector bin packing: a sequence has three limits at once (tokens, examples and
tokens that bear loss), and the next example to place is the one whose sizes
point the same way as the room that is left, measured by their dot product.

Both steps work through each partition as a stream, so nothing is shuffled and
a task holds one batch of texts and one window of pieces at most. Null texts
count as empty and give the one end token. An empty table gives no pieces.
Repeated rows are packed once each. Sequence ids are unique, not consecutive.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from concordia.sources.tables import read_table

SEQUENCE_TOKENS = 2048
#: Examples in one sequence; attention masks and position resets are kept per example.
SEQUENCE_SEGMENTS = 128
END_ID = 1
#: Pieces that one task weighs against each other.
WINDOW = 4096
#: Packed pieces that a task hands on at once.
OUTPUT_PIECES = 256
#: Sequences filled less than this wait for the next window's pieces.
FULL = 0.995
#: How the vocabulary splits text before merging bytes.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
SPECIAL_TOKENS = {"<|endoftext|>": 50256}

PIECE_SCHEMA = (
    "doc_id long, start long, length long, loss_tokens long, ids_crc32 long, doc_tokens long"
)


@lru_cache(maxsize=2)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding(
        "byte_bpe",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs},
        special_tokens=SPECIAL_TOKENS,
    )


def token_pieces(
    docs: DataFrame, ranks_path: str, max_tokens: int = SEQUENCE_TOKENS, with_ids: bool = False
) -> DataFrame:
    """Tokenizes ``doc_id, text`` and cuts each document into pieces that fit a sequence.

    Returns one row per piece (PIECE_SCHEMA), and its token ids as ``ids`` if
    asked for. The file of merge ranks is read once, here, and sent to the
    tasks, so executors need no copy of it.
    """
    with open(ranks_path, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(ranks.value)
        for batch in batches:
            doc_ids, texts = batch.column(0), batch.column(1)
            rows: list[tuple] = []
            pending = 0
            for i in range(len(texts)):
                encoded = encoding.encode(texts[i].as_py() or "", allowed_special="all")
                ids = np.array([*encoded, END_ID], dtype="<u4")
                for start in range(0, len(ids), max_tokens):
                    piece = ids[start : start + max_tokens]
                    rows.append((i, start, len(piece), zlib.crc32(piece), len(ids), piece))
                pending += len(ids)
                if pending > 1_000_000 or i + 1 == len(texts):
                    yield piece_batch(doc_ids, rows)
                    rows, pending = [], 0

    def piece_batch(doc_ids: pa.Array, rows: list[tuple]) -> pa.RecordBatch:
        at, start, length, crc, total, ids = zip(*rows)
        long = pa.int64()
        columns = {
            "doc_id": doc_ids.take(pa.array(at)),
            "start": pa.array(start, long),
            "length": pa.array(length, long),
            "loss_tokens": pa.array(length, long),
            "ids_crc32": pa.array(crc, long),
            "doc_tokens": pa.array(total, long),
        }
        if with_ids:
            ends = np.cumsum([0, *length]).astype(np.int32)
            flat = pa.array(np.concatenate(ids).astype(np.int32))
            columns["ids"] = pa.ListArray.from_arrays(pa.array(ends), flat)
        return pa.RecordBatch.from_pydict(columns)

    schema = PIECE_SCHEMA + (", ids array<int>" if with_ids else "")
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, schema)


def fill_bins(sizes: np.ndarray, limits: np.ndarray) -> list[list[int]]:
    """Deals items (rows of ``sizes``) into bins within every limit.

    One bin is filled at a time. Of the items that still fit, it takes the one
    with the largest dot product of its sizes and the room left, both as
    shares of the limits; ties go to the earlier item.
    """
    share = sizes / limits
    if (share > 1).any():
        raise ValueError("an item exceeds the limits of a whole bin")
    left = np.arange(len(sizes))
    bins = []
    while len(left):
        room, taken = np.ones(sizes.shape[1]), []
        fits = np.arange(len(left))
        while len(fits):
            best = fits[np.argmax(share[left[fits]] @ room)]
            taken.append(best)
            room = room - share[left[best]]
            fits = fits[(fits != best) & (share[left[fits]] <= room + 1e-9).all(axis=1)]
        bins.append(left[taken].tolist())
        left = np.delete(left, taken)
    return bins


def pack_pieces(
    pieces: DataFrame,
    max_tokens: int = SEQUENCE_TOKENS,
    max_segments: int = SEQUENCE_SEGMENTS,
    max_loss_tokens: int = SEQUENCE_TOKENS,
    window: int = WINDOW,
) -> DataFrame:
    """Adds ``sequence_id`` and ``offset``, a piece's place in its sequence.

    ``pieces`` has ``length`` and ``loss_tokens``; its other columns are kept, but for
    earlier ones named like the two that are added.
    Each task packs one window of pieces at a time. Items of sequences that
    came out less than FULL wait for the next window, half a window at most.
    """
    limits = np.array([max_tokens, max_segments, max_loss_tokens], dtype=np.float64)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_id = TaskContext.get().partitionId() << 32
        held: pa.Table | None = None

        def emit(table: pa.Table, last: bool) -> tuple[Iterator[pa.RecordBatch], pa.Table | None]:
            nonlocal next_id
            lengths = table["length"].to_numpy()
            loss = table["loss_tokens"].to_numpy()
            bins = fill_bins(np.column_stack([lengths, np.ones_like(lengths), loss]), limits)
            order, sequence, offset, wait = [], [], [], []
            for items in bins:
                used = int(lengths[items].sum())
                if not last and used < FULL * max_tokens and len(wait) + len(items) <= window // 2:
                    wait += items
                    continue
                order += items
                sequence += [next_id] * len(items)
                offset += (np.cumsum(lengths[items]) - lengths[items]).tolist()
                next_id += 1
            places = (pa.array(x, pa.int64()) for x in (order, sequence, offset))
            return placed(table, *places), table.take(pa.array(wait, pa.int64())) if wait else None

        def placed(
            table: pa.Table, order: pa.Array, sequence: pa.Array, offset: pa.Array
        ) -> Iterator[pa.RecordBatch]:
            """The packed pieces a few at a time, as they may carry their token ids."""
            for start in range(0, len(order), OUTPUT_PIECES):
                done = table.take(order.slice(start, OUTPUT_PIECES))
                done = done.append_column("sequence_id", sequence.slice(start, OUTPUT_PIECES))
                yield from done.append_column("offset", offset.slice(start, OUTPUT_PIECES)).combine_chunks().to_batches()

        for batch in batches:
            for start in range(0, batch.num_rows, window // 2):
                table = pa.Table.from_batches([batch.slice(start, window // 2)])
                held = table if held is None else pa.concat_tables([held, table])
                if held.num_rows >= window // 2:
                    done, held = emit(held, last=False)
                    yield from done
        if held is not None and held.num_rows:
            yield from emit(held, last=True)[0]

    pieces = pieces.drop("sequence_id", "offset")
    places = [StructField("sequence_id", LongType()), StructField("offset", LongType())]
    return pieces.mapInArrow(pack, StructType([*pieces.schema, *places]))


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Packs every document into sequences of 2048 tokens: one row per piece."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return pack_pieces(token_pieces(read_table(spark, tables_dir, "documents"), ranks)).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )

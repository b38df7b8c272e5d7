"""SentencePiece encoding and decoding with an Aho-Corasick automaton.

All vocabulary pieces sit in one automaton. A single pass over a text reports,
at every position, the pieces that end there, longest first, by following output
links; each relaxes the best score of a segmentation up to that position
(Viterbi). The result is the segmentation with the highest sum of scores, as
the unigram model of Kudo (2018) defines it. Characters without a piece become
the ids of their UTF-8 bytes, so decoding restores every text, but for the
character U+2581 that stands for a space: it comes back as one.

Models trained by byte-pair merging store merge ranks instead of scores. A
piece then scores the logarithm of its share under Zipf's law.

A null text has null ids and decodes to null; an empty text has no ids. Repeated
rows are encoded alike; an empty table gives an empty result.
"""

from __future__ import annotations

import math
import os
import re
from functools import lru_cache
from heapq import merge
from operator import itemgetter
from typing import NamedTuple

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from concordia.sources.tables import read_table

SPACE = "▁"
#: How much worse than the worst piece a character without a piece scores.
UNKNOWN_PENALTY = 10.0
#: Distinct words whose segmentation a task remembers, and how long they may be. In text
#: without spaces a word can be a whole paragraph, which hardly ever returns.
CACHED_WORDS = 400_000
CACHED_LENGTH = 32


class Vocabulary(NamedTuple):
    """Pieces by id with their scores, and the ids of the 256 bytes; other ids score None."""

    pieces: tuple[str, ...]
    scores: tuple[float | None, ...]
    byte_ids: tuple[int, ...]


def read_vocabulary(model: bytes) -> Vocabulary:
    """The vocabulary of a SentencePiece model file with byte pieces."""
    proto = sentencepiece_model_pb2.ModelProto.FromString(model)
    kinds = sentencepiece_model_pb2.ModelProto.SentencePiece
    merged = proto.trainer_spec.model_type == sentencepiece_model_pb2.TrainerSpec.BPE
    byte_ids = [i for i, p in enumerate(proto.pieces) if p.type == kinds.BYTE]
    if len(byte_ids) != 256:
        raise ValueError("the model has no piece for every byte")
    scores = [
        (-math.log(2 - p.score) if merged else p.score)
        if p.type in (kinds.NORMAL, kinds.USER_DEFINED)
        else None
        for p in proto.pieces
    ]
    return Vocabulary(tuple(p.piece for p in proto.pieces), tuple(scores), tuple(byte_ids))


class Segmenter:
    """Encodes and decodes single texts."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.pieces, scores, self.byte_ids = vocabulary
        self.texts = [p.replace(SPACE, " ").encode() for p in self.pieces]
        for byte, id_ in enumerate(self.byte_ids):
            self.texts[id_] = bytes([byte])
        self.automaton = ahocorasick.Automaton()
        usable = [(p, i, s) for i, (p, s) in enumerate(zip(self.pieces, scores)) if s is not None]
        for piece, id_, score in usable:
            self.automaton.add_word(piece, (len(piece), score, id_))
        self.automaton.make_automaton()
        self.letters = {p for p, *_ in usable if len(p) == 1}
        self.unknown = (1, min(s for *_, s in usable) - UNKNOWN_PENALTY, -1)
        # Where spaces only ever begin a piece, no piece spans two words and each word stands alone.
        apart = all(SPACE not in p.lstrip(SPACE) for p, *_ in usable)
        self.words = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+" if apart else "(?s).+")
        self.known: dict[str, tuple[int, ...]] = {}

    def _segment(self, word: str) -> list[int]:
        # by position of a piece's last character; the start of the word is at -1, the end of the list
        best = [-math.inf] * len(word) + [0.0]
        last = [self.unknown] * len(word)
        # A character that is a piece of its own never needs its bytes.
        matches = self.automaton.iter(word)
        if not self.letters.issuperset(word):
            matches = merge(matches, self._unknown(word), key=itemgetter(0))
        for end, piece in matches:
            length, score, _ = piece
            total = best[end - length] + score
            if total > best[end]:
                best[end], last[end] = total, piece
        ids, at = [], len(word) - 1
        while at >= 0:
            length, _, id_ = last[at]
            if id_ < 0:
                ids += [self.byte_ids[b] for b in reversed(word[at].encode())]
            else:
                ids.append(id_)
            at -= length
        ids.reverse()
        return ids

    def _unknown(self, word: str) -> list[tuple[int, tuple[int, float, int]]]:
        return [(i, self.unknown) for i, c in enumerate(word) if c not in self.letters]

    def encode(self, text: str) -> list[int]:
        if not text:
            return []
        ids: list[int] = []
        for word in self.words.findall(SPACE + text.replace(" ", SPACE)):
            found = self.known.get(word)
            if found is None:
                found = self._segment(word)
                if len(word) <= CACHED_LENGTH:
                    if len(self.known) >= CACHED_WORDS:
                        self.known.clear()
                    self.known[word] = tuple(found)
            ids += found
        return ids

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.texts.__getitem__, ids)).decode(errors="replace")[1:]


@lru_cache(maxsize=2)
def _segmenter(vocabulary: Vocabulary) -> Segmenter:
    return Segmenter(vocabulary)


def encode_pieces(text: Column, vocabulary) -> Column:
    """The piece ids of a text; ``vocabulary`` is a broadcast Vocabulary."""

    @F.pandas_udf("array<int>")
    def encode(texts: pd.Series) -> pd.Series:
        model = _segmenter(vocabulary.value)
        ids = [None if t is None else np.array(model.encode(t), dtype=np.int32) for t in texts]
        return pd.Series(ids, dtype=object)

    return encode(text)


def decode_pieces(ids: Column, vocabulary) -> Column:
    """The text of an array of piece ids; ``vocabulary`` is a broadcast Vocabulary."""

    @F.pandas_udf("string")
    def decode(arrays: pd.Series) -> pd.Series:
        model = _segmenter(vocabulary.value)
        return pd.Series([None if a is None else model.decode(a.tolist()) for a in arrays], dtype=object)

    return decode(ids)


def encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encodes every document and decodes it again.

    Returns the number of ids, a hash of them and whether the text came back.
    """
    with open(f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model", "rb") as file:
        vocabulary = spark.sparkContext.broadcast(read_vocabulary(file.read()))
    encoded = read_table(spark, tables_dir, "documents").select(
        "doc_id", "text", encode_pieces(F.col("text"), vocabulary).alias("ids")
    )
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_ids"),
        F.xxhash64("ids").alias("ids_hash"),
        decode_pieces(F.col("ids"), vocabulary).eqNullSafe(F.col("text")).alias("restored"),
    )

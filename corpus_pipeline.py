"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before it kept and returns those
that it keeps, with the columns of ``documents``; the last returns the pieces
of the packed sequences with their token ids. A stage learns what it needs from
its own input and the tables beside it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from concordia.llm import language, packing, quality, secrets, simhash
from concordia.llm.components import saved
from concordia.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents in no language that the corpus's labelled texts are in."""
    return language.drop_unidentified(docs, language.learn_from_documents(docs))


def keep_good_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that resemble those labelled as bad."""
    return quality.drop_low_quality(docs, quality.learn_from_tables(docs, tables_dir))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Masks credentials within texts; every document stays."""
    return secrets.mask_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenizes the documents and packs them into sequences."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return packing.pack_pieces(packing.token_pieces(docs, ranks, with_ids=True))


STAGES = [
    ("language", keep_known_languages),
    ("quality", keep_good_texts),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies the stages to the folder's documents; each one's result is written and read again."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), name)
    return docs

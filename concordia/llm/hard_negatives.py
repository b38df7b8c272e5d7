"""Hard negatives for contrastive training: vectors close to an anchor, but of another label.

An anchor's positives are the vectors of its own label that score highest with
it, by inner product. Each positive opens a window of scores just below its own,
and the best vectors of other labels within the window are its negatives.

The pairs of an anchor are brought together by a secondary sort: Spark shuffles
them by anchor and sorts within partitions by descending score and id. A
task then reads one sorted stream; a positive opens its window, each negative
goes to the windows that are open, and no anchor's pairs are ever held together.
Only pairs that can matter are shuffled: a first pass over the vectors finds the
positives, and in a second one each task keeps its own best negatives of every
window, which include the best of all.

A row takes part if it has an id and a label and its vector is neither null nor
holds a null, NaN or infinite component. Of rows that share an id, the one with
the smallest label, then the smallest vector, counts. Equal scores are ordered by
id. An anchor without positives, or a positive without negatives, gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from concordia.llm.components import saved
from concordia.llm.inner_products import (
    BLOCK,
    FOUND_SCHEMA,
    Leaders,
    best_of_each,
    matrix,
    products,
    query_passes,
    store_by_length,
    whole_vector,
)

MINED_SCHEMA = (
    "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
)


class Margins(NamedTuple):
    """The scores that negatives may have, as percentages of their positive's score."""

    low: int = 80
    high: int = 100

    def window(self, positive_score: int) -> tuple[int, int]:
        """The lowest and highest whole score allowed; the first is larger if there is none."""
        return -(-self.low * positive_score // 100), self.high * positive_score // 100


def _scored_blocks(
    batches: Iterator[pa.RecordBatch], anchors: np.ndarray
) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
    """Anchors, ids, labels and scores, a block of anchors and of ``vec_id, label, vector`` rows at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK):
            some = batch.slice(start, BLOCK)
            ids, labels = some.column(0).to_numpy(), some.column(1).to_numpy()
            vectors = matrix(some.column(2), anchors.shape[1])
            for at in range(0, len(anchors), BLOCK):
                part = slice(at, at + BLOCK)
                yield part, ids, labels, products(anchors[part], vectors)


def _offer(best: Leaders, part: slice, wanted: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
    anchor, row = np.nonzero(wanted & (scores >= best.floor[part, None]))
    best.offer(anchor + part.start, scores[anchor, row], ids[row])


def _found(anchors: np.ndarray, query: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> pa.RecordBatch:
    columns = [pa.array(x) for x in (anchors[query], ids, scores)]
    return pa.RecordBatch.from_arrays(columns, names=["query_id", "vec_id", "score"])


def _positives(rows: DataFrame, anchors: pa.Table, width: int, k: int) -> DataFrame:
    """Each task's best ``k`` vectors of every anchor's label."""
    own_ids, own_labels = anchors["vec_id"].to_numpy(), anchors["label"].to_numpy()
    own = matrix(anchors["vector"], width)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Leaders(len(own), k)
        for part, ids, labels, scores in _scored_blocks(batches, own):
            alike = (own_labels[part, None] == labels) & (own_ids[part, None] != ids)
            _offer(best, part, alike, scores, ids)
        yield _found(own_ids, best.query, best.id, best.score)

    return rows.mapInArrow(search, FOUND_SCHEMA)


def _negatives(
    rows: DataFrame, anchors: pa.Table, positives: pa.Table, width: int, margins: Margins, k: int
) -> DataFrame:
    """Each task's best ``k`` vectors of other labels within the window of every positive."""
    own_ids, own_labels = anchors["vec_id"].to_numpy(), anchors["label"].to_numpy()
    own = matrix(anchors["vector"], width)
    place = {anchor: i for i, anchor in enumerate(own_ids.tolist())}
    ranks = positives["rank"].to_numpy()
    # windows by rank of the positive and anchor; those of missing positives stay empty
    low = np.ones((ranks.max(initial=0), len(own)), np.int64)
    high = np.zeros_like(low)
    for anchor, rank, score in zip(positives["query_id"].to_pylist(), ranks, positives["score"].to_pylist()):
        low[rank - 1, place[anchor]], high[rank - 1, place[anchor]] = margins.window(score)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = [Leaders(len(own), k) for _ in low]
        for part, ids, labels, scores in _scored_blocks(batches, own):
            others = own_labels[part, None] != labels
            for best, least, most in zip(windows, low, high):
                inside = (scores >= least[part, None]) & (scores <= most[part, None])
                _offer(best, part, others & inside, scores, ids)
        # a negative of several windows is passed on once
        every = [np.stack([best.query, best.id, best.score]) for best in windows]
        found = np.unique(np.concatenate([np.empty((3, 0), np.int64), *every], axis=1), axis=1)
        yield _found(own_ids, *found)

    return rows.mapInArrow(search, FOUND_SCHEMA)


def open_windows(
    pairs: Iterator[tuple[int, bool, int, int]], margins: Margins, k: int
) -> Iterator[tuple[int, int, int, int, int, int]]:
    """Rows of MINED_SCHEMA from ``anchor, is negative, id, score`` pairs in their sorted order."""
    current, windows = None, []
    for anchor, negative, vec_id, score in pairs:
        if anchor != current:
            current, windows = anchor, []
        if not negative:
            windows.append([vec_id, score, *margins.window(score), 0])
            continue
        windows = [w for w in windows if w[2] <= score and w[4] < k]
        for window in windows:
            if score <= window[3]:
                window[4] += 1
                yield anchor, window[0], window[4], vec_id, window[1], score


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 5,
    margins: Margins = Margins(),
    scale: int = 256,
) -> DataFrame:
    """The hardest negatives of every positive of every anchor (MINED_SCHEMA).

    ``vectors`` has ``vec_id, embedding, label``. Components are multiplied by
    ``scale`` and rounded down, so that scores are whole numbers. ``margins`` may
    not reach above the positive's own score.
    """
    if margins.high > 100:
        raise ValueError("negatives can't be looked for above their positive")
    spark = vectors.sparkSession
    whole = vectors.select(
        F.col("vec_id").cast("long"), F.col("label").cast("long"), whole_vector(F.col("embedding"), scale).alias("vector")
    )
    stored = store_by_length(whole.where("vec_id IS NOT NULL AND label IS NOT NULL AND vector IS NOT NULL"))
    width = stored.agg(F.max(F.size("vector"))).first()[0] or 0
    rows = stored.select("vec_id", "label", "vector")
    pairs = spark.createDataFrame([], FOUND_SCHEMA + ", negative boolean")
    for anchors in query_passes(rows.where(is_anchor), width):
        near = saved(best_of_each(_positives(rows, anchors, width, positives), positives), "positives")
        far = saved(_negatives(rows, anchors, near.toArrow(), width, margins, negatives), "negatives")
        pairs = pairs.union(near.select("query_id", "vec_id", "score", F.lit(False)))
        pairs = pairs.union(far.withColumn("negative", F.lit(True)))

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = ("query_id", "negative", "vec_id", "score")
        sorted_pairs = (pair for b in batches for pair in zip(*(b.column(c).to_pylist() for c in columns)))
        mined = open_windows(sorted_pairs, margins, negatives)
        while some := list(islice(mined, BLOCK * 16)):
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, pa.int32() if i == 2 else pa.int64()) for i, x in enumerate(zip(*some))],
                names=[field.split()[0] for field in MINED_SCHEMA.split(", ")],
            )

    # a positive comes before the negatives of the same score, as its window includes them
    order = ["query_id", F.desc("score"), "negative", "vec_id"]
    return pairs.repartition("query_id").sortWithinPartitions(*order).mapInArrow(stream, MINED_SCHEMA)

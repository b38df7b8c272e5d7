"""Exact search for the largest inner products between a set of queries and all vectors.

Vectors are stored by descending length, so a query can stop as soon as its
length times the next vector's could not reach what it has already found.
Before that, vectors are compared by a partial sum: an orthogonal rotation from
a singular value decomposition moves most of their length into the first
dimensions, and by Cauchy-Schwarz the dimensions left out add at most the
product of both remainders' lengths (Teflioudi et al., "LEMP", 2015; Li et al.,
"FEXIPRO", 2017). Only pairs that could still count are multiplied in full.

Components are whole numbers: each is multiplied by a scale and rounded down.
Bounds are floating-point numbers with a margin for rounding; the scores
returned are exact whole numbers, held within the range of a long.

A row takes part if it has an id and its vector is neither null nor holds a null,
NaN or infinite component. Shorter vectors count as filled up with zeros, so an
empty one scores 0. Of rows that share an id, the one with the smallest vector,
compared component by component, counts. Equal scores are ordered by id. Without
queries or candidates the result is empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from concordia.llm.components import saved
from concordia.sources.tables import read_table

#: Bytes of query vectors that are sent to all tasks at once; further queries take another pass.
PASS_BYTES = 1 << 24
#: Bytes of the longest vectors, which give every query its first limit and the rotation.
HEAD_BYTES = 1 << 22
#: Vectors and queries that are multiplied at once in a task.
BLOCK = 1024
#: Share of the squared length that the first rotated dimensions hold.
LEADING_SHARE = 0.8
#: Whole numbers of a smaller size are exact as floating-point numbers.
EXACT = 2.0**53
#: Allowance for rounding in bounds, as a share of the product of both lengths.
MARGIN = 1e-9

FOUND_SCHEMA = "query_id long, vec_id long, score long"


def whole_vector(vector: Column, scale: int) -> Column:
    """``floor(scale * x)`` of each component; null if the vector can't take part."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * F.lit(float(scale)))))


def matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Rows of a list array as floating-point numbers, filled up with zeros to ``width``."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    sizes = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(vectors), width))
    out[np.arange(width) < sizes[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return out


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of all rows of ``a`` and ``b``, which hold whole numbers, as int64.

    No partial sum exceeds the product of the lengths, so floating-point sums
    are exact while that is below EXACT. Beyond it, Python's integers are used.
    """
    longest = [np.sqrt((x**2).sum(axis=1).max(initial=0)) for x in (a, b)]
    if longest[0] * longest[1] < EXACT:
        return (a @ b.T).astype(np.int64)
    whole = [np.frompyfunc(int, 1, 1)(x) for x in (a, b)]
    limits = np.iinfo(np.int64)
    return np.clip(whole[0] @ whole[1].T, limits.min, limits.max).astype(np.int64)


class Leaders:
    """The ``k`` best (score, id) pairs of each of ``n`` queries; ties go to smaller ids."""

    def __init__(self, n: int, k: int):
        self.k = k
        self.query = np.empty(0, np.int64)
        self.score = np.empty(0, np.int64)
        self.id = np.empty(0, np.int64)
        #: The lowest score that can still enter; lower ones need not be offered.
        self.floor = np.full(n, np.iinfo(np.int64).min)

    def offer(self, query: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        if not len(query):
            return
        query, score, ids = (
            np.concatenate(x) for x in ((self.query, query), (self.score, score), (self.id, ids))
        )
        # ~score is -score - 1, which can't overflow
        order = np.lexsort((ids, ~score, query))
        query, score, ids = query[order], score[order], ids[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        best = place < self.k
        self.query, self.score, self.id = query[best], score[best], ids[best]
        last = place == self.k - 1
        self.floor[query[last]] = np.maximum(self.floor[query[last]], score[last])


class Queries(NamedTuple):
    """Queries of one pass, with the lowest score that each still has a use for."""

    ids: np.ndarray
    vectors: np.ndarray
    floor: np.ndarray


class Rotation(NamedTuple):
    """An orthogonal matrix and the number of its dimensions that partial sums take."""

    matrix: np.ndarray
    leading: int

    def split(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The leading dimensions of each vector, the length of the rest, and the whole length."""
        turned = vectors @ self.matrix
        rest = np.linalg.norm(turned[:, self.leading :], axis=1)
        return turned[:, : self.leading], rest, np.linalg.norm(vectors, axis=1)


def fit_rotation(vectors: np.ndarray) -> Rotation:
    """Turns the directions that hold most of the squared length of ``vectors`` to the front."""
    size = np.abs(vectors).max(initial=1.0)
    # the triangle of a QR decomposition has the same singular values and directions
    _, lengths, turned = np.linalg.svd(np.linalg.qr(vectors / size, mode="r"), full_matrices=True)
    held = np.cumsum(lengths**2) / max((lengths**2).sum(), 1e-300)
    return Rotation(turned.T, int(np.searchsorted(held, LEADING_SHARE)) + 1)


def search_block(
    queries: Queries, parts: tuple[np.ndarray, ...], found: Leaders, ids: np.ndarray, vectors: np.ndarray,
    rotation: Rotation,
) -> None:
    """Offers ``found`` every vector of one block that could be among a query's best."""
    leading, rest, length = rotation.split(vectors)
    floor = np.maximum(found.floor, queries.floor)
    open_ = np.flatnonzero(parts[2] * length.max(initial=0) * (1 + MARGIN) >= floor)
    for start in range(0, len(open_), BLOCK):
        at = open_[start : start + BLOCK]
        bound = parts[0][at] @ leading.T + np.outer(parts[1][at], rest)
        bound += MARGIN * np.outer(parts[2][at], length)
        q, c = np.nonzero((bound >= floor[at, None]) & (queries.ids[at, None] != ids))
        if len(q) * 8 > bound.size:
            score = products(queries.vectors[at], vectors)[q, c]
        else:
            score = _pair_products(queries.vectors, at[q], vectors, c)
        good = score >= floor[at[q]]
        found.offer(at[q[good]], score[good], ids[c[good]])


def _pair_products(a: np.ndarray, i: np.ndarray, b: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Inner products of the rows ``i`` of ``a`` with the rows ``j`` of ``b``, pair by pair."""
    longest = [np.sqrt((x**2).sum(axis=1).max(initial=0)) for x in (a, b)]
    if longest[0] * longest[1] >= EXACT:
        return np.array([products(a[[x]], b[[y]])[0, 0] for x, y in zip(i, j)], dtype=np.int64)
    out = np.empty(len(i), np.int64)
    for s in range(0, len(i), BLOCK * 16):
        part = slice(s, s + BLOCK * 16)
        out[part] = np.einsum("ij,ij->i", a[i[part]], b[j[part]])
    return out


def store_by_length(vectors: DataFrame) -> DataFrame:
    """Writes ``vec_id, vector`` rows in order of descending length, and reads them again.

    Keeps one row of each id: the smallest by its other columns and then its
    vector. Adds ``length`` and ``part``, the number of the task that wrote a row;
    parts are in order of length too. Equal lengths are spread by id.
    """
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x.cast("double") * x))
    others = [c for c in vectors.columns if c not in ("vec_id", "vector")]
    once = vectors.groupBy("vec_id").agg(F.min(F.struct(*others, "vector")).alias("row")).select("vec_id", "row.*")
    # a fixed number of parts, since comparing takes far longer than the few bytes of a part suggest
    parts = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = [F.desc("length"), F.asc("vec_id")]
    ordered = once.withColumn("length", length).repartitionByRange(parts, *order).sortWithinPartitions(*order)
    return saved(ordered.withColumn("part", F.spark_partition_id()), "by-length")


def longest_vectors(stored: DataFrame, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors of the longest rows, HEAD_BYTES of them at most."""
    wanted = max(1, HEAD_BYTES // (8 * max(1, width)))
    sizes = stored.groupBy("part").count().orderBy("part").limit(wanted).collect()
    last = int(np.searchsorted(np.cumsum([r["count"] for r in sizes]), wanted))
    head = stored.where(F.col("part") <= sizes[min(last, len(sizes) - 1)].part)
    rows = head.select("vec_id", "vector").limit(wanted).toArrow()
    return rows["vec_id"].to_numpy(), matrix(rows["vector"], width)


def query_passes(queries: DataFrame, width: int) -> Iterator[pa.Table]:
    """All rows of ``queries`` in tables of about PASS_BYTES of vectors.

    The number of passes grows with the queries, the data sent in each does
    not. Every pass scans the candidates where they are: their shuffle, which a
    join of both sides in blocks would need once for each block, costs more.
    """
    stored = saved(queries, "queries")
    passes = -(-stored.count() * 8 * max(1, width) // PASS_BYTES)
    for number in range(passes):
        yield stored.where(F.pmod(F.xxhash64("vec_id"), F.lit(passes)) == number).toArrow()


def largest_products(
    vectors: DataFrame, is_query: Column, k: int, scale: int = 1024
) -> DataFrame:
    """The ``k`` vectors with the largest inner product with each query, never the query's own id.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` tells which of its rows
    are queries. Returns ``query_id, rank, vec_id, score``; fewer than ``k``
    rows only where there are fewer candidates.
    """
    whole = vectors.select(F.col("vec_id").cast("long"), whole_vector(F.col("embedding"), scale).alias("vector"))
    stored = store_by_length(whole.where("vec_id IS NOT NULL AND vector IS NOT NULL"))
    width = stored.agg(F.max(F.size("vector"))).first()[0]
    found = vectors.sparkSession.createDataFrame([], FOUND_SCHEMA)
    if width is None:
        return best_of_each(found, k)
    head_ids, head = longest_vectors(stored, width)
    rotation = fit_rotation(head)

    @F.arrow_udf("long")
    def first_floor(ids: pa.Array, own: pa.Array) -> pa.Array:
        """The k-th best score of a query among the longest vectors."""
        floors = []
        for start in range(0, len(ids), BLOCK):
            some = ids.slice(start, BLOCK).to_numpy()
            queries = Queries(some, matrix(own.slice(start, BLOCK), width), np.full(len(some), np.iinfo(np.int64).min))
            best, parts = Leaders(len(some), k), rotation.split(queries.vectors)
            for at in range(0, len(head), BLOCK):
                search_block(queries, parts, best, head_ids[at : at + BLOCK], head[at : at + BLOCK], rotation)
            floors.append(best.floor)
        return pa.array(np.concatenate(floors) if floors else [], pa.int64())

    asked = stored.where(is_query).select("vec_id", "vector", "length", first_floor("vec_id", "vector").alias("floor"))
    for table in query_passes(asked, width):
        queries = Queries(table["vec_id"].to_numpy(), matrix(table["vector"], width), table["floor"].to_numpy())
        lengths = np.maximum(table["length"].to_numpy(), 1.0)
        # vectors that are too short for every query of the pass are not even read
        needed = float((queries.floor / lengths).min(initial=np.inf)) * (1 - MARGIN)
        near = stored.where(F.col("length") >= needed) if needed > 0 else stored
        found = found.union(saved(_search(near, queries, rotation, k), "found"))
    return best_of_each(found, k)


def _search(stored: DataFrame, queries: Queries, rotation: Rotation, k: int) -> DataFrame:
    """Each task's best ``k`` vectors for every query: ``query_id, vec_id, score``."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, parts = Leaders(len(queries.ids), k), rotation.split(queries.vectors)
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK):
                some = batch.slice(start, BLOCK)
                block = matrix(some.column(1), queries.vectors.shape[1])
                search_block(queries, parts, best, some.column(0).to_numpy(), block, rotation)
        yield pa.RecordBatch.from_arrays(
            [pa.array(x) for x in (queries.ids[best.query], best.id, best.score)],
            names=["query_id", "vec_id", "score"],
        )

    return stored.select("vec_id", "vector").mapInArrow(search, FOUND_SCHEMA)


def best_of_each(found: DataFrame, k: int) -> DataFrame:
    """The best ``k`` of all tasks' findings, numbered from 1."""
    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(best_first))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def search_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten largest inner products of every hundredth vector of ``embeddings`` with all others."""
    is_query = F.col("vec_id") % 100 == 0
    return largest_products(read_table(spark, tables_dir, "embeddings"), is_query, k=10)

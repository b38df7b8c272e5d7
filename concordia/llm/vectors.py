"""Near-duplicate embeddings by an inverted multi-index.

Vectors are cut in halves and each half is assigned to the nearest centroid of
its own codebook, so two small codebooks span a grid of cells as fine as their
product (Babenko and Lempitsky, "The Inverted Multi-Index", 2012). Each vector
lies in one cell and visits the nearest cells, in the order of the sum of its
distances to both centroids. How many it visits follows from the recall wanted:
enough to meet that share of trial partners placed at the similarity limit.
Meetings are checked by the true cosine, so no wrong link is ever returned.

Only vectors with equal labels are compared. A vector that is null, all zero or
holds a null or non-finite component links with nothing, nor do vectors of
different lengths. Equal vectors are one node, however many rows share them.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from concordia.llm.components import connected_components, saved
from concordia.sources.tables import read_table

MIN_COSINE = 0.98
TARGET_RECALL = 0.995
#: Vectors that the codebooks are fitted to, and trial partners that set the number of visits.
SAMPLE_VECTORS = 10_000
TRIALS = 2000
#: Vectors for each cell of the grid, over all labels, while codebooks are below MAX_CODES.
VECTORS_PER_CELL = 8
MAX_CODES = 512
#: Sign patterns of 64 projections differ in about 4 bits at the limit and in 32 for unrelated
#: vectors. Meetings that differ in more than this are not worth fetching the vectors for.
MAX_SIGN_BITS = 18


class MultiIndex(NamedTuple):
    """Codebooks of both halves, the cells that a vector visits, and the projections."""

    codebooks: tuple[np.ndarray, np.ndarray]
    visits: int
    planes: np.ndarray


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (centroids**2).sum(axis=1) - 2 * points @ centroids.T + (points**2).sum(axis=1)[:, None]


def _codebook(points: np.ndarray, size: int, rng: np.random.Generator) -> np.ndarray:
    """Centroids by k-means; one that loses all its points stays where it is."""
    centroids = points[rng.choice(len(points), size, replace=False)]
    for _ in range(8):
        nearest = _distances(points, centroids).argmin(axis=1)
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, points)
        counts = np.bincount(nearest, minlength=size)[:, None]
        centroids = np.where(counts > 0, sums / np.maximum(counts, 1), centroids)
    return centroids


def nearest_cells(
    units: np.ndarray, codebooks: tuple[np.ndarray, np.ndarray], visits: int
) -> np.ndarray:
    """The ``visits`` nearest cells of each vector, nearest first.

    With both halves' centroids in order of distance, the cell of ranks (i, j)
    comes after all cells of lower ranks, so only those with at most ``visits``
    cells of the same or lower ranks can be among the nearest.
    """
    half = units.shape[1] // 2
    near = [_distances(x, c) for x, c in zip((units[:, :half], units[:, half:]), codebooks)]
    order = [d.argsort(axis=1, kind="stable") for d in near]
    near = [np.take_along_axis(d, o, axis=1) for d, o in zip(near, order)]
    i, j = np.indices((len(codebooks[0]), len(codebooks[1]))).reshape(2, -1)
    i, j = (ranks[(i + 1) * (j + 1) <= visits] for ranks in (i, j))
    first = (near[0][:, i] + near[1][:, j]).argsort(axis=1, kind="stable")[:, :visits]
    rows = np.arange(len(units))[:, None]
    return order[0][rows, i[first]] * len(codebooks[1]) + order[1][rows, j[first]]


def fit_index(vectors: np.ndarray, total: int, seed: int = 0) -> MultiIndex:
    """Fits the codebooks to a sample of ``total`` vectors and sets the number of visits."""
    rng = np.random.default_rng(seed)
    units = _unit(vectors)
    size = int(np.clip(np.sqrt(total / VECTORS_PER_CELL), 1, min(MAX_CODES, len(units))))
    half = units.shape[1] // 2
    codebooks = tuple(_codebook(x, size, rng) for x in (units[:, :half], units[:, half:]))
    trial = units[rng.choice(len(units), min(TRIALS, len(units)), replace=False)]
    turn = rng.normal(size=trial.shape)
    turn -= (turn * trial).sum(axis=1, keepdims=True) * trial
    turn /= np.maximum(np.linalg.norm(turn, axis=1, keepdims=True), 1e-12)
    partner = MIN_COSINE * trial + np.sqrt(1 - MIN_COSINE**2) * turn
    own = nearest_cells(partner, codebooks, 1)
    visits = min(32, size * size)
    while visits < size * size:
        met = (nearest_cells(trial, codebooks, visits) == own).any(axis=1).mean()
        if met >= TARGET_RECALL:
            break
        visits = min(visits * 2, size * size)
    return MultiIndex(codebooks, visits, rng.normal(size=(units.shape[1], 64)))


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Rows of a list array, filled up with zeros to ``width``."""
    lengths = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(vectors), width))
    out[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return out


def _placed(vector: Column, index: MultiIndex) -> Column:
    """The cells that a vector visits, its own first, and its sign pattern."""

    @F.arrow_udf("struct<cells:array<int>,signs:long>")
    def place(vectors: pa.Array) -> pa.Array:
        cells, signs = [], []
        for start in range(0, len(vectors), 512):
            units = _unit(_matrix(vectors.slice(start, 512), len(index.planes)))
            cells.append(nearest_cells(units, index.codebooks, index.visits))
            bits = np.packbits(units @ index.planes > 0, axis=1)
            signs.append(bits.view("<i8").ravel())
        found = np.concatenate(cells).astype(np.int32)
        ends = pa.array(np.arange(len(found) + 1, dtype=np.int32) * found.shape[1])
        lists = pa.ListArray.from_arrays(ends, pa.array(found.ravel()))
        return pa.StructArray.from_arrays(
            [lists, pa.array(np.concatenate(signs))], names=["cells", "signs"]
        )

    return place(vector)


def _cosine(a: Column, b: Column, width: int) -> Column:
    @F.arrow_udf("double")
    def cosine(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array((_unit(_matrix(left, width)) * _unit(_matrix(right, width))).sum(axis=1))

    return cosine(a, b)


def link_vectors(nodes: DataFrame) -> DataFrame:
    """Pairs ``a, b`` of ids of ``node, label, vector`` rows with a cosine of MIN_COSINE or more."""
    total, width = nodes.agg(F.count(F.lit(1)), F.max(F.size("vector"))).first()
    if not total:
        return nodes.select(F.col("node").alias("a"), F.col("node").alias("b"))
    sample = nodes.orderBy(F.xxhash64("node"), "node").select("vector").limit(SAMPLE_VECTORS)
    rows = pa.array([r.vector for r in sample.collect()], pa.list_(pa.float64()))
    index = fit_index(_matrix(rows, width), total)
    placed = saved(
        nodes.select(
            "node", "label", F.size("vector").alias("size"), _placed(F.col("vector"), index).alias("at")
        ).select("node", "label", "size", "at.*"),
        "cells",
    )
    members = placed.withColumn("cell", F.get("cells", F.lit(0))).drop("cells").alias("m")
    visitors = placed.withColumn("cell", F.explode("cells")).drop("cells").alias("v")
    same = [F.col(f"m.{c}") == F.col(f"v.{c}") for c in ("label", "size", "cell")]
    differ = F.bit_count(F.col("m.signs").bitwiseXOR(F.col("v.signs")))
    met = (
        members.join(
            visitors, same[0] & same[1] & same[2] & (F.col("m.node") != F.col("v.node")) & (differ <= MAX_SIGN_BITS)
        )
        .select(F.least("m.node", "v.node").alias("a"), F.greatest("m.node", "v.node").alias("b"))
        .distinct()
    )
    ends = [nodes.select(F.col("node").alias(x), F.col("vector").alias(f"{x}_vector")) for x in "ab"]
    return (
        met.join(ends[0], "a")
        .join(ends[1], "b")
        .where(_cosine(F.col("a_vector"), F.col("b_vector"), width) >= MIN_COSINE)
        .select("a", "b")
    )


def group_vectors(embeddings: DataFrame) -> DataFrame:
    """Links and groups of ``vec_id, embedding, label`` rows; one row for each of them.

    Returns ``vec_id``, ``n_links`` (other vectors linked directly),
    ``component_id`` (the smallest id that links lead to) and ``kept``, which
    marks the one vector of each group with that id.
    """
    finite = F.forall(
        "embedding",
        lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")),
    )
    usable = (
        F.col("label").isNotNull()
        & F.col("embedding").isNotNull()
        & F.coalesce(finite & F.exists("embedding", lambda x: x != 0), F.lit(False))
    )
    rows = embeddings.select("vec_id", "label", F.when(usable, F.col("embedding")).alias("vector"))
    nodes = saved(
        rows.where(F.col("vector").isNotNull())
        .groupBy("label", "vector")
        .agg(F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies"))
        .where(F.col("node").isNotNull()),
        "vectors",
    )
    links = saved(link_vectors(nodes), "links")
    both = links.union(links.select("b", "a"))
    others = (
        both.join(nodes.select(F.col("node").alias("b"), "copies"), "b")
        .groupBy(F.col("a").alias("node"))
        .agg(F.sum("copies").alias("others"))
    )
    grouped = (
        nodes.join(others, "node", "left")
        .join(connected_components(links), "node", "left")
        .select(
            "label",
            "vector",
            (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"),
            F.coalesce("root", "node").alias("component_id"),
        )
    )
    return (
        rows.join(grouped, ["label", "vector"], "left")
        .select(
            "vec_id",
            F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
            F.coalesce("component_id", "vec_id").alias("component_id"),
        )
        .withColumn("kept", F.col("vec_id") == F.col("component_id"))
    )


def group_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and groups of every row of ``embeddings``."""
    return group_vectors(read_table(spark, tables_dir, "embeddings"))

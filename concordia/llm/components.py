"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from concordia.session import new_work_path


def saved(df: DataFrame, label: str) -> DataFrame:
    """Writes ``df`` under the session's shared work folder and returns the written table.

    Later steps then start from files that every executor can read, so the
    loss of an executor never repeats what led to them.
    """
    path = new_work_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links`` (columns ``a, b``) but the roots themselves.

    A component's root is its smallest node. Follows Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (2014): each round hangs
    every node's larger neighbours, then its smaller ones, from the smallest
    node it knows, which turns each component into a star in a few rounds.
    Links are only aggregated to minima and joined to them, so no task gathers
    the neighbours of a node. Loops, repeated links and nulls have no effect.
    """
    edges = saved(
        links.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
        .distinct(),
        "links",
    )
    before = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "root") % 2**31)).first()
        if state[0] == 0 or state == before:
            return edges
        before = state
        edges = saved(_hang_smaller(_hang_larger(edges)).distinct(), "links")


def _smallest(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("_least"))


def _hang_larger(edges: DataFrame) -> DataFrame:
    """Links each node's larger neighbours to the smallest node that it knows."""
    least = _smallest(edges).withColumnRenamed("node", "root")
    return edges.join(least, "root", "left").select(
        "node", F.coalesce("_least", "root").alias("root")
    )


def _hang_smaller(edges: DataFrame) -> DataFrame:
    """Links each node and its smaller neighbours to the smallest of them."""
    least = _smallest(edges)
    moved = (
        edges.join(least, "node")
        .where(F.col("root") != F.col("_least"))
        .select(F.col("root").alias("node"), F.col("_least").alias("root"))
    )
    return least.withColumnRenamed("_least", "root").unionByName(moved)

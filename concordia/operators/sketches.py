"""Approximate answers from mergeable sketches: distinct words per file, frequent words."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# HyperLogLog relative standard deviation: about 1%, far inside 5% for 99% of files.
DISTINCT_RSD = 0.01
# Items tracked by the frequent-items sketch: error about 3.5 / 16384 of all occurrences.
TOP_ITEMS_TRACKED = 10_000
# Groups of words whose sketches merge apart before they merge into one.
SKETCH_GROUPS = 16


def approx_distinct_words_per_file(kept: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """``path, est_words``: a HyperLogLog estimate of each path's distinct words.

    Sketches are built on the map side and merged per path, so no distinct
    ``(path, word)`` set is ever shuffled. A sketch starts small and grows with
    its path's words, so that many short files need little memory.
    """
    registers = math.ceil(2 * math.log2(1.04 / rsd))
    sketch = F.hll_sketch_agg("word", registers)
    return kept.groupBy("path").agg(F.hll_sketch_estimate(sketch).cast("double").alias("est_words"))


def approx_top_words(kept: DataFrame, k: int = 100, tracked: int = TOP_ITEMS_TRACKED) -> DataFrame:
    """``word, est_n`` for about the ``k`` most frequent words, from a frequent-items sketch.

    Every task summarises its words in a sketch of at most ``tracked`` items.
    The sketches of all tasks merge in SKETCH_GROUPS tasks first and then into
    one, so that no task merges more than a share of them.
    """
    group = F.pmod(F.xxhash64("word"), F.lit(SKETCH_GROUPS)).alias("_group")
    partial = kept.select("word", group).groupBy("_group").agg(
        F.expr(f"approx_top_k_accumulate(word, {int(tracked)})").alias("sketch")
    )
    merged = partial.agg(F.expr(f"approx_top_k_combine(sketch, {int(tracked)})").alias("sketch"))
    top = merged.select(F.explode(F.expr(f"approx_top_k_estimate(sketch, {int(k)})")).alias("t"))
    return top.select(F.col("t.item").alias("word"), F.col("t.count").cast("long").alias("est_n"))

"""Exclusive running sums per key that stay parallel when one key holds most rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Rows whose order values fall in the same range of this width are summed together.
RANGE_WIDTH = 1 << 12


def exclusive_running_sum(
    df: DataFrame, key: str, order: str, value: str, out: str, width: int = RANGE_WIDTH
) -> DataFrame:
    """Adds ``out`` = sum of ``value`` over the rows of the same ``key`` with a smaller ``order``.

    A window partitioned by ``key`` alone would put all rows of a hot key in
    one task. Instead ``order`` is cut into ranges of ``width``: each range
    sums its own rows, the ranges' totals get a second running sum, and the two
    are added. Ranges follow from the data alone, so the result is the same
    however often and wherever Spark computes it. ``order`` must be a whole
    number and unique within a key.
    """
    ranged = df.withColumn("_range", F.floor(F.col(order) / width))
    before = (
        Window.partitionBy(key, "_range").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    )
    earlier = Window.partitionBy(key).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    bases = (
        ranged.groupBy(key, "_range")
        .agg(F.sum(value).alias("_total"))
        .select(key, "_range", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_base"))
    )
    return (
        ranged.withColumn("_local", F.coalesce(F.sum(value).over(before), F.lit(0)))
        .join(bases, [key, "_range"])
        .withColumn(out, (F.col("_base") + F.col("_local")).cast("long"))
        .drop("_range", "_local", "_base")
    )

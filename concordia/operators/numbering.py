"""Line numbers for files whose lines are spread over many chunks and tasks.

A line's number is its position within a block of its file plus the number of
lines in all earlier blocks. Blocks are bounded (a range of byte offsets, or an
input split), so the window over a block is bounded too; the per-file part is a
running sum over block counts that stays parallel for a file with millions of
blocks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from concordia.functions.text import BYTE_ORDER_MARK, base_name, strip_leading_bom
from concordia.operators.prefix import exclusive_running_sum

# Bytes of a file whose lines are numbered together.
BLOCK_BYTES = 1 << 20
# Lines that one task numbers and cuts into words, which take far more memory than the lines.
LINES_PER_TASK = 100_000
# Chunk values are byte offsets too; a running sum takes this many bytes of chunks together.
CHUNK_RANGE_BYTES = 1 << 30


def task_count(spark: SparkSession, lines: int) -> int:
    """Tasks to deal ``lines`` lines to, so that none has to spill their words to disk."""
    return max(spark.sparkContext.defaultParallelism, 1 + lines // LINES_PER_TASK)


def count_chunk_lines(lines: DataFrame, identity: str = "path") -> DataFrame:
    """Lines per chunk of each file: ``identity, chunk, n_lines``.

    ``n_lines`` counts the distinct offsets of the chunk, so repeated
    deliveries count once. Only the three key columns are read; both steps
    aggregate on the map side before they shuffle.
    """
    return (
        lines.select(identity, "chunk", "offset")
        .distinct()
        .groupBy(identity, "chunk")
        .agg(F.count(F.lit(1)).alias("n_lines"))
    )


def chunk_line_offsets(
    chunk_counts: DataFrame, identity: str = "path", width: int = CHUNK_RANGE_BYTES
) -> DataFrame:
    """For each chunk, the lines of the same file in all chunks with a smaller value.

    Returns ``identity, chunk, line_offset``; 0 for a file's first chunk, and
    gaps between chunk values do not matter. ``width`` is the range of chunk
    values that one task sums.
    """
    return exclusive_running_sum(
        chunk_counts.select(identity, "chunk", "n_lines"),
        key=identity,
        order="chunk",
        value="n_lines",
        out="line_offset",
        width=width,
    ).select(identity, "chunk", "line_offset")


def require_disjoint_chunks(lines: DataFrame) -> None:
    """Raises ValueError if chunks of a file overlap, or follow each other in another order.

    Needed where lines are numbered chunk by chunk, and ``offset`` is the
    line's place in its file. Reads the key columns only. A chunk is compared
    with the earlier ones of its range, and a range with the earlier ranges.
    """
    bounds = [F.min("offset").alias("_low"), F.max("offset").alias("_high")]
    chunks = lines.groupBy("path", "chunk").agg(*bounds)
    chunks = chunks.withColumn("_range", F.floor(F.col("chunk") / CHUNK_RANGE_BYTES))
    ranges = chunks.groupBy("path", "_range").agg(F.min("_low").alias("_low"), F.max("_high").alias("_high"))

    def entangled(rows: DataFrame, within: list[str], order: str) -> DataFrame:
        earlier = Window.partitionBy(*within).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        return rows.withColumn("_before", F.max("_high").over(earlier)).where("_low <= _before").select("path")

    found = entangled(chunks, ["path", "_range"], "chunk").union(entangled(ranges, ["path"], "_range"))
    if row := found.first():
        raise ValueError(f"chunks of {row.path} overlap")


def position_in_chunk(lines: DataFrame, identity: str = "path") -> DataFrame:
    """Adds ``pos``: the line's place in its chunk by ``offset``, from 1; repeated offsets are kept once."""
    w = Window.partitionBy(identity, "chunk").orderBy("offset")
    return (
        lines.withColumn("_previous", F.lag("offset").over(w))
        .withColumn("pos", F.dense_rank().over(w).cast("long"))
        .where(F.col("_previous").isNull() | (F.col("_previous") != F.col("offset")))
        .drop("_previous")
    )


def number_positioned(positioned: DataFrame, chunk_offsets: DataFrame, identity: str = "path") -> DataFrame:
    """Adds ``line_no`` to rows that carry ``identity, chunk, pos``.

    ``chunk_offsets`` may have been saved by an earlier job. A chunk without an
    offset means that it is incomplete, and fails the query.
    """
    missing = F.raise_error(
        F.concat(F.lit("no line count for chunk "), F.col("chunk"), F.lit(" of "), F.col(identity))
    )
    offset = F.when(F.col("line_offset").isNull(), missing.cast("long")).otherwise(F.col("line_offset"))
    return positioned.join(chunk_offsets, [identity, "chunk"], "left").withColumn(
        "line_no", (offset + F.col("pos")).cast("long")
    )


def _labelled(numbered: DataFrame, strip_bom: bool, *block: Column) -> DataFrame:
    line = F.col("line")
    if strip_bom:
        line = F.when(F.col("line_no") == 1, strip_leading_bom(line)).otherwise(line)
    return numbered.select(
        "path",
        base_name(F.col("path")).alias("file"),
        "line_no",
        line.alias("line"),
        "chunk",
        "offset",
        *block,
    )


def number_lines(
    lines: DataFrame, block: Column | None = None, strip_bom: bool = True, tasks: int | None = None
) -> DataFrame:
    """Numbers the lines of every path from 1: ``path, file, line_no, line, chunk, offset, block``.

    ``lines`` holds rows ``path, chunk, offset, line``; rows with the same path
    and offset are copies and count once. Lines are ordered by ``offset``, and
    chunk values play no part. Where offsets only order the lines of an input
    split, as those of a text folder do, pass its position as ``block``: lines
    are then ordered by block first. With ``strip_bom`` a U+FEFF at the start
    of a file's first line is removed.

    The text is shuffled once, by ``path`` and ``block``, to ``tasks`` tasks if given. Block
    counts come from a scan of the key columns alone.
    """
    blocks = F.floor(F.col("offset") / BLOCK_BYTES) if block is None else block
    width = BLOCK_BYTES if block is None else CHUNK_RANGE_BYTES
    rows = lines.withColumn("_block", blocks)
    counts = (
        rows.select("path", "_block", "offset")
        .distinct()
        .groupBy("path", "_block")
        .agg(F.count(F.lit(1)).alias("_lines"))
    )
    bases = exclusive_running_sum(counts, "path", "_block", "_lines", "_before", width)
    w = Window.partitionBy("path", "_block").orderBy("offset")
    dealt = rows if tasks is None else rows.repartition(tasks, "path", "_block")
    numbered = (
        dealt.withColumn("_previous", F.lag("offset").over(w))
        .withColumn("_pos", F.dense_rank().over(w))
        .where(F.col("_previous").isNull() | (F.col("_previous") != F.col("offset")))
        .join(bases.drop("_lines"), ["path", "_block"])
        .withColumn("line_no", (F.col("_before") + F.col("_pos")).cast("long"))
    )
    return _labelled(numbered, strip_bom, F.col("_block").alias("block"))


def lines_in_blocks(lines: DataFrame) -> DataFrame:
    """Lines dealt to tasks by path and block, for counts that need no line numbers: ``path, block, offset, line``.

    Repeated rows count once, and a U+FEFF at the start of a file's first line is removed.
    Aggregates by path, block and other columns then shuffle nothing.
    """
    rows = lines.select("path", F.floor(F.col("offset") / BLOCK_BYTES).alias("block"), "offset", "line")
    first = rows.groupBy("path").agg(F.min("offset").alias("_first"))
    marked = (
        rows.where(F.col("line").startswith(BYTE_ORDER_MARK))
        .join(first, "path")
        .where(F.col("offset") == F.col("_first"))
        .select("path", "block", "_first")
        .distinct()
    )
    line = F.when(F.col("offset") == F.col("_first"), strip_leading_bom(F.col("line"))).otherwise(F.col("line"))
    return (
        rows.repartition("path", "block")
        .distinct()
        .join(marked, ["path", "block"], "left")
        .select("path", "block", "offset", line.alias("line"))
    )


def number_from_counts(lines: DataFrame, chunk_offsets: DataFrame, strip_bom: bool = True) -> DataFrame:
    """Like :func:`number_lines`, from the line offsets of chunks counted by an earlier job.

    Rows with the same path and offset count once, and a file's chunks must not
    overlap. The text is shuffled once, by path and chunk.
    """
    return _labelled(number_positioned(position_in_chunk(lines), chunk_offsets), strip_bom)

"""Lines of a text corpus: the ``text_lines`` table, or a folder of text files.

Both give rows ``path, chunk, offset, line`` where ``chunk`` names the input
split (any ordered piece of a file) and ``offset`` orders lines within a
chunk. A file's lines in order are its rows sorted by ``(chunk, offset)``.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from concordia.functions.text import BYTE_ORDER_MARK, base_name, is_hidden, strip_leading_bom
from concordia.session import absolute_path

LINE_COLUMNS = ["path", "chunk", "offset", "line"]


def delivered_lines(text_lines: DataFrame) -> DataFrame:
    """The lines of paths that are not hidden, as delivered: ``path, chunk, offset, line``, repeats included."""
    return text_lines.where(~is_hidden(F.col("path"))).select(*LINE_COLUMNS)


def visible_lines(text_lines: DataFrame) -> DataFrame:
    """Drops hidden paths and keeps one copy of every ``(path, offset)``.

    Repeated deliveries of a split are identical row for row, so a plain
    ``distinct`` over the line columns keeps exactly one copy. It is a hash
    aggregate with a map-side partial step and a shuffle on the whole row, so
    even a chunk delivered many times is spread over many tasks by offset.
    """
    return delivered_lines(text_lines).distinct()


def clean_lines(text_lines: DataFrame) -> DataFrame:
    """The lines of a corpus: ``file, path, chunk, offset, line``.

    Hidden paths are dropped, repeated deliveries kept once, and a U+FEFF at the
    very start of a file's first line (its smallest offset) is removed. Only the
    lines that start with U+FEFF are compared with the first offset of their
    path; all others pass straight through.
    """
    visible = text_lines.where(~is_hidden(F.col("path")))
    lines = visible_lines(text_lines)
    marked = F.col("line").startswith(BYTE_ORDER_MARK)
    first = visible.groupBy("path").agg(F.min("offset").alias("_first"))
    line = F.when(F.col("offset") == F.col("_first"), strip_leading_bom(F.col("line")))
    fixed = lines.where(marked).join(first, "path").withColumn("line", F.coalesce(line, "line"))
    return (
        lines.where(~marked)
        .unionByName(fixed.drop("_first"))
        .select(base_name(F.col("path")).alias("file"), *LINE_COLUMNS)
    )


def decode_file_uri(uri):
    """Turns Spark's URI-encoded ``_metadata.file_path`` back into the file's path text."""
    return F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))


def below_root(file: Column, root: str) -> Column:
    """The part of a file's path below ``root``, the folder or glob that was read.

    Both are compared folder by folder, since a glob's folders have other names.
    """
    parts = [part for part in re.sub(r"^[a-z][a-z0-9+.-]*:(//[^/]*)?", "", root).split("/") if part]
    names = F.split(F.regexp_replace(file, r"^[a-z][a-z0-9+.-]*:(//[^/]*)?/*", ""), "/+")
    # a root that is a file or a glob of files still leaves the file's own name
    start = F.least(F.lit(len(parts)), F.size(names) - 1)
    return F.array_join(F.slice(names, start + 1, F.size(names)), "/")


def read_text_folder(spark: SparkSession, path: str, line_sep: str | None = None) -> DataFrame:
    """Reads every file under ``path`` (globs, subfolders, .gz and .bz2 included) as lines.

    Returns ``path, chunk, offset, line, read_at`` in the shape of the
    ``text_lines`` table: ``chunk`` is the byte offset of the input split and
    ``offset`` a position that increases with the line's place in its split.
    The id is projected straight on the scan, before any shuffle, and is only
    ever compared within one ``(path, chunk)``. Files below ``path`` in folders
    whose names start with '_' or '.' are left out, as are such files; the
    names of ``path`` itself and of folders above it do not matter. Line ends are LF, CR LF or a lone CR,
    or ``line_sep`` alone if given; a leading
    UTF-8 byte-order mark is dropped by the reader.
    """
    raw = spark.read.option("recursiveFileLookup", "true").text(path, lineSep=line_sep)
    file = decode_file_uri(F.col("_metadata.file_path"))
    return raw.where(~is_hidden(below_root(file, absolute_path(spark, path)))).select(
        file.alias("path"),
        F.col("_metadata.file_block_start").alias("chunk"),
        F.monotonically_increasing_id().alias("offset"),
        F.col("value").alias("line"),
        F.col("_metadata.file_modification_time").alias("read_at"),
    )

"""Rendering of postings and index rows as the text the index files hold.

Formats, with no spaces and no escaping of file names:

- an entry:        ``(file,n,n,...)``
- a postings line: ``word:file<TAB>n,n,...``
- an index line:   ``word<TAB>(file,n,...),(file,n,...)``
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def render_lines(lines: Column) -> Column:
    """An array of line numbers as decimal text joined by ','."""
    return F.array_join(lines.cast("array<string>"), ",")


def render_entry(file: Column, lines_text: Column) -> Column:
    """``(file,lines)`` where ``lines_text`` is already rendered."""
    return F.concat(F.lit("("), file, F.lit(","), lines_text, F.lit(")"))


def postings_line(word: Column, file: Column, lines_text: Column) -> Column:
    """``word:file<TAB>lines``: one line of the postings hand-off format."""
    return F.concat(word, F.lit(":"), file, F.lit("\t"), lines_text)


def index_line(word: Column, entries: Column) -> Column:
    """``word<TAB>entries``: one line of the final index."""
    return F.concat(word, F.lit("\t"), entries)


def join_sorted_entries(pairs: Column) -> Column:
    """Joins an array of ``struct(key..., entry)`` by ',' after sorting it by its fields.

    ``sort_array`` on structs orders by the fields left to right with binary
    string comparison, i.e. by the UTF-8 bytes of the file name first.
    """
    return F.array_join(F.transform(F.sort_array(pairs), lambda p: p["entry"]), ",")

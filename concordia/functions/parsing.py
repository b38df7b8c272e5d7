"""Parsing of the text formats the index writes: postings lines and chunk counts.

A postings value ``word:file<TAB>n,n,...`` is well formed when it has a ':'
before its last tab, a non-empty word before the first ':', a non-empty file
between that ':' and the last tab, and after the last tab only decimal
integers from 1 to 9223372036854775807 without leading zeros, separated by
single commas, with nothing else (no spaces, CR or trailing comma).

Values are cut by the positions of the first ':' and the last tab, and the
list is searched once for anything that may not stand in it, so a list of any
length parses in linear time without a backtracking regular expression. Only
lists with a very long number are checked item by item.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LONG_MAX_TEXT = "9223372036854775807"
# What no list of positive decimal integers without leading zeros holds: another
# character, or an item that is empty or starts with 0. \z, not $, so that a
# trailing CR does not pass.
NO_LIST_PATTERN = r"[^0-9,]|(?:^|,)(?:[0,]|\z)"
LONG_ITEM_PATTERN = r"[0-9]{19}"
CHUNK_PATTERN = r"^-?[0-9]+\z"
COUNT_PATTERN = r"^[0-9]+\z"


def _fits_in_long(item: Column) -> Column:
    """Whether a decimal integer without leading zeros is at most the largest long."""
    n = F.length(item)
    return (n < 19) | ((n == 19) & (item <= F.lit(LONG_MAX_TEXT)))


def _last_position(value: Column, char: str) -> Column:
    """1-based position of the last ``char`` in ``value``; 0 when absent."""
    from_end = F.instr(F.reverse(value), char)
    return F.when(from_end > 0, F.length(value) - from_end + 1).otherwise(F.lit(0))


def postings_value_parts(value: Column) -> dict[str, Column]:
    """Columns ``word``, ``file``, ``lines_text``, ``lines`` and ``well_formed`` of a value."""
    colon = F.instr(value, ":")
    tab = _last_position(value, "\t")
    word = value.substr(F.lit(1), colon - 1)
    file = value.substr(colon + 1, tab - colon - 1)
    lines_text = value.substr(tab + 1, F.length(value) - tab)
    items = F.split(lines_text, ",")
    shape = (colon > 1) & (tab > colon + 1)
    fits = ~lines_text.rlike(LONG_ITEM_PATTERN) | F.forall(items, _fits_in_long)
    well_formed = F.coalesce(shape & ~lines_text.rlike(NO_LIST_PATTERN) & fits, F.lit(False))
    lines = F.when(well_formed, items.try_cast("array<bigint>"))
    return {
        "word": word,
        "file": file,
        "lines_text": lines_text,
        "lines": lines,
        "well_formed": well_formed,
    }


def chunk_count_parts(value: Column) -> dict[str, Column]:
    """Columns ``path``, ``chunk``, ``n_lines`` of a saved ``path,chunk<TAB>n_lines`` line.

    The path may itself hold commas: the chunk is the text between the last
    ',' before the last tab and that tab.
    """
    tab = _last_position(value, "\t")
    head = value.substr(F.lit(1), tab - 1)
    comma = _last_position(head, ",")
    chunk_text = head.substr(comma + 1, F.length(head) - comma)
    count_text = value.substr(tab + 1, F.length(value) - tab)
    return {
        "path": head.substr(F.lit(1), comma - 1),
        "chunk": chunk_text.try_cast("bigint"),
        "n_lines": count_text.try_cast("bigint"),
        "well_formed": F.coalesce(
            (comma > 0) & chunk_text.rlike(CHUNK_PATTERN) & count_text.rlike(COUNT_PATTERN),
            F.lit(False),
        ),
    }

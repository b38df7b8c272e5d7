"""Text rules of the index: delimiters, line ends, file labels and hidden paths.

All rules are Java regular expressions evaluated by Spark's built-in string
functions, so they run inside whole-stage code generation with no Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 33 token delimiters: tab, space and every ASCII punctuation mark except
# '@', i.e. ! " # $ % & ' ( ) * + , - . / : ; < = > ? [ \ ] ^ _ ` { | } ~
DELIMITER_CLASS = r"[\t\x20-\x2F\x3A-\x3F\x5B-\x60\x7B-\x7E]"
TOKEN_SPLIT_PATTERN = DELIMITER_CLASS + "+"

# Line terminators of the text reader: CR LF together, a lone CR, a lone LF.
LINE_END_PATTERN = r"\r\n|\r|\n"
FINAL_LINE_END_PATTERN = r"(?:\r\n|\r|\n)\z"

BYTE_ORDER_MARK = "\ufeff"

# A path is hidden when its base name or any folder name starts with '_' or '.'.
HIDDEN_PATH_PATTERN = r"(^|/)[_.]"


def base_name(path: Column) -> Column:
    """The text after the last '/' of a path: the label the index gives a file."""
    return F.substring_index(path, "/", -1)


def is_hidden(path: Column) -> Column:
    """True for paths whose base name or any folder name starts with '_' or '.'.

    ``path`` is a path of a corpus. Folders above the place where a corpus is
    stored are no part of it, so cut them off first.
    """
    return path.rlike(HIDDEN_PATH_PATTERN)


def split_tokens(text: Column) -> Column:
    """Array of the pieces of ``text`` between delimiter runs (may hold empty strings)."""
    return F.split(text, TOKEN_SPLIT_PATTERN)


def contains_delimiter(text: Column) -> Column:
    """True when ``text`` holds at least one delimiter character."""
    return text.rlike(DELIMITER_CLASS)


def strip_leading_bom(text: Column) -> Column:
    """Removes one U+FEFF at the very start of ``text``."""
    return F.when(text.startswith(BYTE_ORDER_MARK), text.substr(F.lit(2), F.length(text))).otherwise(
        text
    )

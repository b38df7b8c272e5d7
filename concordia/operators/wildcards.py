"""Words that fit patterns with ``*``, found through an index of character n-grams.

A word is framed by two marks that no word holds, so that a pattern's beginning and end
are n-grams like any other. Every word that fits a pattern holds all n-grams of
its fixed pieces. Candidates come from the pattern's rarest n-gram alone, by an
equality join, and are then checked in full. A pattern's longest pieces give
3-grams; only patterns of shorter pieces fall back on 2-grams or single characters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LONGEST_GRAM = 3
#: Delimiters, so no indexed word can hold them.
START, END = "[", "]"


def _grams(text: Column, size: int) -> Column:
    count = F.length(text) - (size - 1)
    starts = F.when(count >= 1, F.sequence(F.lit(1), count)).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: F.substring(text, i, F.lit(size)))


def word_grams(word: Column) -> Column:
    """All n-grams of a framed word up to LONGEST_GRAM characters, and the empty one that ``*`` needs."""
    framed = F.concat(F.lit(START), word, F.lit(END))
    return F.array_distinct(F.concat(F.array(F.lit("")), *(_grams(framed, n) for n in range(1, LONGEST_GRAM + 1))))


def pattern_grams(pattern: Column) -> Column:
    """The longest n-grams that the pattern's fixed pieces have; the empty one if it has no pieces."""
    pieces = F.split(F.concat(F.lit(START), pattern, F.lit(END)), r"\*")
    found = F.array(F.lit(""))
    for size in range(1, LONGEST_GRAM + 1):
        longer = F.flatten(F.transform(pieces, lambda p: _grams(p, size)))
        # a frame alone is in every word
        longer = F.filter(longer, lambda g: ~g.isin(START, END))
        found = F.when(F.size(longer) > 0, longer).otherwise(found)
    return F.array_distinct(found)


def fits(word: Column, pattern: Column) -> Column:
    """Whether ``pattern`` fits the whole word; each piece is looked for once, from left to right."""
    pieces = F.split(pattern, r"\*")
    first, last = F.get(pieces, F.lit(0)), F.element_at(pieces, -1)
    middle = F.slice(pieces, F.lit(2), F.greatest(F.size(pieces) - 2, F.lit(0)))

    def after(at: Column, piece: Column) -> Column:
        found = F.call_function("locate", piece, word, at)
        return F.when((piece == "") | (at == 0), at).when(found == 0, F.lit(0)).otherwise(found + F.length(piece))

    end = F.aggregate(middle, F.length(first) + 1, after)
    framed = word.startswith(first) & word.endswith(last)
    return F.when(F.size(pieces) == 1, word == pattern).otherwise(
        framed & (end > 0) & (end + F.length(last) <= F.length(word) + 1)
    )


def match_wildcards(patterns: DataFrame, words: DataFrame) -> DataFrame:
    """``pattern, word, n`` for every distinct pattern and every word of ``word, n`` that it fits.

    ``*`` stands for any characters or none, wherever and however often it
    occurs; all others stand for themselves. Null patterns fit nothing.
    """
    index = words.select("word", "n", F.explode(word_grams(F.col("word"))).alias("gram"))
    reach = index.groupBy("gram").agg(F.count(F.lit(1)).alias("_words"))
    wanted = (
        patterns.where(F.col("pattern").isNotNull())
        .select("pattern")
        .distinct()
        .select("pattern", F.explode(pattern_grams(F.col("pattern"))).alias("gram"))
        .join(reach, "gram", "left")
    )
    # an n-gram that no word holds comes first, and then finds nothing
    rarest = wanted.groupBy("pattern").agg(
        F.min_by("gram", F.struct(F.coalesce("_words", F.lit(0)), "gram")).alias("gram")
    )
    return rarest.join(index, "gram").where(fits(F.col("word"), F.col("pattern"))).select("pattern", "word", "n")

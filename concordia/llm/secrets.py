"""Finding and masking credentials in text, with SQL functions only.

Three kinds are recognised by their form: values assigned to a telling name,
cloud access keys and long hexadecimal strings. What has no known form is found
by how random it looks: a window slides over every long string, and its Shannon entropy is kept up to date from the counts of the characters that
enter and leave. A string is a secret if any window reaches the limit of
the string's character class, unless the allow-list knows its form. Letters of
one case alone are taken for words, whose entropy is as high.

Positions are in code points, ends exclusive. A null text counts as empty and
has no spans. Rows are neither added nor dropped.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from concordia.sources.tables import read_table

#: Kind, pattern, the group whose length decides, and the least length.
#: Spans that start together are listed in this order.
FORMS = (
    (
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    # a run of hexadecimal digits is matched whole, so its least length can stand in the pattern
    ("hex", r"[0-9a-f]{24,}", 0, 24),
)
WINDOW = 20
CANDIDATE = rf"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{{{WINDOW},}}"
#: Bits per character from which a window looks random, for each class of strings; the
#: first class that fits counts. 99 % of random windows over the class's characters reach
#: it: 16 for hexadecimal digits, 32 for one case with digits, 52 letters, and 64 for all.
CLASS_BITS = (
    (r"^[0-9a-fA-F]+$", 2.88),
    (r"^([0-9a-z+/_=-]+|[0-9A-Z+/_=-]+)$", 3.34),
    (r"^[A-Za-z+/_=-]+$", 3.58),
)
MIXED_BITS = 3.64
#: A word, words joined by capitals, or a number; words of three letters can end in a short number.
WORD = r"(?:(?:[A-Za-z]?[a-z]++(?:[A-Z][a-z]++)*+|[A-Z]++)(?:(?<=[A-Za-z]{3})[0-9]{1,4})?|[0-9]++)"
#: Harmless parts of a string, which say nothing about the rest of it: dates with or without
#: a time, and the words that mark examples.
ALLOWED_PARTS = (
    r"(?<![A-Za-z0-9])[0-9]{4}-[0-9]{2}-[0-9]{2}(?:[T_-][0-9]{2}-?[0-9]{2}(?:-?[0-9]{2})?Z?)?(?![A-Za-z0-9])"
    r"|(?i:example|sample|dummy|changeme|placeholder)"
)
#: Forms of strings that are harmless as a whole: UUIDs, plain numbers, and words joined with numbers.
ALLOWED = (
    r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",
    r"^[0-9+/_=-]+$",
    rf"^[+/_=-]*+(?:{WORD}(?:[+/_=-]++|$))*+$",
)
MASK = "[SECRET]"


def match_spans(text: Column, kind: str, rank: int, pattern: str, group: int, least: int) -> Column:
    """Spans of a pattern's leftmost matches whose ``group`` has ``least`` characters or more.

    The text between matches and the matches themselves add up to the positions.
    """
    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    parts = F.arrays_zip(
        F.split(text, pattern, -1).alias("gap"), hits.alias("hit"), values.alias("value")
    )
    none = F.array().cast("array<struct<start:int,rank:int,kind:string,end:int>>")

    def place(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["hit"]), F.lit(0))
        span = F.struct(
            start.alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), end.alias("end")
        )
        counts = F.length(part["value"]) >= least
        spans = F.when(counts, F.concat(state["spans"], F.array(span))).otherwise(state["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    start = F.struct(F.lit(0).alias("at"), none.alias("spans"))
    placed = F.aggregate(parts, start, place, lambda state: state["spans"])
    return F.when(text.rlike(pattern), placed).otherwise(none)


def peak_entropy(value: Column) -> Column:
    """The highest Shannon entropy, in bits, of any WINDOW characters in a row of a string.

    With ``n`` of each character in a window of ``w``, the entropy is
    ``log2(w) - sum(n * log2(n)) / w``. Only the terms of the character that
    enters and of the one that leaves change from one window to the next.
    """
    terms = F.array(*(F.lit(n * math.log2(n) if n else 0.0) for n in range(WINDOW + 2)))
    letters = F.split(value, "")
    empty = F.struct(
        F.create_map().cast("map<string,int>").alias("counts"),
        F.lit(0.0).alias("sum"),
        F.lit(float(WINDOW * WINDOW)).alias("least"),
    )

    def change(state: Column, letter: Column, by: int) -> tuple[Column, Column]:
        count = F.coalesce(state["counts"][letter], F.lit(0))
        others = F.map_filter(state["counts"], lambda k, _: k != letter)
        counts = F.map_concat(others, F.create_map(letter, count + by))
        return counts, state["sum"] + F.get(terms, count + by) - F.get(terms, count)

    def slide(state: Column, at: Column) -> Column:
        counts, total = change(state, F.get(letters, at), 1)
        entered = F.struct(counts.alias("counts"), total.alias("sum"))
        # passes the state through a one-element array, so that it is worked out once
        return F.get(
            F.transform(F.array(entered), lambda now: leave(now, state["least"], at)), F.lit(0)
        )

    def leave(now: Column, least: Column, at: Column) -> Column:
        counts, total = change(now, F.get(letters, at - WINDOW), -1)
        counts = F.when(at >= WINDOW, counts).otherwise(now["counts"])
        total = F.when(at >= WINDOW, total).otherwise(now["sum"])
        full = F.when(at >= WINDOW - 1, F.least(least, total)).otherwise(least)
        return F.struct(counts.alias("counts"), total.alias("sum"), full.alias("least"))

    return F.aggregate(
        F.sequence(F.lit(0), F.length(value) - 1),
        empty,
        slide,
        lambda state: F.lit(math.log2(WINDOW)) - state["least"] / WINDOW,
    )


def looks_random(value: Column) -> Column:
    """Whether a string's entropy reaches the limit of its class and no allowed form fits it.

    Allowed parts are cut out first, so that they never excuse a secret joined to them.
    """

    def judge(rest: Column) -> Column:
        limit = F.coalesce(*(F.when(rest.rlike(form), bits) for form, bits in CLASS_BITS), F.lit(MIXED_BITS))
        allowed = F.lit(False)
        for form in ALLOWED:
            allowed = allowed | rest.rlike(form)
        return ~allowed & (peak_entropy(rest) >= limit)

    # passes through a one-element array, so that it is worked out once
    rest = F.regexp_replace(value, ALLOWED_PARTS, "-")
    return F.get(F.transform(F.array(rest), judge), F.lit(0))


def blanked(text: Column, spans: str) -> Column:
    """The text with spaces in place of its spans, which are in order of start."""

    def blank(state: Column, span: Column) -> Column:
        gap = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        width = span["end"] - F.greatest(state["at"], span["start"])
        return F.struct(
            F.concat(state["text"], gap, F.repeat(F.lit(" "), width)).alias("text"),
            F.greatest(state["at"], span["end"]).alias("at"),
        )

    start = F.struct(F.lit("").alias("text"), F.lit(0).alias("at"))
    rest = F.aggregate(
        spans,
        start,
        blank,
        lambda state: F.concat(state["text"], F.substring(text, state["at"] + 1, F.length(text))),
    )
    return F.when(F.size(spans) > 0, rest).otherwise(text)


def with_secrets(docs: DataFrame) -> DataFrame:
    """Adds ``base_spans``, found by form, and ``secret_spans``, which has the random strings too.

    Both are in order of start and rank. Random strings are looked for in what the
    spans found by form leave, so a secret that is joined to one is found as well.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    formed = F.array_sort(
        F.concat(*(match_spans(text, k, i, p, g, n) for i, (k, p, g, n) in enumerate(FORMS)))
    )
    left = F.col("_left")
    candidates = match_spans(left, "random", len(FORMS), CANDIDATE, 0, WINDOW)

    def is_random(span: Column) -> Column:
        return looks_random(F.substring(left, span["start"] + 1, span["end"] - span["start"]))

    return (
        docs.withColumn("base_spans", formed)
        .withColumn("_left", blanked(text, "base_spans"))
        .withColumn("secret_spans", F.array_sort(F.concat("base_spans", F.filter(candidates, is_random))))
        .drop("_left")
    )


def mask_secrets(docs: DataFrame) -> DataFrame:
    """Replaces every secret in ``text`` by MASK and updates ``n_chars`` where there is one.

    Overlapping spans become one mask. Texts without secrets stay as they are.
    """

    def cut(state: Column, span: Column) -> Column:
        gap = F.substring("text", state["at"] + 1, span["start"] - state["at"])
        masked = F.concat(state["text"], gap, F.lit(MASK))
        return F.struct(
            F.when(span["start"] >= state["at"], masked).otherwise(state["text"]).alias("text"),
            F.greatest(state["at"], span["end"]).alias("at"),
        )

    start = F.struct(F.lit("").alias("text"), F.lit(0).alias("at"))
    masked = F.aggregate(
        "secret_spans",
        start,
        cut,
        lambda state: F.concat(state["text"], F.substring("text", state["at"] + 1, F.length("text"))),
    )
    # the document travels in one column, so that names of its own columns cannot clash
    found = with_secrets(docs.select("text", F.struct(*(docs[c] for c in docs.columns)).alias("_doc")))
    hit = F.size("secret_spans") > 0
    found = found.withColumn("text", F.when(hit, masked).otherwise(F.col("text")))
    changed = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        changed["n_chars"] = F.when(hit, length).otherwise(F.col("_doc.n_chars"))
    return found.select(*(changed.get(c, F.col(f"_doc.`{c}`")).alias(c) for c in docs.columns))


def _joined(spans: str) -> Column:
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ","
    )


def scan_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's secrets: counts by form, all spans, and a digest of those found by form."""
    found = with_secrets(read_table(spark, tables_dir, "documents").select("doc_id", "text"))

    def count(kind: str) -> Column:
        of_kind = F.size(F.filter("base_spans", lambda s: s["kind"] == kind))
        return of_kind.cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *(count(kind) for kind, *_ in FORMS),
        F.sha2(_joined("base_spans"), 256).alias("base_sha256"),
        _joined("secret_spans").alias("spans"),
    )

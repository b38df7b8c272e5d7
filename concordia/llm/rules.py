"""Quality rules on words, lines and distributions, with SQL functions only.

Base rules reject texts that have hardly any words or mostly repeat themselves.
The others compare how a text's characters divide into classes, and how often it
uses its language's commonest words, with the same figures over the whole
corpus. The measure is the Jensen-Shannon distance, 0 for equal distributions
and 1 for disjoint ones. Every language with enough different texts has such
figures, and a text passes if it is close to any one of them.

A language with fewer texts has none, as they would only be compared with
themselves. Its texts pass if letters, digits and other characters are mixed as in
ordinary prose of any script. That rejects symbols, numbers and code, but random
words of ordinary letters can't be told from an unknown language and are kept.

How far a text can be from the common words depends on their share of the language,
so that limit is set by the distance of a text that has none of them. Short texts
stray by chance, so a least length guards the comparison.

Words are runs of characters other than ASCII white space. Null and empty texts
have none and fail. A text without a language is compared with all that have figures,
or with ordinary prose if none has. Repeated rows are judged alike; an empty table
gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from concordia.llm.components import saved
from concordia.sources.tables import read_table

SPACES = r"[\x20\x09-\x0D]+"
WINDOW_WORDS = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20

#: Classes in the order in which they are taken out of a text; what is left is the last class.
CLASSES = {
    "lower": r"\p{Ll}+",
    "upper": r"\p{Lu}+",
    "space": SPACES,
    "digit": r"\p{Nd}+",
    "symbol": r"[#*$%&|<>]+",
    "mark": r"[.,;:!?'\"()\[\]/_-]+",
    "letter": r"[\p{L}\p{M}]+",
}
#: Characters of ordinary prose other than spaces: letters, digits, symbols, marks, and all others.
PROSE_SHARES = (0.95, 0.01, 0.0, 0.04, 0.0)
#: Different texts from which a language's own figures are learned, at least.
MIN_REFERENCE_TEXTS = 5
COMMON_WORDS = 12
MIN_COMPARED_WORDS = 50
MAX_CLASS_DISTANCE = 0.3
#: As a share of the distance that a text without any of the common words has.
MAX_WORD_DISTANCE = 0.85
#: Where a text would have fewer common words than this, all may be missing by chance.
MIN_EXPECTED_WORDS = 5


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(text, SPACES), "")


def with_class_counts(docs: DataFrame) -> DataFrame:
    """Adds ``classes``: how many characters of ``text`` are in each of CLASSES, and in none.

    Each class is taken out of what the earlier ones left, so most characters are read once.
    """
    left = docs.withColumn("_left0", F.coalesce("text", F.lit("")))
    for i, pattern in enumerate(CLASSES.values()):
        left = left.withColumn(f"_left{i + 1}", F.regexp_replace(f"_left{i}", pattern, ""))
    sizes = [F.length(f"_left{i}") for i in range(len(CLASSES) + 1)]
    counts = [a - b for a, b in zip(sizes, sizes[1:])] + sizes[-1:]
    return left.withColumn("classes", F.array(*counts)).drop(
        *(f"_left{i}" for i in range(len(CLASSES) + 1))
    )


def repeated_words(words: Column) -> Column:
    """How many words lie in a window of WINDOW_WORDS words that occurs more than once."""
    last = F.size(words) - WINDOW_WORDS

    def windows_of(hashes: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(0), last),
            lambda i: F.xxhash64(*(F.get(hashes, i + k) for k in range(WINDOW_WORDS))),
        )

    def covered(windows: Column) -> Column:
        ordered = F.array_sort(
            F.transform(windows, lambda h, i: F.struct(h.alias("hash"), i.alias("at")))
        )
        return F.get(F.transform(F.array(ordered), places), F.lit(0))

    def places(ordered: Column) -> Column:
        def recurs(window: Column, i: Column) -> Column:
            near = [F.get(ordered, i - 1)["hash"], F.get(ordered, i + 1)["hash"]]
            return F.coalesce(near[0] == window["hash"], F.lit(False)) | F.coalesce(
                near[1] == window["hash"], F.lit(False)
            )

        found = F.array_sort(F.transform(F.filter(ordered, recurs), lambda w: w["at"]))
        start = F.struct(F.lit(0).alias("words"), F.lit(0).alias("end"))
        return F.aggregate(
            found,
            start,
            lambda s, at: F.struct(
                (s["words"] + at + WINDOW_WORDS - F.greatest(at, s["end"])).alias("words"),
                (at + WINDOW_WORDS).alias("end"),
            ),
            lambda s: s["words"],
        )

    def count(windows: Column) -> Column:
        recur = F.size(F.array_distinct(windows)) < F.size(windows)
        return F.when(recur, covered(windows)).otherwise(0)

    # values pass through one-element arrays, so that each is worked out once
    hashes = F.transform(F.array(F.transform(words, lambda w: F.xxhash64(w))), windows_of)
    return F.when(last > 0, F.get(F.transform(hashes, count), F.lit(0))).otherwise(0)


def with_measures(docs: DataFrame) -> DataFrame:
    """Adds the word array, the class counts and the measures that the base rules use."""
    lines = F.filter(F.split(F.coalesce("text", F.lit("")), "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    names = list(CLASSES)
    measured = with_class_counts(docs).withColumns(
        {"words": words_of(F.coalesce("text", F.lit(""))), "_lines": lines}
    )
    total = F.aggregate("classes", F.lit(0), lambda a, b: a + b)
    return measured.withColumns(
        {
            "n_words": F.size("words").cast("long"),
            "word_chars": (total - F.get("classes", F.lit(names.index("space")))).cast("long"),
            "n_symbols": F.get("classes", F.lit(names.index("symbol"))).cast("long"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
            "n_repeat_words": repeated_words(F.col("words")).cast("long"),
        }
    ).drop("_lines")


def common_words(docs: DataFrame) -> DataFrame:
    """``lang, words, word_shares``: each language's most frequent words, COMMON_WORDS at most.

    ``word_shares`` has their shares of all the language's words, and last that of
    the rest. Counted over all of ``docs`` by a frequent-items sketch per language,
    which has a fixed size and merges before the shuffle.
    """
    letters = F.filter("top", lambda t: t["item"].rlike(r"^[\p{L}\p{M}]+$"))
    shares = F.transform("common", lambda t: t["count"] / F.col("n"))
    return (
        docs.where(F.col("lang").isNotNull())
        .select("lang", F.explode(words_of(F.col("text"))).alias("word"))
        .groupBy("lang")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.expr(f"approx_top_k(word, {4 * COMMON_WORDS}, 2048)").alias("top"),
        )
        .withColumn("common", F.slice(letters, 1, COMMON_WORDS))
        .select(
            "lang",
            F.transform("common", lambda t: t["item"]).alias("words"),
            F.concat(shares, F.array(F.greatest(F.lit(0.0), 1 - total(shares)))).alias("word_shares"),
        )
    )


def learn_references(measured: DataFrame, common: DataFrame) -> DataFrame:
    """One row with ``references``, an array of every language's figures.

    Beside those of ``common`` they are the shares of the character classes, summed
    over all the language's documents, and the limit for the distance of words.
    Languages with fewer than MIN_REFERENCE_TEXTS different texts are left out.
    """
    sums = [F.sum(F.get("classes", F.lit(i))) for i in range(len(CLASSES) + 1)]
    classes = (
        measured.where(F.col("lang").isNotNull())
        .groupBy("lang")
        .agg(F.array(*sums).alias("sums"), F.approx_count_distinct(F.xxhash64("n_words", "classes")).alias("texts"))
        .where(F.col("texts") >= MIN_REFERENCE_TEXTS)
        .select("lang", shares_of(F.col("sums")).alias("class_shares"))
    )
    none = F.concat(F.transform("words", lambda _: F.lit(0.0)), F.array(F.lit(1.0)))
    limit = MAX_WORD_DISTANCE * js_distance(none, F.col("word_shares"))
    figures = F.struct(*common.columns, "class_shares", "word_limit")
    return (
        common.join(classes, "lang")
        .withColumn("word_limit", limit)
        .agg(F.array_sort(F.collect_list(figures)).alias("references"))
    )


def total(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0.0), lambda a, b: a + b)


def shares_of(counts: Column) -> Column:
    """Counts as shares of their sum; all 0 if there is nothing."""
    return F.transform(counts, lambda n: n / F.greatest(total(counts), F.lit(1.0)))


def js_distance(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance between two arrays of shares."""

    def spread(x: Column) -> Column:
        return F.when(x > 0, x * F.log2(x)).otherwise(0.0)

    gaps = F.zip_with(p, q, lambda a, b: (spread(a) + spread(b)) / 2 - spread((a + b) / 2))
    return F.sqrt(F.greatest(F.lit(0.0), total(gaps)))


def like_prose(classes: Column) -> Column:
    """Whether a text's letters, digits and other characters are mixed as in ordinary prose."""
    of = {name: F.get(classes, F.lit(i)) for i, name in enumerate([*CLASSES, "other"])}
    letters = of["lower"] + of["upper"] + of["letter"]
    mixed = F.array(letters, of["digit"], of["symbol"], of["mark"], of["other"])
    return js_distance(shares_of(mixed), F.array(*map(F.lit, PROSE_SHARES))) <= MAX_CLASS_DISTANCE


def is_near(reference: Column) -> Column:
    """Whether a measured text's classes and common words are close to a reference.

    Where a text is too short for a language's common words to be expected in it, they
    cannot tell it from others, so only texts that may be in that language pass without.
    """
    n_words = F.col("n_words")
    found = F.transform(
        reference["words"], lambda w: F.coalesce(F.col("common_counts")[w], F.lit(0)) / n_words
    )
    words = F.concat(found, F.array(1 - total(found)))
    expected = n_words * (1 - F.element_at(reference["word_shares"], -1))
    own = F.coalesce(reference["lang"] == F.col("lang"), F.lit(True))
    return (js_distance(F.col("class_shares"), reference["class_shares"]) <= MAX_CLASS_DISTANCE) & F.when(
        expected < MIN_EXPECTED_WORDS, own
    ).otherwise(js_distance(words, reference["word_shares"]) <= reference["word_limit"])


def judge(docs: DataFrame) -> DataFrame:
    """The measures of ``doc_id, text, lang`` rows, ``base_failed`` and ``kept``.

    Texts are read twice: once for the common words, once for all measures,
    which are written so that the references and verdicts need no text.
    """
    common = saved(common_words(docs), "common_words")
    listed = [r.word for r in common.select(F.explode("words").alias("word")).distinct().collect()]
    found = F.array_distinct("_common")
    counts = F.transform(found, lambda w: F.size("_common") - F.size(F.array_remove("_common", w)))
    measured = saved(
        with_measures(docs.select("doc_id", "text", "lang"))
        .withColumn("_common", F.filter("words", lambda w: w.isin(listed)))
        .withColumn("common_counts", F.map_from_arrays(found, counts))
        .drop("text", "words", "_common"),
        "measures",
    )
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    )
    # a text's own language comes first, as the search ends at the first that is near
    near = F.exists("references", lambda r: (r["lang"] == F.col("lang")) & is_near(r)) | F.exists(
        "references", is_near
    )
    unknown = F.when(F.col("lang").isNull(), F.size("references") == 0).otherwise(
        ~F.exists("references", lambda r: r["lang"] == F.col("lang"))
    )
    passed = (F.col("n_words") < MIN_COMPARED_WORDS) | F.when(unknown, like_prose(F.col("classes"))).otherwise(near)
    return (
        measured.crossJoin(F.broadcast(learn_references(measured, common)))
        .withColumn("class_shares", shares_of(F.col("classes")))
        .withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & F.coalesce(passed, F.lit(False)))
        .drop("references", "class_shares")
    )


def judge_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's measures and verdict."""
    return judge(read_table(spark, tables_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    )

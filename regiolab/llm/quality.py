"""Quality rules from repeated words and from how far a text's histograms are from its language's.

Two histograms describe a document: its characters by class, and how often it
uses the most common words of its language.  Each is compared with the mean
histogram of all documents of that language by Jensen-Shannon distance (0 for
equal ones, 1 for disjoint ones).  Tables of symbols, lists without any
function words and texts in another language lie far from it.  Languages that
share common words, such as French and Spanish, are not always told apart.  Short
texts are not judged by histogram, because a few words say little about a distribution.

Everything is an expression over DataFrame columns.  The references are one row
per language.

Null and empty texts have no words and are rejected.  Documents of null
language are compared with each other by character class only.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regiolab.config import cut_lineage, read_input
from regiolab.llm.rows import if_small

WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
SPACES = r"[\x20\x09-\x0D]"
#: Character classes of the histogram; what matches none of these is a letter without capitals.
CLASSES = {"spaces": SPACES, "symbols": SYMBOLS, "digits": r"[0-9]", "marks": r"[.,;:!?'\"()/_=+@{}\[\]\\^~`-]", "capitals": r"\p{Lu}"}
#: Very common words by language.
COMMON_WORDS = {
    "en": ["the", "of", "and", "to", "a", "in", "is", "that", "for", "on", "are", "with"],
    "de": ["der", "die", "und", "in", "den", "von", "zu", "das", "mit", "ist", "des", "auf"],
    "fr": ["de", "la", "le", "et", "les", "des", "en", "un", "une", "est", "que", "pour"],
    "es": ["de", "la", "que", "el", "en", "y", "a", "los", "del", "las", "un", "por"],
}
WHITE_SPACE = "\t\n\x0b\f\r"
#: Repetition: words per window (a power of two), and the percentage of words in repeated windows that fails a text.
WINDOW = 8
MOST_REPEATED_PERCENT = 30
FEWEST_WORDS = 20
#: Texts of fewer words are not judged by histogram.
FEWEST_WORDS_FOR_CLASSES = 50
FEWEST_WORDS_FOR_COMMON = 100
#: Nor by common words where its language would lead one to expect fewer of them than this.
FEWEST_COMMON_EXPECTED = 10
#: Largest Jensen-Shannon distance of character classes that passes.
FARTHEST_CLASSES = 0.3
#: The same for common words, as a share of the distance of a text without any.
FARTHEST_COMMON = 0.8


def words_of(text: Column) -> Column:
    """The runs of anything but white space; plain replacements and a one-letter split keep this cheap."""
    return F.array_remove(F.split(spaced(text), " "), "")


def spaced(text: Column) -> Column:
    """``text`` with every white-space character as a space."""
    for character in WHITE_SPACE:
        text = F.replace(text, F.lit(character), F.lit(" "))
    return text


def paired(hashes: str, step: int) -> Column:
    """Hashes of runs twice as long: each run of ``step`` words joined with the one right after it."""
    count = F.size(hashes) - step
    return F.when(
        count > 0, F.zip_with(F.slice(hashes, 1, count), F.slice(hashes, step + 1, count), lambda a, b: F.xxhash64(a, b))
    )


def with_repeated_places(rows: DataFrame) -> DataFrame:
    """``rows`` (with __words) with __places, where their eight-word windows stand that occur twice or more.

    Window hashes come from hashes of one, two and four words.  Only texts with
    a repeated window are sorted.
    """
    rows = rows.withColumn("__windows", F.transform("__words", lambda w: F.xxhash64(w)))
    for step in (1, 2, 4):
        rows = rows.withColumn("__windows", paired("__windows", step))
    repeats = F.size(F.array_distinct("__windows")) < F.size("__windows")
    ordered = F.when(repeats, F.array_sort(F.transform("__windows", lambda h, i: F.struct(h.alias("hash"), i.alias("at")))))

    def twin(e: Column, step: Column) -> Column:
        return F.coalesce(F.get("__ordered", step)["hash"] == e["hash"], F.lit(False))

    places = F.transform(F.filter("__ordered", lambda e, i: twin(e, i - 1) | twin(e, i + 1)), lambda e: e["at"])
    return rows.withColumn("__ordered", ordered).withColumn("__places", F.array_sort(places)).drop("__windows", "__ordered")


def covered_words(places: str) -> Column:
    """Words inside the windows that begin at ``places``, an ascending array, each counted once."""
    new = F.transform(places, lambda at, i: F.least(F.lit(WINDOW), F.coalesce(F.get(places, i + 1) - at, F.lit(WINDOW))))
    return F.coalesce(F.aggregate(new, F.lit(0), lambda total, n: total + n), F.lit(0))


def with_histograms(docs: DataFrame) -> DataFrame:
    """``docs`` with __words, __classes (characters per class) and __common (uses of common words)."""
    text = F.coalesce("text", F.lit(""))
    lists = F.create_map(*[x for k, v in COMMON_WORDS.items() for x in (F.lit(k), F.array(*map(F.lit, v)))])
    everywhere = sorted({word for words in COMMON_WORDS.values() for word in words})
    counts = [F.regexp_count(text, F.lit(pattern)) for pattern in CLASSES.values()]
    return (
        docs.withColumn("__words", words_of(text))
        .withColumn("__counts", F.array(*counts))
        .withColumn("__word_chars", F.length(text) - F.get("__counts", F.lit(0)))
        .withColumn("__symbols", F.get("__counts", F.lit(1)))
        .withColumn(
            "__classes",
            F.concat(F.array(F.length(text) - F.aggregate("__counts", F.lit(0), lambda a, b: a + b)), "__counts"),
        )
        .withColumn("__list", F.when(F.col("lang").isNotNull(), lists[F.col("lang")]))
        .withColumn("__hits", F.filter("__words", lambda w: w.isin(everywhere)))
        .withColumn(
            "__common",
            F.transform("__list", lambda c: F.when(F.size("__hits") > 0, F.size(F.filter("__hits", lambda w: w == c))).otherwise(0)),
        )
        .withColumn(
            "__common",
            F.concat(F.array(F.size("__words") - F.aggregate("__common", F.lit(0), lambda a, b: a + b)), "__common"),
        )
        .drop("__counts", "__hits", "__list")
    )


def shares(counts: str) -> Column:
    """An array of counts as shares of their sum; null where the sum is 0."""
    total = F.aggregate(counts, F.lit(0), lambda a, b: a + b)
    return F.when(total > 0, F.transform(counts, lambda n: n / total))


def divergence(left: str, right: str) -> Column:
    """Jensen-Shannon distance, base 2, of two arrays of shares of the same length."""

    def part(a: Column, b: Column) -> Column:
        return F.when(a > 0, a * F.log(2 * a / (a + b)) / math.log(2)).otherwise(0.0)

    both = F.zip_with(left, right, lambda a, b: (part(a, b) + part(b, a)) / 2)
    return F.sqrt(F.greatest(F.lit(0.0), F.aggregate(both, F.lit(0.0), lambda s, x: s + x)))


def language_references(docs: DataFrame) -> DataFrame:
    """One row per language: the mean histograms of its documents, each document counting once."""
    enough = F.size("__words") >= FEWEST_WORDS
    rows = with_histograms(docs.select("text", "lang")).select(
        "lang", F.when(enough, shares("__classes")).alias("classes"), F.when(enough, shares("__common")).alias("common")
    )
    classes = F.array(*[F.avg(F.get("classes", F.lit(k))) for k in range(len(CLASSES) + 1)])
    longest = max(map(len, COMMON_WORDS.values())) + 1
    common = F.array_compact(F.array(*[F.avg(F.get("common", F.lit(k))) for k in range(longest)]))
    return rows.groupBy(F.col("lang").alias("__lang")).agg(classes.alias("__usual_classes"), common.alias("__usual_common"))


def judged(docs: DataFrame) -> DataFrame:
    """``docs`` with the counts, distances and verdicts of the rules as further columns, all named __*."""
    lines = F.filter(F.split(F.coalesce("text", F.lit("")), "\n"), lambda line: line.rlike(WORD))
    rows = (
        with_repeated_places(with_histograms(docs))
        .withColumn("__n_words", F.size("__words"))
        .withColumn("__lines", lines)
        .withColumn("__n_repeat_words", covered_words("__places"))
        .withColumn("__class_shares", shares("__classes"))
        .withColumn("__common_shares", shares("__common"))
        .join(if_small(cut_lineage(language_references(docs))), F.col("lang").eqNullSafe(F.col("__lang")), "left")
        .withColumn("__class_distance", divergence("__class_shares", "__usual_classes"))
        .withColumn("__common_distance", divergence("__common_shares", "__usual_common"))
        .withColumn("__without_common", F.transform("__usual_common", lambda _, i: F.when(i == 0, 1.0).otherwise(0.0)))
        .withColumn("__farthest_common", FARTHEST_COMMON * divergence("__without_common", "__usual_common"))
    )
    failed = (F.col("__n_words") < FEWEST_WORDS) | (
        100 * F.col("__n_repeat_words") > MOST_REPEATED_PERCENT * F.col("__n_words")
    )
    far = (F.col("__n_words") >= FEWEST_WORDS_FOR_CLASSES) & (F.col("__class_distance") > FARTHEST_CLASSES)
    expected = F.col("__n_words") * (1 - F.get("__usual_common", F.lit(0)))
    rare = (
        (F.col("__n_words") >= FEWEST_WORDS_FOR_COMMON)
        & (expected >= FEWEST_COMMON_EXPECTED)
        & (F.col("__common_distance") > F.col("__farthest_common"))
    )
    return rows.withColumn("__failed", failed).withColumn(
        "__kept", ~failed & ~F.coalesce(far, F.lit(False)) & ~F.coalesce(rare, F.lit(False))
    )


def drop_low_quality(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass every rule.

    The row number keeps the optimizer from moving the filter below the
    columns it is made of, where it would repeat each of them many times over.
    """
    whole = docs.select("text", "lang", F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("__row"))
    rows = judged(whole).withColumn("__number", F.monotonically_increasing_id())
    return rows.where(F.col("__kept") & (F.col("__number") >= 0)).select("__row.*")


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The counts and verdicts of the quality rules for every document."""
    docs = read_input(spark, data_dir, "documents").select("doc_id", "text", "lang")
    return judged(docs).select(
        "doc_id",
        F.col("__n_words").cast("long").alias("n_words"),
        F.col("__word_chars").cast("long").alias("word_chars"),
        F.col("__symbols").cast("long").alias("n_symbols"),
        (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long").alias("n_dup_lines"),
        F.col("__n_repeat_words").cast("long").alias("n_repeat_words"),
        F.col("__failed").alias("base_failed"),
        F.col("__kept").alias("kept"),
        F.col("__class_distance").alias("class_distance"),
        F.col("__common_distance").alias("common_distance"),
    )

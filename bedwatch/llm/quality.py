"""Quality rules for documents, in DataFrame functions only.

Fixed limits come first: too few words, or too many in repeated phrases. The
others compare two histograms of a document with those of its language over
all documents: classes of characters, and the language's most common words
with one more class for all others. The measure is the Jensen-Shannon distance
(0 for equal shares, 1 for nothing in common). Histograms of too little text
decide nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bedwatch.llm.storage import staged

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MAX_CLASS_DISTANCE = 0.3
MAX_WORD_DISTANCE = 0.21

#: The most common words of each language with a reference of its own; all other texts share one.
COMMON_WORDS = {
    "de": ["der", "die", "und", "den", "von", "zu", "das", "ist"],
    "en": ["the", "of", "and", "to", "in", "is", "that", "for"],
    "es": ["de", "la", "que", "el", "en", "y", "los", "del"],
    "fr": ["de", "la", "le", "et", "les", "des", "un", "que"],
}

_SPACE = r"[\x20\x09-\x0D]+"
_SYMBOLS = "[#*$%&|<>]"
#: Character classes besides white space, symbols, and all others: capitals, digits and punctuation.
_CLASSES = (r"\p{Lu}", "[0-9]", r"""[.,;:!?'"()\-]""")


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _words() -> Column:
    return F.array_remove(F.split(F.coalesce("text", F.lit("")), _SPACE), "")


def _repeated(words: Column) -> Column:
    """Words in three-word windows that occur twice or more."""

    def covered(ordered: Column) -> Column:
        """From (hash, place) of all windows in order of hash: the places of repeated ones, then the words they cover."""
        same = F.filter(
            F.transform(ordered, lambda x, i: F.when(
                ((i > 0) & (F.get(ordered, i - 1)["h"] == x["h"])) | F.coalesce(F.get(ordered, i + 1)["h"] == x["h"], F.lit(False)), x["i"]
            )),
            lambda x: x.isNotNull(),
        )
        return _let(F.array_sort(same), lambda at: F.aggregate(
            F.transform(at, lambda x, i: F.least(F.lit(3), F.coalesce(F.get(at, i + 1) - x, F.lit(3)))), F.lit(0), lambda a, b: a + b
        ))

    windows = F.transform(F.slice(words, 1, F.size(words) - 2), lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)))
    counted = _let(windows, lambda h: F.when(
        F.size(F.array_distinct(h)) < F.size(h), _let(F.array_sort(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i")))), covered)
    ).otherwise(0))
    return F.when(F.size(words) < 3, 0).otherwise(counted)


def _class_counts(characters: Column, in_words: Column, symbols: Column) -> Column:
    """Characters outside the classes, then those of each class."""
    text = F.coalesce("text", F.lit(""))
    found = [characters - in_words, symbols, *(F.regexp_count(text, F.lit(x)) for x in _CLASSES)]
    counts = F.array(*(x.cast("double") for x in found))
    return _let(counts, lambda c: F.concat(F.array(characters - F.aggregate(c, F.lit(0.0), lambda a, b: a + b)), c))


def _by_language(values: dict[str, Column], other: Column) -> Column:
    out = other
    for lang, value in values.items():
        out = F.when(F.col("lang") == lang, value).otherwise(out)
    return out


def _common_counts(words: Column) -> Column:
    """How often each common word of the text's language occurs, then all other words; an empty array for other languages."""

    def times(found: Column, word: str) -> Column:
        return (F.size(found) - F.size(F.array_remove(found, word))).cast("double")

    def count(own: list[str]) -> Column:
        return _let(F.filter(words, lambda w: w.isin(own)), lambda found: F.array(*(times(found, x) for x in own), (F.size(words) - F.size(found)).cast("double")))

    return _by_language({lang: count(own) for lang, own in COMMON_WORDS.items()}, F.array().cast("array<double>"))


def measures(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` (text, lang and any others) as ``row``, its reference ``language``, and its counts in ``m``."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.length(F.btrim(x, F.lit(" \t\n\x0b\x0c\r"))) > 0)

    def all_counts(words: Column) -> Column:
        word_chars, symbols = F.length(F.array_join(words, "")), F.regexp_count(text, F.lit(_SYMBOLS))
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            word_chars.cast("long").alias("word_chars"),
            symbols.cast("long").alias("n_symbols"),
            _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            _repeated(words).cast("long").alias("n_repeat_words"),
            _class_counts(F.length(text), word_chars, symbols).alias("classes"),
            _common_counts(words).alias("common"),
        )

    language = F.when(F.col("lang").isin(list(COMMON_WORDS)), F.col("lang")).otherwise("")
    return docs.select(F.struct("*").alias("row"), language.alias("language"), _let(_words(), all_counts).alias("m"))


def _distance(p: Column, q: list[float]) -> Column:
    """The Jensen-Shannon distance of counts ``p`` from the shares ``q``."""
    total = F.aggregate(p, F.lit(0.0), lambda a, b: a + b)

    def part(a: Column, b: Column) -> Column:
        one = F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(0.0)
        return one + F.when(b > 0, b * F.log2(2 * b / (a + b))).otherwise(0.0)

    shares = _let(total, lambda t: F.transform(p, lambda x: x / t))
    terms = F.zip_with(shares, F.array(*(F.lit(float(x)) for x in q)), part)
    return F.sqrt(F.greatest(F.lit(0.0), F.aggregate(terms, F.lit(0.0), lambda a, b: a + b) / 2))


def references(counted: DataFrame) -> dict[str, tuple[list[float], list[float]]]:
    """By language, the shares of character classes and of common words over all rows of ``measures``."""
    classes, common = len(_CLASSES) + 3, len(COMMON_WORDS["en"]) + 1
    sums = [F.sum(F.get("m.classes", F.lit(i))) for i in range(classes)]
    sums += [F.coalesce(F.sum(F.get("m.common", F.lit(i))), F.lit(0.0)) for i in range(common)]
    found = {}
    for language, *row in counted.groupBy("language").agg(*sums).collect():  # a row per language above, and one more
        parts = row[:classes], row[classes:]
        found[language] = tuple([x / (sum(part) or 1) for x in part] for part in parts)
    return found


def judge(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` (text, lang and any others) as ``row``, with its counts, distances and verdict.

    ``base_failed`` is true for fewer than 50 words, or more than half of them in repeated phrases. ``kept`` is false
    then, and for a distance over its limit. A null or empty text has no words and fails. A distance is null, and
    decides nothing, where there is too little text for it; texts of unknown languages have only the one of classes.
    """
    counted = staged(measures(docs), "text-measures")
    m = {x: F.col(f"m.{x}") for x in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "classes", "common")}
    by_class, by_word = (F.lit(None).cast("double") for _ in range(2))
    for language, (class_shares, word_shares) in references(counted).items():
        own = F.col("language") == language
        by_class = F.when(own & (m["n_words"] >= MIN_WORDS), _distance(m["classes"], class_shares)).otherwise(by_class)
        if sum(word_shares):
            by_word = F.when(own & (m["n_words"] >= MIN_WORDS), _distance(m["common"], word_shares)).otherwise(by_word)
    failed = (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > MAX_REPEATED_PERCENT * m["n_words"])
    far = F.coalesce(F.col("class_distance") > MAX_CLASS_DISTANCE, F.lit(False)) | F.coalesce(F.col("word_distance") > MAX_WORD_DISTANCE, F.lit(False))
    counts = [m[x].alias(x) for x in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    judged = counted.select("row", *counts, failed.alias("base_failed"), by_class.alias("class_distance"), by_word.alias("word_distance"))
    return judged.withColumn("kept", ~F.col("base_failed") & ~far)

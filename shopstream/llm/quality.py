"""Quality rules: counts that expose junk, and distance from natural language.

A document passes when its base counts are in order and its characters and
common words are distributed like those of its language. Both distributions are
compared with a reference by the Jensen-Shannon distance (base 2, 0 to 1). The
references are the median shares of the corpus for each language, taken over
documents without signs of junk; a language is known by its common words, listed
below.

Everything runs as Column expressions, so no text leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstream.llm.words import GAP_PATTERN

# Frequent function words of each language, most of them short.
COMMON_WORDS = {
    "en": ["the", "of", "and", "to", "in", "a", "is", "that"],
    "de": ["der", "die", "und", "in", "den", "von", "zu", "das"],
    "fr": ["de", "la", "le", "et", "les", "des", "en", "un"],
    "es": ["de", "la", "que", "el", "en", "y", "a", "los"],
}

# Character classes, counted in this order after white space; what no pattern takes is the last class.
CHARACTER_CLASSES = {
    "lower": r"\p{Ll}+",
    "upper": r"\p{Lu}+",
    "digit": r"\p{N}+",
    "stop": r"[.,;:'\"()?-]+",
}

SYMBOLS = "[#*$%&|<>]"
PHRASE = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
# Documents with more symbols for a hundred words are no model for their language.
MAX_MODEL_SYMBOLS = 10

# Documents with fewer words are not judged by their common words, and no model for their language.
MIN_JUDGED_WORDS = 100
# Shares of characters are reliable in shorter texts.
MIN_JUDGED_WORDS_CHARACTERS = 50
MAX_CHARACTER_DISTANCE = 0.25
MAX_WORD_DISTANCE = 0.2


def _repeated_words(phrases: Column) -> Column:
    """Words inside phrases that the text holds more than once."""
    places = F.sort_array(F.transform(phrases, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    same = lambda all_, x, k: F.coalesce(F.get(all_, k - 1)["h"] == x["h"], F.lit(False)) \
        | F.coalesce(F.get(all_, k + 1)["h"] == x["h"], F.lit(False))
    starts = _let(places, lambda all_: F.sort_array(F.transform(
        F.filter(all_, lambda x, k: same(all_, x, k)), lambda x: x["i"])))
    covered = _let(starts, lambda all_: F.aggregate(
        F.transform(all_, lambda x, k: F.least(F.lit(PHRASE), F.coalesce(F.get(all_, k + 1) - x, F.lit(PHRASE)))),
        F.lit(0), lambda a, b: a + b))
    return F.when(F.size(F.array_distinct(phrases)) < F.size(phrases), covered).otherwise(0).cast("long")


def _let(value: Column, body) -> Column:
    """Evaluate ``value`` once and use it several times in ``body``."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _shares(counts: Column) -> Column:
    """Counts as shares of their sum; null where there is nothing to share."""
    return _let(counts, lambda all_: _let(_sum(all_), lambda total: F.when(
        total > 0, F.transform(all_, lambda count: count / total))))


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda a, b: a + b)


def _by_language(values: dict[str, list]) -> Column:
    """The array that belongs to the row's language, null for others."""
    out = F.lit(None)
    for lang, items in values.items():
        out = F.when(F.col("lang") == lang, F.array(*map(F.lit, items))).otherwise(out)
    return out


def measured(docs: DataFrame, text_column: str = "text", lang_column: str = "lang") -> DataFrame:
    """Count what the rules need: ``row`` (the document), ``lang``, the counts that
    ``judge`` describes, and the shares of characters and common words."""
    rows = docs.select(F.struct("*").alias("row"), F.col(lang_column).alias("lang"),
                       F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    rows = rows.withColumn("words", F.array_remove(F.split("text", GAP_PATTERN), ""))
    phrases = F.when(F.size("words") >= PHRASE, F.transform(
        F.sequence(F.lit(0), F.size("words") - PHRASE),
        lambda i: F.xxhash64(*[F.get("words", i + k) for k in range(PHRASE)]))).otherwise(F.array().cast("array<long>"))
    lines = F.filter(F.split("text", "\n"), lambda line: F.length(F.regexp_replace(line, GAP_PATTERN, "")) > 0)
    forms = sorted({form for words in COMMON_WORDS.values() for word in words for form in (word, word.capitalize())})
    found = F.lower(F.array_join(F.filter("words", lambda word: word.isin(forms)), "  "))
    rows = rows.withColumns({"phrases": phrases, "lines": lines, "left": F.array_join("words", ""),
                             "found": F.concat(F.lit(" "), found, F.lit(" "))})

    before, counts = "left", [F.char_length("text") - F.char_length("left")]
    for name, pattern in CHARACTER_CLASSES.items():
        rows = rows.withColumn(f"not_{name}", F.regexp_replace(before, pattern, ""))
        counts.append(F.char_length(before) - F.char_length(f"not_{name}"))
        before = f"not_{name}"
    counts.append(F.char_length(before))

    times = F.transform(_by_language(COMMON_WORDS), lambda word: (F.octet_length("found") - F.octet_length(
        F.replace("found", F.concat(F.lit(" "), word, F.lit(" ")), F.lit("")))) / (F.octet_length(word) + 2))
    common = _let(times, lambda all_: F.concat(all_, F.array(F.size("words") - _sum(all_))))
    return rows.select(
        "row", "lang", F.size("words").cast("long").alias("n_words"),
        F.char_length("left").cast("long").alias("word_chars"),
        F.regexp_count("not_lower", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _repeated_words(F.col("phrases")).alias("n_repeat_words"),
        _shares(F.array(*counts)).alias("characters"), _shares(common).alias("common"))


def _base_failed() -> Column:
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))


def language_references(counted: DataFrame) -> dict[str, dict]:
    """Median shares of characters and common words for each language of COMMON_WORDS.

    ``counted`` is the result of ``measured`` for the corpus. Documents of
    MIN_JUDGED_WORDS words or more that pass the base rules and hold few symbols
    count, each the same, so that a large source of junk does not become the
    model. The result has one small entry for each listed language that has such
    documents.
    """
    sizes = {"characters": len(CHARACTER_CLASSES) + 2, "common": 1 + max(map(len, COMMON_WORDS.values()))}
    model = (F.col("n_words") >= MIN_JUDGED_WORDS) & ~_base_failed() \
        & (100 * F.col("n_symbols") <= MAX_MODEL_SYMBOLS * F.col("n_words"))
    # rounded shares have few values, so exact medians need little memory
    medians = [F.percentile(F.when(F.col("model"), F.round(F.get(name, F.lit(i)), 4)), F.lit(0.5)).alias(f"{name}_{i}")
               for name, n in sizes.items() for i in range(n)]
    found = counted.where(F.col("lang").isin(list(COMMON_WORDS))).withColumn("model", model) \
        .groupBy("lang").agg(*medians).collect()
    out = {}
    for row in found:
        bins = {name: [row[f"{name}_{i}"] for i in range(n) if row[f"{name}_{i}"] is not None]
                for name, n in sizes.items()}
        if all(map(sum, bins.values())):
            out[row.lang] = {name: [share / sum(shares) for share in shares] for name, shares in bins.items()}
    return out


def divergence(shares: Column, reference: Column) -> Column:
    """Jensen-Shannon distance of two distributions over the same bins."""
    term = lambda p, q: F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)
    parts = F.zip_with(shares, reference, lambda p, q: term(p, q) + term(q, p))
    return F.sqrt(F.greatest(F.lit(0.0), _sum(parts) / 2))


def judge(counted: DataFrame, references: dict[str, dict]) -> DataFrame:
    """Add the verdict to what ``measured`` counted.

    The counts are ``n_words``, ``word_chars`` (characters in words), ``n_symbols``,
    ``n_dup_lines`` (lines with a word that equal an earlier line) and
    ``n_repeat_words`` (words in five-word phrases that occur twice or more). The
    verdict adds ``base_failed`` (under ten words, or over a fifth of them
    repeated), the distances ``character_distance`` and ``word_distance``, and
    ``kept``.

    A null text is empty and fails for its length. A distance
    is null, and does not count, in documents under its least number of words
    (MIN_JUDGED_WORDS_CHARACTERS, MIN_JUDGED_WORDS) and in those whose language
    is null or has no reference. Every row is judged by itself, so repeated rows
    and ids get equal verdicts.
    """
    def distance(name: str, least: int) -> Column:
        reference = _by_language({lang: shares[name] for lang, shares in references.items()}).cast("array<double>")
        return F.when(F.col("n_words") >= least, divergence(F.col(name), reference))

    natural = (F.coalesce("character_distance", F.lit(0.0)) <= MAX_CHARACTER_DISTANCE) \
        & (F.coalesce("word_distance", F.lit(0.0)) <= MAX_WORD_DISTANCE)
    return counted.withColumns({"character_distance": distance("characters", MIN_JUDGED_WORDS_CHARACTERS),
                                "word_distance": distance("common", MIN_JUDGED_WORDS)}) \
        .withColumns({"base_failed": _base_failed(), "kept": ~_base_failed() & natural}).drop("characters", "common")


def passing(docs: DataFrame, text_column: str = "text", lang_column: str = "lang") -> DataFrame:
    """The documents that pass, with all their columns.

    Reads the corpus twice, for the references and for the verdicts, so that no
    text is shuffled.
    """
    counted = measured(docs, text_column, lang_column)
    judged = judge(counted, language_references(counted))
    # a filter would be pushed down through every step and repeat its expressions there
    return judged.select(F.explode(F.when(F.col("kept"), F.array("row"))).alias("row")).select("row.*")

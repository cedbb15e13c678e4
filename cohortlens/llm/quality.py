"""Quality rules on document statistics, with DataFrame functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.storage import checkpointed

SPACE = r"\x20\x09-\x0D"
SYMBOLS = r"[#*$%&|<>]"

#: The most frequent function words of each language, for its common-word histogram.
COMMON_WORDS = {
    "en": ["the", "of", "and", "to", "in", "a", "is", "that", "for", "it", "on", "with"],
    "de": ["der", "die", "und", "in", "den", "von", "zu", "das", "mit", "sich", "des", "auf"],
    "fr": ["de", "la", "le", "et", "les", "des", "en", "un", "du", "une", "que", "est"],
    "es": ["de", "la", "que", "el", "en", "y", "a", "los", "se", "del", "las", "un"],
}
#: Character classes beside a-z and white space; letters beyond ASCII are what is left of a text.
OTHER_CLASSES = {"upper": r"A-Z", "digit": r"0-9", "mark": r"!-/:-@\[-`{-~"}
N_CLASSES = 2 + len(OTHER_CLASSES)

#: Shortest documents whose histograms are judged, in words.
MIN_WORDS_FOR_CHARACTERS = 50
MIN_WORDS_FOR_COMMON_WORDS = 150
#: Largest Jensen-Shannon distance (0 to 1) from the nearest language reference.
MAX_CHARACTER_DISTANCE = 0.3
MAX_WORD_DISTANCE = 0.25


def _count(found: Column) -> Column:
    return F.coalesce(found.cast("bigint"), F.lit(0).cast("bigint"))


def document_statistics(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Add the counts that the quality rules look at; a null text has none of anything.

    Words are runs without white space, taken as they are. ``n_words``, ``word_chars``
    (code points in words), ``n_symbols``, ``n_dup_lines`` (lines with a word that equal
    an earlier line), ``n_repeat_words`` (words in three-word windows found twice or
    more) are bigint; ``characters`` and ``common_words`` hold, per character class and
    per language and common word, the share of the text. Columns of these names are replaced.
    """
    new = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "characters", "common_words"]
    text = F.coalesce(F.col(text_column), F.lit(""))
    docs = docs.select("*", text.alias("__text")).drop(*(c for c in new if c != text_column))
    split = F.filter(F.split("__text", f"[{SPACE}]+"), lambda w: w != "")
    docs = docs.withColumn("__words", split).withColumn("__n", F.size("__words"))
    window = lambda w, i: F.xxhash64(w, F.get("__words", i + 1), F.get("__words", i + 2))
    firsts = F.slice("__words", F.lit(1), F.greatest(F.col("__n") - 2, F.lit(0)))
    docs = docs.withColumn("__hashes", F.transform(firsts, window))
    # Texts without a repeated window, the most by far, need no sorting.
    again = F.size(F.array_distinct("__hashes")) < F.size("__hashes")
    docs = docs.withColumn("__bits", F.ceil(F.log2(F.col("__n") + 1.0)).cast("int"))
    packed = F.transform("__hashes", lambda h, i: F.call_function("shiftleft", h, F.col("__bits")).bitwiseOR(i.cast("bigint")))
    docs = docs.withColumn("__sorted", F.when(again, F.sort_array(packed)))
    place = lambda x: x.bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("bigint"), F.col("__bits")) - 1).cast("int")
    hash_at = lambda i: F.get("__hashes", place(F.get("__sorted", i)))
    same = lambda i, j: F.coalesce(hash_at(i) == hash_at(j), F.lit(False))
    twice = F.transform("__sorted", lambda x, i: F.when((i > 0) & same(i, F.greatest(i - 1, F.lit(0))) | same(i, i + 1), place(x)))
    docs = docs.withColumn("__places", F.array_sort(F.filter(twice, lambda x: x.isNotNull())))
    covered = F.transform("__places", lambda x, i: F.least(F.lit(3), F.coalesce(F.get("__places", i + 1) - x, F.lit(3))))
    repeats = F.aggregate(covered, F.lit(0).cast("bigint"), lambda a, x: a + x)
    filled = F.filter(F.split("__text", "\n"), lambda line: line.rlike(f"[^{SPACE}]"))
    docs = docs.withColumn("__lines", filled)
    # Lower-case letters and white space make up most of a text; the other counts look at the rest of it only.
    docs = docs.withColumn("__rest", F.regexp_replace("__text", f"[a-z{SPACE}]+", ""))
    docs = docs.withColumn("__chars", F.length(F.array_join("__words", "")))
    size, rest = F.greatest(F.length("__text"), F.lit(1)), F.length("__rest")
    others = [(rest - F.length(F.regexp_replace("__rest", f"[{c}]+", ""))) / size for c in OTHER_CLASSES.values()]
    classes = [(F.col("__chars") - rest) / size, (F.length("__text") - F.col("__chars")) / size, *others]
    every = sorted({w for words in COMMON_WORDS.values() for w in words})
    known = F.filter("__words", lambda w: F.lower(w).isin(every))
    docs = docs.withColumn("__known", F.concat(F.lit("|"), F.lower(F.array_join(known, "||")), F.lit("|")))
    seen = lambda w: (F.length("__known") - F.length(F.replace("__known", F.lit(f"|{w}|"), F.lit("")))) / (len(w) + 2)
    docs = docs.withColumn("__shares", F.array(*(seen(w) / F.greatest("__n", F.lit(1)) for w in every)))
    per_language = [F.array(*(F.get("__shares", F.lit(every.index(w))) for w in words)).alias(name) for name, words in COMMON_WORDS.items()]
    values = {
        "n_words": F.col("__n").cast("bigint"),
        "word_chars": F.col("__chars").cast("bigint"),
        "n_symbols": F.regexp_count("__rest", F.lit(SYMBOLS)).cast("bigint"),
        "n_dup_lines": (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("bigint"),
        "n_repeat_words": _count(repeats),
        "characters": F.array(*classes),
        "common_words": F.struct(*per_language),
    }
    scratch = ["__text", "__words", "__n", "__hashes", "__bits", "__sorted", "__places", "__lines", "__rest", "__chars", "__known", "__shares"]
    return docs.withColumns(values).drop(*scratch)


def _with_rest(shares: Column) -> Column:
    """A histogram whose last bin is what the shares leave."""
    total = F.aggregate(shares, F.lit(0.0), lambda a, x: a + x)
    return F.concat(shares, F.array(F.greatest(F.lit(0.0), 1 - total)))


def jensen_shannon(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance of two histograms of the same bins, from 0 to 1."""
    part = lambda x, m: F.when(x > 0, x * F.log2(x / m)).otherwise(0.0)
    terms = F.zip_with(p, q, lambda x, y: part(x, (x + y) / 2) + part(y, (x + y) / 2))
    return F.sqrt(F.greatest(F.lit(0.0), F.aggregate(terms, F.lit(0.0), lambda a, t: a + t) / 2))


def base_failed() -> Column:
    """Too few words, or more than half of them in repeated windows."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def language_references(statistics: DataFrame, lang_column: str = "lang") -> dict[str, tuple[list[float], list[float]]]:
    """Mean character and common-word shares of each language's documents that pass the base rules.

    Every document counts; one row per language comes to the driver.
    """
    known = statistics.where(F.col(lang_column).isin(*COMMON_WORDS) & ~base_failed())
    n_words = {name: len(words) for name, words in COMMON_WORDS.items()}
    characters = [F.avg(F.get("characters", F.lit(i))).alias(f"c{i}") for i in range(N_CLASSES)]
    words = [F.avg(F.get(f"common_words.{name}", F.lit(i))).alias(f"{name}{i}") for name, n in n_words.items() for i in range(n)]
    rows = known.groupBy(F.col(lang_column).alias("lang")).agg(*characters, *words).collect()
    return {
        r["lang"]: ([r[f"c{i}"] for i in range(N_CLASSES)], [r[f"{r['lang']}{i}"] for i in range(n_words[r["lang"]])])
        for r in rows
    }


def apply_quality_rules(docs: DataFrame, text_column: str = "text", lang_column: str = "lang") -> DataFrame:
    """Judge every document by base rules and by how far its histograms are from any language.

    Adds the statistics, ``base_failed``, the distances from the nearest language's
    characters and common words, and ``kept``. A document that is too short for a
    histogram passes that test, and so does every one where the corpus has no document
    to take a reference from. The stated language of a document serves for the
    references only, so a wrong or missing one doesn't reject it.
    """
    names = ("base_failed", "character_distance", "word_distance", "kept")
    docs = docs.drop(*(c for c in names if c not in (text_column, lang_column)))
    found = checkpointed(document_statistics(docs, text_column).withColumn("base_failed", base_failed()).drop(text_column))
    references = language_references(found, lang_column)
    nearest = lambda each: F.array_min(F.array(*each)) if each else F.lit(0.0)
    bins = lambda shares: _with_rest(F.array(*(F.lit(float(x)) for x in shares)))
    characters = [jensen_shannon(_with_rest(F.col("characters")), bins(c)) for c, _ in references.values()]
    words = [jensen_shannon(_with_rest(F.col(f"common_words.{name}")), bins(w)) for name, (_, w) in references.items()]
    judged = found.withColumn("character_distance", nearest(characters)).withColumn("word_distance", nearest(words))
    odd = (F.col("n_words") >= MIN_WORDS_FOR_CHARACTERS) & (F.col("character_distance") > MAX_CHARACTER_DISTANCE)
    strange = (F.col("n_words") >= MIN_WORDS_FOR_COMMON_WORDS) & (F.col("word_distance") > MAX_WORD_DISTANCE)
    return judged.withColumn("kept", ~(F.col("base_failed") | odd | strange))

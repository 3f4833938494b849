"""Quality rules: how far a document's letters and common words diverge from its language.

Two histograms describe a document: its characters by class and its words by
the language's most common ones.  Each is compared with the mean histogram of
all documents of that language by Jensen-Shannon distance (square root of the
divergence in bits, 0 to 1).  A document is dropped if either distance is over
its limit, provided that it is long enough for the histogram to mean anything.
Base rules on length and repetition come first.

Everything is a DataFrame expression; the two passes share one row of counts
per document, checkpointed without the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import ensure_checkpoint_dir

#: Frequent words of each supported language; other languages are judged on characters alone.
COMMON_WORDS = {
    "de": ["der", "die", "und", "den", "von", "zu", "das", "mit", "für", "ist", "ein", "nicht", "auf", "des"],
    "en": ["the", "of", "and", "to", "in", "that", "is", "was", "for", "it", "with", "as", "be", "on"],
    "es": ["de", "la", "que", "el", "en", "los", "del", "las", "por", "un", "para", "con", "no", "una"],
    "fr": ["de", "la", "le", "et", "les", "des", "en", "un", "une", "du", "que", "pour", "dans", "est"],
}
#: Removing these in turn leaves the next class; what is left at the end is other punctuation.
CLASSES = [r"\p{Ll}+", r"\p{Lu}+", r"[#*$%&|<>]+", r"\p{N}+"]
BLANK = "\x20\t\n\x0b\x0c\r"
MIN_WORDS = 50
MAX_REPEATED = 50


def repeated_words(words: Column) -> Column:
    """Windows of three words as (hash, position), sorted: equal windows are neighbours."""
    last = F.greatest(F.size(words) - 2, F.lit(0))
    windows = F.transform(F.sequence(F.lit(1), last), lambda i: F.struct(
        F.xxhash64(F.get(words, i - 1), F.get(words, i), F.get(words, i + 1)).alias("h"), i.alias("at")))
    return F.when(last > 0, F.sort_array(windows))


def covered_words(windows: Column) -> Column:
    """Words inside windows that occur twice or more, each counted once."""
    twice = F.filter(windows, lambda w, k: (w.h == F.get(windows, k - 1).h) | (w.h == F.get(windows, k + 1).h))
    starts = F.sort_array(F.transform(twice, lambda w: w.at))
    start = F.struct(F.lit(-3).alias("last"), F.lit(0).cast("long").alias("n"))
    total = F.aggregate(starts, start, lambda a, p: F.struct(
        p.alias("last"), (a.n + F.least(F.lit(3), p - a.last)).alias("n")), lambda a: a.n)
    return F.coalesce(total, F.lit(0).cast("long"))


def distance(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance of two histograms given as shares."""
    def half(x: Column, y: Column) -> Column:
        return F.when(x > 0, x * F.log2(2 * x / (x + y))).otherwise(0.0)
    parts = F.zip_with(p, q, lambda x, y: (half(x, y) + half(y, x)) / 2)
    return F.sqrt(F.greatest(F.aggregate(parts, F.lit(0.0), lambda a, x: a + x), F.lit(0.0)))


def _shares(counts: Column) -> Column:
    total = F.aggregate(counts, F.lit(0).cast("long"), lambda a, x: a + x)
    return F.transform(counts, lambda x: x / F.greatest(total, F.lit(1)))


def text_counts(docs: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """Replace ``text`` by its counts; every other column passes through.

    A null text has no words.  A language outside ``COMMON_WORDS`` (or null)
    counts as ``other`` and has no common words.
    """
    keep = [c for c in docs.columns if c != text]
    known = F.when(F.col(lang).isin(*COMMON_WORDS), F.col(lang)).otherwise("other")
    common = F.lit(None).cast("array<string>")
    for name, words in COMMON_WORDS.items():
        common = F.when(F.col(lang) == name, F.array(*map(F.lit, words))).otherwise(common)
    whole = F.coalesce(F.col(text), F.lit(""))
    # lines are compared with their blanks, those at either end of the text too
    lines = F.filter(F.split(whole, "\n"), lambda x: F.trim(x, F.lit(BLANK)) != "")
    step = docs.select(*keep, known.alias("_known"), common.alias("_common"), lines.alias("_lines"),
                       F.trim(whole, F.lit(BLANK)).alias("_text"))
    step = step.select(*keep, "_known", "_common", "_lines",
                       F.when(F.col("_text") == "", F.array().cast("array<string>"))
                       .otherwise(F.split("_text", f"[{BLANK}]+")).alias("_words"))
    step = step.select(
        *keep, "_known", "_common", F.size("_words").cast("long").alias("n_words"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.array_join("_words", "").alias("_left0"),
        repeated_words(F.col("_words")).alias("_windows"),
        F.filter("_words", lambda w: F.array_contains("_common", w)).alias("_found"))
    for i, pattern in enumerate(CLASSES):
        step = step.withColumn(f"_left{i + 1}", F.regexp_replace(f"_left{i}", pattern, ""))
    left = [F.length(f"_left{i}").cast("long") for i in range(len(CLASSES) + 1)]
    hits = F.transform("_common", lambda w: (F.size("_found") - F.size(F.array_remove("_found", w))).cast("long"))
    return step.select(
        *keep, "_known", "n_words", left[0].alias("word_chars"), (left[2] - left[3]).alias("n_symbols"),
        "n_dup_lines", covered_words(F.col("_windows")).alias("n_repeat_words"),
        F.array(*[a - b for a, b in zip(left, left[1:])], left[-1]).alias("_classes"),
        F.when(F.col("_common").isNull(), F.array(F.col("n_words")))
        .otherwise(F.concat(hits, F.array(F.col("n_words") - F.size("_found")))).alias("_common_hits"))


def judge_documents(docs: DataFrame, text: str = "text", lang: str = "lang", max_class_distance: float = 0.3,
                    max_word_distance: float = 0.22, min_chars: int = 200, min_words: int = 150) -> DataFrame:
    """Counts, distances and verdict of each document, without its text.

    ``base_failed``: under 50 words, or over half of them in repeated windows
    of three.  ``kept`` is false then, and else when a distance is over its
    limit in a document of at least ``min_chars`` characters (classes) or
    ``min_words`` words (common words).  References are means over all documents that pass the base rules.
    Columns of ``docs`` with the names of results are replaced; all others pass through, whatever their names.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    results = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
               "class_distance", "word_distance", "kept"]
    others = [F.col(f"`{c}`") for c in docs.columns if c not in (text, *results)]
    packed = docs.select(F.struct(*others).alias("_row"), F.col(text).alias("_whole"), F.col(lang).alias("_lang"))
    counts = text_counts(packed, "_whole", "_lang").withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS)
        | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words")))
    counts = counts.withColumns({"_classes": _shares(F.col("_classes")),
                                 "_common_hits": _shares(F.col("_common_hits"))}).checkpoint()

    def mean(name: str, size: int) -> Column:
        return F.array(*[F.avg(F.get(F.col(name), F.lit(i))) for i in range(size)])
    longest = 1 + max(map(len, COMMON_WORDS.values()))
    # one row for each supported language at most
    reference = counts.filter("not base_failed").groupBy("_known").agg(
        mean("_classes", len(CLASSES) + 1).alias("_class_mean"), mean("_common_hits", longest).alias("_word_mean"))
    judged = counts.join(F.broadcast(reference), "_known", "left")
    word_mean = F.slice("_word_mean", F.lit(1), F.size("_common_hits"))
    judged = judged.withColumns({
        "class_distance": F.coalesce(distance(F.col("_classes"), F.col("_class_mean")), F.lit(0.0)),
        "word_distance": F.coalesce(distance(F.col("_common_hits"), word_mean), F.lit(0.0))})
    odd = (((F.col("word_chars") >= min_chars) & (F.col("class_distance") > max_class_distance))
           | ((F.col("n_words") >= min_words) & (F.col("word_distance") > max_word_distance)))
    return judged.withColumn("kept", ~F.col("base_failed") & ~odd).select("_row.*", *results)

"""Quality rules: a threshold table compiled into one Spark projection, without user functions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_GAP = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"

#: Frequent function words of English, German, French and Spanish, in lower case.
STOP_WORD_LANGUAGES = ("en", "de", "fr", "es")
STOP_WORDS = (
    "the", "of", "and", "to", "in", "is", "that", "for", "with", "was", "be", "are", "this", "it", "on", "by",
    "der", "die", "das", "und", "den", "von", "zu", "mit", "ist", "nicht", "ein", "eine", "im", "dem", "auf", "sich",
    "le", "la", "les", "de", "des", "et", "un", "une", "du", "est", "que", "qui", "dans", "pour", "sur", "par",
    "el", "los", "las", "y", "en", "del", "se", "con", "una", "al", "lo", "su", "no", "es", "para", "como",
)


@dataclass(frozen=True)
class Rule:
    """Keep a text when ``low <= metric / per <= high``; ``per`` is a metric too, or None for a plain value.

    With ``languages``, texts that are known to be in any other language keep the rule whatever the metric is.
    """

    name: str
    metric: str
    per: str | None = None
    low: float | None = None
    high: float | None = None
    languages: tuple[str, ...] | None = None


#: The default thresholds, on ratios to words or lines so that they behave alike at every length.
RULES = (
    Rule("word_length", "word_chars", "n_words", low=2.0, high=14.0),
    Rule("symbols", "n_symbols", "n_words", high=0.25),
    Rule("emphasis", "n_emphasis", "n_words", high=0.30),
    Rule("stop_words", "n_stop_words", "n_words", low=0.02, languages=STOP_WORD_LANGUAGES),
    Rule("repeated_lines", "n_dup_lines", "n_lines", high=0.50),
)


def score_rules(docs: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id",),
                rules: tuple[Rule, ...] = RULES, min_words: int = 50, max_repeated: float = 0.5,
                lang: str | None = None) -> DataFrame:
    """Measure every text and judge it: columns ``keep``, the metrics, ``base_failed``, ``failed_rules`` and ``kept``.

    Metrics: n_words, word_chars (code points in words), n_symbols, n_emphasis (``!`` and ``?``), n_stop_words,
    n_lines (lines with a word), n_dup_lines (such lines equal to an earlier one) and n_repeat_words (words in
    three-word windows that the text has twice or more).  A text fails the base rules with fewer than ``min_words``
    words or more than ``max_repeated`` of them repeated; ``failed_rules`` names the others that it breaks.
    ``lang`` names the column with each text's language code, if there is one; null means unknown.
    A null or empty text has zero in every metric and fails.  Rows are never merged, so repeated rows repeat.
    """
    measured = _with_metrics(docs.select(*[F.col(c).alias(f"_k{i}") for i, c in enumerate(keep)],
                                         F.coalesce(F.col(text), F.lit("")).alias("_text"),
                                         (F.col(lang) if lang else F.lit(None).cast("string")).alias("_lang")))
    base_failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    broken = F.filter(F.array(*[F.when(~_holds(r), F.lit(r.name)) for r in rules]), lambda x: x.isNotNull())
    metrics = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_emphasis", "n_stop_words",
               "n_lines"]
    kept = ~base_failed
    for rule in rules:
        kept = kept & _holds(rule)
    return measured.select(*[F.col(f"_k{i}").alias(c) for i, c in enumerate(keep)],
                           *[F.col(m).cast("long").alias(m) for m in metrics],
                           base_failed.alias("base_failed"), broken.alias("failed_rules"), kept.alias("kept"))


def _holds(rule: Rule) -> Column:
    value = F.col(rule.metric).cast("double")
    if rule.per:
        value = value / F.greatest(F.col(rule.per), F.lit(1))
    held = F.lit(True)
    if rule.low is not None:
        held = held & (value >= rule.low)
    if rule.high is not None:
        held = held & (value <= rule.high)
    if rule.languages:
        held = held | ~F.coalesce(F.col("_lang").isin(*rule.languages), F.lit(True))
    return held


def _without(text: Column, characters: str) -> Column:
    return F.length(F.translate(text, characters, ""))


def _with_metrics(texts: DataFrame) -> DataFrame:
    """Each step names an array that later steps use more than once, so Spark computes it once a row."""
    text, words, windows = F.col("_text"), F.col("_words"), F.col("_windows")
    split = texts.withColumns({
        "_words": F.filter(F.split(text, WORD_GAP), lambda w: w != ""),
        "_lines": F.filter(F.split(text, "\n"), lambda line: F.ltrim(F.translate(line, "\t\x0b\x0c\r", "")) != ""),
        "word_chars": _without(text, " \t\n\x0b\x0c\r"),
        "n_symbols": F.length(text) - _without(text, SYMBOLS),
        "n_emphasis": F.length(text) - _without(text, "!?"),
    }).drop("_text")
    hashed = split.select("*", F.size(words).alias("n_words"), F.size("_lines").alias("n_lines"),
                          (F.size("_lines") - F.size(F.array_distinct("_lines"))).alias("n_dup_lines"),
                          F.size(F.filter(words, lambda w: F.lower(w).isin(*STOP_WORDS))).alias("n_stop_words"),
                          F.transform(words, lambda w: F.xxhash64(w)).alias("_hashes")).drop("_words", "_lines")
    count = F.greatest(F.col("n_words") - 2, F.lit(0))
    first, second, third = (F.slice("_hashes", k, count) for k in (1, 2, 3))
    windowed = hashed.withColumn("_windows", F.zip_with(
        F.zip_with(first, second, lambda a, b: F.xxhash64(a, b)), third, lambda ab, c: F.xxhash64(ab, c))
    ).drop("_hashes")
    # Only texts in which some window comes back need their windows in order.
    ordered = windowed.withColumn("_sorted", F.when(
        F.size(F.array_distinct(windows)) < F.size(windows),
        F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i")))))).drop("_windows")
    ranked, size = F.col("_sorted"), F.size("_sorted")
    same = ordered.withColumn("_same", F.zip_with(F.slice(ranked, 1, size - 1), F.slice(ranked, 2, size - 1),
                                                  lambda a, b: a["h"] == b["h"]))
    edge = F.array(F.lit(False))
    places = F.zip_with(ranked, F.zip_with(F.concat(edge, F.col("_same")), F.concat(F.col("_same"), edge),
                                           lambda a, b: a | b),
                        lambda x, again: F.when(again, x["i"]))
    places = F.sort_array(F.filter(places, lambda i: i.isNotNull()))
    covered = F.aggregate(places, F.struct(F.lit(-3).alias("last"), F.lit(0).alias("n")),
                          lambda s, i: F.struct(i.alias("last"), (s["n"] + F.least(F.lit(3), i - s["last"])).alias("n")),
                          lambda s: s["n"])
    return same.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0))).drop("_sorted", "_same")

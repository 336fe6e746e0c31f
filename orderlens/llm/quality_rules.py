"""Rule-based quality filter: a table of thresholds over text ratios, compiled
into one Spark projection."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.common import WHITE_SPACE, let, read_documents, text_of

#: Words of a window whose repetition counts.
WINDOW = 8

#: Very frequent function words of English, German, French and Spanish.
STOP_WORDS = ["the", "of", "and", "to", "in", "is", "that", "for", "with", "was",
              "der", "die", "und", "das", "den", "ist", "mit", "von", "für", "ein",
              "de", "la", "le", "les", "des", "et", "un", "une", "que", "pour",
              "el", "los", "las", "y", "en", "una", "por", "con", "del", "para"]


class Rule(NamedTuple):
    """A document passes if ``low <= measure <= high``; None is no limit."""

    name: str
    measure: str
    low: float | None
    high: float | None


#: Measures are SQL expressions over the columns that ``measured`` returns.
RULES = [
    Rule("length", "n_words", 20, None),
    Rule("repeated_windows", "100 * n_repeat_words / greatest(n_words, 1)", None, 30),
    Rule("mean_word_length", "word_chars / greatest(n_words, 1)", 2, 20),
    Rule("symbols", "n_symbols / greatest(n_words, 1)", None, 0.5),
    Rule("stop_words", "n_stop_words / greatest(n_words, 1)", 0.01, None),
    Rule("repeated_lines", "n_dup_lines / greatest(n_lines, 1)", None, 0.5),
]
#: The rules whose failure alone is reported as ``base_failed``.
BASE_RULES = ("length", "repeated_windows")


def _covered_by_repeats(hashes: Column) -> Column:
    """Words inside windows that occur twice or more, from one hash per
    window: sort (hash, position), keep positions next to an equal hash, then
    add up how far each of them reaches before the next begins."""
    pairs = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    repeated = let(pairs, lambda s: F.filter(s, lambda e, j: F.coalesce(
        (F.get(s, j - 1)["h"] == e["h"]) | (F.get(s, j + 1)["h"] == e["h"]),
        F.get(s, j - 1)["h"] == e["h"], F.get(s, j + 1)["h"] == e["h"], F.lit(False))))
    starts = F.sort_array(F.transform(repeated, lambda e: e["i"]))
    return let(starts, lambda p: F.aggregate(
        F.transform(p, lambda start, j: F.least(F.lit(WINDOW), F.coalesce(F.get(p, j + 1) - start, F.lit(WINDOW)))),
        F.lit(0).cast("long"), lambda total, n: total + n))


def measured(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Counts of each text that the rules draw on.

    n_words; word_chars (code points in words); n_symbols (characters out of
    ``#*$%&|<>``); n_stop_words; n_lines (lines with a word); n_dup_lines
    (those equal to an earlier one); n_repeat_words (words inside windows of
    eight words that the text has twice or more; windows are compared by
    64-bit hash)."""
    text = F.col("_text")
    words = docs.select(F.col(id_column).alias("doc_id"), text_of(text_column).alias("_text")).select(
        "doc_id", "_text",
        F.array_remove(F.split(text, WHITE_SPACE), "").alias("_words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \t-\r]")).alias("_lines"))
    w, lines = F.col("_words"), F.col("_lines")
    windows = F.when(F.size(w) >= WINDOW, F.transform(
        F.sequence(F.lit(1), F.size(w) - (WINDOW - 1)), lambda i: F.xxhash64(F.slice(w, i, WINDOW)))) \
        .otherwise(F.array().cast("array<bigint>"))
    hashed = words.select("*", windows.alias("_windows"))
    h = F.col("_windows")
    return hashed.select(
        "doc_id",
        F.size(w).cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        F.size(F.filter(w, lambda x: F.lower(x).isin(STOP_WORDS))).cast("long").alias("n_stop_words"),
        F.size(lines).cast("long").alias("n_lines"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        F.when(F.size(F.array_distinct(h)) < F.size(h), _covered_by_repeats(h))
         .otherwise(F.lit(0).cast("long")).alias("n_repeat_words"))


def _broken(rule: Rule) -> Column:
    value = F.expr(rule.measure)
    limits = [value < rule.low] if rule.low is not None else []
    limits += [value > rule.high] if rule.high is not None else []
    return limits[0] if len(limits) == 1 else limits[0] | limits[1]


def judge(docs: DataFrame, rules: list[Rule] = RULES, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Measures and verdict of every document: ``failed_rules`` names the
    broken rules in table order, ``base_failed`` tells whether one of
    ``BASE_RULES`` is among them, ``kept`` that there is none.  An empty or
    null text has no words and fails the length rule."""
    broken = F.array_compact(F.array(*(F.when(_broken(r), F.lit(r.name)) for r in rules)))
    return measured(docs, id_column, text_column).withColumn("failed_rules", broken) \
        .withColumn("base_failed", F.arrays_overlap("failed_rules", F.array(*map(F.lit, BASE_RULES)))) \
        .withColumn("kept", F.size("failed_rules") == 0)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return judge(read_documents(spark, data_dir)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        F.array_join("failed_rules", ",").alias("failed_rules"))

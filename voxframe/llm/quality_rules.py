"""Rule-based quality filter: a table of thresholds compiled into one projection.

Every rule is a ratio or count over the text with an allowed range. The table
is turned into plain Spark expressions, so the filter runs inside the scan
stage: no shuffle, no user function, nothing that grows with the corpus.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voxframe.llm.text import BLANKS, WORD, words

#: Frequent function words of English, French, German and Spanish.
STOP_WORDS = (
    "the", "be", "to", "of", "and", "that", "have", "with", "in", "is",
    "le", "la", "les", "de", "des", "et", "est", "un", "une", "en",
    "der", "die", "das", "und", "den", "von", "ist", "ein", "eine", "zu",
    "el", "los", "las", "que", "y", "del", "una", "es", "por", "para",
)


@dataclass(frozen=True)
class Rule:
    """``measure`` must lie within [low, high]; None leaves a side open."""

    name: str
    measure: str
    low: float | None = None
    high: float | None = None


RULES = (
    Rule("too_short", "n_words", low=50),
    Rule("repeated_words", "repeat_word_share", high=0.5),
    Rule("too_long", "n_words", high=10_000_000),
    Rule("word_length", "mean_word_length", low=2.0, high=14.0),
    Rule("symbols", "symbols_per_word", high=0.1),
    Rule("stop_words", "n_stop_words", low=2),
    Rule("repeated_lines", "dup_line_share", high=0.3),
    Rule("bullet_lines", "bullet_line_share", high=0.9),
    Rule("ellipsis_lines", "ellipsis_line_share", high=0.3),
    Rule("words_without_letters", "letterless_word_share", high=0.2),
)

#: The rules every corpus must pass whatever else the table holds.
BASE_RULES = ("too_short", "repeated_words")


def measure_text(df: DataFrame, text_col: str, keep: list[str]) -> DataFrame:
    """``keep`` plus one column per measure, computed from ``text_col``.

    A null text counts as empty: all counts are 0 and all shares are 0.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    kept = F.struct(*keep).alias("_row")
    first = df.select(kept, text.alias("_text"), words(text).alias("_w"),
                      F.filter(F.split(text, "\n"), lambda x: x.rlike(WORD)).alias("_lines"))
    n = F.size("_w")
    # Three-word windows as (hash, position), sorted so that equal windows meet.
    grams = F.when(n >= 3, F.sort_array(F.transform(
        F.sequence(F.lit(1), n - 2),
        lambda i: F.struct(F.xxhash64(F.get("_w", i - 1), F.get("_w", i), F.get("_w", i + 1)).alias("h"),
                           i.alias("i")))))
    second = first.select("_row", "_text", "_w", "_lines", grams.alias("_g"))
    twins = F.filter("_g", lambda x, k: F.coalesce(x["h"] == F.get("_g", k - 1)["h"], F.lit(False))
                     | F.coalesce(x["h"] == F.get("_g", k + 1)["h"], F.lit(False)))
    third = second.select("_row", "_text", "_w", "_lines",
                          F.sort_array(F.transform(twins, lambda x: x["i"])).alias("_at"))
    # A repeated window covers three words, fewer where the next one overlaps it.
    covered = F.aggregate(
        F.transform("_at", lambda p, k: F.coalesce(F.least(F.lit(3), F.get("_at", k + 1) - p), F.lit(3))),
        F.lit(0), lambda a, x: a + x)
    n_lines, n_words = F.size("_lines"), F.size("_w")

    def share(count: Column, of: Column) -> Column:
        return F.coalesce(count / F.nullif(of, F.lit(0)), F.lit(0.0))

    counts = third.select(
        "_row",
        n_words.cast("long").alias("n_words"),
        F.length(F.regexp_replace("_text", BLANKS, "")).cast("long").alias("word_chars"),
        (F.length("_text") - F.length(F.translate("_text", "#*$%&|<>", ""))).cast("long").alias("n_symbols"),
        (n_lines - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
        F.size(F.array_intersect(F.split(F.lower("_text"), "[^\\p{L}]+"),
                                 F.array(*map(F.lit, STOP_WORDS)))).alias("n_stop_words"),
        n_lines.alias("n_lines"),
        F.size(F.filter("_lines", lambda x: x.rlike("^\\s*[-*•]\\s"))).alias("n_bullet_lines"),
        F.size(F.filter("_lines", lambda x: x.rlike("(\\.\\.\\.|…)\\s*$"))).alias("n_ellipsis_lines"),
        F.regexp_count("_text", F.lit("(?<![^\\x20\\x09-\\x0D])[^\\x20\\x09-\\x0D\\p{L}]+(?![^\\x20\\x09-\\x0D])"))
        .alias("n_letterless_words"))
    words_, lines_ = F.col("n_words"), F.col("n_lines")
    return counts.select(
        "*",
        share(F.col("n_repeat_words"), words_).alias("repeat_word_share"),
        share(F.col("word_chars"), words_).alias("mean_word_length"),
        share(F.col("n_symbols"), words_).alias("symbols_per_word"),
        share(F.col("n_dup_lines"), lines_).alias("dup_line_share"),
        share(F.col("n_bullet_lines"), lines_).alias("bullet_line_share"),
        share(F.col("n_ellipsis_lines"), lines_).alias("ellipsis_line_share"),
        share(F.col("n_letterless_words"), words_).alias("letterless_word_share"))


def broken(rule: Rule) -> Column:
    value = F.col(rule.measure)
    tests = [value < rule.low] if rule.low is not None else []
    tests += [value > rule.high] if rule.high is not None else []
    return reduce(lambda a, b: a | b, tests, F.lit(False))


def apply_rules(df: DataFrame, text_col: str = "text", keep: list[str] | None = None,
                rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """One row per input row: ``keep`` columns, the measures, and the verdict.

    ``failed_rules`` names every broken rule, ``base_failed`` tells whether one
    of ``BASE_RULES`` is among them, and ``kept`` is true when none is. Null
    and empty texts have no words and therefore fail; repeated rows are judged
    alike; an empty table gives an empty result.
    """
    measured = measure_text(df, text_col, keep or ["doc_id"])
    failed = F.array_compact(F.array(*[F.when(broken(r), F.lit(r.name)) for r in rules]))
    judged = measured.withColumn("failed_rules", failed)
    return judged.select(
        "_row.*", *[c for c in judged.columns if c != "_row"],
        F.arrays_overlap("failed_rules", F.array(*map(F.lit, BASE_RULES))).alias("base_failed"),
        (F.size("failed_rules") == 0).alias("kept"))

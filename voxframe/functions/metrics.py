"""Word-level edit distance as a built-in expression."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from voxframe.functions.arrays import code_point, let


def word_edit_distance(ref_words: Column, hyp_words: Column) -> Column:
    """Unit-cost Levenshtein distance between two arrays of words.

    Each distinct word of the pair is mapped to its own code point above the
    Basic Multilingual Plane, and Spark's ``levenshtein`` (which counts code
    points) compares the two encoded strings. Exact for up to about a million
    distinct words per pair.
    """
    def encode(ws: Column, vocab: Column) -> Column:
        return F.array_join(F.transform(ws, lambda w: code_point(F.array_position(vocab, w) + 65535)), "")

    return let(F.array_distinct(F.concat(ref_words, hyp_words)),
               lambda vocab: F.levenshtein(encode(ref_words, vocab), encode(hyp_words, vocab))).cast("long")


def pooled_rate(errors: Column, ref_words: Column) -> Column:
    """``sum(errors) / sum(ref_words)``, null when there are no reference words."""
    return F.try_divide(F.sum(errors).cast("double"), F.nullif(F.sum(ref_words), F.lit(0)).cast("double"))

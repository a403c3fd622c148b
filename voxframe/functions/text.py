"""Transcript text: cleaning, case, words and character encoding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from voxframe.config import PUNCTUATION, WORD_DELIMITER
from voxframe.functions.arrays import chars


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_punctuation(s: Column | str) -> Column:
    """Delete the eight characters , ? . ! - ; : " (apostrophes stay)."""
    return F.translate(_col(s), PUNCTUATION, "")


def normalize_text(s: Column | str) -> Column:
    """Delete the eight punctuation marks, then lower-case by full Unicode rules.

    Whitespace is kept as it is and no Unicode normalisation is applied, so the
    function is idempotent and hyphenated words fuse (``well-known`` becomes
    ``wellknown``).
    """
    return F.lower(strip_punctuation(s))


def apply_case(s: Column | str, case: str = "keep") -> Column:
    """``keep``, ``lower`` or ``upper`` (Java rules: ``ß`` upper-cases to ``SS``)."""
    c = _col(s)
    if case == "keep":
        return c
    if case == "lower":
        return F.lower(c)
    if case == "upper":
        return F.upper(c)
    raise ValueError("case must be keep, lower or upper")


def words(s: Column | str) -> Column:
    """Maximal runs of non-whitespace (Unicode whitespace); null gives no words."""
    return F.coalesce(F.regexp_extract_all(_col(s), F.lit(r"(?U)\S+"), 0),
                      F.array().cast("array<string>"))


def encode_chars(s: Column | str, token_ids: Column, unk_id: Column) -> Column:
    """Character token ids of a string: space becomes the delimiter, unknown the UNK id.

    ``token_ids`` is a ``MAP<STRING, INT>`` of the vocabulary. Null stays null
    and the empty string gives an empty array. No start or end tokens.
    """
    spaced = F.replace(_col(s), F.lit(" "), F.lit(WORD_DELIMITER))
    return F.transform(chars(spaced),
                       lambda c: F.coalesce(F.try_element_at(token_ids, c), unk_id).cast("int"))


def render_with_vocabulary(s: Column | str, token_ids: Column, unk_text: Column) -> Column:
    """The text a vocabulary can represent: unknown characters become the UNK text.

    Space and the delimiter both become one space, as they decode.
    """
    return F.array_join(
        F.transform(chars(_col(s)),
                    lambda c: F.when((c == " ") | (c == WORD_DELIMITER), F.lit(" "))
                    .when(F.map_contains_key(token_ids, c), c)
                    .otherwise(unk_text)),
        "")

"""Greedy CTC decoding and label-id conversions as built-in expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from voxframe.config import LABEL_IGNORE, WORD_DELIMITER
from voxframe.functions.arrays import let


def argmax_ids(logits: Column) -> Column:
    """Per frame, the 0-based index of the highest score; the first index wins ties."""
    return F.transform(logits, lambda f: (F.array_position(f, F.array_max(f)) - 1).cast("int"))


def collapse_repeats(ids: Column) -> Column:
    """Keep the first of each run of equal adjacent ids."""
    return let(ids, lambda xs: F.filter(xs, lambda x, i: (i == 0) | ~x.eqNullSafe(F.get(xs, i - 1))))


def ids_to_text(ids: Column, tokens: Column) -> Column:
    """Map ids to tokens (``tokens`` indexed by id), delimiter to a space, trim spaces."""
    pieces = F.transform(ids, lambda x: F.get(tokens, x))
    text = F.array_join(F.transform(pieces, lambda t: F.when(t == WORD_DELIMITER, F.lit(" ")).otherwise(t)), "")
    return F.trim(text)


def _drop(ids: Column, drop_ids: list[Column]) -> Column:
    def keep(x: Column) -> Column:
        cond = F.lit(True)
        for d in drop_ids:
            cond = cond & ~x.eqNullSafe(d)
        return cond
    return F.filter(ids, keep)


def ctc_decode(ids: Column, tokens: Column, blank_id: Column,
               special_ids: list[Column] | None = None) -> Column:
    """Collapse repeats, then drop blanks, then map to text.

    ``special_ids`` (for example BOS, EOS and UNK ids) are dropped too when
    given. Consecutive delimiters give consecutive spaces.
    """
    kept = _drop(collapse_repeats(ids), [blank_id] + list(special_ids or []))
    return ids_to_text(kept, tokens)


def decode_labels(ids: Column, tokens: Column, pad_id: Column,
                  special_ids: list[Column] | None = None) -> Column:
    """Label ids to text without collapsing, so double letters survive."""
    kept = _drop(ids, [pad_id, F.lit(LABEL_IGNORE)] + list(special_ids or []))
    return ids_to_text(kept, tokens)


def unmask_labels(ids: Column, pad_id: Column) -> Column:
    """Turn the loss-ignore value -100 back into the pad id."""
    return F.transform(ids, lambda x: F.when(x == LABEL_IGNORE, pad_id).otherwise(x).cast("int"))

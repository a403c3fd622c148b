"""Which word was recognised in place of each reference word."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from voxframe.operators._shipping import ship_by_value


def align(ref: list[str], hyp: list[str]) -> list[tuple[str, str]]:
    """Word pairs of an alignment with the fewest errors, last pair first.

    A dropped reference word is paired with the empty string, and so is an
    added word. Of several best alignments, read from the end, pairing two
    words comes before dropping one and that before adding one.
    """
    number = {w: k for k, w in enumerate(dict.fromkeys(ref + hyp))}
    r, h = (np.array([number[w] for w in ws], np.int64) for ws in (ref, hyp))
    across = np.arange(len(h) + 1)
    cost = np.empty((len(r) + 1, len(h) + 1), np.int32)
    cost[0] = across
    for i in range(1, len(r) + 1):
        row = cost[i - 1] + 1
        row[1:] = np.minimum(row[1:], cost[i - 1, :-1] + (h != r[i - 1]))
        # Added words cost one each, so the best start of a run of them is a running minimum.
        cost[i] = np.minimum.accumulate(row - across) + across
    pairs, i, j = [], len(r), len(h)
    while i or j:
        if i and j and cost[i, j] == cost[i - 1, j - 1] + (r[i - 1] != h[j - 1]):
            i, j = i - 1, j - 1
            pairs.append((ref[i], hyp[j]))
        elif i and cost[i, j] == cost[i - 1, j] + 1:
            i -= 1
            pairs.append((ref[i], ""))
        else:
            j -= 1
            pairs.append(("", hyp[j]))
    return pairs


def word_pairs(ref_words: Column, hyp_words: Column) -> Column:
    """:func:`align` for two columns of word arrays, as an array of (ref_word, hyp_word)."""
    ship_by_value()

    def pairs(refs: pa.Array, hyps: pa.Array) -> pa.Array:
        found = [[{"ref_word": a, "hyp_word": b} for a, b in align(r, h)]
                 for r, h in zip(refs.to_pylist(), hyps.to_pylist())]
        return pa.array(found, pa.list_(pa.struct([("ref_word", pa.string()), ("hyp_word", pa.string())])))

    return F.arrow_udf(pairs, "array<struct<ref_word:string,hyp_word:string>>")(ref_words, hyp_words)

"""Where in its frames each label word is spoken."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from voxframe.operators._shipping import ship_by_value
from voxframe.operators.ctc_lattice import frame_matrix, lattices, log_softmax

WORDS = "array<struct<word_no:int,ids:array<int>,first_frame:int,last_frame:int,confidence:double>>"


def label_words(labels: np.ndarray, delimiter: int | None) -> list[tuple[int, int]]:
    """First and last position of each maximal run of ids other than the delimiter."""
    inside = np.concatenate(([False], labels != (-1 if delimiter is None else delimiter), [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return [(int(a), int(b) - 1) for a, b in zip(edges[::2], edges[1::2])]


def word_times(logits: list[np.ndarray], labels: list[np.ndarray], blanks: list[int],
               delimiters: list[int | None]) -> list[list[dict]]:
    """The words of each utterance on its best frame path; none where no path spells the label."""
    out: list[list[dict]] = [[] for _ in logits]
    scores = [x.astype(np.float64) for x in logits]
    for rows, lattice in lattices(scores, labels, blanks):
        path, total = lattice.best_path()
        for k, i in enumerate(rows):
            if total[k] == -np.inf:
                continue
            states = path[:len(scores[i]), k]
            sure = np.exp(log_softmax(scores[i])[np.arange(len(states)), lattice.ids[k, states]])
            for word_no, (a, b) in enumerate(label_words(labels[i], delimiters[i])):
                first = int(np.searchsorted(states, 2 * a + 1, side="left"))
                last = int(np.searchsorted(states, 2 * b + 1, side="right")) - 1
                out[i].append({"word_no": word_no, "ids": labels[i][a:b + 1].tolist(), "first_frame": first,
                               "last_frame": last, "confidence": float(sure[first:last + 1].mean())})
    return out


def word_times_of(logits: Column, labels: Column, blank: Column, delimiter: Column) -> Column:
    """:func:`word_times` for columns without nulls, but for the delimiter."""
    ship_by_value()

    def times(scores: pa.Array, ids: pa.Array, blanks: pa.Array, delimiters: pa.Array) -> pa.Array:
        found = word_times([frame_matrix(scores, i) for i in range(len(scores))],
                           [np.asarray(y, np.int64) for y in ids.to_pylist()], blanks.to_pylist(),
                           delimiters.to_pylist())
        return pa.array(found, pa.list_(pa.struct([
            ("word_no", pa.int32()), ("ids", pa.list_(pa.int32())), ("first_frame", pa.int32()),
            ("last_frame", pa.int32()), ("confidence", pa.float64())])))

    return F.arrow_udf(times, WORDS)(logits, labels, blank, delimiter)

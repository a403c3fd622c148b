"""CTC negative log-likelihood of frame scores against label ids."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voxframe.operators._shipping import ship_by_value
from voxframe.operators.ctc_lattice import frame_matrix, lattices, log_softmax

ship_by_value()


def ctc_nlls(logits: list[np.ndarray], labels: list[np.ndarray], blanks: list[int]) -> np.ndarray:
    """:func:`ctc_nll` of many utterances."""
    out = np.array([np.inf if len(y) else 0.0 for y in labels])
    scores = [log_softmax(x.astype(np.float64)) if len(x) else x for x in logits]
    for rows, lattice in lattices(scores, labels, blanks):
        out[rows] = -lattice.total()
    return out


def ctc_nll(logits: np.ndarray, labels: np.ndarray, blank: int) -> float:
    """``-ln`` of the total probability of frame paths that collapse to ``labels``.

    Paths collapse repeats and then drop ``blank``. Too few frames give ``inf``.
    """
    return float(ctc_nlls([logits], [labels], [blank])[0])


@F.arrow_udf(T.DoubleType())
def ctc_loss_udf(logits: pa.Array, labels: pa.Array, blank: pa.Array) -> pa.Array:
    """Per row: CTC loss, ``inf`` when infeasible, null when an input is null."""
    rows = [(i, frame_matrix(logits, i), y, b)
            for i, (y, b) in enumerate(zip(labels.to_pylist(), blank.to_pylist()))]
    rows = [r for r in rows if all(x is not None for x in r)]
    out = [None] * len(logits)
    if rows:
        at, scores, ids, blanks = zip(*rows)
        for i, loss in zip(at, ctc_nlls(scores, [np.asarray(y, np.int64) for y in ids], blanks).tolist()):
            out[i] = loss
    return pa.array(out, pa.float64())

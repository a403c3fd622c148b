"""Hard negatives for contrastive training: close rows with another label.

Each anchor's closest rows of its own label are its positives. A row with
another label is a hard negative of a positive if its score lies in a window
below the positive's: close enough to be hard, far enough not to be a
mislabelled match.

Scores come from multiplying blocks of anchors with blocks of rows. A first
pass finds the positives. A second one keeps, of each block, the few best rows
for each window. Both go into one shuffle sorted by anchor, falling score and
id. A task then reads each anchor's rows in that order: a positive opens its
window, and a negative is handed to the windows it falls into until they are
full. Nothing is held but the open windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voxframe.operators._shipping import ship_by_value
from voxframe.session import run_folder

#: Components are multiplied by this and rounded down, so that scores are exact integers.
COMPONENT_SCALE = 256
POSITIVES, NEGATIVES = 5, 3
#: The window of negatives, in percent of the positive's score.
WINDOW = (50, 95)
#: Rows and anchors that meet in one group, and anchors scored at a time.
BLOCK_ROWS, STEP = 8192, 256

PAIRS = "anchor_id long, score long, kind int, other_id long"
FOUND = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows of whole numbers; shorter ones end in zeros."""
    array = vectors.combine_chunks()
    lengths, values = array.value_lengths().to_numpy(), array.flatten().to_numpy().astype(np.float64)
    out = np.zeros((len(array), width))
    out[np.arange(width) < lengths[:, None]] = np.floor(COMPONENT_SCALE * values)
    return out


def _scores(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Inner products. Floats are used where every sum stays exact, else 64-bit integers."""
    bound = np.linalg.norm(anchors, axis=1).max() * np.linalg.norm(rows, axis=1).max() if rows.size else 0
    if bound < 1 << 23:
        return anchors.astype(np.float32) @ rows.astype(np.float32).T
    if bound < 1 << 52:
        return anchors @ rows.T
    return (anchors.astype(np.int64) @ rows.astype(np.int64).T).astype(np.float64)


def _highest(scores: np.ndarray, count: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row and column of each row's ``count`` highest scores; the first column wins a tie.

    Scores found are overwritten with minus infinity, which is never returned.
    """
    every = np.arange(len(scores))
    for _ in range(count):
        column = scores.argmax(axis=1)
        found = np.flatnonzero(scores[every, column] > -np.inf)
        if not len(found):
            return
        yield found, column[found]
        scores[found, column[found]] = -np.inf


def _best_of_block(positives: int, negatives: int, window: tuple[int, int], second_pass: bool):
    """Scores a block of anchors against a block of rows and keeps what can still be chosen."""
    def best(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        found = []
        if anchors.num_rows and rows.num_rows:
            rows = rows.sort_by("id")
            width = max(int(t["vector"].combine_chunks().value_lengths().to_numpy().max()) for t in (anchors, rows))
            queries, matrix = _matrix(anchors["vector"], width), _matrix(rows["vector"], width)
            ids, labels = (rows[c].to_numpy() for c in ("id", "label"))
            own_ids, own_labels = (anchors[c].to_numpy() for c in ("id", "label"))
            for at in range(0, len(queries), STEP):
                part = slice(at, at + STEP)
                scores = _scores(queries[part], matrix)
                same = own_labels[part, None] == labels
                if second_pass:
                    chosen = np.zeros(scores.shape, bool)
                    tops = anchors["scores"].slice(at, STEP).to_pylist()
                    for k in range(positives):
                        top = np.array([t[k] if k < len(t) else -1 for t in tops], np.int64)
                        low, high = -(-window[0] * top // 100), window[1] * top // 100
                        fits = ~same & (scores >= low[:, None]) & (scores <= high[:, None])
                        for row, column in _highest(np.where(fits, scores, -np.inf), negatives):
                            chosen[row, column] = True
                    row, column = np.nonzero(chosen)
                    found.append((own_ids[part][row], scores[row, column], ids[column]))
                else:
                    kept = np.where(same & (own_ids[part, None] != ids), scores, -np.inf)
                    for row, column in _highest(kept, positives):
                        found.append((own_ids[part][row], scores[row, column], ids[column]))
        anchor, score, other = (np.concatenate([f[k] for f in found]).astype(np.int64) if found
                                else np.zeros(0, np.int64) for k in range(3))
        return pa.table({"anchor_id": anchor, "score": score, "kind": np.full(len(anchor), int(second_pass), np.int32),
                         "other_id": other})

    return best


def _open_windows(negatives: int, window: tuple[int, int]):
    """Hands negatives to open windows; rows come sorted by anchor, falling score, kind and id."""
    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, windows = None, []
        for batch in batches:
            found = []
            for anchor, score, kind, other in zip(*(c.to_pylist() for c in batch.columns)):
                if anchor != current:
                    current, windows = anchor, []
                if kind == 0:
                    windows.append([other, score, 0])
                    continue
                for open_window in windows:
                    positive, top, taken = open_window
                    if taken < negatives and window[0] * top <= 100 * score <= window[1] * top:
                        open_window[2] += 1
                        found.append((anchor, positive, taken + 1, other, top, score))
            columns = zip(*found) if found else [[]] * 6
            types = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                             names=[f.split()[0] for f in FOUND.split(", ")])

    return stream


def _blocks(count: int) -> int:
    return max(1, -(-count // BLOCK_ROWS))


def mine_hard_negatives(rows: DataFrame, is_anchor: Column, id_col: str = "vec_id", vector_col: str = "embedding",
                        label_col: str = "label", positives: int = POSITIVES, negatives: int = NEGATIVES,
                        window: tuple[int, int] = WINDOW) -> DataFrame:
    """The hardest negatives for each anchor and each of its closest positives.

    An anchor's positives are the ``positives`` rows of its label with the
    highest scores. For each, the ``negatives`` highest-scored rows of other labels
    within ``window`` percent of its score are returned, ranked from 1. Equal
    scores are ordered by id.

    Ids and labels are whole numbers. Rows with a null id, label or vector, or with a null or
    infinite component or one that is no number, take no part; of rows with the same id one does.
    Vectors of unequal length are compared as if the shorter ended in zeros. Other
    columns are ignored.
    """
    ship_by_value()
    spark, folder = rows.sparkSession, run_folder(rows.sparkSession, "hard_negatives")
    value = F.col(vector_col)
    usable = (F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & value.isNotNull()
              & F.forall(value, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))))
    taken = F.struct(F.col(label_col).cast("long").alias("label"), value.cast("array<double>").alias("vector"),
                     is_anchor.alias("is_anchor"))
    (rows.where(usable).groupBy(F.col(id_col).cast("long").alias("id")).agg(F.min(taken).alias("r"))
     .select("id", "r.*").write.parquet(f"{folder}/rows"))
    rows, anchors = (spark.read.parquet(f"{folder}/rows") for _ in range(2))
    anchors = anchors.where("is_anchor").drop("is_anchor")
    n_rows, n_anchors = _blocks(rows.count()), _blocks(anchors.count())

    def block(count: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(count)).cast("int")

    def every(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    dealt = rows.select("id", "label", "vector", block(n_rows).alias("row_block")).withColumn(
        "anchor_block", every(n_anchors)).groupBy("row_block", "anchor_block")

    def score(queries: DataFrame, second_pass: bool) -> DataFrame:
        met = queries.withColumns({"row_block": every(n_rows), "anchor_block": block(n_anchors)})
        best = _best_of_block(positives, negatives, window, second_pass)
        return met.groupBy("row_block", "anchor_block").cogroup(dealt).applyInArrow(best, PAIRS)

    closest = F.expr("row_number() over (partition by anchor_id order by score desc, other_id)")
    score(anchors, False).withColumn("place", closest).where(F.col("place") <= positives).drop("place").write.parquet(
        f"{folder}/positives")
    found = spark.read.parquet(f"{folder}/positives")
    tops = found.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list("score").alias("scores"))
    candidates = score(anchors.join(tops, "id"), True)
    return (found.unionAll(candidates).repartition("anchor_id")
            .sortWithinPartitions("anchor_id", F.desc("score"), "kind", "other_id")
            .mapInArrow(_open_windows(negatives, window), FOUND))

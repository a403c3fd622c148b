"""Removing every long byte string that already occurred earlier in the corpus.

A suffix array of the corpus would tell which strings repeat, but takes many
times the corpus to build. This job compares hashes of strings that it picks by
their content:

1. Each text keeps pointers to some of its q-grams: those with the smallest
   hash in some window of the wanted length. Equal windows keep equal
   pointers, so no repeated string is missed. Pointers with the same q-gram meet.
2. They are compared by a hash of what surrounds the q-gram, as far as any
   window through it can reach. Where surroundings are equal, all but the first
   pointer are repeats as a whole. Pointers alone with their q-gram are done.
3. Pointers that share a q-gram but not its surroundings are compared by the
   hashes of the single windows through them. Windows that
   step 2 settled are not looked at again.

Every sort is an ordinary distributed one. Groups are streamed, never held.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxframe.operators._shipping import ship_by_value
from voxframe.session import run_folder, write_step

LENGTH = 100
GRAM = 32
#: Bytes handled together in a task; longer texts are cut into overlapping pieces.
BLOCK = 1 << 20

SURROUNDED, OPEN, WINDOW = 1, 2, 3
#: Half of a bucket number; the empty half is compressed away in a shuffle.
_HALF = np.uint64(0xFFFFFFFF << 32)
_NO_ID = -(1 << 63)
_AT_BITS = 40


def _tables(size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Random values of the bytes, and the powers of an odd base with their inverses modulo 2**64."""
    base = 0x9E3779B97F4A7C15
    values = np.random.Generator(np.random.PCG64(5)).integers(1, 1 << 64, 256, dtype=np.uint64, endpoint=False)
    powers = []
    for b in (base, pow(base, -1, 1 << 64)):
        factors = np.full(size, b, np.uint64)
        factors[0] = 1
        powers.append(np.cumprod(factors))
    return values, powers[0], powers[1]


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def _slide(x: np.ndarray, width: int, best: np.ufunc) -> np.ndarray:
    """The best value of every ``width`` neighbours."""
    step = 1
    while 2 * step <= width:
        x = best(x[:-step], x[step:])
        step *= 2
    return best(x[:len(x) - (width - step)], x[width - step:]) if width > step else x


class Block:
    """Pieces of texts laid end to end, with the hashes that the refinement needs.

    ``row`` and ``at`` tell each piece's text and place in it; ``low`` and
    ``high`` its bytes in the block. Windows never reach over a piece's end.
    """

    def __init__(self, pieces: list[tuple[int, int, bytes, int, int]], length: int, gram: int,
                 tables: tuple[np.ndarray, np.ndarray, np.ndarray]):
        self.length, self.gram, self.reach = length, gram, length - gram
        sizes = np.array([len(p[2]) for p in pieces])
        self.high = np.cumsum(sizes)
        self.low = self.high - sizes
        self.row = np.array([p[0] for p in pieces])
        self.at = np.array([p[1] for p in pieces])
        data = np.frombuffer(b"".join(p[2] for p in pieces), np.uint8)
        values, powers, self.inverse = tables
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(values[data] * powers[:len(data)], out=self.sums[1:])
        self.grams = np.maximum(self.identify(np.arange(len(data) - gram + 1), gram), np.uint64(1))
        valid = np.zeros(len(data) - length + 2, np.int32)
        np.add.at(valid, self.low + [p[3] for p in pieces], 1)
        np.add.at(valid, self.low + [p[4] for p in pieces], -1)
        self.least = np.where(np.cumsum(valid[:-1]) > 0, _slide(self.grams, self.reach + 1, np.minimum), 0)
        edge = np.zeros(self.reach, np.uint64)
        chosen = _slide(np.concatenate((edge, self.least, edge)), self.reach + 1, np.maximum) == self.grams
        self.pointers = np.flatnonzero(chosen)

    def identify(self, start: np.ndarray, size: np.ndarray | int) -> np.ndarray:
        return _mix((self.sums[start + size] - self.sums[start]) * self.inverse[start])

    def piece_of(self, place: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.high, place, side="right")

    def surroundings(self) -> np.ndarray:
        """Identifier of the bytes that windows through a pointer can cover, cut at the text's ends."""
        piece = self.piece_of(self.pointers)
        left = np.minimum(self.reach, self.pointers - self.low[piece])
        right = np.minimum(self.length, self.high[piece] - self.pointers)
        own = self.identify(self.pointers - left, left + right)
        return np.maximum(_mix(own + (left * 1009 + right).astype(np.uint64)), np.uint64(1))


def blocks(texts: list[bytes], length: int, gram: int) -> Iterator[Block]:
    # A block ends with the piece that fills it, so it is shorter than two full ones.
    total = sum(len(t) for t in texts if len(t) >= length)
    tables = _tables(min(2 * total, 2 * BLOCK) + 4 * length)
    pieces, held = [], 0
    for row, text in enumerate(texts):
        for start in range(0, len(text) - length + 1, BLOCK):
            low, high = max(0, start - length), min(len(text), start + BLOCK + 2 * length)
            last = min(start + BLOCK, len(text) - length + 1)
            pieces.append((row, low, text[low:high], start - low, last - low))
            held += high - low
            if held >= BLOCK:
                yield Block(pieces, length, gram, tables)
                pieces, held = [], 0
    if pieces:
        yield Block(pieces, length, gram, tables)


def _as_bytes(column: pa.Array) -> list[bytes]:
    return [x or b"" for x in column.cast(pa.binary()).to_pylist()]


def _rows(bucket: np.ndarray, sub: np.ndarray, doc: np.ndarray, at: np.ndarray) -> pa.RecordBatch:
    """Rows for the sort, with repeats inside the batch settled on the spot.

    Only the first of equal (bucket, sub) goes to its bucket; the others are
    known to repeat and travel under a bucket of their own with ``sub`` 0, so
    that a very common string does not fill one task.
    """
    if not len(bucket):
        return pa.RecordBatch.from_arrays([pa.array([], pa.int64())] * 4, names=["bucket", "sub", "doc", "at"])
    order = np.lexsort((at, doc, sub, bucket))
    bucket, sub, doc, at = bucket[order], sub[order], doc[order], at[order]
    same = np.concatenate(([False], (bucket[1:] == bucket[:-1]) & (sub[1:] == sub[:-1])))
    first = np.maximum.accumulate(np.where(same, 0, np.arange(len(same))))
    known = same & ((doc != doc[first]) | (at != at[first]))
    own = _mix(doc.view(np.uint64) * np.uint64(31) + at.astype(np.uint64)) & _HALF
    arrays = (np.where(known, own, bucket).view(np.int64), np.where(known, 0, sub).view(np.int64), doc, at)
    return pa.RecordBatch.from_arrays([pa.array(a) for a in arrays], names=["bucket", "sub", "doc", "at"])


def _pointer_rows(length: int, gram: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc, base = (batch.column(k).to_numpy() for k in (0, 1))
            found = []
            for b in blocks(_as_bytes(batch.column(2)), length, gram):
                piece = b.piece_of(b.pointers)
                row = b.row[piece]
                found.append((b.grams[b.pointers], b.surroundings(), doc[row],
                              base[row] + b.at[piece] + b.pointers - b.low[piece]))
            if found:
                yield _rows(*map(np.concatenate, zip(*found)))

    return rows


def _window_rows(length: int, gram: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Single windows through open pointers, but for those inside settled surroundings."""
        for batch in batches:
            doc, base = (batch.column(k).to_numpy() for k in (0, 1))
            marks = batch.column(3).to_pylist()
            found = []
            for b in blocks(_as_bytes(batch.column(2)), length, gram):
                is_open = np.zeros(len(b.grams), bool)
                settled = np.zeros(len(b.least) + 1, np.int32)
                for k, row in enumerate(b.row):
                    mark = np.array(marks[row], np.int64)
                    place = (mark >> 2) - b.at[k] + b.low[k]
                    inside = (place >= b.low[k]) & (place <= b.high[k] - gram)
                    mark, place = mark[inside] & 3, place[inside]
                    is_open[place[mark == OPEN]] = True
                    place = place[mark == SURROUNDED]
                    first = np.maximum(place - b.reach, b.low[k])
                    last = np.minimum(place, b.high[k] - length)
                    np.add.at(settled, first[last >= first], 1)
                    np.add.at(settled, last[last >= first] + 1, -1)
                through = _slide(np.where(is_open, b.grams, np.uint64((1 << 64) - 1)), b.reach + 1, np.minimum)
                start = np.flatnonzero((through == b.least) & (np.cumsum(settled[:-1]) == 0))
                piece = b.piece_of(start)
                row = b.row[piece]
                # A window is told by 96 bits: its own identifier and half of its bucket.
                found.append((b.least[start] & _HALF, np.maximum(b.identify(start, length), np.uint64(1)), doc[row],
                              base[row] + b.at[piece] + start - b.low[piece]))
            if found:
                yield _rows(*map(np.concatenate, zip(*found)))

    return rows


def _refine(repeat_kind: int, keep_open: bool):
    def refined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Reads sorted (bucket, sub, doc, at); tells repeats, and pointers that stay open."""
        run = None       # first row of the current (bucket, sub), which may have begun in an earlier batch
        waiting = None   # last first row whose successor is not known yet, and whether it is open already

        def out(doc: np.ndarray, at: np.ndarray, kind: int) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(doc), pa.array(at), pa.array(np.full(len(doc), kind, np.int8))], names=["doc", "at", "kind"])

        for batch in batches:
            rows = np.stack([c.to_numpy() for c in batch.columns], axis=1)
            known = rows[:, 1] == 0
            if known.any():
                yield out(rows[known, 2], rows[known, 3], repeat_kind)
                rows = rows[~known]
            if not len(rows):
                continue
            if run is not None:
                rows = np.concatenate((run[None], rows))
            new = np.concatenate(([True], (rows[1:, :2] != rows[:-1, :2]).any(axis=1)))
            first = np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))
            repeated = (rows[:, 2:] != rows[first, 2:]).any(axis=1)
            yield out(rows[repeated, 2], rows[repeated, 3], repeat_kind)
            if keep_open:
                heads = rows[new]
                twin = heads[1:, 0] == heads[:-1, 0]
                left = np.concatenate(([waiting is not None and waiting], twin))
                is_open = left | np.concatenate((twin, [False]))
                yield out(heads[:-1][is_open[:-1], 2], heads[:-1][is_open[:-1], 3], OPEN)
                waiting = bool(left[-1])
            run = rows[first[-1]]
        if keep_open and run is not None and waiting:
            yield out(run[None, 2], run[None, 3], OPEN)

    return refined


def _sorted_buckets(rows: DataFrame, *deal_by: str) -> DataFrame:
    return rows.repartition(*deal_by).sortWithinPartitions("bucket", "sub", "doc", "at")


def remove_repeats(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH,
                   gram: int = GRAM, finish: Callable[[bytes], str] | None = None) -> DataFrame:
    """Cuts each byte that lies in a ``length``-byte string which also starts earlier.

    Earlier means in a document with a smaller id, or further ahead in the
    same one. Strings are judged on the texts as given and never reach over a
    document's end. Columns: the id, ``n_bytes``, ``n_removed``, ``n_spans``
    (removed stretches) and ``kept``: what ``finish`` makes of the remaining
    bytes, by default the text itself.

    Null texts are empty. Null ids come first. Rows that share an id are
    separate documents in a fixed order; fully repeated rows are one document
    and get the same answer each.
    """
    ship_by_value()
    finish = finish or (lambda kept: kept.decode("utf-8", "replace"))
    # Rows with the same id are told apart in the upper bits of a place.
    variant = F.shiftleft(F.pmod(F.xxhash64(text_col), F.lit(1 << 22)), _AT_BITS)
    docs = df.select(F.coalesce(F.col(id_col).cast("long"), F.lit(_NO_ID)).alias("doc"), variant.alias("base"),
                     F.col(text_col).alias("text"), F.col(id_col).alias("id"))
    columns = "bucket long, sub long, doc long, at long"
    folder = run_folder(df.sparkSession, "repeated_bytes")
    pointers = docs.select("doc", "base", "text").where(F.octet_length("text") >= length)
    found = write_step(_sorted_buckets(pointers.mapInArrow(_pointer_rows(length, gram), columns), "bucket")
                       .mapInArrow(_refine(SURROUNDED, True), "doc long, at long, kind byte"), f"{folder}/pointers")

    def per_document(marks: DataFrame) -> DataFrame:
        low = F.col("at").bitwiseAND(F.lit((1 << _AT_BITS) - 1))
        return (marks.select("doc", (F.col("at") - low).alias("base"), (low * 4 + F.col("kind")).alias("mark"))
                .groupBy("doc", "base").agg(F.collect_list("mark").alias("marks")))

    unsettled = per_document(found).where(F.exists("marks", lambda m: m % 4 == OPEN))
    windows = (pointers.join(unsettled, ["doc", "base"]).select("doc", "base", "text", "marks")
               .mapInArrow(_window_rows(length, gram), columns))
    repeats = write_step(_sorted_buckets(windows, "bucket", "sub")
                         .mapInArrow(_refine(WINDOW, False), "doc long, at long, kind byte"), f"{folder}/windows")
    marks = found.where(F.col("kind") != OPEN).unionAll(repeats)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, mark in zip(_as_bytes(batch.column(1)), batch.column(2).to_pylist()):
                kept, at, removed, spans = [], 0, 0, 0
                mark = np.unique(np.array(mark or [], np.int64))
                place, alone = mark >> 2, mark & 3 == WINDOW
                first = np.where(alone, place, np.maximum(place - (length - gram), 0))
                last = np.minimum(place + length, len(text))
                order = np.argsort(first, kind="stable")
                first, last = first[order], np.maximum.accumulate(last[order]) if len(order) else last
                breaks = np.flatnonzero(first[1:] > last[:-1]) + 1
                for a, b in zip(first[np.concatenate(([0], breaks))].tolist() if len(first) else (),
                                last[np.concatenate((breaks - 1, [-1]))].tolist() if len(first) else ()):
                    kept.append(text[at:a])
                    at, removed, spans = b, removed + b - a, spans + 1
                kept.append(text[at:])
                out.append((len(text), removed, spans, finish(b"".join(kept))))
            n, removed, spans, kept = zip(*out) if out else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n, pa.int64()), pa.array(removed, pa.int64()), pa.array(spans, pa.int64()),
                 pa.array(kept, pa.string())], names=[id_col, "n_bytes", "n_removed", "n_spans", "kept"])

    id_type = df.schema[id_col].dataType.simpleString()
    return (docs.join(per_document(marks), ["doc", "base"], "left").select("id", "text", "marks")
            .mapInArrow(cut, f"`{id_col}` {id_type}, n_bytes long, n_removed long, n_spans long, kept string"))


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()

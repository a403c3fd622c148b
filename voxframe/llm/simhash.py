"""Near-duplicate documents by SimHash, found with covering bit masks.

A document's 64-bit fingerprint is the majority vote of its shingles' hashes.
Documents whose fingerprints differ in at most ``radius`` bits are linked,
and linked documents form a group.

Candidates come from a covering family of masks: every bit position gets a
random vector of ``radius + 1`` bits, and each non-zero vector ``v`` makes one
mask of the positions whose vector has an odd number of ones in common with
``v``. For any ``radius`` positions some ``v`` is orthogonal to all of them, so
two fingerprints that differ only there agree under that mask: no link within
the radius is missed.

Only distinct fingerprints take part, and a bucket reports a spanning forest
of its links rather than all pairs, so groups of copies cost one row each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voxframe.llm.components import connected_components
from voxframe.llm.text import ROW_KEY, first_of_key, with_row_key
from voxframe.operators._shipping import ship_by_value
from voxframe.session import checkpoint_dir

SHINGLE_WORDS = 4
RADIUS = 4
SEED = 42


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Majority bits of the XXH64 hashes of all word shingles, repeats included.

    A-Z is lower-cased and words are split at ASCII blanks. A text with fewer
    words than a shingle is one shingle; a text without words gives 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = max(1, len(words) - shingle_words + 1)
    stops = ends[shingle_words - 1:] if len(words) >= shingle_words else ends[-1:]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in zip(starts[:last].tolist(), stops.tolist())),
                         np.uint64, last)
    votes = np.zeros(64, np.int64)
    for at in range(0, last, 1 << 16):
        block = hashes[at:at + (1 << 16)].astype(">u8").view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(block, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > last).tobytes(), "big")


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The SimHash of a text as a signed 64-bit number."""
    ship_by_value()

    def hash_batch(column: pa.Array) -> pa.Array:
        values = np.fromiter((simhash(t.as_py(), shingle_words) for t in column), np.uint64, len(column))
        return pa.array(values.view(np.int64))

    return F.arrow_udf(hash_batch, "long").asNondeterministic()(text)


def covering_masks(radius: int, bits: int = 64, seed: int = 7) -> list[int]:
    """``2 ** (radius + 1) - 1`` masks; any two values within ``radius`` bits agree under one."""
    size = 2 ** (radius + 1)
    vectors = 1 + np.random.Generator(np.random.PCG64(seed)).permutation(bits) % (size - 1)
    return [sum(1 << i for i, v in enumerate(vectors.tolist()) if (v & u).bit_count() & 1)
            for u in range(1, size)]


def forest(values: np.ndarray, radius: int) -> Iterator[tuple[int, int]]:
    """Links that join the distinct ``values`` within ``radius`` bits into their groups.

    A breadth-first walk compares each reached value with those not reached
    yet, so a dense group is used up after few steps and gives one link a value.
    """
    rest = values
    while len(rest) > 1:
        queue, rest = [rest[0]], rest[1:]
        while queue and len(rest):
            value = queue.pop()
            near = np.bitwise_count(rest ^ value) <= radius
            if near.any():
                found, rest = rest[near], rest[~near]
                queue.extend(found)
                yield from ((int(value), int(f)) for f in found)


def _bucket_links(radius: int):
    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Reads rows sorted by bucket; a bucket may run over several batches."""
        keys, values = np.empty((0, 2), np.int64), np.empty(0, np.int64)

        def solve(keys: np.ndarray, values: np.ndarray) -> Iterator[pa.RecordBatch]:
            cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
            cuts = np.concatenate(([0], cuts, [len(values)]))
            found = [pair for k in np.flatnonzero(np.diff(cuts) > 1)
                     for pair in forest(values[cuts[k]:cuts[k + 1]], radius)]
            if found:
                a, b = np.array(found, np.int64).T
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

        for batch in batches:
            columns = [c.to_numpy(zero_copy_only=False).astype(np.int64) for c in batch.columns]
            if not len(columns[0]):
                continue
            keys = np.concatenate((keys, np.stack(columns[:2], axis=1)))
            values = np.concatenate((values, columns[2]))
            open_from = np.flatnonzero((keys != keys[-1]).any(axis=1))
            done = open_from[-1] + 1 if len(open_from) else 0
            yield from solve(keys[:done], values[:done])
            keys, values = keys[done:], values[done:]
        yield from solve(keys, values)

    return links


def fingerprint_links(fingerprints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links (a, b) that connect all fingerprints within ``radius`` bits of each other.

    ``fingerprints`` has one column ``fp`` of distinct signed 64-bit values.
    """
    ship_by_value()
    masks = [m - (1 << 64) if m >> 63 else m for m in covering_masks(radius)]
    table = F.explode(F.array(*[F.struct(F.lit(k).alias("mask"), F.col("fp").bitwiseAND(F.lit(m)).alias("bits"))
                                for k, m in enumerate(masks)]))
    return (fingerprints.select("fp", table.alias("t")).select("t.mask", "t.bits", "fp")
            .repartition("mask", "bits").sortWithinPartitions("mask", "bits", "fp")
            .mapInArrow(_bucket_links(radius), "a long, b long"))


def near_duplicate_groups(df: DataFrame, id_cols: list[str], text_col: str = "text",
                          shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """``id_cols``, ``fp``, ``component`` and ``component_id`` for every row.

    ``component`` names the group by its smallest fingerprint.

    ``component_id`` is the smallest first id column among the rows that can
    be reached over links; null ids are passed over unless a group has no
    other. Texts without words share fingerprint 0 and are linked like any
    others. Repeated rows stay and share their group.
    """
    checkpoint_dir(df.sparkSession)
    marked = df.select(*id_cols, fingerprint(F.col(text_col), shingle_words).alias("fp")).checkpoint()
    values = marked.groupBy("fp").agg(F.min(id_cols[0]).alias("_first")).checkpoint()
    groups = connected_components(fingerprint_links(values.select("fp"), radius))
    members = values.join(groups.withColumnRenamed("node", "fp"), "fp", "left").select(
        "fp", "_first", F.coalesce("component", "fp").alias("component"))
    firsts = members.groupBy("component").agg(F.min("_first").alias("component_id"))
    named = members.join(firsts, "component").select("fp", "component", "component_id")
    return marked.join(named, "fp").select(*id_cols, "fp", "component", "component_id")


def drop_near_duplicates(df: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """The rows of ``df`` with one of each near-duplicate group: that with the smallest id.

    Rows without an id are kept only where a group has no other.
    """
    keyed = with_row_key(df, id_col, text_col)
    groups = near_duplicate_groups(keyed, [id_col, *ROW_KEY], text_col, shingle_words, radius)
    best = F.min(F.struct(F.col(id_col).isNull().alias("no_id"), F.col(id_col).alias("id"), *ROW_KEY))
    chosen = groups.groupBy("component").agg(best.alias("best")).select(*[f"best.{k}" for k in ROW_KEY])
    return first_of_key(keyed.join(chosen, ROW_KEY)).select(df.columns)


def hexadecimal(fp: Column) -> Column:
    return F.lpad(F.lower(F.hex(fp)), 16, "0")

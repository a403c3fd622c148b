"""Language identification with hyperdimensional letter profiles.

Every letter owns a fixed random vector of +1 and -1. A run of three letters
is bound into one vector by permuting and multiplying its letters' vectors; a
text is the sum of its runs, and a language the sum of its texts. A text
belongs to the language whose vector makes the smallest angle with its own.
Only the sums of one vector per language ever leave the executors.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voxframe.operators._shipping import ship_by_value

DIMENSIONS = 512
#: Documents whose vectors are computed together, which bounds a task's memory.
BLOCK_DOCS = 64
BLOCK_CHARS = 400_000
#: Upper bound (in expectation) on the labelled documents a profile is learned from.
MAX_FIT_DOCS = 40_000
UNDETERMINED = "und"
_BREAK = 0


def letter_vector(code: int, dimensions: int) -> np.ndarray:
    """The fixed random vector of a letter; a word break counts as a letter."""
    bits = np.random.Generator(np.random.PCG64(code)).integers(0, 2, dimensions, dtype=np.int8)
    return (2 * bits - 1).astype(np.float32)


def letter_runs(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct three-letter runs of a text (packed code points) and their counts.

    Letters are lower-cased and composed; any stretch of other characters is
    one word break. A text without a letter has no runs.
    """
    none = np.empty(0, np.int64)
    if not text:
        return none, none
    codes = np.frombuffer(unicodedata.normalize("NFC", text).lower().encode("utf-32-le", "replace"), np.uint32)
    seen, at = np.unique(codes, return_inverse=True)
    as_letters = np.array([c if chr(c).isalpha() else _BREAK for c in seen.tolist()], np.int64)
    codes = as_letters[at]
    if not codes.any():
        return none, none
    codes = np.concatenate(([_BREAK], codes, [_BREAK]))
    codes = codes[np.concatenate(([True], (codes[1:] != _BREAK) | (codes[:-1] != _BREAK)))]
    packed = codes[:-2] << 42 | codes[1:-1] << 21 | codes[2:]
    return np.unique(packed, return_counts=True)


def bind(runs: np.ndarray, dimensions: int) -> np.ndarray:
    """One vector per packed run: its letters' vectors, shifted by place and multiplied."""
    parts = [(runs >> shift) & 0x1FFFFF for shift in (42, 21, 0)]
    codes = np.unique(np.concatenate(parts))
    table = np.stack([letter_vector(int(c), dimensions) for c in codes])
    first, second, third = (np.searchsorted(codes, p) for p in parts)
    return np.roll(table, 2, axis=1)[first] * np.roll(table, 1, axis=1)[second] * table[third]


def _blocks(texts: list[str | None]) -> Iterator[list[str | None]]:
    block, chars = [], 0
    for text in texts:
        block.append(text)
        chars += len(text or "")
        if len(block) >= BLOCK_DOCS or chars >= BLOCK_CHARS:
            yield block
            block, chars = [], 0
    if block:
        yield block


def text_vectors(texts: list[str | None], dimensions: int = DIMENSIONS) -> Iterator[np.ndarray]:
    """Unit vectors of texts, block by block; a text without letters gives zeros."""
    for block in _blocks(texts):
        runs = [letter_runs(t) for t in block]
        known = np.unique(np.concatenate([r for r, _ in runs]))
        if not len(known):
            yield np.zeros((len(block), dimensions), np.float32)
            continue
        counts = np.zeros((len(block), len(known)), np.float32)
        for row, (r, n) in enumerate(runs):
            counts[row, np.searchsorted(known, r)] = n
        sums = counts @ bind(known, dimensions)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        yield np.divide(sums, norms, out=np.zeros_like(sums), where=norms > 0)


def learn_profiles(df: DataFrame, text_col: str = "text", lang_col: str = "lang",
                   key: Column | None = None, max_docs: int = MAX_FIT_DOCS,
                   dimensions: int = DIMENSIONS) -> dict[str, np.ndarray]:
    """One unit vector per language of the labelled rows.

    When more than ``max_docs`` rows are labelled, a share of them picked by a
    hash of ``key`` (default: the text) is used, about ``max_docs`` in all.
    Rows with a null text or label teach nothing; no labelled row gives {}.
    """
    ship_by_value()
    labelled = df.select(F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang"),
                         F.xxhash64(key if key is not None else F.col(text_col)).alias("pick"))
    labelled = labelled.where("text is not null and lang is not null")
    share = max_docs / max(1, labelled.count())
    if share < 1:
        labelled = labelled.where(F.pmod("pick", F.lit(1_000_000)) < int(share * 1_000_000))

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = batch["lang"].to_numpy()
            vectors = np.concatenate(list(text_vectors(batch["text"].tolist(), dimensions)) or
                                     [np.zeros((0, dimensions), np.float32)])
            for lang in set(langs):
                sums[lang] = sums.get(lang, 0) + vectors[langs == lang].sum(axis=0, dtype=np.float64)
        for lang, total in sums.items():
            yield pd.DataFrame({"lang": lang, "place": np.arange(dimensions), "value": total})

    sums = (labelled.select("text", "lang").mapInPandas(add_up, "lang string, place int, value double")
            .groupBy("lang", "place").agg(F.sum("value").alias("value")).collect())
    profiles: dict[str, np.ndarray] = {}
    for row in sums:
        profiles.setdefault(row["lang"], np.zeros(dimensions))[row["place"]] = row["value"]
    norms = {lang: float(np.linalg.norm(v)) for lang, v in profiles.items()}
    return {lang: (v / norms[lang]).astype(np.float32) for lang, v in sorted(profiles.items()) if norms[lang]}


def language_of(text: Column, profiles: dict[str, np.ndarray]) -> Column:
    """``struct(lang, score)`` for a text: the nearest language and its cosine, cut to 0..1.

    ``und`` with score 0 stands for null texts, texts without a letter, and
    everything when there are no profiles. Equal cosines go to the language
    that sorts first.
    """
    ship_by_value()
    langs = sorted(profiles)
    matrix = np.stack([profiles[x] for x in langs], axis=1) if langs else None

    def predict(column: pa.Array) -> pa.Array:
        names: list[str] = []
        scores: list[float] = []
        for vectors in text_vectors(column.to_pylist()) if langs else ():
            cosines = np.round(vectors @ matrix, 6)
            best, known = cosines.argmax(axis=1), vectors.any(axis=1)
            names += [langs[b] if k else UNDETERMINED for b, k in zip(best, known)]
            scores += np.where(known, cosines.max(axis=1), 0).clip(0, 1).astype(float).tolist()
        if not langs:
            names, scores = [UNDETERMINED] * len(column), [0.0] * len(column)
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                          names=["lang", "score"])

    return F.arrow_udf(predict, "lang string, score double").asNondeterministic()(text)

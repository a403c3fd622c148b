"""Grouping spelling variants: every word with the frequent word that it misspells.

Two words are near if one inserted, deleted or replaced letter turns one into
the other. Near words are found without comparing all pairs:

* The one error of a pair leaves the letters before it and after it equal. The
  possible places of the error are cut into ranges, and a word joins one bucket
  for each range: that of words with the same letters outside it. A pair is
  reported for the range that holds its first difference, so it counts once.
  Buckets with too many words are cut into smaller ranges, down to one place.
* Within a block of buckets, a bit-sliced index holds for each position and
  letter one bit per word. All words are looked up in it at once, letter by
  letter: one bitset tracks the words without an error so far, two more those with
  one error, in step or shifted by a position.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voxframe.operators._shipping import ship_by_value
from voxframe.session import run_folder

MIN_LETTERS = 7
MIN_COUNT = 2
#: A word is taken for a variant of a near word that is this many times as frequent.
FREQUENCY_RATIO = 10
#: Buckets with more words than this are cut into smaller ones.
BUCKET_WORDS = 1 << 12
#: Small buckets are searched together up to this many words and letters.
BLOCK_WORDS, BLOCK_LETTERS = 1 << 11, 1 << 16

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def letter_runs(docs: DataFrame, text_col: str = "text", keep: list[str] | None = None,
                min_letters: int = MIN_LETTERS) -> DataFrame:
    """One row per word of each text: ``word``, with the columns named in ``keep``.

    A word is a maximal run of Latin letters with A-Z lower-cased. Shorter runs
    are left out; null texts have none.
    """
    runs = F.regexp_extract_all(F.col(text_col), F.lit("[A-Za-z\\u00C0-\\u00FF]{%d,}" % min_letters), F.lit(0))
    return docs.select(*(keep or []), F.explode(runs).alias("word")).withColumn("word", F.translate("word", UPPER, LOWER))


def count_words(occurrences: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """``word`` and ``n`` for the words of ``occurrences`` that are long and frequent enough."""
    return (occurrences.where(F.length("word") >= min_letters).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") >= min_count))


def _bucket(shorter: Column, first: Column, last: Column) -> Column:
    """The bucket of words that agree outside the places ``first`` to ``last``.

    ``shorter`` is the length of the shorter word of the pairs sought.
    """
    word, tail = F.col("word"), shorter - 1 - last
    return F.struct(shorter.alias("shorter"), first.alias("first"), last.alias("last"),
                    F.xxhash64(shorter, first, last, F.substring(word, F.lit(1), first), F.right(word, tail)).alias("key"))


def _halves(shorter: Column, first: Column, last: Column) -> Column:
    middle = F.shiftright(first + last + 1, 1)
    parts = F.array(_bucket(shorter, first, middle - 1), _bucket(shorter, middle, last))
    return F.filter(parts, lambda b: b["first"] <= b["last"])


def _in_buckets(words: DataFrame, folder: str) -> DataFrame:
    """The words with each of their buckets; none has many words unless its range is one place."""
    spark, columns = words.sparkSession, ["word", "n", "shorter", "first", "last", "key"]
    lengths = words.select("word", "n", F.explode(F.array(F.length("word") - 1, F.length("word"))).alias("s")).where("s > 0")
    rows = lengths.select("word", "n", F.explode(_halves(F.col("s"), F.lit(0), F.col("s") - 1)).alias("b")).select(
        "word", "n", "b.*")
    settled, level = None, 0
    while True:
        level += 1
        (rows.where("first < last").groupBy("key").agg(F.count(F.lit(1)).alias("words"))
         .where(F.col("words") > BUCKET_WORDS).select("key").write.parquet(f"{folder}/full-{level}"))
        full = spark.read.parquet(f"{folder}/full-{level}")
        last = full.isEmpty()
        kept = (rows if last else rows.join(full, "key", "left_anti")).select(columns)
        settled = settled.unionAll(kept) if settled else kept
        if last:
            return settled
        halves = _halves(F.col("shorter"), F.col("first"), F.col("last"))
        (rows.join(full, "key", "left_semi").select("word", "n", F.explode(halves).alias("b"))
         .select("word", "n", "b.*").write.parquet(f"{folder}/cut-{level}"))
        rows = spark.read.parquet(f"{folder}/cut-{level}")


def near_pairs(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of rows that are one insertion, deletion or replacement apart, shorter word first.

    ``codes`` holds distinct words as rows of letter numbers, filled up with 0.
    """
    count, width = codes.shape
    letters, numbered = np.unique(codes, return_inverse=True)
    numbered = np.pad(numbered.reshape(count, width) + int(letters[0] != 0), ((0, 0), (0, 1)))
    every = np.arange(len(letters) + 1)[:, None]

    def index(position: int) -> np.ndarray:
        bits = np.zeros((len(every), -(-count // 64) * 64), np.uint8)
        bits[:, :count] = numbered[:, position] == every
        return np.packbits(bits, axis=1).view(np.uint64)

    exact = np.full((count, -(-count // 64)), ~np.uint64(0))
    replaced, longer = np.zeros_like(exact), np.zeros_like(exact)
    here = index(0)
    for position in range(width):
        following, letter = index(position + 1), numbered[:, position]
        same = here[letter]
        longer = (longer | exact) & following[letter]
        replaced = (replaced & same) | (exact & ~same)
        exact &= same
        here = following
    near = (replaced | longer) & ~exact
    rows, cells = np.nonzero(near)
    at, bit = np.nonzero(np.unpackbits(near[rows, cells].view(np.uint8).reshape(-1, 8), axis=1))
    a, b = rows[at], cells[at] * 64 + bit
    size = (codes != 0).sum(axis=1)
    once = b < count
    a, b = a[once], b[once]
    once = (size[a] < size[b]) | ((size[a] == size[b]) & (a < b))
    return a[once], b[once]


def _search(words: np.ndarray, n: np.ndarray, places: np.ndarray) -> pa.RecordBatch | None:
    """For each word with near ones in its buckets: how many, and the most frequent of them.

    ``places`` has the columns key, shorter, first and last.
    """
    codes = words.view(np.uint32).reshape(len(words), -1)
    a, b = near_pairs(codes)
    key, shorter, first, last = places.T
    size = (codes != 0).sum(axis=1)
    together = (key[a] == key[b]) & (shorter[a] == size[a])
    a, b = a[together], b[together]
    differ = np.minimum((codes[a] != codes[b]).argmax(axis=1), size[a] - 1)
    own = (first[a] <= differ) & (differ <= last[a])
    a, b = np.concatenate((a[own], b[own])), np.concatenate((b[own], a[own]))
    if not len(a):
        return None
    order = np.lexsort((words[b], -n[b], a))
    a, b = a[order], b[order]
    starts = np.flatnonzero(np.concatenate(([True], a[1:] != a[:-1])))
    best = b[starts]
    return pa.RecordBatch.from_arrays(
        [pa.array(words[a[starts]].tolist()), pa.array(np.diff(np.append(starts, len(a)))),
         pa.array(-n[best]), pa.array(words[best].tolist())], names=["word", "n_near", "minus_n", "form"])


def _near_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reads rows sorted by bucket; a bucket may run over several batches."""
    rest: pa.Table | None = None

    def search(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        places = np.stack([rows[c].to_numpy() for c in ("key", "shorter", "first", "last")], axis=1).astype(np.int64)
        starts = np.flatnonzero(np.concatenate(([True], (places[1:, 0] != places[:-1, 0]))))
        sizes = np.diff(np.append(starts, len(places)))
        shared = np.repeat(sizes > 1, sizes)
        rows, places = rows.filter(pa.array(shared)), places[shared]
        words, n = rows["word"].to_pylist(), rows["n"].to_numpy()
        at, size, widest = 0, 0, 0
        for count in sizes[sizes > 1].tolist():
            width = int(places[at + size, 1]) + 1
            if size and (size + count > BLOCK_WORDS or (size + count) * max(widest, width) > BLOCK_LETTERS):
                yield from filter(None, [_search(np.array(words[at:at + size]), n[at:at + size], places[at:at + size])])
                at, size, widest = at + size, 0, 0
            size, widest = size + count, max(widest, width)
        if size:
            yield from filter(None, [_search(np.array(words[at:]), n[at:], places[at:])])

    for batch in batches:
        rows = pa.Table.from_batches([batch])
        rest = rows if rest is None else pa.concat_tables([rest, rows])
        if rest.num_rows < BLOCK_WORDS:
            continue
        keys = rest["key"].to_numpy()
        earlier = np.flatnonzero(keys != keys[-1])
        done = int(earlier[-1]) + 1 if len(earlier) else 0
        if done:
            yield from search(rest.slice(0, done))
            rest = rest.slice(done)
    if rest is not None and rest.num_rows:
        yield from search(rest)


def _last_forms(links: DataFrame, folder: str) -> DataFrame:
    """``word`` and ``root``: the end of each chain of forms. Every round doubles the steps taken."""
    spark, level = links.sparkSession, 0
    links = links.select("word", F.col("form").alias("root"))
    while True:
        links.write.parquet(f"{folder}/roots-{level}")
        links = spark.read.parquet(f"{folder}/roots-{level}")
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if links.join(onward, "root", "left_semi").isEmpty():
            return links
        links = links.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
        level += 1


def group_variants(words: DataFrame, ratio: int = FREQUENCY_RATIO) -> DataFrame:
    """The form, root and number of near words of every word.

    ``words`` has distinct ``word``s and their counts ``n``, as from
    :func:`count_words`; other columns are ignored, null and empty words left out.
    ``form`` is the most frequent near word (of equals the first in
    code-point order) if it is at least ``ratio`` times as frequent, else
    null. ``root`` follows forms to the last; it is the word itself if it has
    none. No words give no rows.
    """
    ship_by_value()
    spark, folder = words.sparkSession, run_folder(words.sparkSession, "spelling_variants")
    words.where("word != ''").select("word", F.col("n").cast("long").alias("n")).write.parquet(f"{folder}/words")
    words = spark.read.parquet(f"{folder}/words")
    found = (_in_buckets(words, folder).repartition("key").sortWithinPartitions("shorter", "key")
             .mapInArrow(_near_words, "word string, n_near long, minus_n long, form string")
             .groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct("minus_n", "form")).alias("best")))
    frequent = -F.col("best.minus_n") >= ratio * F.col("n")
    (words.join(found, "word", "left")
     .select("word", F.when(frequent, F.col("best.form")).alias("form"), "n",
             F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
             F.when(frequent, -F.col("best.minus_n")).alias("form_n")).write.parquet(f"{folder}/forms"))
    forms = spark.read.parquet(f"{folder}/forms")
    roots = _last_forms(forms.where("form is not null"), folder)
    return forms.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

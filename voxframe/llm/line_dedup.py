"""Deleting blocks of lines that an earlier document already has.

Documents that share a long passage or a rare line are aligned with patience
diff: lines that occur once in either document and keep their order anchor the
alignment, blocks grow from them over equal neighbours, and the gaps between
blocks are aligned in turn. The blocks are deleted from the later document,
with any further copies of their passages there.

A long line leads to the first document that holds it, and so does a run of
shorter lines that is long as a whole, however many documents hold it. A
document thus has at most a few partners for each line. Short lines that many
documents hold in different company (menus, greetings) bring nobody together;
they still go when they lie inside a common block.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voxframe.llm.text import WORD
from voxframe.operators._shipping import ship_by_value
from voxframe.session import run_folder

#: Lines of at least this many characters, alone or in a run, are a passage of their own.
LONG_CHARS = 100
#: So is a run of this many lines, however short they are.
RUN_LINES = 8
#: A shorter line is rare when it stands between at most this many different pairs of neighbours ...
RARE_PLACES = 10
#: ... or when its places repeat this often on average: its holders are then copies of each other.
COPIES_PER_PLACE = 2


def _longest_rise(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest part of the pairs, sorted by their first place, whose second places rise as well."""
    tops: list[int] = []
    piles: list[int] = []
    back = [-1] * len(pairs)
    for k, (_, theirs) in enumerate(pairs):
        pile = bisect_left(tops, theirs)
        back[k] = piles[pile - 1] if pile else -1
        if pile == len(tops):
            tops.append(theirs)
            piles.append(k)
        else:
            tops[pile], piles[pile] = theirs, k
    out, k = [], piles[-1] if piles else -1
    while k >= 0:
        out.append(pairs[k])
        k = back[k]
    return out[::-1]


def align(ours: dict[int, int], theirs: dict[int, int]) -> dict[int, int]:
    """Places of the later document's lines in common blocks, each with its place in the earlier one.

    Both arguments map places to line hashes. Lines that occur once in both
    anchor the alignment, and blocks grow from them over equal neighbours. The
    gaps between blocks are aligned again by what is unique inside them. Where
    nothing is, equal lines are paired in their order.
    """
    found: dict[int, int] = {}
    gaps = [(sorted(ours), sorted(theirs))]
    while gaps:
        a, b = gaps.pop()
        at, their_at = defaultdict(list), defaultdict(list)
        for k in a:
            at[ours[k]].append(k)
        for k in b:
            their_at[theirs[k]].append(k)
        common = at.keys() & their_at.keys()
        if not common:
            continue
        unique = [h for h in common if len(at[h]) == len(their_at[h]) == 1]
        anchors = _longest_rise(sorted(p for h in unique or common for p in zip(at[h], their_at[h])))
        x_done, y_done = a[0] - 1, b[0] - 1
        for (x, y), (x_end, y_end) in zip(anchors, [*anchors[1:], (a[-1] + 1, b[-1] + 1)]):
            first, last = 0, 1
            while x + first - 1 > x_done and y + first - 1 > y_done and _same(ours, x + first - 1, theirs, y + first - 1):
                first -= 1
            while x + last < x_end and y + last < y_end and _same(ours, x + last, theirs, y + last):
                last += 1
            found.update((x + k, y + k) for k in range(first, last))
            gaps.append((_between(a, x_done, x + first), _between(b, y_done, y + first)))
            x_done, y_done = x + last - 1, y + last - 1
        gaps.append((_between(a, x_done, a[-1] + 1), _between(b, y_done, b[-1] + 1)))
    return found


def _same(ours: dict[int, int], x: int, theirs: dict[int, int], y: int) -> bool:
    return x in ours and ours[x] == theirs.get(y)


def _between(places: list[int], low: int, high: int) -> list[int]:
    return places[bisect_right(places, low):bisect_left(places, high)]


def _passages(lines: dict[int, int], sizes: dict[int, int], step: int) -> Iterator[tuple[range, tuple[int, ...]]]:
    """Each run of neighbouring lines that is just long enough to be a passage, with its hashes."""
    for start in lines:
        end, size = start, 0
        while end in lines and size < LONG_CHARS and abs(end - start) < RUN_LINES:
            size += sizes[lines[end]]
            end += step
        if size >= LONG_CHARS or abs(end - start) == RUN_LINES:
            yield range(start, end, step), tuple(lines[k] for k in range(start, end, step))


def repeated_places(ours: dict[int, int], theirs: dict[int, int], sizes: dict[int, int]) -> list[int]:
    """Places of the later document's lines in common blocks, and in further copies of their passages."""
    found = align(ours, theirs)
    out = set(found)
    if len(found) < len(ours):
        matched = {k: theirs[k] for k in found.values()}
        for step in (1, -1):
            known = {hashes for _, hashes in _passages(matched, sizes, step)}
            out.update(k for places, hashes in _passages(ours, sizes, step) if hashes in known for k in places)
    return sorted(out)


def _run(lines: Column) -> Column:
    """Hash of the first lines that are long together; null when they end before that."""
    start = F.struct(F.lit(0).alias("size"), F.lit(0).alias("n"), F.lit(0).cast("long").alias("h"))
    run = F.aggregate(lines, start, lambda run, line: F.when(run["size"] >= LONG_CHARS, run).otherwise(
        F.struct((run["size"] + line["size"]).alias("size"), (run["n"] + 1).alias("n"),
                 F.xxhash64(run["h"], line["h"]).alias("h"))))
    return F.when((run["size"] >= LONG_CHARS) | (run["n"] == RUN_LINES), run["h"])


def drop_repeated_blocks(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: id, ``n_lines``, ``n_deleted``, ``partners`` and ``kept_text``.

    Only lines with a word count and are compared; blank ones stay. Exact
    copies of an earlier text lose all their lines. ``partners`` are the ids
    of the earlier documents that blocks were found in. Null texts have no
    lines and stay null; a null id sorts first; rows that share an id and a
    text are one document.
    """
    ship_by_value()
    spark = df.sparkSession
    folder = run_folder(spark, "line_dedup")
    # An id and a text hash name a document and give its place in the order.
    doc = F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"))
    texts = df.select(doc.alias("doc"), F.col(text_col).alias("text"))
    leaders = texts.groupBy(F.sha2("text", 256).alias("digest")).agg(F.min("doc").alias("leader"))
    lines = (texts.select("doc", F.posexplode(F.split("text", "\n")).alias("place", "line")).where(F.col("line").rlike(WORD))
             .select("doc", "place", F.xxhash64("line").alias("h"), F.length("line").alias("size")))
    # Copies are settled by their leader, so only leaders' lines are compared.
    lines = lines.join(leaders.where("digest is not null").select(F.col("leader").alias("doc")), "doc", "left_semi")
    order = Window.partitionBy("doc").orderBy("place")
    near = F.collect_list(F.struct("size", "h"))
    after, before = near.over(order.rowsBetween(0, RUN_LINES - 1)), near.over(order.rowsBetween(1 - RUN_LINES, 0))
    (lines.distinct()
     .withColumn("between", F.xxhash64(F.lag("h").over(order), F.lit(0), F.lead("h").over(order))).withColumn("line_no", F.row_number().over(order))
     .withColumn("after", after).withColumn("before", before).withColumn("long", F.col("size") >= LONG_CHARS)
     .withColumn("runs", F.when(~F.col("long"), F.array_compact(F.array(_run(F.col("after")), _run(F.reverse("before"))))))
     .groupBy("doc", "h", "size", "long")
     .agg(F.collect_list(F.struct("line_no", "place", "between", "runs")).alias("at"))
     .write.parquet(f"{folder}/lines"))
    lines = spark.read.parquet(f"{folder}/lines")

    places = lines.select("doc", "h", "long", F.explode("at.between").alias("between")).groupBy("h", "between").agg(F.count(F.lit(1)).alias("n"), F.min("doc").alias("first"),
                                               F.max("long").alias("long"))
    leading = (places.groupBy("h")
               .agg(F.count(F.lit(1)).alias("n_places"), F.sum("n").alias("n"), F.min("first").alias("first"),
                    F.max("long").alias("long"))
               .where((F.col("n") > 1) & (F.col("long") | (F.col("n_places") <= RARE_PLACES)
                                          | (F.col("n_places") * COPIES_PER_PLACE <= F.col("n"))))
               .select("h", "first"))
    runs = lines.select("doc", F.explode(F.flatten(F.filter("at.runs", lambda r: r.isNotNull()))).alias("run"))
    shared_runs = runs.groupBy("run").agg(F.min("doc").alias("first"), F.max("doc").alias("last")).where("first < last")
    partners = (lines.join(leading, "h").select("doc", "first").unionByName(runs.join(shared_runs, "run").select("doc", "first"))
                .where("first < doc").select("doc", F.col("first").alias("other")).distinct())
    theirs = lines.select(F.col("doc").alias("other"), "h", F.col("at.line_no").alias("theirs"))
    common = (partners.join(lines.select("doc", "h", "size", F.col("at.line_no").alias("ours"), F.col("at.place").alias("places")),
                            "doc").join(theirs, ["other", "h"])
              .groupBy("doc", "other").agg(F.collect_list(F.struct("h", "size", "ours", "places", "theirs")).alias("lines")))

    def blocks(column: pa.Array) -> pa.Array:
        out = []
        for lines in column.to_pylist():
            place = {k: p for x in lines for k, p in zip(x["ours"], x["places"])}
            ours, theirs = ({k: x["h"] for x in lines for k in x[side]} for side in ("ours", "theirs"))
            out.append([place[k] for k in repeated_places(ours, theirs, {x["h"]: x["size"] for x in lines})])
        return pa.array(out, pa.list_(pa.int32()))

    found = (common.select("doc", "other", F.arrow_udf(blocks, "array<int>").asNondeterministic()("lines").alias("places"))
             .where(F.size("places") > 0).groupBy("doc")
             .agg(F.array_distinct(F.flatten(F.collect_list("places"))).alias("places"),
                  F.array_sort(F.collect_set("other.id")).alias("partners")))

    # Verdicts are put together first, so that the texts are shuffled only once.
    verdicts = (texts.select("doc", F.sha2("text", 256).alias("digest")).distinct()
                .join(leaders, "digest").select("doc", "leader").join(found, "doc", "left"))
    keyed = texts.join(verdicts, "doc", "left")
    nobody = F.array().cast(df.select(F.array(id_col)).schema[0].dataType)
    copy = F.coalesce(F.col("leader") != F.col("doc"), F.lit(False))
    split = F.split("text", "\n")
    counted = F.size(F.filter(split, lambda x: x.rlike(WORD)))
    kept = F.when(copy, F.lit("")).when(F.col("places").isNull(), F.col("text")).otherwise(
        F.array_join(F.filter(split, lambda _, k: ~F.array_contains("places", k)), "\n"))
    return keyed.select(
        F.col("doc.id").alias(id_col), F.when(F.col("text").isNull(), 0).otherwise(counted).alias("n_lines"),
        F.when(copy, counted).otherwise(F.coalesce(F.size("places"), F.lit(0))).alias("n_deleted"),
        F.when(copy, F.array("leader.id")).otherwise(F.coalesce("partners", nobody)).alias("partners"), kept.alias("kept_text"))

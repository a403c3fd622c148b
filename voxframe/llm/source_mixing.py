"""Mixing sources to target weights by entropy balancing.

Among all document rates that give every source its target number of words,
the ones closest to "each document once" (in relative entropy) are
exponentially tilted: ``rate = min(cap, exp(multiplier * size / mean size))``.
The multipliers solve a convex dual problem. Newton steps do so; each step is
one distributed aggregate over (source, size) counts. Rates are then rounded
into whole copies so that the error never adds up over a source.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voxframe.operators._shipping import ship_by_value
from voxframe.operators.ordering import number_within
from voxframe.session import checkpoint_dir

WEIGHTS = (5.0, 2.0, 1.0)
MAX_COPIES = 3
TOLERANCE = 1e-4
MAX_STEPS = 60
#: Stands for an infinite multiplier: every document reaches the cap.
_ALL_IN = 1e9


def share_out(sizes: list[int], weights: list[float], cap: float = MAX_COPIES) -> list[float]:
    """Targets that split the sum of ``sizes`` by weight, none above ``cap`` times its size.

    What a capped source cannot take is shared among the others by weight.
    """
    targets, left, open_ = [0.0] * len(sizes), float(sum(sizes)), set(range(len(sizes)))
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = {i for i in open_ if unit * weights[i] > cap * sizes[i]}
        for i in full or open_:
            targets[i] = cap * sizes[i] if full else unit * weights[i]
        if not full:
            break
        left -= sum(targets[i] for i in full)
        open_ -= full
    return targets


def _rate(multiplier: Column, size: Column, mean: Column, cap: float) -> Column:
    return F.least(F.lit(float(cap)), F.exp(F.least(F.lit(50.0), multiplier * size / mean)))


def solve_multipliers(cells: DataFrame, sizes: list[int], counts: list[int], targets: list[float],
                      cap: float = MAX_COPIES) -> list[float]:
    """One multiplier per source by safeguarded Newton steps on the dual.

    ``cells`` has ``source_no``, ``size`` and ``n`` (documents of that size).
    A step that leaves the interval known to hold the solution is replaced
    by its middle.
    """
    spark = cells.sparkSession
    means = [s / c if s else 1.0 for s, c in zip(sizes, counts)]
    at = [_ALL_IN if t >= cap * s * (1 - 1e-9) else math.log(t / s) for s, t in zip(sizes, targets)]
    low, high = [-1e4] * len(at), [1e7] * len(at)
    todo = [i for i, m in enumerate(at) if m != _ALL_IN and sizes[i]]
    for _ in range(MAX_STEPS):
        if not todo:
            break
        now = spark.createDataFrame([(i, float(at[i]), means[i]) for i in todo], "source_no int, m double, mean double")
        rate = _rate(F.col("m"), F.col("size"), F.col("mean"), cap)
        mass = F.col("n") * F.col("size") * rate
        slope = F.when(rate < cap, mass * F.col("size") / F.col("mean")).otherwise(0.0)
        sums = (cells.join(F.broadcast(now), "source_no").groupBy("source_no")
                .agg(F.sum(mass).alias("mass"), F.sum(slope).alias("slope")).collect())
        for row in sums:
            i = row["source_no"]
            gap = row["mass"] - targets[i]
            if abs(gap) <= TOLERANCE * targets[i] or high[i] - low[i] < 1e-12 * max(1, abs(at[i])):
                todo.remove(i)
                continue
            low[i], high[i] = (low[i], at[i]) if gap > 0 else (at[i], high[i])
            step = at[i] - gap / row["slope"] if row["slope"] > 0 else math.inf
            middle = (low[i] + high[i]) / 2 if low[i] > -1e4 and high[i] < 1e7 else 2 * at[i] + (1 if gap < 0 else -1)
            at[i] = step if low[i] < step < high[i] else middle
    return at


def _round_cells(cap: int):
    def rounded(cells: pd.DataFrame) -> pd.DataFrame:
        """How many documents of each size get one copy more than ``base``, largest size first."""
        cells = cells.sort_values("size", ascending=False)
        extra, carry = [], 0.0
        for size, n, base, more in zip(cells["size"], cells["n"], cells["base"], cells["more"]):
            wanted = more * size + carry
            k = int(np.clip(round(wanted / size), 0, n if base < cap else 0)) if size else 0
            carry = wanted - k * size
            extra.append(k)
        return cells.assign(extra=extra)[["source_no", "size", "base", "extra"]]

    return rounded


def mix_sources(df: DataFrame, id_cols: list[str], size: Column, source_col: str = "source",
                weights: tuple[float, ...] = WEIGHTS, max_copies: int = MAX_COPIES) -> DataFrame:
    """``id_cols``, ``size``, ``source_size``, ``target`` and ``copies`` for every row.

    Sources, ordered by code point with null last, take ``weights`` in turn.
    Only one row per source reaches the driver. Rows of one size and source
    are told apart by a hash of their ids, so reruns agree. Documents without
    words get a rate but add nothing; a table without words has targets of 0;
    an empty table gives an empty result.
    """
    ship_by_value()
    checkpoint_dir(df.sparkSession)
    spark = df.sparkSession
    rows = df.select(F.struct(*id_cols).alias("id"), F.col(source_col).cast("string").alias("source"),
                     F.coalesce(size, F.lit(0)).cast("long").alias("size")).checkpoint()
    totals = rows.groupBy("source").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("n")).collect()
    totals.sort(key=lambda r: (r["source"] is None, r["source"] or ""))
    sizes, counts = [r["size"] for r in totals], [r["n"] for r in totals]
    targets = share_out(sizes, [weights[i % len(weights)] for i in range(len(sizes))], max_copies)
    sources = spark.createDataFrame(
        [(i, r["source"], sizes[i], float(targets[i])) for i, r in enumerate(totals)],
        "source_no int, source string, source_size long, target double")
    rows = rows.join(F.broadcast(sources), rows["source"].eqNullSafe(sources["source"])).drop("source")
    cells = rows.groupBy("source_no", "size").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    # A source without words has nothing to solve: its target is 0.
    solved = solve_multipliers(cells, sizes, counts, [max(t, 1e-9) for t in targets], max_copies) if any(sizes) else []
    tilt = spark.createDataFrame([(i, float(m), sizes[i] / counts[i] or 1.0) for i, m in enumerate(solved)],
                                 "source_no int, m double, mean double")
    rate = _rate(F.col("m"), F.col("size"), F.col("mean"), max_copies)
    plan = (cells.join(F.broadcast(tilt), "source_no").withColumn("rate", rate)
            .withColumn("base", F.floor(F.col("rate") + 1e-9).cast("int"))
            .select("source_no", "size", "n", "base",
                    (F.col("n") * F.greatest(F.lit(0.0), F.col("rate") - F.col("base"))).alias("more"))
            .groupBy("source_no").applyInPandas(_round_cells(max_copies),
                                                "source_no int, size long, base int, extra long"))
    order = F.xxhash64("id")
    numbered = number_within(rows.withColumn("_order", order), ["source_no", "size"], ["_order", "id"], "_number")
    return (numbered.join(plan, ["source_no", "size"], "left")
            .select("id.*", "size", "source_size", "target",
                    F.coalesce(F.col("base") + (F.col("_number") < F.col("extra")).cast("int"), F.lit(1))
                    .alias("copies")))

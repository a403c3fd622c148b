"""First-N, seeded samples without replacement, and independent draws with replacement."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voxframe.config import DEFAULT_SEED
from voxframe.functions.hashing import hex_prefix_int, seeded_key


def take_first(lines: DataFrame, limits: dict[str, int], order_col: str = "line_no",
               split_col: str = "split") -> DataFrame:
    """The ``limits[split]`` lines with the smallest ``order_col`` in each split.

    Splits missing from ``limits`` contribute nothing. The filter holds a
    literal bound (the largest limit) beside the per-split one, so Spark
    plans a group limit before the shuffle: each task ships at most that
    many rows per split, and no task receives a whole split.
    """
    if not limits:
        return lines.limit(0)
    limit_col = F.coalesce(*[F.when(F.col(split_col) == s, F.lit(n)) for s, n in limits.items()], F.lit(0))
    w = Window.partitionBy(split_col).orderBy(F.col(order_col))
    kept = lines.where(F.col(split_col).isin(list(limits)))
    ranked = kept.withColumn("_rank", F.row_number().over(w))
    bound = F.lit(max(limits.values()))
    return ranked.where((F.col("_rank") <= bound) & (F.col("_rank") <= limit_col)).drop("_rank")


def sample_rows(lines: DataFrame, n: int = 5, seed: int = DEFAULT_SEED,
                split_col: str = "split", key_col: str = "line_no") -> DataFrame:
    """Per split, the ``n`` lines with the smallest md5 of ``seed:split:key``.

    The order depends only on the seed and the keys, never on partitioning.
    """
    key = seeded_key(seed, F.col(split_col), F.col(key_col))
    w = Window.partitionBy(split_col).orderBy(key, F.col(key_col))
    return (lines.withColumn("_rank", F.row_number().over(w))
            .where(F.col("_rank") <= n).drop("_rank"))


def values_at(df: DataFrame, column: str, ranks: list[int], bins: int = 1024) -> dict[int, int]:
    """The whole numbers at the given 0-based positions of a sorted column, without sorting it.

    Each pass counts values in up to ``bins`` equal steps around each position and
    narrows down to the step that holds it. Only counts reach Spark's driver.
    """
    least, most = df.agg(F.min(column), F.max(column)).first()
    spans = {rank: (least, most, rank) for rank in ranks}
    found = {}
    while spans:
        searched = sorted({(low, high) for low, high, _ in spans.values()})
        steps = {(low, high): (high - low) // bins + 1 for low, high in searched}
        value = F.col(column)
        place = F.coalesce(*[F.when(value.between(low, high), F.struct(
            F.lit(k).alias("span"), F.floor((value - low) / steps[low, high]).cast("long").alias("step")))
            for k, (low, high) in enumerate(searched)])
        counts = {}
        for row in df.select(place.alias("p")).where("p is not null").groupBy("p").count().orderBy("p").collect():
            counts.setdefault(searched[row["p"]["span"]], []).append((row["p"]["step"], row["count"]))
        narrower = {}
        for rank, (low, high, left) in spans.items():
            for step, count in counts[low, high]:
                if left < count:
                    break
                left -= count
            width = steps[low, high]
            if width == 1:
                found[rank] = low + step
            else:
                narrower[rank] = (low + step * width, min(high, low + (step + 1) * width - 1), left)
        spans = narrower
    return found


def sample_with_replacement(lines: DataFrame, k: int = 5, seed: int = DEFAULT_SEED,
                            order_col: str = "line_no") -> DataFrame:
    """``k`` independent one-line draws; draw ``d`` takes line ``h(seed:d) mod m``.

    Lines count as numbered ``0..m-1`` by ``order_col``, a whole number that no two
    lines share. A line may be drawn more than once.
    """
    spark, total = lines.sparkSession, lines.count()
    number = F.pmod(hex_prefix_int(seeded_key(seed, F.col("draw"))), F.lit(max(total, 1)))
    draws = spark.range(k if total else 0).select(F.col("id").cast("int").alias("draw")).select("draw", number.alias("n")).collect()
    at = values_at(lines, order_col, sorted({d["n"] for d in draws})) if draws else {}
    drawn = spark.createDataFrame([(at[d["n"]], d["draw"]) for d in draws], f"{order_col} long, draw int")
    return lines.join(F.broadcast(drawn), order_col)

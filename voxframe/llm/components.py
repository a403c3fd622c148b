"""Connected components of a large graph by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxframe.session import checkpoint_dir


def _toward_smallest(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Links neighbours of each node with the smallest node of its neighbourhood.

    With ``larger_only`` only neighbours larger than the node are moved,
    otherwise only smaller ones and the node itself. Both keep the components.
    """
    if larger_only:
        arcs = edges.select("a", "b").unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = arcs.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        moved = arcs.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        arcs = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        least = arcs.groupBy("a").agg(F.min("b").alias("m"))
        moved = (arcs.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .unionAll(least.select("a", F.col("m").alias("b"))))
    return moved.where("a != b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest member) for every node with a link.

    ``edges`` has two columns ``a`` and ``b`` of the same ordered type. The
    links are contracted until each points straight at the smallest node of
    its component; every round is checkpointed, so a lost executor costs one
    round. Loops are ignored and an empty graph gives an empty result.
    """
    checkpoint_dir(edges.sparkSession)
    edges = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges = edges.distinct().checkpoint()
    state = None
    while True:
        seen = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.xxhash64("b", "a") % 1_000_003)).first()
        if seen == state or not seen[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        state = seen
        edges = _toward_smallest(_toward_smallest(edges, True), False).checkpoint()

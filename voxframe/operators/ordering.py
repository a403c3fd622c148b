"""Dense row numbering within groups, without a single-task window.

``row_number()`` over ``Window.partitionBy(group)`` sends a whole group to one
task, which fails when a group (a split, an epoch) is most of the corpus.
Here rows are range-partitioned on ``(group, order)``, numbered locally in
each partition, and shifted by the counts of the earlier partitions. The
offset table has as many rows as there are partitions and groups. It is
broadcast when those are few, and joined by a shuffle when groups are many. The
range-partitioned rows are checkpointed once, so both passes over them see
the same partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voxframe.session import checkpoint_dir

#: Offset tables of more rows than this (a few MB) are not broadcast.
MAX_BROADCAST_ROWS = 50_000


def number_within(df: DataFrame, group_cols: list[str], order_cols: list[Column | str],
                  name: str = "number", num_partitions: int | None = None) -> DataFrame:
    """Add ``name``: the 0-based position of each row in its group by ``order_cols``.

    ``order_cols`` must order rows totally within a group (add a unique key as
    the last column); the numbering is then independent of the input
    partitioning and stable under task retries.
    """
    spark = df.sparkSession
    if num_partitions is None:
        num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    orders = [F.col(c) if isinstance(c, str) else c for c in order_cols]
    keys = [F.col(g) for g in group_cols] + orders
    # The tagged rows are checkpointed: the counts and the numbering below
    # must see the same range partitioning, and two separately planned
    # range shuffles may sample different partition bounds.
    checkpoint_dir(spark)
    tagged = (df.repartitionByRange(num_partitions, *keys)
              .sortWithinPartitions(*keys)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_mid", F.monotonically_increasing_id())
              .checkpoint())
    # Rows of one group inside a partition are contiguous, so the local
    # position is the distance from the group's first id in that partition.
    counts = (tagged.groupBy("_part", *group_cols)
              .agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first")).checkpoint())
    before = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
               .select("_part", *group_cols, "_offset", "_first"))
    few = counts.count() <= MAX_BROADCAST_ROWS
    numbered = tagged.join(F.broadcast(offsets) if few else offsets.hint("merge"), ["_part", *group_cols])
    return (numbered.withColumn(name, (F.col("_offset") + (F.col("_mid") - F.col("_first"))).cast("long"))
            .drop("_part", "_mid", "_offset", "_first"))

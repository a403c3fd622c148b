"""Latest row per key, with redelivered copies counted once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: list[str], order_cols: list[str],
                   value_cols: list[str] | None = None) -> DataFrame:
    """One row per ``keys``: the row with the largest ``order_cols`` (compared in order).

    A grouped ``max_by`` aggregates partially on the map side, so a key that
    is redelivered many times (or a hot key) ships one row per map task.
    """
    value_cols = value_cols or [c for c in df.columns if c not in keys]
    packed = F.struct(*[F.col(c) for c in value_cols])
    order = F.struct(*[F.col(c) for c in order_cols])
    return (df.groupBy(*keys).agg(F.max_by(packed, order).alias("_v"))
            .select(*keys, *[F.col("_v")[c].alias(c) for c in value_cols]))

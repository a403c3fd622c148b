"""Seeded, partitioning-independent orderings and draws."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seeded_key(seed: int, *parts: Column | str) -> Column:
    """md5 hex of ``seed:part1:part2...``; sorting by it is a seeded shuffle."""
    cols = [F.lit(str(seed))] + [F.col(p).cast("string") if isinstance(p, str) else p.cast("string") for p in parts]
    return F.md5(F.concat_ws(":", *cols))


def hex_prefix_int(hex_digest: Column, digits: int = 15) -> Column:
    """The first ``digits`` hex digits as a non-negative BIGINT (15 digits fit)."""
    return F.conv(F.substring(hex_digest, 1, digits), 16, 10).cast("long")


def unit_interval(hex_digest: Column) -> Column:
    """A uniform number in [0, 1) from a hex digest."""
    return hex_prefix_int(hex_digest).cast("double") / float(1 << 60)

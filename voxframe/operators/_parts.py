"""Python steps on clips whose memory doesn't grow with the number of clips in a batch.

Spark hands a worker thousands of clips at once. Their decoded samples take
many times the room, so results go back in parts, as soon as they reach a set size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import functions as F

#: Bytes of results that a worker gathers before it hands them back.
PART_BYTES = 8 << 20


def in_parts(start: Callable[[], Callable[[pa.Scalar], Any]], pack: Callable[[list], pa.Array],
             size: Callable[[Any], int], return_type):
    """A UDF of one column. ``start`` runs once per task and gives the function for single values.

    ``pack`` turns its results into an array, and ``size`` tells the bytes of one.
    The UDF is marked non-deterministic so the optimizer never copies the call
    into both a filter and a projection: each value is worked on exactly once.
    """
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        one = start()
        for batch in batches:
            held, room = [], PART_BYTES
            for value in batch:
                held.append(one(value))
                room -= size(held[-1])
                if room <= 0:
                    yield pack(held)
                    held, room = [], PART_BYTES
            if held:
                yield pack(held)

    return F.arrow_udf(run, return_type).asNondeterministic()


def pack_bytes(values: list[bytes | None]) -> pa.Array:
    return pa.array(values, pa.binary())


def count_bytes(value: bytes | None) -> int:
    return len(value or b"")

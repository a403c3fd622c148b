"""Small helpers for array expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and use it inside ``body``.

    Catalyst may copy a derived expression into every evaluation of a lambda
    that refers to it, which makes per-element work quadratic. Binding the
    value to a lambda variable of a one-element ``transform`` avoids that.
    """
    return F.get(F.transform(F.array(value), body), 0)


def code_point(n: Column) -> Column:
    """The one-character string of Unicode code point ``n`` (any plane)."""
    return F.decode(F.unhex(F.lpad(F.hex(n), 8, "0")), "UTF-32")


def chars(s: Column) -> Column:
    """The code points of a string as an array of one-character strings."""
    return F.regexp_extract_all(s, F.lit("(?s)."), 0)


def float_zeros(n: Column) -> Column:
    """An ``ARRAY<FLOAT>`` of ``n`` zeros (a bare 0.0 would widen to double)."""
    return F.array_repeat(F.lit(0.0).cast("float"), F.greatest(n, F.lit(0)).cast("int"))


def int_fill(value: int, n: Column) -> Column:
    """An ``ARRAY<INT>`` of ``n`` copies of ``value``."""
    return F.array_repeat(F.lit(value).cast("int"), F.greatest(n, F.lit(0)).cast("int"))

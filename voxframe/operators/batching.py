"""Batch plans and padding for an outside trainer.

Batches are planned on keys and lengths only; waveforms are joined to their
plan once, at the end. Fixed-size batches number rows with the distributed
numbering of :mod:`voxframe.operators.ordering`; length grouping ranks rows
inside mega-batches, which hold a bounded number of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voxframe.config import DEFAULT_SEED
from voxframe.functions.arrays import float_zeros, int_fill
from voxframe.functions.hashing import seeded_key
from voxframe.operators.ordering import number_within


def assign_batches(keys: DataFrame, batch_size: int = 8, epochs: int = 1, seed: int = DEFAULT_SEED,
                   shuffle: bool | None = None, split_col: str = "split", key_col: str = "line_no",
                   carry: tuple[str, ...] = ()) -> DataFrame:
    """``(split, epoch, line_no, batch, pos)`` for every row and epoch.

    Within a split and epoch rows are ordered by ``md5(seed:epoch:split:line_no)``
    when shuffling (the default for ``train`` only) or by ``line_no``; row
    ``i`` goes to batch ``i div batch_size`` at position ``i mod batch_size``.
    Epochs are numbered from 0 and each gets its own shuffle. ``carry``
    names small columns (such as a length) to keep beside the keys.
    """
    k = keys.select(split_col, key_col, *carry).withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), F.lit(epochs - 1))))
    shuffled = (F.col(split_col) == "train") if shuffle is None else F.lit(bool(shuffle))
    k = k.withColumn("_key", F.when(shuffled, seeded_key(seed, F.col("epoch"), F.col(split_col), F.col(key_col)))
                     .otherwise(F.lit("")))
    numbered = number_within(k, [split_col, "epoch"], ["_key", key_col], name="_i")
    return numbered.select(split_col, F.col("epoch").cast("int"), key_col,
                           F.floor(F.col("_i") / batch_size).cast("long").alias("batch"),
                           F.pmod(F.col("_i"), F.lit(batch_size)).cast("int").alias("pos"), *carry)


def group_by_length(lengths: DataFrame, batch_size: int = 4, mega: int | None = None,
                    seed: int = DEFAULT_SEED, key_col: str = "line_no", length_col: str = "length") -> DataFrame:
    """Length-grouped batches: shuffle, cut mega-batches, sort longest first, cut batches.

    Rows are numbered by ``md5(seed:line_no)``; ``mega_batch = i div mega``.
    Inside a mega-batch rows rank by length descending, then key, and every
    ``batch_size`` ranks form a batch. Only the last mega-batch can be short,
    so batch ids are ``mega_batch * ceil(mega / batch_size) + rank div batch_size``.
    """
    mega = mega or batch_size * 50
    per_mega = -(-mega // batch_size)
    k = lengths.select(key_col, length_col).withColumn("_g", F.lit(0))
    numbered = number_within(k.withColumn("_key", seeded_key(seed, F.col(key_col))), ["_g"], ["_key", key_col],
                             name="_i")
    m = numbered.withColumn("mega_batch", F.floor(F.col("_i") / mega).cast("long"))
    w = Window.partitionBy("mega_batch").orderBy(F.desc(length_col), F.asc(key_col))
    ranked = m.withColumn("_r", F.row_number().over(w) - 1)
    return ranked.select(key_col, "mega_batch",
                         (F.col("mega_batch") * per_mega + F.floor(F.col("_r") / batch_size)).cast("long").alias("batch"),
                         F.pmod(F.col("_r"), F.lit(batch_size)).cast("int").alias("pos"),
                         F.col(length_col).cast("int").alias("length"))


def batch_maxima(plan: DataFrame, lengths: DataFrame, batch_cols: list[str], join_cols: list[str],
                 length_col: str = "n") -> DataFrame:
    """The plan with each row's length and its batch's longest length.

    The window covers one batch (at most ``batch_size`` rows of keys).
    """
    joined = plan.join(lengths.select(*join_cols, length_col), join_cols)
    w = Window.partitionBy(*batch_cols)
    return joined.withColumn("batch_max", F.max(length_col).over(w))


def pad_to(values: Column, length: Column, pad_value, element_type: str) -> Column:
    """Right-pad an array to ``length`` with ``pad_value`` (null counts as empty)."""
    base = F.coalesce(values, F.array().cast(f"array<{element_type}>"))
    if element_type == "float":
        fill = float_zeros(length - F.size(base)) if pad_value == 0.0 else F.array_repeat(
            F.lit(pad_value).cast("float"), F.greatest(length - F.size(base), F.lit(0)).cast("int"))
    else:
        fill = int_fill(int(pad_value), length - F.size(base))
    return F.concat(base, fill)


def attention_mask(n_real: Column, length: Column) -> Column:
    return F.concat(int_fill(1, n_real), int_fill(0, length - n_real))


def pad_to_batch(plan: DataFrame, examples: DataFrame, value_col: str, pad_value, element_type: str,
                 batch_cols: tuple[str, ...] = ("split", "epoch", "batch"),
                 join_cols: tuple[str, ...] = ("split", "line_no"),
                 lengths: DataFrame | None = None) -> DataFrame:
    """Pad ``value_col`` of each example to its batch's longest, per the plan.

    Batch maxima come from keys and lengths; the payload is joined once.
    A plan that already carries each row's length ``n`` (known without the
    payload, for example from audio headers) is used as it is; otherwise
    ``lengths`` (``join_cols`` and ``n``) are joined, or measured on
    ``examples``.
    """
    if "n" in plan.columns:
        maxima = plan.withColumn("batch_max", F.max("n").over(Window.partitionBy(*batch_cols)))
    else:
        if lengths is None:
            lengths = examples.select(*join_cols, F.coalesce(F.size(value_col), F.lit(0)).alias("n"))
        maxima = batch_maxima(plan, lengths, list(batch_cols), list(join_cols))
    joined = maxima.join(examples.select(*join_cols, value_col), list(join_cols))
    return joined.withColumn(value_col, pad_to(F.col(value_col), F.col("batch_max"), pad_value, element_type))

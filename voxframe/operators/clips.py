"""Joining manifest lines to clip files and decoded clips.

A line matches the clip whose URI is ``file:`` plus its resolved path. The
clip side is reduced first (decoded, or only its path) where it lives; the
match is an inner join, which Spark may broadcast on either side, plus an
anti-join on the path alone for lines without a clip. A left outer join
could only ever broadcast the clip side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voxframe.config import CLIP_ROOT, TARGET_RATE
from voxframe.functions.paths import clip_uri
from voxframe.operators import wav
from voxframe.sources.clip_store import ClipStore

URI = "clip_uri"


def with_clip_uri(lines: DataFrame, clip_root: str = CLIP_ROOT, path_col: str = "path") -> DataFrame:
    return lines.withColumn(URI, clip_uri(F.col(path_col), clip_root))


def keep_all_lines(lines: DataFrame, clip_side: DataFrame, key: str = URI) -> DataFrame:
    """Left-join semantics as inner join plus the lines whose key has no clip.

    ``clip_side`` must have one row per ``key``. Columns of ``clip_side`` are
    null for unmatched lines.
    """
    matched = lines.join(clip_side, key, "inner")
    unmatched = lines.join(clip_side.select(key), key, "left_anti")
    for field in clip_side.schema.fields:
        if field.name != key:
            unmatched = unmatched.withColumn(field.name, F.lit(None).cast(field.dataType))
    return matched.unionByName(unmatched)


def attach_clips(lines: DataFrame, clips: DataFrame, clip_root: str = CLIP_ROOT,
                 columns: list[str] = ("length", "content")) -> DataFrame:
    """Every line with the matching clip's columns (null when no clip exists)."""
    clip_side = clips.select(F.col("path").alias(URI), *[F.col(c) for c in columns])
    return keep_all_lines(with_clip_uri(lines, clip_root), clip_side)


def decode_clip_table(clips: DataFrame, decoder, needed: DataFrame | None = None) -> DataFrame:
    """``(clip_uri, audio)`` for each clip, decoded once per clip.

    When ``needed`` (a table of ``clip_uri``) is given, only those clips are
    decoded: a semi-join on the path, before the Python step.
    """
    side = clips.select(F.col("path").alias(URI), "content")
    if needed is not None:
        side = side.join(needed.select(URI).distinct(), URI, "left_semi")
    return side.select(URI, decoder(F.col("content")).alias("audio"))


def _with_missing(lines: DataFrame, audio_side: DataFrame) -> DataFrame:
    """Every line with the ``audio`` struct of its clip, or one that says ``missing``."""
    absent = F.struct(*[(F.lit(wav.MISSING) if f.name == "error_code" else F.lit(None).cast(f.dataType)).alias(f.name)
                        for f in audio_side.schema["audio"].dataType.fields])
    return keep_all_lines(lines, audio_side).withColumn("audio", F.coalesce(F.col("audio"), absent))


def lines_with_audio(lines: DataFrame, clips: DataFrame, decoder, clip_root: str = CLIP_ROOT,
                     keep_missing: bool = True, only_needed: bool = False) -> DataFrame:
    """Lines with an ``audio`` struct; a line without a clip gets ``error_code='missing'``.

    ``only_needed`` decodes just the clips these lines refer to, which pays
    off when the lines are a small selection of the manifest.
    """
    lines = with_clip_uri(lines, clip_root)
    decoded = decode_clip_table(clips, decoder, lines if only_needed else None)
    return _with_missing(lines, decoded) if keep_missing else lines.join(decoded, URI, "inner")


def lines_with_headers(lines: DataFrame, catalogue: DataFrame, clip_root: str = CLIP_ROOT,
                       target_rate: int = TARGET_RATE) -> DataFrame:
    """Lines with an ``audio`` struct of header facts, taken from the catalogue of clips.

    ``n_samples`` is the length as mono audio at ``target_rate``. ``modificationTime``
    and ``length`` name the upload that the facts belong to. No audio is read.
    """
    rate, ok = F.col("sampling_rate"), F.col("error_code").isNull()
    n_samples = F.expr(f"(frames * {target_rate} + sampling_rate - 1) div sampling_rate")
    audio = F.struct(F.when(ok, F.lit(target_rate)).alias("sampling_rate"), rate.alias("source_rate"),
                     F.when(ok, F.lit(1)).alias("channels"), F.col("channels").alias("source_channels"), "frames",
                     n_samples.alias("n_samples"), "error_code", "modificationTime", "length")
    side = catalogue.select(F.col("path").alias(URI), audio.alias("audio"))
    return _with_missing(with_clip_uri(lines, clip_root), side)


def with_content(lines: DataFrame, store: ClipStore) -> DataFrame:
    """Lines with a clip, joined to its ``content`` from the bucketed clip store.

    ``lines`` come from :func:`lines_with_headers`. Only they are shuffled, to
    the store's buckets; the store itself is neither moved, sorted nor hashed. Time and
    length pick the upload; they are compared as differences because an equality
    would become part of the join key, which the store's buckets don't know.
    """
    clips = store.clips.select(F.col("path").alias("_stored"), F.col("modificationTime").alias("_time"),
                          F.col("length").alias("_length"), "content")

    def micros(time: Column) -> Column:
        return F.coalesce(F.unix_micros(time), F.lit(0))

    found = (F.col(URI) == F.col("_stored")) & (micros(F.col("audio.modificationTime")) - micros(F.col("_time")) == 0) \
        & (F.col("audio.length") - F.col("_length") == 0)
    here = lines.where(~F.col("audio.error_code").eqNullSafe(wav.MISSING))
    return here.repartition(store.buckets, URI).hint("shuffle_hash").join(clips, found).drop("_stored", "_time", "_length")


def decoded_ok(audio: Column | str = "audio") -> Column:
    a = F.col(audio) if isinstance(audio, str) else audio
    return a["error_code"].isNull()

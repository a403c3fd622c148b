"""Clip-level audio jobs: decoding, channel and rate conversion, format census."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxframe.config import CLIP_ROOT, TARGET_RATE
from voxframe.functions.paths import relative_to_root
from voxframe.operators import wav
from voxframe.operators.decode import audio_decoder, normalized
from voxframe.plans.catalogue_jobs import headers
from voxframe.sources.tables import read_table


def _decoded(spark: SparkSession, data_dir: str, **decoder_args) -> DataFrame:
    clips = read_table(spark, data_dir, "clips").select("path", "content")
    return clips.select("path", audio_decoder(**decoder_args)(F.col("content")).alias("audio"))


def decode_audio_unit(spark: SparkSession, data_dir: str, parse: Callable = wav.parse_wav) -> DataFrame:
    """Every clip decoded to interleaved floats in [-1, 1] at its own rate.

    A clip that cannot be used gets null samples and an ``error_code``
    (``empty_file``, ``truncated``, ``undecodable``); it never stops the job.
    """
    d = _decoded(spark, data_dir, scale="unit", parse=parse)
    return d.select("path", "audio.samples", "audio.sampling_rate", "audio.channels", "audio.error_code")


def decode_audio_pcm(spark: SparkSession, data_dir: str, parse: Callable = wav.parse_wav) -> DataFrame:
    """Every clip decoded to its signed 16-bit values as floats, not rescaled."""
    d = _decoded(spark, data_dir, scale="pcm", parse=parse)
    return d.select("path", "audio.samples", "audio.sampling_rate", "audio.channels", "audio.error_code")


def downmix_mono(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded PCM-scale clips with stereo pairs averaged."""
    d = _decoded(spark, data_dir, scale="pcm", mono=True).where(F.col("audio.error_code").isNull())
    return d.select("path", "audio.samples", F.lit(1).alias("channels"))


def resample_clips(spark: SparkSession, data_dir: str, method: str = "linear") -> DataFrame:
    """Decoded clips, channels averaged, brought to 16 kHz (``linear`` or ``sinc``)."""
    d = _decoded(spark, data_dir, scale="unit", mono=True, target_rate=TARGET_RATE, method=method)
    return (d.where(F.col("audio.error_code").isNull())
            .select("path", "audio.samples", "audio.sampling_rate",
                    F.col("audio.source_rate").alias("source_rate")))


def sinc_resample_clips(spark: SparkSession, data_dir: str) -> DataFrame:
    """As :func:`resample_clips` with the Kaiser-windowed sinc resampler."""
    return resample_clips(spark, data_dir, method="sinc")


def normalize_waveform(spark: SparkSession, data_dir: str) -> DataFrame:
    """16 kHz mono clips scaled to zero mean and unit variance, per clip."""
    return resample_clips(spark, data_dir).select("path", normalized(F.col("samples")).alias("input_values"))


def needs_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded clips and whether their rate differs from 16 kHz."""
    rate = F.col("sampling_rate")
    return headers(spark, data_dir).where("error_code is null").select(
        "path", rate.alias("source_rate"), (rate != TARGET_RATE).alias("needs_resample"))


def clip_format_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip counts, bytes and seconds by outcome, sampling rate and channel count."""
    seconds = F.col("frames").cast("double") / F.col("sampling_rate")
    return headers(spark, data_dir).groupBy("error_code", "sampling_rate", "channels").agg(
        F.count(F.lit(1)).alias("clips"), F.sum("length").cast("long").alias("bytes"), F.sum(seconds).alias("seconds"))


def read_clips(spark: SparkSession, data_dir: str, extensions: tuple[str, ...] = (".wav", ".mp3"),
               clip_root: str = CLIP_ROOT) -> DataFrame:
    """The clip listing with paths relative to the clip root, filtered by extension."""
    clips = read_table(spark, data_dir, "clips")
    out = clips.select(relative_to_root(F.col("path"), clip_root).alias("rel_path"), "length",
                       F.col("modificationTime").alias("modified_at"), "content")
    if extensions:
        cond = F.lit(False)
        for ext in extensions:
            cond = cond | F.col("rel_path").endswith(ext)
        out = out.where(cond)
    return out

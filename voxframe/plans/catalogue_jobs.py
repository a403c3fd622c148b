"""The kept tables that other jobs read instead of the uploaded files: header facts and bucketed clips."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxframe.config import CLIP_ROOT
from voxframe.operators import clips as clip_ops
from voxframe.operators import wav
from voxframe.session import run_folder, table_folder
from voxframe.sources.clip_catalogue import FACTS, FILE, update_catalogue
from voxframe.sources.clip_store import ClipStore, stored_clips
from voxframe.sources.tables import read_table


def headers(spark: SparkSession, data_dir: str, table: str = "clips", parse: Callable = wav.parse_wav) -> DataFrame:
    """The catalogue of one table of files, kept for each corpus folder and brought up to date.

    With a decoder of the caller's own (``parse``) it is made anew.
    """
    kept = parse is wav.parse_wav
    folder = table_folder(spark, f"catalogue/{table}", data_dir) if kept else run_folder(spark, f"catalogue/{table}")
    return update_catalogue(read_table(spark, data_dir, table), folder, parse)


def index_clips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format and length of every uploaded and every converted file.

    A rerun reads only files that are new or changed since the last.
    """
    clips, converted = (headers(spark, data_dir, table).select(F.lit(table).alias("source"), *FILE, *FACTS)
                        for table in ("clips", "converted_clips"))
    return clips.unionAll(converted)


def clip_store(spark: SparkSession, data_dir: str) -> ClipStore:
    """All uploaded clips, bucketed by path; clips uploaded since the last run are added first."""
    return stored_clips(read_table(spark, data_dir, "clips"), table_folder(spark, "clip_store", data_dir))


def decoded_lines(spark: SparkSession, data_dir: str, lines: DataFrame, decoder: Callable,
                  clip_root: str = CLIP_ROOT) -> DataFrame:
    """The lines whose clip decodes, with its ``audio``. Clips are decoded where the store keeps them."""
    located = clip_ops.lines_with_headers(lines, headers(spark, data_dir), clip_root).where("audio.error_code is null")
    found = clip_ops.with_content(located, clip_store(spark, data_dir))
    return found.withColumn("audio", decoder(F.col("content"))).drop("content")

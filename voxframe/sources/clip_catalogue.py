"""A kept catalogue of audio files, so that formats and lengths are read once.

The catalogue has one row per file with what its header says. Each update
compares it with the listing of files by path, time and size, and reads only
what is new or changed.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voxframe.operators import wav
from voxframe.operators.decode import audio_decoder
from voxframe.session import run_folder
from voxframe.sources.publish import publish, read_current

FILE = ["path", "modificationTime", "length"]
FACTS = ["error_code", "sampling_rate", "channels", "frames"]


def same_file(a: DataFrame, b: DataFrame) -> Column:
    return reduce(Column.__and__, (a[c].eqNullSafe(b[c]) for c in FILE))


def only_files(files: DataFrame, wanted: DataFrame) -> DataFrame:
    """The rows of ``files`` that ``wanted`` lists.

    The span of their times reaches the scan, which passes over older and newer files.
    """
    time = F.col("modificationTime")
    span = wanted.agg(F.min(time).alias("first"), F.max(time).alias("last"), F.count_if(time.isNull()).alias("undated")).first()
    if not span["undated"] and span["first"] is not None:
        files = files.where(time.between(span["first"], span["last"]))
    return files.join(wanted, same_file(files, wanted), "left_semi")


def _headers(files: DataFrame, parse: Callable) -> DataFrame:
    read = files.select(*FILE, audio_decoder(with_samples=False, parse=parse)(F.col("content")).alias("a"))
    return read.select(*FILE, "a.error_code", F.col("a.source_rate").alias("sampling_rate"),
                       F.col("a.source_channels").alias("channels"), "a.frames")


def update_catalogue(files: DataFrame, folder: str, parse: Callable = wav.parse_wav) -> DataFrame:
    """The catalogue at ``folder`` after bringing it up to date with ``files``.

    ``files`` is shaped like a binary-file listing, one row per file. Files that
    are new, or whose time or size changed, are read; the others keep their rows,
    and files that are gone lose theirs. Without changes no file is read and
    nothing is written. ``parse`` decodes formats other than WAV; a catalogue belongs to one decoder.
    """
    spark = files.sparkSession
    known = read_current(spark, folder)
    if known is None:
        publish(_headers(files, parse), folder)
        return read_current(spark, folder)
    both = files.select(*FILE, F.lit(1).alias("more")).unionAll(known.select(*FILE, F.lit(-1)))
    listed = f"{run_folder(spark, 'clip_catalogue')}/changes"
    both.groupBy(*FILE).agg(F.sum("more").alias("more")).where("more != 0").write.parquet(listed)
    changes = spark.read.parquet(listed)
    if changes.isEmpty():
        return known
    gone = changes.where("more < 0")
    kept = known.join(gone, same_file(known, gone), "left_anti").select(*FILE, *FACTS)
    publish(kept.unionAll(_headers(only_files(files, changes.where("more > 0")), parse)), folder)
    return read_current(spark, folder)

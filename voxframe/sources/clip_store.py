"""A kept copy of the clip table whose files are bucketed by path.

Joining manifest lines to clips otherwise moves all audio, each time. Here the
bytes are dealt out by path once, when a clip is new; later joins move only the lines.
"""

from __future__ import annotations

import hashlib
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxframe.session import run_folder
from voxframe.sources.clip_catalogue import FILE, only_files
from voxframe.sources.tables import read_if_written

SCHEMA = "path string, modificationTime timestamp, length long, content binary"
#: Audio per bucket when the store is first filled, and how many buckets there may be.
BUCKET_BYTES, MIN_BUCKETS, MAX_BUCKETS = 1 << 30, 8, 100_000


class ClipStore(NamedTuple):
    """The stored clips and the number of buckets that they are dealt to."""

    clips: DataFrame
    buckets: int


def _bucket_count(clips: DataFrame, folder: str) -> int:
    """Chosen by the size of the first filling, then kept beside the files."""
    spark = clips.sparkSession
    layout = f"{folder}/layout"
    kept = read_if_written(spark, layout, "buckets int").agg(F.min("buckets")).first()[0]
    if kept:
        return kept
    total = clips.agg(F.sum("length")).first()[0] or 0
    count = min(MAX_BUCKETS, max(MIN_BUCKETS, -(-total // BUCKET_BYTES)))
    spark.createDataFrame([(count,)], "buckets int").coalesce(1).write.parquet(layout)
    return count


def stored_clips(clips: DataFrame, folder: str) -> ClipStore:
    """The store at ``folder`` after adding the clips that it lacks.

    A clip that was uploaded again stands in the store once for each upload;
    :func:`voxframe.operators.clips.with_content` picks the one that is asked for. The table is registered with
    the session's catalogue of tables under a name made from the folder.
    """
    spark = clips.sparkSession
    count = _bucket_count(clips, folder)
    name = "clip_store_" + hashlib.sha256(folder.encode("utf-8")).hexdigest()[:16]
    if not spark.catalog.tableExists(name):
        location = f"{folder}/files".replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(f"CREATE TABLE {name} ({SCHEMA}) USING parquet CLUSTERED BY (path) INTO {count} BUCKETS "
                  f"LOCATION '{location}'")
    stored = spark.table(name)
    missing = clips
    if not stored.isEmpty():
        listed = f"{run_folder(spark, 'clip_store')}/missing"
        clips.select(FILE).exceptAll(stored.select(FILE)).write.parquet(listed)
        wanted = spark.read.parquet(listed)
        if wanted.isEmpty():
            return ClipStore(stored, count)
        missing = only_files(clips, wanted)
    missing.select(*FILE, "content").repartition(count, "path").write.insertInto(name)
    return ClipStore(spark.table(name), count)

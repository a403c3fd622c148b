"""Publishing table versions atomically, without deleting anything.

Each write goes to a fresh folder ``{base}/data/{version}``. Only after the
data job has committed is a one-row entry appended to ``{base}/commits``;
readers take the newest committed version. A failed or half-finished write
is therefore never visible, and replacing a table is a single append. Old
versions stay until the owner's retention job removes them.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _commits(base: str) -> str:
    return f"{base.rstrip('/')}/commits"


def publish(df: DataFrame, base: str, partition_by: list[str] | None = None,
            beside: Callable[[str], None] | None = None) -> str:
    """Write ``df`` as the new current version of the table at ``base``; returns its folder.

    ``beside`` gets the folder and may add files that belong to this version,
    under a name starting with ``_``; it runs before the version counts.
    """
    version = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    folder = f"{base.rstrip('/')}/data/{version}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(folder)
    if beside:
        beside(folder)
    spark = df.sparkSession
    (spark.createDataFrame([(version, folder)], "version string, folder string")
     .coalesce(1).write.mode("append").json(_commits(base)))
    return folder


def current_folder(spark: SparkSession, base: str) -> str | None:
    """Folder of the newest committed version, or None if nothing was published."""
    try:
        log = spark.read.schema("version string, folder string").json(_commits(base))
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return None
        raise
    row = log.agg(F.max(F.struct("version", "folder")).alias("v")).first()
    return row["v"]["folder"] if row and row["v"] else None


def read_current(spark: SparkSession, base: str, schema: str | None = None) -> DataFrame | None:
    folder = current_folder(spark, base)
    if folder is None:
        return None
    reader = spark.read
    if schema:
        reader = reader.schema(schema)
    return reader.parquet(folder)


def publish_if_changed(df: DataFrame, base: str) -> None:
    """Publish ``df`` unless the current version holds the same rows. For small reports."""
    current = read_current(df.sparkSession, base)
    if current is None or not (current.exceptAll(df).isEmpty() and df.exceptAll(current).isEmpty()):
        publish(df, base)

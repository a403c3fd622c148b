"""Session helpers: recommended settings and the shared working folder."""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings that matter for these jobs. Arrow batches are kept small because a
# decoded clip is far larger than its row in the listing; AQE coalesces the
# tiny shuffles of reports and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "256",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(32 * 1024 * 1024),
    # Streaming state (message ids seen, per-day counts) lives in RocksDB,
    # off the JVM heap, so it can grow with the corpus.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

WORK_DIR_CONF = "spark.voxframe.workDir"
FREE_SHUFFLES_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(master: str | None = None, app_name: str = "voxframe", **conf: str) -> SparkSession:
    """Create or reuse a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster.

    It is read from the session. Only a local session without one gets a
    fresh folder of its own; a cluster must name shared storage.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir")
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="voxframe-checkpoint-"))
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession) -> str:
    """Folder for tables and files the jobs write (vocabularies, caches, reports).

    ``spark.voxframe.workDir`` wins; otherwise a folder beside the checkpoints.
    """
    configured = spark.conf.get(WORK_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/voxframe"


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the work folder for one run of a job."""
    return f"{work_dir(spark)}/{name}/run-{uuid.uuid4().hex[:12]}"


def write_step(df: DataFrame, folder: str) -> DataFrame:
    """Write an intermediate table, free the disk its shuffles took, and read the table back.

    Otherwise Spark keeps a finished step's shuffle files until the driver
    happens to collect garbage, and a job of several steps fills the disks.
    """
    spark = df.sparkSession
    before = spark.conf.get(FREE_SHUFFLES_CONF, "false")
    spark.conf.set(FREE_SHUFFLES_CONF, "true")
    try:
        df.write.parquet(folder)
    finally:
        spark.conf.set(FREE_SHUFFLES_CONF, before)
    return spark.read.parquet(folder)


def table_folder(spark: SparkSession, name: str, data_dir: str) -> str:
    """The standing folder of a table a job keeps for one corpus folder.

    Keyed tables (merged, upserted or republished on every run) live under
    the work folder, one per source: reruns over the same corpus meet their
    earlier state, and different corpora never mix.
    """
    source = hashlib.sha256(data_dir.rstrip("/").encode("utf-8")).hexdigest()[:16]
    return f"{work_dir(spark)}/tables/{name}/{source}"

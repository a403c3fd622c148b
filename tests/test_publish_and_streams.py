import os

from pyspark.sql import functions as F

from voxframe.plans import evaluation_jobs
from voxframe.sources.publish import current_folder, publish, read_current


def test_publish_replaces_atomically_and_never_deletes(spark, scratch_dir):
    base = os.path.join(scratch_dir, "table")
    assert current_folder(spark, base) is None
    first = publish(spark.range(3), base)
    second = publish(spark.range(5), base)
    assert read_current(spark, base).count() == 5
    assert os.path.isdir(first.replace("file:", "")) and first != second


def _in_folders(spark, source, to, *tables):
    """The corpus with these tables as folders of several files."""
    os.makedirs(to)
    for name in os.listdir(source):
        if name.removesuffix(".parquet") in tables:
            spark.read.parquet(f"{source}/{name}").repartition(3).write.parquet(f"{to}/{name}")
        else:
            os.symlink(f"{source}/{name}", f"{to}/{name}")
    return to


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_merging_transcripts_twice_changes_nothing(spark, sf001, scratch_dir):
    t = spark.read.parquet(f"{sf001}/transcripts.parquet")
    table = os.path.join(scratch_dir, "latest")
    once = evaluation_jobs.merge_latest_transcripts(spark, table, t)
    cols = ["run_id", "path", "transcript_id", "hypothesis", "decoded_at", "seen_ids"]
    first = _rows(once, cols)
    # Older arrivals merged later never replace newer text.
    twice = evaluation_jobs.merge_latest_transcripts(spark, table, t.where(F.col("transcript_id") % 2 == 0))
    assert _rows(twice, cols) == first

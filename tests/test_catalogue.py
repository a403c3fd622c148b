"""The kept tables: header facts and bucketed clips follow the files they describe."""

import datetime
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.wavs import wav_bytes
from voxframe.operators import wav
from voxframe.plans import catalogue_jobs, example_jobs
from voxframe.sources import clip_store
from voxframe.sources.clip_catalogue import update_catalogue
from voxframe.sources.tables import read_table

LISTING = "path string, modificationTime timestamp, length long, content binary"


def listing(spark, files):
    """Made-up clips: name to (day of upload, bytes)."""
    rows = [(f"file:/c/{name}", day and datetime.datetime(2024, 1, day), len(data), data) for name, (day, data) in files.items()]
    return spark.createDataFrame(rows, LISTING)


def facts(catalogue):
    return {r.path.rpartition("/")[2]: (r.length, r.error_code, r.sampling_rate, r.channels, r.frames)
            for r in catalogue.collect()}


def test_catalogue_follows_the_files_and_reads_only_changes(spark, scratch_dir):
    seen = spark.sparkContext.accumulator(0)

    def counting(data):
        seen.add(1)
        return wav.parse_wav(data)

    files = {"a": (5, wav_bytes(np.arange(100))), "b": (6, b""), "c": (7, b"junk"), "d": (8, wav_bytes(np.arange(0)))}
    first = facts(update_catalogue(listing(spark, files), scratch_dir, counting))
    assert first == {"a": (244, None, 16000, 1, 100), "b": (0, "empty_file", None, None, None),
                     "c": (4, "undecodable", None, None, None), "d": (44, None, 16000, 1, 0)}
    assert seen.value == 4

    assert facts(update_catalogue(listing(spark, files), scratch_dir, counting)) == first
    assert seen.value == 4

    del files["c"]
    files |= {"a": (9, wav_bytes(np.arange(50))), "late": (1, wav_bytes(np.arange(7))), "undated": (None, b"")}
    updated = facts(update_catalogue(listing(spark, files), scratch_dir, counting))
    assert seen.value == 7
    assert updated == facts(update_catalogue(listing(spark, files), f"{scratch_dir}/anew"))


def test_index_has_every_file_and_a_rerun_reads_no_audio(spark, odd_dir, monkeypatch):
    found = catalogue_jobs.index_clips(spark, odd_dir)
    listed = [(t, *r) for t in ("clips", "converted_clips")
              for r in read_table(spark, odd_dir, t).select("path", "modificationTime", "length").collect()]
    assert sorted(tuple(r)[:4] for r in found.collect()) == sorted(listed)
    assert found.columns == ["source", "path", "modificationTime", "length", "error_code", "sampling_rate", "channels", "frames"]

    def refuse(*args, **kwargs):
        raise AssertionError("audio was read again")

    monkeypatch.setattr("voxframe.sources.clip_catalogue._headers", refuse)
    assert catalogue_jobs.index_clips(spark, odd_dir).count() == len(listed)


def test_store_adds_new_uploads_and_lines_get_the_one_in_the_listing(spark, scratch_dir):
    def lengths(files):
        clips = listing(spark, files)
        lines = spark.createDataFrame([("x", 1), ("x", 2), ("y", 3), ("none", 4)], "path string, line_no long")
        catalogue = update_catalogue(clips, f"{scratch_dir}/catalogue")
        from voxframe.operators.clips import lines_with_headers, with_content
        store = clip_store.stored_clips(clips, f"{scratch_dir}/store")
        found = with_content(lines_with_headers(lines, catalogue, "/c"), store)
        return sorted((r.line_no, bytes(r.content)) for r in found.collect())

    assert lengths({"x": (1, b"one"), "y": (2, b"two")}) == [(1, b"one"), (2, b"one"), (3, b"two")]
    assert lengths({"x": (3, b"three"), "y": (2, b"two")}) == [(1, b"three"), (2, b"three"), (3, b"two")]
    assert lengths({"x": (1, b"one")}) == [(1, b"one"), (2, b"one")]


@pytest.mark.parametrize("job", [example_jobs.pad_inputs,
                                 lambda spark, folder: example_jobs.prepared_examples(spark, folder)[0]])
def test_audio_is_never_shuffled_by_joins(spark, sf001, job):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    scan = next(line for line in plan.splitlines() if "clip_store_" in line)
    assert "Bucketed: true" in scan
    depth, above = scan.index("+- "), []
    for line in reversed(plan[:plan.index(scan)].splitlines()):
        at = re.search(r"[+:]- ", line)
        if at and at.start() < depth:
            depth = at.start()
            above.append(line)
    assert above and not any("Exchange" in line for line in above)

import datetime
import math

import duckdb
import pytest

from voxframe.plans import ( manifest_jobs,
                            )

TABLES = ["utterances", "clips", "converted_clips", "emissions", "transcripts", "model_runs", "model_tokens"]


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def _duck(data_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def test_share_is_a_fraction(spark, sf001):
    rows = manifest_jobs.top_speakers(spark, sf001).collect()
    assert all(0 < r["share"] <= 1 for r in rows) and not math.isnan(rows[0]["share"])

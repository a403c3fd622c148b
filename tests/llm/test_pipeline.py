"""The corpus pipeline end to end on a small corpus."""

import importlib.util
import os

from pyspark.sql import functions as F

ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


def load_pipeline():
    spec = importlib.util.spec_from_file_location("corpus_pipeline", os.path.join(ROOT, "corpus_pipeline.py"))
    module = importlib.util.module_from_spec(spec)
    spec.loader.exec_module(module)
    return module


def test_stages_narrow_the_corpus_and_shard_it(spark, sf001):
    pipeline = load_pipeline()
    docs = start = spark.read.parquet(f"{sf001}/documents.parquet")
    sizes = [docs.count()]
    for _, stage in pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf001).checkpoint()
        assert docs.columns == start.columns
        sizes.append(docs.count())
    assert sizes[0] >= sizes[1] > sizes[2] > sizes[3] > 0.5 * sizes[0]
    out = pipeline.run(spark, sf001)
    assert out.count() == sizes[-1]
    assert out.groupBy("shard").count().agg(F.max("count") - F.min("count")).first()[0] <= 1


def test_odd_rows_pass_through(spark, odd_dir):
    assert load_pipeline().run(spark, odd_dir).count() > 0

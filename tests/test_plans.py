"""Physical-plan properties that keep the jobs cheap at corpus scale."""

import re

import pytest

from voxframe.plans import evaluation_jobs, example_jobs, manifest_jobs

PYTHON_NODES = r"ArrowEvalPython|BatchEvalPython|MapInArrow|MapInPandas|FlatMapGroupsInPandas"
CROSS_NODES = r"BroadcastNestedLoopJoin|CartesianProduct"


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_padding_decodes_each_clip_once(spark, sf001):
    plan = _plan(example_jobs.pad_inputs(spark, sf001))
    assert len(re.findall(PYTHON_NODES, plan)) == 1


def test_chunk_padding_decodes_each_clip_once(spark, sf001):
    plan = _plan(example_jobs.pad_chunks(spark, sf001))
    assert len(re.findall(PYTHON_NODES, plan)) == 1


@pytest.mark.parametrize("job", [manifest_jobs.encode_labels, manifest_jobs.decode_labels,
                                 manifest_jobs.sample_with_replacement, example_jobs.pad_chunks,
                                 example_jobs.pad_labels])
def test_no_cross_products(spark, sf001, job):
    assert not re.search(CROSS_NODES, _plan(job(spark, sf001)))


@pytest.mark.parametrize("job", [evaluation_jobs.word_errors, evaluation_jobs.word_error_rate,
                                 evaluation_jobs.score_transcripts, evaluation_jobs.ctc_decode,
                                 evaluation_jobs.preview_predictions, manifest_jobs.encode_labels,
                                 manifest_jobs.normalize_text, manifest_jobs.distinct_characters])
def test_text_and_scoring_stay_in_the_jvm(spark, sf001, job):
    assert not re.search(PYTHON_NODES, _plan(job(spark, sf001)))


@pytest.mark.parametrize("job", [manifest_jobs.take_first, manifest_jobs.sample_rows])
def test_first_and_sampled_rows_limit_before_the_shuffle(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_keyed_tables_do_not_mix_corpora(spark, sf001, odd_dir):
    a = evaluation_jobs.latest_transcripts(spark, sf001)
    b = evaluation_jobs.latest_transcripts(spark, odd_dir)
    expected_a = spark.read.parquet(f"{sf001}/transcripts.parquet").select("run_id", "path").distinct().count()
    expected_b = spark.read.parquet(f"{odd_dir}/transcripts.parquet").select("run_id", "path").distinct().count()
    assert a.count() == expected_a and b.count() == expected_b
    again = evaluation_jobs.latest_transcripts(spark, sf001)
    assert sorted(map(repr, again.collect())) == sorted(map(repr, a.collect()))


def test_label_padding_decodes_no_clip(spark, sf001):
    assert not re.search(PYTHON_NODES, _plan(example_jobs.pad_labels(spark, sf001)))

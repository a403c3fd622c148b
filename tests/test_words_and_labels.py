"""Word confusions, doubtful labels and whole training batches."""

import datetime
import functools
import random

import pytest

from voxframe.operators.word_alignment import align
from voxframe.plans import evaluation_jobs, example_jobs


def test_alignment_prefers_pairs_then_dropped_then_added_words():
    assert align(["a", "b"], ["b", "c"]) == [("b", "c"), ("a", "b")]
    assert align(["a"], []) == [("a", "")] and align([], ["a"]) == [("", "a")] and align([], []) == []


@pytest.mark.parametrize("seed", range(30))
def test_alignment_equals_a_plain_recursion(seed):
    draw = random.Random(seed)
    ref, hyp = ([draw.choice("abc") for _ in range(draw.randrange(7))] for _ in range(2))

    @functools.cache
    def best(i, j):
        """Errors, rank of the choices from the end, and the pairs."""
        if not i and not j:
            return 0, (), ()
        options = []
        if i and j:
            errors, ranks, pairs = best(i - 1, j - 1)
            options.append((errors + (ref[i - 1] != hyp[j - 1]), (0, *ranks), ((ref[i - 1], hyp[j - 1]), *pairs)))
        if i:
            errors, ranks, pairs = best(i - 1, j)
            options.append((errors + 1, (1, *ranks), ((ref[i - 1], ""), *pairs)))
        if j:
            errors, ranks, pairs = best(i, j - 1)
            options.append((errors + 1, (2, *ranks), (("", hyp[j - 1]), *pairs)))
        return min(options)

    assert tuple(align(ref, hyp)) == best(len(ref), len(hyp))[2]


@pytest.fixture(scope="module")
def recognised(spark, tmp_path_factory):
    # Labels and recognised texts are made up for the test.
    folder = str(tmp_path_factory.mktemp("recognised"))
    day = datetime.datetime(2024, 1, 1)
    lines = [("train", 1, "a", "x y z w"), ("train", 2, "a", "A b."), ("dev", 1, "a", "x y z w"), ("dev", 2, "b", None),
             ("dev", 3, "c", "one two"), ("dev", 4, "d", "never heard"), ("dev", 5, "e", "a b")]
    (spark.createDataFrame([(*r, "s", "", "", "") for r in lines],
                           "split string, line_no long, path string, sentence string, client_id string, age string, "
                           "gender string, accents string").write.parquet(f"{folder}/utterances.parquet"))
    texts = [(1, 4, "a", "a b c", day), (2, 4, "b", "word", day), (3, 4, "c", "old", day),
             (4, 4, "c", "one too", day + datetime.timedelta(1)), (5, 4, "d", None, day), (6, 4, "e", "a b c d", day),
             (7, 5, "e", "x", day)]
    (spark.createDataFrame(texts, "transcript_id long, run_id long, path string, hypothesis string, decoded_at timestamp")
     .write.parquet(f"{folder}/transcripts.parquet"))
    for name, schema in {"emissions": "emission_id long, run_id long, path string, logits array<array<float>>, emitted_at timestamp",
                         "model_runs": "run_id long, vocab_name string, split string, checkpoint_step int",
                         "model_tokens": "vocab_name string, token string, token_id int"}.items():
        spark.createDataFrame([], schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_doubtful_labels_name_the_better_sentence(spark, recognised):
    got = {(r.split, r.line_no): (r.runs, r.mismatch, r.better_sentence)
           for r in evaluation_jobs.label_mismatches(spark, recognised).collect()}
    assert got == {("train", 1): (1, 1.0, "A b."), ("dev", 1): (1, 1.0, "A b."), ("dev", 2): (1, 1.0, None),
                   ("dev", 3): (1, 0.5, None), ("dev", 5): (2, 0.5, None)}


def test_confusions_count_every_word_of_usable_results(spark, recognised):
    got = {(r.run_id, r.ref_word, r.hyp_word): r.times
           for r in evaluation_jobs.word_confusions(spark, recognised).collect()}
    assert got[4, "one", "one"] == 1 and got[4, "two", "too"] == 1 and got[4, "", "word"] == 1
    assert not any("never" in key for key in got) and got[5, "b", "x"] == 1 and got[5, "a", ""] == 1


def test_confusions_add_up_to_the_word_errors(spark, sf001):
    rows = evaluation_jobs.word_confusions(spark, sf001).collect()
    scored = evaluation_jobs._emission_scores(spark, sf001).where("frames > 0").collect()
    for run in {r.run_id for r in scored}:
        own = [r for r in rows if r.run_id == run]
        assert sum(r.times for r in own if r.ref_word != r.hyp_word) == sum(r.errors for r in scored if r.run_id == run)
        assert sum(r.times for r in own if r.ref_word) == sum(r.ref_words for r in scored if r.run_id == run)


def test_batches_hold_the_padded_examples_in_order(spark, sf001, scratch_dir):
    batches = example_jobs.training_batches(spark, sf001, out_dir=f"{scratch_dir}/batches").collect()
    inputs = {(r.split, r.batch, r.pos): r.input_values for r in example_jobs.pad_inputs(spark, sf001).collect()}
    labels = {(r.split, r.batch, r.pos): r.labels for r in example_jobs.pad_labels(spark, sf001).collect()}
    plan = {(r.split, r.batch, r.pos): r.line_no for r in example_jobs.assign_batches(spark, sf001).collect()}
    rows = {(r.split, r.batch, k): (line, r.input_values[k], r.labels[k])
            for r in batches for k, line in enumerate(r.line_nos)}
    assert rows == {k: (plan[k], inputs[k], labels[k]) for k in plan}

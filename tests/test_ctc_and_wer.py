import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from voxframe.functions.ctc import argmax_ids, ctc_decode
from voxframe.functions.metrics import word_edit_distance
from voxframe.functions.text import words
from voxframe.operators.evaluation import score_pairs, wer_by

TOKENS = [" ", "e", "h", "l", "o", "|", "[UNK]", "[PAD]"]


def _decode(spark, ids, specials=None):
    df = spark.createDataFrame([(ids,)], "ids array<int>")
    tokens = F.array(*[F.lit(t) for t in TOKENS])
    return df.select(ctc_decode(F.col("ids"), tokens, F.lit(7), specials).alias("t")).first()["t"]


def test_ctc_decode_goldens(spark):
    assert _decode(spark, [2, 2, 1, 3, 7, 3, 4, 5, 5, 2, 1, 7]) == "hello he"
    assert _decode(spark, [7, 7]) == ""
    assert _decode(spark, [2, 6, 4]) == "h[UNK]o"
    assert _decode(spark, [2, 5, 7, 5, 1]) == "h  e"
    assert _decode(spark, [2, 6, 4], specials=[F.lit(6)]) == "ho"


def test_argmax_first_index_wins_ties(spark):
    df = spark.createDataFrame([([[1.0, 3.0, 3.0], [5.0, 0.0, 5.0]],), ([],), (None,)], "l array<array<float>>")
    rows = df.select(argmax_ids("l").alias("ids")).collect()
    assert rows[0]["ids"] == [1, 0] and rows[1]["ids"] == [] and rows[2]["ids"] is None


def _dp(a, b):
    d = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev, d[0] = d[0], i
        for j, y in enumerate(b, 1):
            prev, d[j] = d[j], min(d[j] + 1, d[j - 1] + 1, prev + (x != y))
    return d[-1]


word_lists = st.lists(st.sampled_from(["a", "b", "c", "dd", "É", "ß"]), max_size=12)


@settings(max_examples=30, deadline=None)
@given(word_lists, word_lists)
def test_word_edit_distance_matches_dynamic_program(spark, ref, hyp):
    df = spark.createDataFrame([(" ".join(ref), " ".join(hyp))], "r string, h string")
    got = df.select(word_edit_distance(words("r"), words("h")).alias("e")).first()["e"]
    assert got == _dp(ref, hyp)
    swapped = df.select(word_edit_distance(words("h"), words("r")).alias("e")).first()["e"]
    assert swapped == got and got >= abs(len(ref) - len(hyp))


def test_many_distinct_words_stay_exact(spark):
    ref = [f"w{i}" for i in range(600)]
    hyp = ref[::2] + ["x"] * 10
    df = spark.createDataFrame([(" ".join(ref), " ".join(hyp))], "r string, h string")
    assert df.select(word_edit_distance(words("r"), words("h")).alias("e")).first()["e"] == _dp(ref, hyp)


def test_pooled_wer_goldens(spark):
    df = spark.createDataFrame([("g", "a b c d", "a b c d"), ("g", "e", "x"), ("h", "a", "x y z"),
                                ("k", "", "x"), ("k", None, None)], "g string, reference string, hypothesis string")
    rows = {r["g"]: r for r in wer_by(score_pairs(df), ["g"]).collect()}
    assert math.isclose(rows["g"]["wer"], 0.2)
    assert math.isclose(rows["h"]["wer"], 3.0)
    assert rows["k"]["wer"] is None and rows["k"]["errors"] == 1

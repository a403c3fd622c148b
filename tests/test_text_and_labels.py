import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from voxframe.functions.ctc import decode_labels, unmask_labels
from voxframe.functions.text import encode_chars, normalize_text, words
from voxframe.operators.vocabulary import distinct_characters, fit_vocabulary, fitted_vocabulary_info

VOCAB = [(" ", 0), ("e", 1), ("h", 2), ("l", 3), ("o", 4), ("|", 5), ("[UNK]", 6), ("[PAD]", 7)]


@pytest.fixture(scope="module")
def vocab(spark):
    pairs = spark.createDataFrame(VOCAB, "token string, id int")
    return fitted_vocabulary_info(pairs, "v").first()


def test_normalize_text_golden_and_idempotent(spark):
    df = spark.createDataFrame([('Well-known: "It\'s OK!"',), (None,), ("  A|b  ",)], "s string")
    rows = df.select(normalize_text("s").alias("t")).collect()
    assert rows[0]["t"] == "wellknown it's ok"
    assert rows[1]["t"] is None
    assert rows[2]["t"] == "  a|b  "
    twice = df.select(normalize_text(normalize_text("s")).alias("t")).collect()
    assert twice == rows


def test_fit_vocabulary_golden(spark):
    df = spark.createDataFrame([("hello",), ("he",), (None,)], "sentence string")
    got = sorted((r["token"], r["id"]) for r in fit_vocabulary(df).collect())
    assert got == sorted(VOCAB)


def test_fit_vocabulary_excludes_bar_and_keeps_ids_dense(spark):
    df = spark.createDataFrame([("a|b",)], "sentence string")
    got = dict((r["token"], r["id"]) for r in fit_vocabulary(df).collect())
    assert got == {" ": 0, "a": 1, "b": 2, "|": 3, "[UNK]": 4, "[PAD]": 5}


def test_distinct_characters_counts_and_join_space(spark):
    df = spark.createDataFrame([("ab",), ("b",), (None,)], "sentence string")
    got = {r["token"]: r["occurrences"] for r in distinct_characters(df).collect()}
    assert got == {"a": 1, "b": 2, " ": 0}
    single = spark.createDataFrame([("ab",)], "sentence string")
    assert " " not in {r["token"] for r in distinct_characters(single).collect()}


def test_encode_golden(spark, vocab):
    df = spark.createDataFrame([("he lox",), ("",), (None,)], "s string")
    m = F.create_map(*[x for t, i in VOCAB for x in (F.lit(t), F.lit(i))])
    rows = df.select(encode_chars("s", m, F.lit(6)).alias("ids")).collect()
    assert rows[0]["ids"] == [2, 1, 5, 3, 4, 6]
    assert rows[1]["ids"] == [] and rows[2]["ids"] is None


def test_decode_labels_keeps_double_letters(spark):
    tokens = F.array(*[F.lit(t) for t, _ in VOCAB])
    df = spark.createDataFrame([([2, 1, 3, 3, 4, -100],)], "ids array<int>")
    row = df.select(decode_labels(unmask_labels(F.col("ids"), F.lit(7)), tokens, F.lit(7)).alias("t")).first()
    assert row["t"] == "hello"


# Letters of the test vocabulary only, no leading/trailing space: decoding its encoding is the identity.
@settings(max_examples=25, deadline=None)
@given(st.lists(st.sampled_from(["h", "e", "l", "o", " "]), min_size=0, max_size=30))
def test_label_round_trip(spark, chars_list):
    text = "".join(chars_list).strip(" ")
    m = F.create_map(*[x for t, i in VOCAB for x in (F.lit(t), F.lit(i))])
    tokens = F.array(*[F.lit(t) for t, _ in VOCAB])
    df = spark.createDataFrame([(text,)], "s string")
    row = df.select(decode_labels(encode_chars("s", m, F.lit(6)), tokens, F.lit(7)).alias("t")).first()
    assert row["t"] == text


def test_words_unicode_whitespace(spark):
    df = spark.createDataFrame([("a b  c\t",), (None,)], "s string")
    rows = df.select(words("s").alias("w")).collect()
    assert rows[0]["w"] == ["a", "b", "c"] and rows[1]["w"] == []

"""Vocabulary jobs: fit one on train sentences, save and load vocabulary files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxframe.operators.vocabulary import fit_vocabulary as fit_op
from voxframe.session import run_folder
from voxframe.sources import vocabulary as vocab_io
from voxframe.sources.tables import read_table


def fit_vocabulary(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Character vocabulary of the train sentences, saved as JSON with its settings."""
    train = read_table(spark, data_dir, "utterances").where(F.col("split") == "train").select("sentence")
    pairs = fit_op(train)
    out_dir = out_dir or run_folder(spark, "vocabulary")
    vocab_io.write_vocabulary(pairs, out_dir, settings=vocab_io.settings_json("[UNK]", "[PAD]"))
    return vocab_io.read_vocabulary(spark, out_dir).select("token", "id")


def _model_pairs(spark, data_dir, vocab_name):
    tokens = read_table(spark, data_dir, "model_tokens")
    return tokens.where(F.col("vocab_name") == vocab_name).select("token", F.col("token_id").alias("id"))


def write_vocabulary(spark: SparkSession, data_dir: str, vocab_name: str = "lower",
                     out_dir: str | None = None) -> DataFrame:
    """Save one model vocabulary as a JSON object file with its settings beside it."""
    out_dir = out_dir or run_folder(spark, f"vocabulary-{vocab_name}")
    vocab_io.write_vocabulary(_model_pairs(spark, data_dir, vocab_name), out_dir)
    text = spark.read.text(f"{out_dir}/vocab.json", wholetext=True)
    return text.select(F.lit(vocab_name).alias("vocab_name"),
                       F.regexp_replace(F.col("value"), r"\s+$", "").alias("json"))


def read_vocabulary(spark: SparkSession, data_dir: str, vocab_name: str = "lower",
                    out_dir: str | None = None) -> DataFrame:
    """Save a model vocabulary, then load it back as (token, id, is_special) rows."""
    out_dir = out_dir or run_folder(spark, f"vocabulary-{vocab_name}")
    vocab_io.write_vocabulary(_model_pairs(spark, data_dir, vocab_name), out_dir)
    return vocab_io.read_vocabulary(spark, out_dir)

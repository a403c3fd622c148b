"""Vocabulary files: one JSON object from token to id, plus the settings beside it.

The vocabulary is bounded by its alphabet, so it is written as a single
small text file by Spark (``coalesce(1)``) into ``{out_dir}/vocab.json/``;
the special-token and feature-extractor settings go to
``{out_dir}/preprocessor.json/``.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxframe.config import BOS_EOS_TOKENS, INPUT_PAD, PAD_TOKENS, TARGET_RATE, UNK_TOKENS, WORD_DELIMITER
from voxframe.operators.vocabulary import is_special


def vocabulary_json(pairs: DataFrame, token_col: str = "token", id_col: str = "id") -> DataFrame:
    """One row, ``json``: the object ``{token: id, ...}`` of a ``(token, id)`` table."""
    entries = F.map_from_entries(F.collect_list(F.struct(F.col(token_col), F.col(id_col).cast("int"))))
    return pairs.agg(F.to_json(entries).alias("json"))


def settings_json(unk_token: str, pad_token: str, word_delimiter: str = WORD_DELIMITER,
                  sampling_rate: int = TARGET_RATE, do_normalize: bool = True) -> str:
    """Tokenizer and feature-extractor settings that travel with a vocabulary."""
    return json.dumps({
        "unk_token": unk_token, "pad_token": pad_token, "word_delimiter_token": word_delimiter,
        "feature_size": 1, "sampling_rate": sampling_rate, "padding_value": INPUT_PAD,
        "do_normalize": do_normalize, "return_attention_mask": True,
    }, sort_keys=True)


def write_vocabulary(pairs: DataFrame, out_dir: str, token_col: str = "token", id_col: str = "id",
                     settings: str | None = None) -> DataFrame:
    """Write the vocabulary JSON and its settings; returns the one-row JSON frame."""
    doc = vocabulary_json(pairs, token_col, id_col)
    doc.coalesce(1).write.mode("errorifexists").text(f"{out_dir}/vocab.json")
    if settings is None:
        tokens = pairs.select(F.col(token_col).alias("t"))
        found = tokens.agg(F.max(F.when(F.col("t").isin(list(UNK_TOKENS)), F.col("t"))).alias("unk"),
                           F.max(F.when(F.col("t").isin(list(PAD_TOKENS)), F.col("t"))).alias("pad")).first()
        settings = settings_json(found["unk"] or UNK_TOKENS[1], found["pad"] or PAD_TOKENS[1])
    spark = pairs.sparkSession
    spark.createDataFrame([(settings,)], "value string").coalesce(1).write.mode("errorifexists").text(
        f"{out_dir}/preprocessor.json")
    return doc


def read_vocabulary(spark: SparkSession, out_dir: str) -> DataFrame:
    """``(token, id, is_special)`` from a written vocabulary; a malformed file fails the job."""
    text = spark.read.text(f"{out_dir}/vocab.json", wholetext=True)
    parsed = text.select(F.from_json(F.col("value"), "map<string,int>", {"mode": "FAILFAST"}).alias("m"))
    checked = parsed.select(F.when(F.col("m").isNull(), F.raise_error(F.lit("malformed vocabulary file")))
                            .otherwise(F.col("m")).alias("m"))
    pairs = checked.select(F.explode("m").alias("token", "id"))
    return pairs.select("token", F.col("id").cast("int"), is_special(F.col("token")).alias("is_special"))


SPECIAL_TOKENS = (WORD_DELIMITER, *UNK_TOKENS, *PAD_TOKENS, *BOS_EOS_TOKENS)

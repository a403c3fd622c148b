"""From raw documents to shuffled training shards.

Each stage reads what the one before it wrote, so a stopped run loses one
stage at most. Every stage but the last returns the columns it was given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxframe.llm import decontamination, language_id, sharding, simhash, source_mixing
from voxframe.llm.queries import held_out
from voxframe.llm.text import ROW_KEY, first_of_key, with_row_key, word_count
from voxframe.session import run_folder
from voxframe.sources.tables import read_table

N_SHARDS = 8


def keep_identified_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents without a recognisable language: null texts and texts without letters."""
    profiles = language_id.learn_profiles(docs.where(~held_out(F.col("doc_id"))))
    marked = docs.withColumn("_language", language_id.language_of(F.col("text"), profiles))
    return marked.where(F.col("_language.lang") != language_id.UNDETERMINED).select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold a benchmark item."""
    keyed = with_row_key(docs)
    leaks = decontamination.find_leaks(keyed, read_table(spark, sf_dir, "benchmark"), ROW_KEY)
    return keyed.join(leaks.select(ROW_KEY).distinct(), ROW_KEY, "left_anti").select(docs.columns)


def mix_to_target_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leaves out or repeats documents so that the sources reach their target shares of words."""
    keyed = with_row_key(docs)
    mixed = source_mixing.mix_sources(keyed, ROW_KEY, word_count(F.col("text")))
    copies = mixed.groupBy(ROW_KEY).agg(F.sum("copies").alias("_copies")).where("_copies > 0")
    chosen = first_of_key(keyed.join(copies, ROW_KEY))
    return chosen.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int")))).select(docs.columns)


def write_training_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Shuffles the documents into shards; returns them with their shard and slot."""
    return sharding.write_shards(docs, N_SHARDS).select("row.*", "shard", "slot")


STAGES = [
    ("language identification", keep_identified_languages),
    ("near-duplicate removal", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_to_target_weights),
    ("sharding", write_training_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder, each written to the shared work folder."""
    docs, folder = read_table(spark, sf_dir, "documents"), run_folder(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES):
        target = f"{folder}/stage-{number}"
        stage(spark, docs, sf_dir).write.parquet(target)
        docs = spark.read.parquet(target)
    return docs

"""The corpus jobs: each reads its whole table from a folder and returns a full result."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voxframe.llm import (decontamination, language_id, line_dedup, quality_rules, repeated_bytes, sharding, simhash,
                           source_mixing, toxicity, url_rules, warc_bundles)
from voxframe.llm.text import text_key, word_count
from voxframe.sources.tables import read_table


def held_out(id_col: Column) -> Column:
    """The quarter of documents that no model learns from, picked by id; null ids belong to it."""
    return F.coalesce(F.crc32(id_col.cast("string")) % 4 == 2, F.lit(True))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of the quality rules for every document."""
    judged = quality_rules.apply_rules(read_table(spark, data_dir, "documents"))
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return judged.select(*first, *[c for c in judged.columns if c not in first])


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the labelled ones that are not held out."""
    docs = read_table(spark, data_dir, "documents")
    profiles = language_id.learn_profiles(docs.where(~held_out(F.col("doc_id"))))
    found = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                        language_id.language_of(F.col("text"), profiles).alias("p"))
    return found.select("doc_id", "held_out", F.col("p.lang").alias("lang_pred"), "p.score")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix with weights 5, 2, 1 over the sources takes."""
    docs = read_table(spark, data_dir, "documents").withColumn("_text_key", text_key(F.col("text")))
    mixed = source_mixing.mix_sources(docs, ["doc_id", "_text_key"], word_count(F.col("text")))
    return mixed.select("doc_id", "size", "source_size", "target",
                        (F.col("copies") * F.col("size")).alias("taken"), "copies")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, verbatim or with its numbers and names changed."""
    docs, items = (read_table(spark, data_dir, t) for t in ("documents", "benchmark"))
    return decontamination.find_leaks(docs, items, ["doc_id"])


def shard_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents written to eight shuffled shards of equal row counts, read back."""
    text = F.coalesce(F.col("row.text"), F.lit(""))
    saved = sharding.write_shards(read_table(spark, data_dir, "documents"), 8)
    return saved.select(F.col("row.doc_id").alias("doc_id"), (F.octet_length(text) + 1).cast("long").alias("size"),
                        F.crc32(text).alias("text_crc32"), F.lit("rows").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    docs = read_table(spark, data_dir, "documents")
    return simhash.near_duplicate_groups(docs, ["doc_id"]).select(
        "doc_id", simhash.hexadecimal(F.col("fp")).alias("fingerprint"), "component_id")


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document once each 100-byte string seen before is cut."""
    cut = repeated_bytes.remove_repeats(read_table(spark, data_dir, "documents"), finish=repeated_bytes.sha256)
    return cut.withColumnRenamed("kept", "kept_sha256")


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the blocks of lines that an earlier one already has."""
    return line_dedup.drop_repeated_blocks(read_table(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All web pages written to WARC archives and read back."""
    index = warc_bundles.write_archives(read_table(spark, data_dir, "pages"))
    return warc_bundles.read_archives(index)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones that are not held out."""
    docs, labels = (read_table(spark, data_dir, t) for t in ("documents", "labels"))
    marked = labels.where(~held_out(F.col("doc_id"))).select("doc_id", "toxic")
    model = toxicity.learn(docs.select("doc_id", "text").join(marked, "doc_id"))
    scored = toxicity.with_toxicity(docs, model, ["doc_id", held_out(F.col("doc_id")).alias("held_out")])
    first = ["doc_id", "held_out", "score"]
    return scored.select(*first, (F.col("score") >= 0.3).cast("int").alias("predicted"),
                         *[c for c in scored.columns if c not in first])


#: Which sites a crawl keeps: (verdict, host, start of the path).
SITE_RULES = [("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"),
              ("block", "net", "/es/"), ("block", "net", "/fr/")]


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each web page's address is allowed, by the site rules or by what they have in common."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return url_rules.judge_urls(pages, SITE_RULES).select("page_id", "host", "path", "rule", "verdict", "mined_rule")

"""Manifest jobs: reading lines, path rules, samples, quality checks, text and labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voxframe.config import CLIP_ROOT, DEFAULT_SEED, LABEL_IGNORE
from voxframe.functions.arrays import chars
from voxframe.functions.ctc import decode_labels as decode_labels_expr
from voxframe.functions.ctc import unmask_labels as unmask_expr
from voxframe.functions.paths import resolve_clip_path as resolve_expr
from voxframe.functions.paths import wav_name as wav_name_expr
from voxframe.functions.text import apply_case, encode_chars, strip_punctuation
from voxframe.functions.text import normalize_text as normalize_expr
from voxframe.operators import sampling
from voxframe.operators.vocabulary import distinct_characters as distinct_chars_op
from voxframe.operators.vocabulary import vocabulary_info, with_vocabulary
from voxframe.session import table_folder
from voxframe.sources.manifest import manifest_lines
from voxframe.sources.publish import publish, read_current
from voxframe.sources.tables import read_table


def read_manifest(spark: SparkSession, data_dir: str, splits: tuple[str, ...] = ("train", "test")) -> DataFrame:
    """Manifest lines of ``splits`` with their 0-based position in the split file."""
    lines = manifest_lines(read_table(spark, data_dir, "utterances"), splits=splits, with_row_idx=True)
    return lines.select("split", "row_idx", "line_no", "path", "sentence", "client_id")


def resolve_clip_path(spark: SparkSession, data_dir: str, clip_root: str = CLIP_ROOT) -> DataFrame:
    """Each line's full clip location: absolute paths kept, relative ones under the root."""
    u = read_table(spark, data_dir, "utterances")
    return u.select("split", "line_no", resolve_expr(F.col("path"), clip_root).alias("clip_path"))


def wav_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """The converted WAV name of each distinct manifest path."""
    u = read_table(spark, data_dir, "utterances").select("path").distinct()
    return u.select("path", wav_name_expr(F.col("path")).alias("wav_file"))


def take_first(spark: SparkSession, data_dir: str, n_train: int = 500, n_test: int = 100,
               others: dict[str, int] | None = None) -> DataFrame:
    """The first lines of each split by file position, before any clip is checked."""
    u = read_table(spark, data_dir, "utterances").select("split", "line_no", "path", "sentence")
    limits = {"train": n_train, "test": n_test, **(others or {})}
    return sampling.take_first(u, limits)


def sample_rows(spark: SparkSession, data_dir: str, n: int = 5, seed: int = DEFAULT_SEED) -> DataFrame:
    """A seeded sample of ``n`` lines per split, the same on any partitioning."""
    u = read_table(spark, data_dir, "utterances").select("split", "line_no", "path", "sentence")
    return sampling.sample_rows(u, n=n, seed=seed)


def sample_with_replacement(spark: SparkSession, data_dir: str, k: int = 5, seed: int = DEFAULT_SEED,
                            split: str = "test") -> DataFrame:
    """``k`` independent single-line draws from one split, repeats allowed."""
    u = (read_table(spark, data_dir, "utterances").where(F.col("split") == split)
         .select("split", "line_no", "path", "sentence"))
    return sampling.sample_with_replacement(u, k=k, seed=seed).select(
        "draw", "split", "line_no", "path", "sentence")


def validate_manifest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each line accepted or quarantined with the first reason that applies.

    Reasons, in order: ``null_sentence``, ``blank_sentence``, ``no_letters``,
    ``repeated_line`` (same path and sentence earlier in the split) and
    ``conflicting_label`` (same path earlier, in any split, with another
    sentence). Earlier-line facts are grouped aggregates joined back, so a
    path listed many times never lands whole in one window task.

    The lines are written once with all their columns, accepted and
    quarantined ones in folders of their own, replacing the last run's.
    """
    u = read_table(spark, data_dir, "utterances")
    same = (u.groupBy("split", "path", "sentence").agg(F.min("line_no").alias("_first_same")))
    per_sentence = u.groupBy("path", "sentence").agg(F.min("line_no").alias("_m"))
    best = per_sentence.groupBy("path").agg(F.min(F.struct("_m", "sentence")).alias("_b1"))
    second = (per_sentence.join(best, "path")
              .where(~F.col("sentence").eqNullSafe(F.col("_b1.sentence")))
              .groupBy("path").agg(F.min("_m").alias("_m2")))
    checked = (u.join(same, ["split", "path", "sentence"], "left")
               .join(best, "path", "left").join(second, "path", "left"))
    other_first = F.when(F.col("sentence").eqNullSafe(F.col("_b1.sentence")), F.col("_m2")).otherwise(F.col("_b1._m"))
    s = F.col("sentence")
    reason = (F.when(s.isNull(), "null_sentence")
              .when(s.rlike(r"^(?U)\s*$"), "blank_sentence")
              .when(~strip_punctuation(s).rlike(r"\p{L}"), "no_letters")
              .when(F.col("_first_same") < F.col("line_no"), "repeated_line")
              .when(other_first < F.col("line_no"), "conflicting_label"))
    judged = checked.select(*u.columns, reason.isNull().alias("accepted"), reason.alias("reason"))
    out_dir = out_dir or table_folder(spark, "validated_manifest", data_dir)
    publish(judged, out_dir, partition_by=["accepted"])
    return read_current(spark, out_dir).select("split", "line_no", "path", F.col("accepted").cast("boolean"), "reason")


def manifest_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paths listed more than once: count, distinct labels, and where they first occur."""
    u = read_table(spark, data_dir, "utterances").select("split", "line_no", "path", "sentence")
    agg = u.groupBy("path").agg(
        F.count(F.lit(1)).alias("lines"),
        (F.count_distinct("sentence") + F.max(F.col("sentence").isNull().cast("int"))).cast("long").alias("sentences"),
        F.min(F.struct("line_no", "split")).alias("_first"))
    return (agg.where(F.col("lines") >= 2)
            .select("path", "lines", "sentences", (F.col("sentences") > 1).alias("conflicting"),
                    F.col("_first.split").alias("first_split"), F.col("_first.line_no").alias("first_line")))


def basename_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Converted-WAV names claimed by two or more distinct manifest paths."""
    u = read_table(spark, data_dir, "utterances").select("path").distinct()
    named = u.select(wav_name_expr(F.col("path")).alias("wav_file"), "path")
    agg = named.groupBy("wav_file").agg(F.count(F.lit(1)).alias("n_paths"),
                                        F.sort_array(F.collect_list("path")).alias("paths"))
    return agg.where(F.col("n_paths") >= 2)


def speaker_split_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Speakers with lines in two or more splits, and their paths listed in several splits."""
    u = read_table(spark, data_dir, "utterances").select("client_id", "split", "path")
    per_path = (u.groupBy("client_id", "path").agg(F.count_distinct("split").alias("_splits"))
                .groupBy("client_id").agg(F.count(F.when(F.col("_splits") >= 2, 1)).alias("shared_paths")))
    per_speaker = u.groupBy("client_id").agg(F.sort_array(F.collect_set("split")).alias("splits"),
                                             F.count(F.lit(1)).alias("lines"))
    return (per_speaker.where(F.size("splits") >= 2).join(per_path, "client_id")
            .select("client_id", "splits", "lines", F.col("shared_paths").cast("long")))


def top_speakers(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` speakers with the most distinct (path, speaker) lines, and their share."""
    pairs = read_table(spark, data_dir, "utterances").select("path", "client_id").distinct()
    per = pairs.groupBy("client_id").agg(F.count(F.lit(1)).alias("lines"))
    total = pairs.agg(F.count(F.lit(1))).scalar()
    top = per.orderBy(F.desc("lines"), F.asc("client_id")).limit(k)
    w = Window.orderBy(F.desc("lines"), F.asc("client_id"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "client_id", "lines",
                      (F.col("lines") / total).alias("share"))


def distinct_speakers_estimate(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct speakers per split (about 1% standard error)."""
    u = read_table(spark, data_dir, "utterances").select("split", "client_id")
    return u.groupBy("split").agg(F.approx_count_distinct("client_id", rsd).cast("long").alias("speakers"),
                                  F.count(F.lit(1)).alias("lines"))


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentences with , ? . ! - ; : " deleted and lower-cased."""
    u = read_table(spark, data_dir, "utterances")
    return u.select("split", "line_no", normalize_expr(F.col("sentence")).alias("text"))


def distinct_characters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Characters used in train sentences as written, with their counts."""
    u = read_table(spark, data_dir, "utterances").where(F.col("split") == "train").select("sentence")
    return distinct_chars_op(u)


def _vocab(spark: SparkSession, data_dir: str, vocab_name: str) -> DataFrame:
    tokens = read_table(spark, data_dir, "model_tokens").where(F.col("vocab_name") == vocab_name)
    return vocabulary_info(tokens)


def _with_vocab(rows: DataFrame, vocab: DataFrame, vocab_name: str) -> DataFrame:
    """Attach one vocabulary's lookups to every row, as a scalar value (no join)."""
    return with_vocabulary(rows, vocab)


def encode_labels(spark: SparkSession, data_dir: str, vocab_name: str = "lower", case: str = "keep") -> DataFrame:
    """Each sentence as character token ids of a model vocabulary."""
    u = read_table(spark, data_dir, "utterances").select("split", "line_no", "sentence")
    v = _with_vocab(u, _vocab(spark, data_dir, vocab_name), vocab_name)
    return v.select("split", "line_no",
                    encode_chars(apply_case(F.col("sentence"), case), F.col("token_ids"),
                                 F.col("unk_id")).alias("labels"))


def decode_labels(spark: SparkSession, data_dir: str, vocab_name: str = "lower") -> DataFrame:
    """Encoded labels turned back into reference text, double letters kept."""
    enc = encode_labels(spark, data_dir, vocab_name)
    v = _with_vocab(enc, _vocab(spark, data_dir, vocab_name), vocab_name)
    return v.select("split", "line_no",
                    decode_labels_expr(unmask_expr(F.col("labels"), F.col("pad_id")), F.col("tokens"),
                                       F.col("pad_id")).alias("reference"))


def unmask_labels(spark: SparkSession, data_dir: str, vocab_name: str = "lower", batch_size: int = 8) -> DataFrame:
    """Labels padded with -100 per batch, with -100 turned back into the pad id."""
    from voxframe.operators.batching import assign_batches, pad_to_batch
    enc = encode_labels(spark, data_dir, vocab_name)
    batches = assign_batches(enc.select("split", "line_no"), batch_size=batch_size)
    padded = pad_to_batch(batches, enc, "labels", LABEL_IGNORE, "int")
    v = _with_vocab(padded, _vocab(spark, data_dir, vocab_name), vocab_name)
    return v.select("split", "line_no", unmask_expr(F.col("labels"), F.col("pad_id")).alias("label_ids"))


def unknown_token_rate(spark: SparkSession, data_dir: str, case: str = "keep") -> DataFrame:
    """Share of label characters each model vocabulary cannot encode, per split.

    Characters are counted per (split, character) with a partial aggregate,
    then checked against every vocabulary's token list.
    """
    u = read_table(spark, data_dir, "utterances").select("split", "sentence")
    counts = (u.where(F.col("sentence").isNotNull()).select("split", F.explode(chars(apply_case(F.col("sentence"), case))).alias("ch"))
              .where(F.col("ch") != " ")
              .groupBy("split", "ch").agg(F.count(F.lit(1)).alias("n")))
    vocabs = vocabulary_info(read_table(spark, data_dir, "model_tokens"))
    listing = vocabs.agg(F.collect_list(F.struct("vocab_name", F.map_keys("token_ids").alias("known")))).scalar()
    # Every pair of vocabulary and split has a row, also a split without characters.
    per = (u.select("split").distinct().join(counts, "split", "left")
           .select("split", "ch", "n", F.explode(listing).alias("v")))
    known = F.array_contains(F.col("v.known"), F.col("ch")) | (F.col("ch") == "|")
    return (per.groupBy(F.col("v.vocab_name").alias("vocab_name"), "split")
            .agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("characters"),
                 F.coalesce(F.sum(F.when(~known, F.col("n"))), F.lit(0)).cast("long").alias("unknown"))
            .withColumn("rate", F.try_divide(F.col("unknown").cast("double"),
                                             F.nullif(F.col("characters"), F.lit(0)).cast("double"))))

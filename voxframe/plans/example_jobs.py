"""Training and evaluation examples: preparation, batch plans, padding and inference."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voxframe.config import CLIP_ROOT, DEFAULT_SEED, INPUT_PAD, LABEL_IGNORE
from voxframe.functions.arrays import let
from voxframe.functions.ctc import argmax_ids, ctc_decode
from voxframe.functions.text import encode_chars
from voxframe.operators import batching, wav
from voxframe.operators import clips as clip_ops
from voxframe.operators.decode import mono_16k
from voxframe.operators.inference import logits_column
from voxframe.operators.ordering import number_within
from voxframe.operators.sampling import sample_rows, take_first
from voxframe.operators.vocabulary import (fit_vocabulary, fitted_vocabulary_info, vocabulary_info,
                                           with_vocabulary)
from voxframe.plans.catalogue_jobs import clip_store, decoded_lines, headers
from voxframe.session import checkpoint_dir, run_folder, table_folder
from voxframe.sources import vocabulary as vocab_io
from voxframe.sources.publish import publish, read_current
from voxframe.sources.tables import read_table

EXAMPLE_COLUMNS = ["split", "line_no", "path", "text", "input_values", "labels"]


def _lines(spark, data_dir, splits, limits):
    """Manifest lines of ``splits``; a split with a limit keeps only its first lines."""
    u = (read_table(spark, data_dir, "utterances").where(F.col("split").isin(list(splits)))
         .select("split", "line_no", "path", "sentence"))
    capped = {s: n for s, n in (limits or {}).items() if n is not None}
    if not capped:
        return u
    free = [s for s in splits if s not in capped]
    kept = take_first(u.where(F.col("split").isin(list(capped))), capped)
    return kept.unionByName(u.where(F.col("split").isin(free))) if free else kept


def _example_lines(spark, data_dir, max_train, max_test, clip_root, vocabulary, parse=wav.parse_wav):
    """Train and test lines with the header facts of their clips, and the vocabulary."""
    lines = _lines(spark, data_dir, ("train", "test"), {"train": max_train, "test": max_test})
    if vocabulary is None:
        vocabulary = fit_vocabulary(lines.where(F.col("split") == "train").select("sentence"))
    return clip_ops.lines_with_headers(lines, headers(spark, data_dir, parse=parse), clip_root), vocabulary


def _split_outcomes(spark, data_dir, lines, vocabulary, parse=wav.parse_wav) -> tuple[DataFrame, DataFrame]:
    """Examples of the lines whose clip decodes, and the rejected rest.

    Audio is decoded where the clip store keeps it; only lines move.
    """
    ok = F.col("audio.error_code").isNull()
    decoder = mono_16k(normalize=True, parse=parse)
    decoded = clip_ops.with_content(lines.where(ok), clip_store(spark, data_dir)).select(
        "split", "line_no", "path", "sentence", decoder(F.col("content"))["samples"].alias("input_values"))
    examples = with_vocabulary(decoded, fitted_vocabulary_info(vocabulary, "fitted")).select(
        "split", "line_no", "path", F.col("sentence").alias("text"), "input_values",
        encode_chars(F.col("sentence"), F.col("token_ids"), F.col("unk_id")).alias("labels"))
    return examples, lines.where(~ok).select("split", "line_no", "path", F.col("audio.error_code").alias("reason"))


def prepared_examples(spark: SparkSession, data_dir: str, max_train: int | None = None,
                      max_test: int | None = None, clip_root: str = CLIP_ROOT,
                      vocabulary: DataFrame | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``(examples, rejected, vocabulary)`` for the train and test splits, lazily.

    Waveforms: unit scale, channels averaged, linearly resampled to 16 kHz,
    normalised per clip. Labels: the sentence encoded with the vocabulary
    fitted on the (taken) train sentences. Lines are taken first and lines
    whose clip fails are rejected after, with the reason.
    """
    lines, vocabulary = _example_lines(spark, data_dir, max_train, max_test, clip_root, vocabulary)
    examples, rejected = _split_outcomes(spark, data_dir, lines, vocabulary)
    return examples, rejected, vocabulary


def prepared_lengths(spark: SparkSession, data_dir: str, clip_root: str = CLIP_ROOT,
                     with_labels: bool = False) -> DataFrame:
    """``(split, line_no, n_samples, n_labels)`` of the prepared examples, without decoding samples.

    Batch plans need only which lines survive and how long their waveform and
    label are; both follow from the WAV header and the sentence, so the
    waveforms are never materialised. ``with_labels`` keeps the label ids as
    well. The table is checkpointed to the cluster's checkpoint folder (a few
    integers per line).
    """
    lines = _lines(spark, data_dir, ("train", "test"), None)
    vocabulary = fit_vocabulary(lines.where(F.col("split") == "train").select("sentence"))
    info = fitted_vocabulary_info(vocabulary, "fitted")
    probed = clip_ops.lines_with_headers(lines, headers(spark, data_dir), clip_root)
    good = with_vocabulary(probed.where(F.col("audio.error_code").isNull()), info)
    labels = encode_chars(F.col("sentence"), F.col("token_ids"), F.col("unk_id"))
    lengths = good.select("split", "line_no", "path", F.col("audio.n_samples").cast("int").alias("n_samples"),
                          F.coalesce(F.size(labels), F.lit(0)).cast("int").alias("n_labels"),
                          *([labels.alias("labels")] if with_labels else []))
    # Batch plans read this small table several times (numbering, joins);
    # checkpointing it reads the clip files once instead of once per use.
    checkpoint_dir(spark)
    return lengths.checkpoint()


def prepare_examples(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                     max_train: int | None = None, max_test: int | None = None,
                     clip_root: str = CLIP_ROOT, parse: Callable = wav.parse_wav) -> DataFrame:
    """Prepare examples and publish them, partitioned by split, with vocabulary and rejects.

    ``out_dir/examples`` is replaced as a whole on every run: the vocabulary
    files and the rejected lines lie in the same version folder as the examples they
    belong to, under ``_vocabulary`` and ``_rejected``. Rejects come from the
    clip catalogue, so audio is read once.
    ``parse`` decodes formats other than WAV. Returns the published examples.
    """
    out_dir = out_dir or table_folder(spark, "prepared_examples", data_dir)
    lines, vocabulary = _example_lines(spark, data_dir, max_train, max_test, clip_root, None, parse)
    checkpoint_dir(spark)
    vocabulary = vocabulary.checkpoint()
    examples, rejected = _split_outcomes(spark, data_dir, lines, vocabulary, parse)

    def beside(folder: str) -> None:
        vocab_io.write_vocabulary(vocabulary, f"{folder}/_vocabulary", settings=vocab_io.settings_json("[UNK]", "[PAD]"))
        rejected.write.parquet(f"{folder}/_rejected")

    publish(examples, f"{out_dir}/examples", partition_by=["split"], beside=beside)
    return read_current(spark, f"{out_dir}/examples").select(*EXAMPLE_COLUMNS)


def write_examples(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish prepared examples as a split-partitioned table and read them back."""
    out_dir = out_dir or table_folder(spark, "examples_table", data_dir)
    examples, _, _ = prepared_examples(spark, data_dir)
    publish(examples.select("split", "line_no", "input_values", "labels"), out_dir, partition_by=["split"])
    return read_current(spark, out_dir).select("split", "line_no", "input_values", "labels")


# --- batch plans ---------------------------------------------------------------------

def assign_batches(spark: SparkSession, data_dir: str, batch_size: int = 8, epochs: int = 1,
                   seed: int = DEFAULT_SEED, shuffle: bool | None = None) -> DataFrame:
    """Fixed-size batches of the prepared examples (train shuffled per epoch, test in order)."""
    keys = prepared_lengths(spark, data_dir).select("split", "line_no")
    return batching.assign_batches(keys, batch_size, epochs, seed, shuffle)


def group_by_length(spark: SparkSession, data_dir: str, batch_size: int = 4, mega: int | None = None,
                    seed: int = DEFAULT_SEED) -> DataFrame:
    """Length-grouped batches of the train examples."""
    lengths = (prepared_lengths(spark, data_dir).where(F.col("split") == "train")
               .select("line_no", F.col("n_samples").alias("length")))
    return batching.group_by_length(lengths, batch_size, mega, seed)


def pad_inputs(spark: SparkSession, data_dir: str, batch_size: int = 8, seed: int = DEFAULT_SEED) -> DataFrame:
    """Waveforms right-padded with 0.0 to their batch's longest, with attention masks.

    The plan and the batch maxima come from header-derived lengths (keys and
    integers only); the decoded waveforms meet them in a single join.
    """
    lengths = prepared_lengths(spark, data_dir).withColumnRenamed("n_samples", "n")
    plan = batching.assign_batches(lengths, batch_size, 1, seed, carry=("n", "path"))
    plan = plan.withColumn("batch_max", F.max("n").over(Window.partitionBy("split", "epoch", "batch")))
    values = batching.pad_to(F.col("audio.samples"), F.col("batch_max"), INPUT_PAD, "float")
    return decoded_lines(spark, data_dir, plan, mono_16k(normalize=True)).select(
        "split", "epoch", "batch", "pos", values.alias("input_values"),
        batching.attention_mask(F.col("n"), F.col("batch_max")).alias("attention_mask"),
        (F.col("batch_max") - F.col("n")).cast("int").alias("n_pad"))


def training_batches(spark: SparkSession, data_dir: str, batch_size: int = 8, seed: int = DEFAULT_SEED,
                     out_dir: str | None = None) -> DataFrame:
    """One row per batch with padded waveforms and labels, written as a table for an outside trainer.

    ``line_nos``, ``input_values`` and ``labels`` list the batch's examples in
    order. Waveforms end in 0.0 and labels in -100 up to the batch's longest.
    """
    lengths = prepared_lengths(spark, data_dir, with_labels=True)
    plan = batching.assign_batches(lengths, batch_size, 1, seed, carry=("path", "labels"))
    audio = decoded_lines(spark, data_dir, plan, mono_16k(normalize=True))
    example = F.struct("pos", "line_no", F.col("audio.samples").alias("samples"),
                       F.coalesce("labels", F.array().cast("array<int>")).alias("labels"))
    rows = audio.groupBy("split", "epoch", "batch").agg(F.array_sort(F.collect_list(example)).alias("rows"))

    def padded(field: str, pad_value, element_type: str):
        longest = F.array_max(F.transform("rows", lambda r: F.size(r[field])))
        return let(longest, lambda n: F.transform(
            "rows", lambda r: batching.pad_to(r[field], n, pad_value, element_type)))

    out_dir = out_dir or table_folder(spark, "training_batches", data_dir)
    publish(rows.select("split", "epoch", "batch", F.col("rows.line_no").alias("line_nos"),
                        padded("samples", INPUT_PAD, "float").alias("input_values"),
                        padded("labels", LABEL_IGNORE, "int").alias("labels")), out_dir)
    return read_current(spark, out_dir)


def pad_labels(spark: SparkSession, data_dir: str, batch_size: int = 8, seed: int = DEFAULT_SEED) -> DataFrame:
    """Label ids right-padded with -100 (ignored by the loss) to their batch's longest.

    Only clip headers are read, to tell which lines are examples.
    """
    labelled = prepared_lengths(spark, data_dir, with_labels=True).withColumnRenamed("n_labels", "n")
    plan = batching.assign_batches(labelled.select("split", "line_no", "n"), batch_size, 1, seed, carry=("n",))
    p = batching.pad_to_batch(plan, labelled, "labels", LABEL_IGNORE, "int")
    return p.select("split", "epoch", "batch", "pos", "labels")


def padding_savings(spark: SparkSession, data_dir: str, batch_size: int = 4, seed: int = DEFAULT_SEED) -> DataFrame:
    """Padding of plain shuffled batches against length-grouped batches, train split."""
    lengths = (prepared_lengths(spark, data_dir).where(F.col("split") == "train")
               .select("split", "line_no", F.col("n_samples").alias("length")))
    plain = (batching.assign_batches(lengths.select("split", "line_no"), batch_size, 1, seed, True)
             .join(lengths, ["split", "line_no"]).select(F.lit("plain").alias("method"), "batch", "length"))
    grouped = batching.group_by_length(lengths.select("line_no", "length"), batch_size, None, seed).select(
        F.lit("grouped").alias("method"), "batch", "length")
    per_batch = plain.unionByName(grouped).groupBy("method", "batch").agg(
        F.max("length").alias("_max"), F.count(F.lit(1)).alias("_rows"), F.sum("length").alias("_sum"))
    out = per_batch.groupBy("method").agg(
        F.count(F.lit(1)).alias("batches"), F.sum("_sum").cast("long").alias("real_samples"),
        F.sum(F.col("_max") * F.col("_rows") - F.col("_sum")).cast("long").alias("pad_samples"))
    total = F.col("real_samples") + F.col("pad_samples")
    return out.withColumn("pad_share", F.try_divide(F.col("pad_samples").cast("double"),
                                                    F.nullif(total, F.lit(0)).cast("double")))


def epoch_batch_plan(spark: SparkSession, data_dir: str, epochs: int = 3, batch_size: int = 8,
                     seed: int = DEFAULT_SEED) -> DataFrame:
    """Shuffled train batches for several epochs, with lengths only (no waveforms)."""
    lengths = prepared_lengths(spark, data_dir).where(F.col("split") == "train")
    plan = batching.assign_batches(lengths.select("split", "line_no"), batch_size, epochs, seed, True)
    return plan.join(lengths, ["split", "line_no"]).select("epoch", "line_no", "batch", "pos", "n_samples",
                                                           "n_labels")


# --- chunk padding of PCM-scale examples ---------------------------------------------

def _pcm_chunks(spark, data_dir, limits, chunk_size, label_pad, vocab_name, clip_root):
    """Chunk-padded PCM examples and the rejected lines, decoding each clip once.

    A header pass gives every line's outcome, waveform length and label
    length; it is checkpointed (a few integers per line) and feeds both the
    rejects and the chunk plan, so chunk maxima are known before any
    waveform exists. The decoded payload then meets the plan in one join.
    """
    lines = _lines(spark, data_dir, ("train", "test"), limits) if limits else \
        read_table(spark, data_dir, "utterances").select("split", "line_no", "path", "sentence")
    tokens = read_table(spark, data_dir, "model_tokens").where(F.col("vocab_name") == vocab_name)
    info = vocabulary_info(tokens)

    def labelled(df):
        return with_vocabulary(df, info).withColumn(
            "labels", encode_chars(F.col("sentence"), F.col("token_ids"), F.col("unk_id")))

    probed = labelled(clip_ops.lines_with_headers(lines, headers(spark, data_dir), clip_root))
    checkpoint_dir(spark)
    outcomes = probed.select("split", "line_no", "path", "sentence", F.col("audio.error_code").alias("reason"),
                             F.col("audio.n_samples").cast("int").alias("n"),
                             F.coalesce(F.size("labels"), F.lit(0)).cast("int").alias("n_lab")).checkpoint()
    good = outcomes.where(F.col("reason").isNull())
    numbered = number_within(good.drop("reason"), ["split"], ["line_no"], name="_i")
    chunk = Window.partitionBy("split", "chunk")
    plan = (numbered.withColumn("chunk", F.floor(F.col("_i") / chunk_size).cast("int"))
            .withColumn("batch_max", F.max("n").over(chunk))
            .withColumn("label_max", F.max("n_lab").over(chunk)))
    planned = labelled(decoded_lines(spark, data_dir, plan, mono_16k(scale="pcm", normalize=True), clip_root))
    pad_value = F.col("pad_id") if label_pad is None else F.lit(label_pad)
    out = planned.select(
        "split", "line_no", "chunk",
        batching.pad_to(F.col("audio.samples"), F.col("batch_max"), INPUT_PAD, "float").alias("input_values"),
        F.concat(F.coalesce(F.col("labels"), F.array().cast("array<int>")),
                 F.array_repeat(pad_value.cast("int"),
                                F.greatest(F.col("label_max") - F.col("n_lab"), F.lit(0)).cast("int"))
                 ).alias("labels"),
        F.col("n").alias("_n"), F.col("batch_max").alias("_max"))
    rejected = outcomes.where(F.col("reason").isNotNull()).select("split", "line_no", "path", "reason")
    return out, rejected


def pad_chunks(spark: SparkSession, data_dir: str, chunk_size: int = 1000, label_pad: int | None = None,
               vocab_name: str = "upper", clip_root: str = CLIP_ROOT) -> DataFrame:
    """Decodable lines padded within chunks of ``chunk_size`` rows in line order.

    Audio (PCM scale, normalised) is padded with 0.0; labels with
    ``label_pad``, by default the vocabulary's pad id.
    """
    out, _ = _pcm_chunks(spark, data_dir, None, chunk_size, label_pad, vocab_name, clip_root)
    return out.select("split", "line_no", "chunk", "input_values", "labels")


def prepare_subset_examples(spark: SparkSession, data_dir: str, n_train: int = 1000, n_test: int = 100,
                            chunk_size: int = 1000, vocab_name: str = "upper", clip_root: str = CLIP_ROOT,
                            rejects_dir: str | None = None) -> DataFrame:
    """The first ``n_train``/``n_test`` lines as chunk-padded PCM-scale examples.

    Labels use a model vocabulary as written (unknown characters to its UNK)
    and are padded with its pad id. Dropped lines are written with reasons.
    """
    out, rejected = _pcm_chunks(spark, data_dir, {"train": n_train, "test": n_test}, chunk_size, None,
                                vocab_name, clip_root)
    rejected.write.parquet(rejects_dir or f"{run_folder(spark, 'subset_examples')}/rejected")
    return out.select("split", "line_no", "chunk", "input_values",
                      batching.attention_mask(F.col("_n"), F.col("_max")).alias("attention_mask"), "labels")


# --- applying a model ----------------------------------------------------------------

def infer_logits(spark: SparkSession, data_dir: str, model_factory: Callable, clip_root: str = CLIP_ROOT) -> DataFrame:
    """Per-frame token scores of a caller's acoustic model for every prepared waveform.

    See :mod:`voxframe.operators.inference` for what a model factory is.
    """
    examples, _, _ = prepared_examples(spark, data_dir, clip_root=clip_root)
    infer = logits_column(model_factory)
    return examples.select("split", "line_no", "path", infer(F.col("input_values")).alias("logits")).withColumn(
        "frames", F.size("logits").cast("int"))


def transcribe_clips(spark: SparkSession, data_dir: str, model_factory: Callable, vocab_name: str = "upper",
                     n: int | None = None, seed: int = DEFAULT_SEED, clip_root: str = CLIP_ROOT) -> DataFrame:
    """Recognised text beside the expected label, for sampled lines (``n`` per split) or all.

    Waveforms are prepared as for the model (16 kHz mono, normalised), scored
    by the model and decoded greedily with the vocabulary it was trained on.
    """
    lines = read_table(spark, data_dir, "utterances").select("split", "line_no", "path", "sentence")
    if n is not None:
        lines = sample_rows(lines, n=n, seed=seed)
    decoded = decoded_lines(spark, data_dir, lines, mono_16k(normalize=True), clip_root)
    info = vocabulary_info(read_table(spark, data_dir, "model_tokens").where(F.col("vocab_name") == vocab_name))
    infer = logits_column(model_factory)
    scored = with_vocabulary(
        decoded.select("split", "line_no", "path", "sentence", infer(F.col("audio.samples")).alias("logits")), info)
    return scored.select("split", "line_no", "path", F.col("sentence").alias("label"),
                         ctc_decode(argmax_ids(F.col("logits")), F.col("tokens"), F.col("pad_id")).alias("hypothesis"))

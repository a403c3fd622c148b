"""Jobs that run saved recogniser models on raw clips."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voxframe.config import CLIP_ROOT, DEFAULT_SEED
from voxframe.functions.ctc import argmax_ids, ctc_decode
from voxframe.operators import clips as clip_ops
from voxframe.operators import evaluation as ev
from voxframe.operators._shipping import ship_by_value
from voxframe.operators.ctc_loss import ctc_loss_udf
from voxframe.operators.decode import mono_16k
from voxframe.operators.inference import onnx_model, saved_model_logits
from voxframe.operators.vocabulary import vocabulary_info
from voxframe.plans import example_jobs
from voxframe.plans.catalogue_jobs import decoded_lines, headers
from voxframe.session import run_folder
from voxframe.sources.storage import connect, write_whole
from voxframe.sources.tables import read_table


def unpack_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """``model_id``, ``vocab_name`` and ``uri`` of each model, saved as a file that all workers can read."""
    ship_by_value()
    folder = run_folder(spark, "models")

    def save(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, top = connect(folder)
        for batch in batches:
            ids, names, contents = (c.to_pylist() for c in batch.columns)
            for model_id, content in zip(ids, contents):
                write_whole(store, f"{top}/{model_id}.onnx", content)
            uris = [f"{folder}/{model_id}.onnx" for model_id in ids]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(uris)],
                                             names=["model_id", "vocab_name", "uri"])

    models = read_table(spark, data_dir, "acoustic_models").select("model_id", "vocab_name", "content")
    models.mapInArrow(save, "model_id long, vocab_name string, uri string").write.parquet(f"{folder}/listing")
    return spark.read.parquet(f"{folder}/listing")


def _one_model(spark, data_dir, model_id):
    """The model with this id, or the one with the smallest."""
    models = unpack_models(spark, data_dir)
    return (models if model_id is None else models.where(F.col("model_id") == model_id)).orderBy("model_id").first()


def infer_logits(spark: SparkSession, data_dir: str, model_id: int | None = None, clip_root: str = CLIP_ROOT) -> DataFrame:
    """Per-frame token scores of a saved model (by default the first) for every prepared waveform."""
    model = _one_model(spark, data_dir, model_id)
    return example_jobs.infer_logits(spark, data_dir, onnx_model(model["uri"]), clip_root)


def transcribe_clips(spark: SparkSession, data_dir: str, model_id: int | None = None, n: int | None = None,
                     seed: int = DEFAULT_SEED, clip_root: str = CLIP_ROOT) -> DataFrame:
    """What a saved model (by default the first) recognises beside each label, for ``n`` lines per split or all."""
    model = _one_model(spark, data_dir, model_id)
    return example_jobs.transcribe_clips(spark, data_dir, onnx_model(model["uri"]), model["vocab_name"], n, seed, clip_root)


def evaluate_models(spark: SparkSession, data_dir: str, split: str = "test", clip_root: str = CLIP_ROOT,
                    out_dir: str | None = None) -> DataFrame:
    """Word error rate and CTC loss of every saved model on the clips of a split.

    Each clip is decoded once for all models. What a model recognised is written beside each
    label to ``{out_dir}/recognised``, five pairs per model to ``{out_dir}/previews``. Lines
    whose clip fails are dropped for all models alike; repeated lines count
    each time. The loss leaves out lines without a label or without frames, and those with
    too few frames for their label, which are counted as infeasible.
    """
    out_dir = out_dir or run_folder(spark, "evaluate_models")
    lines = read_table(spark, data_dir, "utterances").where(F.col("split") == split).select(
        "split", "line_no", "path", "sentence")
    vocabularies = vocabulary_info(read_table(spark, data_dir, "model_tokens"))
    models = unpack_models(spark, data_dir)
    listed = models.agg(F.collect_list(F.struct("model_id", "vocab_name", "uri")).alias("all")).scalar()
    heard = decoded_lines(spark, data_dir, lines, mono_16k(normalize=True), clip_root).select(
        "line_no", "path", "sentence", F.col("audio.samples").alias("samples"), F.explode(listed).alias("m"))
    scored = heard.select("line_no", "path", "sentence", "m.model_id", "m.vocab_name",
                          saved_model_logits(F.col("samples"), F.col("m.uri")).alias("logits"))
    spelling = [F.col(c) for c in ("sentence", "upper", "token_ids")]
    pairs = scored.join(F.broadcast(vocabularies), "vocab_name").select(
        "model_id", "line_no", "path", "logits", "pad_id",
        ev.reference_text(*spelling, F.col("unk_text")).alias("reference"),
        ev.reference_labels(*spelling, F.col("unk_id")).alias("labels"),
        F.coalesce(ctc_decode(argmax_ids(F.col("logits")), F.col("tokens"), F.col("pad_id")), F.lit("")).alias("hypothesis"))
    usable = (F.size("logits") > 0) & (F.size("labels") > 0)
    loss = F.when(usable, ctc_loss_udf(F.col("logits"), F.col("labels"), F.col("pad_id")))
    pairs.select("model_id", "line_no", "path", "reference", "hypothesis", loss.alias("loss"),
                 F.size("labels").alias("n_labels")).write.parquet(f"{out_dir}/recognised")
    written = spark.read.parquet(f"{out_dir}/recognised")
    first = F.row_number().over(Window.partitionBy("model_id").orderBy("line_no", "path"))
    (written.withColumn("rank", first).where("rank <= 5").select("model_id", "rank", "path", "hypothesis", "reference")
     .write.parquet(f"{out_dir}/previews"))

    finite = F.col("loss") < float("inf")
    totals = ev.wer_by(ev.score_pairs(written), ["model_id"], [
        F.count(F.lit(1)).alias("lines"), F.avg(F.when(finite, F.col("loss") / F.col("n_labels"))).alias("mean_loss"),
        F.count_if(F.col("loss").isNotNull() & ~finite).alias("infeasible")])
    failed = clip_ops.lines_with_headers(lines, headers(spark, data_dir), clip_root).where("audio.error_code is not null")
    return (models.select("model_id").join(totals, "model_id", "left").na.fill(0, ["lines", "errors", "ref_words", "infeasible"])
            .withColumn("dropped", failed.agg(F.count(F.lit(1)).alias("n")).scalar())
            .select("model_id", "lines", "dropped", "errors", "ref_words", "wer", "mean_loss", "infeasible"))

"""Scoring recogniser output against manifest labels.

Frame scores are reduced to text (argmax, CTC collapse) on the rows where
they arrive, before any shuffle; only the hypothesis string, the frame count
and a few keys move on. References come from the manifest, one per
(split, path), from the lowest line. Runs and vocabularies are dimension
tables of a few rows and are broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voxframe.functions.ctc import argmax_ids, ctc_decode
from voxframe.functions.metrics import word_edit_distance
from voxframe.functions.text import encode_chars, render_with_vocabulary, strip_punctuation, words
from voxframe.operators.latest import latest_per_key
from voxframe.operators.vocabulary import vocabulary_info

VOCAB_FIELDS = ["tokens", "token_ids", "pad_id", "unk_id", "unk_text", "delim_id", "bos_id", "eos_id", "upper"]


def run_vocabularies(model_runs: DataFrame, model_tokens: DataFrame) -> DataFrame:
    """Runs that score frames, each with its vocabulary's lookup structures."""
    info = vocabulary_info(model_tokens)
    return (model_runs.where(F.col("vocab_name").isNotNull())
            .join(F.broadcast(info), "vocab_name")
            .select("run_id", "split", "vocab_name", *VOCAB_FIELDS))


def line_references(utterances: DataFrame, splits: list[str] | None = None,
                    by_split: bool = True) -> DataFrame:
    """One row per (split, path) -- or per path -- from its lowest line.

    Carries ``line_no``, ``sentence`` and the speaker fields. A grouped
    ``min`` of a struct aggregates partially, so a path listed many times
    costs one row per task.
    """
    u = utterances if splits is None else utterances.where(F.col("split").isin(splits))
    keys = ["split", "path"] if by_split else ["path"]
    fields = ["line_no", "split", "sentence", "client_id", "age", "gender", "accents"]
    first = F.min(F.struct(*[F.col(c) for c in fields])).alias("_first")
    agg = u.groupBy(*keys).agg(first)
    return agg.select(*keys, *[F.col("_first")[c].alias(c) for c in fields if c not in keys])


def reference_text(sentence: Column, vocab_upper: Column, token_ids: Column, unk_text: Column) -> Column:
    """The reference a vocabulary can express: punctuation removed, case mapped,
    unknown characters shown as the unknown token, space and ``|`` as one space."""
    cleaned = strip_punctuation(F.coalesce(sentence, F.lit("")))
    cased = F.when(vocab_upper, F.upper(cleaned)).otherwise(F.lower(cleaned))
    return render_with_vocabulary(cased, token_ids, unk_text)


def reference_labels(sentence: Column, vocab_upper: Column, token_ids: Column, unk_id: Column) -> Column:
    """Label ids of the cleaned, case-mapped sentence (space and ``|`` to the delimiter)."""
    cleaned = strip_punctuation(F.coalesce(sentence, F.lit("")))
    cased = F.when(vocab_upper, F.upper(cleaned)).otherwise(F.lower(cleaned))
    return encode_chars(cased, token_ids, unk_id)


def emission_hypotheses(emissions: DataFrame, runs: DataFrame, skip_special: bool = False) -> DataFrame:
    """Per emission row: greedy CTC text, frame count and whether scores exist.

    Null scores or zero frames give the empty text. This is a narrow map on
    the emission table after a broadcast join of the run vocabularies.
    """
    e = emissions.join(F.broadcast(runs.select("run_id", "tokens", "pad_id", "unk_id", "bos_id", "eos_id")),
                       "run_id")
    specials = [F.col("bos_id"), F.col("eos_id"), F.col("unk_id")] if skip_special else None
    text = ctc_decode(argmax_ids(F.col("logits")), F.col("tokens"), F.col("pad_id"), specials)
    return e.select(
        "emission_id", "run_id", "path", "emitted_at",
        F.col("logits").isNotNull().alias("has_logits"),
        F.size(F.col("logits")).cast("int").alias("frames"),
        F.coalesce(text, F.lit("")).alias("hypothesis"),
    )


def latest_hypotheses(emissions: DataFrame, runs: DataFrame) -> DataFrame:
    """The latest message per (run, path): latest ``emitted_at``, then largest id."""
    hyps = emission_hypotheses(emissions, runs)
    return latest_per_key(hyps, ["run_id", "path"], ["emitted_at", "emission_id"])


def emission_pairs(utterances: DataFrame, emissions: DataFrame, model_runs: DataFrame,
                   model_tokens: DataFrame) -> DataFrame:
    """Every (run, distinct path of the run's split) with reference and hypothesis.

    ``missing`` marks paths with no message; their hypothesis is empty.
    """
    runs = run_vocabularies(model_runs, model_tokens)
    refs = line_references(utterances)
    run_refs = refs.join(F.broadcast(runs.select("run_id", "split", "token_ids", "unk_text", "upper")), "split")
    hyps = latest_hypotheses(emissions, runs)
    paired = run_refs.join(hyps, ["run_id", "path"], "left")
    return paired.select(
        "run_id", "split", "path", "line_no", "client_id", "age", "gender", "accents", "sentence",
        reference_text(F.col("sentence"), F.col("upper"), F.col("token_ids"), F.col("unk_text")).alias("reference"),
        F.coalesce(F.col("hypothesis"), F.lit("")).alias("hypothesis"),
        F.col("emission_id").isNull().alias("missing"),
        "has_logits", "frames", "emission_id", "emitted_at",
    )


def score_pairs(pairs: DataFrame, ref_col: str = "reference", hyp_col: str = "hypothesis") -> DataFrame:
    """Add ``errors`` (word edit distance) and ``ref_words`` per pair."""
    ref_w, hyp_w = words(F.col(ref_col)), words(F.col(hyp_col))
    return (pairs.withColumn("_rw", ref_w).withColumn("_hw", hyp_w)
            .withColumn("errors", word_edit_distance(F.col("_rw"), F.col("_hw")))
            .withColumn("ref_words", F.size("_rw").cast("long"))
            .drop("_rw", "_hw"))


def wer_by(scored: DataFrame, keys: list[str], extra: list[Column] | None = None) -> DataFrame:
    """Pooled word error rate per group: total edits over total reference words."""
    aggs = [F.sum("errors").cast("long").alias("errors"), F.sum("ref_words").cast("long").alias("ref_words")]
    out = scored.groupBy(*keys).agg(*(extra or []), *aggs)
    return out.withColumn("wer", F.try_divide(F.col("errors").cast("double"),
                                              F.nullif(F.col("ref_words"), F.lit(0)).cast("double")))


def transcript_pairs(utterances: DataFrame, transcripts: DataFrame,
                     splits: tuple[str, ...] = ("dev", "test"), by_split: bool = False) -> DataFrame:
    """Text-run pairs: each transcript run with each distinct path of ``splits``.

    The hypothesis is the latest transcript (``decoded_at``, then id); exact
    redeliveries count once; an absent one is null with ``missing`` set.
    Transcripts for paths outside the manifest are ignored.
    """
    latest = latest_per_key(transcripts.select("run_id", "path", "transcript_id", "hypothesis", "decoded_at"),
                            ["run_id", "path"], ["decoded_at", "transcript_id"])
    refs = line_references(utterances, list(splits), by_split=by_split)
    runs = transcripts.select("run_id").distinct()
    # The run list is tiny; it reaches every reference as a scalar subquery.
    run_ids = runs.agg(F.sort_array(F.collect_set("run_id")).alias("ids")).scalar()
    run_refs = refs.withColumn("run_id", F.explode(run_ids))
    paired = run_refs.join(latest, ["run_id", "path"], "left")
    return paired.select("run_id", "path", "split", "line_no", "client_id", "age", "gender", "accents",
                         F.col("sentence").alias("reference"), "hypothesis", "transcript_id", "decoded_at",
                         F.col("transcript_id").isNull().alias("missing"))


def with_labels(pairs: DataFrame, runs: DataFrame) -> DataFrame:
    """Attach reference label ids per run vocabulary."""
    r = runs.select("run_id", "token_ids", "unk_id", "upper", "pad_id")
    return (pairs.join(F.broadcast(r), "run_id")
            .withColumn("labels", reference_labels(F.col("sentence"), F.col("upper"), F.col("token_ids"),
                                                   F.col("unk_id")))
            .drop("token_ids", "unk_id", "upper"))

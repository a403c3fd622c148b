"""Recogniser evaluation jobs: decoding frame scores, pairing, word error rate and loss."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voxframe.config import CLIP_ROOT, DEFAULT_SEED
from voxframe.functions.arrays import let
from voxframe.functions.ctc import argmax_ids as argmax_expr
from voxframe.functions.ctc import ctc_decode as ctc_decode_expr
from voxframe.functions.hashing import seeded_key, unit_interval
from voxframe.functions.text import normalize_text as normalize_expr
from voxframe.functions.text import words
from voxframe.operators import clips as clip_ops
from voxframe.operators import evaluation as ev
from voxframe.operators.ctc_loss import ctc_loss_udf
from voxframe.operators.decode import mono_16k
from voxframe.operators.latest import latest_per_key
from voxframe.operators.sampling import take_first
from voxframe.operators.word_alignment import word_pairs
from voxframe.operators.word_times import word_times_of
from voxframe.session import run_folder, table_folder
from voxframe.sources.publish import publish, read_current
from voxframe.sources.tables import read_table


def _tables(spark, data_dir, *names):
    return [read_table(spark, data_dir, n) for n in names]


# --- frame scores to ids and text -------------------------------------------------

def argmax_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best token per frame of each distinct emission (first index on ties)."""
    (e,) = _tables(spark, data_dir, "emissions")
    ids = e.select("emission_id", argmax_expr(F.col("logits")).alias("ids"))
    return ids.dropDuplicates(["emission_id"])


def ctc_decode(spark: SparkSession, data_dir: str, skip_special: bool = False) -> DataFrame:
    """Greedy CTC text of each distinct emission with its run's vocabulary."""
    e, runs_t, tokens = _tables(spark, data_dir, "emissions", "model_runs", "model_tokens")
    runs = ev.run_vocabularies(runs_t, tokens)
    joined = e.join(F.broadcast(runs.select("run_id", "tokens", "pad_id", "unk_id", "bos_id", "eos_id")), "run_id")
    specials = [F.col("bos_id"), F.col("eos_id"), F.col("unk_id")] if skip_special else None
    text = ctc_decode_expr(argmax_expr(F.col("logits")), F.col("tokens"), F.col("pad_id"), specials)
    return (joined.select("emission_id", "run_id", "path", text.alias("hypothesis"))
            .dropDuplicates(["emission_id"]))


# --- keyed tables that absorb redeliveries ----------------------------------------

def merge_latest_emissions(spark: SparkSession, table_dir: str, updates: DataFrame) -> DataFrame:
    """Merge emission messages into a table holding the latest one per (run, path).

    Latest means latest ``emitted_at``, then largest ``emission_id``; merging
    the same messages again publishes identical content.
    """
    current = read_current(spark, table_dir)
    cols = ["run_id", "path", "emission_id", "emitted_at", "logits"]
    combined = updates.select(*cols) if current is None else current.select(*cols).unionByName(updates.select(*cols))
    merged = latest_per_key(combined, ["run_id", "path"], ["emitted_at", "emission_id"])
    publish(merged, table_dir)
    return read_current(spark, table_dir)


def dedupe_emissions(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """One emission per (run, path), merged into the run table; a rerun adds nothing."""
    (e,) = _tables(spark, data_dir, "emissions")
    table_dir = table_dir or table_folder(spark, "latest_emissions", data_dir)
    return merge_latest_emissions(spark, table_dir, e).select(
        "run_id", "path", "emission_id", "emitted_at", "logits")


def merge_latest_transcripts(spark: SparkSession, table_dir: str, updates: DataFrame) -> DataFrame:
    """Upsert transcripts into a table keyed by (run, path); older arrivals never win.

    The table keeps the set of transcript ids seen per key (a handful), so
    ``versions`` stays exact across merges and repeated deliveries.
    """
    current = read_current(spark, table_dir)
    incoming = updates.select("run_id", "path", "transcript_id", "hypothesis", "decoded_at",
                              F.array(F.col("transcript_id")).alias("seen_ids"))
    combined = incoming if current is None else current.select(*incoming.columns).unionByName(incoming)
    merged = combined.groupBy("run_id", "path").agg(
        F.max_by(F.struct("transcript_id", "hypothesis", "decoded_at"),
                 F.struct("decoded_at", "transcript_id")).alias("_v"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("seen_ids")))).alias("seen_ids"))
    publish(merged.select("run_id", "path", "_v.transcript_id", "_v.hypothesis", "_v.decoded_at", "seen_ids"),
            table_dir)
    return read_current(spark, table_dir)


def latest_transcripts(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """The latest transcript per (run, path) after merging all transcripts into the keyed table."""
    (t,) = _tables(spark, data_dir, "transcripts")
    table_dir = table_dir or table_folder(spark, "latest_transcripts", data_dir)
    merged = merge_latest_transcripts(spark, table_dir, t)
    return merged.select("run_id", "path", "transcript_id", "hypothesis", "decoded_at",
                         F.size("seen_ids").cast("long").alias("versions"))


# --- text runs ---------------------------------------------------------------------

def pair_transcripts(spark: SparkSession, data_dir: str, splits: tuple[str, ...] = ("dev", "test")) -> DataFrame:
    """Each text run with every distinct path of ``splits`` and its latest transcript."""
    u, t = _tables(spark, data_dir, "utterances", "transcripts")
    return ev.transcript_pairs(u, t, splits).select("run_id", "path", "split", "reference", "hypothesis", "missing")


def word_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word edits per (run, path), texts compared exactly as written."""
    pairs = pair_transcripts(spark, data_dir)
    return ev.score_pairs(pairs).select("run_id", "path", "errors", "ref_words")


def word_error_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pooled word error rate of :func:`word_errors` per run and split."""
    pairs = ev.score_pairs(pair_transcripts(spark, data_dir))
    return ev.wer_by(pairs, ["run_id", "split"]).select("run_id", "split", "errors", "ref_words", "wer")


def _scored_transcripts(spark, data_dir, splits=("dev", "test")):
    u, t = _tables(spark, data_dir, "utterances", "transcripts")
    pairs = ev.transcript_pairs(u, t, splits, by_split=True)
    cleaned = (pairs.withColumn("reference", normalize_expr(F.col("reference")))
               .withColumn("hypothesis", normalize_expr(F.coalesce(F.col("hypothesis"), F.lit("")))))
    return ev.score_pairs(cleaned)


def score_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word error rate of text runs per split, punctuation and case normalised."""
    scored = _scored_transcripts(spark, data_dir)
    return ev.wer_by(scored, ["run_id", "split"], [
        F.count(F.lit(1)).alias("utterances"), F.count(F.when(F.col("missing"), 1)).alias("missing")
    ]).select("run_id", "split", "utterances", "missing", "errors", "ref_words", "wer")


# --- frame-scoring runs ------------------------------------------------------------

def _emission_scores(spark, data_dir):
    u, e, runs_t, tokens = _tables(spark, data_dir, "utterances", "emissions", "model_runs", "model_tokens")
    return ev.score_pairs(ev.emission_pairs(u, e, runs_t, tokens))


def evaluate_run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Word error rate of every frame-scoring run over the distinct paths of its split.

    Per-utterance scores are written once to ``{out_dir}/scored`` (which also
    cuts the lineage); five preview pairs per run go to ``{out_dir}/previews``
    and the metrics are computed from the written scores.
    """
    out_dir = out_dir or run_folder(spark, "evaluate_run")
    _emission_scores(spark, data_dir).select(
        "run_id", "split", "path", "line_no", "reference", "hypothesis", "missing", "errors", "ref_words",
    ).write.parquet(f"{out_dir}/scored")
    scored = spark.read.parquet(f"{out_dir}/scored")
    _previews(scored).write.parquet(f"{out_dir}/previews")
    return ev.wer_by(scored, ["run_id"], [
        F.count(F.lit(1)).alias("utterances"), F.count(F.when(F.col("missing"), 1)).alias("missing")
    ]).select("run_id", "utterances", "missing", "errors", "ref_words", "wer")


def _previews(scored: DataFrame, n: int = 5) -> DataFrame:
    w = Window.partitionBy("run_id").orderBy("line_no", "path")
    return (scored.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= n)
            .select("run_id", "rank", "path", "hypothesis", "reference"))


def preview_predictions(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` scored pairs of each run, by the reference line's position."""
    return _previews(_emission_scores(spark, data_dir), n)


def wer_by_sentence_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word error rate per run and reference-length bucket."""
    scored = _emission_scores(spark, data_dir)
    r = F.col("ref_words")
    bucket = (F.when(r == 0, "0").when(r <= 4, "1-4").when(r <= 9, "5-9").when(r <= 19, "10-19")
              .otherwise("20+"))
    return ev.wer_by(scored.withColumn("bucket", bucket), ["run_id", "bucket"],
                     [F.count(F.lit(1)).alias("utterances")]).select(
        "run_id", "bucket", "utterances", "errors", "ref_words", "wer")


def wer_by_speaker_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word error rate per run by speaker age, gender and accent (unknown when not given)."""
    cols = ["run_id", "age", "gender", "accents", "errors", "ref_words"]
    scored = _emission_scores(spark, data_dir).select(*cols).unionByName(
        _scored_transcripts(spark, data_dir).select(*cols))

    def known(c):
        return F.when(F.col(c).isNull() | (F.col(c) == ""), F.lit("unknown")).otherwise(F.col(c))

    long = scored.select("run_id", "errors", "ref_words", F.explode(F.array(
        *[F.struct(F.lit(d).alias("dimension"), known(d).alias("value")) for d in ("age", "gender", "accents")]
    )).alias("_d")).select("run_id", "_d.dimension", "_d.value", "errors", "ref_words")
    return ev.wer_by(long, ["run_id", "dimension", "value"], [F.count(F.lit(1)).alias("utterances")]).select(
        "run_id", "dimension", "value", "utterances", "errors", "ref_words", "wer")


def _default_checkpoint_run(model_runs: DataFrame):
    row = (model_runs.where(F.col("vocab_name").isNotNull() & F.col("checkpoint_step").isNotNull())
           .agg(F.min(F.struct("checkpoint_step", "run_id")).alias("r")).first())
    return row["r"]["run_id"] if row and row["r"] else None


def evaluate_checkpoint(spark: SparkSession, data_dir: str, run_id: int | None = None, n: int = 100,
                        clip_root: str = CLIP_ROOT) -> DataFrame:
    """Word error rate of one run over the first ``n`` test lines whose clip decodes.

    Lines are taken first and failures dropped after, as a checkpoint
    evaluation does; repeated lines of one path count each time. Without
    ``run_id`` the earliest checkpoint run is scored.
    """
    u, e, runs_t, tokens, clips = _tables(spark, data_dir, "utterances", "emissions", "model_runs",
                                          "model_tokens", "clips")
    if run_id is None:
        run_id = _default_checkpoint_run(runs_t)
    runs = ev.run_vocabularies(runs_t.where(F.col("run_id") == run_id), tokens)
    taken = take_first(u.select("split", "line_no", "path", "sentence"), {"test": n})
    probed = clip_ops.lines_with_audio(taken, clips, mono_16k(with_samples=False), clip_root, only_needed=True)
    ok = probed.where(F.col("audio.error_code").isNull())
    lines = ok.join(F.broadcast(runs.select("run_id", "split", "token_ids", "unk_text", "upper")), "split")
    hyps = ev.latest_hypotheses(e.where(F.col("run_id") == run_id), runs)
    paired = lines.join(hyps.select("run_id", "path", "hypothesis"), ["run_id", "path"], "left").select(
        "run_id",
        ev.reference_text(F.col("sentence"), F.col("upper"), F.col("token_ids"), F.col("unk_text")).alias("reference"),
        F.coalesce(F.col("hypothesis"), F.lit("")).alias("hypothesis"))
    scored = ev.wer_by(ev.score_pairs(paired), ["run_id"], [F.count(F.lit(1)).alias("lines")])
    # The run has its row also when no taken line survives.
    scored = runs.select("run_id").join(scored, "run_id", "left").na.fill(0, ["lines", "errors", "ref_words"])
    dropped = probed.agg(F.count(F.when(F.col("audio.error_code").isNotNull(), 1)).alias("dropped"))
    return (scored.withColumn("dropped", dropped.scalar())
            .select("run_id", "lines", "dropped", "errors", "ref_words", "wer"))


def _latest_emissions(spark, data_dir, value):
    """Each run's latest message per path with its labels; only ``value`` of the scores is carried along."""
    u, e, runs_t, tokens = _tables(spark, data_dir, "utterances", "emissions", "model_runs", "model_tokens")
    runs = ev.run_vocabularies(runs_t, tokens)
    refs = ev.line_references(u).join(F.broadcast(runs.select("run_id", "split")), "split")
    latest = latest_per_key(e.select("run_id", "path", "emission_id", "emitted_at", value),
                            ["run_id", "path"], ["emitted_at", "emission_id"])
    pairs = refs.join(latest, ["run_id", "path"])
    return ev.with_labels(pairs, runs)


def _label_scores(spark, data_dir):
    """Label ids and frame scores of each run's usable latest messages; a redelivered message repeats."""
    # The latest message of a path is found by keys alone; scores are fetched for those messages only.
    keys = ["run_id", "path", "emission_id", "emitted_at"]
    latest = _latest_emissions(spark, data_dir, (F.size("logits") > 0).alias("has_frames"))
    latest = latest.where(F.col("has_frames") & (F.size("labels") > 0)).select(*keys, "labels", "pad_id")
    scores = read_table(spark, data_dir, "emissions").where(F.size("logits") > 0).select(*keys, "logits")
    return latest.join(scores, keys)


def evaluation_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean CTC loss per label token of each run, as a trainer reports it, and infeasible counts."""
    losses = _label_scores(spark, data_dir).select(
        "run_id", "path", F.size("labels").alias("n_labels"),
        ctc_loss_udf(F.col("logits"), F.col("labels"), F.col("pad_id")).alias("loss"))
    # A message that was delivered twice counts once.
    scored = losses.groupBy("run_id", "path", "n_labels").agg(F.min("loss").alias("loss"))
    finite = F.col("loss") < float("inf")
    per_run = scored.groupBy("run_id").agg(
        F.count(F.when(finite, 1)).alias("scored"),
        F.count(F.when(~finite, 1)).alias("infeasible"),
        F.avg(F.when(finite, F.col("loss") / F.col("n_labels"))).alias("mean_loss"))
    # A run without a usable pair still has its row.
    runs = read_table(spark, data_dir, "model_runs").where(F.col("vocab_name").isNotNull()).select("run_id").distinct()
    return runs.join(per_run, "run_id", "left").na.fill(0, ["scored", "infeasible"])


def align_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last frame of every label word on a run's best frame path, with the model's confidence.

    Serves to cut recordings into words and to find labels that do not fit.
    Utterances whose frames cannot spell the label have no rows.
    """
    runs = ev.run_vocabularies(*_tables(spark, data_dir, "model_runs", "model_tokens"))
    vocabulary = F.broadcast(runs.select("run_id", "delim_id", "tokens"))
    timed = _label_scores(spark, data_dir).join(vocabulary, "run_id").select(
        "run_id", "path", "tokens",
        word_times_of(F.col("logits"), F.col("labels"), F.col("pad_id"), F.col("delim_id")).alias("words"))
    each = timed.select("run_id", "path", "tokens", F.explode("words").alias("w"))
    spelled = F.array_join(F.transform("w.ids", lambda i: F.get("tokens", i)), "")
    return each.select("run_id", "path", "w.word_no", spelled.alias("word"), "w.first_frame", "w.last_frame",
                        "w.confidence").dropDuplicates(["run_id", "path", "word_no"])


def word_confusions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each run recognised which word in place of which reference word.

    Equal words are counted too. Dropped words have an empty ``hyp_word``,
    added ones an empty ``ref_word``. Utterances without a usable result are
    left out.
    """
    u, e, t, runs_t, tokens = _tables(spark, data_dir, "utterances", "emissions", "transcripts", "model_runs",
                                      "model_tokens")
    frames = ev.emission_pairs(u, e, runs_t, tokens).where(F.col("has_logits") & (F.col("frames") > 0))
    texts = ev.transcript_pairs(u, t, by_split=True).where(F.col("hypothesis").isNotNull())
    pairs = frames.select("run_id", "reference", "hypothesis").unionByName(
        texts.select("run_id", normalize_expr("reference").alias("reference"),
                     normalize_expr("hypothesis").alias("hypothesis")))
    aligned = pairs.select("run_id", F.explode(word_pairs(words(F.col("reference")), words(F.col("hypothesis"))))
                           .alias("p"))
    return aligned.groupBy("run_id", "p.ref_word", "p.hyp_word").agg(F.count(F.lit(1)).alias("times"))


def label_mismatches(spark: SparkSession, data_dir: str, min_mismatch: float = 0.5) -> DataFrame:
    """Manifest lines that no recogniser heard as written, with a better label where the path has one.

    ``mismatch`` is the share of words that differ from the recognised text,
    for the run that agrees most. Null sentences count as no words and are
    never offered as the better label.
    """
    u, e, t, runs_t, tokens = _tables(spark, data_dir, "utterances", "emissions", "transcripts", "model_runs",
                                      "model_tokens")
    runs = ev.run_vocabularies(runs_t, tokens)
    # Repeated lines of a path are judged once.
    labels = u.groupBy("path", "sentence").agg(F.min(F.struct("line_no", "split")).alias("first"))
    frames = (ev.latest_hypotheses(e, runs).where(F.col("has_logits") & (F.col("frames") > 0))
              .select("run_id", "path", "hypothesis"))
    texts = latest_per_key(t.select("run_id", "path", "transcript_id", "hypothesis", "decoded_at"),
                           ["run_id", "path"], ["decoded_at", "transcript_id"]).where("hypothesis is not null")
    spelled = ev.reference_text(F.col("sentence"), F.col("upper"), F.col("token_ids"), F.col("unk_text"))
    vocabulary = F.broadcast(runs.select("run_id", "upper", "token_ids", "unk_text"))
    columns = ["path", "sentence", "first", "reference", "hypothesis"]
    pairs = (labels.join(frames, "path").join(vocabulary, "run_id").withColumn("reference", spelled).select(*columns)
             .unionByName(labels.join(texts, "path").select(
                 "path", "sentence", "first", normalize_expr("sentence").alias("reference"),
                 normalize_expr("hypothesis").alias("hypothesis"))))
    longer = F.greatest("ref_words", F.size(words(F.col("hypothesis"))))
    share = F.coalesce(F.try_divide(F.col("errors").cast("double"), F.nullif(longer, F.lit(0)).cast("double")),
                       F.lit(0.0))
    judged = (ev.score_pairs(pairs).withColumn("share", share).groupBy("path", "sentence")
              .agg(F.min("first").alias("first"), F.count(F.lit(1)).cast("int").alias("runs"),
                   F.min("share").alias("mismatch")))
    listed = F.when(F.col("sentence").isNotNull(), F.struct("mismatch", "first", "sentence"))
    judged = judged.withColumn("best", F.min(listed).over(Window.partitionBy("path")))
    better = F.when(F.col("best.mismatch") < F.col("mismatch"), F.col("best.sentence"))
    wrong = judged.where(F.col("mismatch") >= min_mismatch).select(
        F.col("path").alias("_path"), F.col("sentence").alias("_sentence"), "runs", "mismatch",
        better.alias("better_sentence"))
    return (u.join(wrong, (F.col("path") == F.col("_path")) & F.col("sentence").eqNullSafe(F.col("_sentence")))
            .select("split", "line_no", "path", "sentence", "runs", "mismatch", "better_sentence"))


def ctc_feasibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs whose frame count is below what CTC needs for the label."""
    # Frames are counted before anything is shuffled: the scores themselves are not needed.
    frames = F.when(F.col("logits").isNotNull(), F.size("logits")).cast("int").alias("frames")
    p = _latest_emissions(spark, data_dir, frames).where(F.col("frames").isNotNull())
    repeats = let(F.col("labels"), lambda xs: F.size(F.filter(xs, lambda x, i: (i > 0) & (x == F.get(xs, i - 1)))))
    out = p.select("run_id", "path", "frames",
                   F.size("labels").cast("int").alias("label_length"),
                   (F.size("labels") + repeats).cast("int").alias("need"))
    return out.where(F.col("frames") < F.col("need"))


def compare_runs(spark: SparkSession, data_dir: str, run_a: int | None = None,
                 run_b: int | None = None) -> DataFrame:
    """Utterance-by-utterance comparison of two runs over the paths both scored.

    Without arguments every pair of frame-scoring runs of the same split is
    compared (runs are a dimension of a few rows).
    """
    scored = _emission_scores(spark, data_dir).where(F.col("has_logits"))
    cols = ["run_id", "split", "path", "errors", "ref_words"]
    a = scored.select(*[F.col(c).alias(f"{c}_a") if c not in ("split", "path") else F.col(c) for c in cols])
    b = scored.select(*[F.col(c).alias(f"{c}_b") if c not in ("split", "path") else F.col(c) for c in cols])
    if run_a is not None:
        a = a.where(F.col("run_id_a") == run_a)
    if run_b is not None:
        b = b.where(F.col("run_id_b") == run_b)
    both = a.join(b, ["split", "path"])
    if run_a is None or run_b is None:
        both = both.where(F.col("run_id_a") < F.col("run_id_b"))
    return both.groupBy(F.col("run_id_a").alias("run_a"), F.col("run_id_b").alias("run_b")).agg(
        F.count(F.lit(1)).alias("common"),
        F.count(F.when(F.col("errors_a") < F.col("errors_b"), 1)).alias("a_better"),
        F.count(F.when(F.col("errors_a") > F.col("errors_b"), 1)).alias("b_better"),
        F.count(F.when(F.col("errors_a") == F.col("errors_b"), 1)).alias("ties"),
        F.sum("errors_a").cast("long").alias("errors_a"), F.sum("errors_b").cast("long").alias("errors_b"),
        F.sum("ref_words_a").cast("long").alias("ref_words_a"))


def run_coverage(spark: SparkSession, data_dir: str, text_splits: tuple[str, ...] = ("dev", "test")) -> DataFrame:
    """Per run: expected utterances, delivered, failed, empty, unexpected paths and duplicates."""
    u, e, t, runs_t = _tables(spark, data_dir, "utterances", "emissions", "transcripts", "model_runs")
    paths = u.select("split", "path").distinct()
    frame_runs = runs_t.where(F.col("vocab_name").isNotNull()).select("run_id", "split")
    text_run_ids = runs_t.where(F.col("vocab_name").isNull()).select("run_id")
    expected = (paths.join(F.broadcast(frame_runs), "split").select("run_id", "path")
                .unionByName(paths.where(F.col("split").isin(list(text_splits))).select("path").distinct()
                             .withColumn("run_id", F.explode(text_run_ids.agg(F.collect_list("run_id")).scalar())))
                ).distinct().withColumn("_expected", F.lit(True))
    msgs_e = e.join(F.broadcast(frame_runs.select("run_id")), "run_id").select(
        "run_id", "path", F.col("emission_id").alias("msg_id"), F.col("emitted_at").alias("at"),
        F.col("logits").isNull().alias("failed"), (F.size("logits") == 0).alias("empty"))
    msgs_t = t.join(F.broadcast(text_run_ids), "run_id").select(
        "run_id", "path", F.col("transcript_id").alias("msg_id"), F.col("decoded_at").alias("at"),
        F.col("hypothesis").isNull().alias("failed"), (F.col("hypothesis") == "").alias("empty"))
    msgs = msgs_e.unionByName(msgs_t)
    dups = msgs.groupBy("run_id").agg((F.count(F.lit(1)) - F.count_distinct("msg_id")).alias("duplicates"))
    latest = latest_per_key(msgs, ["run_id", "path"], ["at", "msg_id"], ["failed", "empty"])
    full = expected.join(latest.withColumn("_delivered", F.lit(True)), ["run_id", "path"], "full")
    per_run = full.groupBy("run_id").agg(
        F.count(F.when(F.col("_expected"), 1)).alias("expected"),
        F.count(F.when(F.col("_expected") & F.col("_delivered"), 1)).alias("delivered"),
        F.count(F.when(F.col("_expected") & F.col("_delivered") & F.col("failed"), 1)).alias("failed"),
        F.count(F.when(F.col("_expected") & F.col("_delivered") & F.col("empty"), 1)).alias("empty"),
        F.count(F.when(F.col("_expected").isNull() & F.col("_delivered"), 1)).alias("unexpected"))
    return (runs_t.select("run_id").join(per_run, "run_id", "left").join(dups, "run_id", "left")
            .select("run_id", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in
                                ("expected", "delivered", "failed", "empty", "unexpected", "duplicates")]))


def approx_wer_sampled(spark: SparkSession, data_dir: str, fraction: float = 0.2, seed: int = DEFAULT_SEED,
                       z: float = 1.96) -> DataFrame:
    """Word error rate of each text run estimated from a seeded sample of utterances.

    Utterances are kept when ``md5(seed:split:path)`` falls below ``fraction``
    (the same sample on any partitioning). The rate is a ratio estimator;
    its standard error uses the linearised variance with finite-population
    correction, and ``[wer_low, wer_high]`` is the ``z``-sigma interval.
    """
    scored = _scored_transcripts(spark, data_dir)
    population = scored.groupBy("run_id").agg(F.count(F.lit(1)).alias("population"))
    sample = scored.where(unit_interval(seeded_key(seed, F.col("split"), F.col("path"))) < fraction)
    e, r = F.col("errors").cast("double"), F.col("ref_words").cast("double")
    s = sample.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("sampled"), F.sum(e).alias("_e"), F.sum(r).alias("_r"),
        F.sum(e * e).alias("_ee"), F.sum(r * r).alias("_rr"), F.sum(e * r).alias("_er"))
    n = F.col("sampled").cast("double")
    wer = F.try_divide(F.col("_e"), F.nullif(F.col("_r"), F.lit(0.0)))
    resid = F.col("_ee") - 2 * wer * F.col("_er") + wer * wer * F.col("_rr")
    var = (F.lit(1.0) - n / F.col("population")) * F.try_divide(resid, (n - 1)) * F.try_divide(n, F.col("_r") * F.col("_r"))
    out = s.join(population, "run_id").withColumn("wer", wer).withColumn("std_error", F.sqrt(F.greatest(var, F.lit(0.0))))
    return out.select("run_id", "population", "sampled", F.col("_e").cast("long").alias("errors"),
                      F.col("_r").cast("long").alias("ref_words"), "wer", "std_error",
                      (F.col("wer") - z * F.col("std_error")).alias("wer_low"),
                      (F.col("wer") + z * F.col("std_error")).alias("wer_high"))

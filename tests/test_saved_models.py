"""Saved models on raw clips, against a plain evaluation line by line."""

import numpy as np
import onnxruntime
import pytest

from voxframe.operators import wav
from voxframe.operators.ctc_loss import ctc_nll
from voxframe.plans import model_jobs
from voxframe.sources.tables import read_table


def word_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[j - 1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def evaluate_by_hand(spark, folder, model):
    tokens = {r.token: r.token_id for r in read_table(spark, folder, "model_tokens").collect() if r.vocab_name == model.vocab_name}
    texts = {i: t for t, i in tokens.items()}
    unknown = next(t for t in tokens if t.lower() in ("<unk>", "[unk]"))
    blank = next(i for t, i in tokens.items() if t.lower() in ("<pad>", "[pad]"))
    clips = {r.path: r.content for r in read_table(spark, folder, "clips").collect()}
    session = onnxruntime.InferenceSession(model.content)
    lines = dropped = errors = ref_words = infeasible = 0
    losses = []
    for line in read_table(spark, folder, "utterances").where("split = 'test'").collect():
        path = line.path if line.path.startswith("/") else f"/corpus/en/clips/{line.path}"
        clip = wav.parse_wav(clips.get(f"file:{path}"))
        if f"file:{path}" not in clips or clip.error:
            dropped += 1
            continue
        lines += 1
        x = wav.downmix(clip.pcm.astype(np.float64), clip.channels)
        if clip.rate != 16000:
            x = wav.resample_linear(x, clip.rate, 16000)
        x = wav.normalize(x / 32768).astype(np.float32)
        scores = session.run(None, {"input_values": x[None]})[0][0] if len(x) >= 400 else np.zeros((0, len(tokens)))
        best = scores.argmax(axis=1).tolist()
        kept = [t for k, t in enumerate(best) if t != blank and (k == 0 or t != best[k - 1])]
        hypothesis = "".join(texts[t] for t in kept).replace("|", " ").split()
        cleaned = "".join(c for c in line.sentence or "" if c not in ',?.!-;:"')
        cleaned = cleaned.upper() if model.vocab_name == "upper" else cleaned.lower()
        reference = "".join(" " if c in " |" else c if c in tokens else unknown for c in cleaned).split()
        labels = np.array([tokens["|"] if c in " |" else tokens.get(c, tokens[unknown]) for c in cleaned], np.int64)
        errors, ref_words = errors + word_distance(reference, hypothesis), ref_words + len(reference)
        if len(labels) and len(scores):
            loss = ctc_nll(scores, labels, blank)
            infeasible += loss == np.inf
            losses += [loss / len(labels)] if loss < np.inf else []
    return lines, dropped, errors, ref_words, errors / ref_words, np.mean(losses) if losses else None, infeasible


@pytest.mark.parametrize("scale", ["sf001", "odd_dir"])
def test_models_are_judged_as_by_hand(spark, request, scale):
    folder = request.getfixturevalue(scale)
    found = {r.model_id: tuple(r)[1:] for r in model_jobs.evaluate_models(spark, folder).collect()}
    models = read_table(spark, folder, "acoustic_models").collect()
    assert set(found) == {m.model_id for m in models}
    for model in models:
        for value, expected in zip(found[model.model_id], evaluate_by_hand(spark, folder, model), strict=True):
            assert value == expected if expected is None else value == pytest.approx(expected, rel=1e-4)


def test_a_saved_model_scores_and_transcribes_every_example(spark, sf001):
    frames = {(r.split, r.line_no): r.frames for r in model_jobs.infer_logits(spark, sf001).select("split", "line_no", "frames").collect()}
    said = {(r.split, r.line_no): r.hypothesis for r in model_jobs.transcribe_clips(spark, sf001, n=4).collect()}
    assert frames and said and max(frames.values()) > 10
    assert all(text == "" for key, text in said.items() if frames.get(key) == 0)

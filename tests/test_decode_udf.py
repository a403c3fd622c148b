import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tests.wavs import wav_bytes
from voxframe.operators import decode, wav
from voxframe.operators.decode import audio_decoder, mono_16k


def _clips(spark):
    rows = [
        ("mono16", wav_bytes([100, -200, 300], rate=16000)),
        ("stereo48", wav_bytes([100, 200, -50, 51, 10, 20] * 4, rate=48000, channels=2)),
        ("rate8k", wav_bytes([0, 8, 16], rate=8000)),
        ("rate44k", wav_bytes(list(range(441)), rate=44100)),
        ("empty", b""),
        ("junk", b"\x9b\xf4F\xa3junk"),
        ("short", wav_bytes([1, 2, 3], declared_extra=4)),
        ("nosamples", wav_bytes([])),
        ("null", None),
    ]
    return spark.createDataFrame(rows, "path string, content binary")


def test_unit_decode_keeps_rate_and_interleaving(spark):
    out = {r["path"]: r for r in _clips(spark).select("path", audio_decoder()(F.col("content")).alias("a"))
           .select("path", "a.*").collect()}
    assert out["mono16"]["samples"] == [100 / 32768, -200 / 32768, 300 / 32768]
    assert out["stereo48"]["channels"] == 2 and out["stereo48"]["sampling_rate"] == 48000
    assert out["empty"]["error_code"] == "empty_file" and out["empty"]["samples"] is None
    assert out["junk"]["error_code"] == "undecodable"
    assert out["short"]["error_code"] == "truncated"
    assert out["nosamples"]["samples"] == [] and out["nosamples"]["error_code"] is None
    assert out["null"]["error_code"] == "missing"


def test_mono_16k_pcm_matches_numpy_kernel(spark):
    out = {r["path"]: r for r in _clips(spark).select("path", mono_16k(scale="pcm")(F.col("content")).alias("a"))
           .select("path", "a.*").collect()}
    # Pairs average to [150, 0.5, 15] repeated; 16 kHz takes every third value.
    assert out["stereo48"]["samples"] == [150.0] * 4
    assert out["rate8k"]["samples"] == [0.0, 4.0, 8.0, 12.0, 16.0, 16.0]
    assert out["rate44k"]["n_samples"] == 160 and out["rate44k"]["source_rate"] == 44100


def test_metadata_only_lengths_agree_with_samples(spark):
    full = _clips(spark).select("path", mono_16k()(F.col("content")).alias("a"))
    info = _clips(spark).select("path", mono_16k(with_samples=False)(F.col("content")).alias("b"))
    rows = full.join(info, "path").select("path", F.size("a.samples").alias("n"), "b.n_samples").collect()
    for r in rows:
        if r["n_samples"] is not None:
            assert r["n"] == r["n_samples"], r["path"]


def test_normalized_decode_has_zero_mean(spark):
    row = (_clips(spark).where("path = 'rate44k'")
           .select(mono_16k(normalize=True)(F.col("content")).alias("a")).first())
    x = np.array(row["a"]["samples"], dtype=np.float64)
    raw = np.interp(np.arange(160) * 44100 / 16000, np.arange(441), np.arange(441)) / 32768
    # The 1e-7 added to the variance matters for quiet clips such as this ramp.
    expected_sd = np.sqrt(raw.var() / (raw.var() + 1e-7))
    assert abs(x.mean()) < 1e-5 and abs(x.std() - expected_sd) < 1e-5


def _parts(udf, values) -> list[int]:
    """How many rows each result has that a worker hands back for one batch."""
    return [len(part) for part in udf.func(iter([values]))]


#: Made-up clips whose decoded samples take 10 MB each.
LONG = pa.array([wav_bytes(np.zeros(2_500_000, np.int16))] * 3)


def test_pcm_samples_of_a_batch_are_not_held_together():
    assert _parts(decode._decoder_udf("pcm", False, None, "linear", False, True, wav.parse_wav), LONG) == [1, 1, 1]


def test_unit_samples_of_a_batch_are_not_held_together():
    assert _parts(decode._decoder_udf("unit", False, None, "linear", False, True, wav.parse_wav), LONG) == [1, 1, 1]


def test_resampled_clips_of_a_batch_are_not_held_together():
    short = pa.array([wav_bytes(np.zeros(1_250_000, np.int16), rate=8000)] * 3)
    assert _parts(decode._decoder_udf("unit", True, 16000, "sinc", False, True, wav.parse_wav), short) == [1, 1, 1]


def test_normalized_waveforms_of_a_batch_are_not_held_together():
    waves = pa.array([np.zeros(2_500_000, np.float32)] * 3, pa.list_(pa.float32()))
    assert _parts(decode._normalizer_udf(), waves) == [1, 1, 1]

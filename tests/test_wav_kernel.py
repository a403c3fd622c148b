import numpy as np
import pytest

from tests.wavs import wav_bytes
from voxframe.operators import wav


def test_parse_mono_and_list_chunk():
    r = wav.parse_wav(wav_bytes([1, -2, 3], rate=8000, extra_chunk=True))
    assert r.error is None and r.rate == 8000 and r.channels == 1
    assert r.pcm.tolist() == [1, -2, 3]


@pytest.mark.parametrize("data,code", [
    (b"", "empty_file"),
    (b"ID3\x04" + b"\x00" * 40, "undecodable"),
    (wav_bytes([1, 2, 3], declared_extra=10), "truncated"),
    (wav_bytes([1, 2], fmt_code=3), "undecodable"),
    (wav_bytes([1, 2], bits=8), "undecodable"),
    (b"RIFF\x10\x00\x00\x00WAVEfmt ", "undecodable"),
])
def test_bad_files_become_error_codes(data, code):
    assert wav.parse_wav(data).error == code


def test_header_without_samples_is_an_empty_clip():
    r = wav.parse_wav(wav_bytes([]))
    assert r.error is None and len(r.pcm) == 0


def test_downmix_golden_and_odd_tail():
    assert wav.downmix(np.array([100, 200, -50, 51], float), 2).tolist() == [150.0, 0.5]
    assert wav.downmix(np.array([100, 200, 7], float), 2).tolist() == [150.0]


def test_linear_resample_golden():
    out = wav.resample_linear(np.arange(7, dtype=float), 48000, 16000)
    assert out.tolist() == [0.0, 3.0, 6.0]


def test_linear_resample_length_and_hold():
    x = np.array([0.0, 10.0, 20.0])
    out = wav.resample_linear(x, 8000, 16000)
    assert len(out) == 6
    assert out.tolist() == [0.0, 5.0, 10.0, 15.0, 20.0, 20.0]
    assert len(wav.resample_linear(np.ones(441), 44100, 16000)) == 160
    assert len(wav.resample_linear(np.ones(442), 44100, 16000)) == 161


def test_sinc_resample_keeps_a_tone_and_rejects_an_alias():
    rate, n = 48000, 4800
    t = np.arange(n) / rate
    tone = np.sin(2 * np.pi * 1000 * t)
    out = wav.resample_sinc(tone, rate, 16000)
    ref = np.sin(2 * np.pi * 1000 * np.arange(len(out)) / 16000)
    mid = slice(100, len(out) - 100)
    assert np.max(np.abs(out[mid] - ref[mid])) < 0.02
    alias = np.sin(2 * np.pi * 14000 * t)
    assert np.max(np.abs(wav.resample_sinc(alias, rate, 16000)[mid])) < 0.05


def test_normalize_golden_and_edges():
    out = wav.normalize(np.array([1.0, 2.0, 3.0, 4.0]))
    assert np.allclose(out, [-1.341641, -0.447214, 0.447214, 1.341641], atol=1e-6)
    assert np.all(wav.normalize(np.full(5, 3.0)) == 0)
    assert len(wav.normalize(np.array([]))) == 0


def test_encode_parse_round_trip_stereo():
    pcm = np.array([1, -1, 300, -300, 32767, -32768], dtype="<i2")
    r = wav.parse_wav(wav.encode_wav(pcm, 22050, 2))
    assert r.rate == 22050 and r.channels == 2 and r.pcm.tolist() == pcm.tolist()


def test_to_pcm16_rounds_and_clips():
    assert wav.to_pcm16(np.array([1.4, 1.6, -40000.0, 40000.0])).tolist() == [1, 2, -32768, 32767]


@pytest.mark.parametrize("rate", [8000, 22050, 44100, 48000, 11025, 15999])
def test_sinc_resample_equals_the_sum_over_all_taps(rate):
    x = np.random.default_rng(rate).normal(size=150)
    cutoff = min(1.0, 16000 / rate)
    reach = int(np.ceil(16 / cutoff))
    out = wav.resample_sinc(x, rate, 16000)
    assert len(out) == wav.resampled_length(150, rate, 16000)
    for j, got in enumerate(out):
        dist = j * rate / 16000 - np.arange(150)
        near = np.abs(dist) <= reach
        window = np.i0(8.6 * np.sqrt(1 - (dist[near] / reach) ** 2)) / np.i0(8.6)
        assert got == pytest.approx((x[near] * cutoff * np.sinc(cutoff * dist[near]) * window).sum(), abs=1e-9)

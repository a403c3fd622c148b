"""Per-clip audio kernels in NumPy: WAV parsing, downmix, resampling, encoding.

These run inside Arrow UDFs on the executors that hold the clip bytes, one
clip at a time and vectorised over its samples. Spark decides where they run
and partitions the work; nothing here touches more than one clip.
"""

from __future__ import annotations

import struct
from math import gcd

import numpy as np

from voxframe.config import NORM_EPSILON

EMPTY_FILE = "empty_file"
TRUNCATED = "truncated"
UNDECODABLE = "undecodable"
MISSING = "missing"

PCM_SCALE = 32768.0


class WavParseResult:
    """Interleaved 16-bit samples with their header fields, or an error code."""

    __slots__ = ("pcm", "rate", "channels", "error")

    def __init__(self, pcm=None, rate=None, channels=None, error=None):
        self.pcm = pcm
        self.rate = rate
        self.channels = channels
        self.error = error


def parse_wav(data: bytes | None) -> WavParseResult:
    """Parse RIFF/WAVE bytes holding 16-bit PCM, mono or stereo.

    Chunks are walked in order (word aligned), so extra chunks such as ``LIST``
    may precede ``data``. The ``data`` chunk must be fully present; a shorter
    one is ``truncated``. Empty input is ``empty_file`` and anything else that
    is not such a file (MP3 bytes, junk, other sample formats) is
    ``undecodable``. Bad input never raises.
    """
    if data is None:
        return WavParseResult(error=MISSING)
    n = len(data)
    if n == 0:
        return WavParseResult(error=EMPTY_FILE)
    if n < 12 or data[0:4] != b"RIFF" or data[8:12] != b"WAVE":
        return WavParseResult(error=UNDECODABLE)
    fmt = None
    offset = 12
    while offset + 8 <= n:
        chunk_id = data[offset:offset + 4]
        size = int.from_bytes(data[offset + 4:offset + 8], "little")
        body = offset + 8
        if chunk_id == b"fmt ":
            if size < 16 or body + 16 > n:
                return WavParseResult(error=UNDECODABLE)
            audio_format, channels, rate, _, _, bits = struct.unpack_from("<HHIIHH", data, body)
            fmt = (audio_format, channels, rate, bits)
        elif chunk_id == b"data":
            if fmt is None:
                return WavParseResult(error=UNDECODABLE)
            audio_format, channels, rate, bits = fmt
            if audio_format != 1 or bits != 16 or channels not in (1, 2) or rate <= 0:
                return WavParseResult(error=UNDECODABLE)
            if body + size > n:
                return WavParseResult(error=TRUNCATED)
            pcm = np.frombuffer(data, dtype="<i2", count=size // 2, offset=body)
            return WavParseResult(pcm=pcm, rate=int(rate), channels=int(channels))
        offset = body + size + (size & 1)
    return WavParseResult(error=UNDECODABLE)


def downmix(samples: np.ndarray, channels: int) -> np.ndarray:
    """Average interleaved stereo pairs; a trailing unpaired value is dropped."""
    if channels != 2:
        return samples
    pairs = len(samples) // 2
    x = samples[: pairs * 2].astype(np.float64)
    return (x[0::2] + x[1::2]) / 2.0


def resampled_length(n: int, rate: int, target: int) -> int:
    """Output length ``ceil(n * target / rate)``; unchanged when rates agree."""
    if rate == target:
        return n
    return -(-n * target // rate)


def resample_linear(x: np.ndarray, rate: int, target: int) -> np.ndarray:
    """Linear interpolation at source positions ``j * rate / target``.

    Position ``p`` takes ``x[floor(p)]`` plus the fraction of the step to the
    next sample; past the end the last sample is held. Integer arithmetic keeps
    positions exact.
    """
    n = len(x)
    if rate == target or n == 0:
        return x
    m = resampled_length(n, rate, target)
    num = np.arange(m, dtype=np.int64) * rate
    i0 = num // target
    frac = (num - i0 * target) / float(target)
    i1 = np.minimum(i0 + 1, n - 1)
    x = x.astype(np.float64, copy=False)
    return x[i0] + frac * (x[i1] - x[i0])


#: Filters by pair of rates. A plain dict, because functions wrapped in a cache don't travel to workers by value.
_FILTERS: dict[tuple, np.ndarray] = {}


def _sinc_filters(rate: int, target: int, half_width: int, beta: float) -> np.ndarray:
    """One Kaiser-windowed sinc filter for each place between two samples that an output can fall on."""
    cutoff = min(1.0, target / rate)
    reach = int(np.ceil(half_width / cutoff))
    phases = np.arange(target // gcd(rate, target), dtype=np.int64) * rate % target / target
    dist = phases[:, None] - np.arange(-reach + 1, reach + 1)
    window = np.i0(beta * np.sqrt(1.0 - np.clip(dist / reach, -1.0, 1.0) ** 2)) / np.i0(beta)
    return cutoff * np.sinc(cutoff * dist) * np.where(np.abs(dist) <= reach, window, 0.0)


def resample_sinc(x: np.ndarray, rate: int, target: int, half_width: int = 16,
                  beta: float = 8.6, block: int = 8192) -> np.ndarray:
    """Band-limited resampling with a Kaiser-windowed sinc kernel.

    The cut-off is the lower of the two Nyquist frequencies, so downsampling
    rejects aliases. ``half_width`` zero crossings are used on each side.
    Output positions are those of :func:`resample_linear`. They fall on few
    places between samples, whose filters are computed once for each pair of
    rates. Outputs are computed in blocks so memory stays bounded for long clips.
    """
    if rate == target or len(x) == 0:
        return x
    key = (rate, target, half_width, beta)
    if key not in _FILTERS:
        _FILTERS[key] = _sinc_filters(*key)
    filters = _FILTERS[key]
    reach = filters.shape[1] // 2
    around = np.lib.stride_tricks.sliding_window_view(np.pad(x.astype(np.float64, copy=False), (reach - 1, reach + 1)), 2 * reach)
    out = np.empty(resampled_length(len(x), rate, target))
    for start in range(0, len(out), block):
        j = np.arange(start, min(start + block, len(out)), dtype=np.int64)
        out[start:start + len(j)] = np.einsum("jk,jk->j", around[j * rate // target], filters[j % len(filters)])
    return out


def normalize(x: np.ndarray) -> np.ndarray:
    """``(x - mean) / sqrt(population variance + 1e-7)`` in double precision."""
    if len(x) == 0:
        return x.astype(np.float64)
    x = x.astype(np.float64, copy=False)
    mean = x.mean()
    var = np.mean((x - mean) ** 2)
    return (x - mean) / np.sqrt(var + NORM_EPSILON)


def to_pcm16(x: np.ndarray) -> np.ndarray:
    """Round to the nearest integer and clip to the signed 16-bit range."""
    return np.clip(np.rint(x), -32768, 32767).astype("<i2")


def encode_wav(pcm: np.ndarray, rate: int, channels: int) -> bytes:
    """A canonical 44-byte-header RIFF/WAVE file of interleaved 16-bit PCM."""
    payload = np.asarray(pcm, dtype="<i2").tobytes()
    header = struct.pack(
        "<4sI4s4sIHHIIHH4sI",
        b"RIFF", 36 + len(payload), b"WAVE",
        b"fmt ", 16, 1, channels, rate, rate * channels * 2, channels * 2, 16,
        b"data", len(payload),
    )
    return header + payload


def resample_channels(pcm: np.ndarray, channels: int, rate: int, target: int,
                      method: str = "linear") -> np.ndarray:
    """Resample each channel of interleaved samples and interleave again."""
    resample = resample_linear if method == "linear" else resample_sinc
    if channels == 1:
        return resample(pcm.astype(np.float64), rate, target)
    frames = len(pcm) // channels
    planes = [resample(pcm[c: frames * channels: channels].astype(np.float64), rate, target)
              for c in range(channels)]
    return np.stack(planes, axis=1).reshape(-1)

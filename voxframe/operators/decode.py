"""Decoding clip bytes into waveforms, as one Arrow UDF per clip table scan.

Decoding, downmixing, resampling and normalisation are fused so each clip
crosses into Python once. Apply the decoder on the clip table itself, before
any join: the bytes stay where they were read and only the (smaller, or
metadata-only) result moves.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voxframe.operators._parts import count_bytes, in_parts, pack_bytes
from voxframe.operators._shipping import ship_by_value

from voxframe.config import TARGET_RATE
from voxframe.operators import wav

ship_by_value()

AUDIO_FIELDS = [
    T.StructField("samples", T.ArrayType(T.FloatType())),
    T.StructField("sampling_rate", T.IntegerType()),
    T.StructField("source_rate", T.IntegerType()),
    T.StructField("channels", T.IntegerType()),
    T.StructField("source_channels", T.IntegerType()),
    T.StructField("frames", T.LongType()),
    T.StructField("n_samples", T.LongType()),
    T.StructField("error_code", T.StringType()),
]
AUDIO_TYPE = T.StructType(AUDIO_FIELDS)
INFO_TYPE = T.StructType([f for f in AUDIO_FIELDS if f.name != "samples"])


def _float_lists(chunks: list[np.ndarray | None]) -> pa.Array:
    """A list<float> Arrow array from per-row arrays (``None`` for null rows)."""
    offsets = np.zeros(len(chunks) + 1, dtype=np.int32)
    mask = np.zeros(len(chunks), dtype=bool)
    total = 0
    for i, c in enumerate(chunks):
        if c is None:
            mask[i] = True
        else:
            total += len(c)
        offsets[i + 1] = total
    present = [c for c in chunks if c is not None and len(c)]
    values = np.concatenate(present).astype(np.float32) if present else np.zeros(0, np.float32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, pa.float32()),
                                    mask=pa.array(mask))


def _room(samples: np.ndarray | None) -> int:
    return 0 if samples is None else samples.nbytes


def decode_one(data: bytes | None, scale: str, mono: bool, target_rate: int | None,
               method: str, normalize: bool, with_samples: bool, parse: Callable = wav.parse_wav):
    """Decode one clip; returns (samples, rate, src_rate, ch, src_ch, frames, n, err)."""
    parsed = parse(data)
    if parsed.error is not None:
        return (None, None, None, None, None, None, None, parsed.error)
    pcm, rate, channels = parsed.pcm, parsed.rate, parsed.channels
    frames = len(pcm) // channels
    out_channels = 1 if mono else channels
    out_rate = target_rate or rate
    if not with_samples:
        if mono:
            n = wav.resampled_length(frames, rate, out_rate)
        elif out_rate == rate:
            n = len(pcm)
        else:
            n = wav.resampled_length(frames, rate, out_rate) * channels
        return (None, out_rate, rate, out_channels, channels, frames, n, None)
    x = pcm.astype(np.float64)
    if mono:
        x = wav.downmix(x, channels)
        if out_rate != rate:
            x = (wav.resample_linear if method == "linear" else wav.resample_sinc)(x, rate, out_rate)
    elif out_rate != rate:
        x = wav.resample_channels(pcm, channels, rate, out_rate, method)
    if scale == "unit":
        x = x / wav.PCM_SCALE
    if normalize:
        x = wav.normalize(x)
    return (x, out_rate, rate, out_channels, channels, frames, len(x), None)


@lru_cache(maxsize=None)
def _decoder_udf(scale: str, mono: bool, target_rate: int | None, method: str,
                 normalize: bool, with_samples: bool, parse: Callable):
    return_type = AUDIO_TYPE if with_samples else INFO_TYPE

    def decode_clip(content: pa.Scalar) -> tuple:
        samples, *facts = decode_one(content.as_py(), scale, mono, target_rate, method, normalize, with_samples, parse)
        return (None if samples is None else samples.astype(np.float32), *facts)

    def pack(rows: list[tuple]) -> pa.Array:
        cols = list(zip(*rows))
        arrays = []
        if with_samples:
            arrays.append(_float_lists(list(cols[0])))
        arrays += [
            pa.array(cols[1], pa.int32()),
            pa.array(cols[2], pa.int32()),
            pa.array(cols[3], pa.int32()),
            pa.array(cols[4], pa.int32()),
            pa.array(cols[5], pa.int64()),
            pa.array(cols[6], pa.int64()),
            pa.array(cols[7], pa.string()),
        ]
        return pa.StructArray.from_arrays(arrays, fields=[pa.field(f.name, a.type)
                                                          for f, a in zip(return_type.fields, arrays)])

    return in_parts(lambda: decode_clip, pack, lambda row: _room(row[0]), return_type)


def audio_decoder(scale: str = "unit", mono: bool = False, target_rate: int | None = None,
                  method: str = "linear", normalize: bool = False,
                  with_samples: bool = True,
                  parse: Callable[[bytes | None], wav.WavParseResult] = wav.parse_wav,
                  ) -> Callable[[Column | str], Column]:
    """A ``Column -> Column`` that decodes clip bytes into an audio struct.

    ``parse`` turns a clip's bytes into 16-bit samples, rate and channels, or
    an error code. The default reads PCM WAV; pass your own for other formats.

    ``scale``: ``unit`` divides 16-bit values by 32768, ``pcm`` keeps them.
    ``mono`` averages stereo pairs; ``target_rate`` resamples (``linear`` or
    ``sinc``); ``normalize`` scales each clip to zero mean, unit variance.
    With ``with_samples=False`` only header facts and output lengths are
    returned, which is all that reports need and far less to move.

    The struct holds ``samples``, ``sampling_rate`` (output rate),
    ``source_rate``, ``channels`` (output), ``source_channels``, ``frames``
    (source sample frames), ``n_samples`` (output values) and ``error_code``
    (``empty_file``, ``truncated``, ``undecodable``; null when decoded).
    """
    if scale not in ("unit", "pcm"):
        raise ValueError("scale must be 'unit' or 'pcm'")
    if method not in ("linear", "sinc"):
        raise ValueError("method must be 'linear' or 'sinc'")
    udf = _decoder_udf(scale, mono, target_rate, method, normalize, with_samples, parse)

    def apply(content: Column | str) -> Column:
        return udf(F.col(content) if isinstance(content, str) else content)

    return apply


@lru_cache(maxsize=None)
def _normalizer_udf():
    def normalize_clip(samples: pa.Scalar) -> np.ndarray | None:
        if not samples.is_valid:
            return None
        return wav.normalize(samples.values.to_numpy(zero_copy_only=False).astype(np.float64)).astype(np.float32)

    return in_parts(lambda: normalize_clip, _float_lists, _room, T.ArrayType(T.FloatType()))


def normalized(samples: Column) -> Column:
    """Each waveform at zero mean and unit variance, computed in double precision; null stays null."""
    return _normalizer_udf()(samples)


def mono_16k(scale: str = "unit", normalize: bool = False, method: str = "linear",
             with_samples: bool = True, parse: Callable = wav.parse_wav) -> Callable[[Column | str], Column]:
    """The decoder every recogniser input goes through: mono, 16 kHz."""
    return audio_decoder(scale=scale, mono=True, target_rate=TARGET_RATE, method=method,
                         normalize=normalize, with_samples=with_samples, parse=parse)


@lru_cache(maxsize=None)
def _transcoder_udf(target_rate: int, method: str, parse: Callable):
    def transcode_clip(content: pa.Scalar) -> bytes | None:
        parsed = parse(content.as_py())
        if parsed.error is not None:
            return None
        x = wav.resample_channels(parsed.pcm, parsed.channels, parsed.rate, target_rate, method)
        return wav.encode_wav(wav.to_pcm16(x), target_rate, parsed.channels)

    return in_parts(lambda: transcode_clip, pack_bytes, count_bytes, T.BinaryType())


def wav_transcoder(target_rate: int = TARGET_RATE, method: str = "linear",
                   parse: Callable = wav.parse_wav) -> Callable[[Column], Column]:
    """``Column -> Column``: clip bytes to a 16-bit PCM WAV at ``target_rate``, channels kept.

    Values are rounded to the nearest integer and clipped to 16 bits. Clips
    that do not decode give null.
    """
    return _transcoder_udf(target_rate, method, parse)

"""Building small WAV byte strings for tests."""

import struct

import numpy as np


def wav_bytes(samples, rate=16000, channels=1, extra_chunk=False, declared_extra=0, fmt_code=1, bits=16):
    payload = np.asarray(samples, dtype="<i2").tobytes()
    fmt = struct.pack("<4sIHHIIHH", b"fmt ", 16, fmt_code, channels, rate, rate * channels * 2, channels * 2, bits)
    chunks = fmt
    if extra_chunk:
        info = b"INFOtest"
        chunks += struct.pack("<4sI", b"LIST", len(info)) + info
    chunks += struct.pack("<4sI", b"data", len(payload) + declared_extra) + payload
    return b"RIFF" + struct.pack("<I", 4 + len(chunks)) + b"WAVE" + chunks

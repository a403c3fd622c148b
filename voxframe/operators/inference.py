"""Applying an acoustic model to prepared waveforms, without training.

The caller supplies a *model factory*: a picklable zero-argument callable
that returns an object with ``__call__(waveform: np.ndarray) -> np.ndarray``
(frames x tokens scores). A factory with a ``cache_key`` runs once per Python
worker, and the model is reused for every task and row that worker sees.
"""

from __future__ import annotations

import sys
import types
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voxframe.operators._shipping import ship_by_value
from voxframe.sources.storage import Connect, connect, read_whole

ship_by_value()

#: Speech encoders read windows of this many samples (25 ms at 16 kHz) and refuse less.
ENCODER_WINDOW = 400

LOGITS_TYPE = T.ArrayType(T.ArrayType(T.FloatType()))


def _loaded_models() -> dict:
    """Models of this Python worker. They are kept outside this module, which arrives anew with each task."""
    return vars(sys.modules.setdefault("_voxframe_models", types.ModuleType("_voxframe_models")))


def _model(factory):
    key = str(getattr(factory, "cache_key", id(factory)))
    models = _loaded_models()
    if key not in models:
        models[key] = factory()
    return models[key]


def logits_column(factory) -> Callable[[Column], Column]:
    """A ``Column -> Column`` of per-frame scores for an ``ARRAY<FLOAT>`` waveform column."""

    def infer(values: pa.Array) -> pa.Array:
        model = _model(factory)
        out = []
        for wave in values.to_numpy(zero_copy_only=False):
            if wave is None:
                out.append(None)
            else:
                out.append(model(np.asarray(wave, dtype=np.float32)).tolist())
        return pa.array(out, pa.list_(pa.list_(pa.float32())))

    # Non-deterministic for the optimizer: the model runs once per row even
    # when the result is used in several expressions.
    udf = F.arrow_udf(infer, LOGITS_TYPE).asNondeterministic()
    return lambda c: udf(c)


def onnx_model(uri: str, min_samples: int = ENCODER_WINDOW, reach: Connect = connect) -> Callable:
    """A model factory for a saved ONNX model: one input, a batch of waveforms, and one output, their scores.

    Workers read the file themselves, once each. Waveforms shorter than
    ``min_samples`` have no frames.
    """
    def load():
        import onnxruntime

        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = options.inter_op_num_threads = 1  # Spark runs a task per core.
        session = onnxruntime.InferenceSession(read_whole(*reach(uri)), options)
        name = session.get_inputs()[0].name

        def score(wave: np.ndarray) -> np.ndarray:
            return session.run(None, {name: wave[None]})[0][0] if len(wave) >= min_samples else np.zeros((0, 0), np.float32)

        return score

    load.cache_key = ("onnx", uri, min_samples)
    return load


def saved_model_logits(samples: Column, uri: Column) -> Column:
    """Per-frame scores of each waveform by the ONNX model saved at the row's ``uri``."""
    def infer(waves: pa.Array, uris: pa.Array) -> pa.Array:
        rows = zip(waves.to_numpy(zero_copy_only=False), uris.to_pylist())
        return pa.array([None if wave is None else _model(onnx_model(at))(np.asarray(wave, np.float32)).tolist()
                         for wave, at in rows], pa.list_(pa.list_(pa.float32())))

    return F.arrow_udf(infer, LOGITS_TYPE).asNondeterministic()(samples, uri)

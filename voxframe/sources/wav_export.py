"""Writing one WAV file per row, whole or not at all.

Each task writes its files straight into ``out_dir``, on any storage that the
executors reach. A file appears whole, and a retried task replaces its own.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voxframe.operators import wav
from voxframe.operators._shipping import ship_by_value
from voxframe.sources.storage import Connect, connect, write_whole

ship_by_value()

EXPORT_SCHEMA = T.StructType([
    T.StructField("split", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("sampling_rate", T.IntegerType()),
    T.StructField("channels", T.IntegerType()),
    T.StructField("n_frames", T.LongType()),
])


def _exporter(out_dir: str, prefix: str, reach: Connect):
    def export(batches):
        store, top = reach(out_dir)
        for batch in batches:
            cols = batch.to_pydict()
            out = {f.name: [] for f in EXPORT_SCHEMA.fields}
            for split, line_no, content in zip(cols["split"], cols["line_no"], cols["content"]):
                parsed = wav.parse_wav(content)
                if parsed.error is not None:
                    continue
                name = f"{prefix}{line_no}.wav"
                # Line numbers restart in every split, so each split has its own folder.
                write_whole(store, f"{top.rstrip('/')}/{split}/{name}",
                            wav.encode_wav(np.asarray(parsed.pcm), parsed.rate, parsed.channels))
                out["split"].append(split)
                out["line_no"].append(line_no)
                out["name"].append(name)
                out["sampling_rate"].append(parsed.rate)
                out["channels"].append(parsed.channels)
                out["n_frames"].append(len(parsed.pcm) // parsed.channels)
            yield pa.RecordBatch.from_pydict(out, schema=pa.schema([
                ("split", pa.string()), ("line_no", pa.int64()), ("name", pa.string()),
                ("sampling_rate", pa.int32()), ("channels", pa.int32()), ("n_frames", pa.int64())]))
    return export


def export_wav(lines: DataFrame, out_dir: str, prefix: str = "sample_", reach: Connect = connect) -> DataFrame:
    """Write ``{out_dir}/{split}/{prefix}{line_no}.wav`` for each line whose ``content`` decodes.

    The file keeps the clip's own rate, channel count and samples (16-bit PCM,
    canonical header). Returns one row per written file; failed clips write
    nothing. Files are written when the result is evaluated; evaluating it
    again rewrites the same files. ``reach`` opens storage that
    :func:`voxframe.sources.storage.connect` doesn't know.
    """
    return lines.select("split", F.col("line_no").cast("long"), "content").mapInArrow(
        _exporter(out_dir, prefix, reach), EXPORT_SCHEMA)

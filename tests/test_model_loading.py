"""A model is loaded once per Python worker, not once per task."""

import os
import tempfile

import numpy as np
from pyspark.sql import functions as F

from voxframe.operators.inference import logits_column


def test_model_loads_once_per_worker(spark):
    log = tempfile.mkdtemp(prefix="voxframe-test-")

    def factory():
        open(os.path.join(log, f"{os.getpid()}-{os.urandom(4).hex()}"), "w").close()
        return lambda wave: np.ones((1, 2), np.float32)

    factory.cache_key = ("counted", log)
    for _ in range(3):
        waves = spark.range(64, numPartitions=32).select(F.array(F.lit(1.0).cast("float")).alias("w"))
        assert waves.select(logits_column(factory)(F.col("w")).alias("y")).where(F.size("y") == 1).count() == 64
    loads = os.listdir(log)
    assert len(loads) == len({name.split("-")[0] for name in loads})

"""Make Python kernels runnable on executors without installing the package.

Functions of this package used inside UDFs are pickled by value, so workers
need only NumPy and PyArrow. An installed copy on the workers works as well.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value() -> None:
    cloudpickle.register_pickle_by_value(sys.modules["voxframe"])

"""Executor-side Python helpers that run on Arrow batches inside Spark tasks.

These modules are pickled by value, so executors need NumPy and PyArrow but do not need this package installed.
They must not import from the rest of the package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

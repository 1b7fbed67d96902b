"""Executor-side code for the corpus operators, all of which processes Arrow batches.

These modules are pickled by value, so executors need their third-party dependencies but not this package. Outside
this subpackage, the only part of `vulnsift` they may import is `vulnsift.tasks`.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Spark jobs that measure how sponsors' share prices move around races."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few NumPy routines by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

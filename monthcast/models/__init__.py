"""Fitted models that replace or complement the run-rate projection.

Spark first aggregates the facts into short series or sufficient statistics. The few steps that need recurrences
or matrix products then run on Arrow batches with NumPy.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors need NumPy and pandas installed, but not the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

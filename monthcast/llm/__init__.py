"""Operators that prepare a text corpus for language model training.

Each operator takes DataFrames and returns a DataFrame. ``jobs`` applies them to the tables in a data directory.
"""

import sys

from pyspark import cloudpickle

# Pickle the NumPy code by value, so executors need its dependencies installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

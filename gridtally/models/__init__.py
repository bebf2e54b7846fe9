"""Models whose training data stays on the executors; only aggregates and parameters are collected.

This is the only package with code that runs in Python workers. That code is pickled by value with
the tasks, so executors need NumPy, pandas and PyArrow but don't need this library installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

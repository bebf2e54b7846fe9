"""Corpus preprocessing for language model training: filter, deduplicate, mix and pack.

Each operator takes DataFrames and returns a DataFrame; ``queries`` applies them to the tables in
an input directory. Operators that return their input rows preserve all columns, and output columns
overwrite input columns of the same name. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code by value so executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

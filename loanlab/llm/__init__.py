"""Operators that prepare text for training language models: cleaning, deduplication, mixing and tokenising.

Nothing else in the library depends on this package. Unless documented otherwise, operators treat null text as empty,
return an empty result for empty input, and overwrite input columns that share a name with an output column.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors only need its third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

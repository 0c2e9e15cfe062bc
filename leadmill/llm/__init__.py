"""Text preprocessing for language model training: extraction, filtering, deduplication and packing.

Operators take and return DataFrames. Those that score or classify rows preserve all input rows and
columns and add their own, overwriting input columns of the same name. ``queries`` applies each
operator to the tables in an input directory. Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code ships with each task and executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

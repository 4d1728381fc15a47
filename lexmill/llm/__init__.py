"""Operators that prepare a corpus of documents for training a language model.

Every operator takes a DataFrame and the names of its input columns. Operators that return the
input rows pass all other columns through, overwriting any that share a name with an output column.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

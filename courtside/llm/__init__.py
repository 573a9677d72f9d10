"""Operators that prepare text for language-model training.

Each module holds one operator as functions over DataFrames; ``jobs`` applies them to a
folder of tables.  Functions that run inside tasks are shipped to the executors by value, so
executors need NumPy and PyArrow but no installed copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Operators that prepare text corpora for model training.

Each module holds one operator on plain DataFrames; `queries` applies them to
the corpus tables and reduces their outputs to one comparable row per record.
"""

import sys

from pyspark import cloudpickle

# Tasks carry this package's functions with them, so executors need not have it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

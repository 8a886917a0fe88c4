"""Operators that turn raw text, pages and vectors into training data.

Each module holds one operator with a general interface, and a ``*_job(spark,
data_dir)`` that applies it with production parameters to a whole table of
``<data_dir>/<name>.parquet``. Nothing else in the package imports this one.
"""

import sys

from pyspark import cloudpickle

# Tasks carry this package's code along, so executors need not have it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

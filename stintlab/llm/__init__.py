"""Operators that turn a corpus of documents into training data for language models.

They take DataFrames with `doc_id` and `text` columns; `jobs` runs each of them on a directory of
tables. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

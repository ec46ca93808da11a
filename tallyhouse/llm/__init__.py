"""Operators that turn a raw text corpus into training data for language models.

Unless noted otherwise, they take DataFrames with a 64-bit ``doc_id`` and a ``text`` column. Words
are delimited by space, tab, line feed, vertical tab, form feed and carriage return.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Prepare text corpora for language-model training: filtering, deduplication and encoding.

The operators take DataFrames; `queries` applies them to the tables in a corpus directory.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

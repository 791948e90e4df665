"""Operators that turn a corpus into training data: filter, deduplicate, mix and tokenise."""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors only need its dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

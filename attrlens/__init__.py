"""Spark jobs for labelled image datasets: annotate, preprocess, train, score, search and monitor."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that task code is serialized with the closures that use it.
# See `shipping` for code that can only be pickled by reference.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

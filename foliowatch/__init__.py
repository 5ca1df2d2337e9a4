"""Streaming and batch analytics of page-creation events on Apache Spark."""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
